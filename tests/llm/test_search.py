"""Lexical search against scoring every document."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from rookline.llm import search as module
from rookline.llm.search import search


def terms(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def by_scoring_all(docs, items, top):
    held = [(i, Counter(terms(text))) for i, text, *_ in docs]
    n_docs, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    result = []
    for item_id, text, *_ in items:
        scores = []
        for doc_id, c in held:
            m = 25 + 75 * c.total() * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (
                1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        result += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(
            sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:top], 1)]
    return result


@pytest.fixture(scope="module")
def rows():
    # Made-up texts of few terms, so that many scores are equal.
    r = random.Random(4)
    vocabulary = [f"{a}{b}" for a in "xyzé日" for b in range(30)] + ["The"] * 40

    def text(n):
        return "".join(r.choice(vocabulary) + r.choice([" ", " ", "-", "\n", "_"]) for _ in range(r.randint(0, n)))

    docs = [(i if i % 50 else None, text(40), f"r{i}") for i in range(1500)]
    docs += [(5000, None, None), (5001, "", None), (5002, "x1 the " * 40_000, None), docs[3], docs[3]]
    items = [(i, text(30), 1) for i in range(40)] + [(None, "x1 x1 X1 y2", 2), (7, None, 3), (7, "the", 4), (8, "absent", 5)]
    return docs, items


@pytest.mark.parametrize("options", [{}, {"sketch_bits": 3, "block_terms": 60, "top": 3}])
def test_search_equals_scoring_every_document(spark, rows, options):
    docs = spark.createDataFrame(rows[0], "doc_id long, text string, item_id string").repartition(4)
    items = spark.createDataFrame(rows[1], "item_id long, text string, score int")
    expected = by_scoring_all(*rows, options.get("top", 10))
    assert sorted(map(repr, map(tuple, search(docs, items, **options).collect()))) == sorted(map(repr, expected))


def test_bounds_spare_most_documents_the_exact_score(rows):
    docs = pa.RecordBatch.from_pydict({"doc_id": [d[0] or 0 for d in rows[0]], "text": [d[1] for d in rows[0]]})
    queries = module._Queries([(1, module._hashes(pa.array(["x1 y2 z3"]))[0])])
    queries.weigh(1500, 30_000, module.np.array([200, 200, 200]), 11)
    (scores, _, scored), = module._best(queries, 10, iter([docs]))
    assert len(scores) == 10 and scored < len(docs) / 4


def test_without_documents_or_items_nothing_is_found(spark, rows):
    docs = spark.createDataFrame(rows[0][:9], "doc_id long, text string, item_id string")
    items = spark.createDataFrame(rows[1], "item_id long, text string, score int")
    assert search(docs.limit(0), items).isEmpty() and search(docs, items.limit(0)).isEmpty()
