"""Text likelihoods: the base score against counting, and the mixing model on texts it has not seen."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rookline.llm import scoring
from rookline.llm.scoring import END, BitCode, Bits, count_bits, count_pairs, count_predictions, score_texts, train


def tokens(text):
    return re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def held(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0


@pytest.fixture(scope="module")
def rows():
    # Made-up words of few syllables; every text has its own rare word.
    r = random.Random(6)
    words = ["".join(r.choice(["the", "ra", "Mon", "é", "qu", "i", "日"]) for _ in range(r.randint(1, 4))) for _ in range(400)]
    rows = [(i, " ".join(r.choice(words[:r.choice((20, 400))]) for _ in range(r.randint(0, 80))) + f" only{i}", i) for i in range(1200)]
    return rows + [(None, "the ra", 1), (None, None, 1), (5000, "", 1), (5001, " \n ", 1), (5002, "ra the " * 60_000, 1), rows[7], rows[7]]


@pytest.fixture(scope="module")
def scored(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, score long").repartition(5)
    return score_texts(docs).collect()


def test_base_score_equals_counting_all_words(rows, scored):
    counts = Counter(t for doc_id, text, _ in rows if not held(doc_id) for t in tokens(text))
    total, distinct = counts.total(), len(counts)
    expected = [(doc_id, held(doc_id), len(tokens(text)), sum(t in counts for t in tokens(text)), total,
                 sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens(text)))
                for doc_id, text, _ in rows]
    got = [(r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in scored]

    def order(row):
        return str(row[0]), row[2]

    assert len(got) == len(expected)
    for g, e in zip(sorted(got, key=order), sorted(expected, key=order)):
        assert g[:5] == e[:5] and math.isclose(g[5], e[5], rel_tol=1e-9)


def test_the_model_beats_words_alone_on_texts_not_seen(rows, scored):
    fresh = [r for r in scored if r.held_out and r.n_tokens > 20]
    assert len(fresh) > 50
    assert sum(r.score for r in fresh) > sum(r.base_score for r in fresh)
    assert all(r.score < 0 for r in scored)


def test_chances_of_all_continuations_add_up_to_one():
    # Every byte has a way of its own through the code, and the ways fill the tree.
    code = BitCode(np.frombuffer(b"some text to learn from, the text" * 20, np.uint8))
    for before in (ord("t"), ord("e"), 200):
        own = slice(before << 8, (before + 1) << 8)
        assert math.isclose(sum(0.5 ** n for n in code.lengths[own].tolist()), 1)
        ways = {tuple(code.bits[s:s + n]) for s, n in zip(code.starts[own], code.lengths[own])}
        assert len(ways) == 256


def test_a_text_has_the_same_bits_alone_and_among_others():
    code = BitCode(np.append(np.frombuffer(b"abc abd " * 50, np.uint8), np.uint8(END)))
    texts = ["Abc abd", "", "x", "é " * 100]
    together = Bits(pa.array(texts), code)
    for i, text in enumerate(texts):
        alone, part = Bits(pa.array([text]), code), slice(*together.bounds[i:i + 2])
        assert alone.bits.tolist() == together.bits[part].tolist()
        for c in range(3):
            assert alone.cells(c).tolist() == together.cells(c)[part].tolist()


def test_codes_and_weights_are_learnt_from_every_text(spark):
    # One long text alone has the letter; all others are short.
    docs = spark.createDataFrame([(i, f"short text {i}") for i in range(300)] + [(300, "\u0436" * 20_000)], "doc_id long, text string")
    whole, parts = train(docs.repartition(1)), train(docs.repartition(6))
    first, second = "\u0436".encode()
    assert whole.code.lengths[first << 8 | second] <= 2 and whole.code.lengths[second << 8 | first] <= 2
    assert whole.weights.tolist() == parts.weights.tolist() and whole.chances.tolist() == parts.chances.tolist()
    # Weights follow the texts: without the long one they are others.
    assert train(docs.where("doc_id < 300")).weights.tolist() != whole.weights.tolist()


def test_a_character_that_comes_again_in_its_contexts_is_worked_out_once(spark, monkeypatch):
    # Made-up texts: one that says the same 2000 times, and some others.
    texts = ["the same again, " * 2000, "", "Other words", "other wordS \u00e9"]
    docs = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    code = BitCode(count_pairs(docs))
    counts, bits = count_bits(docs, code), Bits(pa.array(texts), code)
    for context in range(3):
        each = np.bincount(bits.cells(context) << 1 | bits.bits, minlength=counts[context].size)
        assert (counts[context].ravel() == each).all()
    assert count_predictions(docs, code, counts)[0].sum() == len(bits.bits)

    model, worked_out = train(docs), []
    monkeypatch.setattr(scoring, "Bits", lambda of, code: worked_out.append(len(of)) or Bits(of, code))
    together = model.score(pa.array(texts))
    assert sum(worked_out) < 100
    assert np.allclose(together, [model.score(pa.array([text]))[0] for text in texts], rtol=1e-12)


def test_nothing_to_learn_from(spark):
    schema = "doc_id long, text string"
    assert score_texts(spark.createDataFrame([], schema)).collect() == []
    out = next(i for i in range(100) if held(i))
    row, = score_texts(spark.createDataFrame([(out, "a b")], schema)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and math.isclose(row.base_score, 0, abs_tol=1e-9)
