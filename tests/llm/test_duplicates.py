"""Exact copies, near copies and repeated passages against brute force."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rookline.llm import exact, near, passages
from rookline.llm.components import components

SCHEMA = "doc_id long, text string, name string, level int"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: random ones, exact and near copies, shared passages, repeated rows, nulls and one very long text."""
    r = random.Random(4)
    vocabulary = ["".join(r.choice("abcdefgh") for _ in range(4)) for _ in range(500)]
    text = lambda n: " ".join(r.choice(vocabulary) for _ in range(n))
    base, passage = text(200).split(), text(70)
    out = [(i, text(r.choice((1, 4, 5, 60, 300)))) for i in range(60)]
    out += [(100 + i, out[i % 7][1]) for i in range(20)]
    for i in range(60):
        changed = base[:]
        for _ in range(r.randint(0, 6)):
            changed[r.randrange(200)] = r.choice(vocabulary)
        out.append((200 + i, " ".join(changed)))
    out += [(300 + i, f"{text(30)}\n{passage}  {text(30)}") for i in range(10)]
    out += [(400, None), (401, ""), (402, " \n\t"), (403, text(40_000)), (404, "a b"), (405, "word " * 120)]
    out += [out[5], out[65]]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*x, "clash", 7) for x in rows], SCHEMA).repartition(5)


@pytest.mark.parametrize("block_bytes, clash", [(exact.BLOCK_BYTES, False), (64, False), (64, True)])
def test_exact_copies_equal_grouping_by_text(docs, rows, block_bytes, clash):
    options = {"block_bytes": block_bytes, "fingerprint": F.lit(1) if clash else None}
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    expected = [(i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]),
                 hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows]
    assert sorted(map(tuple, exact.exact_copies(docs, **options).collect())) == sorted(expected)


def test_texts_of_ordinary_length_are_named_by_pairs(spark):
    # Made-up texts of 1,500 bytes that differ in their last word only.
    docs = spark.range(6).selectExpr("id as doc_id", "repeat('word ', 299) || 'end' || id % 3 as text")
    named = exact.name_texts(docs).collect()
    assert {r["level"] for r in named} == {2} and len({r["name"] for r in named}) == 3


def test_one_row_of_each_text_stays(docs, rows):
    left = exact.drop_copies(docs)
    assert left.columns == docs.columns
    assert left.count() == len({t or "" for _, t in rows})


def near_brute_force(rows):
    sets = {}
    for i, text in rows:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(len(w) - 4, 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


@pytest.mark.parametrize("block", [256, 16])
def test_near_copies_equal_brute_force(docs, rows, block):
    expected = near_brute_force(rows)
    found = near.near_copies(docs, block=block).collect()
    assert len(found) == len(rows)
    assert all(tuple(r)[1:] == expected[r["doc_id"]] for r in found)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (7, 6)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}


def passages_brute_force(rows, window):
    first = {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        w = words(text)
        for j in range(len(w) - window + 1):
            first.setdefault(tuple(w[j:j + window]), i)
    out = []
    for i, text in rows:
        w = words(text)
        gone = set()
        for j in range(len(w) - window + 1):
            if first[tuple(w[j:j + window])] < i:
                gone.update(range(j, j + window))
        out.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return sorted(out)


@pytest.mark.parametrize("counters", [passages.COUNTERS, 1 << 15])
def test_passages_equal_brute_force_also_with_a_full_sketch(docs, rows, counters):
    found = passages.drop_repeated_passages(docs, counters=counters).collect()
    assert sorted(map(tuple, found)) == passages_brute_force(rows, 50)


def test_empty_tables_and_missing_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for operator in (exact.exact_copies, near.near_copies, passages.drop_repeated_passages):
        assert operator(empty).count() == 0
    text = " ".join(map(str, range(80)))
    docs = spark.createDataFrame([(None, text, "", 0), (3, text, "", 0)], SCHEMA)
    assert {(r["doc_id"], r["keep_id"]) for r in exact.exact_copies(docs).collect()} == {(None, 3), (3, 3)}
    assert {(r["doc_id"], r["component_id"], r["kept"]) for r in near.near_copies(docs).collect()} == {(None, None, True), (3, 3, True)}
    assert {(r["doc_id"], r["n_removed"]) for r in passages.drop_repeated_passages(docs).collect()} == {(None, 80), (3, 0)}


def chain(spark, n):
    """Made-up texts that each share two thirds of their runs with the next one, and nothing with most others."""
    r = random.Random(9)
    line = ["".join(r.choice("abcdefgh") for _ in range(6)) for _ in range(20 * n + 100)]
    return spark.createDataFrame([(i, " ".join(line[20 * i:20 * i + 100])) for i in range(n)], "doc_id long, text string")


def test_loosely_linked_texts_are_compared_band_by_band(spark):
    def comparisons(n):
        sketches = chain(spark, n).mapInArrow(near._sketch(32, 4), "doc_id long, n_shingles long, set_id binary, bands array<long>")
        groups = near._to_compare(sketches.select(F.col("doc_id").alias("first_id"), "bands"), 8)
        return groups.groupBy("unit", "n").agg((F.first("n") * F.first("n")).alias("pairs")).agg(F.sum("pairs")).first()[0]

    once, twice = comparisons(100), comparisons(200)
    assert once < 100 * 100 / 2 and twice < 2.5 * once
    found = near.near_copies(chain(spark, 100), similarity=60, block=8)
    assert {r["component_id"] for r in found.collect()} == {0}
    assert near.near_copies(chain(spark, 100), block=8).where("not kept").isEmpty()
