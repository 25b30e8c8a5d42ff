"""Ranked lexical search of many queries at once, by hashed sketches of documents.

A term adds to a document's score by its weight and its impact there.  Each document's impacts are folded into a short row
of numbers: a term's hash picks the place, and the largest impact there stays.  Looking up all terms of all queries in
these rows is one product of matrices.  It gives an upper bound of every score, since no impact is larger than the number
in its place.  Documents are then scored exactly in the order of their bounds, until the next bound is below the last
of the scores that count.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.llm.tables import read_table
from rookline.llm.words import split_words, text_bytes

TOP = 10
#: Numbers in a document's sketch, as a power of two.  More give closer bounds, never other results.
SKETCH_BITS = 11
#: Queries are answered in blocks of this many terms, which bounds what every task holds.
BLOCK_TERMS = 50_000
#: Documents sketched at a time; with their number in a slice, 55 bits of a term's hash fill a 64-bit key.
SLICE, TERM_BITS = 512, 55
#: Documents scored exactly at a time.
STEP = 16
#: Stands for the id of rows without one; they come after all others.
NO_ID = 2 ** 63 - 1

#: Terms are runs of digits, letters and all characters outside ASCII.
APART = np.ones(256, bool)
APART[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = False
APART[128:] = False


def _hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and the number of terms before each text."""
    data, bounds = text_bytes(texts)
    hashes, starts = split_words(data, bounds, fold_case=True, space=APART)
    return hashes >> np.uint64(64 - TERM_BITS), np.searchsorted(starts, bounds)


def _postings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms of each text with their frequencies (text, term, frequency), and each text's length."""
    hashes, bounds = _hashes(texts)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(bounds))
    keys = np.sort(owner << np.uint64(TERM_BITS) | hashes)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    keys, often = keys[first], np.diff(np.append(first, len(keys)))
    return ((keys >> np.uint64(TERM_BITS)).astype(np.int64), keys & np.uint64((1 << TERM_BITS) - 1), often, np.diff(bounds))


def _find(vocabulary: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which terms are in the sorted vocabulary, and where."""
    place = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    held = np.flatnonzero(vocabulary[place] == terms)
    return held, place[held]


def _slices(batches: Iterator[pa.RecordBatch], n_terms: int) -> Iterator[pa.RecordBatch]:
    """Slices small enough for a table of 32 MB with a number for each document and vocabulary term."""
    rows = max(1, min(SLICE, (1 << 23) // n_terms))
    return (batch.slice(start, rows) for batch in batches for start in range(0, len(batch), rows))


def _statistics(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all terms with repeats, and the number of documents that hold each vocabulary term."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(shared.value) + 2, np.int64)
        for part in _slices(batches, len(shared.value)):
            _, terms, _, lengths = _postings(part["text"])
            totals[:2] += np.count_nonzero(lengths), lengths.sum()
            totals[2:] += np.bincount(_find(shared.value, terms)[1], minlength=len(shared.value))
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], ["place", "n"])

    totals = np.zeros(len(vocabulary) + 2, np.int64)
    for place, n in docs.select("text").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        totals[place] = n
    return int(totals[0]), int(totals[1]), totals[2:]


class _Queries:
    """A block of queries over one vocabulary."""

    def __init__(self, items: list[tuple[int | None, np.ndarray]]):
        self.ids = [i for i, _ in items]
        self.vocabulary = np.unique(np.concatenate([terms for _, terms in items]))
        counts = [Counter(np.searchsorted(self.vocabulary, terms).tolist()) for _, terms in items]
        self.places = [np.array(sorted(c), np.int64) for c in counts]
        self.repeats = [np.array([c[p] for p in sorted(c)], np.int64) for c in counts]

    def weigh(self, n_docs: int, n_terms: int, held: np.ndarray, bits: int) -> None:
        """Set the terms' weights from the statistics of all documents."""
        self.n_docs, self.n_terms = n_docs, max(n_terms, 1)
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in held.tolist()], np.int64)
        self.weights = [weight[p] * r for p, r in zip(self.places, self.repeats)]
        self.shift = np.uint64(TERM_BITS - bits)
        coordinate = (self.vocabulary >> self.shift).astype(np.int64)
        self.looked_up = np.zeros((1 << bits, len(self.ids)), np.float32)
        for q, (places, weights) in enumerate(zip(self.places, self.weights)):
            np.add.at(self.looked_up[:, q], coordinate[places], weights)


def _best(queries: _Queries, top: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For each query the `top` scores among the documents of a task, with their ids, and how many were scored exactly."""
    none = np.zeros(0, np.int64)
    best = [(none, none)] * len(queries.ids)
    least = np.ones(len(queries.ids), np.int64)
    scored = np.zeros(len(queries.ids), np.int64)
    for part in _slices(batches, len(queries.vocabulary)):
        owner, terms, often, lengths = _postings(part["text"])
        norm = 25 + 75 * lengths * queries.n_docs // queries.n_terms
        impacts = 1_000_000_000 * often // (1000 * often + 8 * norm[owner])
        ids = part["doc_id"].to_numpy()

        # Terms are sorted by text and hash, so those that share a place in a sketch stand together.
        place = owner << 32 | (terms >> queries.shift).astype(np.int64)
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1])[:len(place)])
        sketches = np.zeros((len(part), len(queries.looked_up)), np.float32)
        if len(first):
            sketches[owner[first], place[first] & 0xFFFFFFFF] = np.maximum.reduceat(impacts, first)
        # Room for the rounding of single precision.
        bounds = (sketches @ queries.looked_up).astype(np.float64) * 1.0001

        held, column = _find(queries.vocabulary, terms)
        exact = np.zeros((len(part), len(queries.vocabulary)), np.int32)
        exact[owner[held], column] = impacts[held]
        for q in np.flatnonzero((bounds >= least).any(axis=0)).tolist():
            order = np.flatnonzero(bounds[:, q] >= least[q])
            order = order[np.argsort(-bounds[order, q])]
            for start in range(0, len(order), STEP):
                step = order[start:start + STEP]
                if bounds[step[0], q] < least[q]:
                    break
                scores = exact[step[:, None], queries.places[q]].astype(np.int64) @ queries.weights[q]
                scored[q] += len(step)
                scores, found = np.append(best[q][0], scores), np.append(best[q][1], ids[step])
                keep = np.lexsort((found, -scores))[:top]
                keep = keep[scores[keep] > 0]
                best[q] = scores[keep], found[keep]
                if len(keep) == top:
                    least[q] = scores[keep[-1]]
    yield from ((scores, found, n) for (scores, found), n in zip(best, scored.tolist()))


def _search_block(docs: DataFrame, queries: _Queries, top: int, bits: int) -> DataFrame:
    queries.weigh(*_statistics(docs, queries.vocabulary), bits)
    shared = docs.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for q, (scores, found, _) in enumerate(_best(shared.value, top, batches)):
            yield pa.RecordBatch.from_arrays(
                [pa.array([q] * len(found), pa.int32()), pa.array([shared.value.ids[q]] * len(found), pa.int64()),
                 pa.array(found), pa.array(scores)], ["query", "item_id", "doc_id", "score"])

    found = docs.mapInArrow(run, "query int, item_id long, doc_id long, score long")
    ranked = found.withColumn("rank", F.expr("row_number() over (partition by query order by score desc, doc_id)"))
    return ranked.where(F.col("rank") <= top).select(
        "item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score")


def search(docs: DataFrame, items: DataFrame, top: int = TOP, sketch_bits: int = SKETCH_BITS,
           block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The `top` documents for the text of each item: item_id, rank (from 1), doc_id and score, highest first.

    A document's score adds up, over the item's terms with repeats, the term's weight (higher the fewer documents have
    it) times its impact in the document (higher the more often it occurs there, and the shorter the document is).
    Documents that score 0 are left out; equal scores are ordered by doc_id.

    Null texts have no terms.  Documents without an id come after others with their score; repeated rows are ranked each.
    Every row of items is searched for, also if an id repeats or is null.  Other columns are not read.  Without
    documents or items the result is empty.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
    found, block, size = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long"), [], 0
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        terms = _hashes(pa.array([text], pa.string()))[0]
        if len(terms):
            block.append((item_id, terms))
            size += len(terms)
        if size >= block_terms:
            found, block, size = found.unionByName(_search_block(docs, _Queries(block), top, sketch_bits)), [], 0
    return found.unionByName(_search_block(docs, _Queries(block), top, sketch_bits)) if block else found


def search_benchmark_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that are most like each benchmark item, as a search engine would rank them."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
