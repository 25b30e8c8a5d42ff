"""Near duplicates by circulant MinHash.

A document's set holds its distinct runs of five lower-cased words.  Two permutations give all coordinates of its
signature: the first scatters the shingles over a circle of 2**32 places, the second is read from a start that moves
on by a fixed step for each coordinate, and the smallest value read is the coordinate.  Documents that agree in a band
of coordinates are compared, alone or with others that bands link them to; the exact Jaccard similarity of their full
sets decides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.llm.components import components
from rookline.llm.tables import read_table, stored
from rookline.llm.words import mix, ngram_hashes, word_hashes

SHINGLE_WORDS = 5
#: Two documents are linked from this similarity in percent.
SIMILARITY = 75
#: A pair of similarity 0.75 shares none of 32 bands of 4 coordinates with a probability of 5e-6.
BANDS, BAND_SIZE = 32, 4
#: Documents are compared in blocks of about this many.
BLOCK = 256

STEP = 0x9E3779B1

#: Cells of the bitmap that tells which documents may be in a cluster; it takes 8 MB at most.
CELLS, BITMAP = 1 << 26, 1 << 15


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of `size` words.  A shorter text is one run; a text
    without words (or null) has none."""
    words, bounds = word_hashes(texts, fold_case=True)
    runs = ngram_hashes(words, size)
    sets = []
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= size:
            sets.append(np.unique(runs[start:end - size + 1]))
        else:
            sets.append(ngram_hashes(words[start:end], int(end - start)) if end > start else words[:0])
    return sets


def _second_permutation(x: np.ndarray) -> np.ndarray:
    x = x * np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """One row of `coordinates` values for each set; the sets must not be empty."""
    out = np.empty((len(sets), coordinates), np.uint32)
    done = 0
    while done < len(sets):
        # Some 32,000 shingles at a time stay in the processor's cache.
        sizes = np.cumsum([len(s) for s in sets[done:done + 256]])
        n = max(1, int(np.searchsorted(sizes, 1 << 15)))
        places = (mix(np.concatenate(sets[done:done + n])) >> np.uint64(32)).astype(np.uint32)
        starts = np.append(0, sizes[:n - 1])
        for k in range(coordinates):
            shifted = _second_permutation(places + np.uint32(k * STEP & 0xFFFFFFFF))
            out[done:done + n, k] = np.minimum.reduceat(shifted, starts)
        done += n
    return out


def _sketch(bands: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch["text"])
            full = [i for i, s in enumerate(sets) if len(s)]
            keys: list = [None] * len(sets)
            if full:
                values = signatures([sets[i] for i in full], bands * size).astype(np.uint64).reshape(-1, bands, size)
                key = np.tile(np.arange(bands, dtype=np.uint64), (len(full), 1))
                for c in range(size):
                    key = mix(key + values[:, :, c])
                for i, row in zip(full, key.view(np.int64)):
                    keys[i] = row
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                         pa.binary()),
                pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_id", "bands"])
    return run


def _linked(sets: list[np.ndarray], similarity: int) -> np.ndarray:
    """Which pairs of sets reach the similarity, from the exact sizes of their intersections."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, member, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    column = np.cumsum(shared) - 1
    owner, column = owner[shared[member]], column[member[shared[member]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    width = 4096
    for low in range(0, int(shared.sum()), width):
        part = slice(*np.searchsorted(column, [low, low + width]))
        held = np.zeros((len(sets), width), np.float32)
        held[owner[part], column[part] - low] = 1
        common += held @ held.T
    sizes = np.array([len(s) for s in sets])
    return 100 * common >= similarity * (sizes[:, None] + sizes - common)


def _compare(similarity: int):
    def run(table: pa.Table) -> pa.Table:
        """Links that join the same documents as all links of the block do: each with the smallest it reaches."""
        ids = table["doc_id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, sets = ids[order], shingle_sets(table["text"].combine_chunks().take(pa.array(order)))
        links = _linked(sets, similarity)
        np.fill_diagonal(links, True)
        least = np.arange(len(ids))
        while True:
            reached = np.where(links, least, len(ids)).min(axis=1)
            if (reached == least).all():
                break
            least = reached
        return pa.table({"a": ids, "b": ids[least]}).filter(pa.array(ids != ids[least]))
    return run


def _maybe_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents without most of those whose id is not in the column `node` of ids, so that fewer texts travel."""
    bits = ids.groupBy(F.floor(F.pmod("node", F.lit(CELLS)) / BITMAP).alias("part")).agg(
        F.bitmap_construct_agg(F.pmod("node", F.lit(BITMAP))).alias("bits"))
    place = F.pmod("doc_id", F.lit(BITMAP))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    held = docs.join(F.broadcast(bits), F.floor(F.pmod("doc_id", F.lit(CELLS)) / BITMAP) == bits["part"])
    return held.where(F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1).select("doc_id", "text")


def _to_compare(sets: DataFrame, block: int) -> DataFrame:
    """Groups of sets to compare with each other: unit, node (the set's first id) and n, the group's size.

    Sets that agree in a band are compared.  Near copies agree in many bands, so it is cheaper to compare all sets that
    bands link, directly or not, once.  But bands may also link long chains of sets that have little in common.  A
    cluster over `block` sets is therefore compared band by band where that takes fewer comparisons.
    """
    banded = sets.select("first_id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("first_id").alias("a"), F.max("first_id").alias("top")).where("a < top")
    # Most sets share no band, so what follows is small.
    shared = stored(banded.join(buckets, "band").select("band", "a", F.col("first_id").alias("b")), "bands")
    clusters = components(shared.select("a", "b"))
    sizes = clusters.groupBy("component").agg(F.count("*").alias("n"))
    large = sizes.where(F.col("n") > block)
    if large.isEmpty():
        return clusters.join(sizes, "component").select(F.col("component").alias("unit"), "node", "n")
    # Bands with the same members need one comparison.
    distinct = shared.groupBy("band", "a").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("b")).alias("members")).groupBy(
        "a", "n", "members").agg(F.min("band").alias("band"))
    by_band = (distinct.join(clusters.join(large.select("component"), "component"), distinct["a"] == clusters["node"])
               .groupBy("component").agg(F.sum(F.col("n") * F.greatest("n", F.lit(block))).alias("cost")))
    loose = stored(by_band.join(large, "component").where("cost < n * n").select("component"), "loose")
    whole = clusters.join(sizes, "component").select(F.col("component").alias("unit"), "node", "n")
    if loose.isEmpty():
        return whole
    chained = clusters.join(loose, "component").select(F.col("node").alias("b"))
    bands = shared.join(chained, "b").join(distinct.select("band", "n"), "band").select(
        F.col("band").alias("unit"), F.col("b").alias("node"), "n")
    return whole.join(loose, whole["unit"] == loose["component"], "left_anti").unionAll(bands)


def near_copies(docs: DataFrame, bands: int = BANDS, band_size: int = BAND_SIZE, similarity: int = SIMILARITY,
                block: int = BLOCK) -> DataFrame:
    """Classes of near duplicates: doc_id, n_shingles, component_id and kept, a row for each row of docs.

    Documents are linked when the Jaccard similarity of their sets is at least `similarity` percent; component_id is
    the smallest doc_id reached over links, and the document with that id stays.  Equal sets are compared once.
    Documents without words are linked with nothing.  Rows without an id are linked with nothing and stay; their
    component_id is null.  Rows that share an id count as one document.  Other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(docs.mapInArrow(_sketch(bands, band_size), "doc_id long, n_shingles long, set_id binary, "
                                      "bands array<long>"), "sketches")
    sets = stored(sketches.where("doc_id is not null and set_id is not null").groupBy("set_id")
                  .agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")), "sets")

    # A document goes to its own block's comparison and to that with each other block of its group.
    groups = _to_compare(sets, block)
    members = groups.withColumn("blocks", F.ceil(F.col("n") / block).cast("int")).withColumn(
        "own", F.pmod(F.xxhash64("node"), "blocks"))
    texts = _maybe_among(docs, groups)
    members = members.join(texts, members["node"] == texts["doc_id"]).select(
        "unit", "doc_id", "text", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    links = (members.groupBy("unit", F.least("own", "other"), F.greatest("own", "other"))
             .applyInArrow(_compare(similarity), "a long, b long"))
    found = components(links)

    classes = sets.join(found, sets["first_id"] == found["node"], "left").select(
        "set_id", F.coalesce("component", "first_id").alias("class_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id"))
    return sketches.join(classes, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_copies(docs: DataFrame, **options) -> DataFrame:
    """One document of each class of near duplicates: the one with the smallest id."""
    kept = near_copies(docs, **options).where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near duplicates among all documents."""
    return near_copies(read_table(spark, data_dir, "documents"))
