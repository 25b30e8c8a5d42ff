"""Collocations: phrases whose words stand together more often than their parts would by chance.

Prefix polynomials over the hashes of a text's words give the Rabin-Karp fingerprint of every run of words with two
look-ups.  Fingerprints are counted, not phrases; with each travels the id of a document that has it.  Only for frequent
fingerprints is the phrase then read from that document's text.  A second, independent fingerprint tells whether two
phrases shared the first; all is then counted again with another base.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.llm.tables import read_table, stored
from rookline.llm.words import mix, split_words, text_bytes

LONGEST = 5
#: Phrases that occur less often are no candidates.
LEAST_COUNT = 100
#: Phrases returned for each language.
TOP = 2000

#: Marks and line ends part pieces of text, spaces and tabs the words in them.
MARKS = np.zeros(256, bool)
MARKS[list(b".,;:!?\n\v\f\r")] = True
SPACE = MARKS.copy()
SPACE[list(b" \t")] = True

#: Texts are taken in slices of this many, and counts leave a task once it holds this many fingerprints.
SLICE, HELD = 2000, 1 << 20
#: The filter of known fingerprints has at least 32 cells for each, and takes 64 MB at most.
LEAST_CELLS, MOST_CELLS, BITMAP = 1 << 20, 1 << 29, 1 << 15
#: Stands for the id of rows without one.
NO_ID = 2 ** 63 - 1

BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def _run_hashes(words: np.ndarray, size: int, base: int) -> np.ndarray:
    """Fingerprints of all runs of `size` words: the polynomial of the run's hashes, from prefix sums."""
    n = len(words) - size + 1
    if n <= 0:
        return words[:0]
    inverse = pow(base, -1, 1 << 64)
    prefix = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(base, len(words)), out=prefix[1:])
    return (prefix[size:] - prefix[:n]) * _powers(inverse, n)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers)


class _Runs:
    """The words of some texts, and the runs of words that lie within one piece of text."""

    def __init__(self, texts: pa.Array, langs: list[str], base: int, bits: int):
        self.data, bounds = text_bytes(texts)
        self.words, self.starts = split_words(self.data, bounds, fold_case=True, space=SPACE)
        self.owner = np.searchsorted(bounds, self.starts, "right") - 1
        piece = np.append(0, np.cumsum(MARKS[self.data], dtype=np.int64))[self.starts]
        self.piece = piece + self.owner
        names = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in set(langs)}
        self.lang = np.array([names[lang] for lang in langs], np.uint64)
        self.base, self.keep = base, np.uint64((1 << bits) - 1)

    def places(self, size: int) -> np.ndarray:
        """Where runs of `size` words start that cross no mark and no end of a text."""
        n = len(self.words) - max(size, 1) + 1
        if n <= 0:
            return np.zeros(0, np.int64)
        return np.flatnonzero(self.piece[:n] == self.piece[len(self.piece) - n:])

    def prints(self, size: int, places: np.ndarray, second: bool = False) -> np.ndarray:
        """Fingerprints by language.  Runs of no words stand for the language itself."""
        lang = self.lang[self.owner[places]] + np.uint64(size)
        base = BASES[BASES.index(self.base) - 1] if second else self.base
        runs = _run_hashes(self.words, size, base)[places] if size else np.zeros(len(places), np.uint64)
        return mix(runs ^ mix(lang)) & (self.keep if not second else np.uint64(2 ** 64 - 1))


class _Tally:
    """Counts of fingerprints, each with the smallest id of a document and the least and greatest tag.

    A tag is the size of a run and 16 bits of its second fingerprint; runs that share a fingerprint but differ have
    different tags."""

    def __init__(self):
        self.held = [np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(4))]

    def add(self, prints: np.ndarray, ids: np.ndarray, tags: np.ndarray) -> None:
        new = (prints, np.ones(len(prints), np.int64), ids, tags, tags)
        keys, *values = (np.concatenate(pair) for pair in zip(self.held, new))
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        folds = (np.add, np.minimum, np.minimum, np.maximum)
        self.held = [keys[first], *(fold.reduceat(v[order], first) if len(first) else v for fold, v in zip(folds, values))]

    def flush(self) -> Iterator[pa.RecordBatch]:
        keys, counts, ids, low, high = self.held
        # Runs that differ leave under both tags, but are counted once.
        differ = low != high
        columns = [np.append(x, y[differ]) for x, y in ((keys.view(np.int64),) * 2, (ids, ids), (counts, 0 * counts), (low, high))]
        if len(keys):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["print", "doc", "n", "tag"])
        self.__init__()


def _slices(batches: Iterator[pa.RecordBatch], base: int, bits: int) -> Iterator[tuple[pa.RecordBatch, _Runs]]:
    for batch in batches:
        for start in range(0, len(batch), SLICE):
            part = batch.slice(start, SLICE)
            yield part, _Runs(part["text"], part["lang"].to_pylist(), base, bits)


def _known(bits: np.ndarray, prints: np.ndarray) -> np.ndarray:
    cells = mix(prints) & np.uint64(8 * len(bits) - 1)
    return (bits[(cells >> np.uint64(3)).astype(np.int64)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _count(sizes: tuple[int, ...], base: int, bits: int, within: int = 0, filter_=None):
    """Count runs of the given sizes, of those whose parts of `within` words all pass the filter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = {size: _Tally() for size in sizes}
        for part, runs in _slices(batches, base, bits):
            ids = part["doc_id"].to_numpy()
            good = np.zeros(len(runs.words) + 1, bool)
            if within:
                places = runs.places(within)
                good[places[_known(filter_.value, runs.prints(within, places))]] = True
            for size, tally in tallies.items():
                places = runs.places(size)
                for shift in range(size - within + 1 if within else 0):
                    places = places[good[places + shift]]
                second = runs.prints(size, places, second=True) >> np.uint64(48)
                tally.add(runs.prints(size, places), ids[runs.owner[places]], second.astype(np.int64) << 8 | size)
                if len(tally.held[0]) > HELD:
                    yield from tally.flush()
        for tally in tallies.values():
            yield from tally.flush()
    return run


def _filter(prints: DataFrame) -> np.ndarray:
    """A bit for each cell that a fingerprint falls in; unknown fingerprints may pass, known ones always do."""
    cells = LEAST_CELLS
    wanted = 32 * prints.count()
    while cells < min(wanted, MOST_CELLS):
        cells *= 2

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashed = mix(batch["print"].to_numpy().view(np.uint64)) & np.uint64(cells - 1)
            yield pa.RecordBatch.from_arrays([pa.array(hashed.view(np.int64))], ["cell"])

    parts = (prints.select("print").mapInArrow(place, "cell long").groupBy(F.floor(F.col("cell") / BITMAP).alias("part"))
             .agg(F.bitmap_construct_agg(F.col("cell") % BITMAP).alias("bits")))
    bits = np.zeros(cells // 8, np.uint8)
    for part, held in parts.collect():
        bits[part * BITMAP // 8:][:len(held)] = np.frombuffer(held, np.uint8)
    return bits


def _holders(ids: np.ndarray):
    """Documents whose id passes the filter, so that few other texts travel."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_known(ids.value, batch["doc_id"].to_numpy().view(np.uint64))))
    return run


def _spell(base: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read the phrases of the fingerprints in `prints` from the text that has them."""
        for batch in batches:
            for row in range(len(batch)):
                part = batch.slice(row, 1)
                runs = _Runs(part["text"], part["lang"].to_pylist(), base, bits)
                wanted = part["prints"].flatten().to_numpy().view(np.uint64)
                raw = runs.data.tobytes().lower()
                found = {}
                for size in range(LONGEST + 1):
                    places = runs.places(size)
                    prints = runs.prints(size, places)
                    held = np.flatnonzero(np.isin(prints, wanted))
                    for i, key in zip(places[held].tolist(), prints[held].view(np.int64).tolist()):
                        if key not in found:
                            end = runs.starts[i + size] if i + size < len(runs.starts) else len(raw)
                            text = raw[runs.starts[i]:end].translate(_TO_SPACE).split() if size else []
                            found[key] = b" ".join(text[:size]).decode()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found), pa.int64()), pa.array([part["lang"][0].as_py()] * len(found), pa.string()),
                     pa.array(list(found.values()), pa.string())], ["print", "lang", "phrase"])
    return run


def _frequent(docs: DataFrame, base: int, bits: int, least: int) -> DataFrame | None:
    """All frequent phrases of up to five words: lang, size, phrase and n; or nothing if fingerprints collided.

    A frequent phrase has frequent parts only, so longer phrases are counted where all of their pairs are frequent."""
    shared = docs.sparkSession.sparkContext.broadcast
    levels, known = [], None
    for sizes, within in (((0, 1), 0), ((2,), 1), (tuple(range(3, LONGEST + 1)), 2)):
        # Tasks have counted their own; to do so again before the rows travel would only make them longer.
        counted = docs.mapInArrow(_count(sizes, base, bits, within, known), "print long, doc long, n long, tag long")
        level = stored(counted.repartition("print").groupBy("print").agg(
            F.sum("n").alias("n"), F.min("doc").alias("doc"), F.min("tag").alias("low"), F.max("tag").alias("high"))
            .where(F.col("n") >= least).withColumn("size", F.col("low").bitwiseAND(255)), "fingerprints")
        if not level.where("low != high").isEmpty():
            return None
        levels.append(level)
        known = shared(_filter(level.where(F.col("size") == max(1, within + 1)))) if within < 2 else None
    frequent = levels[0].unionByName(levels[1]).unionByName(levels[2])
    wanted = frequent.groupBy("doc").agg(F.collect_list("print").alias("prints"))
    ids = shared(_filter(wanted.select(F.col("doc").alias("print"))))
    held = docs.mapInArrow(_holders(ids), docs.schema)
    spelled = held.join(wanted, held["doc_id"] == wanted["doc"]).select("text", "lang", "prints").mapInArrow(
        _spell(base, bits), "print long, lang string, phrase string")
    # Several rows may share the id of a document; those with the phrase spell it alike.
    spelled = spelled.dropDuplicates(["print"])
    return stored(frequent.join(spelled, "print").select("lang", "size", "phrase", "n"), "phrases")


def collocations(docs: DataFrame, least_count: int = LEAST_COUNT, top: int = TOP, first_bits: int = 64) -> DataFrame:
    """The `top` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Words are lower-cased (A to Z) and parted by spaces and tabs; phrases of two to five words cross no line end and
    none of the marks . , ; : ! ?  A phrase that occurs a times is cut where its parts are bound least: with l and r the
    counts of both parts and n that of all words, its score is the smallest 1000 * a * n / (l * r), rounded down.  A phrase is
    left out if a longer one occurs as often.  Equal scores are ordered by count, then by phrase.

    A null text has no words; a null language counts as `und`.  Rows without an id are counted like others, repeated rows
    each time.  Other columns are not read.  An empty table gives an empty result.  Fingerprints have `first_bits` bits
    at first; if two phrases collide, everything is counted anew with more bits and another base.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text", F.coalesce("lang", F.lit("und")).alias("lang"))
    for attempt in itertools.count():
        phrases = _frequent(docs, BASES[attempt % len(BASES)], min(64, first_bits << attempt), least_count)
        if phrases is not None:
            break

    words = phrases.where("size = 0").select("lang", F.col("n").alias("n_words"))
    parts = phrases.where("size > 0").select("lang", "phrase", "n")
    candidates = phrases.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"))
    split = F.split("phrase", " ")
    longer = candidates.where("size > 2").select("lang", "a", F.explode(F.array(
        F.array_join(F.slice(split, F.lit(1), F.col("size") - 1), " "),
        F.array_join(F.slice(split, F.lit(2), F.col("size") - 1), " "))).alias("phrase"))
    # If a longer phrase occurs as often, so does the one that is a single word longer.
    candidates = candidates.join(longer, ["lang", "phrase", "a"], "left_anti")

    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice(split, F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice(split, F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("right"))
    left = parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(words, "lang").withColumn(
        "score", F.expr("cast(1000 * cast(a as decimal(17,0)) * cast(n_words as decimal(17,0)) div "
                        "(cast(l as decimal(17,0)) * cast(r as decimal(17,0))) as bigint)"))
    weakest = scored.groupBy("lang", "phrase", "a", "n_words").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    place = F.expr("row_number() over (partition by lang order by cut.score desc, a desc, phrase)")
    return weakest.withColumn("rank", place).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("n_words").alias("n"), "cut.score")


_TO_SPACE = bytes(32 if SPACE[i] else i for i in range(256))


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language among all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
