"""Language identification with n-gram filters.

A Bloom filter for each language knows the n-grams found in its texts.  The filters lie side by side: a cell holds one
bit for each language, so a single look-up tells which of up to 64 languages have an n-gram.  Counting each language's bits over
a text, less those expected by chance, gives the share of the text's n-grams that the language knows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.llm.tables import read_table
from rookline.llm.words import text_bytes

#: Bytes in an n-gram; letters other than a to z take two bytes or more.
GRAM_BYTES = 4
#: Cells of the filters and cells looked up for an n-gram.
CELLS, LOOKUPS = 1 << 20, 2
#: Learning reads about this many texts of each language, picked by a hash of their ids.
SAMPLE_TEXTS = 500
#: A language has an n-gram if it uses it at least this often for each time that the most frequent user does.
LEAST_SHARE = 0.1

UNKNOWN = "und"
#: The bytes of all characters but letters of the ASCII range become spaces.
PLAIN = np.full(256, 32, np.uint8)
PLAIN[97:123] = np.arange(97, 123)
PLAIN[128:] = np.arange(128, 256)


@dataclass
class LanguageFilters:
    languages: list[str]
    #: A row of cells for every 64 languages.
    cells: np.ndarray
    #: For each language, the chance that an n-gram it does not have looks as if it had it.
    chance: np.ndarray


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams of lower-cased texts with a space at both ends, and where each text's n-grams start."""
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    data, bounds = text_bytes(pc.binary_join_element_wise(space, texts, space, space, nothing))
    data = PLAIN[data]
    grams = np.zeros(max(len(data) - GRAM_BYTES + 1, 0), np.uint32)
    for i in range(GRAM_BYTES):
        grams |= data[i:len(grams) + i].astype(np.uint32) << np.uint32(8 * i)
    return grams, bounds


def _cells(grams: np.ndarray, lookup: int) -> np.ndarray:
    x = (grams ^ (grams >> np.uint32(15))) * np.uint32((0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F)[lookup])
    return (x ^ (x >> np.uint32(13))) % np.uint32(CELLS)


def learn(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageFilters:
    """Filters for the languages in the column `lang`, from about `sample_texts` texts of each.

    Rows without a text or language teach nothing.  If there are no others, the filters know no language.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    cells = np.zeros((-(-len(languages) // 64), CELLS), np.uint64)
    if not languages:
        return LanguageFilters(languages, cells, np.zeros(0))
    share = F.create_map(*(F.lit(x) for k in languages for x in (k, sample_texts / counts[k])))
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                grams, counts = np.unique(_grams(batch["text"].filter(pc.equal(batch["lang"], lang)))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams.astype(np.int64)),
                                                  pa.array(counts)], ["lang", "gram", "n"])

    found = (labelled.where(picked).mapInArrow(count, "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).where("n > 1").toPandas())
    found["use"] = found["n"] / found.groupby("lang")["n"].transform("sum")
    found = found[found["use"] >= LEAST_SHARE * found.groupby("gram")["use"].transform("max")]
    for i, lang in enumerate(languages):
        grams = found.loc[found["lang"] == lang, "gram"].to_numpy().astype(np.uint32)
        for lookup in range(LOOKUPS):
            cells[i // 64, _cells(grams, lookup)] |= np.uint64(1 << i % 64)
    fill = np.array([((cells[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() for i in range(len(languages))])
    return LanguageFilters(languages, cells, fill ** LOOKUPS)


def known_shares(texts: pa.Array, filters: LanguageFilters) -> np.ndarray:
    """For each text and language the share of the text's n-grams that the language has, less chance hits."""
    grams, bounds = _grams(texts)
    inner = np.diff(bounds) - GRAM_BYTES + 1
    known = np.zeros((len(texts), len(filters.languages)))
    piece = 1 << 20
    for low in range(0, len(grams), piece):
        part = grams[low:low + piece]
        places = [_cells(part, lookup) for lookup in range(LOOKUPS)]
        starts = np.clip(bounds[:-1] - low, 0, len(part))
        ends = np.clip(bounds[:-1] + inner - low, 0, len(part))
        for i in range(len(filters.languages)):
            if i % 64 == 0:
                masks = filters.cells[i // 64][places[0]]
                for place in places[1:]:
                    masks &= filters.cells[i // 64][place]
            total = np.append(0, np.cumsum((masks >> np.uint64(i % 64)).astype(np.uint8) & 1, dtype=np.int64))
            known[:, i] += total[np.maximum(starts, ends)] - total[starts]
    share = known / np.maximum(inner, 1)[:, None]
    return np.clip((share - filters.chance) / (1 - filters.chance), 0, 1)


def predict(texts: pa.Array, filters: LanguageFilters) -> tuple[np.ndarray, np.ndarray]:
    """Each text's language and score.

    The score is the share of the text's n-grams that the language knows.  A null text, or one without any letter, is
    `und` with score 0, and so is every text if the filters know no language.  Of languages that fit equally well, the alphabetically first is taken.
    """
    shares = known_shares(texts, filters)
    letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    names = np.array([*filters.languages, UNKNOWN], object)
    best = shares.argmax(axis=1) if filters.languages else -1
    return names[np.where(letters, best, -1)], np.where(letters, shares.max(axis=1, initial=0.0), 0.0)


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """doc_id, lang_pred and score for every row, from its text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(start, 1000) for start in range(0, len(batch), 1000)):
                lang, score = predict(part["text"], shared.value)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(lang, pa.string()), pa.array(score)],
                                                 ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out() -> Column:
    """A fixed third of the documents that is kept from learning, to measure accuracy on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def keep_identified(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The rows whose text is in a language that is known well enough.  All columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(learn(docs.where(~held_out())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(start, 1000) for start in range(0, len(batch), 1000)):
                lang, score = predict(part["text"], shared.value)
                yield part.filter(pa.array((lang != UNKNOWN) & (score >= least_score)))

    return docs.mapInArrow(run, docs.schema)


def identify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents, learnt from two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    return identify(docs, learn(docs.where(~held_out()))).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
