"""Removal of passages that an earlier document has too.

A window is a run of 50 words.  Equal windows share their smallest piece (the run of 25 words inside them with the
smallest hash), so a piece stands for all windows it is the smallest of.  Every partition counts pieces in a count-min
sketch; merged, the sketches never count too low, so a window whose piece counts once is in no other document.  Only
the others are grouped, exactly, by 128 bits of their content.  Grouping finds each window's first document and sends
that document, and no other, word of it: every other document drops the windows it was sent no word of.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.llm.tables import read_table
from rookline.llm.words import inside, mix, ngram_hashes, text_bytes, word_hashes

WINDOW_WORDS = 50
#: Counters in each of the sketch's rows.  One bit of each is broadcast: 8 MB a row, whatever the size of the corpus.
#: A corpus of far more pieces fills the counters, so that more windows are grouped; what is removed stays the same.
COUNTERS = 1 << 26
ROWS = 2

BITMAP = 1 << 15
#: Rows without an id count as one document after all others.
NO_ID = 2 ** 63 - 1


def _windows(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the number of words before each text, the places of windows and each window's smallest piece."""
    words, bounds = word_hashes(texts)
    places = inside(bounds, window)
    piece = (window + 1) // 2
    least, width, span = ngram_hashes(words, piece), 1, window - piece + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return words, bounds, places, np.minimum(least[places], least[places + span - width])


def _cells(pieces: np.ndarray, row: int, counters: int) -> np.ndarray:
    return (mix(pieces + np.uint64(row)) % np.uint64(counters)).astype(np.int64) + row * counters


def _count(window: int, counters: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, bounds, places, pieces = _windows(batch["text"], window)
            new = np.ones(len(places), bool)
            owner = np.searchsorted(bounds, places, "right")
            new[1:] = (pieces[1:] != pieces[:-1]) | (owner[1:] != owner[:-1])
            for row in range(ROWS):
                cells, counts = np.unique(_cells(pieces[new], row, counters), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts)], ["cell", "n"])
    return run


def repeated_cells(docs: DataFrame, window: int, counters: int) -> np.ndarray:
    """One bit for each counter of the merged sketch: whether it is over 1."""
    cells = docs.select("text").mapInArrow(_count(window, counters), "cell long, n long")
    bitmaps = (cells.groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1")
               .groupBy(F.floor(F.col("cell") / BITMAP).alias("part"))
               .agg(F.bitmap_construct_agg(F.col("cell") % BITMAP).alias("bits")))
    bits = np.zeros(-(-ROWS * counters // BITMAP) * BITMAP // 8, np.uint8)
    for part, held in bitmaps.collect():
        bits[part * BITMAP // 8:][:len(held)] = np.frombuffer(held, np.uint8)
    return bits


def _suspects(texts: pa.Array, window: int, counters: int, bits: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the number of words before each text, and the places and hashes of windows that may repeat."""
    words, bounds, places, pieces = _windows(texts, window)
    for row in range(ROWS):
        cells = _cells(pieces, row, counters)
        kept = (bits[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1
        places, pieces = places[kept], pieces[kept]
    return words, bounds, places, ngram_hashes(words, window)[places] if len(places) else pieces


def _firsts(window: int, counters: int, sketch):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds, places, hashes = _suspects(batch["text"], window, counters, sketch.value)
            more = ngram_hashes(mix(words + np.uint64(1)), window)[places] if len(places) else hashes
            ids = pc.fill_null(batch["doc_id"], NO_ID).to_numpy()
            owner = ids[np.searchsorted(bounds, places, "right") - 1]
            order = np.lexsort((owner, more, hashes))
            hashes, more, owner = hashes[order], more[order], owner[order]
            new = np.ones(len(order), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (more[1:] != more[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(x[new]) for x in (hashes.view(np.int64), more.view(np.int64),
                                                                         owner)], ["hash", "more", "owner"])
    return run


def _strip(window: int, counters: int, sketch):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, bounds, places, hashes = _suspects(batch["text"], window, counters, sketch.value)
            own = batch["own"]
            counts = pc.fill_null(pc.list_value_length(own), 0).to_numpy()
            held = own.flatten().to_numpy().view(np.uint64)
            # A window belongs to its document if the pair of text and hash was sent.
            sent = mix(np.repeat(np.arange(len(counts), dtype=np.uint64), counts)) ^ held
            owner = np.searchsorted(bounds, places, "right") - 1
            places = places[~np.isin(mix(owner.astype(np.uint64)) ^ hashes, sent)]
            change = np.bincount(places, minlength=int(bounds[-1]) + 1)[:int(bounds[-1]) + 1]
            change -= np.append(np.zeros(window, np.int64), change)[:len(change)]
            gone = np.cumsum(change)[:int(bounds[-1])] > 0
            removed = np.diff(np.append(0, np.cumsum(gone))[bounds])

            data, starts = text_bytes(batch["text"])
            texts = []
            for i in range(len(batch)):
                words = data[starts[i]:starts[i + 1]].tobytes().split()
                if removed[i]:
                    words = [w for w, g in zip(words, gone[bounds[i]:bounds[i + 1]].tolist()) if not g]
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(bounds)), pa.array(removed), pa.array(texts, pa.binary()).cast("string")],
                ["doc_id", "n_words", "n_removed", "text"])
    return run


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, counters: int = COUNTERS) -> DataFrame:
    """Every document's doc_id, n_words, n_removed and the text that stays, its words joined by single spaces.

    A word goes if it lies in a window whose words also start somewhere in a document with a smaller doc_id; windows
    are taken from the texts as they came.  A null text has no words.  Rows that share an id count as one document,
    and rows without an id count as one that comes after all others.  Other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, window, counters))
    firsts = docs.mapInArrow(_firsts(window, counters, sketch), "hash long, more long, owner long")
    own = (firsts.groupBy("hash", "more").agg(F.min("owner").alias("owner"))
           .groupBy("owner").agg(F.collect_list("hash").alias("own")))
    joined = docs.join(own, F.coalesce(docs["doc_id"], F.lit(NO_ID)) == own["owner"], "left").drop("owner")
    return joined.mapInArrow(_strip(window, counters, sketch), "doc_id long, n_words long, n_removed long, text string")


def drop_repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents without passages that earlier ones have, as a digest of each text."""
    kept = drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
