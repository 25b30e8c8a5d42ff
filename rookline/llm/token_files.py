"""Token ids in compressed files that single documents can be read from.

A file holds one zstandard frame for each document, then a skippable frame with the documents' ids and, at the end, a
skippable frame with the seek table of the public seekable format: each frame's compressed and full size and the
checksum of its content.  Any zstandard tool can decompress a whole file; a reader that wants one document looks it up
in the tables and reads and decompresses its frame only.
"""

from __future__ import annotations

import itertools
import os
import re
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from rookline.llm.bpe import byte_characters
from rookline.llm.tables import read_table
from rookline.llm.words import split_words, text_bytes
from rookline.session import new_work_dir

PLAIN = re.compile("[A-Za-zß-öø-ÿ]+")

SEEK_TABLE, SEEK_FOOTER, DOCUMENT_IDS = 0x184D2A5E, 0x8F92EAB1, 0x184D2A50
HAS_CHECKSUMS = 0x80

#: Encoded words that a Python worker remembers at most.
REMEMBERED = 3_000_000


class WordTokens:
    """Encodes texts word by word, with a tokenizer that drops case and white space and cuts letters from marks.

    For such a tokenizer the tokens of a text are those of its words in a row.  Each different word is encoded once
    and remembered by its hash; all words of a batch are then looked up together.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.characters = dict(enumerate(byte_characters()))
        self._forget()

    def _forget(self) -> None:
        """Start with one made-up entry, so that look-ups always find a place."""
        self.hashes, self.counts, self.starts = np.full(1, 2 ** 64 - 1, np.uint64), np.zeros(1, np.int64), np.zeros(1, np.int64)
        self.tokens = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        if len(self.hashes) + len(words) > REMEMBERED:
            self._forget()
        # The model itself takes words that need no more than lower case; whole encodings take three times as long.
        found = [[t.id for t in self.model.tokenize(w.lower().encode().decode("latin-1").translate(self.characters))]
                 if PLAIN.fullmatch(w) else self.tokenizer.encode(w, add_special_tokens=False).ids for w in words]
        counts = np.array([len(f) for f in found], np.int64)
        starts = len(self.tokens) + np.cumsum(counts) - counts
        self.tokens = np.append(self.tokens, np.array(list(itertools.chain.from_iterable(found)), np.uint32))
        hashes = np.append(self.hashes, hashes)
        known = np.argsort(hashes)
        self.hashes, self.counts, self.starts = (hashes[known], np.append(self.counts, counts)[known],
                                                 np.append(self.starts, starts)[known])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The token ids of each text."""
        data, bounds = text_bytes(texts)
        raw = data.tobytes()
        lowered = raw.lower()
        # The names of special tokens are the one thing whose case matters.
        fold_case = not any(s.lower().encode() in lowered for s in self.special)
        hashes, starts = split_words(data, bounds, fold_case, cut_marks=True)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        new = self._places(distinct) < 0
        if len(self.hashes) + new.sum() > REMEMBERED:
            new[:] = True
        if new.any():
            ends = np.append(starts[1:], len(raw))
            self._learn(distinct[new], [raw[starts[i]:ends[i]].rstrip(b" \t\n\v\f\r").decode() for i in first[new]])
        place = self._places(distinct)[which]
        counts = self.counts[place]
        ends = np.append(0, np.cumsum(counts))
        ids = self.tokens[np.repeat(self.starts[place] - ends[:-1], counts) + np.arange(ends[-1])]
        return np.split(ids, ends[np.searchsorted(starts, bounds[1:-1])]) if len(texts) else []

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        """Where known words are, or -1."""
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[place] == hashes, place, -1)


def _storage(path: str) -> tuple[FileSystem, str]:
    """The file system of a path, also where Spark and Arrow call it by different names."""
    path = re.sub("^s3[an]://", "s3://", path)
    return FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{os.path.abspath(path)}")


def write_file(path: str, documents: Iterator[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write documents given as (id, packed token ids); returns how many documents and tokens.

    The file appears under its name only when it is complete, so a repeated task replaces it as a whole.
    """
    storage, name = _storage(path)
    storage.create_dir(os.path.dirname(name), recursive=True)
    compressor = zstandard.ZstdCompressor(level=3)
    seek, ids, tokens = [], [], 0
    with storage.open_output_stream(part := f"{name}.{uuid.uuid4().hex}") as out:
        for doc_id, content in documents:
            out.write(frame := compressor.compress(content))
            seek.append(struct.pack("<III", len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
            ids.append(doc_id)
            tokens += len(content) // 4
        known = np.array([i is not None for i in ids], bool)
        table = compressor.compress(known.tobytes() + np.array([i or 0 for i in ids], "<i8").tobytes())
        out.write(struct.pack("<II", DOCUMENT_IDS, len(table)) + table)
        footer = struct.pack("<IBI", len(seek), HAS_CHECKSUMS, SEEK_FOOTER)
        out.write(struct.pack("<II", SEEK_TABLE, 12 * len(seek) + len(footer)) + b"".join(seek) + footer)
    storage.move(part, name)
    return len(ids), tokens


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str):
        storage, name = _storage(path)
        self.file = storage.open_input_file(name)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEK_FOOTER:
            raise ValueError(f"{path} has no seek table")
        table = np.frombuffer(self.file.read_at(12 * count, size - 9 - 12 * count), "<u4").reshape(-1, 3)
        self.sizes, self.checksums = table[:, :2].astype(np.int64), table[:, 2]
        self.starts = np.append(0, np.cumsum(self.sizes[:, 0]))
        start = int(self.starts[-1]) + 8
        ids = zstandard.decompress(self.file.read_at(size - 17 - 12 * count - start, start))
        self.ids = [i if k else None for k, i in zip(np.frombuffer(ids, bool, count),
                                                     np.frombuffer(ids, "<i8", count, count).tolist())]

    def read(self, i: int) -> bytes:
        """The packed token ids of the i-th document."""
        return self.read_run(i, i + 1)[0]

    def read_run(self, first: int, end: int) -> list[bytes]:
        """The packed token ids of documents that follow each other, with one request to the storage."""
        start = int(self.starts[first])
        frames = memoryview(self.file.read_at(int(self.starts[end]) - start, start))
        contents = []
        for i in range(first, end):
            frame = frames[int(self.starts[i]) - start:int(self.starts[i + 1]) - start]
            contents.append(content := zstandard.decompress(frame) if self.sizes[i, 1] else b"")
            if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != self.checksums[i]:
                raise ValueError(f"document {self.ids[i]} is damaged")
        return contents


_LOADED: dict[int, WordTokens] = {}


def _loaded(definition) -> WordTokens:
    """The encoder of a broadcast tokenizer file; it and the words it knows stay in the Python worker."""
    key = hash(definition.value)
    if key not in _LOADED:
        _LOADED[key] = WordTokens(definition.value)
    return _LOADED[key]


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int) -> DataFrame:
    """Encode all texts and write them to `folder` in ascending doc_id order, a file for each part of that order.

    The tokenizer must drop case and white space and cut letters from other characters.  end_id is added to each document.  A
    null text has the end id only; rows without an id come first.  Returns the table of files: path, n_docs, n_tokens
    and start, the number of tokens in the files before it.  folder must be on storage that all executors share.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _loaded(shared)
        documents = ((i, np.append(ids, end_id).astype("<u4").tobytes())
                     for batch in batches for start in range(0, len(batch), 2000)
                     for part in [batch.slice(start, 2000)]
                     for i, ids in zip(part["doc_id"].to_pylist(), words.encode(part["text"])))
        first = next(documents, None)
        if first is not None:
            part = TaskContext.get().partitionId()
            path = f"{folder}/part-{part:06d}.zst"
            counts = write_file(path, itertools.chain([first], documents))
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_docs": counts[0], "n_tokens": counts[1]}])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(run, "part long, path string, n_docs long, n_tokens long").collect()
    files.sort(key=lambda f: f.part)
    starts = itertools.accumulate((f.n_tokens for f in files), initial=0)
    return spark.createDataFrame([(f.path, f.n_docs, f.n_tokens, s) for f, s in zip(files, starts)],
                                 "path string, n_docs long, n_tokens long, start long")


def read_tokens(files: DataFrame) -> DataFrame:
    """All documents of a table of files: doc_id, start (the number of tokens before the document) and packed ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                file = TokenFile(path)
                for low in range(0, len(file.ids), 500):
                    ids = file.ids[low:low + 500]
                    content = file.read_run(low, low + len(ids))
                    ends = start + np.cumsum([len(c) // 4 for c in content])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, pa.int64()), pa.array(np.append(start, ends[:-1])), pa.array(content, pa.binary())],
                        ["doc_id", "start", "ids"])
                    start = int(ends[-1])

    return files.select("path", "start").repartition(max(1, files.count())).mapInArrow(
        run, "doc_id long, start long, ids binary")


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokens of all documents to files, read them back and give each document's place and checksum."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_tokens(read_table(spark, data_dir, "documents"), tokenizer_file, new_work_dir(spark, "tokens"), end_id=1)
    return read_tokens(files).selectExpr("doc_id", "start", "length(ids) div 4 as n_tokens", "crc32(ids) as ids_crc32")
