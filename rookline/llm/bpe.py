"""Byte-pair encoding and decoding: propose greedily, verify pairs, merge only what fails.

Cutting a word into its longest known tokens is fast and usually what merging gives.  It is exactly what merging gives
if no two adjacent tokens would have joined across their border at some point of the merging.  That depends on the two
tokens alone, so all pairs of a batch are tested together, and only words with a failing pair are merged step by step.
"""

from __future__ import annotations

import heapq
import itertools
import json
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.llm.tables import read_table

#: Encoded words that a Python worker remembers at most, and the characters in them.
REMEMBERED, REMEMBERED_CHARACTERS = 250_000, 1 << 21
#: Texts and token lists are converted in parts of about this many bytes, so that a worker never holds a whole batch as
#: Python objects; a longer one is a part of its own.
PART_BYTES = 1 << 20

#: How byte-level vocabularies cut a text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Quicker cuts that no word of the pattern above crosses: runs of Latin letters, other runs between white space.
CHUNK = re.compile(r" ?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]++(?![^\x00-\x7F])"
                   r"| ?[^SPACE]+|[SPACE]+(?![^SPACE])|[SPACE]+"
                   .replace("SPACE", r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"))

NEVER = 1 << 40


def byte_characters() -> str:
    """The printable character that stands for each byte in the vocabulary: the byte's own, if it has a visible one,
    else the next free one from U+0100 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    free = iter(range(256, 512))
    return "".join(chr(b if b in own else next(free)) for b in range(256))


class BytePairs:
    """A byte-level vocabulary with its merges, from the text of a tokenizer file."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.special_cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        vocabulary, merges = model["model"]["vocab"], model["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        characters = byte_characters()
        self.to_characters = str.maketrans({chr(b): c for b, c in enumerate(characters)})
        to_byte = {c: b for b, c in enumerate(characters)}

        size = max([*vocabulary.values(), *self.special.values()]) + 1
        self.bytes_of = [b""] * size
        for token, i in vocabulary.items():
            self.bytes_of[i] = bytes(to_byte[c] for c in token) if all(c in to_byte for c in token) else token.encode()
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()

        self.ranks = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(merges)}
        self.size = size
        # For each token the two it is merged from and when; single bytes are there from the start.
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.made = np.full(size, -1, np.int64)
        for (a, b), (rank, whole) in self.ranks.items():
            if self.made[whole] < 0:
                self.left[whole], self.right[whole], self.made[whole] = a, b, rank
        keys = np.array([a * size + b for a, b in self.ranks], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], np.array([r for r, _ in self.ranks.values()], np.int64)[order]

        # A token may be proposed if merging its own bytes gives it.
        merged = np.flatnonzero(self.made >= 0)
        usable = np.zeros(size, bool)
        usable[[vocabulary[c] for c in characters if c in vocabulary]] = True
        whole = np.zeros(size, bool)
        whole[merged] = ~self.joined(self.left[merged], self.right[merged], self.made[merged])
        for i in merged[np.argsort(self.made[merged])]:
            usable[i] = whole[i] and usable[self.left[i]] and usable[self.right[i]]
        self.longest = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            if usable[i]:
                self.longest.add_word(token, i)
        self.longest.make_automaton()
        self.single = {c: vocabulary[c] for c in characters if c in vocabulary}
        self.known: dict[str, bytes] = {}
        self.known_characters = 0

    def joined(self, left: np.ndarray, right: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether merging the bytes of both tokens joins something across their border before the time `until`.

        Looks back from the finished tokens: undoes the latest merge at the border, again and again, and asks each
        time whether the two parts there would have been merged before that.
        """
        found = np.zeros(len(left), bool)
        at = np.arange(len(left))
        until = np.broadcast_to(np.asarray(until, np.int64), left.shape)
        tie = np.zeros(len(left), bool)
        while len(at):
            keys = left * self.size + right
            place = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            rank = np.where(self.pair_keys[place] == keys, self.pair_ranks[place], NEVER)
            # Of two equal merges the one further left comes first.
            hit = (rank < until) | (tie & (rank == until))
            found[at[hit]] = True
            tie = self.made[right] >= self.made[left]
            until = np.where(tie, self.made[right], self.made[left])
            more = ~hit & (until >= 0)
            left, right = np.where(tie, left, self.right[left])[more], np.where(tie, self.left[right], right)[more]
            at, until, tie = at[more], until[more], tie[more]
        return found

    def merge(self, word: str) -> list[int]:
        """The tokens of one word by merging, the lowest rank first and the leftmost of equal ones."""
        tokens = [self.single[c] for c in word]
        before, after = list(range(-1, len(tokens) - 1)), list(range(1, len(tokens) + 1))
        waiting = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(tokens) and (pair := self.ranks.get((tokens[i], tokens[after[i]]))):
                heapq.heappush(waiting, (pair[0], i, tokens[i], tokens[after[i]], pair[1]))

        for i in range(len(tokens) - 1):
            offer(i)
        while waiting:
            _, i, a, b, whole = heapq.heappop(waiting)
            j = after[i]
            if tokens[i] != a or j >= len(tokens) or tokens[j] != b:
                continue
            tokens[i], tokens[j], after[i] = whole, -1, after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [t for t in tokens if t >= 0]

    def characters(self, word: str) -> str:
        """A word in the vocabulary's characters."""
        return (word if word.isascii() else word.encode().decode("latin-1")).translate(self.to_characters)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The packed tokens of each word (given in the vocabulary's characters, not empty)."""
        ends = np.cumsum([len(w) + 1 for w in words])
        found = np.array([x for pair in self.longest.iter_long("\n".join(words)) for x in pair], np.int64)
        stop, token = found[::2], found[1::2]
        word = np.searchsorted(ends, stop, "right")
        inner = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(token[inner] * self.size + token[inner + 1], return_inverse=True)
        failed = np.zeros(len(words), bool)
        failed[word[inner[self.joined(pairs // self.size, pairs % self.size)[which]]]] = True
        cuts = (4 * np.searchsorted(word, np.arange(len(words) + 1))).tolist()
        packed = token.astype("<u4").tobytes()
        return [np.array(self.merge(w), "<u4").tobytes() if f else packed[a:b]
                for w, f, a, b in zip(words, failed.tolist(), cuts, cuts[1:])]

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks of text and remember them."""
        whole = [c for c in chunks if c.isalpha() or c[0] == " " and c[1:].isalpha()]
        cut = {c: WORD.findall(c) for c in chunks.difference(whole)}
        words = list({w for ws in cut.values() for w in ws}.union(whole))
        tokens = dict(zip(words, self.encode_words([self.characters(w) for w in words])))
        self.known.update((c, tokens[c]) for c in whole)
        self.known.update((c, b"".join(map(tokens.__getitem__, ws))) for c, ws in cut.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text as little-endian unsigned 32-bit integers.  Special tokens are found in it."""
        out = []
        for start in range(0, len(texts), 500):
            parts = [self.special_cut.split(t) if self.special_cut and any(s in t for s in self.special) else [t]
                     for t in texts[start:start + 500]]
            chunks = [[[p] if p in self.special else CHUNK.findall(p) for p in ps] for ps in parts]
            used = {c for ps in chunks for p in ps for c in p}.difference(self.special)
            new = used - self.known.keys()
            if (len(self.known) + len(new) > REMEMBERED
                    or self.known_characters + sum(map(len, new)) > REMEMBERED_CHARACTERS):
                self.known.clear()
                self.known_characters = 0
                new = used
            if new:
                self.learn(new)
                self.known_characters += sum(map(len, new))
            special = {t: np.array([i], "<u4").tobytes() for t, i in self.special.items()}
            for ps in chunks:
                out.append(b"".join(special.get(p[0]) or b"".join(map(self.known.__getitem__, p)) for p in ps if p))
        return out

    def decode(self, ids: bytes) -> str:
        """The text of token ids, special tokens included; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


_LOADED: dict[int, BytePairs] = {}


def _loaded(definition) -> BytePairs:
    """The vocabulary of a broadcast tokenizer file, built once in each Python worker."""
    key = hash(definition.value)
    if key not in _LOADED:
        _LOADED[key] = BytePairs(definition.value)
    return _LOADED[key]


def _share(spark: SparkSession, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about PART_BYTES in the first column each."""
    bounds = np.append(0, np.cumsum(pc.fill_null(pc.binary_length(batch[0]), 0).to_numpy(zero_copy_only=False).astype(np.int64)))
    start = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + PART_BYTES, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def _replaced(docs: DataFrame, source: str, target: str, kind: str, convert) -> DataFrame:
    """docs with the column `source` turned into `target` by a function of lists."""
    docs = docs.select(source, *(c for c in docs.columns if c not in (source, target)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in itertools.chain.from_iterable(map(_parts, batches)):
            new = pa.array(convert(batch[0].to_pylist()), pa.binary() if kind == "binary" else pa.string())
            yield pa.RecordBatch.from_arrays([new, *batch.columns[1:]], [target, *batch.schema.names[1:]])

    rest = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema[1:]]
    return docs.mapInArrow(run, ", ".join([f"{target} {kind}", *rest]))


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace `text` by `ids`, its tokens as little-endian unsigned 32-bit integers.

    Gives the ids that the vocabulary's merges define, without added start or end tokens.  A null text counts as
    empty and has no tokens.  All other columns stay, but for one that is named `ids` already.
    """
    shared = _share(docs.sparkSession, tokenizer_file)
    return _replaced(docs, "text", "ids", "binary", lambda texts: _loaded(shared).encode([t or "" for t in texts]))


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace `ids` by the `text` they stand for, special tokens included.  Null ids give an empty text."""
    shared = _share(encoded.sparkSession, tokenizer_file)
    return _replaced(encoded, "ids", "text", "string", lambda ids: [_loaded(shared).decode(i or b"") for i in ids])


def token_digests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents; digests of both results show that nothing is lost on the way."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_file)
    encoded = encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                             F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return decode(encoded, tokenizer_file).select("doc_id", "n_tokens", "ids_sha256",
                                                  F.sha2("text", 256).alias("decoded_sha256"))
