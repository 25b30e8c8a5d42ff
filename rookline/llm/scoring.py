"""How likely texts are, by mixing the predictions of several contexts bit by bit.

A text's characters are written in prefix codes, and every bit is predicted.  Three contexts are hashed to counters of the
bits that followed them in the training texts: the last two characters, the last four, and the word so far.  Each gives the log
odds of the next bit; their weighted sum, squashed, is its probability.  How sure the longest context is picks the set of
weights.  A last table refines the result by what came of similar predictions.  Codes, counters, weights and that table are
learnt from all training texts: tasks count what occurs in theirs, and the sums have a fixed size.  Most characters occur
again and again in the same contexts; a task works out the bits of such a character once for all places where it came.

Beside it stands a base score that knows single words only.  The counts of frequent words are at hand in every task; those
of all others stay a distributed table.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.llm.tables import read_table, stored
from rookline.llm.words import LOWER, WHITE, mix, text_bytes, word_hashes

#: Hashed counters of each context, as a power of two, and counters that travel together.
CELL_BITS, PART = 20, 1 << 14
CONTEXTS = 3
#: Texts are taken in slices of about this many bytes, whose arrays fit the processor's cache; longer texts are slices
#: of their own.
SLICE_BYTES = 1 << 16
#: About so many characters are searched for equal ones at a time.
TOGETHER = 1 << 20
#: Log odds are kept in steps of a twelfth.
STEPS = 12.0
#: The end of a text, and what stands before its start; no character contains this byte.
END, BEFORE = 255, 4
#: Words that make up at least one in so many are known to every task; there are at most as many of them.
FREQUENT = 1 << 19


def _code_tree(counts: list[int]) -> list[list[tuple[int, int]]]:
    """For each byte the way to it in a tree where frequent bytes are near: the nodes passed and the bit at each."""
    heap = [(n, byte, byte) for byte, n in enumerate(counts)]
    heapq.heapify(heap)
    parts = {byte: [byte] for byte in range(256)}
    ways: list[list[tuple[int, int]]] = [[] for _ in counts]
    for node in range(256, 511):
        merged, total = [], 0
        for bit in (0, 1):
            n, _, part = heapq.heappop(heap)
            total += n
            merged += parts[part]
            for byte in parts.pop(part):
                ways[byte].append((node, bit))
        parts[node] = merged
        heapq.heappush(heap, (total, node, node))
    return [way[::-1] for way in ways]


class BitCode:
    """Prefix codes for bytes, one for each byte before: what often follows it takes few bits."""

    def __init__(self, data: np.ndarray):
        """Learn how often bytes follow each other in `data`, or take a table of these counts."""
        if data.ndim == 1:
            data = np.bincount(data[:-1].astype(np.int64) << 8 | data[1:], minlength=1 << 16).reshape(256, 256)
        pairs, often = data, data.sum(axis=0)
        usual, steps = _code_tree((16 * often + 1).tolist()), []
        for before in range(256):
            # A byte that was hardly seen has the code of all bytes.
            steps += usual if often[before] < 16 else _code_tree((pairs[before] * 1024 + often + 1).tolist())
        self.lengths = np.array([len(way) for way in steps])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bits = np.array([bit for way in steps for _, bit in way])
        nodes = np.array([node for way in steps for node, _ in way], np.uint64)
        #: Scatters the bits of one context over the counters.
        nodes += np.repeat(np.arange(1 << 16, dtype=np.uint64) >> np.uint64(8) << np.uint64(9), self.lengths)
        self.places = (mix(nodes) >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one line of bytes, the places in it that are coded, the byte before and the byte at each, and the first
    coded place of each text, counted among these."""
    data, bounds = text_bytes(texts)
    sizes = np.diff(bounds)
    # Every text stands behind some ends and before one, so that it begins like all others.
    line = np.full(len(data) + (BEFORE + 1) * len(sizes), END, np.uint8)
    shift = np.repeat(BEFORE + (BEFORE + 1) * np.arange(len(sizes)), sizes)
    line[np.arange(len(data)) + shift] = LOWER[data]
    coded = np.ones(len(line), bool)
    first = bounds[:-1] + (BEFORE + 1) * np.arange(len(sizes))
    coded[(first[:, None] + np.arange(BEFORE)).ravel()] = False
    coded = np.flatnonzero(coded)
    return line, coded, line[coded - 1].astype(np.int64) << 8 | line[coded], bounds[:-1] + np.arange(len(sizes))


def _hashed(context: np.ndarray, factor: int) -> np.ndarray:
    x = (context ^ context >> np.uint32(15)) * np.uint32(factor)
    return (x ^ x >> np.uint32(13)) * np.uint32(0x27D4EB2F) >> np.uint32(32 - CELL_BITS)


def _characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every coded character in one number with all that its contexts see, and the first character of each text.

    From the top: the hash of the word so far, the four characters before, the character."""
    line, coded, symbols, first = _symbols(texts)
    # The word so far is the sum of its characters, each times a weight for its place.
    n = len(line)
    apart = WHITE[line] | (line == END)
    start = np.maximum.accumulate(np.where(apart, np.arange(n) + 1, 0))
    place = np.arange(n) - start + apart
    sums = np.zeros(n + 1, np.uint32)
    np.cumsum((line + np.uint32(1)) * _PLACE_WEIGHTS[place & 63], out=sums[1:], dtype=np.uint32)
    before = np.append(0, start[:-1]) if n else start
    word = _hashed(sums[:-1] - sums[before], 0xC2B2AE35)
    characters = word[coded].astype(np.int64) << 40 | symbols
    for back in (2, 3, 4):
        characters |= line[coded - back].astype(np.int64) << 8 * back
    return characters, first


def _distinct(texts: Iterator[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The different characters of many texts, as `_characters` gives them, and how often each came."""
    held: list[np.ndarray] = []
    for last, part in itertools.chain(((False, part) for part in texts), [(True, None)]):
        if not last:
            held.append(_characters(part)[0])
        if held and (last or sum(map(len, held)) >= TOGETHER):
            found, times = np.unique(np.concatenate(held), return_counts=True)
            held = []
            for i in range(0, len(found), SLICE_BYTES):
                yield found[i:i + SLICE_BYTES], times[i:i + SLICE_BYTES]


class Bits:
    """The bits of some texts or single characters, each with the counters that its contexts point at."""

    def __init__(self, of: pa.Array | np.ndarray, code: BitCode):
        """`of` holds texts, or characters as `_characters` gives them."""
        characters, first = (of, np.arange(len(of))) if isinstance(of, np.ndarray) else _characters(of)
        symbols = characters & 0xFFFF
        lengths = code.lengths[symbols]
        ends = np.cumsum(lengths)
        begins = np.zeros(ends[-1] if len(ends) else 0, np.int8)
        begins[ends[:-1]] = 1
        self.symbol = np.cumsum(begins, dtype=np.int64)
        entry = np.take(code.starts[symbols] - ends + lengths, self.symbol)
        entry += np.arange(len(entry))
        self.bits, self.places = np.take(code.bits, entry), np.take(code.places, entry)
        four = (characters >> 8).astype(np.uint32)
        self.contexts = [_hashed(four & np.uint32(0xFFFF), 0x9E3779B1).astype(np.int64),
                         _hashed(four, 0x85EBCA6B).astype(np.int64), characters >> 40]
        #: The number of bits before each text or character, and of all.
        self.bounds = np.append((ends - lengths)[first], len(entry))

    def cells(self, context: int) -> np.ndarray:
        return np.take(self.contexts[context], self.symbol) ^ self.places


_PLACE_WEIGHTS = (mix(np.arange(1, 65, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about `size` bytes of text each."""
    _, bounds = text_bytes(batch["text"])
    start = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def _summed(docs: DataFrame, size: int, count: Callable[[Iterator[pa.Array], np.ndarray], None]) -> np.ndarray:
    """A table of `size` numbers to which `count` adds what it finds in texts, summed over all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.uint32)
        count((part["text"] for part in itertools.chain.from_iterable(map(slices, batches))), held)
        parts = held.reshape(-1, 2 * PART)
        for i in np.flatnonzero(parts.any(axis=1)).tolist():
            yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([parts[i].tobytes()], pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"]):
                counts = np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
                sums[part] = sums[part] + counts if part in sums else counts
        for part, counts in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([counts.tobytes()], pa.binary())], ["part", "counts"])

    schema = "part long, counts binary"
    total = np.zeros((size // (2 * PART), 2 * PART), np.int64)
    for part, counts in docs.select("text").mapInArrow(run, schema).repartition("part").mapInArrow(add, schema).toLocalIterator():
        total[part] = np.frombuffer(counts, np.int64)
    return total.ravel()


def count_pairs(docs: DataFrame) -> np.ndarray:
    """How often each byte follows each other one, over all texts and their ends: byte before x byte."""
    def count(texts: Iterator[pa.Array], held: np.ndarray) -> None:
        for part in texts:
            held += np.bincount(_symbols(part)[2], minlength=1 << 16).astype(np.uint32)

    return _summed(docs, 1 << 16, count).reshape(256, 256)


def count_bits(docs: DataFrame, code: BitCode) -> np.ndarray:
    """How often a 0 and a 1 followed each counter's contexts, over all texts: contexts x counters x 2."""
    shared = docs.sparkSession.sparkContext.broadcast(code)

    def count(texts: Iterator[pa.Array], held: np.ndarray) -> None:
        for characters, times in _distinct(texts):
            bits = Bits(characters, shared.value)
            times = np.take(times.astype(np.uint32), bits.symbol)
            for context, counters in enumerate(held.reshape(CONTEXTS, -1)):
                np.add.at(counters, bits.cells(context) << 1 | bits.bits, times)

    return _summed(docs, CONTEXTS << CELL_BITS + 1, count).reshape(CONTEXTS, 1 << CELL_BITS, 2)


def count_predictions(docs: DataFrame, code: BitCode, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What came of the contexts' predictions, over all bits of all texts.

    Each context's log odds fall into GRADES.  Returns how often a 0 and a 1 came with each combination of grades (grade of
    the first, second and third context x 2) and the mean log odds of each context's grades.  Each bit is predicted from
    counters that do not count it itself."""
    grades, means = [], []
    for context, (zeros, ones) in enumerate(counts.transpose(0, 2, 1)):
        odds = np.stack([_log_odds(np.maximum(zeros - 1, 0), ones), _log_odds(zeros, np.maximum(ones - 1, 0))], axis=1).ravel()
        grade, often = _GRADE[odds.view(np.uint8)], counts[context].ravel()
        means.append(np.bincount(grade, often * odds.astype(float), GRADES) / np.maximum(np.bincount(grade, often, GRADES), 1))
        grades.append((grade << 11 - 5 * context).astype(np.uint16))
    shared = docs.sparkSession.sparkContext.broadcast((code, grades))

    def count(texts: Iterator[pa.Array], held: np.ndarray) -> None:
        code, grades = shared.value
        for characters, times in _distinct(texts):
            bits = Bits(characters, code)
            came = bits.bits.astype(np.uint16)
            for context in range(CONTEXTS):
                came |= np.take(grades[context], bits.cells(context) << 1 | bits.bits)
            held += np.bincount(came, np.take(times.astype(float), bits.symbol), len(held)).astype(np.uint32)

    return _summed(docs, 2 * GRADES ** CONTEXTS, count).reshape(*[GRADES] * CONTEXTS, 2), np.stack(means)


def _log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(STEPS * np.log((ones + 0.3) / (zeros + 0.3))), -127, 127).astype(np.int8)


#: Which set of weights a bit gets, by the log odds that its longest context gives.
_SURENESS = np.digitize(np.abs(np.arange(256).astype(np.uint8).view(np.int8).astype(int)), (1, 16, 32, 60)).astype(np.int64)
SETS = int(_SURENESS.max()) + 1
#: Mixed log odds fall in steps of an eighth from -12 to 12.
LEVELS = 193
#: Log odds of one context in coarse grades, which never cross the bounds between sets of weights.
GRADES = 32
_GRADE = np.arange(256).astype(np.uint8).view(np.int8).astype(int)
_GRADE = 16 + np.sign(_GRADE) * np.digitize(np.abs(_GRADE), (1, 4, 8, 12, 16, 21, 26, 32, 38, 45, 52, 60, 72, 86, 104))


class MixingModel:
    """Counters turned to log odds, the weights that mix them, and what the mixed odds have come to mean."""

    def __init__(self, code: BitCode, counts: np.ndarray, came: np.ndarray, means: np.ndarray):
        """`came` and `means` are what `count_predictions` found for these counts."""
        self.code = code
        self.odds = [_log_odds(counts[c, :, 0], counts[c, :, 1]) for c in range(CONTEXTS)]
        self.weights = np.zeros((SETS, CONTEXTS), np.float32)
        #: The log10 probability of a 0 and of a 1, by set and level.
        self.chances = np.zeros((SETS, LEVELS, 2), np.float32)
        odds = np.stack(np.meshgrid(*means, indexing="ij"), axis=-1)
        which = np.zeros(GRADES, int)
        which[_GRADE] = _SURENESS
        for s in range(SETS):
            held = came[:, which == s].reshape(-1, 2)
            x = odds[:, which == s].reshape(-1, CONTEXTS)[held.any(axis=1)]
            held = held[held.any(axis=1)]
            self.weights[s] = _fit(x / STEPS, held) / STEPS
            self.chances[s] = _refine(x @ self.weights[s], held)
        self.chances = self.chances.ravel()

    def score(self, texts: pa.Array) -> np.ndarray:
        """The log10 probability of each text; there must be one at least."""
        parts = [_characters(part["text"]) for part in slices(pa.record_batch([texts], ["text"]))]
        found, which = np.unique(np.concatenate([characters for characters, _ in parts]), return_inverse=True)
        scores = np.concatenate([self._scores(found[i:i + SLICE_BYTES]) for i in range(0, len(found), SLICE_BYTES)])
        before = itertools.accumulate((len(characters) for characters, _ in parts), initial=0)
        return np.add.reduceat(scores[which], np.concatenate([first + n for (_, first), n in zip(parts, before)]))

    def _scores(self, characters: np.ndarray) -> np.ndarray:
        bits = Bits(characters, self.code)
        odds = [np.take(self.odds[c], bits.cells(c)) for c in range(CONTEXTS)]
        longest = odds[1].view(np.uint8).astype(np.int64)
        mixed = sum(np.take(self.weights[_SURENESS, c], longest) * odds[c] for c in range(CONTEXTS))
        came = np.take(self.chances, 2 * (_level(mixed) + np.take(LEVELS * _SURENESS, longest)) + bits.bits)
        return np.add.reduceat(came, bits.bounds[:-1], dtype=np.float64)


def _fit(odds: np.ndarray, came: np.ndarray) -> np.ndarray:
    """The weights under which the 0s and 1s that came with these log odds are likeliest.

    They are drawn a little to one half each, which decides where nothing came."""
    usual = np.full(CONTEXTS, 0.5)

    def cost(weights: np.ndarray) -> float:
        mixed = odds @ weights
        return (came[:, 0] * np.logaddexp(0, mixed) + came[:, 1] * np.logaddexp(0, -mixed)).sum() + 5 * ((weights - usual) ** 2).sum()

    weights, total = usual, came.sum(axis=1)
    for _ in range(50):
        chance = _squash(odds @ weights)
        slope = odds.T @ (came[:, 1] - total * chance) - 10 * (weights - usual)
        bend = (odds.T * (total * chance * (1 - chance))) @ odds + 10 * np.eye(CONTEXTS)
        step = np.linalg.solve(bend, slope)
        while np.abs(step).max() > 1e-6 and cost(weights + step) > cost(weights):
            step = step / 2
        if np.abs(step).max() <= 1e-6:
            break
        weights = weights + step
    return weights


def _refine(mixed: np.ndarray, came: np.ndarray) -> np.ndarray:
    """The log10 probability of a 0 and a 1 at each level: what it says, corrected by what came at levels near it."""
    says = np.linspace(-12, 12, LEVELS)
    chance = np.stack([_squash(-says), _squash(says)], axis=1)
    near = np.maximum(1 - np.abs(says[:, None] - says) / 0.75, 0)
    level, own = _level(mixed), np.stack([_squash(-mixed), _squash(mixed)], axis=1) * came.sum(axis=1, keepdims=True)
    found, expected = (near @ np.stack([np.bincount(level, n[:, bit], LEVELS) for bit in (0, 1)], axis=1) for n in (came, own))
    # Every level begins as what it says, with the weight of some bits.
    chance = chance * (found + 20 * chance) / (expected + 20 * chance)
    return np.log10(chance / chance.sum(axis=1, keepdims=True))


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _level(mixed: np.ndarray) -> np.ndarray:
    return (np.clip(mixed, -12, 12) * np.float32(8) + np.float32(96.5)).astype(np.int64)


def train(docs: DataFrame) -> MixingModel:
    """A model of all texts of docs, each read whole."""
    code = BitCode(count_pairs(docs))
    counts = count_bits(docs, code)
    return MixingModel(code, counts, *count_predictions(docs, code, counts))


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all texts: word (its hash) and c."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 4000):
                words, counts = np.unique(word_hashes(batch["text"].slice(start, 4000), fold_case=True)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "c"])

    return stored(docs.select("text").mapInArrow(run, "word long, c long").groupBy("word").agg(F.sum("c").alias("c")), "words")


def _counted(owner: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different words of each owner, and how often each occurs there."""
    order = np.lexsort((words, owner))
    owner, words = owner[order], words[order]
    last = np.flatnonzero(np.append((owner[1:] != owner[:-1]) | (words[1:] != words[:-1]), [True] * (len(words) > 0)))
    return owner[last], words[last], np.diff(last, prepend=-1)


def held_out() -> Column:
    """A fixed tenth of the documents that nothing is learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))


def score_texts(docs: DataFrame) -> DataFrame:
    """Every text's likelihood: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Nothing is learnt from the documents held out.  Tokens are the lower-cased (A to Z) words and one end for each text.
    base_score is the log10 probability of the tokens by their frequency in training, where n_known of them occur;
    score is that of the whole text, character by character, by the mixing model.

    A null text counts as empty.  Rows without an id are learnt from.  Repeated rows get equal scores.  Other columns are
    not read.  An empty table gives an empty result; without training texts every token is unknown.
    """
    docs = docs.select("doc_id", "text")
    training = docs.where(~held_out())
    counts = count_words(training)
    ends = training.count()
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    total, distinct = total + ends, distinct + (ends > 0)
    below = total + 0.1 * (distinct + 1)
    frequent = counts.where(F.col("c") * FREQUENT >= total).orderBy("word").toPandas() if ends else None
    known = (frequent["word"].to_numpy(), frequent["c"].to_numpy()) if ends else (np.zeros(0, np.int64),) * 2
    shared = docs.sparkSession.sparkContext.broadcast((train(training), *known))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, words, often = shared.value
        for part in (part for batch in batches for part in slices(batch, TOGETHER)):
            hashes, bounds = word_hashes(part["text"], fold_case=True)
            hashes = hashes.view(np.int64)
            owner = np.repeat(np.arange(len(part)), np.diff(bounds))
            place = np.minimum(np.searchsorted(words, hashes), max(len(words) - 1, 0))
            found = words[place] == hashes if len(words) else np.zeros(len(hashes), bool)
            base = np.bincount(owner[found], np.log10((often[place[found]] + 0.1) / below), len(part))
            base = base + math.log10((ends + 0.1) / below)
            keys = part["key"].to_numpy()
            rows = [pa.array(keys), pa.array(keys), pa.array(np.zeros(len(part), np.int32)), part["doc_id"],
                    pa.array(np.diff(bounds) + 1), pa.array(np.bincount(owner[found], minlength=len(part)) + (ends > 0)),
                    pa.array(base), pa.array(model.score(part["text"]))]
            yield pa.RecordBatch.from_arrays(rows, names)
            # Rare words look up their count in the distributed table.
            owner, hashes, times = _counted(owner[~found], hashes[~found])
            nothing = [pa.nulls(len(owner), column.type) for column in rows[3:]]
            yield pa.RecordBatch.from_arrays([pa.array(keys[owner]), pa.array(hashes), pa.array(times.astype(np.int32)),
                                              *nothing], names)

    names = ["key", "word", "times", "doc_id", "n_tokens", "n_known", "base", "score"]
    scored = docs.withColumn("key", F.xxhash64("doc_id", "text")).mapInArrow(
        run, "key long, word long, times int, doc_id long, n_tokens long, n_known long, base double, score double")
    looked_up = scored.join(counts, "word", "left")
    log = F.log10((F.coalesce("c", F.lit(0)) + 0.1) / F.lit(below))
    # Repeated rows share a key, and their rare words have come once for each.
    texts = looked_up.groupBy("key").agg(
        F.count("n_tokens").alias("rows"), F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"),
        F.max("n_known").alias("n_known"), F.max("base").alias("base"), F.max("score").alias("score"),
        F.sum(F.when(F.col("c").isNotNull(), F.col("times")).otherwise(0)).alias("known"), F.sum(F.col("times") * log).alias("rare"))
    return texts.select(
        "doc_id", held_out().alias("held_out"), "n_tokens", (F.col("n_known") + F.expr("known div rows")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + F.col("rare") / F.col("rows")).alias("base_score"),
        "score", F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("row")).drop("row")


def score_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likelihood of all documents, learnt from nine tenths of them."""
    return score_texts(read_table(spark, data_dir, "documents"))
