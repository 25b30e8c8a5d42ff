"""Quality rules as a short-circuit cascade.

A document passes if no rule rejects it, so rules may run in any order and stop at the first that rejects.  Each rule is
tried on a sample first; those that reject most for the time they take then run first, and later rules see only the
documents that are left.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from rookline.llm.tables import read_table
from rookline.llm.words import WHITE, inside, mix, ngram_hashes, text_bytes, word_hashes

#: Rules are timed on this many documents at most.  Their order changes the time taken, never the result.
SAMPLE_DOCS = 500

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

#: A rule gets texts and their counts and says which documents it rejects.
Rule = Callable[[pa.Array, dict[str, np.ndarray]], np.ndarray]


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(marks, dtype=np.int64))[bounds])


def counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """What each text is made of: words, their characters, symbols, repeated lines and words in repeated runs."""
    data, bounds = text_bytes(texts)
    words, firsts = word_hashes(texts)
    runs, places = ngram_hashes(words, 3), inside(firsts, 3)
    owner = np.searchsorted(firsts, places, "right")
    _, which, often = np.unique(runs[places] ^ mix(owner.astype(np.uint64)), return_inverse=True, return_counts=True)
    repeated = np.zeros(len(words), bool)
    for i in range(3):
        repeated[places[often[which] > 1] + i] = True
    lines = [[x for x in data[a:b].tobytes().split(b"\n") if x.strip()] for a, b in zip(bounds[:-1], bounds[1:])]
    return {"n_words": np.diff(firsts),
            "word_chars": _per_text(~WHITE[data] & (data & 0xC0 != 0x80), bounds),
            "n_symbols": _per_text(SYMBOLS[data], bounds),
            "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
            "n_repeat_words": _per_text(repeated, firsts)}


def too_many_symbols(_: pa.Array, n: dict[str, np.ndarray]) -> np.ndarray:
    """Over one symbol for ten words."""
    return 10 * n["n_symbols"] > n["n_words"]


def odd_word_length(_: pa.Array, n: dict[str, np.ndarray]) -> np.ndarray:
    """Words of less than 3 or more than 12 characters on average."""
    return (n["word_chars"] < 3 * n["n_words"]) | (n["word_chars"] > 12 * n["n_words"])


def repeated_lines(texts: pa.Array, n: dict[str, np.ndarray]) -> np.ndarray:
    """Over half of the lines are copies of earlier ones."""
    return 2 * n["n_dup_lines"] > (pc.count_substring(texts, "\n").to_numpy() + 1)


def shouting(texts: pa.Array, _: dict[str, np.ndarray]) -> np.ndarray:
    """Over half of the letters are capitals."""
    lowered = pc.utf8_lower(texts)
    capitals, small = (pc.count_substring_regex(x, r"\p{Lu}").to_numpy() for x in (texts, lowered))
    letters = pc.count_substring_regex(lowered, r"\p{L}").to_numpy()
    return 2 * (capitals - small) > letters


def few_letters(texts: pa.Array, n: dict[str, np.ndarray]) -> np.ndarray:
    """Under seven characters in ten are letters."""
    return 10 * pc.count_substring_regex(texts, r"\p{L}").to_numpy() < 7 * n["word_chars"]


RULES: tuple[Rule, ...] = (few_letters, shouting, repeated_lines, odd_word_length, too_many_symbols)


def base_failed(n: dict[str, np.ndarray]) -> np.ndarray:
    """Under 50 words, or over half of the words in runs of three that come twice or more."""
    return (n["n_words"] < 50) | (2 * n["n_repeat_words"] > n["n_words"])


def _rejected(rule: Rule, texts: pa.Array, n: dict[str, np.ndarray], left: np.ndarray) -> np.ndarray:
    return rule(texts.take(pa.array(left)), {k: v[left] for k, v in n.items()})


def order_rules(sample: pa.Array, rules: tuple[Rule, ...] = RULES) -> list[Rule]:
    """The rules by documents rejected for the time taken, the best first."""
    n, everything = counts(sample), np.arange(len(sample))

    def worth(rule: Rule) -> float:
        start = time.perf_counter()
        rejected = _rejected(rule, sample, n, everything).mean() if len(sample) else 0.0
        return rejected / (time.perf_counter() - start)

    return sorted(rules, key=worth, reverse=True)


def passes(texts: pa.Array, n: dict[str, np.ndarray], rules: list[Rule]) -> np.ndarray:
    """Which texts no rule rejects; each rule sees only what the rules before it left."""
    left = np.flatnonzero(~base_failed(n))
    for rule in rules:
        if len(left):
            left = left[~_rejected(rule, texts, n, left)]
    kept = np.zeros(len(texts), bool)
    kept[left] = True
    return kept


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Every document's counts, whether it fails the base rules, and whether it is kept.

    A null text counts as empty and fails.  An empty table gives an empty result.  Other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    sample = pa.array([r["text"] or "" for r in docs.select("text").limit(sample_docs).collect()], pa.large_string())
    ordered = order_rules(sample, rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                texts = pc.fill_null(part["text"].cast(pa.large_string()), "")
                n = counts(texts)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *map(pa.array, n.values()), pa.array(base_failed(n)), pa.array(passes(texts, n, ordered))],
                    ["doc_id", *n, "base_failed", "kept"])

    return docs.mapInArrow(run, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                "n_repeat_words long, base_failed boolean, kept boolean")


def judge_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    return judge_quality(read_table(spark, data_dir, "documents"))
