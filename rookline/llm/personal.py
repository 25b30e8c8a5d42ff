"""Personal data: fixed patterns, and a skip-chain conditional random field for what they miss.

Patterns find e-mail and IP addresses, card and phone numbers.  Texts also repeat such data in part, or hold secrets
of no fixed form.  The field labels every item that might be one (a word with an @ or several digits).  An item's own
look and the word before it speak for a label; items that follow each other, and distant items that share their
characteristic part, share potentials, so that a document's items are labelled alike.  Messages run over all links
until the labels settle; what a pattern has found keeps its label.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.llm.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret")
LABELS = ("none", *KINDS)

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ITEM = re.compile(r"(?<!\S)\S*?[0-9@]\S*")

#: A label is believed from this probability.
CERTAIN = 0.9
ROUNDS = 10
#: Items further apart than this many characters do not follow each other.
NEAR = 40

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, from left to right for each kind."""
    spans, end, at = [], 0, 0
    for m in MAIL_HOST.finditer(text) if "@" in text else ():
        # The part before the @ starts after the last address and after any other @.
        before = text[max(end, text.rfind("@", at, m.start()) + 1, at):m.start()]
        local = len(before) - len(before.rstrip(LOCAL_PART))
        at = m.start()
        if local:
            spans.append(("email", m.start() - local, m.end()))
            end = at = m.end()
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256
                                                                   for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    return spans + [("phone", *m.span()) for m in PHONE.finditer(text) if "+" in text
                    and 9 <= sum(c.isdigit() for c in m[0]) <= 15]


def items(text: str, found: list[Span]) -> list[Span]:
    """What the field labels, in order: pattern spans, and words outside them with an @ or four digits or more."""
    taken = sorted(found, key=lambda s: s[1:])
    rest, i, last = [], 0, 0
    for m in ITEM.finditer(text):
        while i < len(taken) and taken[i][2] <= m.start():
            last, i = max(last, taken[i][2]), i + 1
        word = m[0].strip(".,;:!?\"'()[]<>*#$%&")
        start = m.start() + m[0].find(word)
        if start >= last and (i == len(taken) or taken[i][1] >= start + len(word)) and (
                "@" in word or sum(c.isdigit() for c in word) >= 4):
            rest.append(("none", start, start + len(word)))
    return sorted(taken + rest, key=lambda s: s[1:])


def looks(text: str, item: Span) -> list[str]:
    """Features of an item: its form and the last word before it."""
    word, before = text[item[1]:item[2]], re.findall(r"[^\W\d_]+", text[max(0, item[1] - 30):item[1]])
    digits = sum(c.isdigit() for c in word)
    form = re.sub("[0-9]+", "9", re.sub("[^0-9@.()+ -]+", "a", word))
    hexadecimal = len(word) >= 24 and not re.search("[^0-9a-fA-F]", word) and digits < len(word)
    return ["any", f"digits {min(digits, 20) // 3}", f"form {form[:12]}", f"hex {hexadecimal}",
            f"after {before[-1].lower() if before else ''}"]


def part_in_common(text: str, item: Span) -> str:
    """What distant mentions of the same thing share: the last seven digits, or the part before an @."""
    word = text[item[1]:item[2]].lower()
    digits = "".join(c for c in word if c.isdigit())
    return word.split("@")[0] if "@" in word else digits[-7:] if len(digits) >= 7 and digits[-7:] else word


def links(texts: list[str], found: list[list[Span]]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of items (numbered over all texts) that follow each other, and pairs that share a part: each with the
    next such item, so their number grows with the items only."""
    chain, skip, n = [], [], 0
    for text, spans in zip(texts, found):
        last: dict[str, int] = {}
        for i, span in enumerate(spans, n):
            if i > n and span[1] - spans[i - n - 1][2] <= NEAR:
                chain.append((i - 1, i))
            if (other := last.get(part := part_in_common(text, span))) is not None:
                skip.append((other, i))
            last[part] = i
        n += len(spans)
    return np.array(chain, np.int64).reshape(-1, 2), np.array(skip, np.int64).reshape(-1, 2)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


class Field:
    """The random field: weights of features and of pairs of linked labels."""

    def __init__(self, texts: list[str], found: list[list[Span]], labels: np.ndarray, steps: int = 400):
        """Learn from labelled items, by the likelihood of each label given the labels it is linked with."""
        features = [looks(t, s) for t, spans in zip(texts, found) for s in spans]
        self.names = {f: i for i, f in enumerate(sorted({f for fs in features for f in fs}))}
        self.weights = np.zeros((len(self.names), len(LABELS)))
        self.pairs = np.zeros((2, len(LABELS), len(LABELS)))
        x, known, edges = self._matrix(features), np.eye(len(LABELS))[labels], links(texts, found)
        for _ in range(steps):
            score = x @ self.weights
            for pair, edge in zip(self.pairs, edges):
                np.add.at(score, edge[:, 0], pair[:, labels[edge[:, 1]]].T)
                np.add.at(score, edge[:, 1], pair[labels[edge[:, 0]]])
            error = known - _softmax(score)
            self.weights += 2 * (x.T @ error) / len(x) * 5 - 1e-3 * self.weights
            for k, edge in enumerate(edges):
                a, b = edge.T
                self.pairs[k] += 10 * (error[a].T @ known[b] + known[a].T @ error[b]) / len(x) - 1e-3 * self.pairs[k]

    def _matrix(self, features: list[list[str]]) -> np.ndarray:
        x = np.zeros((len(features), len(self.names)))
        for row, names in zip(x, features):
            row[[self.names[f] for f in names if f in self.names]] = 1
        return x

    def beliefs(self, texts: list[str], found: list[list[Span]]) -> np.ndarray:
        """The probability of each label for each item, by passing messages along all links."""
        flat = [(t, s) for t, spans in zip(texts, found) for s in spans]
        own = np.array([self.weights[[self.names[f] for f in looks(t, s) if f in self.names]].sum(axis=0) for t, s in flat])
        given = np.array([LABELS.index(s[0]) for _, s in flat])
        own[given > 0] = np.where(np.eye(len(LABELS))[given[given > 0]] > 0, 0, -50)
        edges = links(texts, found)
        # Every link carries messages both ways.
        source, target = (np.concatenate([edges[0][:, i], edges[1][:, i], edges[0][:, 1 - i], edges[1][:, 1 - i]])
                          for i in (0, 1))
        pair = np.concatenate([np.repeat(self.pairs[[0, 1]], [len(e) for e in edges], axis=0),
                               np.repeat(self.pairs[[0, 1]].transpose(0, 2, 1), [len(e) for e in edges], axis=0)])
        back = np.roll(np.arange(len(source)), len(source) // 2)
        message = np.zeros((len(source), len(LABELS)))
        total = own.copy()
        for _ in range(ROUNDS if len(source) else 0):
            sent = total[source] - message[back]
            new = np.log(_softmax(np.logaddexp.reduce(sent[:, :, None] + pair, axis=1)) + 1e-12)
            # Half of the old message keeps loops from swinging.
            message = (message + new) / 2
            total = own.copy()
            np.add.at(total, target, message)
        return _softmax(total)


def labelled_texts(n: int = 600, seed: int = 5) -> tuple[list[str], list[list[Span]], np.ndarray]:
    """Made-up sentences with personal data, partial repeats of it and harmless numbers, to learn from."""
    r = random.Random(seed)
    number = lambda k: "".join(r.choice("0123456789") for _ in range(k))
    texts, found, labels = [], [], []
    for _ in range(n):
        phone, name = number(10), "".join(r.choice("abcdefghij") for _ in range(6))
        pieces = [(f"+1 ({phone[:3]}) {phone[3:6]}-{phone[6:]}", None)] if r.random() < 0.6 else []
        pieces += [(f"{phone[:3]}-{phone[3:6]}-{phone[6:]}", "phone")] * bool(pieces)
        pieces += [(f"{name}@mail.example.com", None), (f"{name}@mail", "email")] if r.random() < 0.5 else []
        key = "".join(r.choice("0123456789abcdef") for _ in range(r.choice((32, 40, 64))))
        pieces += [(f"{r.choice(('token', 'key', 'secret', 'password'))} = \"{key}\"", "secret")] if r.random() < 0.5 else []
        pieces += [(number(r.choice((4, 5, 8, 10, 16, 16, 16))), "none") for _ in range(r.randint(1, 3))]
        pieces += [(f"{number(3)}-{number(3)}-{number(4)}", "none")] * (r.random() < 0.5)
        r.shuffle(pieces)
        text, wanted = "", []
        for piece, label in pieces:
            text += " ".join(r.choice(("the", "of", "in", "der", "la", "que", "and")) for _ in range(r.randint(1, 12))) + " "
            wanted.append((len(text), len(text) + len(piece), label))
            text += piece + " "
        spans = items(text, pattern_spans(text))
        texts.append(text)
        found.append(spans)
        for kind, start, _ in spans:
            label = next(w[2] for w in wanted if w[0] <= start < w[1])
            labels.append(LABELS.index(kind if kind != "none" else label or "none"))
    return texts, found, np.array(labels)


@lru_cache(1)
def trained_field() -> Field:
    return Field(*labelled_texts())


def personal_spans(texts: list[str], field: Field) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans found by patterns and all spans, by kind and start."""
    order = lambda s: (KINDS.index(s[0]), s[1])
    base = [sorted(pattern_spans(t), key=order) if re.search("[0-9@]", t) else [] for t in texts]
    some = [(t, s) for t, b in zip(texts, base) for s in [items(t, b) if re.search("[0-9@]", t) else []]]
    more: list[list[Span]] = [list(b) for b in base]
    busy = [i for i, (_, spans) in enumerate(some) if any(s[0] == "none" for s in spans)]
    if busy:
        found = [some[i][1] for i in busy]
        beliefs = iter(field.beliefs([texts[i] for i in busy], found))
        for i, spans in zip(busy, found):
            for span, belief in zip(spans, beliefs):
                if span[0] == "none" and belief[1:].max() >= CERTAIN:
                    more[i].append((KINDS[int(belief[1:].argmax())], *span[1:]))
            more[i].sort(key=order)
    return list(zip(base, more))


def find_personal(docs: DataFrame) -> DataFrame:
    """doc_id with `base`, the spans of the patterns, and `spans`, all spans: arrays of kind, start and end.

    Places count characters, the end is exclusive.  Null and empty texts have none.  Other columns are not read.
    """
    field = docs.sparkSession.sparkContext.broadcast(trained_field())
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                found = personal_spans([t or "" for t in part["text"].to_pylist()], field.value)
                spans = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in f[i]] for f in found], kind) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *spans], ["doc_id", "base", "spans"])

    span = "array<struct<kind: string, start: bigint, end: bigint>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, base {span}, spans {span}")


def find_personal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: numbers by kind, and the places as text."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = find_personal(read_table(spark, data_dir, "documents"))
    numbers = map(number, KINDS[:4])
    return found.select("doc_id", *numbers, F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
