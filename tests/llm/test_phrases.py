"""Collocations against counting every phrase."""

import random
import re
from collections import Counter

import pytest

from rookline.llm.phrases import collocations


def by_counting(rows, least, top):
    counts, words = Counter(), Counter()
    for _, text, lang, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            run = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(run)
            counts.update((lang or "und", tuple(run[i:i + n])) for n in range(1, 6) for i in range(len(run) - n + 1))
    found = {key: n for key, n in counts.items() if len(key[1]) > 1 and n >= least}
    result = []
    for (lang, phrase), a in found.items():
        if any(n >= a and len(p) > len(phrase) and any(p[i:i + len(phrase)] == phrase for i in range(len(p)))
               for (other, p), n in found.items() if other == lang):
            continue
        cut = min((1000 * a * words[lang] // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k)
                  for k in range(1, len(phrase)))
        result.append((lang, -cut[0], -a, " ".join(phrase).encode(), counts[lang, phrase[:cut[1]]], counts[lang, phrase[cut[1]:]]))
    ranked, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(result):
        rank[lang] += 1
        if rank[lang] <= top:
            ranked.append((lang, rank[lang], phrase.decode(), -a, left, right, words[lang], -score))
    return ranked


@pytest.fixture(scope="module")
def rows():
    # Made-up texts of few words, so that phrases repeat, with odd white space and marks.
    r = random.Random(2)
    vocabulary = ["a", "B", "ab", "é", "日本", "x y", "C'", "d-", "\x0e", "ZZ"]
    fixed = ["new york city hall", "Ab é 日本", "a a a a a a a"]
    rows = []
    for i in range(300):
        parts = [r.choice(fixed) if r.random() < 0.2 else r.choice(vocabulary) for _ in range(r.randint(0, 60))]
        text = "".join(p + r.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", " ?! "]) for p in parts)
        rows.append((r.choice([i, i, i, None, 7]), text, r.choice(["en", "de", None]), "x"))
    return rows + [(1, None, "en", "x"), (2, "", None, None), (3, "lone words " * 30_000, "fr", "x"), rows[0], rows[0]]


def test_collocations_equal_counting_every_phrase(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string").repartition(5)
    for least, top in ((20, 2000), (5, 30)):
        expected = by_counting(rows, least, top)
        assert len(expected) > 20
        assert sorted(map(tuple, collocations(docs, least, top).collect())) == sorted(expected)


def test_collisions_are_found_and_counted_again(spark, rows):
    docs = spark.createDataFrame(rows[:150], "doc_id long, text string, lang string, phrase string")
    assert sorted(map(tuple, collocations(docs, 5, 50, first_bits=6).collect())) == sorted(by_counting(rows[:150], 5, 50))


def test_an_empty_table_has_no_collocations(spark):
    assert collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []
