"""Language, quality, personal data, page texts and mixing, on made-up rows and held-out accuracy."""

import os
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rookline.llm import language, mixing, pages, personal, quality


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))


def test_languages_of_held_out_documents(documents):
    filters = language.learn(documents.where(~language.held_out()))
    found = language.identify(documents, filters).join(documents.drop("text"), "doc_id").where(language.held_out())
    right, total = found.agg(F.sum(F.when(F.col("lang") == F.col("lang_pred"), 1).otherwise(0)), F.count("*")).first()
    assert total > 200 and right / total > 0.97


def test_texts_without_letters_have_no_language(spark, documents):
    filters = language.learn(documents)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !? 34"), (None, "the of and that"), (5, "a")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in language.identify(odd, filters).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 3)] == ["und"] * 3
    assert found[None]["lang_pred"] == "en" and all(0 <= r["score"] <= 1 for r in found.values())
    assert language.identify(odd.limit(0), filters).count() == 0


def test_more_languages_than_bits_in_a_word(spark):
    # Made-up languages, each with words of its own.
    r = random.Random(5)
    rows = []
    for i in range(130):
        words = ["".join(r.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) for _ in range(20)]
        rows += [(3 * i + k, " ".join(r.choice(words) for _ in range(60)), f"l{i}") for k in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, language.learn(docs)).collect()}
    assert found == {i: lang for i, _, lang in rows}


def test_languages_of_empty_and_unlabelled_tables(spark, documents, tmp_path):
    unlabelled = documents.limit(20).withColumn("lang", F.lit(None).cast("string"))
    for name, docs, rows in (("empty", documents.limit(0), 0), ("unlabelled", unlabelled, 20)):
        docs.write.parquet(str(tmp_path / name / "documents.parquet"))
        found = language.identify_job(spark, str(tmp_path / name)).collect()
        assert [(r["lang_pred"], r["score"]) for r in found] == [("und", 0.0)] * rows
        kept = corpus_pipeline.identify_language(spark, docs, str(tmp_path / name))
        assert kept.columns == docs.columns and kept.count() == 0


def test_quality_counts_equal_a_plain_count_and_order_does_not_matter(spark):
    good = " ".join(f"word{'abcdefgh'[i % 8]}{'ijklmnop'[i // 8]}" for i in range(64))
    texts = [None, "", "few words", good, good.upper(), "same line here\n" * 40, good.replace(" ", " | "), f"{good}\n\n{good}\n é\t"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    found = sorted(quality.judge_quality(docs).collect())
    for row, text in zip(found, texts):
        w, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), [x for x in (text or "").split("\n") if x.strip()]
        runs = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + k for i in range(len(w) - 2) for k in range(3) if runs[tuple(w[i:i + 3])] > 1}
        assert tuple(row)[1:6] == (len(w), sum(map(len, w)), sum(w_ in "#*$%&|<>" for w_ in text or ""),
                                   len(lines) - len(set(lines)), len(repeated))
    assert [r["kept"] for r in found] == [False, False, False, True, False, False, False, False]
    assert sorted(quality.judge_quality(docs, rules=quality.RULES[::-1]).collect()) == found


def test_patterns_and_the_field(spark):
    # Made-up personal data.
    text = "Call +1 (702) 555-0742 or mail a.b@mail.example.com from 10.0.0.255, card 4111 1111 1111 1111. Later 702-555-0742."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "10.0.0.256 in 2024, no 305-222-1111, " + "1" * 20_000)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in personal.find_personal(docs).collect()}
    base = {s["kind"]: text[s["start"]:s["end"]] for s in found[1]["base"]}
    assert base == {"phone": "+1 (702) 555-0742", "email": "a.b@mail.example.com", "ip": "10.0.0.255", "card": "4111 1111 1111 1111"}
    more = [s for s in found[1]["spans"] if s not in found[1]["base"]]
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in more] == [("phone", "702-555-0742")]
    assert found[2]["spans"] == found[3]["spans"] == []


def test_numbers_and_places_of_all_documents(spark, data_root):
    row = personal.find_personal_job(spark, os.path.join(data_root, "sf0.01")).agg(
        F.count("*"), F.sum("n_email"), F.sum("n_phone"), F.max(F.length("base_sha256")), F.count_if(F.col("spans") != "")).first()
    assert row[0] == 1000 and row[1] > 0 and row[2] > 0 and row[3] == 64 and row[4] >= max(row[1], row[2]) / 10


def test_field_labels_held_out_items():
    texts, found, labels = personal.labelled_texts(200, seed=99)
    assert (personal.trained_field().beliefs(texts, found).argmax(axis=1) == labels).mean() > 0.97


def test_main_text_of_pages(spark):
    page = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/>Home</a><li><a href=/>News</a></ul></nav>
        <div class="cookie notice"><p>We use cookies.</p></div><article><h1>A  &amp; B</h1><p>First <b>bold</b>\n text.<p>Second.<script>"</p>"</script></article>
        <section class=comments><p>Nice article!</p><p>I agree.</p></section><footer>&copy; us</footer>"""
    rows = [(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "<p", "x"), (4, "u", "<article><p>Only this", "x")]
    found = {r["page_id"]: r["text"] for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert found == {1: "A & B\nFirst bold text.\nSecond.", 2: "", 3: "", 4: "Only this"}


@pytest.mark.parametrize("page, texts", [
    ("<head><title>T</title><article><p>Text", ["Text"]),
    ("<head><meta charset=utf-8><title>T</title>Text <b>goes</b> on", ["Text goes on"]),
    ("<head><noscript><link rel=x><body><p>Text", ["Text"]),
    ("<nav><button>Menu</nav><article><p>Text", ["Text"]),
    ("<nav><noscript>Menu</nav><p>Text", ["Text"]),
    ("<nav><a href=/><svg><path d=M0></a> Home</nav><p>Text", ["Home", "Text"]),
    ("<body><button>Menu<article><p>Text <button>Share</button> goes on</article>", ["Text goes on"]),
    ("<table><tr><td><select><option>A<option>B<td>Text</table>", ["Text"]),
    ("<p>Some <span><svg><text>x</text></span> text", ["Some text"]),
    ("<p>Some <button><div>x</div><p>y</button>text<noscript><p>z</noscript> here<script><p>", ["Some text here"]),
])
def test_hidden_elements_without_end_tag_hide_no_more_than_their_own_text(page, texts):
    assert [b.text for b in pages.PageTree(page).blocks if b.tag == "text"] == texts


ARTICLE = ["Storm hits coast", "The storm reached the coast on Monday and left many homes without power for hours.",
           "Crews worked through the night to repair the lines, the mayor said.", "Schools stay closed."]
STORY = f"<h1>{ARTICLE[0]}</h1>" + "".join(f"<p>{x}</p>" for x in ARTICLE[1:])
#: Made-up remarks of readers.
REMARKS = "<div><b>Ann</b><p>What a night, we had no light until six.</p></div><div><b>Bo</b><p>Thanks to the crews!</p></div>"
LINKS = [f"<a href=/>{x}</a>" for x in ("Home", "News", "Sport")]


@pytest.mark.parametrize("page", [
    f"<div class=story>{STORY}</div><div id='disqus_thread'>{REMARKS}</div>",
    f"<article>{STORY}</article><div class='kommentare'>{REMARKS}</div>",
    f"<article>{STORY}</article><div class='stimmenliste'>{REMARKS}</div>",
    f"<table><tr><td width=150>{'<br>'.join(LINKS)}</td><td>{STORY}</td></tr></table>",
    f"<div class='zqx'>{' | '.join(LINKS)}</div><div class='wvu'>{STORY}</div>",
])
def test_remarks_and_menus_go_whatever_they_are_called(page):
    assert pages.main_text(f"<body>{page}</body>", pages.trained_model()).split("\n") == ARTICLE


@pytest.mark.parametrize("piece", ["<a ", "</div>", "<a x='", "<!--", "<script>", "<li><center>", "<button>", "<p <p"])
def test_broken_pages_take_no_longer_than_others(piece):
    start = time.perf_counter()
    assert pages.main_text(piece * (1_000_000 // len(piece)), pages.trained_model()) == ""
    assert time.perf_counter() - start < 30


def test_blocks_of_held_out_layouts():
    model, right, total = pages.trained_model(), 0, 0
    for blocks, labels in pages.labelled_pages(150, seed=42):
        for block, label, chance in zip(blocks, labels, model.probabilities(blocks)):
            right, total = right + (block.tag == "text" and (chance > 0.5) == (label == pages.CONTENT)), total + (block.tag == "text")
    # Some layouts hold nothing that tells the article from its surroundings.
    assert right / total > 0.87


def test_mix_follows_the_weights_and_the_poisson_distribution(spark):
    docs = spark.range(40_000).selectExpr("id as doc_id", "'t' as text", "if(id % 100 = 0, 'small', 'large') as source", "1 as copy")
    mixed = mixing.mix_sources(docs, {"small": 0.5, "large": 0.5})
    assert mixed.columns == ["doc_id", "text", "source", "copy"]
    found = {r["source"]: r for r in mixed.groupBy("source", "doc_id").count().groupBy("source")
             .agg(F.sum("count").alias("n"), F.variance("count").alias("variance")).collect()}
    assert all(abs(r["n"] - 20_000) < 700 for r in found.values())
    assert 38 < found["small"]["variance"] < 63
    assert sorted(mixed.limit(50).collect()) == sorted(mixing.mix_sources(docs, {"small": 0.5, "large": 0.5}).limit(50).collect())
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_pipeline_keeps_one_of_each_text(spark, documents):
    docs = documents.unionByName(documents.limit(50)).unionByName(documents.limit(1).selectExpr(
        "doc_id", "cast(null as string) as text", "lang", "source", "n_chars"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        before, docs = docs, stage(spark, docs, "")
        assert docs.columns == before.columns
    assert docs.count() == docs.select("text").distinct().count() == 915
