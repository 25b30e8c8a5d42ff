"""Encoding, decoding and token files against the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from rookline.llm import bpe, token_files

#: Made-up texts, some of them odd on purpose.
ODD = ["", " ", " a  b\n\n c\t\td ", "x <|endoftext|> y<|endoftext|><|ENDOFTEXT|>", "a" * 3000, "'s it's 'll don't're 123 4.5",
       "日本語テキスト 한국어 ไทย", "x y\x1c z\x85q", "\x01", "é é ́a 🎉🎉 🏳️‍🌈", "the. a.b a., ..x x.. zé."]


@pytest.fixture(scope="module")
def texts():
    r = random.Random(8)
    return ODD + ["".join(r.choice("aabetnisT  '\n.,013éß日🎉=-") for _ in range(r.randint(1, 60))) for _ in range(2000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, f"n{i}") for i, t in enumerate(texts)] + [(None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def test_byte_pairs_equal_the_library_and_decode_to_the_text(docs, texts, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    encoded = bpe.encode(docs, path)
    ids = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in encoded.collect()}
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert ids == {None: [], **{i * 3: e for i, e in enumerate(expected)}}
    decoded = {r["doc_id"]: r["text"] for r in bpe.decode(encoded, path).collect()}
    assert decoded == {None: "", **{i * 3: library.decode(e, skip_special_tokens=False) for i, e in enumerate(expected)}}


def test_greedy_proposals_need_merging_only_where_pairs_fail(tokenizers_dir):
    with open(os.path.join(tokenizers_dir, "byte_bpe_50k.json"), encoding="utf-8") as f:
        pairs = bpe.BytePairs(f.read())
    r = random.Random(1)
    words = ["".join(r.choice("aeinrsth") for _ in range(r.randint(1, 12))) for _ in range(3000)]
    by_merging = [np.array(pairs.merge(w), "<u4").tobytes() for w in words]
    merged = []
    pairs.merge = lambda w, merge=pairs.merge: merged.append(w) or merge(w)
    assert pairs.encode_words(words) == by_merging
    assert 0 < len(merged) < len(words)


def test_token_files_hold_all_documents_in_order(docs, texts, tokenizers_dir, tmp_path):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    files = token_files.write_tokens(docs, path, str(tmp_path / "tokens"), end_id=1).collect()
    found = token_files.read_tokens(docs.sparkSession.createDataFrame(files)).collect()
    start, expected = 1, [(None, 0, [1])]
    for i, e in enumerate(Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)):
        expected.append((i * 3, start, e.ids + [1]))
        start += len(e.ids) + 1
    got = [(r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in found]
    assert sorted(got, key=lambda x: x[1]) == expected


def test_one_document_is_read_alone_and_damage_is_found(tmp_path):
    path = str(tmp_path / "some.zst")
    contents = [np.arange(n, dtype="<u4").tobytes() for n in (5, 0, 70_000, 3)]
    assert token_files.write_file(path, zip((1, 2, None, 9), contents)) == (4, 70_008)
    file = token_files.TokenFile(path)
    assert file.ids == [1, 2, None, 9]
    assert [file.read(i) for i in (3, 0, 2, 1)] == [contents[i] for i in (3, 0, 2, 1)]
    with open(path, "rb") as f:
        raw = bytearray(f.read())
    whole = zstandard.ZstdDecompressor().stream_reader(bytes(raw), read_across_frames=True).read()
    assert zlib.crc32(whole) == zlib.crc32(b"".join(contents))
    raw[int(file.starts[3]) + 8] ^= 1
    with open(path, "wb") as f:
        f.write(raw)
    with pytest.raises((ValueError, zstandard.ZstdError)):
        token_files.TokenFile(path).read(3)


def test_object_storage_goes_by_sparks_name_too():
    storage, name = token_files._storage("s3a://some-bucket/tokens/part-0.zst?region=us-east-1")
    assert storage.type_name == "s3" and name == "some-bucket/tokens/part-0.zst"


def test_remembered_words_are_bounded_by_their_characters(tokenizers_dir, monkeypatch):
    with open(os.path.join(tokenizers_dir, "byte_bpe_50k.json"), encoding="utf-8") as f:
        pairs = bpe.BytePairs(f.read())
    monkeypatch.setattr(bpe, "REMEMBERED_CHARACTERS", 300, raising=False)
    for letter in "abcdef":
        pairs.encode([letter * 200])
        assert sum(map(len, pairs.known)) <= 300
