"""Round trips of token ids through files."""

from __future__ import annotations

import dataclasses
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarry.llm import token_files
from tests.llm.rows import no_documents, odd_documents, prose

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_files_hold_the_ids_of_whole_texts(spark, scratch):
    extra = [(40, "It's <|endoftext|> 'S <|ENDOFTEXT|> a\vb\fc\x1cd á ́ x y"), (41, "Straße, 12.5%!! ΣΣ İ"), (42, "İ. ß, a., b.. c,. d., , . .. IT's. The the THE. ², a<|endoftext|>, 中. a.b. don't, ٣,")]
    docs = odd_documents(spark).select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    token_files.write_token_files(docs, f"{scratch}/ids", FILE, 2)
    rows = token_files.read_token_files(spark, f"{scratch}/ids").orderBy("position").collect()
    plain = Tokenizer.from_file(FILE)
    expected = [(r["doc_id"], plain.encode(r["text"] or "", add_special_tokens=False).ids + [2]) for r in docs.collect()]
    expected.sort(key=lambda x: (x[0] is not None, x[0]))
    assert [(r["id"], r["ids"]) for r in rows] == expected

    index = token_files.token_index(token_files.read_token_files(spark, f"{scratch}/ids")).orderBy("start").collect()
    start = 0
    for row, (doc, ids) in zip(index, expected, strict=True):
        assert (row["id"], row["start"], row["n_tokens"]) == (doc, start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


@pytest.fixture(scope="module")
def cache():
    with open(FILE, encoding="utf-8") as f:
        return token_files.PieceCache(f.read())


PLAIN = Tokenizer.from_file(FILE)


def plain_ids(texts: list[str]) -> list[list[int]]:
    return [PLAIN.encode(text, add_special_tokens=False).ids + [2] for text in texts]


def test_a_small_memory_gives_the_same_ids(cache, monkeypatch):
    monkeypatch.setattr(cache, "most", 6)
    texts = ["one two three four", "", "two five two", "six one 12 a-b", "two five"]
    for some in [texts, texts[::-1], texts[2:], texts]:
        assert cache.encode(pa.array(some, pa.string()), 2).to_pylist() == plain_ids(some)


def test_equal_hashes_of_different_pieces_do_no_harm(cache, monkeypatch):
    split = token_files.split_words
    monkeypatch.setattr(token_files, "split_words", lambda *args: dataclasses.replace(words := split(*args), hashes=words.hashes % np.uint64(5)))
    texts = ["one two three four", "seven words that surely share some hashes"]
    assert token_files.PieceCache(cache.tokenizer.to_str()).encode(pa.array(texts), 2).to_pylist() == plain_ids(texts)


def test_a_long_text_is_encoded_in_parts(cache, monkeypatch):
    monkeypatch.setattr(token_files, "SLICE_BYTES", 50)
    for text in [prose(4, 300), "x" * 300, " ".join(["é" * 60] * 5) + " ", "", " "]:
        assert cache.encode_long(pa.array([text]), 2).to_pylist() == plain_ids([text])


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from("aAbsStTdD'’.,-12 \n\t\r|<>_é́ßİΣς٣中\u00a0\u2028\x1c²"), st.characters(exclude_categories=["Cs"])), max_size=30), max_size=4))
def test_any_text_has_the_ids_of_the_plain_tokenizer(cache, texts):
    assert cache.encode(pa.array(texts, pa.string()), 2).to_pylist() == plain_ids(texts)


def test_some_documents_are_read_by_metadata(spark, scratch):
    token_files.write_token_files(odd_documents(spark), f"{scratch}/ids", FILE, 2)
    some = token_files.read_token_files(spark, f"{scratch}/ids").where("id = 5")
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,5)]" in some._jdf.queryExecution().toString()
    assert some.count() == 1


def test_copies_are_spread_in_random_order(spark, scratch):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(100) for _ in range(3)], "doc_id long, text string").repartition(4)
    token_files.write_token_files(docs, f"{scratch}/ids", FILE, 2, by_id=False)
    order = [r["id"] for r in token_files.read_token_files(spark, f"{scratch}/ids").orderBy("position").collect()]
    assert sorted(order) == [i for i in range(100) for _ in range(3)]
    assert sum(a == b for a, b in zip(order, order[1:])) < 15


def test_empty_table(spark, scratch):
    token_files.write_token_files(no_documents(spark), f"{scratch}/ids", FILE, 2)
    assert token_files.token_index(token_files.read_token_files(spark, f"{scratch}/ids")).count() == 0
