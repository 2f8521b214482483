"""Byte-level BPE against the tiktoken library."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from obsmart.llm import byte_bpe

# Made-up texts: contractions, several scripts, signs, odd white space, a run without any, an empty and a missing text.
TEXTS = [
    "I'll say it's 12,5% -- don't!", " \n\n  two  blanks \t", "日本語の文章、です。naïve Ĳssel", "a\x1cb a\x85b a　b x́", "🙂🙃 ok", "ab" * 500, "", None,
    "don't 'tis O'Neill's", "don't 'tis O'Neill's",
]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def spec(ranks):
    return byte_bpe.tokenizer_json(ranks)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_places_and_round_trip(spark, spec, library):
    # Columns named like the operator's own stay the row's.
    docs = spark.createDataFrame([(n, t, "x", 1) for n, t in enumerate(TEXTS)], "doc_id int, text string, row string, token_ids int")
    encoded = byte_bpe.encode(docs, spec)
    for r in encoded.collect():
        text = r.row.text or ""
        assert r.token_ids == library.encode_ordinary(text)
        assert r.token_starts == library.decode_with_offsets(r.token_ids)[1]
        assert (r.row.row, r.row.token_ids) == ("x", 1)
    back = {r.row.doc_id: r for r in byte_bpe.decode(encoded.select("row.doc_id", "token_ids"), spec).collect()}
    assert [(bytes(back[n].data), back[n].text) for n in range(len(TEXTS))] == [((t or "").encode(), t or "") for t in TEXTS]


def test_every_character_between_others(spec, library):
    coder = byte_bpe.ByteCoder(spec)
    kinds = [chr(c) for c in range(0x3100) if not 0xD800 <= c < 0xE000]
    for c in kinds:
        text = f"a{c}a 1{c}1 !{c}! {c} {c}'s{c}"
        assert coder.encode(text).tolist() == library.encode_ordinary(text), hex(ord(c))


def test_long_text_is_cut_between_units(spec, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "CHARS_AT_ONCE", 7)
    monkeypatch.setattr(byte_bpe, "UNITS_KEPT", 3)
    text = "It's a  long, long text  without\n\n end " * 20
    coder = byte_bpe.ByteCoder(spec)
    assert coder.encode(text).tolist() == library.encode_ordinary(text)
    monkeypatch.setattr(byte_bpe, "IDS_AT_ONCE", 5)
    assert coder.decode(coder.encode(text)).decode() == text


def test_ids_that_split_a_character(spark, spec, library):
    ids = next(i for i in map(library.encode_ordinary, "🦉🧭🪐") if len(i) > 1)
    whole = library.decode_bytes(ids)
    rows = [("a", ids[:1]), ("b", ids[1:]), ("c", None), ("d", []), ("e", [-1, 10**6, None])]
    got = {r.row.part: r for r in byte_bpe.decode(spark.createDataFrame(rows, "part string, token_ids array<int>"), spec).collect()}
    assert bytes(got["a"].data) + bytes(got["b"].data) == whole
    assert [got[p].text for p in "abcde"] == [""] * 5
    assert [bytes(got[p].data) for p in "cde"] == [b""] * 3


def test_whole_characters_of_cut_bytes():
    data = "aé日🙂z".encode()
    starts = [0, *np.cumsum([len(c.encode()) for c in "aé日🙂z"])]
    for a in range(len(data) + 1):
        for b in range(a, len(data) + 1):
            inside = "".join(c for c, s, e in zip("aé日🙂z", starts, starts[1:]) if a <= s and e <= b)
            assert byte_bpe.whole_characters(data[a:b]) == inside


def test_no_rows(spark, spec):
    none = spark.createDataFrame([], "doc_id int, text string")
    encoded = byte_bpe.encode(none, spec)
    assert encoded.collect() == [] and byte_bpe.decode(encoded.select("token_ids"), spec).where(F.col("text") != "").count() == 0
