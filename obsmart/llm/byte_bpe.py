"""Byte-level BPE: token ids of whole texts with their places, and ids back to bytes.

A rank file lists a vocabulary's byte strings in the order in which pairs are
joined. The ``tokenizers`` library works on letters, so each byte gets a
printable letter of its own; decoding turns the letters back into bytes.

A text is encoded in units: a word or a run of signs, with the white space
before it. No match of the split pattern reaches from a visible character to a
white one, or from a letter to a sign, so the ids of a text are the ids of its
units in order, and a worker looks up the units that it has met before.
"""

from __future__ import annotations

import base64
import codecs
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel, Sequence as Steps, Split

from obsmart.llm.tokens import CHARS_AT_ONCE, chunks

# What is encoded on its own: a contraction's end, a word, a number, a run of signs, or white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The characters that \s stands for in that pattern.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Letters and digits for certain, and signs for certain; other characters are not told apart.
_LETTER, _SIGN = "0-9A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f", r"!-/:-@\[-`{-~"
_WORD = re.compile(f" ?(?:[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f]+|[0-9]+)")
_UNITS = re.compile(
    f"[{WHITE}]*[{_LETTER}]+(?=[{_SIGN}{WHITE}]|\\Z)"
    f"|[{WHITE}]*[^{WHITE}]+?(?:(?=[{WHITE}]|\\Z)|(?<=[{_LETTER}])(?=[{_SIGN}]))"
    f"|[{WHITE}]+"
)
_UNIT_START = re.compile(f"(?<=[^{WHITE}])[{WHITE}]")
# Units that a worker remembers before it starts afresh (about 100 MB), and how long they may be.
UNITS_KEPT, UNIT_CHARS = 500_000, 64
# Ids decoded at once.
IDS_AT_ONCE = 1_000_000


def byte_letters() -> list[str]:
    """A printable letter for each byte: its own where it has one, else the next from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte string -> id, from a file with one base64 string and its rank on each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def tokenizer_json(ranks: dict[bytes, int], pattern: str = PATTERN) -> str:
    """A ``tokenizers`` description that joins the pair whose result has the lowest rank first."""
    letters = byte_letters()
    spelled = {token: "".join(letters[b] for b in token) for token in ranks}
    pairs = []
    for token in sorted(ranks, key=ranks.get):
        halves = [(token[:at], token[at:]) for at in range(1, len(token))]
        known = [(a, b) for a, b in halves if a in ranks and b in ranks]
        known.sort(key=lambda pair: (ranks[pair[0]], ranks[pair[1]]))
        pairs += [(spelled[a], spelled[b]) for a, b in known]
    tokenizer = Tokenizer(BPE(vocab={spelled[t]: r for t, r in ranks.items()}, merges=pairs, ignore_merges=True))
    tokenizer.pre_tokenizer = Steps([Split(Regex(pattern), "isolated"), ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer.to_str()


class ByteCoder:
    """Encodes texts and decodes ids with one vocabulary."""

    def __init__(self, spec: str):
        self._tokenizer = Tokenizer.from_str(spec)
        self._model = self._tokenizer.model
        self._letters = "".join(byte_letters())
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        # One more entry than there are ids: ids outside the vocabulary decode to nothing.
        decoded = [b""] * (max(vocabulary.values()) + 2)
        for token, i in vocabulary.items():
            decoded[i] = bytes(byte[letter] for letter in token)
        self._bytes = np.frombuffer(b"".join(decoded), np.uint8)
        self._sizes = np.array([len(b) for b in decoded], np.int64)
        self._first = np.cumsum(self._sizes) - self._sizes
        self._known: dict[str, bytes] = {}

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text; None counts as empty."""
        return np.frombuffer(b"".join(map(self._encode_part, _parts(text or ""))), np.int32)

    def _encode_part(self, text: str) -> bytes:
        units, known = _UNITS.findall(text), self._known
        new = set(units).difference(known)
        others = []
        for unit in new:
            if _WORD.fullmatch(unit):
                # The pattern would leave it whole, so it can go to the model directly.
                spelled = codecs.charmap_decode(unit.encode(), "strict", self._letters)[0]
                known[unit] = array("i", [t.id for t in self._model.tokenize(spelled)]).tobytes()
            else:
                others.append(unit)
        for unit, found in zip(others, self._tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            known[unit] = array("i", found.ids).tobytes()
        ids = b"".join(map(known.__getitem__, units))
        for unit in new:
            if len(unit) > UNIT_CHARS:
                del known[unit]
        if len(known) > UNITS_KEPT:
            known.clear()
        return ids

    def starts(self, text: str | None, ids: np.ndarray) -> np.ndarray:
        """The character in which each id's bytes begin, counted from 0."""
        data = np.frombuffer((text or "").encode(), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32) - 1
        sizes = self._sizes[ids]
        return character[np.cumsum(sizes) - sizes]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        outside = len(self._sizes) - 1
        return b"".join(
            self._spelled(np.where((some >= 0) & (some < outside), some, outside))
            for some in (ids[at : at + IDS_AT_ONCE] for at in range(0, len(ids), IDS_AT_ONCE))
        )

    def _spelled(self, ids: np.ndarray) -> bytes:
        sizes = self._sizes[ids]
        # Each byte's place in the vocabulary: its token's first byte plus its place in the token.
        at = np.repeat(self._first[ids] - (np.cumsum(sizes) - sizes), sizes)
        at += np.arange(len(at))
        return self._bytes[at].tobytes()


def _parts(text: str) -> Iterator[str]:
    """Cut a very long text between units, which bounds what is held at once."""
    at = 0
    while len(text) - at > CHARS_AT_ONCE and (cut := _UNIT_START.search(text, at + CHARS_AT_ONCE)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


@lru_cache(maxsize=1)
def _coder(spec: str) -> ByteCoder:
    """This worker's coder, which keeps the units of earlier tasks."""
    return ByteCoder(spec)


def whole_characters(data: bytes) -> str:
    """The text in ``data``, without a character that is cut off at either end."""
    first = next((i for i, b in enumerate(data[:3]) if b & 0xC0 != 0x80), min(len(data), 3))
    last = len(data)
    for back in range(1, min(4, last - first + 1)):
        lead = data[last - back]
        if lead & 0xC0 != 0x80:
            needed = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
            last -= back if needed > back else 0
            break
    return data[first:last].decode("utf-8", "replace")


def _lists(values: Sequence[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values).astype(np.int32)))


def encode(docs: DataFrame, spec: str) -> DataFrame:
    """Ids of every whole ``text``, by a description from ``tokenizer_json``.

    Returns ``row`` (the document's own columns), ``token_ids`` and
    ``token_starts`` (the character in which each token begins). A missing or
    empty text has empty lists; repeated rows stay apart; no rows give no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already has a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        coder = _coder(shared.value)
        for rows in (r for batch in batches for r in chunks(batch)):
            texts = rows.column("text").to_pylist()
            ids = [coder.encode(t) for t in texts]
            starts = [coder.starts(t, i) for t, i in zip(texts, ids)]
            yield pa.RecordBatch.from_arrays([rows.column("row"), _lists(ids), _lists(starts)], names=["row", "token_ids", "token_starts"])

    whole = docs.select(F.col("text").cast("string"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    numbers = T.ArrayType(T.IntegerType())
    return whole.mapInArrow(encoded, whole.drop("text").schema.add("token_ids", numbers).add("token_starts", numbers))


def decode(tokens: DataFrame, spec: str) -> DataFrame:
    """Bytes and text of every ``token_ids`` list.

    Returns ``row`` (the input's other columns), ``data`` (all bytes) and
    ``text``. Ids taken from the middle of a text may begin or end inside a
    character: ``data`` has its bytes, so that neighbours joined give the
    character again, and ``text`` leaves it out. A missing list counts as
    empty; ids outside the vocabulary stand for nothing.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(spec)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for rows in (r for batch in batches for r in _runs(batch)):
            data = [coder.decode(np.array(ids.values if ids.is_valid else [], np.int64)) for ids in rows.column("token_ids")]
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), pa.array(data, pa.binary()), pa.array(map(whole_characters, data), pa.string())], names=["row", "data", "text"]
            )

    ids = F.filter(F.col("token_ids").cast("array<int>"), lambda i: i.isNotNull()).alias("token_ids")
    others = [F.col(f"`{c}`") for c in tokens.columns if c != "token_ids"]
    whole = tokens.select(ids, F.struct(*others).alias("row"))
    return whole.mapInArrow(decoded, whole.drop("token_ids").schema.add("data", "binary").add("text", "string"))


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that together hold about ``IDS_AT_ONCE`` ids."""
    sizes = batch.column("token_ids").value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // IDS_AT_ONCE
    cuts = (np.flatnonzero(np.diff(run)) + 1).tolist()
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
        if b > a:
            yield batch.slice(a, b - a)
