"""Fast token ids for whole texts: every distinct word is encoded once per worker.

A text is cut at blanks and line feeds. Neither the tokenizer's normalizer nor
its word pattern reaches across them, so the ids of a text are the ids of its
words in order. Words repeat a lot, so a worker remembers the ids of the words
it has met and looks later ones up.
"""

from __future__ import annotations

import codecs
import gc
import json
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Words a worker remembers before it starts afresh: about 200 MB.
WORDS_KEPT = 1_000_000
# Characters of text handled at once, which bounds a worker's memory.
CHARS_AT_ONCE = 2_000_000

# Latin letters (U+00C0..U+017F) that lower-case to one letter and have no other normal form.
_LATIN = "".join(chr(c) for c in range(0xC0, 0x180) if chr(c).isalpha() and len(chr(c).lower()) == 1)
_PLAIN = re.compile(f"[!-~{_LATIN}]+")


def read_tokenizer(spark: SparkSession, path: str):
    """Broadcast a tokenizer file's JSON, so that executors need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def chunks(batch: pa.RecordBatch, column: str = "text", most: int = CHARS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts together hold about ``most`` bytes."""
    sizes = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column(column).cast(pa.large_binary())], np.int64)
    run = np.cumsum(sizes) // most
    cuts = np.flatnonzero(np.diff(run)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
        if b > a:
            yield batch.slice(a, b - a)


def _byte_letters() -> str:
    """The printable letter that byte-level vocabularies use for each byte; line feeds stay."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return "".join(chr(b if b in own else next(rest)) for b in range(256)).replace(chr(256 + 10), "\n")


class _Numbers(dict):
    """Word -> number; an unknown word gets the next number and is noted as new."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number


class WordEncoder:
    """Encodes batches of texts for tokenizers whose words never span white space."""

    def __init__(self, tokenizer_json: str, words_kept: int = WORDS_KEPT):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = self._tokenizer.model
        self._split = self._word_pattern(json.loads(tokenizer_json))
        self._letters = _byte_letters()
        self._words_kept = words_kept
        self._forget()

    @property
    def id_bytes(self) -> int:
        """Bytes that any id fits in: 2 or 4."""
        return 2 if self._tokenizer.get_vocab_size(with_added_tokens=True) <= 65536 else 4

    @staticmethod
    def _word_pattern(spec: dict) -> regex.Pattern | None:
        """Cuts lines of words as a lower-casing, byte-level tokenizer does; None for any other kind."""
        steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or []
        lower = [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers") or []]
        if lower != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in steps] != ["Split", "ByteLevel"]:
            return None
        split, level = steps
        if not split["invert"] or split["behavior"] != "Removed" or level["add_prefix_space"] or level["use_regex"]:
            return None
        return regex.compile(split["pattern"]["Regex"] + "|\n")

    def _forget(self) -> None:
        self._numbers = _Numbers()
        self._start = np.zeros(1024, np.int64)
        self._length = np.zeros(1024, np.int64)
        self._ids = np.zeros(4096, np.uint32)
        self._used = 0

    def _pieces(self, words: list[str]) -> tuple[list[str], np.ndarray]:
        """Plain words cut into what the model encodes one by one, and each word's last piece."""
        parts = self._split.findall("\n".join(words).lower())
        breaks = np.flatnonzero(np.fromiter(map("\n".__eq__, parts), bool, len(parts)))
        letters = codecs.charmap_decode("\n".join(parts).encode(), "strict", self._letters)[0].split("\n")
        # A line feed between parts turned into two empty strings around it.
        return [p for p in letters if p], np.append(breaks - np.arange(len(breaks)), len(parts) - len(breaks))

    def _learn(self) -> None:
        words, self._numbers.new = self._numbers.new, []
        # Plain words skip the tokenizer's slow per-text steps and go to its model directly.
        plain = np.fromiter(map(self._is_plain, words), bool, len(words))
        own = [w for w, p in zip(words, plain) if p]
        others = [w for w, p in zip(words, plain) if not p]
        lengths = np.zeros(len(words), np.int64)
        ids: list[int] = []
        if own:
            pieces, ends = self._pieces(own)
            tokenize = self._model.tokenize
            encoded = [[t.id for t in tokenize(p)] for p in pieces]
            until = np.concatenate(([0], np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)))))
            lengths[plain] = np.diff(until[ends], prepend=0)
            ids += [i for e in encoded for i in e]
        if others:
            encoded = [e.ids for e in self._tokenizer.encode_batch_fast(others, add_special_tokens=False)]
            lengths[~plain] = np.fromiter(map(len, encoded), np.int64, len(encoded))
            ids += [i for e in encoded for i in e]
        last, total = len(self._numbers), len(ids)
        first = last - len(words)
        self._start = _grown(self._start, last)
        self._length = _grown(self._length, last)
        self._ids = _grown(self._ids, self._used + total)
        # The store holds the plain words' ids first, then the others'.
        order = np.argsort(~plain, kind="stable")
        self._start[first + order] = self._used + np.cumsum(lengths[order]) - lengths[order]
        self._length[first:last] = lengths
        self._ids[self._used : self._used + total] = ids
        self._used += total

    def _is_plain(self, word: str) -> bool:
        if self._split is None or "<|" in word:
            return False
        return (word.isascii() and word.isprintable()) or _PLAIN.fullmatch(word) is not None

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and how many each text has; None counts as empty."""
        if len(self._numbers) > self._words_kept:
            self._forget()
        # Millions of short-lived lists would make the cycle collector scan in vain.
        gc.disable()
        try:
            return self._encode(texts)
        finally:
            gc.enable()

    def _encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        words = [(t or "").replace("\n", " ").split(" ") for t in texts]
        flat = [w for own in words for w in own]
        numbers = np.fromiter(map(self._numbers.__getitem__, flat), np.int64, len(flat))
        if self._numbers.new:
            self._learn()
        lengths = self._length[numbers]
        ends = np.cumsum(lengths)
        # Each id's place in the store: its word's start plus its place in the word.
        at = np.repeat(self._start[numbers] - (ends - lengths), lengths)
        at += np.arange(len(at))
        text_ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        counts = np.diff(np.concatenate(([0], ends))[np.concatenate(([0], text_ends))])
        return self._ids[at], counts

    def encode_with_end(self, texts: Sequence[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, with ``end_id`` after each text and counted with it."""
        ids, counts = self.encode(texts)
        return np.insert(ids, np.cumsum(counts), end_id), counts + 1


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> WordEncoder:
    """This worker's encoder, which keeps the words of earlier tasks."""
    return WordEncoder(tokenizer_json)


def _grown(a: np.ndarray, needed: int) -> np.ndarray:
    if needed <= len(a):
        return a
    return np.concatenate((a, np.zeros(max(needed, 2 * len(a)) - len(a), a.dtype)))
