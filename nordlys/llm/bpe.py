"""Byte-pair encoding with a backtracking encoder, and decoding.

Applying merges one by one takes quadratic time on long words. This encoder
walks a word once instead: at each place it tries the longest vocabulary token
(found with an Aho-Corasick automaton) that can stand behind the previous one,
and steps back when none fits. Two tokens can stand side by side when no merge
would have joined their touching parts before both were complete; there is
exactly one sequence in which all neighbours can, the one that the merges
produce. Decoding cuts tokens out of one byte string by a table of offsets.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from nordlys.llm.common import text_and
from nordlys.sources.io import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
# Marks the end of a word as one character, so that it cannot be taken for text.
_END = "\U0010FFFF"
_CACHED_WORDS = 300_000
_LONG_WORD = 64


def _byte_letters() -> dict[int, str]:
    """Printable stand-ins for all bytes, as byte-level vocabularies spell them."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Encoder and decoder for one vocabulary file of a lower-casing word BPE."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        marked = lambda t: t[:-len(suffix)] + _END if t.endswith(suffix) else t
        self.ids = {marked(token): i for token, i in model["vocab"].items()}
        self._packed = {token: i.to_bytes(4, "little") for token, i in self.ids.items()}
        self.ranks = {(marked(a), marked(b)): rank for rank, (a, b) in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_split = regex.compile(
            "(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self._letters = _byte_letters()
        self._halves: dict[str, tuple[str, str]] = {}
        self._fits: dict[tuple[str, str], bool] = {}
        self._build_automaton()
        self._cache: dict[str, bytes] = {}
        self._short_word = lru_cache(maxsize=_CACHED_WORDS)(self._encode_word)
        self._build_offsets(model["vocab"])

    def _build_automaton(self) -> None:
        # A merged token is usable when encoding its own text gives it back.
        for (left, right) in self.ranks:
            if left + right not in self._halves and self._side_by_side(left, right, joined=True):
                self._halves[left + right] = (left, right)
        usable = {t for t in self.ids if len(t.removesuffix(_END)) == 1 or t in self._halves}
        self._automaton = ahocorasick.Automaton()
        for token in usable:
            self._automaton.add_word(token, len(token))
        self._automaton.make_automaton()
        # The next shorter token that starts like each token.
        self._shorter = {t: next((t[:n] for n in range(len(t) - 1, 0, -1) if t[:n] in usable), None)
                         for t in usable}

    def _side_by_side(self, left: str, right: str, joined: bool = False) -> bool:
        """Whether no merge joins parts of the two before both are complete.

        The parts of ``left`` that touch ``right`` are its right half, that
        half's right half and so on; each exists until its own parent is
        merged. ``joined`` leaves out the merge of the two whole tokens.
        """
        gone, part = float("inf"), left
        while part:
            other_gone, other = float("inf"), right
            while other:
                rank = self.ranks.get((part, other))
                whole = part is left and other is right
                # Of equal merges the leftmost goes first.
                if rank is not None and rank < gone and rank <= other_gone and not (joined and whole):
                    return False
                halves = self._halves.get(other)
                other_gone, other = (self.ranks[halves], halves[0]) if halves else (0, None)
            halves = self._halves.get(part)
            gone, part = (self.ranks[halves], halves[1]) if halves else (0, None)
        return True

    def _longest(self, word: str, at: int) -> str | None:
        """Longest token that starts at a place of the word; none stands for the
        end mark alone."""
        for _, length in self._automaton.iter_long(word, at):
            return word[at:at + length]
        return None

    def split_word(self, word: str) -> list[str]:
        """Tokens of one word, spelt in byte letters with the end mark."""
        tokens, at, last, token = [], 0, None, self._longest(word, 0)
        # Tokens that were tried at a place and led nowhere.
        dead: set[tuple[int, str]] = set()
        # The pair-compatibility table is filled as pairs are met.
        fits = self._fits
        while True:
            while token:
                if last is not None:
                    known = fits.get((last, token))
                    if known is None:
                        known = fits[last, token] = self._side_by_side(last, token)
                else:
                    known = True
                if known and not (dead and (at, token) in dead):
                    break
                token = self._shorter[token]
            if token:
                tokens.append(token)
                at += len(token)
                if at == len(word):
                    break
                last, token = token, self._longest(word, at)
            else:
                at -= len(last)
                dead.add((at, last))
                token = self._shorter[tokens.pop()]
                last = tokens[-1] if tokens else None
        if len(fits) > 4 * _CACHED_WORDS:
            fits.clear()
        return tokens

    def _encode_word(self, word: str) -> bytes:
        if not (word.isascii() and word.isprintable()):
            word = "".join(map(self._letters.__getitem__, word.encode("utf-8", "surrogatepass")))
        return b"".join(map(self._packed.__getitem__, self.split_word(word + _END)))

    def _encode_chunk(self, chunk: str) -> bytes:
        if chunk.isascii():
            chunk = chunk.lower()
            if chunk.isalpha() and len(chunk) <= _LONG_WORD:
                return self._short_word(chunk)
        else:
            chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        return b"".join((self._short_word if len(word) <= _LONG_WORD else self._encode_word)(word)
                        for word in self._words.findall(chunk))

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian 32-bit integers.

        Special tokens that are spelt out in the text are recognised first. No
        other token spans a space, so texts are looked up chunk by chunk.
        """
        found, cache = [], self._cache
        pieces = self._special_split.split(text) if self._special_split and "<|" in text else [text]
        for piece in pieces:
            if piece in self.special:
                found.append(self.special[piece].to_bytes(4, "little"))
                continue
            chunks = piece.split(" ")
            ids = list(map(cache.get, chunks))
            for i in (i for i, known in enumerate(ids) if known is None):
                ids[i] = self._encode_chunk(chunks[i])
                if len(chunks[i]) <= _LONG_WORD:
                    cache[chunks[i]] = ids[i]
            if len(cache) > _CACHED_WORDS:
                cache.clear()
            found += ids
        return b"".join(found)

    def _build_offsets(self, vocabulary: dict[str, int]) -> None:
        spelt = {i: t for t, i in (vocabulary | self.special).items()}
        pieces = [(spelt.get(i, "") + " ").encode("utf-8") for i in range(max(spelt) + 1)]
        self._bytes = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        self._offsets = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])

    def decode(self, ids: bytes) -> bytes:
        """UTF-8 text of encoded ids: the tokens as spelt in the vocabulary,
        separated by spaces."""
        numbers = np.frombuffer(ids, dtype="<u4")
        decoded = []
        for at in range(0, len(numbers), 1 << 16):
            block = numbers[at:at + (1 << 16)]
            starts, ends = self._offsets[block], self._offsets[block + 1]
            lengths = ends - starts
            before = np.cumsum(lengths) - lengths
            places = np.repeat(starts - before, lengths) + np.arange(lengths.sum())
            decoded.append(self._bytes[places].tobytes())
        return b"".join(decoded)[:-1]


@lru_cache(maxsize=2)
def load_encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, built once per Python process."""
    return WordEncoder(path)


def encode_documents(docs: DataFrame, vocabulary: str | None = None, text_col: str = "text",
                     keep: tuple[str, ...] = ("doc_id",), digests: bool = False) -> DataFrame:
    """The ``keep`` columns with the tokens of every text.

    Returns ``n_tokens`` and ``ids`` (integers), or with ``digests`` the
    SHA-256 of the ids and of the text decoded from them. ``vocabulary`` is a
    path that every executor can open; it defaults to a file in the folder
    that TOKENIZER_DIR names there. NULL texts count as empty.
    """
    source = text_and(docs, text_col, keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_encoder(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
        digest = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            for part in (batch.slice(at, 256) for at in range(0, len(batch), 256)):
                ids = [coder.encode(text.as_py() or "") for text in part.column(0)]
                counts = np.array([len(i) // 4 for i in ids], dtype=np.int64)
                if digests:
                    found = [pa.array(map(digest, ids)), pa.array(digest(coder.decode(i)) for i in ids)]
                else:
                    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                    found = [pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), dtype="<i4"))]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(counts), *found],
                                                 names=[f.name for f in schema])

    added = ("ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>")
    schema = T.StructType([*source.schema.fields[1:],
                           *T.StructType.fromDDL(f"n_tokens bigint, {added}").fields])
    return source.mapInArrow(run, schema)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and decoded text."""
    return encode_documents(read_table(spark, root, "documents"), digests=True)
