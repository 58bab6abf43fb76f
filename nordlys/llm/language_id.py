"""Language identification with a multinomial naive Bayes model.

Texts are seen as hashed runs of one to three characters. Training counts
them per language in one distributed pass; the model is a matrix of log
probabilities (languages x ``BUCKETS``), small enough to send to every
executor, where batches of texts are scored with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nordlys.llm.common import text_and
from nordlys.sources.io import read_table

BUCKETS = 1 << 15
UNDETERMINED = "und"
_BLOCK = 1 << 16
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], dtype=np.uint32)


def letters(text: str) -> np.ndarray:
    """Code points of the lower-cased text with everything but letters as single
    spaces; empty when the text has no letter."""
    words = "".join(c if c.isalpha() else " " for c in text.lower()) if not text.isascii() else \
        text.lower().translate(_ASCII_LETTERS)
    words = " ".join(words.split())
    return np.frombuffer(f" {words} ".encode("utf-32-le", "surrogatepass"), dtype="<u4") if words \
        else np.empty(0, np.uint32)


_ASCII_LETTERS = {i: " " for i in range(128) if not chr(i).isalpha()}


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the character runs of a text, and how often each occurs."""
    codes, counts = letters(text or ""), np.zeros(BUCKETS, np.int64)
    for at in range(0, len(codes), _BLOCK):
        block, mixed = codes[at:at + _BLOCK + 2], np.uint32(0)
        for length in range(1, 4):
            if len(block) < length:
                break
            following = block[length - 1:] * _MULTIPLIERS[length - 1]
            mixed = following if length == 1 else mixed[:len(following)] ^ following
            mixed = (mixed ^ (mixed >> 15)) * np.uint32(0x2C1B3C6D)
            own = mixed[:_BLOCK] >> 17
            counts += np.bincount(own, minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most probable language and its probability given the text."""
        found, counts = gram_counts(text)
        if not len(found) or not self.languages:
            return UNDETERMINED, 0.0
        scores = self.priors + self.weights[:, found] @ counts
        best = int(np.argmax(scores))
        return self.languages[best], float(1 / np.exp(scores - scores[best]).sum())


def train(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Fit the model on (text, lang); rows without a language are left out.

    Every task adds up its own texts first. The driver receives one vector of
    ``BUCKETS`` counts per language, whatever the number of texts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                found, counts = gram_counts(text.as_py())
                total = totals.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                total[found] += counts
                total[BUCKETS] += 1
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used)), pa.array(used), pa.array(total[used])],
                names=["lang", "bucket", "n"])

    rows = (labelled.where("lang is not null").select("text", "lang")
            .mapInArrow(count, "lang string, bucket bigint, n bigint")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    table = np.zeros((len(languages), BUCKETS + 1))
    table[np.searchsorted(languages, rows["lang"]), rows["bucket"].astype(int)] = rows["n"]
    counts = table[:, :BUCKETS] + smoothing
    return LanguageModel(languages, np.log(table[:, BUCKETS] / max(table[:, BUCKETS].sum(), 1)),
                         np.log(counts / counts.sum(axis=1, keepdims=True)))


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """The ``keep`` columns with ``lang_pred`` and ``score`` (0 to 1).

    Texts that are NULL or hold no letter are ``und`` with score 0.
    """
    source = text_and(docs, text_col, keep)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sent.value.predict(text.as_py()) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())],
                names=[*batch.schema.names[1:], "lang_pred", "score"])

    schema = T.StructType([*source.schema.fields[1:], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return source.mapInArrow(score, schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the
    labelled ones; the rest, chosen by a checksum of the id, is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = train(docs.where(~F.col("held_out")))
    return predict_languages(docs, model, keep=("doc_id", "held_out"))
