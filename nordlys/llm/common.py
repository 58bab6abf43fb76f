"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nordlys.session import checkpoint_dir

# Words are runs of characters other than the ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def document_key(doc_id: str | Column, text: str | Column) -> Column:
    """Identity of a document that also holds for NULL and repeated ids.

    The key compares like the id (documents without an id come last), so the
    smallest key of a group belongs to the smallest id. Rows that share a key
    are copies of one document.
    """
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("id"),
                    F.xxhash64(text).alias("text_hash"))


def text_and(docs: DataFrame, text_col: str, keep: Sequence[str]) -> DataFrame:
    """The text under a name of its own, followed by the ``keep`` columns."""
    return docs.select(F.col(text_col).alias("text of " + " ".join(keep)), *keep)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def durable(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Later steps read the stored rows, also after executors were lost.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def replace_text(rows: DataFrame, columns: list[str], text_col: str) -> DataFrame:
    """Unpack (row, text) into ``columns`` with the new text and its length."""
    new = {text_col: F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return rows.select(*[new.get(c, F.col("row")[c]).alias(c) for c in columns])
