"""Quality rules on whole documents and on lines that many documents share.

Boilerplate (licence notes, menus, footers) shows up as lines that occur in
many different documents of one host. Such lines are removed, and documents
that consist of little else are rejected, next to documents that fail simple
rules on length and repetition. Everything runs as built-in SQL functions.

Copies of one document share all their lines without any of them being
boilerplate, so each group of copies counts as one document. Equal texts have
a hash in common. Near copies are found by several independent minimum hashes
of their word windows and confirmed by a comparison of many windows, so that
documents which share a long menu but differ in the rest stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nordlys.llm.common import WORD, document_key, durable, let, replace_text
from nordlys.sources.io import read_table

SYMBOLS = "[#*$%&|<>]"
WINDOW = 3
SKETCH = 128
BANDS = 8


def normal_line(line: Column) -> Column:
    """A line as it is compared: lower case, digits as 0, single spaces."""
    line = F.regexp_replace(F.lower(line), r"[0-9]+", "0")
    return F.trim(F.regexp_replace(line, r"[\x20\x09-\x0D]+", " "))


def window_hashes(words: Column) -> Column:
    """Hash of each run of ``WINDOW`` words, in order."""
    count = F.size(words) - (WINDOW - 1)
    return F.when(count > 0, F.transform(
        F.sequence(F.lit(1), count),
        lambda i: F.xxhash64(*[F.get(words, i + (k - 1)) for k in range(WINDOW)]))) \
        .otherwise(F.array().cast("array<bigint>"))


def repeated_words(hashes: Column) -> Column:
    """Number of words inside windows that occur at least twice in the text.

    Equal windows are found by sorting: the low bits of each hash are replaced
    by its position, so one sort of plain numbers brings equal windows side by
    side, and the full hashes confirm them.
    """
    def positions(hashes: Column, span: Column) -> Column:
        packed = F.array_sort(F.transform(hashes, lambda h, i: h - F.pmod(h, span) + i))
        full = lambda row, i: F.get(hashes, F.pmod(F.get(row, i), span).cast("int"))
        return let(packed, lambda row: F.transform(
            F.filter(row, lambda p, i: let(
                F.get(hashes, F.pmod(p, span).cast("int")),
                lambda own: F.coalesce(own == full(row, i + 1), F.lit(False))
                | F.coalesce((i > 0) & (own == full(row, F.greatest(i - 1, F.lit(0)))), F.lit(False)))),
            lambda p: F.pmod(p, span)))

    def covered(hashes: Column) -> Column:
        span = F.pow(F.lit(2.0), F.ceil(F.log2(F.size(hashes) + 1.0))).cast("bigint")
        found = let(span, lambda s: positions(hashes, s))
        return F.size(F.array_distinct(F.flatten(F.transform(
            found, lambda p: F.array(*[p + k for k in range(WINDOW)])))))

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
               .otherwise(covered(h))).cast("bigint")


def text_profile(text: Column) -> Column:
    """Counts of one text as a struct; all 0 for NULL.

    ``lines`` and ``line_words`` list each distinct line (as a hash of its
    normal form) with the words it holds in total, ``signature`` is a hash of
    all words in order, and ``sketch`` lists the low bits of the smallest window hashes.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n", -1), lambda s: s.rlike(WORD))

    def profile(words: Column, lines: Column) -> Column:
        hashed = F.transform(lines, lambda s: F.struct(
            F.xxhash64(normal_line(s)).alias("line"),
            F.regexp_count(s, F.lit(WORD)).alias("words")))
        return let(window_hashes(words), lambda windows: F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
            repeated_words(windows).alias("n_repeat_words"),
            F.xxhash64(words).alias("signature"),
            F.transform(F.slice(F.sort_array(F.array_distinct(windows)), 1, SKETCH),
                        lambda h: h.bitwiseAND(0x7FFFFFFF).cast("int")).alias("sketch"),
            hashed.alias("lines")))

    return let(words, lambda w: let(lines, lambda s: profile(w, s)))


def near_copies(profiles: DataFrame) -> DataFrame:
    """(host, signature, leader) of the texts that nearly equal another one.

    The window hashes of a sketch fall into ``BANDS`` classes, and texts that
    agree in the two smallest hashes of a class meet there. Each is compared
    with one leader per class only, so large groups cost no more than small
    ones. Near copies have at least 80% of all their windows in common.
    """
    smallest = lambda band: F.slice(F.filter("sketch", lambda h: F.pmod(h, F.lit(BANDS)) == band), 1, 2)
    bands = (profiles.select("host", "signature", F.explode(F.array(*[
        F.when(F.size(smallest(b)) > 0, F.xxhash64(F.lit(b), smallest(b))) for b in range(BANDS)])).alias("band"))
        .where("band is not null"))
    same = lambda name: F.col("host").eqNullSafe(F.col("h")) & (F.col(name) == F.col("s"))
    leaders = (bands.groupBy("host", "band").agg(F.min("signature").alias("leader"), F.max("signature").alias("last"))
               .where("leader != last").select(F.col("host").alias("h"), F.col("band").alias("s"), "leader"))
    pairs = durable(bands.join(leaders, same("band")).where("signature != leader")
                    .select("host", "signature", "leader").distinct())
    compared = (pairs.select(F.col("host").alias("h"), F.explode(F.array("signature", "leader")).alias("s"))
                .distinct())
    texts = durable(profiles.select("host", "signature", "sketch").join(compared, same("signature"), "left_semi")
                    .groupBy("host", "signature").agg(F.first("sketch").alias("sketch")))
    side = lambda sketch: texts.select(F.col("host").alias("h"), F.col("signature").alias("s"),
                                       F.col("sketch").alias(sketch))
    common = F.size(F.array_intersect("own", "other"))
    return (pairs.join(side("other"), same("leader")).drop("h", "s").join(side("own"), same("signature"))
            .where(9 * common >= 4 * (F.size("own") + F.size("other")))
            .groupBy("host", "signature").agg(F.min("leader").alias("leader")))


def boilerplate_lines(profiles: DataFrame, max_documents: int) -> DataFrame:
    """(host, line) of the lines that more than ``max_documents`` different
    documents of the host hold, each group of copies counted once.

    A first count, merged on the map side, leaves only frequent lines to the
    count of different documents.
    """
    held = profiles.select("host", "signature", F.explode(F.array_distinct("lines.line")).alias("line"))
    frequent = (held.groupBy("host", "line").count().where(F.col("count") > max_documents)
                .select(F.col("host").alias("h"), F.col("line").alias("l")))
    by_text = (held.join(frequent, F.col("host").eqNullSafe(F.col("h")) & (F.col("line") == F.col("l")),
                         "left_semi").distinct())
    copies = near_copies(profiles).select(F.col("host").alias("h"), F.col("signature").alias("s"), "leader")
    return (by_text.join(copies, F.col("host").eqNullSafe(F.col("h")) & (F.col("signature") == F.col("s")), "left")
            .select("host", "line", F.coalesce("leader", "signature").alias("document")).distinct()
            .groupBy("host", "line").count().where(F.col("count") > max_documents)
            .select("host", "line"))


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  host_col: str = "source", max_documents: int = 10, min_left: float = 0.2,
                  min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: key, counts, ``base_failed``, ``kept`` and
    ``removed`` (hashes of the boilerplate lines it holds).

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated`` of them in repeated windows. A document is kept when it
    passes and boilerplate leaves at least ``min_left`` of its words. NULL and
    empty texts fail. Repeated rows get equal results; documents without a
    host form a host of their own.
    """
    profiles = durable(docs.select(
        document_key(id_col, text_col).alias("key"), F.col(host_col).alias("host"),
        text_profile(F.col(text_col)).alias("p")).select("key", "host", "p.*"))
    above = boilerplate_lines(profiles, max_documents).select(
        F.col("host").alias("h"), F.col("line").alias("l"))
    lines = profiles.select("key", "host", "n_words", F.explode("lines").alias("held"))
    hits = (lines.join(above, F.col("host").eqNullSafe(F.col("h")) & (F.col("held.line") == F.col("l")))
            .groupBy("key", "host", "l").agg(F.sum("held.words").alias("words")))
    copies = profiles.groupBy("key", "host").count().where("count > 1")
    same = lambda a, b: (F.col(f"{a}.key") == F.col(f"{b}.key")) & F.col(f"{a}.host").eqNullSafe(F.col(f"{b}.host"))
    removed = (hits.alias("x").join(copies.alias("c"), same("x", "c"), "left")
               .groupBy("x.key", "x.host")
               .agg(F.sum(F.col("words") / F.coalesce("count", F.lit(1))).alias("removed_words"),
                    F.collect_set("l").alias("removed")))
    failed = ((F.col("n_words") < min_words)
              | (F.col("n_repeat_words") > F.lit(float(max_repeated)) * F.col("n_words")))
    left = F.col("n_words") - F.coalesce("removed_words", F.lit(0.0))
    return (profiles.alias("p").join(removed.alias("r"), same("p", "r"), "left")
            .select("p.key", "p.host", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", failed.alias("base_failed"),
                    (~failed & (left >= F.lit(float(min_left)) * F.col("n_words"))).alias("kept"),
                    F.coalesce("removed", F.array().cast("array<bigint>")).alias("removed")))


def keep_good_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        host_col: str = "source", **limits) -> DataFrame:
    """``docs`` without rejected documents and without boilerplate lines.

    All columns stay; texts change only where a boilerplate line goes, and
    ``n_chars`` follows the text where the table has it.
    """
    verdicts = (quality_rules(docs, id_col, text_col, host_col, **limits).where("kept")
                .select("key", "host", "removed").distinct())
    keyed = docs.select(document_key(id_col, text_col).alias("key"),
                        F.col(host_col).alias("host"), F.struct("*").alias("row"))
    kept = keyed.alias("d").join(verdicts.alias("v"), (F.col("d.key") == F.col("v.key"))
                                 & F.col("d.host").eqNullSafe(F.col("v.host")))
    text = F.col("row")[text_col]
    cleaned = F.when(F.size("removed") == 0, text).otherwise(F.array_join(F.filter(
        F.split(text, "\n", -1),
        lambda s: ~(s.rlike(WORD) & F.array_contains("removed", F.xxhash64(normal_line(s))))), "\n"))
    return replace_text(kept.select("row", cleaned.alias("text")), docs.columns, text_col)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document; a document's
    source stands for its host."""
    rules = quality_rules(read_table(spark, root, "documents"))
    return rules.select(F.col("key.id").alias("doc_id"), "n_words", "word_chars", "n_symbols",
                        "n_dup_lines", "n_repeat_words", "base_failed", "kept")
