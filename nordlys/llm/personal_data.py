"""Personal data in texts: known shapes, and identifiers learned from context.

Addresses, card and phone numbers are found by their shape. They then serve as
seeds: the word and the two words in front of them form patterns ("number:",
"account number:"), and a pattern is trusted as far as the words that follow it in
the whole corpus are known identifiers. Values behind patterns raise the score of
their other patterns. After a few rounds, what follows a high-scoring pattern counts
as personal data although its shape alone would not tell. Like the seeds, such a
value holds digits or a sign that joins parts of a name; plain words never count.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nordlys.llm.common import document_key, durable, replace_text
from nordlys.sources.io import read_table

KINDS = ("email", "ip", "card", "phone", "context")
_CONTEXT = KINDS.index("context")

# Each search starts at a character that a match must contain, which keeps
# long runs of letters or digits linear.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# What tells a value from a plain word: a digit, or a sign that joins two parts.
_TELLING = re.compile(r"[0-9]+|(?<=\w)[_@:#=+](?=\w)|(?<=[^\W_])_+(?=[^\W_])")
_WORD = re.compile(r"\S+")
# Digits in groups, which end where a word ends: 202) 555-0143, 22 33 44 55.
_GROUPS = re.compile(r"[0-9][0-9()./-]*(?:\x20\(?[0-9][0-9()./-]*)+(?!\w)")
_MIX = 0x9E3779B97F4A7C15
_FILTER_BITS = 1 << 26
_PIECE_BITS = 1 << 15
_CACHED_WORDS = 300_000


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def shaped_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all data with a known shape, by kind, then start."""
    found, free = [], 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            found.append((0, start, match.end()))
            free = match.end()
        else:
            free = max(free, match.start() + 1)
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) < 4 and int(part or 0) <= 255 for part in parts):
            found.append((1, *match.span()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *match.span()))
    for match in _PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append((3, *match.span()))
    return found


def _hash(text: str) -> int:
    """64-bit hash as a signed integer."""
    value = xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"))
    return value - (value >> 63 << 64)


def patterns_of(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Patterns that each word and each two consecutive words form, from the hashes
    of the words in lower case. Those of two words are odd."""
    return ids & ~1, (ids[:-1] * np.uint64(_MIX).astype("int64") + ids[1:]) | 1


class Covered:
    """Spans to test others against, however many there are."""

    def __init__(self, spans: list[tuple[int, int, int]]):
        self.starts, self.ends = [], []
        for _, start, end in sorted(spans, key=lambda s: s[1:]):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def meets(self, start: int, end: int) -> bool:
        following = bisect_right(self.ends, start)
        return following < len(self.starts) and self.starts[following] < end


def mentions(text: str, known: list[tuple[int, int, int]]) -> list[dict]:
    """Values that patterns are learned from, with the patterns in front of them:
    known data (seeds) and other words that do not look like plain ones."""
    places = sorted([(s, False, e) for _, s, e in known] + [(m.start(), True, m.end()) for m in _TELLING.finditer(text)])
    if not places:
        return []
    words, covered = [m.span() for m in _WORD.finditer(text)], Covered(known)
    starts = [start for start, _ in words]
    found, taken, last = [], 0, -1
    for start, shapeless, end in places:
        word = bisect_right(starts, start) - 1
        if start < taken or shapeless and word == last:
            continue
        if shapeless:
            last = word
            start, end = value_span(text, *words[word])
            if start >= end or start < taken or covered.meets(start, end):
                continue
        taken = end
        if word > 0:
            before = np.array([_hash(text[a:b].lower()) for a, b in words[max(0, word - 2):word]], np.int64)
            single, double = patterns_of(before)
            found.append({"seed": not shapeless, "patterns": [int(single[-1]), *double.tolist()],
                          "value": _hash(text[start:end])})
    return found


def value_span(text: str, start: int, end: int) -> tuple[int, int]:
    """Place of the value that begins in a word: without punctuation around it,
    and with all groups of a number."""
    while start < end and not text[start].isalnum():
        start += 1
    groups = _GROUPS.match(text, start)
    end = groups.end() if groups else end
    while end > start and not text[end - 1].isalnum():
        end -= 1
    return start, end


def scan_documents(docs: DataFrame) -> DataFrame:
    """(key, spans, mentions) for every row of ``docs`` (key, text)."""
    span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
    mention = pa.struct([("seed", pa.bool_()), ("patterns", pa.list_(pa.int64())), ("value", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, words = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                known = shaped_spans(text)
                spans.append([dict(zip(("kind", "start", "end"), s)) for s in known])
                words.append(mentions(text, known))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(spans, pa.list_(span)), pa.array(words, pa.list_(mention))],
                names=["key", "spans", "mentions"])

    found = T.StructType.fromDDL(
        "spans array<struct<kind:int,start:int,end:int>>, "
        "mentions array<struct<seed:boolean,patterns:array<bigint>,value:bigint>>")
    return docs.select("key", "text").mapInArrow(run, T.StructType([docs.schema["key"], *found.fields]))


def pattern_filter(patterns: DataFrame) -> Broadcast:
    """A bit filter of fixed size (8 MB, built by an aggregate) that tells the
    tasks which patterns to look at; its rare false hits fall out in a join."""
    place = F.shiftright("pattern", 1).bitwiseAND(_FILTER_BITS - 1) + 1
    pieces = (patterns.groupBy(F.bitmap_bucket_number(place).alias("piece"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    bits = np.zeros((_FILTER_BITS // _PIECE_BITS, _PIECE_BITS // 8), np.uint8)
    for piece in pieces:
        bits[piece["piece"] - 1] = np.frombuffer(piece["bits"], np.uint8)
    return patterns.sparkSession.sparkContext.broadcast(bits.reshape(-1))


def filtered_patterns(text: str, wanted: np.ndarray, numbers: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Patterns of a text that pass the filter, and which word follows each.
    ``numbers`` keeps the numbers of words between calls."""
    words = text.lower().split()
    if len(numbers) > _CACHED_WORDS:
        numbers.clear()
    for word in set(words).difference(numbers):
        numbers[word] = _hash(word)
    # The last word has nothing behind it.
    single, double = patterns_of(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))[:-1])
    patterns = np.concatenate([double, single])
    at = patterns >> 1 & (_FILTER_BITS - 1)
    hits = np.flatnonzero(wanted[at >> 3] >> (at & 7) & 1)
    pairs = max(len(words) - 2, 0)
    return patterns[hits], np.where(hits < pairs, hits + 2, hits - pairs + 1)


def pattern_totals(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """(pattern, total): how often any word follows each of ``patterns``."""
    sent = pattern_filter(patterns)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {}
        for batch in batches:
            found = [filtered_patterns(text.as_py() or "", sent.value, numbers)[0] for text in batch.column(0)]
            found, totals = np.unique(np.concatenate([np.empty(0, np.int64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals)], names=["pattern", "total"])

    counted = docs.select("text").mapInArrow(count, "pattern bigint, total bigint")
    return (counted.groupBy("pattern").agg(F.sum("total").alias("total"))
            .join(patterns, "pattern", "left_semi"))


def values_behind(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """(key, start, end) of every value that follows one of ``patterns``, does not look
    like a plain word and holds no data of a known shape."""
    sent = pattern_filter(patterns)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {}
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                hits, following = filtered_patterns(text, sent.value, numbers)
                if not len(hits):
                    continue
                known = Covered(shaped_spans(text))
                words = [m.span() for m in _WORD.finditer(text)]
                for pattern, word in zip(hits.tolist(), following.tolist()):
                    start, end = value_span(text, *words[word])
                    if _TELLING.search(text, start, end) and not known.meets(start, end):
                        rows.append(row)
                        found.append((pattern, start, end))
            columns = list(zip(*found)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int32())), pa.array(columns[0], pa.int64()),
                 pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int32())],
                names=["key", "pattern", "start", "end"])

    places = T.StructType.fromDDL("pattern bigint, start int, end int")
    return (docs.select("key", "text").mapInArrow(find, T.StructType([docs.schema["key"], *places.fields]))
            .join(patterns, "pattern", "left_semi").select("key", "start", "end"))


def trusted_patterns(scanned: DataFrame, docs: DataFrame, least_values: int = 3,
                     least_score: float = 0.5, rounds: int = 3) -> DataFrame:
    """Patterns (pattern, score) that known identifiers mostly follow.

    Patterns and the values behind them form a graph. In each round a pattern
    scores the share of its followers that are known, weighted by how sure
    they are, and a value is as sure as its patterns together make it, those of one
    word or those of two, whichever say more; seeds stay certain. A trusted pattern
    scores ``least_score`` and has ``least_values`` different known values.
    """
    edges = (scanned.select(F.explode("mentions").alias("m"))
             .select("m.seed", "m.value", F.explode("m.patterns").alias("pattern")).groupBy("pattern", "value")
             .agg(F.max("seed").alias("seed"), F.count(F.lit(1)).alias("n")))
    edges = durable(edges)
    used = durable(edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("values"))
                   .where(F.col("values") >= least_values).select("pattern"))
    graph = durable(edges.join(pattern_totals(docs, used), "pattern")
                    .withColumn("sure", F.col("seed").cast("double")))
    known = F.count_if(F.col("sure") >= least_score)
    score = F.least(F.sum(F.col("n") * F.col("sure")) / F.max("total"), F.lit(1.0))
    for turn in range(rounds):
        patterns = graph.groupBy("pattern").agg(
            F.when(known >= least_values, score).otherwise(0.0).alias("score"))
        if turn == rounds - 1:
            return patterns.where(F.col("score") >= least_score)
        left = F.log(1 - F.least("score", F.lit(0.999)))
        short = F.col("pattern").bitwiseAND(1) == 0
        doubt = F.exp(F.least(F.sum(F.when(short, left).otherwise(0.0)), F.sum(F.when(short, 0.0).otherwise(left))))
        values = graph.join(patterns, "pattern").groupBy("value").agg((1 - doubt).alias("together"))
        graph = durable(graph.join(values, "value").select(
            "pattern", "value", "seed", "n", "total",
            F.when(F.col("seed"), 1.0).otherwise(F.col("together")).alias("sure")))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  least_values: int = 3, least_score: float = 0.8) -> DataFrame:
    """(key, spans) for every row of ``docs``.

    ``spans`` lists (kind, start, end) by kind, then start; ``kind`` indexes
    ``KINDS`` and places count code points. NULL and empty texts hold none;
    repeated rows get equal results.
    """
    source = docs.select(document_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    scanned = durable(scan_documents(source))
    patterns = durable(trusted_patterns(scanned, source, least_values, least_score).select("pattern"))
    learned = (values_behind(source, patterns).groupBy("key").agg(F.array_sort(F.collect_set(F.struct(
        F.lit(_CONTEXT).alias("kind"), "start", "end"))).alias("learned")))
    return scanned.join(learned, "key", "left").select(
        "key", F.when(F.col("learned").isNull(), F.col("spans"))
        .otherwise(F.concat("spans", "learned")).alias("spans"))


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       **limits) -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets; all columns
    stay, and ``n_chars`` follows the text where the table has it."""
    found = (personal_data(docs, id_col, text_col, **limits).where(F.size("spans") > 0)
             .groupBy("key").agg(F.first("spans").alias("spans")))
    keyed = docs.select(document_key(id_col, text_col).alias("key"), F.struct("*").alias("row"))
    text = F.col("row")[text_col]
    by_start = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    labels = F.array(*[F.lit(f"[{kind}]") for kind in KINDS])
    # Everything from the end of one span to the start of the next stays.
    state = "struct<text:string,at:int>"
    step = lambda done, s: F.when(s["start"] < done["at"], F.struct(
        done["text"].alias("text"), F.greatest(done["at"], s["end"]).alias("at"))).otherwise(F.struct(
            F.concat(done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]),
                     F.get(labels, s["kind"])).alias("text"), s["end"].alias("at")))
    masked = F.aggregate(by_start, F.struct(F.lit("").alias("text"), F.lit(0).alias("at")).cast(state), step,
                         lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    new = keyed.join(found, "key", "left").select(
        "row", F.when(F.col("spans").isNull(), text).otherwise(masked).alias("text"))
    return replace_text(new, docs.columns, text_col)


def _span_text(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts and places by known shape, and
    all places."""
    found = personal_data(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    shaped = F.filter("spans", lambda s: s["kind"] < _CONTEXT)
    return found.select(F.col("key.id").alias("doc_id"),
                        *[count(n).alias(f"n_{kind}") for n, kind in enumerate(KINDS[:_CONTEXT])],
                        F.sha2(_span_text(shaped), 256).alias("base_sha256"),
                        _span_text(F.col("spans")).alias("spans"))
