"""Collocations: phrases whose words occur together more often than apart.

Frequent phrases are found by their hashes first. A language spreads over many tasks,
which add up their counts by phrase hash; hashes that occur ``min_count`` times in the
language make up one set, and a last pass counts the phrases in it exactly. Every part
of a frequent phrase is frequent: mining goes from short phrases to long ones and looks
only at phrases whose parts are still in the set. The words of the text are numbered
once and stored, as most of the time goes into splitting texts.

The set is a bitmap of phrase hashes of fixed size. A phrase that only shares a hash
with a member is counted as well and then fails the limit, so the result is exact.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nordlys.llm.common import durable
from nordlys.sources.io import read_table

# Lengths that are mined in one pass.
PASSES = ((1, 1), (2, 2), (3, 3), (4, 99))
# Words that a task holds at a time, and tasks below which none are joined.
CHUNK_WORDS = 3_000_000
FEWEST_TASKS = 24
FILTER_BITS = 27
# Bits of a phrase hash that travel while phrases are sought. They are most of what is
# shuffled. Phrases that share them are added up, which can only add a candidate. The
# bitmap needs FILTER_BITS of them.
HASH_BITS = 32
_BITS_PER_ROW = 32_768
_SALTS = 64

_WORD = r"[^\x20\x09.,;:!?\x0A-\x0D]+"
_BREAKS = b".,;:!?\n\x0b\x0c\r"
# A-Z in lower case, every mark that ends a piece as '.', tabs as spaces.
_TEXT_BYTES = bytes(0x2E if b in _BREAKS else 0x20 if b == 9 else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))

Chunk = tuple[int, np.ndarray, list[bytes]]


def chunks(batches: Iterator[pa.RecordBatch], most_words: int) -> Iterator[Chunk]:
    """Up to about ``most_words`` words of (part, text) rows at a time: for each part its
    words as numbers into its word list. Number 0 stands between pieces."""
    numbers: dict[int, dict[bytes, int]] = {}
    texts, size = defaultdict(list), 0

    def filled() -> Iterator[Chunk]:
        for part in list(texts):
            yield part, np.concatenate(texts.pop(part)), list(numbers.pop(part))

    for rows in (batch.slice(at, 256) for batch in batches for at in range(0, len(batch), 256)):
        for part, body in zip(rows.column(0).to_pylist(), rows.column(1).cast(pa.binary()).to_pylist()):
            if part not in numbers:
                numbers[part] = defaultdict(None, {b".": 0})
                numbers[part].default_factory = numbers[part].__len__
            words = (body.translate(_TEXT_BYTES).replace(b".", b" . ") + b" .").split()
            texts[part].append(np.fromiter(map(numbers[part].__getitem__, words), "int32", len(words)))
            size += len(words)
            if size >= most_words:
                yield from filled()
                size = 0
    yield from filled()


def stored_chunks(texts: DataFrame) -> DataFrame:
    """The ``chunks`` of (part, text) rows, one in a row: ``text`` as 32-bit
    numbers and ``words``, the word list, both compressed."""
    most_words = CHUNK_WORDS

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, text, words in chunks(batches, most_words):
            packed = [pa.array([zlib.compress(b, 1)], pa.binary()) for b in (text.tobytes(), b" ".join(words))]
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *packed], ["part", "text", "words"])

    return durable(texts.mapInArrow(number, "part int, text binary, words binary"))


def _read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    for row in (batch.slice(at, 1) for batch in batches for at in range(len(batch))):
        part, text, words = (column[0].as_py() for column in row.columns)
        yield part, np.frombuffer(zlib.decompress(text), "int32"), zlib.decompress(words).split(b" ")


def _hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), "uint64", len(words))


def phrase_hashes(text: np.ndarray, word_hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the phrases of ``length`` words that begin at ``starts``."""
    value = word_hashes[text[starts]]
    for at in range(1, length):
        value = value * np.uint64(0x9E3779B97F4A7C15) + word_hashes[text[starts + at]]
    return value ^ (value >> np.uint64(29))


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each distinct key, with one place and the count of each."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    counts = np.diff(first, append=len(keys))
    number = np.empty(len(keys), "int32")
    number[order] = np.repeat(np.arange(len(first), dtype="int32"), counts)
    return order[first], number, counts


def frequent_phrases(text: np.ndarray, longest: int, keep: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
                     ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per length the phrases of a text that ``keep`` lets through: where each
    occurs and how often. ``keep`` gets the length, places and counts; a phrase is
    looked at only if both its parts that are one word shorter were kept."""
    starts = np.flatnonzero(text).astype("int32")
    keys = text[starts]
    for length in range(1, longest + 1):
        first, phrase, counts = numbered(keys)
        first = starts[first]
        kept = keep(length, first, counts)
        yield length, first[kept], counts[kept]
        stays = kept[phrase]
        starts, phrase = starts[stays], phrase[stays]
        following = np.flatnonzero(starts[1:] == starts[:-1] + 1)
        keys = phrase[following].astype("int64") * len(kept) + phrase[following + 1]
        starts = starts[following]


def members(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes are in the set."""
    bit = hashes & np.uint64(8 * len(bitmap) - 1)
    return bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype("uint8") & 1 == 1


def frequent_hashes(stored: DataFrame, min_count: int, known: np.ndarray, shortest: int, longest: int) -> np.ndarray:
    """Bitmap of the phrases of ``shortest`` to ``longest`` words that occur at least
    ``min_count`` times in some language. ``stored`` has the chunks of the text, with the
    number of the language as ``part``; ``known`` holds the shorter phrases that do."""
    sent = stored.sparkSession.sparkContext.broadcast(known)

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, text, vocabulary in _read_chunks(batches):
            words = _hashed(vocabulary)
            keep = lambda length, first, counts: members(sent.value, phrase_hashes(text, words, first, length)) \
                if length < shortest else np.ones(len(first), bool)
            for length, first, counts in frequent_phrases(text, longest, keep):
                if length >= shortest:
                    hashes = phrase_hashes(text, words, first, length) & np.uint64((1 << HASH_BITS) - 1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(pa.scalar(part, pa.int32()), len(first)),
                         pa.array(hashes.view("int64")),
                         pa.array(counts.astype("int64"))], ["part", "phrase", "n"])

    bit = F.col("phrase").bitwiseAND((1 << FILTER_BITS) - 1)
    found = (stored.mapInArrow(mine, "part int, phrase bigint, n bigint")
                  .groupBy("part", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
                  .groupBy(F.shiftright(bit, 15).alias("row"))
                  .agg(F.bitmap_construct_agg(bit.bitwiseAND(_BITS_PER_ROW - 1)).alias("bits")))
    bitmap = np.zeros(((1 << FILTER_BITS) // _BITS_PER_ROW, _BITS_PER_ROW // 8), "uint8")
    for row in found.collect():
        bitmap[row["row"]] = np.frombuffer(row["bits"], "uint8")
    return bitmap.reshape(-1)


def phrase_counts(stored: DataFrame, candidates: np.ndarray, langs: list[str], min_count: int, longest: int) -> DataFrame:
    """``lang, phrase, length, f`` for every phrase of up to ``longest`` words among the
    ``candidates`` that occurs at least ``min_count`` times in its language. ``stored``
    has the chunks of the text, with the number of the language as ``part``."""
    sent = stored.sparkSession.sparkContext.broadcast(candidates)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, text, vocabulary in _read_chunks(batches):
            words = _hashed(vocabulary)
            keep = lambda length, first, _: members(sent.value, phrase_hashes(text, words, first, length))
            for length, first, counts in frequent_phrases(text, longest, keep):
                for at in range(0, len(first), 100_000):
                    some = first[at:at + 100_000]
                    phrases = [b" ".join([vocabulary[w] for w in text[s:s + length].tolist()]) for s in some.tolist()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(pa.scalar(langs[part], pa.string()), len(some)),
                         pa.array(phrases, pa.binary()).cast(pa.string()),
                         pa.repeat(pa.scalar(length, pa.int32()), len(some)), pa.array(counts[at:at + 100_000], pa.int64())],
                        ["lang", "phrase", "length", "f"])

    return (stored.mapInArrow(count, "lang string, phrase string, length int, f bigint")
                 .groupBy("lang", "phrase", "length").agg(F.sum("f").alias("f")).where(F.col("f") >= min_count))


def frequent_phrase_counts(texts: DataFrame, min_count: int, longest: int) -> tuple[DataFrame, dict[str, int]]:
    """Frequent phrases of (lang, text) rows as ``phrase_counts`` gives them, and the
    number of words of each language."""
    words = {r["lang"]: r["n"] for r in texts.groupBy("lang").agg(
        F.sum(F.regexp_count("text", F.lit(_WORD))).cast("bigint").alias("n")).collect()}
    langs = sorted(words)
    texts = texts.coalesce(max(FEWEST_TASKS, math.ceil(sum(words.values()) / CHUNK_WORDS)))
    number = F.array_position(F.array(*map(F.lit, langs)).cast("array<string>"), F.col("lang")).cast("int") - 1
    stored = stored_chunks(texts.select(number.alias("part"), "text"))
    candidates = np.zeros((1 << FILTER_BITS) // 8, "uint8")
    for shortest, most in PASSES:
        if langs and shortest <= longest:
            candidates |= frequent_hashes(stored, min_count, candidates, shortest, min(most, longest))
    return phrase_counts(stored, candidates, langs, min_count, longest), words


def cohesion(a: Column, left: Column, right: Column, n: Column) -> Column:
    """floor(1000 * a * n / (left * right)), exact beyond 64 bits."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", wide(a) * wide(n) * F.lit(1000), wide(left) * wide(right))


def _cut(phrase: str, first: Column | int, words: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, words), " ")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = 100, longest: int = 5,
                 top: int = 2000, whole_percent: int = 100) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language by cohesion.

    A phrase scores by its weakest cut: how often it occurs against what its two
    parts would give by chance. Phrases that a longer one contains, in at least
    ``whole_percent`` percent of their occurrences, are left out. Returns ``lang,
    rank, phrase, a, l, r, n, score``: the counts of the phrase, of both parts and of
    all words. Ties go to the more frequent, then to the smaller phrase.

    Punctuation and line ends separate pieces, and no phrase reaches across them. A
    NULL language counts as ``und``, a NULL text as empty; repeated rows count each
    time. Without frequent phrases there are no rows. Languages must be few, as their
    sizes are gathered.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    found, words = frequent_phrase_counts(texts, min_count, longest)
    found = durable(found)

    part = lambda name, count: found.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    cuts = (found.where("length > 1")
            .select("lang", "phrase", "length", F.col("f").alias("a"), F.explode(F.expr("sequence(1, length - 1)")).alias("k"))
            .select("*", _cut("phrase", 1, F.col("k")).alias("_left"),
                    _cut("phrase", F.col("k") + 1, F.col("length") - F.col("k")).alias("_right"))
            .join(part("_left", "l"), ["lang", "_left"]).join(part("_right", "r"), ["lang", "_right"])
            .join(spark.createDataFrame(list(words.items()), "lang string, n bigint"), "lang"))
    score = cohesion(F.col("a"), F.col("l"), F.col("r"), F.col("n"))
    weakest = (cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("_c"))
                   .select("lang", "phrase", "a", "_c.l", "_c.r", "n", "_c.score"))
    # One word more is enough to look at: phrases between two others are as frequent as the longer one.
    shorter = F.array(_cut("phrase", 1, F.col("length") - 1), _cut("phrase", 2, F.col("length") - 1))
    inside = (found.where("length > 2").select("lang", F.explode(shorter).alias("phrase"), "f")
                   .groupBy("lang", "phrase").agg(F.max("f").alias("_longer")))
    whole = weakest.join(inside, ["lang", "phrase"], "left").where(
        F.col("_longer").isNull() | (F.col("_longer") * 100 < F.col("a") * whole_percent)).drop("_longer")
    order = [F.col("score").desc(), F.col("a").desc(), "phrase"]
    # The best of each share come first, so that no task sorts a whole language.
    salt = F.pmod(F.xxhash64("phrase"), F.lit(_SALTS))
    best = whole.withColumn("_salt", salt).withColumn(
        "_place", F.row_number().over(Window.partitionBy("lang", "_salt").orderBy(*order))).where(F.col("_place") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint").alias("rank")
    return best.select("lang", rank, "phrase", "a", "l", "r", "n", "score").where(F.col("rank") <= top)


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of every language of the documents."""
    return collocations(read_table(spark, root, "documents"))
