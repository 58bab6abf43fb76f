"""Documents packed into as few training sequences of a fixed length as possible.

The packing is planned on the histogram of lengths alone. A pattern is a set of
lengths that fits into one sequence; the plan says how often to use which pattern.
That is a linear program with one constraint per length. Its prices start
proportional to the lengths and fall by a factor for lengths that are mostly
covered; a knapsack table finds the patterns worth most at these prices. Usage is
rounded down, and the pieces left over go where they fit best.

The histogram has no more entries than a sequence has tokens, so the plan is made
in one place whatever the number of documents. Placing the documents runs on Spark.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nordlys.llm.bpe import _byte_letters
from nordlys.llm.common import durable, text_and
from nordlys.sources.io import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Rounds of pricing, how fast prices fall, and the part of what is left that a
# pattern may take in one round.
ROUNDS, PRICE_FALL, STEP = 100, 0.2, 0.7

Pattern = tuple[int, ...]


# ------------------------------------------------------------------- tokens

@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """Encoder of a byte-level BPE vocabulary file whose ids follow its merges."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocabulary = {t: i for t, i in spec["model"]["vocab"].items() if t not in special}
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"ids of {path} do not follow its merges")
    byte = {letter: b for b, letter in _byte_letters().items()}
    ranks = {bytes(map(byte.__getitem__, token)): i for token, i in vocabulary.items()}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode_pieces(docs: DataFrame, vocabulary: str | None = None, text_col: str = "text",
                  keep: tuple[str, ...] = ("doc_id",), capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The token ids of every document, closed by an end token, in pieces.

    Documents of up to ``capacity`` tokens stay whole; longer ones are cut into
    pieces of that length, the first of which may be shorter. Returns ``keep``,
    ``piece``, ``start`` (ids before it), ``length`` and ``ids`` (32-bit little-endian
    integers). ``vocabulary`` is a path that every executor can open; it defaults to
    a file in the folder that TOKENIZER_DIR names there. NULL counts as ''.
    """
    source = text_and(docs, text_col, keep)
    schema = T.StructType([*source.schema.fields[1:], *T.StructType.fromDDL(
        "piece int, start bigint, length bigint, ids binary").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
        end = np.array([END_OF_DOCUMENT], "<u4")
        for batch in batches:
            for part in (batch.slice(at, 512) for at in range(0, len(batch), 512)):
                rows, pieces = [], []
                for row, text in enumerate(part.column(0).to_pylist()):
                    ids = np.concatenate([tokenizer.encode_to_numpy(text or "", allowed_special="all"), end]).astype("<u4")
                    starts = [0, *range((len(ids) - 1) % capacity + 1, len(ids), capacity)]
                    for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                        rows.append(row)
                        pieces.append((piece, a, b - a, ids[a:b].tobytes()))
                kept = part.select(range(1, part.num_columns)).take(pa.array(rows, pa.int64())) if rows else part.slice(0, 0)
                yield pa.RecordBatch.from_arrays(
                    [*(kept.columns if rows else kept.columns[1:]),
                     *(pa.array(column, type) for column, type in zip(
                         list(zip(*pieces)) or [[]] * 4, [pa.int32(), pa.int64(), pa.int64(), pa.binary()]))],
                    names=schema.names)

    return source.mapInArrow(run, schema)


# --------------------------------------------------------------------- plan

def knapsack(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """For every room up to ``capacity`` the length to put in first for the greatest
    total price, 0 to leave one place empty. Of equal values the longest counts."""
    order = np.argsort(-lengths)
    lengths, prices = lengths[order], prices[order]
    fitting = np.searchsorted(-lengths, -np.arange(capacity + 1))
    best, first = np.zeros(capacity + 1), np.zeros(capacity + 1, "int64")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        fit = slice(fitting[room], None)
        if fitting[room] < len(lengths):
            values = best[room - lengths[fit]] + prices[fit]
            choice = int(values.argmax())
            if values[choice] > best[room]:
                best[room], first[room] = values[choice], lengths[fit][choice]
    return first


def pattern_with(length: int, first: np.ndarray, capacity: int) -> Pattern:
    """The pattern worth most among those that hold ``length``."""
    pattern, room = [length], capacity - length
    while room > 0:
        if first[room]:
            pattern.append(int(first[room]))
        room -= max(int(first[room]), 1)
    return tuple(sorted(pattern, reverse=True))


def pattern_usage(counts: Mapping[int, int], capacity: int) -> dict[Pattern, float]:
    """How often to use which pattern, in fractions, so that no length is used more
    often than it occurs and nearly all are used up."""
    lengths = np.array(sorted(counts), "int64")
    occurs = np.array([counts[length] for length in lengths.tolist()], "float64")
    place, left, usage = {length: i for i, length in enumerate(lengths.tolist())}, occurs.copy(), Counter()
    for _ in range(ROUNDS):
        open_ = left > 1e-6 * occurs
        if not open_.any():
            break
        prices = lengths * np.exp(-PRICE_FALL * (1 - left / occurs))
        first = knapsack(lengths[open_], prices[open_], capacity)
        for length in lengths[open_][::-1].tolist():
            pattern = pattern_with(length, first, capacity)
            needs = Counter(pattern)
            amount = STEP * min(left[place[one]] / n for one, n in needs.items())
            usage[pattern] += amount
            for one, n in needs.items():
                left[place[one]] -= amount * n
    return usage


def fit_best(left: Mapping[int, int], patterns: list[tuple[Pattern, int]], capacity: int) -> list[tuple[Pattern, int]]:
    """Add what is ``left`` to the patterns, longest first, each where the least room
    remains. Equal sequences are handled together, so the work depends on the number
    of lengths and patterns, not on how often they occur."""
    by_room: list[list[tuple[Pattern, int]]] = [[] for _ in range(capacity + 1)]
    for pattern, times in patterns:
        by_room[capacity - sum(pattern)].append((pattern, times))
    for length in sorted(left, reverse=True):
        n = left[length]
        while n > 0:
            room = next((room for room in range(length, capacity + 1) if by_room[room]), None)
            if room is None:
                each = min(capacity // length, n)
                by_room[capacity - each * length].append(((length,) * each, n // each))
                n %= each
                continue
            pattern, times = by_room[room].pop()
            used = min(times, n)
            if times > used:
                by_room[room].append((pattern, times - used))
            by_room[room - length].append((pattern + (length,), used))
            n -= used
    return [found for group in by_room for found in group]


def plan_sequences(counts: Mapping[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[Pattern, int]]:
    """Patterns and how many sequences follow each, using every piece exactly once."""
    left, patterns = Counter(counts), []
    for pattern, amount in pattern_usage(counts, capacity).items():
        times = int(amount + 1e-6)
        if times:
            patterns.append((pattern, times))
            for length in pattern:
                left[length] -= times
    return fit_best(left, patterns, capacity)


# ---------------------------------------------------------------- placement

def slots(plan: list[tuple[Pattern, int]]) -> tuple[np.ndarray, ...]:
    """The plan as runs of equal pieces, sorted by length and number.

    A run starts with piece number ``rank`` of its ``length`` and fills ``times``
    sequences from ``sequence`` on at ``offset``, then the next place in them.
    """
    taken, runs, sequence = Counter(), [], 0
    for pattern, times in plan:
        offset = 0
        for length, n in Counter(pattern).items():
            runs.append((length, taken[length], times, sequence, offset))
            taken[length] += n * times
            offset += n * length
        sequence += times
    runs = np.array(sorted(runs), "int64").reshape(-1, 5)
    return tuple(runs.T)


# Pieces of equal length are numbered within groups of so many consecutive rows.
GROUP_BITS = 20


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Pieces in a sequence follow each other without gaps. Repeated rows are pieces of
    their own; no pieces give no sequences.
    """
    spark = pieces.sparkSession
    pieces = durable(pieces.withColumn("_group", F.shiftright(F.monotonically_increasing_id(), GROUP_BITS)))
    counts = durable(pieces.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n")))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    runs = spark.sparkContext.broadcast(slots(plan_sequences(histogram, capacity)))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, ranks, times, sequences, offsets = runs.value
        # Lengths and numbers in one ascending key.
        key = lambda length, rank: length * (1 << 44) + rank
        length, rank = length.to_numpy("int64"), rank.to_numpy("int64")
        run = np.searchsorted(key(lengths, ranks), key(length, rank), side="right") - 1
        copy, sequence = np.divmod(rank - ranks[run], times[run])
        return pd.DataFrame({"sequence_id": sequences[run] + sequence, "offset": offsets[run] + copy * length})

    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("length", "_group").orderBy(F.lit(0))) - 1
    numbered = pieces.withColumn("_number", number).join(starts, ["length", "_group"])
    placed = numbered.withColumn("_place", place("length", F.col("_before") + F.col("_number")))
    return placed.select(*[c for c in pieces.columns if c != "_group"], "_place.sequence_id", "_place.offset")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every document, with a digest of its ids."""
    pieces = encode_pieces(read_table(spark, root, "documents"))
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
