"""Mix the sources of a corpus to target weights by dependent rounding.

Each source gets a target number of words. A document of a source should then
appear ``target / source size`` times, which is rarely a whole number. Pivotal
rounding makes the copies whole while the words taken from the source stay at
the target: two documents with fractional copies trade words, in a random
direction, until one of them is whole, and the other goes on to the next
pair. At most one document per source is left to be rounded to the nearer
whole number alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nordlys.llm.common import document_key, durable, word_count
from nordlys.sources.io import read_table

# Rank prefixes of the reduction tree, finest first: each level pairs what up
# to 512 groups of the level below have left over.
TREE_BITS = (27, 18, 9, 0)
_WHOLE = 1e-9


def source_targets(sizes: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Add ``target`` to ``sizes`` (source, source_size, weight).

    The targets sum to ``share`` times all sizes and follow the weights. None
    exceeds ``max_repeats`` times its source's size: what a source cannot take
    is shared among the others by weight until no target is above its limit.
    Each round looks at sums over the sources only.
    """
    limit, level = F.col("source_size") * F.lit(float(max_repeats)), None
    while True:
        full = F.lit(False) if level is None else F.col("weight") * F.lit(level) >= limit
        total, held, open_weight = sizes.agg(
            F.sum("source_size"), F.sum(F.when(full, limit).otherwise(0.0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight").cast("double")))).first()
        left = share * (total or 0) - (held or 0.0)
        following = left / open_weight if open_weight else level
        if following is None or level is not None and following <= level * (1 + 1e-12):
            break
        level = following
    return sizes.withColumn("target", F.least(F.col("weight") * F.lit(float(level or 0.0)), limit))


def pair_off(size: float, copies: float, other_size: float, other_copies: float,
             chance: float) -> tuple[float, float]:
    """Trade words between two fractional documents until one is whole.

    Returns both copies. ``size * copies`` summed over the two is unchanged,
    and over ``chance`` (uniform in 0..1) each keeps its expected copies.
    """
    up, down = 1 - copies % 1, copies % 1
    other_up, other_down = 1 - other_copies % 1, other_copies % 1
    gain = min(up * size, other_down * other_size)
    loss = min(down * size, other_up * other_size)
    words = gain if chance < loss / (gain + loss) else -loss
    return copies + words / size, other_copies - words / other_size


def _fractional(copies):
    part = copies % 1
    return (part > _WHOLE) & (part < 1 - _WHOLE)


def _reduce_groups(last: bool):
    """Arrow step over rows sorted by ``grp``: pairs the fractional documents of
    each group, one after the other, and changes nothing but ``copies``.

    One document per group may stay fractional; on the ``last`` level it is
    rounded to the nearer whole number.
    """

    def with_copies(batch: pa.RecordBatch, copies: np.ndarray) -> pa.RecordBatch:
        place = batch.schema.get_field_index("copies")
        return batch.set_column(place, batch.schema.field(place), pa.array(copies))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            if waiting is not None:
                batch = pa.concat_batches([waiting, batch])
            group, size, copies, chance = (
                np.array(batch.column(c)) for c in ("grp", "size", "copies", "chance"))
            held = None
            for i in np.flatnonzero(_fractional(copies)):
                if held is not None and group[i] == group[held]:
                    copies[held], copies[i] = pair_off(size[held], copies[held], size[i],
                                                       copies[i], chance[i])
                    if not _fractional(copies[held]):
                        held = i if _fractional(copies[i]) else None
                else:
                    if last and held is not None:
                        copies[held] = round(copies[held])
                    held = i
            batch = with_copies(batch, copies)
            if held is None:
                waiting = None
                yield batch
            else:
                waiting = batch.slice(held, 1)
                yield from (batch.slice(0, held), batch.slice(held + 1))
        if waiting is not None:
            if last:
                waiting = with_copies(waiting, np.round(np.array(waiting.column("copies"))))
            yield waiting

    return run


def whole_copies(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Round ``copies`` of (key, source, size, copies) to whole numbers.

    Documents meet in a tree of fixed shape: a hash of the key places each
    one, and every level joins the leftovers of neighbouring groups, so no
    task ever holds a whole source and reruns give the same copies. Whole
    documents are spread by their own hash and only pass through.
    """
    place = F.xxhash64(F.col("key"), F.lit(seed))
    chance = F.pmod(F.xxhash64(F.lit(seed + 1), F.col("key")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    columns = ["key", "source", "size", "copies"]
    for bits in TREE_BITS:
        part = F.col("copies") % 1
        group = F.when((part > _WHOLE) & (part < 1 - _WHOLE), F.xxhash64(
            "source", F.lit(bits), F.shiftrightunsigned(place, 64 - bits) if bits else F.lit(0)))
        rows = docs.select(F.coalesce(group, place).alias("grp"), *columns, chance.alias("chance"))
        docs = (rows.repartition("grp").sortWithinPartitions("grp", "key")
                .mapInArrow(_reduce_groups(bits == 0), rows.schema).select(*columns))
    return docs.withColumn("copies", F.round("copies").cast("bigint"))


def mix_sources(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", share: float = 1.5,
                max_repeats: int = 2, seed: int = 0) -> DataFrame:
    """Copies of every document in the mix.

    ``weights`` holds (source, weight) with one row per source, NULL included.
    Returns (key, size, source_size, target, copies) per row of ``docs``:
    ``size`` counts words (0 for NULL texts, which are never taken), and
    ``copies`` is 0 to ``max_repeats``. Repeated rows are rounded one by one.
    """
    sized = durable(docs.select(document_key(id_col, text_col).alias("key"),
                                F.col(source_col).alias("source"),
                                word_count(F.col(text_col)).alias("size")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    known = F.col("s.source").eqNullSafe(F.col("w.source"))
    sizes = durable(sizes.alias("s").join(weights.alias("w"), known)
                    .select("s.source", "source_size", "weight"))
    targets = source_targets(sizes, share, max_repeats)
    rate = F.try_divide(F.col("target"), F.col("source_size"))
    planned = (sized.alias("d").join(targets.alias("w"), F.col("d.source").eqNullSafe(F.col("w.source")))
               .select("d.key", "d.source", "size", "source_size", "target",
                       F.when(F.col("size") > 0, F.least(rate, F.lit(float(max_repeats))))
                       .otherwise(0.0).alias("copies")))
    numbered = (planned.groupBy("key", "source", "size", "source_size", "target", "copies").count()
                .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("count").cast("int")))))
    each = numbered.select(
        F.struct("key", "row").alias("key"),
        F.struct("source", "source_size", "target").alias("source"),
        F.col("size").cast("double").alias("size"), "copies")
    return whole_copies(each, seed).select(
        "key.key", F.col("size").cast("bigint").alias("size"), "source.source_size",
        "source.target", "copies")


def apply_mix(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it."""
    keyed = docs.select(document_key(options.get("id_col", "doc_id"), options.get("text_col", "text"))
                        .alias("key"), F.struct("*").alias("row"))
    taken = mix_sources(docs, weights, **options).groupBy("key").agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("rows"))
    # Repeated rows share the copies of their key: the first ones get the rest.
    turn = F.row_number().over(Window.partitionBy("key").orderBy(F.lit(0)))
    own = F.floor(F.col("copies") / F.col("rows")) + (turn <= F.col("copies") % F.col("rows")).cast("int")
    return (keyed.join(taken.where("copies > 0"), "key").select("row", own.cast("int").alias("own"))
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("own"))).alias("copy"))
            .select("row.*"))


def repeating_weights(docs: DataFrame, pattern: tuple[int, ...], source_col: str = "source") -> DataFrame:
    """(source, weight): the weights of ``pattern``, repeating over the sources
    in code-point order, documents without a source last.

    Sources may be as many as hosts: they are sorted over all tasks and stored,
    and each stored part counts on from the parts before it.
    """
    names = durable(docs.select(F.col(source_col).alias("source")).distinct()
                    .orderBy(F.col("source").asc_nulls_last())).withColumn("part", F.spark_partition_id())
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = names.groupBy("part").count().select(
        "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last())) - 1
    place = (F.col("offset") + F.col("inside")) % len(pattern)
    return (names.withColumn("inside", inside).join(offsets, "part")
            .select("source", F.element_at(F.array(*map(F.lit, pattern)), (place + 1).cast("int")).alias("weight")))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the training mix takes from every document: sources weigh
    5, 2, 1 in turn and share 150% of all words."""
    docs = read_table(spark, root, "documents")
    mix = mix_sources(docs, repeating_weights(docs, (5, 2, 1)))
    return mix.select(F.col("key.id").alias("doc_id"), "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"), "copies")
