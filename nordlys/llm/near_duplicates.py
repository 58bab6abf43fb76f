"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint condenses the word shingles of a text into 64 bits; texts that
share most shingles differ in few bits. Two fingerprints are linked when they
differ in at most ``max_distance`` bits, and linked documents form groups.

To find links without comparing all pairs, the 64 bits are cut into
``max_distance + 1`` blocks: fingerprints that are linked agree in at least
one block. Each block value is a shard, and each shard is searched with a
BK-tree of its own. Trees hold fingerprints of all documents, so they are
built where the shuffle brings a shard together and are never sent to the
driver or to every executor. Shards above ``TREE_LIMIT`` fingerprints are cut
again by the bits they do not yet share, which loses no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nordlys.llm.common import document_key, durable
from nordlys.sources.io import read_table

HASH_SEED = 42
TREE_LIMIT = 2_000
_SHINGLE_BLOCK = 65_536


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text.

    ASCII letters are lower-cased; shingles are ``shingle_words`` consecutive
    words, repeats included (a shorter text is one shingle). A bit is set when
    it is set in more than half of the shingle hashes. NULL and blank texts
    give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = list(map(b" ".join, zip(*(words[i:] for i in range(width)))))
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(shingles), _SHINGLE_BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED)
                           for s in shingles[at:at + _SHINGLE_BLOCK]], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > len(shingles), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str,
                      shingle_words: int = 3) -> DataFrame:
    """(id, fp) for every row of ``docs``; ``fp`` holds the 64 bits as a bigint."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)],
                              dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints.view(np.int64))], names=["id", "fp"])

    schema = T.StructType([source.schema["id"], T.StructField("fp", T.LongType())])
    return source.mapInArrow(compute, schema)


def tree_groups(prints: list[int], radius: int) -> list[int]:
    """Group leader (an index) of each distinct fingerprint of one shard.

    Fingerprints enter a BK-tree one by one: a node's children are keyed by
    their Hamming distance to it, so by the triangle inequality only edges
    within ``radius`` of the probe's own distance can lead to a match. A
    subtree whose members all belong to the probe's group already is skipped,
    which keeps dense clusters of near copies from being compared pairwise.
    """
    leader = list(range(len(prints)))
    children: list[dict[int, int]] = [{} for _ in prints]
    uniform = [True] * len(prints)

    def find(i: int) -> int:
        while leader[i] != i:
            leader[i] = leader[leader[i]]
            i = leader[i]
        return i

    for new in range(1, len(prints)):
        probe, stack = prints[new], [0]
        while stack:
            node = stack.pop()
            if uniform[node] and find(node) == find(new):
                continue
            distance = (probe ^ prints[node]).bit_count()
            if distance <= radius:
                a, b = find(node), find(new)
                leader[max(a, b)] = min(a, b)
            stack += [child for edge, child in children[node].items()
                      if abs(edge - distance) <= radius]
        path, node = [], 0
        while node is not None:
            path.append(node)
            distance = (probe ^ prints[node]).bit_count()
            node = children[node].get(distance)
        children[path[-1]][distance] = new
        for node in reversed(path):
            group = find(node)
            uniform[node] = (find(new) == group if uniform[node] else
                             all(uniform[c] and find(c) == group for c in children[node].values()))
    return [find(i) for i in range(len(prints))]


def _link_shards(radius: int):
    """Arrow step over rows (mask, shard, fp) sorted by shard: star-shaped links
    from each fingerprint to the leader of its group, for one shard at a time."""

    def links(shard: list[int]) -> Iterator[tuple[int, int]]:
        if len(shard) > 1:
            for i, first in enumerate(tree_groups(shard, radius)):
                if first != i:
                    yield shard[i], shard[first]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, shard = None, []
        for batch in batches:
            found = []
            for mask, value, fp in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if (mask, value) != current:
                    found += links(shard)
                    current, shard = (mask, value), []
                shard.append(fp & 0xFFFFFFFFFFFFFFFF)
            yield _pairs(found)
        yield _pairs(list(links(shard)))

    def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
        both = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.ascontiguousarray(both[:, i])) for i in range(2)], names=["a", "b"])

    return run


def _blocks(free: int, parts: int) -> list[int]:
    """The set bits of ``free``, cut into ``parts`` masks of about equal size."""
    bits = [1 << b for b in range(64) if free >> b & 1]
    cuts = [len(bits) * i // parts for i in range(parts + 1)]
    return [sum(bits[a:b]) for a, b in zip(cuts, cuts[1:])]


def _deal_to_shards(parts: int):
    """Arrow step over (fp, mask, free): one row (mask, shard, fp) for each block
    of the free bits. The mask tells which bits the members of a shard share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, masks, free = (np.array(c) for c in batch.columns)
            for mask, bits in set(zip(masks.tolist(), free.tolist())):
                own = prints[(masks == mask) & (free == bits)]
                for block in _blocks(bits & 0xFFFFFFFFFFFFFFFF, parts):
                    finer = np.array([block], np.uint64).view(np.int64)[0] | mask
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), finer)), pa.array(own & finer), pa.array(own)],
                        names=["mask", "shard", "fp"])

    return run


def fingerprint_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within
    ``max_distance`` bits of each other, directly or through other links."""
    found, pending = None, prints.select("fp", F.lit(0).cast("bigint").alias("mask"),
                                         F.lit(-1).cast("bigint").alias("free"))
    while True:
        shards = pending.mapInArrow(_deal_to_shards(max_distance + 1), "mask bigint, shard bigint, fp bigint")
        # Only bits in which the members of a large shard differ can divide it.
        differ = F.bit_or("fp").bitwiseXOR(F.bit_and("fp"))
        large = durable(shards.groupBy("mask", "shard").agg(F.count(F.lit(1)).alias("n"), differ.alias("free"))
                        .where(F.col("n") > TREE_LIMIT).select("mask", "shard", "free"))
        none_large = large.isEmpty()
        small = shards if none_large else shards.join(large, ["mask", "shard"], "left_anti")
        links = (small.repartition("mask", "shard").sortWithinPartitions("mask", "shard", "fp")
                 .mapInArrow(_link_shards(max_distance), "a bigint, b bigint"))
        found = links if found is None else found.union(links)
        if none_large:
            return found
        pending = durable(shards.join(large, ["mask", "shard"]).select("fp", "mask", "free"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected links (a, b).

    Each round merges every node into its neighbour of lowest pseudo-random
    priority and keeps only links between merged nodes, so long chains shrink
    as fast as stars and the number of rounds grows with the logarithm of the
    largest component. Rounds are checkpointed.
    """
    links = durable(links.where("a != b").distinct())
    roots, turn = None, 0
    while roots is None or not links.isEmpty():
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        priority = lambda c: F.xxhash64(F.col(c), F.lit(turn))
        merged = durable(
            both.groupBy("a").agg(F.min(F.struct(priority("b").alias("p"), "b")).alias("near"))
            .select(F.col("a").alias("node"),
                    F.when(F.col("near.p") < priority("a"), F.col("near.b"))
                    .otherwise(F.col("a")).alias("root")))
        if roots is None:
            roots = merged
        else:
            step = merged.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = roots.join(step, "root", "left").select(
                "node", F.coalesce("next", "root").alias("root"))
        ends = [merged.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in "ab"]
        links = durable(links.join(ends[0], "a").join(ends[1], "b")
                        .select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
                        .where("a != b").distinct())
        turn += 1
    return roots


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links of at
    most ``max_distance`` differing bits, the row's own id included; it is
    NULL only where no document of the group has an id. Repeated rows appear
    as often as in ``docs``; an empty table gives an empty result. Columns of
    ``docs`` other than the two named ones are not read.
    """
    prints = durable(with_fingerprints(docs, id_col, text_col, shingle_words))
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first_id"))
    roots = durable(connected_components(fingerprint_links(distinct.select("fp"), max_distance)))
    linked = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
    linked = durable(linked.select("fp", "first_id", F.coalesce("root", "fp").alias("root")))
    groups = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = linked.join(groups, "root").select("fp", "component_id")
    return prints.join(members, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with
    the smallest id. Of repeated rows one stays; columns are unchanged."""
    keyed = docs.select(document_key(id_col, text_col).alias("key"), F.struct("*").alias("row"))
    groups = near_duplicate_groups(
        keyed.select("key", F.col("row")[text_col].alias("text")), "key", "text",
        shingle_words, max_distance)
    kept = groups.where("key = component_id").select("key").distinct()
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, root, "documents"))
