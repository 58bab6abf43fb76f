from __future__ import annotations

import itertools
import zlib
from collections import defaultdict

import pytest
from llm.rows import odd_rows, prose
from pyspark.sql import functions as F

from nordlys.llm import curve_shards as cs


@pytest.mark.parametrize("dimensions,bits", [(2, 3), (3, 2), (4, 2)])
def test_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    cells = [(list(c),) for c in itertools.product(range(2 ** bits), repeat=dimensions)]
    rows = spark.createDataFrame(cells, "cell array<int>").select(
        "cell", cs.hilbert_index(F.col("cell"), dimensions, bits).alias("place")).collect()
    path = [r["cell"] for r in sorted(rows, key=lambda r: r["place"])]
    assert sorted(r["place"] for r in rows) == list(range(len(cells)))
    assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(path, path[1:]))


def check_law(rows, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    counts = [len(slots[s]) for s in range(shards)]
    assert set(slots) <= set(range(shards)) and max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_equal_runs_and_pruning(spark):
    docs = spark.range(4000).selectExpr(
        "id as doc_id", "pmod(xxhash64(id), 1000) as size", "concat('s', pmod(hash(id), 20)) as source",
        "if(id % 3 = 0, 'en', concat('l', pmod(hash(id + 1), 8))) as lang")
    rows = cs.curve_shards(docs, ["size", "lang", "source"], 40, ["doc_id"]).collect()
    assert len(rows) == 4000
    check_law(rows, 40)
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r["shard"]].append(r)
    # A filter on any one column has to open only part of the shards.
    opened = {
        "size": sum(min(r["size"] for r in s) <= 500 <= max(r["size"] for r in s) for s in by_shard.values()),
        "source": sum(min(r["source"] for r in s) <= "s15" <= max(r["source"] for r in s) for s in by_shard.values()),
        "lang": sum(min(r["lang"] for r in s) <= "l3" <= max(r["lang"] for r in s) for s in by_shard.values())}
    assert all(n <= 28 for n in opened.values()), opened


def test_values_that_begin_alike_fall_into_different_ranges(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, 'https://example.org/hot', "
                                        "format_string('https://example.org/%03d', pmod(hash(id), 20))) as source",
                                        "pmod(xxhash64(id), 1000) as size")
    borders = cs.text_borders(docs, "source")
    assert 15 <= len(borders) <= 32 and borders == sorted(set(borders))
    assert cs.text_borders(docs.where("false"), "source") == []
    rows = cs.curve_shards(docs, ["size", "source"], 40, ["doc_id"]).collect()
    check_law(rows, 40)
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r["shard"]].append(r["source"])
    assert sum(min(s) <= "https://example.org/007" <= max(s) for s in by_shard.values()) <= 20


def test_law_holds_for_documents(spark, tmp_path, make_docs):
    rows = [(i, prose(i % 50, 20), "en" if i % 2 else None, f"s{i % 7}", 1) for i in range(500)] + odd_rows()
    make_docs(rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = cs.document_shards(spark, str(tmp_path)).collect()
    check_law(got, 40)
    plain = lambda text: (text or "").encode()
    assert sorted((r["doc_id"] or -1, r["size"], r["text_crc32"]) for r in got) == sorted(
        (i or -1, len(plain(t)) + 16, zlib.crc32(plain(t))) for i, t, *_ in rows)


def test_odd_and_few_rows(spark, odd_docs, make_docs, tmp_path):
    few = cs.curve_shards(odd_docs.drop("shard", "slot"), ["n_chars", "lang", "source"], 4, ["doc_id"])
    rows = few.collect()
    assert len(rows) == odd_docs.count()
    check_law(rows, 4)
    assert cs.curve_shards(make_docs([]), ["n_chars", "lang"], 4, ["doc_id"]).collect() == []
    cs.write_shards(few.select("doc_id", "shard", "slot"), f"{tmp_path}/shards")
    assert spark.read.parquet(f"{tmp_path}/shards").count() == len(rows)


def test_same_values_everywhere(spark):
    rows = cs.curve_shards(spark.range(100).selectExpr("1 as size", "'x' as lang"), ["size", "lang"], 7, ["size"])
    check_law(rows.collect(), 7)
