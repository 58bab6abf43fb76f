"""Laws the jobs must keep, checked on the landed tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_root, normalized
from nordlys.plans import electricity, statistics, traffic


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_harmonisation_conserves_yearly_totals(spark, scale):
    root = data_root(scale)
    cells = statistics.population_cells_from(spark.read.parquet(f"{root}/region_cells.parquet"))
    kept = {r.year: r.total for r in
            cells.groupBy("year").agg(F.coalesce(F.sum("value"), F.lit(0)).alias("total")).collect()}
    panel = statistics.population_harmonised(spark, root)
    got = {r.year: r.total for r in panel.groupBy("year").agg(F.sum("population").alias("total")).collect()}
    assert got == kept


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_age_bands_add_up(spark, scale):
    root = data_root(scale)
    bands = statistics.population_age_bands(spark, root).groupBy("year", "munid") \
        .agg(F.sum("population").alias("b"))
    totals = statistics.population_growth(spark, root).select("year", "munid", F.col("total").alias("t"))
    joined = bands.join(totals, ["year", "munid"], "full_outer")
    assert joined.filter(~F.col("b").eqNullSafe(F.col("t"))).count() == 0


@pytest.mark.parametrize("job", [traffic.traffic_volume, traffic.traffic_stations,
                                 electricity.total_load, statistics.population_harmonised,
                                 traffic.traffic_gap_interpolation])
def test_results_do_not_depend_on_partitioning(spark, job):
    root = data_root("sf0.01")
    prev = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = normalized(job(spark, root).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = normalized(job(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", prev)
    assert few == many


def test_income_roll_back_option_uses_anchor_codes(spark):
    root = data_root("sf0.01")
    cells = spark.read.parquet(f"{root}/region_cells.parquet")
    changes = spark.read.parquet(f"{root}/code_changes.parquet")
    forward = statistics.income_harmonised_from(cells, changes)
    both = statistics.income_harmonised_from(cells, changes, roll_back=True)
    totals = [d.groupBy("year").agg(F.sum("nhouseholds").alias("n")).orderBy("year").collect()
              for d in (forward, both)]
    assert totals[0] == totals[1]
    anchor_codes = {r.code_anchor for r in statistics.code_crosswalk_table(spark, root).collect()}
    assert {r.munid for r in both.select("munid").distinct().collect()} <= anchor_codes
