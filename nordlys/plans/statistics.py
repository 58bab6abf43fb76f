"""Official-statistics jobs: municipal panels on harmonised codes, price
indices, GDP with spliced population, and code-list checks.

Every landed statistics value is text, as in the published CSV. Codes are
kept as strings throughout (``0301`` must not become ``301``) and numbers
are parsed with the cleaning functions, so ``.`` and ``:`` become NULL.

Functions named ``*_from`` are pure DataFrame transforms; the functions
taking ``(spark, root)`` read the landed tables under ``root``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from nordlys.functions import clean_double, clean_int, clean_long, month_date, quarter_start, \
    safe_ratio, top_coded_age
from nordlys.operators.crosswalk import apply_crosswalk, carry_shares, code_crosswalk, linked_codes, \
    patch_change_log, target_shares
from nordlys.operators.fitting import fit_groups
from nordlys.operators.relational import content_digest, drop_zero_groups, pivot_strict, weighted_mean
from nordlys.operators.timeseries import interpolate_linear
from nordlys.session import output_dir, stored, use_utc
from nordlys.sources import publish, read_table, table_exists, write_csv, write_parquet, \
    write_partitioned_checkpoints

ANCHOR_DATE = "2020-01-01"
POPULATION_TABLE = "07459"
INCOME_TABLE = "06944"
CPI_MONTHLY_TABLE = "08981"
CPI_YEARLY_TABLE = "08184"
GDP_TABLE = "09190"
POP_QUARTERLY_TABLE = "01222"
POP_YEARLY_TABLE = "06913"
GDP_TOTAL, GDP_MAINLAND = "bnpb.nr23_9", "bnpb.nr23_9fn"
SPLICE_QUARTER = "1997K4"


# ---------------------------------------------------------------- code lists

def change_log_from(code_changes: DataFrame) -> DataFrame:
    """The published change log as ``ord, munid_from, munid_to, date, oldName, newName``."""
    return code_changes.select(
        F.col("ord").cast("bigint").alias("ord"),
        F.lpad("oldCode", 4, "0").alias("munid_from"),
        F.lpad("newCode", 4, "0").alias("munid_to"),
        F.try_to_date("changeOccurred", "yyyy-MM-dd").alias("date"),
        "oldName", "newName")


def code_history_from(code_changes: DataFrame) -> DataFrame:
    """Patched change log ordered by date, then ``ord``."""
    log = patch_change_log(change_log_from(code_changes))
    return (log.select("ord", "munid_from", "munid_to", "date", "oldName", "newName")
               .orderBy(F.col("date").asc_nulls_last(), F.col("ord").asc()))


def code_snapshots_from(code_changes: DataFrame, class_items: DataFrame) -> DataFrame:
    """Municipality code lists valid from each distinct change date."""
    dates = code_changes.select(F.col("changeOccurred").alias("valid_from")).distinct()
    lists = class_items.filter(F.col("classification") == "municipality")
    return (lists.join(dates, "valid_from", "left_semi")
                 .select("code", "name", F.to_date("valid_from").alias("date")))


def centrality_from(class_items: DataFrame) -> DataFrame:
    """Centrality classes of the latest published correspondence, as integers."""
    items = class_items.filter(F.col("classification") == "centrality")
    latest = items.select(F.max(F.to_date("valid_from"))).scalar()
    current = items.filter(F.to_date("valid_from") == latest)
    return (current.groupBy("code").agg(F.max("target_code").alias("target_code"))
                   .select(clean_int("code").alias("munid"),
                           clean_int("target_code").alias("centrality")))


def region_codes_from(region_cells: DataFrame) -> DataFrame:
    return (region_cells.filter(F.length("Region") == 4)
                        .select(F.col("Region").alias("code")).distinct())


def code_crosswalk_from(code_changes: DataFrame, region_cells: DataFrame,
                        anchor: str = ANCHOR_DATE) -> DataFrame:
    """Every code seen in the cells or the log, mapped forward and to the anchor."""
    log = patch_change_log(change_log_from(code_changes))
    codes = (region_codes_from(region_cells)
             .unionByName(log.select(F.col("munid_from").alias("code")))
             .unionByName(log.select(F.col("munid_to").alias("code")))
             .distinct())
    return code_crosswalk(codes, log, anchor)


def changed_codes_from(code_changes: DataFrame, anchor: str = ANCHOR_DATE) -> DataFrame:
    """The codes of the change log mapped forward and to the anchor; all other
    codes stay as they are."""
    log = patch_change_log(change_log_from(code_changes))
    codes = (log.select(F.col("munid_from").alias("code"))
             .unionByName(log.select(F.col("munid_to").alias("code"))))
    return code_crosswalk(codes, log, anchor)


# ------------------------------------------------------------- population

def population_cells_from(region_cells: DataFrame) -> DataFrame:
    """Municipal population cells ``year, Region, age, value`` with zero
    municipality-years removed.

    Cells are unique per (Region, year, age), so the window over
    (year, Region) sees at most one row per age.
    """
    cells = (region_cells
             .filter((F.col("table_id") == POPULATION_TABLE) & (F.length("Region") == 4))
             .select(clean_int("Tid").alias("year"), "Region",
                     top_coded_age("Alder").alias("age"),
                     clean_long("value").alias("value")))
    return drop_zero_groups(cells, ["year", "Region"], "value")


def harmonise_population_cells(cells: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Sum kept population cells per (year, anchor-date code, age)."""
    return sum_population(apply_crosswalk(cells, crosswalk, "Region", "code_anchor"))


def sum_population(mapped: DataFrame) -> DataFrame:
    return (mapped.groupBy("year", "munid", "age")
                  .agg(F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias("population"))
                  .select("year", "munid", "age", "population"))


def population_harmonised_from(region_cells: DataFrame, code_changes: DataFrame,
                               anchor: str = ANCHOR_DATE) -> DataFrame:
    """Population by year, anchor-date municipality and single age."""
    cw = changed_codes_from(code_changes, anchor)
    return harmonise_population_cells(population_cells_from(region_cells), cw)


def code_shares_from(cells: DataFrame, code_changes: DataFrame, anchor: str = ANCHOR_DATE) -> DataFrame:
    """How the municipalities of each year divide among anchor-date codes.

    A split municipality goes to all its successors in proportion to their
    population in the year of the split. Undoing a later merger divides it like
    the year before. Returns ``year, code, munid, share``.
    """
    anchor_d = F.to_date(F.lit(anchor))
    log = stored(patch_change_log(change_log_from(code_changes)).select("munid_from", "munid_to", "date").distinct())
    sizes = stored(cells.groupBy(F.col("Region").alias("code"), "year").agg(F.sum("value").alias("size")))
    ahead = log.where(F.col("date") <= anchor_d).select(
        "date", F.col("munid_from").alias("key"), F.col("munid_to").alias("target"), F.year("date").alias("size_year"))
    back = log.where(F.col("date") > anchor_d).select(
        "date", F.col("munid_to").alias("key"), F.col("munid_from").alias("target"),
        (F.year("date") - 1).alias("size_year"))
    jan1 = F.make_date("year", F.lit(1), F.lit(1))
    units = sizes.select("year", "code", F.col("code").alias("cur"), jan1.alias("at"))
    older = carry_shares(units.where(jan1 <= anchor_d), target_shares(ahead, sizes), ["year", "code"])
    # A change on 1 January already shapes the codes of that year.
    newer = carry_shares(units.where(jan1 > anchor_d).withColumn("at", F.date_add("at", 1)),
                         target_shares(back, sizes), ["year", "code"], forward=False)
    return older.unionByName(newer).withColumnRenamed("cur", "munid")


def population_apportioned_from(cells: DataFrame, shares: DataFrame) -> DataFrame:
    """Population by year, anchor-date municipality and age from kept cells and
    the ``shares`` of their codes."""
    return (cells.join(shares.withColumnRenamed("code", "Region"), ["year", "Region"])
                 .groupBy("year", "munid", "age")
                 .agg(F.coalesce(F.sum(F.col("share") * F.col("value")), F.lit(0.0)).alias("population")))


def county_controls_from(region_cells: DataFrame) -> DataFrame:
    """Published county cells ``county, year, age, value``."""
    return (region_cells
            .filter((F.col("table_id") == POPULATION_TABLE) & (F.length("Region") == 2))
            .select(F.col("Region").alias("county"), clean_int("Tid").alias("year"),
                    top_coded_age("Alder").alias("age"), clean_long("value").alias("value")))


def population_fitted_from(region_cells: DataFrame) -> DataFrame:
    """Municipal cells with ``fitted``, which adds up to the county's published
    figure for each age while municipalities keep their share of the county.

    ``fitted`` is NULL for a whole county and year that cannot be fitted; the
    column ``problem`` then says why.
    """
    county = F.substring("Region", 1, 2).alias("county")
    cells = population_cells_from(region_cells).select(
        "year", county, F.col("Region").alias("region"), "age", F.col("value").alias("population"))
    controls = (county_controls_from(region_cells).groupBy("year", "county", "age")
                .agg(F.sum("value").alias("control")))
    return fit_groups(cells, controls, ["year", "county"], "region", "age", "population", "control", "fitted")


def population_reconciliation_from(region_cells: DataFrame) -> DataFrame:
    """Yearly county sums of municipal cells against published county totals."""
    parts = (population_cells_from(region_cells)
             .select("year", F.substring("Region", 1, 2).alias("county"), "value")
             .groupBy("county", "year").agg(F.sum("value").cast("bigint").alias("parts_total")))
    controls = (county_controls_from(region_cells)
                .groupBy("county", "year").agg(F.sum("value").cast("bigint").alias("control_total")))
    return (parts.join(controls, ["county", "year"], "left")
                 .select("county", "year", "parts_total", "control_total",
                         F.abs(F.col("parts_total") - F.col("control_total")).alias("abs_diff")))


def population_age_bands_from(panel: DataFrame) -> DataFrame:
    """Five-year age bands (105 forms its own band)."""
    return (panel.withColumn("band_start", (F.floor(F.col("age") / 5) * 5).cast("int"))
                 .groupBy("year", "munid", "band_start")
                 .agg(F.sum("population").cast("bigint").alias("population")))


def population_growth_from(panel: DataFrame) -> DataFrame:
    """Year-over-year change of each municipality's total population."""
    totals = panel.groupBy("year", "munid").agg(F.sum("population").cast("bigint").alias("total"))
    w = Window.partitionBy("munid").orderBy("year")
    prev_year, prev_total = F.lag("year").over(w), F.lag("total").over(w)
    staged = totals.withColumn("prev_total",
                               F.when(prev_year == F.col("year") - 1, prev_total).cast("bigint"))
    return staged.select("year", "munid", "total", "prev_total",
                         (F.col("total") - F.col("prev_total")).alias("change"),
                         safe_ratio(F.col("total") - F.col("prev_total"),
                                    F.col("prev_total")).alias("rate"))


def stable_region_population_from(region_cells: DataFrame, code_changes: DataFrame) -> DataFrame:
    """Yearly population of groups of municipalities that stay comparable
    through all changes. A code without changes is a region of its own."""
    regions = linked_codes(patch_change_log(change_log_from(code_changes)))
    cells = apply_crosswalk(population_cells_from(region_cells), regions, "Region", "region", "_region")
    return (cells.groupBy("year", F.col("_region").alias("region"))
                 .agg(F.coalesce(F.sum("value"), F.lit(0)).cast("bigint").alias("population"),
                      F.count_distinct("Region").alias("n_codes")))


# ----------------------------------------------------------------- income

def income_per_code_from(region_cells: DataFrame) -> DataFrame:
    """Households ``h`` and mean income ``i`` per (year, published code).

    Keeps all-household cells (type 0, written ``0000`` or ``0``) of
    municipalities, drops ``.`` and ``:``; the same cell twice is summed.
    """
    cells = (region_cells
             .filter((F.col("table_id") == INCOME_TABLE) & (F.length("Region") == 4)
                     & (clean_int("HusholdType") == 0) & ~F.col("value").isin(".", ":"))
             .select(clean_int("Tid").alias("year"), "Region", "ContentsCode",
                     clean_double("value").alias("value")))
    return cells.groupBy("year", "Region").agg(
        F.sum(F.when(F.col("ContentsCode") == "AntallHushold", F.col("value"))).alias("h"),
        F.sum(F.when(F.col("ContentsCode") == "InntSkatt", F.col("value"))).alias("i"))


def income_harmonised_from(region_cells: DataFrame, code_changes: DataFrame,
                           anchor: str = ANCHOR_DATE,
                           crosswalk: DataFrame | None = None,
                           roll_back: bool = False) -> DataFrame:
    """Households and household-weighted income per year and harmonised code.

    Codes are rolled forward to the anchor date only; ``roll_back=True``
    also undoes later changes, as the population panel does.
    """
    cw = crosswalk if crosswalk is not None else changed_codes_from(code_changes, anchor)
    target = "code_anchor" if roll_back else "code_forward"
    mapped = apply_crosswalk(income_per_code_from(region_cells), cw, "Region", target)
    return (weighted_mean(mapped, ["year", "munid"], "h", "i", "nhouseholds", "income")
            .select("year", "munid", "nhouseholds", "income"))


# ------------------------------------------------------------- price index

def cpi_monthly_from(macro_cells: DataFrame) -> DataFrame:
    """Monthly index as a dated series, sorted by date (NULL dates last)."""
    rows = macro_cells.filter(F.col("table_id") == CPI_MONTHLY_TABLE)
    return (rows.select(month_date("Tid", "Maaned").alias("date"), clean_double("value").alias("cpi"))
                .orderBy(F.col("date").asc_nulls_last()))


def cpi_yearly_from(macro_cells: DataFrame) -> DataFrame:
    """Yearly index over its whole history."""
    rows = macro_cells.filter(F.col("table_id") == CPI_YEARLY_TABLE)
    return rows.select(clean_int("Tid").alias("year"), clean_double("value").alias("cpi"))


def income_real_terms_from(income: DataFrame, cpi_yearly: DataFrame,
                           base_year: int = 2015) -> DataFrame:
    """Income deflated to ``base_year`` prices with the yearly index."""
    idx = (cpi_yearly.groupBy("year")
           .agg(F.when(F.count_distinct("cpi") > 1,
                       F.raise_error(F.lit("conflicting price index values for one year"))
                        .cast("double"))
                 .otherwise(F.max("cpi")).alias("cpi")))
    base = idx.filter(F.col("year") == base_year).select(F.max("cpi")).scalar()
    joined = income.join(idx, "year", "left")
    return joined.select("year", "munid", "income", "cpi",
                         F.try_divide(F.col("income") * base, F.when(F.col("cpi") != 0, F.col("cpi")))
                          .alias("real_income"))


# ------------------------------------------------------ GDP and population

def _quarter_ordinal(d):
    return F.year(d) * 4 + F.quarter(d) - 1


def _one_value_per_time(series: DataFrame) -> DataFrame:
    """Collapse repeated cells of a series: identical values count once,
    different values for one period are an error."""
    return series.groupBy("time").agg(
        F.when(F.count_distinct("population") > 1,
               F.raise_error(F.lit("conflicting population values for one period")).cast("double"))
         .otherwise(F.max("population")).alias("population"))


def gdp_population_from(macro_cells: DataFrame) -> DataFrame:
    """Quarterly GDP, mainland GDP and population.

    Population before 1997Q4 is estimated: the yearly value for year Y sits
    at Q4 of Y-1, the observed 1997Q4 value replaces or adds that quarter,
    and quarters in between are filled linearly. From 1997Q4 on the quarterly
    series is used as observed. The series is a single national one with a
    fixed size (one row per quarter), so its window runs in one partition.
    """
    gdp_cells = (macro_cells.filter(F.col("table_id") == GDP_TABLE)
                 .select(quarter_start("Tid").alias("time"), "Makrost",
                         clean_double("value").alias("value")))
    gdp = pivot_strict(gdp_cells, ["time"], "Makrost", "value", [GDP_TOTAL, GDP_MAINLAND],
                       ["gdp", "gdp_mainland"])

    quarterly = _one_value_per_time(
        macro_cells.filter(F.col("table_id") == POP_QUARTERLY_TABLE)
                   .select(quarter_start("Tid").alias("time"), clean_double("value").alias("population")))
    yearly = _one_value_per_time(
        macro_cells.filter(F.col("table_id") == POP_YEARLY_TABLE)
                   .select(F.make_date(clean_int("Tid") - 1, F.lit(10), F.lit(1)).alias("time"),
                           clean_double("value").alias("population")))
    cut = F.to_date(F.lit("1997-10-01"))
    override = quarterly.filter(F.col("time") == cut)
    placed = (yearly.join(override.select("time"), "time", "left_anti")
                    .unionByName(override)
                    .filter(F.col("time") <= cut))
    bounds = placed.agg(F.min("time").alias("lo"))
    spine = bounds.select(F.explode(F.sequence("lo", cut, F.expr("INTERVAL 3 MONTHS"))).alias("time"))
    est = spine.join(placed, "time", "left").withColumn("_series", F.lit(1))
    est = interpolate_linear(est, ["_series"], "time", "population", "population_est",
                             x_numeric=_quarter_ordinal(F.col("time")))
    before = est.filter(F.col("time") < cut).select("time", F.col("population_est").alias("population"))
    population = before.unionByName(quarterly.filter(F.col("time") >= cut))
    return (gdp.join(population, "time", "inner")
               .select("time", "gdp", "gdp_mainland", "population"))


def gdp_per_capita_from(gdp_population: DataFrame) -> DataFrame:
    return gdp_population.select(
        "time", safe_ratio("gdp", "population").alias("gdp_pc"),
        safe_ratio("gdp_mainland", "population").alias("gdp_mainland_pc"))


# ------------------------------------------------------- code validation

def region_code_validation_from(region_cells: DataFrame, class_items: DataFrame) -> DataFrame:
    """Cells whose municipality code is not on the list valid on 1 January.

    The list valid for year Y is the latest municipality list dated on or
    before Y-01-01. Years and list dates are both small sets, so matching
    each year to its list is cheap; the cells themselves are first reduced
    to one row per (table, code, year).
    """
    cells = (region_cells.filter(F.length("Region") == 4)
             .groupBy("table_id", "Region", "Tid").agg(F.count(F.lit(1)).alias("cells"))
             .withColumn("_jan1", F.make_date(clean_int("Tid"), F.lit(1), F.lit(1))))
    lists = (class_items.filter(F.col("classification") == "municipality")
             .select(F.to_date("valid_from").alias("_list"), F.col("code").alias("Region")))
    dates = lists.agg(F.collect_set("_list")).scalar()
    tagged = (cells.withColumn("_dates", dates)
              .withColumn("_list", F.array_max(F.filter("_dates", lambda d: d <= F.col("_jan1"))))
              .drop("_dates"))
    known = tagged.join(lists, ["_list", "Region"], "left_semi")
    flagged = tagged.join(known.select("table_id", "Region", "Tid"),
                          ["table_id", "Region", "Tid"], "left_anti")
    return flagged.select("table_id", "Region", "Tid", "cells",
                          F.when(F.col("_list").isNull(), F.lit("no_list"))
                           .otherwise(F.lit("unknown_code")).alias("reason"))


# ------------------------------------------------ entry points (spark, root)

def centrality(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return centrality_from(read_table(spark, root, "class_items"))


def code_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the change log, its code snapshots and its span of years; return
    the log."""
    use_utc(spark)
    return write_code_history(spark, root, output_dir(spark, "code_history", root))


def code_snapshots(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return code_snapshots_from(read_table(spark, root, "code_changes"),
                               read_table(spark, root, "class_items"))


def code_crosswalk_table(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return code_crosswalk_from(read_table(spark, root, "code_changes"),
                               read_table(spark, root, "region_cells"))


def population_harmonised(spark: SparkSession, root: str) -> DataFrame:
    """Write the population panel by way of its yearly checkpoints, with the
    reconciliation against control totals; return the panel."""
    use_utc(spark)
    changes = read_table(spark, root, "code_changes")
    return write_population(spark, read_table(spark, root, "region_cells"), stored(changed_codes_from(changes)),
                            output_dir(spark, "population", root))


def population_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return population_reconciliation_from(read_table(spark, root, "region_cells"))


def _population(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return population_harmonised_from(read_table(spark, root, "region_cells"),
                                      read_table(spark, root, "code_changes"))


def population_age_bands(spark: SparkSession, root: str) -> DataFrame:
    return population_age_bands_from(_population(spark, root))


def population_growth(spark: SparkSession, root: str) -> DataFrame:
    return population_growth_from(_population(spark, root))


def stable_region_population(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return stable_region_population_from(read_table(spark, root, "region_cells"),
                                         read_table(spark, root, "code_changes"))


def population_apportioned(spark: SparkSession, root: str) -> DataFrame:
    """Write the shares of split municipalities; return the population panel in
    which each successor gets its part."""
    use_utc(spark)
    cells = stored(population_cells_from(read_table(spark, root, "region_cells")))
    shares = publish(code_shares_from(cells, read_table(spark, root, "code_changes")),
                     os.path.join(output_dir(spark, "population_apportioned", root), "shares"))
    return population_apportioned_from(cells, shares)


def population_fitted(spark: SparkSession, root: str) -> DataFrame:
    """Write the fitted population and the counties and years that could not be
    fitted; return the fitted population."""
    use_utc(spark)
    out = output_dir(spark, "population_fitted", root)
    fitted = stored(population_fitted_from(read_table(spark, root, "region_cells")))
    publish(fitted.where("problem is not null").select("year", "county", "problem").distinct(),
            os.path.join(out, "not_fitted"))
    return publish(fitted.select("year", "region", "age", "population", "fitted"), os.path.join(out, "fitted"))


def income_harmonised(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the income panel."""
    return publish(_income(spark, root), output_dir(spark, "income_harmonised", root))


def _income(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return income_harmonised_from(read_table(spark, root, "region_cells"),
                                  read_table(spark, root, "code_changes"))


def cpi_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the monthly index, sorted by date."""
    use_utc(spark)
    return publish(cpi_monthly_from(read_table(spark, root, "macro_cells")),
                   output_dir(spark, "cpi_monthly", root), [F.col("date").asc_nulls_last()])


def cpi_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the yearly index."""
    use_utc(spark)
    return publish(cpi_yearly_from(read_table(spark, root, "macro_cells")), output_dir(spark, "cpi_yearly", root))


def income_real_terms(spark: SparkSession, root: str) -> DataFrame:
    return income_real_terms_from(
        _income(spark, root), cpi_yearly_from(read_table(spark, root, "macro_cells")))


def gdp_population(spark: SparkSession, root: str) -> DataFrame:
    """Write and return quarterly GDP with population."""
    return publish(_gdp(spark, root), output_dir(spark, "gdp_population", root))


def _gdp(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return gdp_population_from(read_table(spark, root, "macro_cells"))


def gdp_per_capita(spark: SparkSession, root: str) -> DataFrame:
    return gdp_per_capita_from(_gdp(spark, root))


def region_code_validation(spark: SparkSession, root: str) -> DataFrame:
    """Write the cells with unknown codes to a quarantine table and return a
    summary of them."""
    use_utc(spark)
    return write_region_quarantine(spark, root, output_dir(spark, "region_quarantine", root))


# --------------------------------------------------------------- job runs

def write_code_history(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the change log, the code snapshots and the span of change years."""
    changes = read_table(spark, root, "code_changes")
    log = code_history_from(changes)
    write_csv(log, os.path.join(out, "code_history"))
    write_csv(code_snapshots_from(changes, read_table(spark, root, "class_items")),
              os.path.join(out, "code_snapshots"))
    span = log.agg(F.year(F.min("date")).alias("first_year"), F.year(F.max("date")).alias("last_year"))
    write_csv(span, os.path.join(out, "code_history_span"))
    return log


def write_region_quarantine(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Keep flagged statistics cells apart in a quarantine table."""
    cells = read_table(spark, root, "region_cells")
    flagged = stored(region_code_validation_from(cells, read_table(spark, root, "class_items")))
    quarantine = cells.join(flagged.select("table_id", "Region", "Tid", "reason"),
                            ["table_id", "Region", "Tid"], "inner")
    write_parquet(quarantine, os.path.join(out, "region_quarantine"))
    return flagged


POPULATION_CHECKPOINT_SCHEMA = StructType([
    StructField("munid", StringType()), StructField("age", IntegerType()),
    StructField("population", LongType()), StructField("year", IntegerType())])


def write_population(spark: SparkSession, cells: DataFrame, crosswalk: DataFrame, out: str) -> DataFrame:
    """Write the checkpoints of new and changed years, then the panel from all
    checkpoints and its reconciliation; return the panel.

    A digest of each year's cells on anchor-date codes is kept beside the
    checkpoints. It changes with the cells and with the change log, so a year is
    skipped exactly when its checkpoint would come out the same.
    """
    ckpt, digest_path = (os.path.join(out, name) for name in ("population_checkpoints", "population_digests"))
    mapped = apply_crosswalk(population_cells_from(cells), crosswalk, "Region", "code_anchor")
    digests = stored(content_digest(mapped, ["year"], ["munid", "age", "value"]))
    todo = digests
    if table_exists(spark, digest_path):
        known = spark.read.parquet(digest_path).select(F.col("year").alias("_year"), F.col("digest").alias("_digest"))
        todo = digests.join(known, F.col("year").eqNullSafe(F.col("_year")) & (F.col("digest") == F.col("_digest")),
                            "left_anti")
    of_years = lambda rows, years: rows.join(years.select(F.col("year").alias("_year")),
                                             F.col("year").eqNullSafe(F.col("_year")), "left_semi")
    write_partitioned_checkpoints(sum_population(of_years(mapped, todo)), ckpt, ["year"], replace=True)
    write_parquet(digests, digest_path)
    panel = of_years(spark.read.schema(POPULATION_CHECKPOINT_SCHEMA).option("header", True).csv(ckpt), digests) \
        .select("year", "munid", "age", "population")
    write_csv(panel, os.path.join(out, "population_panel"))
    write_csv(population_reconciliation_from(cells), os.path.join(out, "population_reconciliation"))
    return panel


def municipal_panel_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Centrality, harmonised population with its check, then harmonised income.

    Also writes the patched change log with its code snapshots and span of
    years, and the quarantine of cells whose code is not on the valid list.
    The change log and crosswalk are built once and shared by population and
    income. Population years whose checkpoint under ``out`` still holds
    are not recomputed; each year's checkpoint is a compressed CSV folder and
    the panel CSV is rebuilt from all checkpoints. Returns the panel.
    """
    use_utc(spark)
    out = out or output_dir(spark, "municipal_panel", root)
    cells = read_table(spark, root, "region_cells")
    changes = read_table(spark, root, "code_changes")
    classes = read_table(spark, root, "class_items")

    write_csv(centrality_from(classes), os.path.join(out, "centrality"))

    cw = stored(changed_codes_from(changes))
    panel = write_population(spark, cells, cw, out)
    income = income_harmonised_from(cells, changes, crosswalk=cw)
    write_csv(income, os.path.join(out, "income_panel"))
    write_code_history(spark, root, out)
    write_region_quarantine(spark, root, out)
    return panel


def macro_tables_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Price-index and national-accounts job: writes the monthly index (sorted
    by date, NULL dates last), the yearly index and quarterly GDP with
    population as headed CSV, replacing earlier outputs. Returns the monthly
    index as written."""
    use_utc(spark)
    out = out or output_dir(spark, "macro_tables", root)
    macro = read_table(spark, root, "macro_cells")
    monthly_path = os.path.join(out, "cpi_monthly")
    write_csv(cpi_monthly_from(macro), monthly_path)
    write_csv(cpi_yearly_from(macro), os.path.join(out, "cpi_yearly"))
    write_csv(gdp_population_from(macro), os.path.join(out, "gdp_population"))
    return (spark.read.schema("date date, cpi double").option("header", True).csv(monthly_path)
            .orderBy(F.col("date").asc_nulls_last()))
