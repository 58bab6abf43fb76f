"""Tables fitted to control totals."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from nordlys.operators.fitting import fit_table
from nordlys.plans.statistics import county_controls_from, population_fitted_from

CELLS = "table_id string, Region string, Alder string, ContentsCode string, Tid string, value string"


def fit(cells, row_totals, column_totals):
    cells = np.array(cells)
    unit = cells.sum()
    return fit_table(cells, np.array(row_totals) * unit, np.array(column_totals) * unit)


def test_agrees_with_plain_scaling():
    rng = np.random.default_rng(5)
    cells = rng.integers(1, 1000, (12, 30))
    target = rng.integers(1, 1000, (12, 30))
    rows, columns = target.sum(axis=1), target.sum(axis=0)
    plain = cells.astype(float)
    for _ in range(3000):
        plain *= columns / plain.sum(axis=0)
        plain *= (rows / plain.sum(axis=1))[:, None]
    assert np.allclose(fit(cells, rows, columns), plain, rtol=0, atol=1e-5)


def test_limit_of_scaled_tables_is_reached():
    # Row 0 needs all of column 0, so row 1 tends to nothing there.
    assert np.allclose(fit([[5, 0], [5, 7]], [10, 4], [10, 4]), [[10, 0], [0, 4]], atol=1e-6)
    # The same inside a larger table, behind a first block of the same kind.
    cells = [[3, 0, 0, 0], [2, 4, 0, 0], [1, 1, 6, 2], [5, 1, 3, 9]]
    fitted = fit(cells, [6, 5, 8, 7], [6, 5, 9, 6])
    assert np.allclose(fitted.sum(axis=0), [6, 5, 9, 6], atol=1e-6)
    assert np.allclose(fitted.sum(axis=1), [6, 5, 8, 7], atol=1e-6)
    assert np.allclose(fitted[2:, :2], 0) and (fitted[2:, 2:] > 0).all()


@pytest.mark.parametrize("rows, columns", [([11, 3], [10, 4]), ([10, 4], [10, 5])])
def test_totals_that_no_table_has(rows, columns):
    assert fit([[5, 0], [5, 7]], rows, columns) is None


def test_every_small_table_is_fitted_exactly_when_one_exists():
    """All zero patterns of 3 x 3 tables with many totals, against a search over
    whole-number tables (totals of whole numbers have such a table if any)."""
    rng = np.random.default_rng(7)
    for _ in range(400):
        cells = rng.integers(0, 3, (3, 3))
        if not cells.any():
            continue
        rows, columns = rng.multinomial(6, [1 / 3] * 3), rng.multinomial(6, [1 / 3] * 3)
        fitted = fit(cells, rows, columns)
        assert (fitted is not None) == exists(cells > 0, list(rows), list(columns)), (cells, rows, columns)
        if fitted is not None:
            assert np.allclose(fitted.sum(axis=0), columns, atol=1e-6)
            assert np.allclose(fitted.sum(axis=1), rows, atol=1e-6)
            assert not fitted[cells == 0].any()


def exists(support, rows, columns, cell=0):
    i, j = divmod(cell, 3)
    if i == 3:
        return not any(rows) and not any(columns)
    for amount in range(min(rows[i], columns[j]) + 1 if support[i, j] else 1):
        rows[i], columns[j] = rows[i] - amount, columns[j] - amount
        found = (j < 2 or rows[i] == 0) and exists(support, rows, columns, cell + 1)
        rows[i], columns[j] = rows[i] + amount, columns[j] + amount
        if found:
            return True
    return False


def test_population_meets_county_figures(spark):
    cell = lambda region, age, year, value: ("07459", region, age, "Personer1", year, value)
    rows = [cell("0101", "000", "2020", "30"), cell("0101", "105+", "2020", "10"), cell("0102", "000", "2020", "20"),
            cell("0102", "105+", "2020", "."), cell("01", "000", "2020", "55"), cell("01", "105+", "2020", "11"),
            # 2021 has no figure for one age, 2022 agrees, 2023 asks for people in an age where nobody lives.
            cell("0101", "000", "2021", "30"), cell("0101", "001", "2021", "30"), cell("01", "000", "2021", "30"),
            cell("0101", "000", "2022", "30"), cell("0102", "000", "2022", "12"), cell("01", "000", "2022", "42"),
            cell("0101", "000", "2023", "30"), cell("0101", "001", "2023", "0"), cell("01", "000", "2023", "30"),
            cell("01", "001", "2023", "2")]
    fitted = population_fitted_from(spark.createDataFrame(rows, CELLS)).collect()
    by = {(r["year"], r["region"], r["age"]): r for r in fitted}
    assert len(by) == 10
    first = {k[1:]: r["fitted"] for k, r in by.items() if k[0] == 2020}
    assert first["0102", 105] == 0 and by[2020, "0102", 105]["population"] is None
    assert first["0101", 0] + first["0102", 0] == pytest.approx(55, abs=1e-6)
    assert first["0101", 0] + first["0101", 105] == pytest.approx(40 * 66 / 60, abs=1e-6)
    assert all(r["fitted"] is None and r["problem"] for k, r in by.items() if k[0] in (2021, 2023))
    assert all(r["fitted"] == pytest.approx(r["population"]) for k, r in by.items() if k[0] == 2022)


def test_landed_counties_meet_their_figures(spark):
    cells = spark.read.parquet(f"{data_root('sf0.01')}/region_cells.parquet")
    fitted = population_fitted_from(cells).where("problem is null").groupBy("year", "county", "age").agg(
        F.sum("fitted").alias("fitted"))
    controls = county_controls_from(cells)
    compared = fitted.join(controls, ["year", "county", "age"]).collect()
    assert len(compared) == fitted.count() > 0
    assert all(abs(r["fitted"] - r["value"]) < 1e-6 for r in compared)
