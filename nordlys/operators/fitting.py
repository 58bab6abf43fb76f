"""Tables fitted to control totals by iterative proportional fitting."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# Rounds of scaling between two looks at what keeps the table from its totals.
ROUNDS = 200
TOLERANCE = 1e-7

NO_CONTROL = "a column has no control total"
NO_SOLUTION = "no table with the same zeros has these totals"


def fit_table(cells: np.ndarray, row_totals: np.ndarray, column_totals: np.ndarray) -> np.ndarray | None:
    """Scale the rows and columns of a non-negative integer table to given totals.

    Totals are integers in units of 1 / (sum of ``cells``), so that sums of them
    compare exactly. Returns each cell times one factor per row and one per
    column, or the limit of such tables; None when no table with the same zeros
    has these totals.

    Scaling converges fast unless some rows need all that their columns can
    give. Those rows then grow against the others and come first in the order of
    the row factors. If they need more than their columns hold, there is no such
    table. If they need exactly that, the other rows get nothing there: these
    cells tend to zero, and setting them to zero restores fast convergence.
    """
    if row_totals.sum() != column_totals.sum():
        return None
    unit = max(int(cells.sum()), 1)
    rows, columns = row_totals / unit, column_totals / unit
    support, fitted, growth = cells > 0, cells.astype(float), np.zeros(len(cells))
    while True:
        for _ in range(ROUNDS):
            sums = fitted.sum(axis=0)
            fitted *= np.divide(columns, sums, out=np.zeros(len(columns)), where=sums > 0)
            sums = fitted.sum(axis=1)
            scale = np.divide(rows, sums, out=np.ones(len(rows)), where=sums > 0)
            fitted *= scale[:, None]
            growth += np.log(scale, out=np.full(len(rows), -np.inf), where=scale > 0)
        if max(abs(fitted.sum(axis=0) - columns).max(), abs(fitted.sum(axis=1) - rows).max()) <= TOLERANCE:
            return fitted
        order = np.argsort(-growth, kind="stable")
        reached = np.logical_or.accumulate(support[order], axis=0)
        need, room = np.cumsum(row_totals[order]), reached @ column_totals
        if (need > room).any():
            return None
        for last in np.flatnonzero(need == room):
            support[np.ix_(order[last + 1:], reached[last])] = False
        fitted = np.where(support, fitted, 0.0)


def fit_groups(cells: DataFrame, controls: DataFrame, keys: Sequence[str], row: str, column: str,
               value: str, control: str, out: str) -> DataFrame:
    """Fit the table ``row`` x ``column`` of each group to its column ``controls``.

    Each row keeps its share of the group's total. Adds ``out`` and ``problem``;
    ``out`` is NULL for a group that cannot be fitted and ``problem`` says why.
    NULL values count as 0. One task fits a whole group, so groups must be small
    tables, such as the municipalities and ages of one county and year.
    """
    totals = controls.groupBy(*keys).agg(F.sum(control).alias("_all"))
    joined = cells.join(controls, [*keys, column], "left").join(totals, list(keys), "left")
    columns = cells.columns

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        result = group[columns].assign(**{out: np.nan, "problem": None})
        if group[control].isna().any():
            return result.assign(problem=NO_CONTROL)
        amounts = group[value].fillna(0).to_numpy("int64")
        i, _ = pd.factorize(group[row])
        j, _ = pd.factorize(group[column], use_na_sentinel=False)
        table = np.zeros((i.max() + 1, j.max() + 1), "int64")
        np.add.at(table, (i, j), amounts)
        targets = np.zeros(table.shape[1], "int64")
        targets[j] = group[control].to_numpy("int64")
        total = int(group["_all"].iloc[0])
        # A control total without any cell below it cannot be met.
        fitted = fit_table(table, table.sum(axis=1) * total, targets * table.sum()) if targets.sum() == total else None
        if fitted is None:
            return result.assign(problem=NO_SOLUTION)
        ratio = np.divide(fitted, table, out=np.zeros(table.shape), where=table > 0)
        return result.assign(**{out: ratio[i, j] * amounts})

    schema = StructType([*cells.schema.fields, StructField(out, DoubleType()), StructField("problem", StringType())])
    fitted = joined.groupBy(*keys).applyInPandas(fit, schema)
    return fitted.withColumn(out, F.when(F.col("problem").isNull(), F.col(out)))
