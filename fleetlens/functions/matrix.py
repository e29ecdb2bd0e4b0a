"""Classification figures from a 3x3 confusion matrix (row = true class, column = predicted).

``with_cells`` first projects the nine cells of an ``array<array<bigint>>`` column as plain
columns (missing cells read 0); every figure is then a small expression over those columns,
which keeps generated code compact. Ratios with a zero denominator follow each figure's rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K = 3


def _name(p: str, i: int, j: int) -> str:
    return f"{p}_{i}{j}"


def with_cells(df: DataFrame, matrix_col: str, p: str) -> DataFrame:
    m = F.col(matrix_col)
    cells = []
    for i in range(K):
        row = F.try_element_at(m, F.lit(i + 1))
        for j in range(K):
            cells.append(F.coalesce(F.try_element_at(row, F.lit(j + 1)), F.lit(0)).cast("long").alias(_name(p, i, j)))
    return df.select("*", *cells)


def cell(p: str, i: int, j: int) -> Column:
    return F.col(_name(p, i, j))


def row_sum(p: str, i: int) -> Column:
    return cell(p, i, 0) + cell(p, i, 1) + cell(p, i, 2)


def col_sum(p: str, j: int) -> Column:
    return cell(p, 0, j) + cell(p, 1, j) + cell(p, 2, j)


def total(p: str) -> Column:
    return row_sum(p, 0) + row_sum(p, 1) + row_sum(p, 2)


def diagonal(p: str) -> Column:
    return cell(p, 0, 0) + cell(p, 1, 1) + cell(p, 2, 2)


def _ratio_or_zero(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def precision(p: str, i: int) -> Column:
    return _ratio_or_zero(cell(p, i, i), col_sum(p, i))


def recall(p: str, i: int) -> Column:
    return _ratio_or_zero(cell(p, i, i), row_sum(p, i))


def f1(p: str, i: int) -> Column:
    """2 * diag / (row + column): the harmonic mean of precision and recall, 0 when both are 0."""
    den = row_sum(p, i) + col_sum(p, i)
    return F.when(cell(p, i, i) > 0, F.lit(2.0) * cell(p, i, i) / den).otherwise(F.lit(0.0))


def accuracy(p: str) -> Column:
    return F.when(total(p) > 0, diagonal(p).cast("double") / total(p))


def present(p: str, i: int) -> Column:
    return (row_sum(p, i) + col_sum(p, i)) > 0


def macro(p: str, metric) -> Column:
    """Plain mean over the classes seen in truth or prediction; NULL when none is."""
    num = None
    den = None
    for i in range(K):
        v = F.when(present(p, i), metric(p, i)).otherwise(0.0)
        c = F.when(present(p, i), 1).otherwise(0)
        num = v if num is None else num + v
        den = c if den is None else den + c
    return F.when(den > 0, num / den)


def weighted(p: str, metric) -> Column:
    num = None
    for i in range(K):
        v = metric(p, i) * row_sum(p, i)
        num = v if num is None else num + v
    return F.when(total(p) > 0, num / total(p))
