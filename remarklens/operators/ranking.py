"""Sorting, top-k and the shaping of ranked results.

Top-k cuts are planned so that each partition keeps only its own best rows
before anything moves: ``orderBy(...).limit(k)`` becomes a
``TakeOrderedAndProject`` and a rank filter over a window becomes a partial
``WindowGroupLimit`` ahead of the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Doubles are compared at this many decimals when ranking, so rounding noise
# in sums of products does not split a tie.
TIE_DECIMALS = 12


def _ordering(metric: str | Column, keys, ascending: bool = False) -> list[Column]:
    m = F.col(metric) if isinstance(metric, str) else metric
    return [m.asc() if ascending else m.desc()] + [F.col(k).asc() for k in keys]


def top_k(
    df: DataFrame,
    metric: str | Column,
    keys=(),
    k: int | None = None,
    order_col: str | None = None,
    ascending: bool = False,
) -> DataFrame:
    """Sort by ``metric`` descending, ties by ``keys`` ascending; keep ``k`` rows.

    With ``order_col`` the 1-based position is added; it is computed over the
    at most ``k`` surviving rows only.
    """
    ordering = _ordering(metric, keys, ascending)
    out = df.orderBy(*ordering)
    if k is not None:
        out = out.limit(k)
    if order_col:
        out = out.withColumn(order_col, F.row_number().over(Window.orderBy(*ordering)))
    return out


def top_k_with_ties(df: DataFrame, metric: str, k: int, ascending: bool = False) -> DataFrame:
    """Rows with fewer than ``k`` strictly better ones; may return more than ``k``.

    Values are compared rounded to :data:`TIE_DECIMALS` places; rows without a
    value are left out. The ``k``-th best value is found first, and a filter then
    keeps every row that is at least as good, so tied rows stay where they are
    however many there are. ``df`` is read twice; pass a stored table.
    """
    key = F.round(F.col(metric), TIE_DECIMALS)
    best = df.where(key.isNotNull()).select(key.alias("key")).orderBy(F.col("key").asc() if ascending else F.col("key").desc()).limit(k)
    last = best.select(F.max("key") if ascending else F.min("key")).scalar()
    return df.where(key <= last if ascending else key >= last)


def top_k_per_group(
    df: DataFrame, group_cols, metric: str, keys, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Within each group, the ``k`` best rows by ``metric``, ties by ``keys``."""
    w = Window.partitionBy(*group_cols).orderBy(*_ordering(metric, keys))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def chart_series(df: DataFrame, label: str, value: str) -> DataFrame:
    """Data behind a bar chart of an already limited result, values equal to TIE_DECIMALS places in order of label.

    ``(label, value, display_order, annotation, is_positive)``: order 1 is the
    largest value, the annotation is the value in parentheses.
    """
    w = Window.orderBy(F.round(F.col(value).cast("double"), TIE_DECIMALS).desc(), F.col(label).asc())
    return df.select(
        F.col(label).alias("label"),
        F.col(value).alias("value"),
        F.row_number().over(w).alias("display_order"),
        F.concat(F.lit("("), F.col(value).cast("string"), F.lit(")")).alias("annotation"),
        (F.col(value) > 0).alias("is_positive"),
    )


def first_rows(df: DataFrame, order_by, k: int = 6) -> DataFrame:
    """The first ``k`` rows in the given source order, as a preview."""
    return df.orderBy(*order_by).limit(k)
