"""Author activity: who writes most, and how long their remarks are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remarklens.operators.ranking import top_k

# Relative rank accuracy of approximate medians: 1 / this value.
APPROX_MEDIAN_ACCURACY = 10_000


def remark_counts(remarks: DataFrame) -> DataFrame:
    """``(author, n)``: prepared remarks per author, repeated rows counted each time."""
    return remarks.groupBy("author").agg(F.count(F.lit(1)).alias("n"))


def top_authors(remarks: DataFrame, k: int = 15) -> DataFrame:
    """``(author, n, display_order)`` of the ``k`` authors with most remarks.

    Ties are broken by author ascending. These are the 'top authors' that
    the term-weight and similarity jobs narrow to.
    """
    return top_k(remark_counts(remarks), "n", ["author"], k, order_col="display_order")


def author_activity_report(remarks: DataFrame, k: int = 15) -> DataFrame:
    """``(author, n, median_len, display_order)`` of the ``k`` most active authors.

    Count and exact median are computed in one aggregation. The exact median
    buffers each author's distinct lengths with their counts, which stays
    small because remark lengths take few distinct values, and merges
    map-side partial buffers, so a prolific author does not land whole in one
    task.
    """
    stats = remarks.groupBy("author").agg(
        F.count(F.lit(1)).alias("n"),
        F.median("len").alias("median_len"),
    )
    out = top_k(stats, "n", ["author"], k, order_col="display_order")
    return out.select(
        "author",
        "n",
        F.col("median_len").cast("double").alias("median_len"),
        F.col("display_order").cast("int").alias("display_order"),
    )


def approx_median_length(remarks: DataFrame, accuracy: int = APPROX_MEDIAN_ACCURACY) -> DataFrame:
    """``(author, n, median_len)`` for every author, with an approximate median.

    ``percentile_approx`` keeps a fixed-size quantile summary per author, so
    memory does not grow with the number of remarks; its rank error is at
    most ``n / accuracy``. The value returned is a length that one of the
    author's remarks really has.
    """
    return remarks.groupBy("author").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("len", 0.5, accuracy).cast("int").alias("median_len"),
    )
