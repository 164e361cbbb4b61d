"""Profiling a table: type, row count and missing cells per column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remarklens.functions.text import is_missing


def profile_table(df: DataFrame) -> DataFrame:
    """``(column_name, data_type, n_rows, n_missing)``, one row per column in order.

    A cell is missing when NULL or, in a string column, exactly '' or 'NA'.
    All counts come from one global aggregation, which Spark computes as
    per-partition partial sums; the one-row result is then unpivoted.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, f in enumerate(fields):
        missing = is_missing(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).isNull()
        aggs.append(F.count_if(missing).alias(f"_m{i}"))
    counts = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("ordinal"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_m{i}").alias("n_missing"),
            )
            for i, f in enumerate(fields)
        ]
    )
    out = counts.select("_n", F.inline(rows))
    return out.orderBy("ordinal").select(
        "column_name", "data_type", F.col("_n").cast("bigint").alias("n_rows"), F.col("n_missing").cast("bigint")
    )
