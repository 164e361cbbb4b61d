"""What staff write about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remarklens.operators import topics
from remarklens.plans import common


def remark_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten topics of the prepared remarks, with the 15 most probable words of each."""
    return topics.remark_topics(common.remarks(spark, tables_dir), common.lexicon(spark, tables_dir, "stop"))
