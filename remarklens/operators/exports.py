"""Keeping the latest version of every activity record over successive exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(activities: DataFrame) -> DataFrame:
    """One row per ``activity_id``: its row with the latest ``logged_at``, whole and unchanged.

    Among different rows of equal ``logged_at`` the greatest wins, comparing
    columns in table order with NULL lowest. Versions combine in each partition
    before the shuffle, so a record that is exported again and again costs one
    row per partition.
    """
    newest = F.max(F.struct(F.col("logged_at").alias("_at"), *activities.columns)).alias("newest")
    return activities.groupBy("activity_id").agg(newest).select(*[F.col(f"newest.{c}") for c in activities.columns])


def merge_export(current: DataFrame | None, export: DataFrame) -> DataFrame:
    """The current table after one more export.

    The result depends on which rows have arrived, not on their order or on how
    often: merging an export again changes nothing.
    """
    return latest_versions(export if current is None else current.unionByName(export))
