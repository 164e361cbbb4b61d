"""Inputs shared by the jobs: tables of one folder, prepared remarks, tokens.

A job takes the folder that holds the tables (``activities.parquet``,
``stop_lexicon.parquet``, ...) and returns a DataFrame. Jobs that store a
result write it under ``out_dir`` (by default a fresh folder under the
session's checkpoint folder) and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from remarklens.operators.authors import remark_counts
from remarklens.operators.prepare import prepare_remarks
from remarklens.operators.ranking import top_k
from remarklens.operators.tokens import tokenize
from remarklens.session import scratch_path
from remarklens.sources.tables import read_activities, read_table, staged, write_table

TOP_AUTHORS = 15


def remarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared remarks of the folder's activities table."""
    return prepare_remarks(read_activities(spark, tables_dir))


def tokens(spark: SparkSession, tables_dir: str, keep=("activity_id", "logged_at", "author")) -> DataFrame:
    return tokenize(remarks(spark, tables_dir), keep=keep)


def lexicon(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    return read_table(spark, tables_dir, f"{kind}_lexicon")


def top_author(prepared: DataFrame) -> Column:
    """The author with the most prepared remarks (ties by name), as a scalar column."""
    return top_k(remark_counts(prepared), "n", ["author"], 1).select("author").scalar()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` stored once under the checkpoint folder, for aggregates a job reads more than once.

    Term counts, for example, feed the totals, the document frequencies and
    the document count; storing them means the tokens behind them are
    computed once and a lost executor does not send the job back to the raw
    text.
    """
    return staged(df, "stage")


def output_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir.rstrip("/") if out_dir else scratch_path(spark, job)


def store(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write ``df`` as table ``name`` under ``out_dir`` and return the stored table.

    Reading the stored table back also cuts the lineage, so later steps of a
    job start from it instead of recomputing it.
    """
    path = f"{out_dir}/{name}.parquet"
    write_table(df, path)
    return df.sparkSession.read.parquet(path)
