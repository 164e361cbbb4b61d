"""Preparing remarks: completeness, cleaning, length and author filters.

All of these are narrow transformations (no shuffle) except
:func:`keep_authors`, which is a semi join against a small author list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remarklens.functions.text import all_present, clean_remark
from remarklens.sources.tables import CRM_COLUMNS

# Columns of a prepared remark, in order. ``logged_at`` rides along so that
# token rows can be placed in source order.
# A remark keeps a character when it matches this class.
KEPT_CHARACTER = "[A-Za-z ]"

PREPARED_COLUMNS = ("activity_id", "logged_at", "author", "purpose", "outcome", "text", "len")


def flag_complete(df: DataFrame, subset=CRM_COLUMNS, out_col: str = "is_complete") -> DataFrame:
    """Add ``is_complete``: true when none of ``subset`` is NULL, '' or 'NA'."""
    return df.withColumn(out_col, all_present(subset))


def drop_incomplete(df: DataFrame, subset=CRM_COLUMNS) -> DataFrame:
    """Drop every row with a missing cell in any of ``subset``.

    A row goes even when the missing cell is one no job analyses.
    """
    return df.where(all_present(subset))


def clean_text(df: DataFrame, col: str = "text", replacement: str = "") -> DataFrame:
    """Strip ``col`` to ASCII letters and spaces and drop rows left empty.

    Text of spaces only stays: it counts as a remark but yields no tokens.
    """
    if replacement == "":
        # The cleaned text is empty exactly when no kept character occurs, which
        # a single regex search decides without building the cleaned string.
        kept = df.where(F.col(col).rlike(KEPT_CHARACTER))
        return kept.withColumn(col, clean_remark(col, replacement))
    return df.withColumn(col, clean_remark(col, replacement)).where(F.col(col) != "")


def text_length(df: DataFrame, col: str = "text", out_col: str = "len") -> DataFrame:
    """Add the number of characters of ``col``, spaces included."""
    return df.withColumn(out_col, F.length(col))


def standardize(df: DataFrame) -> DataFrame:
    """Rename the CRM columns that the text jobs use to their standard names."""
    return df.select(
        "activity_id",
        "logged_at",
        F.col("User").alias("author"),
        F.col("ActivityPurpose").alias("purpose"),
        F.col("ActivityOutcome").alias("outcome"),
        F.col("ActivityDescription").alias("text"),
    )


def prepare_remarks(activities: DataFrame, replacement: str = "") -> DataFrame:
    """The prepared remarks of an activities table.

    Rows with any missing CRM cell are dropped, the remark is cleaned to
    ASCII letters and spaces, empty remarks are dropped and ``len`` is added.
    Repeated rows and reused ids stay separate rows. Output columns are
    :data:`PREPARED_COLUMNS`.
    """
    complete = drop_incomplete(activities)
    return text_length(clean_text(standardize(complete), "text", replacement)).select(*PREPARED_COLUMNS)


# A sales stage written at the start of a remark, such as 'Stage: Demo - ' or
# 'STAGE:, CLOSED WON, - ': up to four words, hyphenated ones included, between
# 'stage:' and a hyphen that is set off by white space.
_STAGE_WORD = r"[a-z]+(?:-[a-z]+)*"
STAGE_PREFIX = rf"(?i)^\s*stage\s*:[^a-z]*({_STAGE_WORD}(?:[^a-z-]+{_STAGE_WORD}){{0,3}})(?:[^a-z-]*\s)-(?![a-z0-9])"


def stage_remarks(activities: DataFrame) -> DataFrame:
    """All prepared remarks with their sales ``stage``, which is cut from the text.

    The stage is title-cased ('Closed Won'), so spellings that differ only by
    case or punctuation fall together; a remark that names none has stage ''.
    ``text`` no longer holds the prefix, so the stage name does not turn into a
    phrase of its own; it may be empty where nothing else was written.
    """
    complete = drop_incomplete(activities)
    name = F.regexp_extract("ActivityDescription", STAGE_PREFIX, 1)
    named = complete.where(F.col("ActivityDescription").rlike(KEPT_CHARACTER)).select(
        "activity_id",
        "logged_at",
        F.col("User").alias("author"),
        F.col("ActivityPurpose").alias("purpose"),
        F.col("ActivityOutcome").alias("outcome"),
        F.initcap(F.regexp_replace(name, "[^A-Za-z-]+", " ")).alias("stage"),
        clean_remark(F.regexp_replace("ActivityDescription", STAGE_PREFIX, ""), "").alias("text"),
    )
    return text_length(named)


def filter_author(df: DataFrame, name: str | Column) -> DataFrame:
    """Rows whose author equals ``name`` exactly (case and spaces matter).

    ``name`` may be a literal or a scalar column such as
    ``top.select('author').scalar()``.
    """
    target = F.lit(name) if isinstance(name, str) else name
    return df.where(F.col("author") == target)


def filter_author_regex(df: DataFrame, pattern: str | Column) -> DataFrame:
    """Rows whose author matches ``pattern`` anywhere, case-sensitive.

    A literal pattern is compiled once per task. A pattern computed from the
    data (a scalar column) is applied to the distinct authors only, and the
    matching authors are then semi-joined back, so the regex is not compiled
    per remark.
    """
    if isinstance(pattern, str):
        return df.where(F.col("author").rlike(pattern))
    matching = df.select("author").distinct().where(F.regexp_like(F.col("author"), pattern))
    return df.join(matching, "author", "left_semi").select(*df.columns)


def keep_authors(df: DataFrame, authors: DataFrame) -> DataFrame:
    """Semi join: rows whose author is in ``authors`` (a small, bounded list)."""
    return df.join(F.broadcast(authors.select("author")), "author", "left_semi").select(*df.columns)
