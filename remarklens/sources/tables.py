"""Reading and writing the activity tables.

Tables live in one folder, one Parquet dataset per table named
``<table>.parquet``. The CRM export itself arrives as CSV.
"""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remarklens.functions.text import null_if_missing
from remarklens.session import scratch_path

# The eight CRM variables of an activity export, in export order.
CRM_COLUMNS = (
    "AccountName",
    "ActivityName",
    "ActivityDescription",
    "ActivityOutcome",
    "EventLocation",
    "ActivityPurpose",
    "User",
    "ActivityDirectionName",
)

SPREAD_CONF = "spark.remarklens.spreadActivities"

ACTIVITY_SCHEMA = T.StructType(
    [T.StructField("activity_id", T.LongType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in CRM_COLUMNS]
    + [
        T.StructField("activity_at", T.TimestampType(), True),
        T.StructField("logged_at", T.TimestampType(), True),
    ]
)

# Timestamp text in the CSV export: ISO date and time with microseconds.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, as a lazily scanned Parquet DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored activities table.

    A small table stored as a single Parquet row group is scanned by one task,
    which leaves all text work to one core. A session can set
    :data:`SPREAD_CONF` to a number of tasks over which the rows are then dealt.
    By default they stay where they are scanned, as a large table needs no
    shuffle for this.
    """
    activities = read_table(spark, tables_dir, "activities")
    tasks = int(spark.conf.get(SPREAD_CONF, "0"))
    return activities.repartition(tasks) if tasks else activities


def read_activities_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType = ACTIVITY_SCHEMA,
    timestamp_format: str = CSV_TIMESTAMP_FORMAT,
) -> DataFrame:
    """Read a CRM activity export from CSV files with a header line.

    Fields may be double-quoted with inner quotes doubled and may hold line
    breaks. The schema is explicit, so nothing is inferred. In every string
    column an empty cell, quoted or not, and the exact text 'NA' become NULL;
    every other value is kept byte for byte, without trimming.

    A multi-line CSV file cannot be split, so each file is read by one task:
    exports should be written as many files.
    """
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", timestamp_format)
        .csv(path)
    )
    return raw.select(
        *[
            null_if_missing(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in schema.fields
        ]
    )


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store ``df`` as a Parquet table."""
    df.write.mode(mode).parquet(path)


_stage_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def staged(df: DataFrame, name: str = "stage") -> DataFrame:
    """``df`` written as a Parquet table under the session's checkpoint folder and read back.

    This cuts the lineage: later steps, and any recomputation after a lost
    executor, start from the stored table. Unlike an RDD checkpoint, the
    table keeps size statistics, so the planner can still size joins on it.
    """
    path = scratch_path(df.sparkSession, name) + ".parquet"
    write_table(df, path)
    table = df.sparkSession.read.parquet(path)
    _stage_paths[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`staged` returned, once everything that reads them is stored itself.

    Other DataFrames are left alone.
    """
    for table in tables:
        path = _stage_paths.pop(table, None)
        if path:
            jvm_path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
            jvm_path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(jvm_path, True)
