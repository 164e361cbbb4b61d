"""New columns from whole texts, in Arrow tasks that hold a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remarklens.llm.words import slices
from remarklens.session import let_workers_import


def with_text_columns(docs: DataFrame, text_col: str, fields: str, work: Callable[..., list[pa.Array]], *more: Column) -> DataFrame:
    """``docs`` with the columns ``fields``, which ``work`` returns for an array of texts and those of the columns ``more``.

    Columns of ``docs`` with one of these names are replaced; all others stay, in
    their order. ``work`` sees null texts as they are.
    """
    let_workers_import(docs.sparkSession)
    added = T.StructType.fromDDL(fields)
    new = {f.name.lower() for f in added}
    kept = [f for f in docs.schema if f.name.lower() not in new]
    schema = T.StructType([*kept, *added])
    n_kept, names = len(kept), schema.names

    def run(batches):
        for batch in batches:
            for start, texts in slices(batch.column(n_kept)):
                own = batch.slice(start, len(texts)).columns[:n_kept]
                yield pa.RecordBatch.from_arrays([*own, *work(texts, *(c.slice(start, len(texts)) for c in batch.columns[n_kept + 1 :]))], names=names)

    own = [F.col(f"`{f.name}`") for f in kept]
    return docs.select(*own, F.col(f"`{text_col}`").alias("_text"), *more).mapInArrow(run, schema)
