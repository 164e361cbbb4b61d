"""Word vectors: truncated SVD of a sparse word-by-word matrix.

The matrix is assembled in Spark: words get dense integer ids, cells are
grouped into one sparse row vector per word, and MLlib's distributed SVD
(``IndexedRowMatrix.computeSVD``) runs one cluster job per matrix-vector
product. The matrix cells are first stored under the session's checkpoint folder
(unless the caller passes cells it already stored), so the iterations restart
from stored data if an executor is lost instead of recomputing the
co-occurrence counts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.mllib.linalg import Vectors, VectorUDT
from pyspark.mllib.linalg.distributed import IndexedRowMatrix
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remarklens.sources.tables import staged

DEFAULT_RANK = 16

# Non-zero cells per partition of the row matrix the solver iterates over
# (about 48 MB of sparse vector data). Every solver step is one distributed
# aggregation over these partitions, so a small matrix kept in few
# partitions saves a shuffle stage per step, while a large one still spreads.
CELLS_PER_PARTITION = 4_000_000


def index_keys(keys: DataFrame, key_col: str, idx_col: str = "idx") -> DataFrame:
    """``(key_col, idx_col)``: dense ids 0..n-1 for the distinct keys, in key order.

    The distinct keys are range-partitioned and sorted, and each row takes
    its position inside its partition from ``monotonically_increasing_id``
    (partition index in the upper bits, row number in the lower ones). That
    table is stored before it is read twice, because range boundaries come
    from sampling and could differ on recomputation. A row's id is then its
    partition's offset, a running sum over one count per partition, plus its
    position. Everything runs on the JVM; the only table that is broadcast
    has one row per partition.
    """
    positioned = (
        keys.select(key_col)
        .distinct()
        .repartitionByRange(key_col)
        .sortWithinPartitions(key_col)
        .select(
            key_col,
            F.spark_partition_id().cast("long").alias("_part"),
            F.monotonically_increasing_id().alias("_mono"),
        )
    )
    stored = staged(positioned, "key-index")
    sizes = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_mono") - F.shiftleft(F.col("_part"), 33)
    return stored.join(F.broadcast(offsets), "_part").select(
        key_col, (F.col("_offset") + position).cast("long").alias(idx_col)
    )


class WordMatrix:
    """A square sparse matrix over a word vocabulary, ready for MLlib."""

    def __init__(
        self,
        cells: DataFrame,
        row_col: str = "word1",
        col_col: str = "word2",
        value_col: str = "pmi",
        stored: bool = False,
    ):
        spark = cells.sparkSession
        coords = cells.select(F.col(row_col).alias("r"), F.col(col_col).alias("c"), F.col(value_col).alias("v"))
        stored = coords if stored else staged(coords, "matrix-cells")
        words = stored.select(F.col("r").alias("word")).unionByName(stored.select(F.col("c").alias("word")))
        self.index = index_keys(words, "word").persist(StorageLevel.MEMORY_AND_DISK)
        self.size = self.index.count()
        self.n_cells = stored.count()
        ri = self.index.select(F.col("word").alias("r"), F.col("idx").alias("i"))
        ci = self.index.select(F.col("word").alias("c"), F.col("idx").alias("j"))
        entries = stored.join(ri, "r").join(ci, "c").where(F.col("v") != 0)
        cells = entries.groupBy("i").agg(F.array_sort(F.collect_list(F.struct("j", "v"))).alias("cells"))
        # A word whose cells are all 0 is a row of the matrix too.
        empty = F.array().cast("array<struct<j:bigint,v:double>>")
        self.rows = self.index.select(F.col("idx").alias("i")).join(cells, "i", "left").select("i", F.coalesce("cells", empty).alias("cells"))
        self.spark: SparkSession = spark
        self.held = [self.index]

    def indexed_rows(self) -> DataFrame:
        """``(index, vector)`` rows, persisted so that every solver iteration reads them from memory.

        MLlib builds its row matrix from this DataFrame on the JVM side, so
        the iterations never call back into Python. The rows are spread over
        one partition per :data:`CELLS_PER_PARTITION` cells.
        """
        n = self.size

        def to_row(r):
            return (r["i"], Vectors.sparse(n, [c["j"] for c in r["cells"]], [c["v"] for c in r["cells"]]))

        schema = T.StructType(
            [T.StructField("index", T.LongType(), False), T.StructField("vector", VectorUDT(), False)]
        )
        parts = max(1, -(-self.n_cells // CELLS_PER_PARTITION))
        rows = self.spark.createDataFrame(self.rows.rdd.map(to_row), schema).repartition(parts)
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        rows.count()
        self.held.append(rows)
        return rows

    def release(self) -> None:
        """Give up the cached tables; results that still depend on them must be stored before."""
        for table in self.held:
            table.unpersist()
        self.held.clear()

    def svd(self, k: int, compute_u: bool):
        rank = min(k, self.size)
        if rank == 0:
            return None, 0
        matrix = IndexedRowMatrix(self.indexed_rows(), numRows=self.size, numCols=self.size)
        return matrix.computeSVD(rank, computeU=compute_u), rank


def _singular_value_rows(spark: SparkSession, result) -> DataFrame:
    values = [] if result is None else [float(x) for x in result.s.toArray()]
    rows = [(i + 1, v) for i, v in enumerate(values) if v > 0]
    return spark.createDataFrame(rows, "component int, singular_value double")


def singular_values(cells: DataFrame, k: int = DEFAULT_RANK, **cols) -> DataFrame:
    """``(component, singular_value)``: the ``k`` largest singular values, descending."""
    wm = WordMatrix(cells, **cols)
    result, _ = wm.svd(k, compute_u=False)
    wm.release()
    return _singular_value_rows(wm.spark, result)


def decompose(cells: DataFrame, k: int = DEFAULT_RANK, **cols) -> tuple[DataFrame, DataFrame]:
    """Singular values and word vectors from one truncated SVD.

    Returns ``(values, vectors)``: ``values`` is ``(component, singular_value)``
    in descending order; ``vectors`` is ``(word, vector)`` where ``vector[j]``
    is the word's entry of the left singular vector of component ``j + 1``.
    Each component's sign is fixed so that its entry of largest absolute
    value is positive, ties going to the first word in byte order.
    """
    wm = WordMatrix(cells, **cols)
    result, _ = wm.svd(k, compute_u=True)
    values = _singular_value_rows(wm.spark, result)
    if result is None:
        wm.release()
        return values, wm.spark.createDataFrame([], "word string, vector array<double>")
    n_comp = len(result.s.toArray())
    u = wm.spark.createDataFrame(
        result.U.rows.map(lambda r: (int(r.index), [float(x) for x in r.vector.toArray()])),
        "idx long, u array<double>",
    )
    u = staged(u.join(wm.index, "idx").select("word", "u"), "left-vectors")
    wm.release()
    return values, largest_entries_positive(u.withColumnRenamed("u", "vector"), n_comp)


def largest_entries_positive(vectors: DataFrame, n_comp: int) -> DataFrame:
    """``(word, vector)`` with the sign of each component such that its largest entry is positive, ties going to the first word."""
    entries = vectors.select("word", F.posexplode("vector").alias("j", "x"))
    pivots = entries.groupBy("j").agg(F.min_by("x", F.struct(-F.abs("x"), F.col("word"))).alias("x"))
    signs = [1.0] * n_comp
    for row in pivots.collect():
        signs[row["j"]] = -1.0 if row["x"] < 0 else 1.0
    sign_array = F.array(*[F.lit(s) for s in signs])
    return vectors.select("word", F.zip_with("vector", sign_array, lambda a, b: a * b).alias("vector"))


def word_vectors(cells: DataFrame, k: int = DEFAULT_RANK, **cols) -> DataFrame:
    """``(word, vector)``: each matrix row's entries of the left singular vectors."""
    return decompose(cells, k, **cols)[1]
