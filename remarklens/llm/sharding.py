"""Documents into a fixed number of shards of nearly equal bytes, equal texts together.

Best-fit decreasing: the largest group is placed first, each into the shard
whose remaining capacity is the tightest that still holds it, found in a
balanced tree of the remaining capacities. Groups smaller than a small part of a
shard are first bundled by hash, so the number of things to place depends on the
number of shards and not on the data.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from remarklens.sources.tables import staged


class CapacityTree:
    """A multiset of capacities below ``2**bits``: a binary tree over their bits that counts what lies below each node."""

    def __init__(self, bits: int):
        self.bits = bits
        self.count: dict[int, int] = {}
        self.bins: dict[int, list[int]] = {}

    def add(self, capacity: int, bin_id: int) -> None:
        self._change(capacity, 1)
        self.bins.setdefault(capacity, []).append(bin_id)

    def _change(self, capacity: int, by: int) -> None:
        node = capacity | 1 << self.bits
        while node:
            self.count[node] = self.count.get(node, 0) + by
            node >>= 1

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return (capacity, bin) of the smallest capacity that is at least ``size``."""
        count, node = self.count, size | 1 << self.bits
        if not count.get(node):
            while node and (node & 1 or not count.get(node | 1)):
                node >>= 1
            if not node:
                return None
            node |= 1
            while node < 1 << self.bits:
                node = node << 1 if count.get(node << 1) else node << 1 | 1
        capacity = node - (1 << self.bits)
        self._change(capacity, -1)
        return capacity, self.bins[capacity].pop()


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item. An item larger than ``capacity`` gets a bin of its own."""
    tree = CapacityTree(max(1, capacity.bit_length()))
    bins, used = [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = tree.take_tightest(sizes[i]) if sizes[i] <= capacity else None
        if found is None:
            found = (max(capacity, sizes[i]), used)
            used += 1
        bins[i] = found[1]
        if sizes[i] <= capacity:
            tree.add(found[0] - sizes[i], found[1])
    return bins


def pack(sizes: list[int], n_bins: int) -> list[int]:
    """The bin of each item, for the smallest capacity found at which ``n_bins`` bins suffice."""
    if not sizes:
        return []
    rest, free = sum(sizes), n_bins
    for size in sorted(sizes, reverse=True):
        if free == 1 or size * free <= rest:
            break
        rest, free = rest - size, free - 1  # larger than an even share of what is left: it fills a bin alone
    low = max(1, -(-rest // free))
    high = 3 * low  # bins of this capacity are more than half full, so they suffice
    best = best_fit_decreasing(sizes, high)
    while high - low > low // 4000:
        middle = (low + high) // 2
        bins = best_fit_decreasing(sizes, middle)
        if max(bins) < n_bins:
            best, high = bins, middle
        else:
            low = middle + 1
    return best


class _Item(NamedTuple):
    large: bool
    key: int
    shard: int
    cells: int


def shard_documents(
    docs: DataFrame,
    n_shards: int = 40,
    id_col: str = "doc_id",
    text_col: str = "text",
    row_overhead: int = 16,
    items_per_shard: int = 256,
) -> DataFrame:
    """Give every row a shard and a slot, gapless from 0 within its shard.

    A row's size is the UTF-8 bytes of its text (null: none) plus
    ``row_overhead``. Rows of equal text, nulls counting as empty, form a group
    that stays in one shard, so a group larger than an even share makes its
    shard as large. All other shards are equal to about one part in
    ``items_per_shard``. Slots follow the hash cells of a shard and the id
    within a cell. Repeated rows each get a slot; with fewer groups than shards
    some shards stay empty; an empty table gives no rows.

    The text is read once. A group of many copies is summed before the shuffle,
    and its rows are numbered in cells of bounded size, not in one task. The
    driver sees at most two items for every ``items_per_shard``-th of a shard.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = staged(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + row_overhead).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("group"),
        ),
        "shard-rows",
    )
    n_items = n_shards * items_per_shard
    total = rows.agg(F.sum("size").alias("size"), F.count("*").alias("rows")).first()
    least = (total["size"] or 0) // n_items + 1
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    large = F.col("size") >= least
    key = F.when(large, F.col("group")).otherwise(F.pmod("group", F.lit(n_items)))
    items = groups.groupBy(large.alias("large"), key.alias("key")).agg(F.sum("size").alias("size"), F.sum("n").alias("n"))
    found = sorted(items.collect(), key=lambda r: (r["large"], r["key"]))
    cell_rows = total["rows"] // n_items + 1
    placed = [
        _Item(r["large"], r["key"], shard, -(-r["n"] // cell_rows))
        for r, shard in zip(found, pack([r["size"] for r in found], n_shards))
    ]
    schema = "large boolean, key long, shard int, cells int"
    plan = spark.createDataFrame(placed, schema)
    alone = plan.filter("large").select(F.col("key").alias("group"), F.lit(True).alias("large"))
    cell = F.pmod(F.xxhash64("id"), F.col("cells"))
    # Both small sides have at most two rows per item, however large the table is.
    celled = (
        rows.join(F.broadcast(alone), "group", "left")
        .withColumn("large", F.coalesce("large", F.lit(False)))
        .withColumn("key", F.when(F.col("large"), F.col("group")).otherwise(F.pmod("group", F.lit(n_items))))
        .join(F.broadcast(plan), ["large", "key"])
        .withColumn("cell", cell)
    )
    cell_key = ["shard", "large", "key", "cell"]
    counts = celled.groupBy(*cell_key).agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("large", "key", "cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*cell_key, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy(*cell_key).orderBy("id", "text_crc32", "size"))
    return (
        celled.withColumn("place", place)
        .join(F.broadcast(starts), cell_key)
        .select(
            F.col("id").alias(id_col),
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            (F.col("start") + F.col("place") - 1).alias("slot"),
            F.lit(None).cast(T.IntegerType()).alias("grown_shard"),
        )
    )


def documents_in_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, equal texts in the same shard."""
    return shard_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
