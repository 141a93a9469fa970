"""Intermediate tables in the shared folder, and row numbers over a whole table.

A staged table cuts lineage, so a lost executor costs a re-read instead of a
recomputation, and it has a known size: Spark then broadcasts it in a join only
while it is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it (with
adaptive splitting of skewed keys) beyond that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


HELD_ITEMS = 1 << 21  # in a part of the small side of a hash join


def staged(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` under ``folder`` and return the written table."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_room(table: DataFrame, key: str, items: Column | None = None) -> DataFrame:
    """A written table, dealt out by ``key`` so that a hash join can hold each part in memory.

    Counts rows, or the ``items`` in them. As long as Spark's own number of
    partitions does, the table stays as it is.
    """
    size = table.agg(F.sum(items) if items is not None else F.count("*")).first()[0] or 0
    parts = -(-size // HELD_ITEMS)
    return table.repartition(parts, key) if parts > int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")) else table


def with_row_number(df: DataFrame, order: list[str], folder: str, name: str = "row_number") -> DataFrame:
    """Add ``name``: each row's position, from 0, in the order of the columns ``order``.

    Rows are dealt out by ranges of the order, numbered within their range, and
    shifted by the sizes of the ranges before. No task holds more than one
    range. Rows equal in all of ``order`` get consecutive numbers in any order.
    """
    ranges = staged(
        df.repartitionByRange(*[F.col(c).asc() for c in order]).sortWithinPartitions(*order)
        .withColumn("_at", F.monotonically_increasing_id()), folder, f"{name}_ranges")
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = ranges.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = staged(sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")),
                    folder, f"{name}_starts")
    return (ranges.withColumn("_part", part).join(starts, "_part")
            .withColumn(name, F.col("_start") + place).drop("_part", "_start", "_at"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def null_safe(left: Column, right: Column) -> Column:
    """Equality in which null equals null."""
    return left.eqNullSafe(right)
