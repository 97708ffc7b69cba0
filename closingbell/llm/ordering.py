"""Numbering rows in a global order without one task that sees them all."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def numbered(rows: DataFrame, order: list[Column], path: str, name: str) -> DataFrame:
    """The rows with their 1-based place in `order`, as long column `name`.

    Rows are sorted within ranges and written to `path` with their place in the
    range; the sizes of the earlier ranges are added when they are read. Rows
    that `order` cannot tell apart are numbered in any order, and may span ranges.
    """
    spark = rows.sparkSession
    tied = rows.withColumn("_tie", F.monotonically_increasing_id())
    ranges = tied.repartitionByRange(*order, F.col("_tie")).sortWithinPartitions(*order, F.col("_tie")).drop("_tie")
    ranges.withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    written = spark.read.parquet(path)
    # The upper bits of the place are the range's number, the lower 33 the row's.
    part = F.shiftright("_place", 33)
    sizes = sorted(tuple(row) for row in written.groupBy(part.alias("part")).count().collect())
    before = accumulate((size for _, size in sizes), initial=1)
    offsets = [(number, offset) for (number, _), offset in zip(sizes, before)]
    starts = spark.createDataFrame(offsets, "_part long, _before long")
    return (
        written.withColumn("_part", part)
        .join(F.broadcast(starts), "_part")
        .withColumn(name, F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1))
        .drop("_part", "_before", "_place")
    )
