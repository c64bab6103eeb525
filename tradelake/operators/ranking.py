"""Dense 1-based positions in a total order, without a single-task sort.

``Window.orderBy`` without ``partitionBy`` moves every row into one task.
Instead the rows are range-partitioned on the order, sorted inside each
partition, numbered there with ``monotonically_increasing_id`` (whose low bits
count rows within a partition in iterator order), and shifted by the number
of rows in all earlier partitions. The numbered rows are stored first:
the borders of a range partitioning come from a sample, so two evaluations of
the same rows need not agree on which partition holds a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.sources.lake import new_run_root

# monotonically_increasing_id puts the partition id above the lower 33 bits.
_ROW_BITS = 33


def global_rank(df: DataFrame, order: list[Column], name: str = "row_rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key), otherwise the
    positions of tied rows are arbitrary but still gapless.
    """
    spark = df.sparkSession
    path = f"{new_run_root(spark, 'ranks')}/numbered"
    numbered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_part": F.spark_partition_id(),
                "_local": F.monotonically_increasing_id()
                - F.shiftleft(F.spark_partition_id().cast("long"), _ROW_BITS),
            }
        )
    )
    numbered.write.parquet(path)
    local = spark.read.parquet(path)
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    ranked = local.join(offsets, "_part")
    return ranked.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long")).drop(
        "_part", "_local", "_offset"
    )
