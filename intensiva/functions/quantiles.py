"""Exact, optionally weighted medians that never merge a whole group in one task.

``F.median`` and ``F.percentile`` keep every distinct value of a group in one
aggregation buffer, so the median of a column at scale lands in a single task.
Here ranks are found over ranges of sorted values instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intensiva.session import work_root


def exact_median(values: DataFrame, key: str | None, value: str, weight: str | None = None) -> DataFrame:
    """Median of ``value`` per ``key`` (or overall when ``key`` is None).

    Each non-null value counts ``weight`` times (once without a weight). An
    even multiset size averages the two middle values. Returns columns
    ``key`` (when given), ``median`` DOUBLE and ``n`` BIGINT, the multiset
    size; keys without any non-null value are absent.

    Equal values are summed first. Ranges of (key, value) are then dealt to the
    partitions, so that a key with many values is spread over several. The sums
    of the ranges give each one its first rank, and running sums inside the
    ranges find the two middle ranks.
    """
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    counted = (values.select((F.col(key) if key else F.lit(0)).alias("k"), F.col(value).cast("double").alias("v"),
                             w.alias("w"))
               .where(F.col("v").isNotNull() & (F.col("w") > 0))
               .groupBy("k", "v").agg(F.sum("w").alias("w")))
    work_root(values.sparkSession)
    dealt = counted.repartitionByRange("k", "v").select("*", F.spark_partition_id().alias("part")).checkpoint()
    ranges = Window.partitionBy("k").orderBy("part")
    starts = (dealt.groupBy("k", "part").agg(F.sum("w").alias("held"))
              .select(F.col("k").alias("_k"), F.col("part").alias("_part"),
                      (F.sum("held").over(ranges) - F.col("held")).alias("before"),
                      F.sum("held").over(Window.partitionBy("k")).alias("n")))
    inside = Window.partitionBy("k", "part").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    last = F.col("before") + F.sum("w").over(inside)
    ranked = (dealt.join(starts, F.col("k").eqNullSafe(F.col("_k")) & (F.col("part") == F.col("_part")))
              .select("k", "v", "w", "n", last.alias("last")))
    middle = ranked.where((F.col("last") >= F.floor((F.col("n") + 1) / 2))
                          & (F.col("last") - F.col("w") < F.floor(F.col("n") / 2) + 1))
    return (middle.groupBy("k").agg(((F.min("v") + F.max("v")) / 2).alias("median"), F.max("n").alias("n"))
            .select(*([F.col("k").alias(key)] if key else []), "median", "n"))
