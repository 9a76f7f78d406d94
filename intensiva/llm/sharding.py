"""Shards of nearly equal bytes from sampled, size-weighted splitters.

Rows are drawn with a chance in proportion to their size; quantiles of that
sample cut the key order into many ranges. Ranges that turn out overfull are
sampled again and subdivided, so that each range is a bounded piece of work
even where one key holds a third of all rows. Exact running sizes inside the
ranges then place the shard boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from intensiva.llm.storage import durable


def _range_of(point: Column, splitters: list[tuple], key_type) -> Column:
    """How many splitters are at or below ``point``, by binary search."""
    if not splitters:
        return F.lit(0)
    bounds = F.array(*[F.struct(F.lit(k).cast(key_type).alias("key"), F.lit(r).cast("long").alias("row"))
                       for k, r in splitters])
    steps = [1 << i for i in reversed(range(len(splitters).bit_length()))]
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]), F.lit(0),
        lambda at, step: F.when(F.get(bounds, at + step - 1) <= point, at + step).otherwise(at))


def _sampled_splitters(rows: DataFrame, target: float, per_range: int, seed: int) -> list[tuple]:
    """Points about ``target`` bytes apart, from about ``per_range`` draws for each."""
    step = target / per_range
    drawn = (rows.where(F.rand(seed) < F.col("size") / F.lit(step))
             .select("point.key", "point.row", F.greatest("size", F.lit(step)).alias("weight"), "part")
             .orderBy("part", "key", "row").collect())
    splitters, part, gathered = [], None, 0.0
    for draw in drawn:
        if draw.part != part:
            part, gathered = draw.part, 0.0
        gathered += draw.weight
        if gathered >= target:
            splitters.append((draw.key, draw.row))
            gathered = 0.0
    return splitters


def shard_by_size(rows: DataFrame, key: str, size: str, shards: int = 16,
                  ranges_per_shard: int = 16, samples_per_range: int = 16,
                  seed: int = 7) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1, in key order) and a gapless ``slot`` in it.

    ``size`` is a positive number per row. The sums of the shards differ by no
    more than the largest row. Null keys sort first, equal keys keep an
    arbitrary but fixed order, and the driver sees about
    ``shards * ranges_per_shard * samples_per_range`` sampled keys at a time.
    Columns named shard or slot are replaced.
    """
    columns = [F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]
    keyed = durable(rows.select(
        F.struct(*columns).alias("record"), F.col(size).cast("long").alias("size"),
        F.struct(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row")).alias("point")))
    key_type = keyed.schema["point"].dataType["key"].dataType
    total = keyed.agg(F.sum("size")).first()[0] or 0
    target = max(1.0, total / (shards * ranges_per_shard))

    splitters: list[tuple] = []
    overfull = keyed.withColumn("part", F.lit(0))
    while True:
        seed += 1
        splitters += _sampled_splitters(overfull, target, samples_per_range, seed)
        splitters.sort(key=lambda s: (s[0] is not None, s[0] if s[0] is not None else 0, s[1]))
        parts = keyed.withColumn("part", _range_of(F.col("point"), splitters, key_type))
        ranges = (parts.groupBy("part").agg(F.sum("size").alias("size"), F.max("size").alias("largest"),
                                            F.count(F.lit(1)).alias("rows")).orderBy("part").collect())
        full = [r.part for r in ranges if r.size > 3 * target + 2 * r.largest]
        if not full:
            break
        overfull = parts.where(F.col("part").isin(full))

    before, bytes_before, rows_before = [], 0, 0
    for r in ranges:
        before.append((r.part, bytes_before, rows_before))
        bytes_before, rows_before = bytes_before + r.size, rows_before + r.rows
    offsets = keyed.sparkSession.createDataFrame(before, "part int, bytes_before long, rows_before long")
    order = Window.partitionBy("part").orderBy("point")
    middle = (F.col("bytes_before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
              - F.col("size") / 2)
    placed = (parts.join(F.broadcast(offsets), "part")
              .select("record", (F.col("rows_before") + F.row_number().over(order) - 1).alias("rank"),
                      F.least(F.floor(middle * shards / F.lit(max(total, 1))), F.lit(shards - 1))
                      .cast("int").alias("shard")))
    firsts = placed.groupBy("shard").agg(F.min("rank").alias("first"))
    return (placed.join(F.broadcast(firsts), "shard")
            .select("record.*", "shard", (F.col("rank") - F.col("first")).alias("slot")))
