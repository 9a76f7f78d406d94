"""Python work on the texts of a table, in Arrow batches inside Spark's tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type


def map_texts(docs: DataFrame, id_col: str, text_col: str, columns: dict[str, DataType],
              work: Callable[[list[str | None]], dict]) -> DataFrame:
    """The ids of ``docs`` beside the ``columns`` that ``work`` makes from their texts.

    ``work`` takes the texts of a batch and returns a list or array for each
    column. If it also returns ``of``, that is the position in the batch of the
    text that each row belongs to; else there is one row per text. Ids pass
    through untouched, also null ones.
    """
    types = {name: to_arrow_type(kind) for name, kind in columns.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = work(batch.column(1).to_pylist())
            ids = batch.column(0)
            if "of" in made:
                ids = ids.take(pa.array(made["of"], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [ids, *[pa.array(made[name], kind) for name, kind in types.items()]],
                names=[id_col, *types])

    schema = docs.select(id_col).schema
    for name, kind in columns.items():
        schema = schema.add(name, kind)
    return docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text")).mapInArrow(run, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str = "key") -> Iterator[pa.Table]:
    """The rows of ``batches``, which come with equal keys side by side, so that no key is split."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        others = np.flatnonzero(keys != keys[-1])
        cut = int(others[-1]) + 1 if len(others) else 0
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def pair_blocks(rows: DataFrame, group: str, blocks: Column, spread: str) -> DataFrame:
    """``rows`` with a ``key`` such that any two rows of a group meet under one key.

    A group of one block has one key. A larger one is dealt into ``blocks``
    parts by the hash of ``spread``, with a key for each pair of parts, so that
    no task has to hold more than two parts.
    """
    part = F.pmod(F.xxhash64(spread), F.col("_blocks"))
    return (rows.withColumn("_blocks", F.greatest(F.ceil(blocks), F.lit(1)))
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
            .withColumn("key", F.xxhash64(group, F.least(part, "_other"), F.greatest(part, "_other")))
            .drop("_blocks", "_other"))


def side_by_side(rows: DataFrame) -> DataFrame:
    """``rows`` with equal values of ``key`` in one partition and next to each other."""
    return rows.repartition("key").sortWithinPartitions("key")
