"""Durable intermediate results in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from intensiva.session import work_root


def durable(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept where every executor can read it again."""
    work_root(frame.sparkSession)
    return frame.checkpoint()
