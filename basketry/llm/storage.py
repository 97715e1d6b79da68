"""Keep intermediate results where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketry.session import work_root


def stored(frame: DataFrame) -> DataFrame:
    """The same rows, written to the session's shared checkpoint folder and read from there."""
    work_root(frame.sparkSession)
    return frame.checkpoint()
