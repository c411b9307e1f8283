"""Helpers that keep expensive per-row work from being repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_barrier(df: DataFrame) -> DataFrame:
    """The same rows, behind a one-element generator that later filters don't pass.

    Without it a filter on parsed values moves below the parse and repeats it.
    The plan is the same for every input size: rows stay in the splits they
    were read in, and nothing is shuffled.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
