"""Running block functions over a text column, and tables kept between steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from ledgerline.llm.text import Block, blocks
from ledgerline.session import work_dir

#: Rows that a broadcast table may have; larger tables are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Rows with whole texts that go to Python at once, and about how many bytes, however long the texts are.
BATCH_ROWS, BATCH_BYTES = 1_000, 1 << 20
_TEXT = "__text__"


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs its running tasks only, and
    later steps don't repeat the work behind the table.
    """
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Mark a table for broadcast if its counted rows stay under the bound."""
    rows = df.count() if rows is None else rows
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def in_small_batches(df: DataFrame) -> DataFrame:
    """The same rows, whose session now hands at most ``BATCH_ROWS`` and about ``BATCH_BYTES`` to Python at once.

    Each batch is held several times, in the JVM and in Python, by every running
    task, and both keep most of that memory afterwards.
    """
    conf = df.sparkSession.conf
    if not 0 < int(conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) <= BATCH_ROWS:
        conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df


def fold(key: str | Column, parts: int) -> Column:
    """``crc32(key as text) mod parts``: a split that reruns and other systems repeat; 0 for null."""
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts, F.lit(0))


def _run(batches: Iterable[pa.RecordBatch], schema: StructType, carried: list[str], function: Callable) -> Iterator[pa.RecordBatch]:
    target = to_arrow_schema(schema)
    for batch in batches:
        for block in blocks(batch.column(batch.schema.names.index(_TEXT))):
            made = function(block)
            columns = [batch.column(i).slice(block.first, len(block)) for i in range(len(carried))]
            columns += [pa.array(made[f.name], target.field(i).type) for i, f in enumerate(schema) if i >= len(carried)]
            yield pa.RecordBatch.from_arrays([c.cast(target.field(i).type) for i, c in enumerate(columns)], schema=target)


def with_text_columns(
    docs: DataFrame, function: Callable[[Block], dict[str, np.ndarray]], fields: str, carry: Iterable[str], text: str = "text"
) -> DataFrame:
    """The carried columns of each row, and new ones computed from its text.

    ``function`` gets blocks of whole texts and returns an array for each of
    ``fields`` (a DDL string). A carried column whose name clashes with a new
    one is left out.
    """
    new = _parse_datatype_string(fields)
    taken = {f.name.lower() for f in new}
    carried = [c for c in carry if c.lower() not in taken]
    source = docs.select(*(F.col(f"`{c}`") for c in carried), F.col(f"`{text}`").cast("string").alias(_TEXT))
    schema = StructType([StructField(f.name, f.dataType) for f in source.schema.fields[:-1]] + new.fields)
    return in_small_batches(source).mapInArrow(partial(_run, schema=schema, carried=carried, function=function), schema)
