"""Shared pieces of the text operators: reading tables and walking texts in bounded slices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edumart.session import new_run_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(rows: DataFrame, label: str) -> DataFrame:
    """The same rows, written to the cluster's shared folder and read from there.

    What follows starts from the files, so a lost executor costs no earlier step.
    """
    path = new_run_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column has it; case doesn't tell names apart."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keyed_text(docs: DataFrame, *more: str) -> DataFrame:
    """doc_id, text and the named columns only, so that other columns never reach a Python worker."""
    return docs.select("doc_id", F.col("text").cast("string").alias("text"), *more)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Sub-batches whose values in ``column`` take at most ``limit`` bytes together, or hold one longer value."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch; a null text counts as an empty one."""
    return [t or "" for t in batch.column(column).to_pylist()]


def bytes_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts of a batch in UTF-8; a null text counts as an empty one."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]
