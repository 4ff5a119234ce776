"""Intermediate tables and fixed-length vectors that jobs share between stages."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelab.runtime import work_path

SLICE = 1 << 14
FAN_IN = 256


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    Later stages then start from files that outlive any executor, and values made
    while writing (row numbers, for one) stay the same however often they are read.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def summed_vector(df: DataFrame, size: int,
                  add: Callable[[pa.RecordBatch, np.ndarray], None]) -> np.ndarray:
    """Sum one vector of ``size`` doubles over all rows of a table.

    ``add(batch, vector)`` adds a batch of rows to the vector of its task.  Tasks hand on
    slices in single precision, which halves what is moved.  Sums of at most ``FAN_IN``
    slices at a time reach the next level, so no task and no driver ever holds more than a
    fixed number of vectors.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        total = np.zeros(size)
        for batch in batches:
            add(batch, total)
        at = range(0, size, SLICE)
        own = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pydict({
            "source": pa.array([own] * len(at), pa.int64()),
            "slice": pa.array([i // SLICE for i in at], pa.int32()),
            "total": pa.array([total[i:i + SLICE].astype(np.float32).tobytes() for i in at],
                              pa.binary())})

    def merge(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, dtype=np.float32) for x in table["total"].to_pylist()]
        merged = np.sum(parts, axis=0, dtype=np.float64).astype(np.float32)
        return pa.table({"source": pa.array([table["source"][0].as_py()], pa.int64()),
                         "slice": pa.array([table["slice"][0].as_py()], pa.int32()),
                         "total": pa.array([merged.tobytes()], pa.binary())})

    schema = "source long, slice int, total binary"
    sources = df.rdd.getNumPartitions()
    parts = df.mapInArrow(partial, schema)
    while sources > 1:
        parts = parts.withColumn("source", F.floor(F.col("source") / FAN_IN).cast("long"))
        parts = parts.groupBy("source", "slice").applyInArrow(merge, schema)
        sources = -(-sources // FAN_IN)
    total = np.zeros(size)
    for row in parts.collect():
        at = row["slice"] * SLICE
        total[at:at + SLICE] += np.frombuffer(row["total"], dtype=np.float32)
    return total
