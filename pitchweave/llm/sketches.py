"""Tables of a fixed size that every task fills from its own rows and Spark then merges.

A table travels in compressed blocks, so a task with few rows sends few bytes, and no task
merges more than a share of the blocks. The merged table has the same size for any corpus:
it may be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "part int, data binary"
# Tables are first merged in this many lots, so that no task reads a block of every task.
LOTS = 1024


def blocks(table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows of a two-dimensional ``table`` that hold anything but zeros, in the form that ``merged`` takes."""
    some = np.flatnonzero(table.any(axis=1))
    pack = zstandard.ZstdCompressor(level=1).compress
    if len(some):
        data = [pack(table[part].tobytes()) for part in some]
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(data, pa.binary())], names=["part", "data"])


def merged(
    tables: DataFrame,
    n_blocks: int,
    dtype: str,
    add: Callable[[np.ndarray, np.ndarray], None],
    finish: Callable[[np.ndarray], np.ndarray] = lambda block: block,
) -> np.ndarray:
    """One table from the blocks of all tasks; ``add(total, more)`` adds a block to another in place.

    The order in which blocks are added must not matter. Only what ``finish`` makes of each
    total leaves the tasks; blocks that no task has sent are zeros.
    """

    def merge(batches: Iterator[pa.RecordBatch], last: bool) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for part, data in zip(batch.column("part").to_pylist(), batch.column("data"), strict=True):
                more = np.frombuffer(unpack(data.as_buffer()), dtype)
                if part in totals:
                    add(totals[part], more)
                else:
                    totals[part] = more.copy()
        pack = zstandard.ZstdCompressor(level=1).compress
        for part, total in totals.items():
            total = finish(total) if last else total
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "data": pa.array([pack(total.tobytes())], pa.binary())})

    some = tables.withColumn("lot", F.spark_partition_id() % LOTS).repartition("part", "lot").select("part", "data")
    some = some.mapInArrow(lambda batches: merge(batches, False), SCHEMA)
    whole = some.repartition("part").mapInArrow(lambda batches: merge(batches, True), SCHEMA)
    unpack = zstandard.ZstdDecompressor().decompress
    found = {row.part: np.frombuffer(unpack(row.data), np.uint8) for row in whole.collect()}  # at most ``n_blocks``
    width = max(map(len, found.values()), default=0)
    empty = np.zeros(width, np.uint8)
    return np.concatenate([found.get(part, empty) for part in range(n_blocks)])
