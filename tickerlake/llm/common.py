"""What the corpus operators share: reading tables, cutting lineage, packing Arrow rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

# Text handed to one numpy pass at a time, so that temporary arrays stay small
# whatever the size of an Arrow batch.
BLOCK_BYTES = 2 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet`` (one file or a folder of files)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def settled(rows: DataFrame) -> DataFrame:
    """Store rows in the cluster's checkpoint folder and read them from there.

    Later steps neither recompute them nor depend on the executors that made
    them. The folder is ``spark.checkpoint.dir`` of the session.
    """
    return rows.checkpoint(eager=True)


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null becomes empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def text_blocks(texts: list, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges ``(first, last)`` of neighbouring texts holding about ``size`` together.

    A longer text forms a range of its own.
    """
    first, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > size:
            yield first, i
            first, held = i, 0
        held += len(text)
    if first < len(texts):
        yield first, len(texts)


def record_batch(schema: pa.Schema, columns: Iterable) -> pa.RecordBatch:
    """An Arrow batch with the given columns (lists, numpy or Arrow arrays)."""
    return pa.RecordBatch.from_arrays(
        [
            column if isinstance(column, pa.Array) else pa.array(column, type=field.type)
            for field, column in zip(schema, columns)
        ],
        schema=schema,
    )


def packed(values: np.ndarray) -> bytes:
    """Numbers compressed by byte planes, as the high bytes of most values are zero."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()
