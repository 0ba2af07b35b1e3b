"""Remove long byte strings that a corpus holds more than once.

Strings are told apart by bucket-pointer refinement, as in building a suffix
array. All positions start in the bucket of the eight bytes that follow.
Buckets are refined by the bucket found at a later offset, and each round uses
the buckets of the round before, which doubles the length they stand for.
Buckets are named by hashes instead of ranks, so that tasks holding different
texts give equal strings equal names. Positions are refined to 64 bytes first;
only those whose bucket is still shared go on to the full length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerlake.llm.hashing import BYTE_NUMBERS, mixed
from tickerlake.llm.repeats import Measure, merged, with_repeats

LENGTH = 200
ANCHOR = 64


def refined_buckets(first: np.ndarray, length: int) -> np.ndarray:
    """Bucket of each position by the ``length`` symbols from there on, from single symbols' buckets."""
    buckets, reach = first, 1
    while reach < length:
        later = min(reach, length - reach)
        buckets = mixed(buckets[:-later] * np.uint64(0xD6E8FEB86659FD93) + buckets[later:])
        reach += later
    return buckets


def _bytes_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_NUMBERS[np.frombuffer(b"".join(texts), np.uint8)], np.array([len(text) for text in texts])


def without_repeats(documents: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """Drop each byte covered by a string of ``length`` bytes that also starts anywhere else.

    Returns a row per document: ``doc_id``, ``n_bytes``, ``kept`` (the remaining
    bytes, which may cut characters) and ``spans`` (removed runs as ``start`` and
    ``end``, exclusive, in bytes). All copies of a string go, not all but one.
    Strings are judged on the texts as given. Null texts count as empty.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()), ("spans", pa.list_(span))])

    def finish(text: bytes, begins: np.ndarray, ends: np.ndarray) -> tuple:
        spans = merged(begins, ends)
        cuts = [0, *(at for run in spans for at in run), len(text)]
        kept = b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
        return len(text), kept, [{"start": a, "end": b} for a, b in spans]

    return with_repeats(
        documents, Measure(length, anchor, _bytes_of, refined_buckets), finish, schema,
        "doc_id long, n_bytes long, kept binary, spans array<struct<start: long, end: long>>",
    )
