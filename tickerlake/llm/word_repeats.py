"""Remove passages of words that already occur earlier in a corpus.

Passages that may be repeated are dealt into reference shards. Within a shard
they are streamed, in the order of the corpus, through a suffix automaton of
those before them, and spans that match over the full length are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerlake.llm.hashing import part_hashes, running, word_hashes
from tickerlake.llm.repeats import Measure, merged, with_repeats

WORDS = 20
ANCHOR = 6


def _sequence_keys(numbers: np.ndarray, length: int) -> np.ndarray:
    starts = np.arange(max(0, len(numbers) - length + 1))
    return part_hashes(running(numbers), starts, starts + length)


def without_repeats(documents: DataFrame, words: int = WORDS, anchor: int = ANCHOR) -> DataFrame:
    """Drop each word covered by ``words`` consecutive words that also start earlier.

    Earlier means in a document with a smaller ``doc_id``, or further up in the
    same one, so one copy of every passage stays. Returns a row per document:
    ``doc_id``, ``n_words``, ``kept`` (the remaining words, joined by blanks) and
    ``spans`` (removed runs of words as ``first`` and ``last``, exclusive).
    Words are runs of anything but ASCII white space. Null texts have none.
    """
    span = pa.struct([("first", pa.int64()), ("last", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("kept", pa.string()), ("spans", pa.list_(span))])

    def finish(text: bytes, begins: np.ndarray, ends: np.ndarray) -> tuple:
        found, spans = text.split(), merged(begins, ends)
        cuts = [0, *(at for run in spans for at in run), len(found)]
        kept = b" ".join(word for a, b in zip(cuts[::2], cuts[1::2]) for word in found[a:b])
        return len(found), kept.decode(), [{"first": a, "last": b} for a, b in spans]

    return with_repeats(
        documents, Measure(words, anchor, word_hashes, _sequence_keys, earlier_only=True), finish, schema,
        "doc_id long, n_words long, kept string, spans array<struct<first: long, last: long>>",
    )
