"""Find passages of benchmark questions and answers inside documents.

Items and documents are reduced to words (letters, digits and anything beyond
ASCII, with A-Z in lower case). Every run of 13 consecutive words of an item is
a window; an item with fewer words is one window. All windows go into one
Aho-Corasick automaton, which scans each document once, and every hit is
mapped back to offsets in the original text.

The automaton is sent to all executors, so its size is bounded: a benchmark of
more than ``MAX_ITEM_BYTES`` is split, and the documents are scanned once for
each part. Hits are stored part by part, so neither the Spark driver nor a task
ever holds more than one part; only a single item is never split.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.common import settled, utf8_texts

WINDOW_WORDS = 13
# Item text in one automaton, which takes roughly a hundred times as much memory.
MAX_ITEM_BYTES = 2 << 20

# Replaces what no word contains by a blank, byte for byte, and A-Z by a-z.
_NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
    for c in range(256)
)

_RUNS = "array<struct<first: long, last: long>>"
_FOUND = "struct<n_words: long, n_hit: long, item_ids: array<string>, spans: array<struct<start: long, end: long>>>"


def words_of(text: bytes) -> list[bytes]:
    """The normalised words of a UTF-8 text."""
    return text.translate(_NORMAL).split()


def item_windows(items: list[tuple[str | None, bytes]], window_words: int) -> dict[bytes, set[str]]:
    """Each window of the items, as words between blanks, with the ids of the items it is from."""
    windows = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for first in range(max(1, len(words) - window_words + 1) if words else 0):
            windows[b" %b " % b" ".join(words[first : first + window_words])].add(item_id)
    return dict(windows)


class Scanner:
    """Finds windows in texts with one automaton."""

    def __init__(self, windows: dict[bytes, set[str]]):
        self.automaton = ahocorasick.Automaton()
        for window, item_ids in windows.items():
            # One character for each byte, so that offsets count bytes.
            self.automaton.add_word(window.decode("latin-1"), (window.count(b" ") - 1, item_ids))
        if windows:
            self.automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, merged runs of words inside windows (last exclusive), ids of the items."""
        words = words_of(text)
        if not words or not len(self.automaton):
            return len(words), [], set()
        joined = b" %b " % b" ".join(words)
        found = list(self.automaton.iter(joined.decode("latin-1")))
        if not found:
            return len(words), [], set()
        blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
        ends = np.searchsorted(blanks, [at for at, _ in found]).tolist()
        runs = merged((end - n, end) for end, (_, (n, _)) in zip(ends, found))
        return len(words), runs, set().union(*(ids for _, (_, ids) in found))


def merged(runs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs of words in order, those that touch or overlap joined."""
    joined: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if joined and first <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(joined[-1][1], last))
        else:
            joined.append((first, last))
    return joined


def original_spans(text: bytes, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character offsets in the original text (end exclusive) of runs of words."""
    if not runs:
        return []
    inside = np.frombuffer(text.translate(_NORMAL), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.r_[False, inside, False]))
    characters = np.r_[0, np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)]
    return [(int(characters[edges[2 * a]]), int(characters[edges[2 * b - 1]])) for a, b in runs]


def _found(text: bytes, n_words: int, runs: list[tuple[int, int]], item_ids: Iterable[str | None]) -> dict:
    """One ``found`` value, from all merged runs of a text."""
    return {
        "n_words": n_words,
        "n_hit": sum(last - first for first, last in runs),
        "item_ids": sorted(set(item_ids) - {None}),
        "spans": [{"start": a, "end": b} for a, b in original_spans(text, runs)],
    }


_FOUND_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ]
)
_RUNS_TYPE = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))


def _scanned(text: Column, windows: dict[bytes, set[str]]) -> Column:
    """What each text shares with a benchmark that fits one automaton."""

    @F.arrow_udf(_FOUND)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = Scanner(windows)
        for batch in batches:
            yield pa.array([_found(text, *scanner.scan(text)) for text in utf8_texts(batch)], _FOUND_TYPE)

    return scan(text)


def _part_hits(texts: DataFrame, windows: dict[bytes, set[str]]) -> DataFrame:
    """Runs of hit words and item ids of the texts that hold any of the windows, by the texts' keys."""
    schema = pa.schema([("key", pa.string()), ("runs", _RUNS_TYPE), ("item_ids", pa.list_(pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(windows)
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), utf8_texts(batch.column(1))):
                _, runs, item_ids = scanner.scan(text)
                if runs:
                    hits = [{"first": a, "last": b} for a, b in runs]
                    rows.append({"key": key, "runs": hits, "item_ids": sorted(item_ids - {None})})
            yield pa.RecordBatch.from_pylist(rows, schema)

    hits = texts.mapInArrow(run, f"key string, runs {_RUNS}, item_ids array<string>")
    return hits.dropDuplicates(["key"])


def _described(text: Column, runs: Column, item_ids: Column) -> Column:
    """The ``found`` values of texts whose hits were stored part by part."""

    @F.arrow_udf(_FOUND)
    def describe(texts: pa.Array, runs: pa.Array, item_ids: pa.Array) -> pa.Array:
        rows = []
        for text, hits, ids in zip(utf8_texts(texts), runs.to_pylist(), item_ids.to_pylist()):
            joined = merged((run["first"], run["last"]) for run in hits or [])
            rows.append(_found(text, len(words_of(text)), joined, ids or []))
        return pa.array(rows, _FOUND_TYPE)

    return describe(text, runs, item_ids)


def benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """What each document shares with the items of a benchmark.

    Returns two columns for every row of ``documents``: ``document``, a struct
    of its columns, and ``found``, a struct of ``n_words``, ``n_hit`` (words
    inside windows), ``item_ids`` (as strings, sorted) and ``spans`` (character
    offsets of the passages in the original text, one list over all items).

    Null and empty texts have no words; items without words match nothing;
    windows of an item without an id count as hits but name no item.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "utf-8").alias("text")
    items = benchmark.select(F.col("item_id").cast("string"), text).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / MAX_ITEM_BYTES))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))

    def windows(i: int) -> dict[bytes, set[str]]:
        return item_windows([(r[0], bytes(r[1])) for r in items.filter(part == i).toLocalIterator()], window_words)

    rows = documents.select(F.struct("*").alias("document"))
    if parts == 1:
        return rows.select("document", _scanned(F.col("document.text"), windows(0)).alias("found"))
    # Hits depend on the text alone, so its hash is a key that every document has.
    texts = documents.select(F.sha2("text", 256).alias("key"), "text").filter(F.col("text") != "")
    hits = reduce(DataFrame.unionByName, (settled(_part_hits(texts, windows(i))) for i in range(parts)))
    hits = hits.groupBy("key").agg(
        F.flatten(F.collect_list("runs")).alias("runs"), F.flatten(F.collect_list("item_ids")).alias("item_ids")
    )
    joined = rows.withColumn("key", F.sha2("document.text", 256)).join(hits, "key", "left")
    return joined.select("document", _described(F.col("document.text"), F.col("runs"), F.col("item_ids")).alias("found"))


def contaminated(found: str = "found", min_share: float = 0.05) -> Column:
    """True when words inside benchmark windows make up at least ``min_share`` of a document."""
    hit, words = F.col(f"{found}.n_hit"), F.col(f"{found}.n_words")
    return (hit > 0) & (hit * round(1 / min_share) >= words)


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their columns unchanged."""
    return benchmark_passages(documents, benchmark).filter(~contaminated()).select("document.*")
