"""Find every stretch of a fixed length that a corpus holds more than once, exactly.

A window is ``width`` consecutive symbols (bytes or words) of one document. To
compare all windows without sending one row for each, every window picks its
anchor, the part of ``gram`` symbols with the smallest hash. Equal windows pick
equal anchors at equal offsets, and neighbouring windows mostly share theirs:
the windows between two changes of anchor form a segment.

1. Segments are compared as wholes. Those with an anchor that occurs nowhere
   else hold no repeated window; in those that occur again in full, every
   window is repeated.
2. Left are segments whose anchor also occurs in other surroundings. One of
   each kind sends the keys of its windows.
3. Where only earlier copies count, segments with an anchor that is not too
   frequent are sent as they are instead. Those with one anchor form a reference
   shard: taken in order, each is streamed through a suffix automaton of those
   before it. Windows are repeated where the matching part is long enough.

Documents are packed in blocks that live in the shared folder. A block sends
each distinct key once, to the task that owns its hash range, so a passage in
a large part of all documents puts no more on one task than any other.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.common import record_batch, settled, text_blocks, utf8_texts
from tickerlake.llm.hashing import mixed, part_hashes, running
from tickerlake.llm.suffix_automaton import SuffixAutomaton

# Text packed in one block, and the part of it that is in numpy's hands at once.
BLOCK_BYTES, PIECE_BYTES = 8 << 20, 2 << 20
NO_ID = np.iinfo(np.int64).max
# Segments in one reference shard, which bounds its automaton; windows of more
# frequent anchors are compared by their keys.
SHARD_SEGMENTS = 1000

_BLOCKS = pa.schema(
    [
        ("block", pa.string()), ("texts", pa.binary()), ("lengths", pa.list_(pa.int64())),
        ("doc_ids", pa.list_(pa.int64())),
    ]
)
_KEYS = pa.schema([("block", pa.string()), ("part", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()), ("ids", pa.binary())])

_SHARDS = pa.schema(
    [("block", pa.string()), ("part", pa.int32()), *((name, pa.binary()) for name in ("anchors", "ids", "counts", "symbols"))]
)


@dataclass(frozen=True)
class Measure:
    """What counts as a repeated window."""

    width: int
    gram: int
    # Numbers of the symbols of some texts, and how many each text has.
    symbols: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]
    # Keys of all parts of a given length in a sequence of symbol numbers.
    keys: Callable[[np.ndarray, int], np.ndarray]
    # Only windows that also start earlier (in a document with a smaller id, or before in the same).
    earlier_only: bool = False


def pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an array."""
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    """The array that ``pack`` compressed."""
    return np.frombuffer(zstandard.decompress(data), kind)


def smallest_in(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


@dataclass
class Segments:
    """Windows that share an anchor, by text and first start; a row for each segment."""

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    whole: np.ndarray  # key of the segment's full content

    @classmethod
    def of(cls, numbers: np.ndarray, lengths: np.ndarray, measure: Measure) -> Segments:
        offsets = np.cumsum(lengths) - lengths
        windows = np.maximum(lengths - measure.width + 1, 0)
        starts = np.arange(windows.sum()) + np.repeat(offsets - np.cumsum(windows) + windows, windows)
        if not len(starts):
            none = np.zeros(0, np.int64)
            return cls(none, none, none, none.view(np.uint64), none.view(np.uint64))
        grams = measure.keys(numbers, measure.gram)
        # The lower half holds the place, so that the leftmost of equal hashes wins.
        ranked = (grams & np.uint64(0xFFFFFFFF << 32)) | np.arange(len(grams), dtype=np.uint64)
        anchors = smallest_in(ranked, measure.width - measure.gram + 1)[starts] & np.uint64(0xFFFFFFFF)
        first = np.flatnonzero(np.r_[True, (np.diff(anchors) != 0) | (np.diff(starts) != 1)])
        count = np.diff(np.r_[first, len(starts)])
        begin = starts[first]
        text = np.repeat(np.arange(len(lengths)), windows)[first]
        whole = part_hashes(running(numbers), begin, begin + count - 1 + measure.width)
        # Anchors have small hashes; mixed again, they spread over all hash ranges.
        return cls(text, begin - offsets[text], count, mixed(grams[anchors[first].astype(np.int64)]), whole)


def _first_of_each(keys: np.ndarray, *order: np.ndarray) -> np.ndarray:
    """Marks one row for each distinct key, the first by ``order`` (most significant first)."""
    rows = np.lexsort((*order[::-1], keys))
    marks = np.zeros(len(keys), bool)
    marks[rows[np.r_[True, keys[rows][1:] != keys[rows][:-1]][: len(rows)]]] = True
    return marks


class Block:
    """The texts of one block with their segments."""

    def __init__(self, row: dict, measure: Measure):
        self.measure = measure
        joined, ends = zstandard.decompress(row["texts"]), np.cumsum(row["lengths"]).tolist()
        self.texts = [joined[end - length : end] for length, end in zip(row["lengths"], ends)]
        self.doc_ids = np.array([NO_ID if i is None else i for i in row["doc_ids"]], np.int64)
        parts = []
        for first, numbers, lengths in self.pieces():
            segments = Segments.of(numbers, lengths, measure)
            segments.text = segments.text + first
            parts.append(segments)
        self.segments = Segments(*(np.concatenate([getattr(p, name) for p in parts]) for name in Segments.__annotations__))
        # The order in which "earlier" is judged; it also picks who speaks for equal segments.
        self.first = _first_of_each(self.segments.whole, self.doc_ids[self.segments.text], self.segments.text, self.segments.start)

    def pieces(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for first, last in text_blocks(self.texts, PIECE_BYTES):
            yield first, *self.measure.symbols(self.texts[first:last])

    def open_segments(self, answers: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        """Marks segments that are repeated as a whole, and those that send their windows."""
        s = self.segments
        keys = np.unique(np.r_[s.anchor, s.whole])
        totals, firsts = look_up(answers)
        whole = np.searchsorted(keys, s.whole)
        speaks = self.first & firsts[whole]
        repeated = ~speaks if self.measure.earlier_only else totals[whole] > 1
        return repeated, speaks & (totals[np.searchsorted(keys, s.anchor)] > totals[whole])

    def sharded(self, answers: list[dict], parts: int) -> tuple[np.ndarray, np.ndarray]:
        """Open segments that go to reference shards, by hash range, and the range of each."""
        s = self.segments
        keys = np.unique(np.r_[s.anchor, s.whole])
        rare = look_up(answers)[0][np.searchsorted(keys, s.anchor)] <= SHARD_SEGMENTS
        chosen = np.flatnonzero(self.open_segments(answers)[1] & rare)
        ranges = hash_range(s.anchor[chosen], parts)
        order = np.argsort(ranges, kind="stable")
        return chosen[order], ranges[order]

    def contents(self, chosen: np.ndarray) -> list[np.ndarray]:
        """Symbol numbers of each of the chosen segments."""
        s, found = self.segments, [None] * len(chosen)
        order = np.argsort(s.text[chosen], kind="stable")
        texts = s.text[chosen][order]
        for first, numbers, lengths in self.pieces():
            offsets = np.cumsum(lengths) - lengths
            for i in order[slice(*np.searchsorted(texts, [first, first + len(lengths)]))].tolist():
                row = chosen[i]
                begin = offsets[s.text[row] - first] + s.start[row]
                found[i] = numbers[begin : begin + s.count[row] + self.measure.width - 1]
        return found

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, start and key of each window of the chosen segments."""
        s, keys = self.segments, []
        text, begin, count = s.text[chosen], s.start[chosen], s.count[chosen]
        start = np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count)
        text = np.repeat(text, count)
        for first, numbers, lengths in self.pieces():
            inside = slice(*np.searchsorted(text, [first, first + len(lengths)]))
            if inside.stop > inside.start:
                places = (np.cumsum(lengths) - lengths)[text[inside] - first] + start[inside]
                keys.append(self.measure.keys(numbers, self.measure.width)[places])
        return text, start, np.concatenate([*keys, np.zeros(0, np.uint64)])


def look_up(answers: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Totals and first marks for a block's sorted distinct keys."""
    answers = sorted(answers, key=lambda row: row["part"])
    return (
        np.concatenate([*(unpack(row["totals"], np.int64) for row in answers), np.zeros(0, np.int64)]),
        np.concatenate([*(unpack(row["firsts"], bool) for row in answers), np.zeros(0, bool)]),
    )


def hash_range(keys: np.ndarray, parts: int) -> np.ndarray:
    """Number of the range, of ``parts`` equal ones, that each key falls in."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _sent(block: str, keys: np.ndarray, ids: np.ndarray, parts: int) -> pa.RecordBatch:
    """A block's distinct keys by hash range, with how often they occur and their smallest id."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    counts, keys, ids = np.diff(np.r_[first, len(keys)]), keys[first], ids[first]
    bounds = np.searchsorted(hash_range(keys, parts), np.arange(parts + 1)).tolist()
    rows = [
        (block, part, pack(keys[a:b]), pack(counts[a:b]), pack(ids[a:b]))
        for part, (a, b) in enumerate(zip(bounds, bounds[1:]))
        if b > a
    ]
    return record_batch(_KEYS, zip(*rows) if rows else [[]] * len(_KEYS))


def _answered(sent: DataFrame) -> DataFrame:
    """For each block's keys: how often they occur in all blocks, and whether the first is here."""

    def answer(table: pa.Table) -> pa.Table:
        keys, counts, ids = (
            [unpack(data, kind) for data in table[name].to_pylist()]
            for name, kind in (("keys", np.uint64), ("counts", np.int64), ("ids", np.int64))
        )
        senders = np.array(table["block"].to_pylist())
        ends = np.cumsum([len(k) for k in keys])[:-1]
        rank = np.repeat(senders.argsort().argsort(), [len(k) for k in keys])
        every = np.concatenate(keys)
        _, place = np.unique(every, return_inverse=True)
        totals = np.bincount(place, np.concatenate(counts)).astype(np.int64)[place]
        firsts = _first_of_each(every, np.concatenate(ids), rank)
        return pa.table(
            {
                "block": table["block"],
                "part": table["part"],
                "totals": pa.array([pack(t) for t in np.split(totals, ends)], pa.binary()),
                "firsts": pa.array([pack(f) for f in np.split(firsts, ends)], pa.binary()),
            }
        )

    answers = sent.groupBy("part").applyInArrow(answer, "block string, part int, totals binary, firsts binary")
    return settled(answers).groupBy("block").agg(F.collect_list(F.struct("part", "totals", "firsts")).alias("answers"))


def _streamed(sent: DataFrame, width: int) -> DataFrame:
    """For each window of the segments sent, in order, whether it starts earlier in its shard."""

    def stream(table: pa.Table) -> pa.Table:
        columns = {
            name: [unpack(data, kind) for data in table[name].to_pylist()]
            for name, kind in (("anchors", np.uint64), ("ids", np.int64), ("counts", np.int64), ("symbols", np.uint64))
        }
        sizes = [len(a) for a in columns["anchors"]]
        rank = np.repeat(np.array(table["block"].to_pylist()).argsort().argsort(), sizes)
        anchors, ids, counts, numbers = (np.concatenate(c) for c in columns.values())
        ends = np.cumsum(counts + width - 1)
        again = np.zeros(counts.sum(), bool)
        firsts = np.cumsum(counts) - counts
        # Segments of a block come by text and start, so a stable order keeps that.
        shard, automaton = None, SuffixAutomaton()
        for i in np.lexsort((rank, ids, anchors)).tolist():
            if anchors[i] != shard:
                shard, automaton = anchors[i], SuffixAutomaton()
            content = numbers[ends[i] - counts[i] - width + 1 : ends[i]].tolist()
            matched = list(automaton.matches(content))
            again[firsts[i] : firsts[i] + counts[i]] = [length >= width for length in matched[width - 1 :]]
            automaton.add(content)
        per_row = np.cumsum([c.sum() for c in columns["counts"]])[:-1]
        return pa.table(
            {"block": table["block"], "part": table["part"], "again": pa.array([pack(f) for f in np.split(again, per_row)], pa.binary())}
        )

    answers = sent.groupBy("part").applyInArrow(stream, "block string, part int, again binary")
    return settled(answers).groupBy("block").agg(F.collect_list(F.struct("part", "again")).alias("streamed"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def with_repeats(
    documents: DataFrame, measure: Measure, finish: Callable[[bytes, np.ndarray, np.ndarray], tuple], schema: pa.Schema, ddl: str
) -> DataFrame:
    """Apply ``finish`` to every text and the runs of its symbols that repeated windows cover.

    The runs come as arrays of begins and ends (exclusive) and may overlap. Returns ``doc_id`` and the columns that ``finish`` gives, a row for each
    document. Null texts count as empty. Repeated rows are documents of their
    own; of those with equal ids, one counts as the earlier.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = utf8_texts(batch.column(1)), batch.column(0).to_pylist()
            for first, last in text_blocks(texts, BLOCK_BYTES):
                yield record_batch(
                    _BLOCKS,
                    [[uuid.uuid4().hex], [zstandard.compress(b"".join(texts[first:last]), 3)],
                     [[len(text) for text in texts[first:last]]], [ids[first:last]]],
                )

    def segment_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block(row, measure)
            ids = block.doc_ids[block.segments.text] if measure.earlier_only else np.zeros(len(block.segments.text), np.int64)
            yield _sent(row["block"], np.r_[block.segments.anchor, block.segments.whole], np.r_[ids, ids], parts)

    def window_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block(row, measure)
            speaks = block.open_segments(row["answers"] or [])[1]
            if measure.earlier_only:
                speaks[block.sharded(row["answers"] or [], parts)[0]] = False
            text, _, keys = block.windows(speaks)
            yield _sent(row["block"], keys, block.doc_ids[text], parts)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block(row, measure)
            s, (chosen, ranges) = block.segments, block.sharded(row["answers"] or [], parts)
            contents = block.contents(chosen)
            bounds = np.flatnonzero(np.r_[True, np.diff(ranges) > 0, True][: len(ranges) + 1]).tolist() if len(ranges) else []
            sent = [
                (row["block"], int(ranges[a]), pack(s.anchor[chosen[a:b]]), pack(block.doc_ids[s.text[chosen[a:b]]]),
                 pack(s.count[chosen[a:b]]), pack(np.concatenate(contents[a:b])))
                for a, b in zip(bounds, bounds[1:])
            ]
            yield record_batch(_SHARDS, zip(*sent) if sent else [[]] * len(_SHARDS))

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block(row, measure)
            s, (repeated, speaks) = block.segments, block.open_segments(row["answers"] or [])
            streamed = np.zeros(0, np.int64)
            if measure.earlier_only:
                streamed, _ = block.sharded(row["answers"] or [], parts)
                speaks[streamed] = False
            text, start, keys = block.windows(speaks)
            totals, firsts = look_up(row["window_answers"] or [])
            place = np.unique(keys, return_inverse=True)[1]
            again = ~(_first_of_each(keys, block.doc_ids[text], text, start) & firsts[place]) if measure.earlier_only else totals[place] > 1
            # Runs of symbols covered by repeated windows: whole segments, and single windows.
            earlier = [unpack(a["again"], bool) for a in sorted(row.get("streamed") or [], key=lambda a: a["part"])]
            earlier = np.concatenate([*earlier, np.zeros(0, bool)])
            counts = s.count[streamed]
            begin = np.arange(counts.sum()) + np.repeat(s.start[streamed] - np.cumsum(counts) + counts, counts)
            texts = np.r_[s.text[repeated], text[again], np.repeat(s.text[streamed], counts)[earlier]]
            begins = np.r_[s.start[repeated], start[again], begin[earlier]]
            ends = np.r_[(s.start + s.count - 1)[repeated], start[again], begin[earlier]] + measure.width
            order = np.argsort(texts, kind="stable")
            texts, begins, ends = texts[order], begins[order], ends[order]
            bounds = np.searchsorted(texts, np.arange(len(block.texts) + 1)).tolist()
            results = []
            for doc_id, content, a, b in zip(row["doc_ids"], block.texts, bounds, bounds[1:]):
                results.append((doc_id, *finish(content, begins[a:b], ends[a:b])))
                if len(results) == 1000:
                    yield record_batch(schema, zip(*results))
                    results = []
            if results:
                yield record_batch(schema, zip(*results))

    keys_ddl = "block string, part int, keys binary, counts binary, ids binary"
    blocks = settled(
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            packed, "block string, texts binary, lengths array<long>, doc_ids array<long>"
        )
    )
    answers = _answered(blocks.mapInArrow(segment_keys, keys_ddl))
    known = blocks.join(answers, "block", "left")
    window_answers = _answered(known.mapInArrow(window_keys, keys_ddl)).withColumnRenamed("answers", "window_answers")
    found = known.join(window_answers, "block", "left")
    if measure.earlier_only:
        ddl_sent = "block string, part int, anchors binary, ids binary, counts binary, symbols binary"
        found = found.join(_streamed(known.mapInArrow(shards, ddl_sent), measure.width), "block", "left")
    return found.mapInArrow(finished, ddl)


def merged(begins: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs that the given runs cover together."""
    order = np.argsort(begins, kind="stable")
    begins, reach = begins[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.r_[True, begins[1:] > reach[:-1]][: len(begins)])
    return list(zip(begins[first].tolist(), reach[np.r_[first[1:], len(begins)] - 1].tolist())) if len(begins) else []
