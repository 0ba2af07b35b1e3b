"""Align the tokens of two tokenizers and weigh each link by how common it is.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte,
a group closes; inside a group, tokens that share bytes are linked.

A range of bytes owns the tokens that end in it. Its ``Fragment`` holds what
belongs to a group opened before the range, the groups closed inside it, and the
tokens of a group left open at its end. Joining neighbouring fragments is
associative, so ranges of one document can be aligned by different tasks and
joined in a tree. Neither tokenizer joins bytes across the start of a word, so a
range needs nothing but the words it touches, and a word's groups are worked out
once and remembered.

Documents are then packed in blocks. A block sends its distinct links, with the
number of documents that hold each, to the tasks that count them and gets the
corpus counts back.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache, reduce
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerlake.llm.common import packed, record_batch, settled, text_blocks, unpacked, utf8_texts

# Longer texts are cut into ranges of this many bytes.
RANGE_BYTES = 128 << 10
# A range's border may cut words up to this length; longer ones stay whole.
CUT_WORD_BYTES = 1 << 10
# Fragments joined by one task at a time.
FAN = 16
# Text in one block, text whose words are looked up together, and text of the words that a
# worker remembers, which take some forty times as much memory.
BLOCK_BYTES = 4 << 20
LOOKED_UP_BYTES = 1 << 20
CACHED_BYTES = 3 << 20
# Distinct links that one task counts at a time.
COUNTED_LINKS = 4_000_000
# Links are numbered by both ids, the second one in the lower bits.
SHIFT = 24

# A word begins at a blank that follows no white space, and reaches to the next such blank.
WORD = re.compile(r" (?:[^ ]+|(?<=\s) )*")
# Some of these blanks, found without decoding the text.
PLAIN_START = re.compile(rb"(?<=[!-~]) ")

Tokens = list[tuple[int, int]]  # id and length in bytes


@dataclass
class Groups:
    """Closed groups: the number of tokens of each kind and of groups, their text, and all links."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    text: str = ""
    links: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def __add__(self, other: Groups) -> Groups:
        return Groups(
            self.n_a + other.n_a, self.n_b + other.n_b, self.n_groups + other.n_groups,
            ";".join(filter(None, (self.text, other.text))), np.concatenate([self.links, other.links]),
        )


def lined_up(
    a: np.ndarray, ends_a: np.ndarray, b: np.ndarray, ends_b: np.ndarray, bounds: np.ndarray
) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of tokens, given their ids and last bytes, in stretches that end at ``bounds``.

    Returns the text of each stretch's groups, their number, and all links with the number in each stretch.
    """
    cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
    # Wherever a token ends, the two tokens that reach that byte share it; no two links end at the same byte.
    ends = np.union1d(ends_a, ends_b)
    links = a[np.searchsorted(ends_a, ends)] << SHIFT | b[np.searchsorted(ends_b, ends)]
    # Ids are written group by group, those of the first kind before the others.
    groups = [np.searchsorted(cuts, at) for at in (ends_a, ends_b)]
    order = np.argsort(np.concatenate([groups[0] * 2, groups[1] * 2 + 1]), kind="stable")
    after = np.concatenate([np.where(cuts[groups[0]] == ends_a, 1, 0), np.where(cuts[groups[1]] == ends_b, 2, 0)])
    ids, known = np.unique((np.concatenate([a, b]) * 3 + after)[order], return_inverse=True)
    written = [f"{i // 3}{',|;'[i % 3]}" for i in ids.tolist()]
    text = "".join(map(written.__getitem__, known.tolist()))
    letters = np.r_[0, np.cumsum(np.array([len(word) for word in written], np.int64)[known])]
    n_tokens = np.searchsorted(ends_a, bounds, "right") + np.searchsorted(ends_b, bounds, "right")
    stops = letters[n_tokens].tolist()
    texts = [text[start : stop - 1] for start, stop in zip([0, *stops], stops)]
    n_groups, n_links = (np.diff(np.searchsorted(at, bounds, "right"), prepend=0) for at in (cuts, ends))
    return texts, n_groups, links, n_links


def grouped(a: Tokens, b: Tokens) -> Groups:
    """The groups of tokens that start and end together."""
    if not a:
        return Groups()
    (ids_a, sizes_a), (ids_b, sizes_b) = (np.array(tokens, np.int64).T for tokens in (a, b))
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    (text,), (n_groups,), links, _ = lined_up(ids_a, ends_a, ids_b, ends_b, ends_a[-1:])
    return Groups(len(a), len(b), int(n_groups), text, links)


@dataclass
class Fragment:
    """The tokens that end in a range of bytes.

    ``head`` belongs to a group that is open at the range's start, ``tail`` to one
    that is open at its end. Where no group ends in the range, all tokens are in
    ``head`` and ``groups`` is None. ``exact`` is false if a tokenizer changed the text.
    """

    head: tuple[Tokens, Tokens]
    groups: Groups | None
    tail: tuple[Tokens, Tokens]
    exact: bool = True

    def __add__(self, other: Fragment) -> Fragment:
        opened = self.head if self.groups is None else self.tail
        middle = opened[0] + other.head[0], opened[1] + other.head[1]
        exact = self.exact and other.exact
        if self.groups is None:
            return Fragment(middle, other.groups, other.tail, exact)
        if other.groups is None:
            return Fragment(self.head, self.groups, middle, exact)
        return Fragment(self.head, self.groups + grouped(*middle) + other.groups, other.tail, exact)


def part_of_word(a: Tokens, b: Tokens, low: int, high: int) -> Fragment:
    """The fragment of a word's tokens that end after byte ``low`` and not after ``high``."""
    ends = [np.cumsum([length for _, length in tokens]).tolist() for tokens in (a, b)]
    shared = [end for end in sorted({0, *ends[0]} & {0, *ends[1]}) if (low < end or end == low == 0) and end <= high]

    def between(first: int, last: int) -> tuple[Tokens, Tokens]:
        return tuple([t for t, end in zip(tokens, at) if first < end <= last] for tokens, at in zip((a, b), ends))

    if not shared:
        return Fragment(between(low, high), None, ([], []))
    return Fragment(between(low, shared[0]), grouped(*between(shared[0], shared[-1])), between(shared[-1], high))


class Aligner:
    """Aligns texts word by word and remembers each word's groups."""

    def __init__(self, model_a: str, model_b: bytes):
        self.a = Tokenizer.from_str(model_a)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model_b)
        # A byte-level vocabulary writes each byte as one character.
        self.lengths_a = [len(self.a.id_to_token(i) or "") for i in range(self.a.get_vocab_size())]
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("\u2581", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.lengths_b = list(map(len, self.bytes_b))
        self.blank = self.b.piece_to_id("\u2581")
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.texts: list[str | None] = []  # None for words that a tokenizer changes
        # Of each word: its tokens of both kinds, groups and links, and where its links end among all.
        self.counts = np.zeros((0, 5), np.int64)
        self.links = np.zeros(0, np.int64)
        self.held = 0

    def _ids(self, words: list[str]) -> Iterator[tuple[list[int], list[int]] | None]:
        """Both tokenizers' ids of each word; None if their bytes are not the word's."""
        found_a = [found.ids for found in self.a.encode_batch_fast(words, add_special_tokens=False)]
        # The second tokenizer puts the first blank before a word itself, but not before an empty one.
        found_b = [ids or [self.blank] for ids in self.b.encode([word[1:] for word in words], num_threads=1)]

        def same(a: Iterable[int], b: Iterable[int], text: str) -> bool:
            data = text.encode()
            return b"".join(map(self.bytes_b.__getitem__, b)) == data and sum(map(self.lengths_a.__getitem__, a)) == len(data)

        if same(chain(*found_a), chain(*found_b), "".join(words)):
            return zip(found_a, found_b)
        return ((a, b) if same(a, b, word) else None for a, b, word in zip(found_a, found_b, words))

    def tokens(self, word: str) -> tuple[Tokens, Tokens] | None:
        """Both tokenizers' tokens of a word with their lengths; None if their bytes are not the word's."""
        (ids,) = self._ids([word])
        return ids and tuple([(t, lengths[t]) for t in found] for found, lengths in zip(ids, (self.lengths_a, self.lengths_b)))

    def _learn(self, words: list[str]) -> None:
        found = list(self._ids(words))
        exact = [ids for ids in found if ids]
        counts = np.zeros((len(words), 5), np.int64)
        if exact:
            sizes = np.array([(len(a), len(b)) for a, b in exact])
            a, b = (np.fromiter(chain(*ids), np.int64) for ids in zip(*exact))
            ends_a, ends_b = np.cumsum(np.array(self.lengths_a)[a]), np.cumsum(np.array(self.lengths_b)[b])
            texts, n_groups, links, n_links = lined_up(a, ends_a, b, ends_b, ends_a[np.cumsum(sizes[:, 0]) - 1])
            counts[[ids is not None for ids in found]] = np.column_stack([sizes, n_groups, n_links, len(self.links) + np.cumsum(n_links)])
            self.links = np.concatenate([self.links, links])
            rest = iter(texts)
        self.numbers.update(zip(words, range(len(self.texts), len(self.texts) + len(words))))
        self.texts += [next(rest) if ids else None for ids in found]
        self.counts = np.concatenate([self.counts, counts])
        self.held += sum(map(len, words))

    def known(self, texts: Iterable[list[str]]) -> None:
        """Work out the words of several texts together."""
        if self.held > CACHED_BYTES:
            self._forget()
        if new := list({word for words in texts for word in words if word not in self.numbers}):
            self._learn(new)

    def whole(self, words: list[str]) -> Groups | None:
        """The groups of consecutive known words; None if a tokenizer changes one of them."""
        numbers = [self.numbers[word] for word in words]
        texts = [self.texts[number] for number in numbers]
        if None in texts:
            return None
        counts = self.counts[numbers]
        n_a, n_b, n_groups, n_links, _ = counts.sum(0).tolist()
        # The places of each word's links, one word after another.
        before = np.cumsum(counts[:, 3])
        places = np.arange(n_links) + np.repeat(counts[:, 4] - before, counts[:, 3])
        return Groups(n_a, n_b, n_groups, ";".join(texts), self.links[places])

    def aligned(self, texts: list[bytes]) -> Iterator[Groups | None]:
        """The groups of each text; None without a text or if a tokenizer changes it."""
        for first, last in text_blocks(texts, LOOKED_UP_BYTES):
            words = [WORD.findall(" " + text.decode("utf-8", "replace")) if text else [] for text in texts[first:last]]
            self.known(words)
            yield from (self.whole(found) if found else None for found in words)

    def fragment(self, text: bytes, low: int, high: int) -> Fragment:
        """The fragment of bytes ``low`` to ``high`` of a text that starts and ends with whole words."""
        words = WORD.findall(text.decode("utf-8", "replace"))
        ends = np.cumsum([len(word.encode()) for word in words]).tolist()
        spans = list(zip([0, *ends], ends))
        touched = [i for i, (start, end) in enumerate(spans) if start < high and end > low]
        nothing: tuple[Tokens, Tokens] = ([], [])
        parts = []
        # A border cuts at most one word at either end; those between are closed.
        for inside, run_places in groupby(touched, lambda i: low <= spans[i][0] and spans[i][1] <= high):
            places = list(run_places)
            if inside:
                run = [words[i] for i in places]
                self.known([run])
                closed = self.whole(run)
                parts.append(Fragment(nothing, closed or Groups(), nothing, closed is not None))
                continue
            for i in places:
                tokens = self.tokens(words[i])
                cut = part_of_word(*(tokens or nothing), max(low - spans[i][0], 0), high - spans[i][0])
                parts.append(replace(cut, exact=tokens is not None))
        return reduce(Fragment.__add__, parts)


@lru_cache(maxsize=1)
def worker_aligner(model_a: str, model_b: bytes) -> Aligner:
    """One aligner for all tasks of a worker, with the words it has met."""
    return Aligner(model_a, model_b)


def ranges(text: bytes, size: int) -> Iterator[tuple[bytes, int, int]]:
    """Ranges of about ``size`` bytes: the words that each touches, and its first and last byte in them.

    A border that falls into a long stretch without a plain start of a word moves to the next one.
    """

    def border(at: int) -> tuple[int, int, int]:
        """The start of the word at a border, the border, and the end of the word."""
        starts = [found.start() for found in PLAIN_START.finditer(text, max(at - CUT_WORD_BYTES, 1), at + 1)]
        after = PLAIN_START.search(text, at)
        end = after.start() if after else len(text)
        return (starts[-1], at, end) if starts and end - at <= CUT_WORD_BYTES else (end, end, end)

    first = (0, 0, 0)
    while first[1] < len(text):
        last = border(first[1] + size) if first[1] + size < len(text) else (len(text),) * 3
        yield text[first[0] : last[2]], first[1] - first[0], last[1] - first[0]
        first = last


_FRAGMENTS = pa.schema(
    [
        ("row", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("exact", pa.bool_()), ("open", pa.string()),
        ("counts", pa.list_(pa.int64())), ("text", pa.string()), ("links", pa.binary()),
    ]
)
_FRAGMENTS_DDL = (
    "row long, place int, doc_id long, exact boolean, open string, counts array<long>, text string, links binary"
)


def _stored(row: int, place: int, doc_id: int | None, fragment: Fragment) -> tuple:
    groups = fragment.groups
    counts = [groups.n_a, groups.n_b, groups.n_groups] if groups else None
    text, links = (groups.text, packed(groups.links)) if groups else (None, None)
    return row, place, doc_id, fragment.exact, json.dumps([fragment.head, fragment.tail]), counts, text, links


def _fragment(row: dict) -> Fragment:
    head, tail = ([[tuple(token) for token in tokens] for tokens in side] for side in json.loads(row["open"]))
    groups = None if row["counts"] is None else Groups(*row["counts"], row["text"], unpacked(row["links"], np.int64))
    return Fragment(tuple(head), groups, tuple(tail), row["exact"])


def _joined(table: pa.Table) -> pa.Table:
    """One fragment from neighbouring ones."""
    rows = sorted(table.to_pylist(), key=lambda row: row["place"])
    whole = reduce(Fragment.__add__, map(_fragment, rows))
    row = _stored(rows[0]["row"], rows[0]["place"] // FAN, rows[0]["doc_id"], whole)
    return pa.Table.from_batches([record_batch(_FRAGMENTS, zip(row))])


_DOCUMENT = pa.struct(
    [
        ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
        ("n_links", pa.int64()), ("groups", pa.string()), ("distinct", pa.int64()),
    ]
)
_BLOCKS = pa.schema(
    [
        ("block", pa.string()), ("documents", pa.list_(_DOCUMENT)), ("n_distinct", pa.int64()),
        ("links", pa.binary()), ("holders", pa.binary()), ("places", pa.binary()), ("times", pa.binary()),
    ]
)
_DOCUMENT_DDL = "doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups: string, distinct: long"
_BLOCKS_DDL = (
    f"block string, documents array<struct<{_DOCUMENT_DDL}>>, n_distinct long,"
    " links binary, holders binary, places binary, times binary"
)


def _block(documents: Iterable[tuple[int | None, Groups | None]], digest: bool) -> pa.RecordBatch:
    """A block of aligned documents: its distinct links, and each document's as places among them."""
    rows, links, times = [], [], []
    for doc_id, groups in documents:
        groups = groups or Groups()
        held, often = np.unique(groups.links, return_counts=True)
        text = hashlib.sha256(groups.text.encode()).hexdigest() if digest and groups.text else groups.text
        rows.append(
            {
                "doc_id": doc_id, "n_a": groups.n_a, "n_b": groups.n_b, "n_groups": groups.n_groups,
                "n_links": len(groups.links), "groups": text, "distinct": len(held),
            }
        )
        links.append(held)
        times.append(often)
    distinct, places, holders = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
    row = (
        uuid.uuid4().hex, rows, len(distinct), packed(np.diff(distinct, prepend=0)), packed(holders.astype(np.int32)),
        packed(places.astype(np.uint32)), packed(np.concatenate(times).astype(np.uint32)),
    )
    return record_batch(_BLOCKS, zip(row))


def _short_blocks(documents: DataFrame, model_a: str, model_b: bytes, digest: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_aligner(model_a, model_b)
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), utf8_texts(batch.column(1))
            for first, last in text_blocks(texts, BLOCK_BYTES):
                yield _block(zip(ids[first:last], aligner.aligned(texts[first:last])), digest)

    return documents.mapInArrow(run, _BLOCKS_DDL)


def _long_blocks(documents: DataFrame, model_a: str, model_b: bytes, digest: bool, longest: int, total: int) -> DataFrame:
    """Blocks of long documents, whose ranges are aligned by different tasks and joined in a tree."""
    parts = pa.schema([("row", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("text", pa.binary()), ("low", pa.int64()), ("high", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, row in zip(batch.column(0).to_pylist(), utf8_texts(batch.column(1)), batch.column(2).to_pylist()):
                for place, part in enumerate(ranges(b" " + text, RANGE_BYTES)):
                    yield record_batch(parts, zip((row, place, doc_id, *part)))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_aligner(model_a, model_b)
        for batch in batches:
            for part in batch.to_pylist():
                fragment = aligner.fragment(part["text"], part["low"], part["high"])
                yield record_batch(_FRAGMENTS, zip(_stored(part["row"], part["place"], part["doc_id"], fragment)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (row,) = batch.slice(i, 1).to_pylist()
                yield _block([(row["doc_id"], _fragment(row).groups if row["exact"] else None)], digest)

    rows = documents.withColumn("row", F.monotonically_increasing_id())
    cuts = settled(rows.mapInArrow(cut, "row long, place int, doc_id long, text binary, low long, high long"))
    # About one task for every sixteen ranges.
    fragments = cuts.repartition(max(1, math.ceil(total / RANGE_BYTES / FAN))).mapInArrow(align, _FRAGMENTS_DDL)
    width = math.ceil(longest / RANGE_BYTES) + 1
    while width > 1:
        fragments = fragments.groupBy("row", F.floor(F.col("place") / FAN)).applyInArrow(_joined, _FRAGMENTS_DDL)
        width = math.ceil(width / FAN)
    return fragments.mapInArrow(pack, _BLOCKS_DDL)


def _corpus_counts(blocks: DataFrame, parts: int) -> tuple[DataFrame, dict[int, int]]:
    """The number of documents that hold each block's links, and the highest number for each first id."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("part", pa.int32()), ("block", pa.string()), ("links", pa.binary()), ("holders", pa.binary())])
        for batch in batches:
            for block, links, holders in zip(*(column.to_pylist() for column in batch.columns)):
                links, holders = np.cumsum(unpacked(links, np.int64)), unpacked(holders, np.int32)
                for part in range(parts):
                    own = _part(links, parts) == part
                    if own.any():
                        yield record_batch(schema, zip((part, block, packed(np.diff(links[own], prepend=0)), packed(holders[own]))))

    def count(table: pa.Table) -> pa.Table:
        links = [np.cumsum(unpacked(data, np.int64)) for data in table["links"].to_pylist()]
        holders = np.concatenate([unpacked(data, np.int32) for data in table["holders"].to_pylist()])
        distinct, places = np.unique(np.concatenate(links), return_inverse=True)
        totals = np.bincount(places, holders).astype(np.int64)
        firsts, starts = np.unique(distinct >> SHIFT, return_index=True)
        returned = np.split(totals[places], np.cumsum([len(sent) for sent in links])[:-1])
        n = len(links)
        return pa.table(
            {
                "part": pa.array([table["part"][0].as_py()] * (n + 1), pa.int32()),
                "block": pa.array([*table["block"].to_pylist(), None], pa.string()),
                "counts": pa.array([*map(packed, returned), None], pa.binary()),
                "highest": pa.array(
                    [None] * n + [list(zip(firsts.tolist(), np.maximum.reduceat(totals, starts).tolist()))],
                    pa.map_(pa.int64(), pa.int64()),
                ),
            }
        )

    sent = blocks.select("block", "links", "holders").mapInArrow(send, "part int, block string, links binary, holders binary")
    counted = settled(sent.groupBy("part").applyInArrow(count, "part int, block string, counts binary, highest map<long, long>"))
    # At most one row for each id of the first vocabulary.
    highest = counted.select(F.explode("highest").alias("a", "n")).groupBy("a").agg(F.max("n").alias("n")).collect()
    return counted.filter("block is not null").select("block", "part", "counts"), {row.a: row.n for row in highest}


def _part(links: np.ndarray, parts: int) -> np.ndarray:
    """The part that counts each link. Links of a frequent token go to all parts."""
    return (links ^ (links >> SHIFT)) % parts


def aligned(documents: DataFrame, tokenizer_file: str, piece_file: str, digest: bool = False) -> DataFrame:
    """Align the tokens of every document, with the blank that starts a word put before its text.

    ``documents`` has ``doc_id`` and ``text``. ``tokenizer_file`` is the JSON file
    of a byte-level tokenizer (a), ``piece_file`` the model of one that marks
    blanks in its pieces (b). Special tokens written out in a text are plain text.

    Returns ``doc_id``, the number of tokens ``n_a`` and ``n_b``, ``n_groups``,
    ``groups`` (ids as ``a1,a2|b1;a3|b2,b3``, or with ``digest`` the SHA-256 of
    that), ``n_links`` (pairs of tokens that share bytes), ``count_sum`` (for every
    link, the number of documents that hold its pair of ids) and ``n_best`` (links
    whose pair no other pair of their first id exceeds).

    A text that is null, empty or changed by a tokenizer has no tokens: zeros, and
    no groups. Repeated rows are counted as often as they occur.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model_a = file.read()
    with open(piece_file, "rb") as file:
        model_b = file.read()
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    longest, total = (n or 0 for n in rows.filter(size > RANGE_BYTES).agg(F.max(size), F.sum(size)).first())
    blocks = _short_blocks(rows.filter(size <= RANGE_BYTES), model_a, model_b, digest)
    if total:
        blocks = blocks.unionByName(_long_blocks(rows.filter(size > RANGE_BYTES), model_a, model_b, digest, longest, total))
    blocks = settled(blocks)
    distinct = blocks.agg(F.sum("n_distinct")).first()[0] or 0
    parts = max(1, math.ceil(distinct / COUNTED_LINKS))
    counted, highest = _corpus_counts(blocks, parts)
    returned = counted.groupBy("block").agg(F.collect_list(F.struct("part", "counts")).alias("parts"))
    top = np.zeros(max(highest, default=0) + 1, np.int64)
    top[list(highest)] = list(highest.values())
    kind = pa.schema([*(f for f in _DOCUMENT if f.name != "distinct"), ("n_best", pa.int64()), ("count_sum", pa.int64())])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (row,) = batch.slice(i, 1).to_pylist()
                links = np.cumsum(unpacked(row["links"], np.int64))
                counts = np.zeros(len(links), np.int64)
                for part in row["parts"] or ():
                    counts[_part(links, parts) == part["part"]] = unpacked(part["counts"], np.int64)
                places, times = unpacked(row["places"], np.uint32), unpacked(row["times"], np.uint32).astype(np.int64)
                best = counts == top[links >> SHIFT]
                ends = np.cumsum([0, *(document["distinct"] for document in row["documents"])])
                sums = [np.diff(np.r_[0, np.cumsum(values)][ends]) for values in (times * best[places], times * counts[places])]
                for document, n_best, count_sum in zip(row["documents"], *sums):
                    document |= {"n_best": int(n_best), "count_sum": int(count_sum)}
                yield pa.RecordBatch.from_pylist(row["documents"], kind)

    columns = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"
    return blocks.join(returned, "block", "left").select("documents", "links", "places", "times", "parts").mapInArrow(weigh, columns)
