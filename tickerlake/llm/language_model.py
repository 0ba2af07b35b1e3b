"""Score texts with an n-gram model smoothed by deleted interpolation.

The model predicts each token from the one before it, with the counts of all
single tokens and all pairs of the texts it learns from. Pair, single and
uniform estimates are mixed with weights that depend on how often the context
was seen. Expectation-maximisation learns the weights from held-out counts:
each event is predicted from the counts without itself.

Texts are read once and packed in blocks of token numbers. Each block sends its
distinct words and pairs to the tasks that count them and gets the corpus counts
back, so a frequent pair travels once for each block, not for each use. The
counts stay spread over the cluster; no task holds all of them.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.common import packed, record_batch, settled, text_blocks, unpacked, utf8_texts
from tickerlake.llm.hashing import BASE, mixed, word_hashes

ADDED = 0.1
# Words and pairs are counted under keys of 57 bits: a hash, and a last bit that is set for pairs.
HASH_BITS = 56
# Stands for the end of a text, and for what comes before its first word.
END = np.uint64(0)
BLOCK_BYTES = 16 << 20
HASHED_BYTES = 2 << 20
# Hash ranges are as many as the tokens need, so that one range takes the same memory for any input.
RANGE_TOKENS = 4_000_000
WHITE = re.compile(rb"[\t-\r ]")
EM_ROUNDS = 50
# Estimates that the weights are learnt from are rounded to this part of a power of two.
STEPS = 8

_BLOCKS = pa.schema(
    [
        ("block", pa.string()),
        ("words", pa.binary()),
        ("numbers", pa.binary()),
        ("tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("learnt", pa.list_(pa.bool_())),
        ("lengths", pa.list_(pa.int32())),
    ]
)
_BLOCKS_DDL = (
    "block string, words binary, numbers binary, tokens long,"
    " doc_ids array<long>, learnt array<boolean>, lengths array<int>"
)
_KEYS = pa.schema([("block", pa.string()), ("part", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
_COUNTED = pa.schema(
    [
        ("doc_ids", pa.list_(pa.int64())),
        ("learnt", pa.list_(pa.bool_())),
        ("lengths", pa.list_(pa.int32())),
        ("singles", pa.binary()),
        ("pairs", pa.binary()),
    ]
)


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys, packed as their differences."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def _shortened(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - HASH_BITS) << np.uint64(1)


def _pieces(text: bytes, size: int) -> Iterator[bytes]:
    """A text in pieces of about ``size`` bytes, cut at white space."""
    first = 0
    while len(text) - first > size and (white := WHITE.search(text, first + size)):
        yield text[first : white.start()]
        first = white.start()
    yield text[first:]


def _hashed(texts: list[bytes], size: int = HASHED_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and the number of words of each text.

    Hashing takes some forty times the memory of what is hashed at once, so blocks and long texts go piece by piece.
    """
    pieces = [(i, piece) for i, text in enumerate(texts) for piece in _pieces(text, size)]
    data = [piece for _, piece in pieces]
    hashes, counts = zip(*(word_hashes(data[a:b]) for a, b in text_blocks(data, size)))
    lengths = np.bincount([i for i, _ in pieces], np.concatenate(counts), len(texts))
    return np.concatenate(hashes), lengths.astype(np.int64)


def _blocks(documents: DataFrame, learn_from: Column) -> DataFrame:
    """Blocks of texts as token numbers, which index the block's sorted distinct words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.lower() for text in utf8_texts(batch.column(1))]
            learnt = np.array(batch.column(2).to_pylist(), bool)
            for first, last in text_blocks(texts, BLOCK_BYTES):
                hashes, lengths = _hashed(texts[first:last])
                words, numbers = np.unique(np.insert(_shortened(hashes), np.cumsum(lengths), END), return_inverse=True)
                lengths = lengths + 1
                row = (
                    uuid.uuid4().hex, _packed_keys(words), packed(numbers.astype(np.uint32)),
                    int(lengths[learnt[first:last]].sum()), batch.column(0).slice(first, last - first).to_pylist(),
                    learnt[first:last].tolist(), lengths.tolist(),
                )
                yield record_batch(_BLOCKS, zip(row))

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(learn_from, F.lit(False)))
    return rows.mapInArrow(run, _BLOCKS_DDL)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _after_end(values: np.ndarray, lengths: np.ndarray, end: int) -> np.ndarray:
    """What precedes each token: the value of the token before, or ``end`` at the start of a text."""
    before = np.r_[values[:0], end, values[:-1]].astype(values.dtype)
    before[np.cumsum(lengths)[:-1]] = end
    return before


def _block_keys(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's sorted distinct keys, and the places among them of each token's word and pair."""
    words, numbers = _unpacked_keys(row["words"]), unpacked(row["numbers"], np.uint32)
    before = _after_end(numbers, row["lengths"], 0)  # the end token is the lowest word
    pairs = _shortened(mixed(words[before] * np.uint64(BASE) + words[numbers])) | np.uint64(1)
    keys, places = np.unique(np.concatenate([words, pairs]), return_inverse=True)
    return keys, places[: len(words)][numbers], places[len(words) :]


def _count_keys(blocks: DataFrame, parts: int) -> DataFrame:
    """Corpus counts of each block's keys by hash range, in the order of the keys.

    A row without a block holds the number of distinct words of a range.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            keys, *places = _block_keys(row)
            chosen = np.repeat(row["learnt"], row["lengths"])
            counts = sum(np.bincount(place[chosen], minlength=len(keys)) for place in places)
            ranges = (keys >> np.uint64(HASH_BITS + 1 - 32)) * np.uint64(parts) >> np.uint64(32)
            bounds = np.searchsorted(ranges, np.arange(parts + 1, dtype=np.uint64)).tolist()
            sent = [
                (row["block"], part, _packed_keys(keys[a:b]), packed(counts[a:b]))
                for part, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]))
                if b > a
            ]
            yield record_batch(_KEYS, zip(*sent))

    def count(table: pa.Table) -> pa.Table:
        sent = [_unpacked_keys(data) for data in table["keys"].to_pylist()]
        keys, place = np.unique(np.concatenate(sent), return_inverse=True)
        uses = np.concatenate([unpacked(data, np.int64) for data in table["counts"].to_pylist()])
        totals = np.bincount(place, uses).astype(np.int64)
        ends = np.cumsum([len(keys_sent) for keys_sent in sent])[:-1]
        n = len(sent)
        return pa.table(
            {
                "block": pa.array([*table["block"].to_pylist(), None], pa.string()),
                "part": pa.array([table["part"][0].as_py()] * (n + 1), pa.int32()),
                "counts": pa.array([*(packed(totals[block]) for block in np.split(place, ends)), None], pa.binary()),
                "distinct": pa.array([None] * n + [int((totals[keys % 2 == 0] > 0).sum())], pa.int64()),
            }
        )

    sent = blocks.mapInArrow(send, "block string, part int, keys binary, counts binary")
    return sent.groupBy("part").applyInArrow(count, "block string, part int, counts binary, distinct long")


def _with_counts(blocks: DataFrame, counted: DataFrame) -> DataFrame:
    """The blocks with the corpus counts of each token's word and pair in place of the tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            _, singles, pairs = _block_keys(row)
            parts = sorted(row["parts"], key=lambda part: part["part"])
            counts = np.concatenate([unpacked(part["counts"], np.int64) for part in parts])
            yield record_batch(
                _COUNTED,
                zip((row["doc_ids"], row["learnt"], row["lengths"], packed(counts[singles]), packed(counts[pairs]))),
            )

    returned = counted.groupBy("block").agg(F.collect_list(F.struct("part", "counts")).alias("parts"))
    return blocks.join(returned, "block").select("words", "numbers", "doc_ids", "learnt", "lengths", "parts").mapInArrow(
        run, "doc_ids array<long>, learnt array<boolean>, lengths array<int>, singles binary, pairs binary"
    )


def _bucket(contexts: np.ndarray) -> np.ndarray:
    """Contexts share weights by the power of two of their count; those never seen have bucket 0."""
    return np.frexp(contexts.astype(float))[1]


@dataclass
class Model:
    """Size of the texts learnt from, how often texts end, and the weights of each bucket of contexts."""

    tokens: int
    distinct: int
    ends: int
    weights: np.ndarray  # bucket; pair, single and uniform estimate

    def chances(self, pairs: np.ndarray, contexts: np.ndarray, singles: np.ndarray) -> np.ndarray:
        """Probability of tokens from the counts of their pair, context and word.

        All words never seen share one uniform slot.
        """
        weights = self.weights[_bucket(contexts)]
        return (
            weights[:, 0] * pairs / np.maximum(contexts, 1)
            + weights[:, 1] * singles / max(self.tokens, 1)
            + weights[:, 2] / (self.distinct + 1)
        )


def learnt_weights(events: np.ndarray, counts: np.ndarray, uniform: float, buckets: int) -> np.ndarray:
    """Weights of the pair, single and uniform estimates that maximise the likelihood of the events.

    ``events`` has rows of bucket, pair estimate and single estimate that
    occurred ``counts`` times. One made-up event for each estimate that a
    bucket can use keeps its weight above zero.
    """
    place = events[:, 0].astype(int)
    estimates = np.column_stack([events[:, 1:], np.full(len(events), uniform)])
    prior = np.ones((buckets, 3))
    prior[0, 0] = 0
    weights = prior / prior.sum(1, keepdims=True)
    for _ in range(EM_ROUNDS):
        share = weights[place] * estimates
        share *= (counts / share.sum(1))[:, None]
        weights = prior + np.stack([np.bincount(place, column, buckets) for column in share.T], axis=1)
        weights /= weights.sum(1, keepdims=True)
    return weights


def _learn(counted: DataFrame, tokens: int, distinct: int, ends: int) -> Model:
    """Learn the weights from all events, each taken out of the counts that predict it."""
    schema = pa.schema([("bucket", pa.int32()), ("pair", pa.int32()), ("single", pa.int32()), ("n", pa.int64())])
    none = -100 * STEPS  # stands for an estimate of zero

    def steps(estimates: np.ndarray) -> np.ndarray:
        return np.where(estimates > 0, np.rint(STEPS * np.log2(np.maximum(estimates, 2.0**-99))), none).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            chosen = np.repeat(row["learnt"], row["lengths"])
            singles, pairs = unpacked(row["singles"], np.int64), unpacked(row["pairs"], np.int64)[chosen] - 1
            contexts = _after_end(singles, row["lengths"], ends)[chosen] - 1
            pair, single = steps(pairs / np.maximum(contexts, 1)), steps((singles[chosen] - 1) / max(tokens - 1, 1))
            codes, n = np.unique((_bucket(contexts) * (1 - none) - pair) * (1 - none) - single, return_counts=True)
            codes, single = np.divmod(codes, 1 - none)
            bucket, pair = np.divmod(codes, 1 - none)
            yield record_batch(schema, [bucket.astype(np.int32), -pair.astype(np.int32), -single.astype(np.int32), n])

    found = counted.mapInArrow(run, "bucket int, pair int, single int, n long").groupBy("bucket", "pair", "single")
    events = found.agg(F.sum("n").alias("n")).orderBy("bucket", "pair", "single").toArrow()
    bucket, pair, single, n = (column.to_numpy() for column in events.columns)
    estimates = [np.where(step > none, 2.0 ** (step / STEPS), 0) for step in (pair, single)]
    buckets = int(_bucket(np.array([tokens]))[0]) + 1
    return Model(tokens, distinct, ends, learnt_weights(np.column_stack([bucket, *estimates]), n, 1 / (distinct + 1), buckets))


def score_texts(documents: DataFrame, learn_from: Column) -> DataFrame:
    """Learn from the rows where ``learn_from`` holds and score every row.

    Tokens are runs of anything but ASCII white space, with A-Z in lower case,
    and one end token for each text. Returns a row per document: ``doc_id``,
    ``learnt`` (whether it was learnt from), ``n_tokens``, ``n_known`` (tokens
    seen in learning), ``train_tokens``, ``base_score`` (log10 probability under
    single-token counts with ``ADDED`` added) and ``score`` (under the model).

    Null texts count as empty: one end token. With nothing to learn from, all
    tokens are equally unknown. Repeated rows count as often as they occur.
    """
    blocks = settled(_blocks(documents, learn_from))
    ends = F.sum(F.size(F.filter("learnt", lambda chosen: chosen)))
    every = F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda total, length: total + length))
    total, texts, tokens = (n or 0 for n in blocks.agg(F.sum("tokens"), ends, every).first())
    counts = settled(_count_keys(blocks, max(1, math.ceil(tokens / RANGE_TOKENS))))
    distinct = counts.agg(F.sum("distinct")).first()[0] or 0
    counted = settled(_with_counts(blocks, counts.filter("block is not null")))
    model = _learn(counted, total, distinct, texts)
    schema = pa.schema(
        [
            ("doc_id", pa.int64()), ("learnt", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
            ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            singles, pairs = unpacked(row["singles"], np.int64), unpacked(row["pairs"], np.int64)
            firsts = np.r_[0, np.cumsum(row["lengths"])[:-1]]
            base = np.log10((singles + ADDED) / (total + ADDED * (distinct + 1)))
            chances = np.log10(model.chances(pairs, _after_end(singles, row["lengths"], texts), singles))
            sums = (np.add.reduceat(values, firsts) for values in ((singles > 0).astype(np.int64), base, chances))
            known, base_scores, scores = sums
            yield record_batch(
                schema,
                [row["doc_ids"], row["learnt"], np.array(row["lengths"], np.int64), known, [total] * len(firsts), base_scores, scores],
            )

    return counted.mapInArrow(
        run,
        "doc_id long, learnt boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
