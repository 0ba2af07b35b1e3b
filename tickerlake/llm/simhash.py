"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A document's fingerprint takes, for each of 64 bits, the majority over the
hashes of its word shingles. Two differing bits lie in at most two bytes, so
fingerprints that link agree in the other bytes: each distinct fingerprint is
sent to one group for every way of leaving out as many bytes as bits may
differ. A group holds at most 256 distinct fingerprints per byte left out,
squared for two bytes, however many documents there are.

Within the groups, fingerprints are sorted by Gray rank, which keeps those
with a common bit prefix together and puts one-bit neighbours next to each
other. The prefixes form a tree; pairs of tree nodes are compared from the top
down, adding up differing bits, and a pair of nodes is dropped with everything
below it once the sum exceeds the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.common import record_batch, settled, utf8_texts
from tickerlake.llm.components import local_components
from tickerlake.operators.components import component_labels

SEED = 42
# Node pairs expanded in one numpy pass.
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text over its word shingles, repeats included.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    text of fewer words than a shingle counts as one shingle; without words the
    result is zero.
    """
    joined = b" ".join(text.lower().split())
    if not joined:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()
    starts = [0, *(at + 1 for at in spaces)]
    ends = [*spaces, len(joined)][min(shingle_words, len(starts)) - 1 :]
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(
        b"".join([digest(joined[start:end], SEED) for start, end in zip(starts, ends)]), np.uint8
    ).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[first : first + (1 << 16)], axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Columns ``doc_id`` and ``fingerprint`` (its 64 bits as a long) for every row."""
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text, shingle_words) for text in utf8_texts(batch.column(1))]
            yield record_batch(schema, [batch.column(0), np.array(prints, np.uint64).view(np.int64)])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit value in the reflected Gray sequence."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(
    groups: np.ndarray, prints: np.ndarray, max_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs in one group whose fingerprints differ in up to ``max_bits`` bits.

    Fingerprints must be distinct within a group. Pairs come in blocks.
    """
    order = np.lexsort((gray_rank(prints), groups))
    group, value = groups[order], prints[order]
    # starts[0] are the groups' first rows; each deeper level splits nodes by one more byte.
    begins = np.r_[True, group[1:] != group[:-1]]
    starts = [np.flatnonzero(begins)]
    for shift in range(56, -1, -8):
        prefix = value >> np.uint64(shift)
        begins = begins | np.r_[True, prefix[1:] != prefix[:-1]]
        starts.append(np.flatnonzero(begins))
    first_child = [
        np.searchsorted(lower, np.r_[upper, len(value)]) for upper, lower in zip(starts, starts[1:])
    ]

    roots = np.arange(len(starts[0]))
    waiting = [(0, roots, roots, np.zeros(len(roots), np.int64))]
    while waiting:
        level, a, b, bits = waiting.pop()
        if level == 8:
            apart = a != b
            if apart.any():
                yield order[a[apart]], order[b[apart]]
            continue
        child = first_child[level]
        width = child[b + 1] - child[b]
        count = (child[a + 1] - child[a]) * width
        if count.sum() > PAIRS_AT_ONCE and len(a) > 1:
            half = len(a) // 2
            waiting += [(level, a[:half], b[:half], bits[:half]), (level, a[half:], b[half:], bits[half:])]
            continue
        pair = np.repeat(np.arange(len(a)), count)
        within = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
        left = child[a][pair] + within // width[pair]
        right = child[b][pair] + within % width[pair]
        byte = (value[starts[level + 1]] >> np.uint64(56 - 8 * level)) & np.uint64(255)
        total = bits[pair] + np.bitwise_count(byte[left] ^ byte[right])
        near = (total <= max_bits) & (left <= right)
        waiting.append((level + 1, left[near], right[near], total[near]))


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by up to ``max_bits`` differing bits.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the
    smallest ``doc_id`` reachable over links, for every input row. Null texts
    and texts without words share the fingerprint zero and link like any other.
    Rows without a ``doc_id`` are kept, but name no component. Other columns
    are ignored.
    """
    prints = settled(fingerprints(documents, shingle_words))
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    components = component_labels(_links(classes, max_bits))
    labelled = classes.join(components, F.col("first_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(labelled, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest ``doc_id``.

    Columns stay as they are. Of rows that repeat a ``doc_id``, one is kept;
    rows without a ``doc_id`` all stay, as nothing tells them apart.
    """
    groups = near_duplicates(documents.select("doc_id", "text"), shingle_words, max_bits)
    chosen = groups.filter(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    named = documents.join(chosen, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(documents.filter(F.col("doc_id").isNull()))


def _links(classes: DataFrame, max_bits: int) -> DataFrame:
    """Links that join all classes (one per distinct fingerprint) within ``max_bits`` bits.

    Each task returns a forest over the classes it compared, not every pair.
    """
    masks = [
        sum(0xFF << 8 * byte for byte in range(8) if byte not in left_out)
        for left_out in combinations(range(8), max_bits)
    ]
    keys = F.array(
        *(
            F.struct(
                F.lit(i).alias("mask"),
                F.col("fingerprint").bitwiseAND(F.lit(int(np.uint64(mask).view(np.int64)))).alias("shared"),
            )
            for i, mask in enumerate(masks)
        )
    )
    groups = (
        classes.filter("first_id is not null")
        .select(F.explode(keys).alias("key"), "fingerprint", "first_id")
        .groupBy("key")
        .agg(F.collect_list("fingerprint").alias("prints"), F.collect_list("first_id").alias("ids"))
        .filter(F.size("ids") > 1)
        .select("prints", "ids")
    )
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, ids = batch.column(0), batch.column(1).flatten().to_numpy()
            group = np.repeat(np.arange(len(prints)), prints.value_lengths().to_numpy())
            values = prints.flatten().to_numpy().view(np.uint64)
            nodes, node = np.unique(ids, return_inverse=True)
            label = np.arange(len(nodes))
            for left, right in close_pairs(group, values, max_bits):
                joined = local_components(label[node[left]], label[node[right]], len(nodes))
                label = joined[label]
            linked = np.flatnonzero(label != np.arange(len(nodes)))
            yield record_batch(schema, [nodes[linked], nodes[label[linked]]])

    return groups.mapInArrow(run, "a long, b long")
