"""Word sets that share most of their words: all pairs, or just enough links to connect them.

Two sets whose shared words make up at least ``percent`` % of all their words must
have a word in common among the rarest few of each. ``similar_sets`` joins only
these, so a pair is looked at only if it shares a rare word, and frequent words
form no group.

The number of pairs grows with the square of the sets that resemble each other.
Where only their groups matter, ``similarity_links`` finds them without pairs:
sets are similar if they hold a common part that lacks few words of each, so all
sets with the same part are linked along a line.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A set is taken apart if it has at most so many parts; at 70 % these are sets of up to 13 words.
MOST_PARTS = 400
# A frequent part is a group of its own in each stretch, so many times as long as two sets may be apart.
STRETCH = 8


def similar_sets(
    sets: DataFrame, percent: int, near: Column | None = None, within: tuple[Column, Column] | None = None, over: int = 0
) -> DataFrame:
    """Pairs ``a`` < ``b`` of ids whose common words are at least ``percent`` % of all their words.

    ``sets`` has a unique ``id`` and ``words``, an array without repeats; empty
    sets have no partner. With ``near``, a condition on the columns of both sides
    (named ``a_...`` and ``b_...``), other pairs are left out. ``within`` gives the
    first and last of the whole numbers that a set stands for; sets are compared
    only if these ranges meet. With ``over``, only pairs count in which one set has
    more words than that.
    """
    # Smaller sets than these have no partner of that size.
    sets = sets.filter(F.size("words") * 100 > over * percent)
    others = [name for name in sets.columns if name not in ("id", "words")]
    first, last = within or (F.lit(0), F.lit(0))
    single = sets.select("id", F.size("words").alias("n"), F.explode("words").alias("word"))
    frequency = single.groupBy("word").agg(F.count("*").alias("uses"))
    ranked = single.join(frequency, "word").groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("uses", "word"))).alias("ranked"))
    # A partner lacks at most so many of a set's words that one of these is left.
    kept = F.col("n") - F.ceil(F.col("n") * percent / 100).cast("int") + 1
    rare = ranked.select("id", "n", F.explode(F.slice("ranked.word", F.lit(1), kept)).alias("word"))
    spread = sets.select("id", "words", *others, F.explode(F.sequence(first, last)).alias("part"))
    keyed = rare.join(spread, "id")

    def side(name: str) -> DataFrame:
        return keyed.select("word", "part", *(F.col(c).alias(f"{name}_{c}") for c in ("id", "n", "words", *others)))

    # The second is the larger set; of two equal ones, that with the larger id.
    possible = (F.struct("a_n", "a_id") < F.struct("b_n", "b_id")) & (F.col("a_n") * 100 >= F.col("b_n") * percent)
    if near is not None:
        possible &= near
    common = F.size(F.array_intersect("a_words", "b_words"))
    similar = common * 100 >= (F.col("a_n") + F.col("b_n") - common) * percent
    pairs = side("a").join(side("b").filter(F.col("b_n") > over), ["word", "part"]).filter(possible).filter(similar)
    return pairs.select(F.least("a_id", "b_id").alias("a"), F.greatest("a_id", "b_id").alias("b")).distinct()


@functools.cache
def _parts(n: int, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The parts by which a set of ``n`` words meets similar ones: members (words by parts), level, and whether it is central.

    Two sets with a common part of ``size`` words are similar if together they have
    at most ``spare`` words besides it. At each level, central sets lack few enough
    of these to be similar to one another and to every other set of that level.
    """
    members, levels, central = [], [], []
    for size in range(n, 0, -1):
        spare, extra = size * (100 - percent) // percent, n - size
        if extra > spare:
            continue
        own = range(extra, spare // 2 + 1) if 2 * extra <= spare else [spare - extra]
        chosen = np.zeros((math.comb(n, size), n), np.uint64)
        for row, part in enumerate(itertools.combinations(range(n), size)):
            chosen[row, part] = 1
        for level in own:
            members.append(chosen)
            levels += [level] * len(chosen)
            central += [2 * extra <= spare] * len(chosen)
    return np.concatenate(members).T, np.array(levels, np.int32), np.array(central)


def _count_parts(n: int, percent: int) -> int:
    """How many parts of a set of ``n`` words may be common to a similar one."""
    return sum(math.comb(n, size) for size in range(1, n + 1) if n - size <= size * (100 - percent) // percent)


def most_words(percent: int) -> int:
    """The most words of a set that ``similarity_links`` takes apart."""
    return next((n for n in range(1, MOST_PARTS) if _count_parts(n + 1, percent) > MOST_PARTS), MOST_PARTS)


def similarity_links(points: DataFrame, percent: int, apart: int) -> DataFrame:
    """Links that connect the same ids as all pairs of similar sets at most ``apart`` from each other.

    ``points`` has ``id``, ``words`` (an array without repeats, at most
    ``most_words(percent)``) and a whole number ``at``; an id may have several. The
    number of links grows with the points, not with the pairs. Parts are told apart
    by 128 bits made from hashes of their words.
    """
    hashes = (F.transform("words", lambda word: F.xxhash64(*salt, word)) for salt in ([], [F.lit(1)]))
    hashed = points.filter(F.size("words") > 0).select("id", "at", *(h.alias(name) for h, name in zip(hashes, ("first", "second"))))

    def take_apart(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for n, rows in batch.groupby(batch["first"].map(len)):
                members, levels, central = _parts(n, percent)
                for start in range(0, len(rows), 1000):
                    some = rows.iloc[start : start + 1000]
                    first, second = ((np.stack(some[c].to_list()).view(np.uint64) @ members).view(np.int64).ravel() for c in ("first", "second"))
                    repeated = some[["id", "at"]].loc[some.index.repeat(len(levels))].reset_index(drop=True)
                    yield repeated.assign(first=first, second=second, level=np.tile(levels, len(some)), central=np.tile(central, len(some)))

    kinds = {f.name: f.dataType.simpleString() for f in hashed.schema}
    parts = hashed.mapInPandas(
        take_apart, f"id {kinds['id']}, at {kinds['at']}, first long, second long, level int, central boolean"
    )
    # What is near the end of a stretch is compared with the next one as well.
    stretch = (at - F.pmod(at, F.lit(STRETCH * apart)) for at in (F.col("at"), F.col("at") + apart))
    dealt = parts.withColumn("stretch", F.explode(F.array_distinct(F.array(*stretch))))
    dealt = dealt.withColumn("center", F.when(F.col("central"), F.struct("id", "at")))
    in_order = Window.partitionBy("first", "second", "level", "stretch").orderBy("at", "id")
    # All central sets near another one are near each other, so the closest on either side will do.
    closest = (F.expr(f"{side}(center) IGNORE NULLS").over(in_order) for side in ("lag", "lead"))
    links = dealt.select("id", "at", F.array(*closest).alias("closest")).select("id", "at", F.inline("closest").alias("other", "other_at"))
    links = links.filter((F.col("id") != F.col("other")) & (F.abs(F.col("at") - F.col("other_at")) <= apart))
    return links.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
