"""Similar word sets and news stories against a comparison of all pairs."""

import datetime as dt
import random

import pytest
import regex
from pyspark.sql import functions as F

from table_checks import data_dir
from tickerlake.operators.similarity import most_words, similar_sets, similarity_links
from tickerlake.plans.news import current_articles
from tickerlake.plans.stories import news_stories
from tickerlake.sources.schemas import TABLE_SCHEMAS
from tickerlake.sources.warehouse import Warehouse


def test_similar_sets_are_all_found(spark):
    rng = random.Random(1)
    sets = [(i, rng.sample("abcdefghij", rng.randrange(8))) for i in range(300)]
    table = spark.createDataFrame(sets, "id long, words array<string>")
    for percent in (50, 70, 100):
        expected = {
            (a, b)
            for a, x in sets
            for b, y in sets
            if a < b and x and y and 100 * len({*x} & {*y}) >= percent * len({*x} | {*y})
        }
        assert {tuple(r) for r in similar_sets(table, percent).collect()} == expected


def groups(links):
    """The smallest id of each linked id's group."""
    root = {}
    for a, b in links:
        low, high = sorted((root.setdefault(a, a), root.setdefault(b, b)))
        root.update({i: low for i in root if root[i] == high})
    return root


@pytest.mark.parametrize("percent", [50, 70, 90, 100])
def test_links_connect_what_pairs_connect(spark, percent):
    rng = random.Random(percent)
    sets = {i: set(rng.sample("abcdefghijk", rng.randrange(most_words(percent) % 11 + 1))) for i in range(400)}
    points = [(i, sorted(words), at) for i, words in sets.items() for at in {rng.randrange(-900, 900) for _ in range(1 + i % 2)}]
    pairs = [
        (a, b) for a, x, s in points for b, y, t in points if a < b and x and y and abs(s - t) <= 20 and 100 * len({*x} & {*y}) >= percent * len({*x} | {*y})
    ]
    links = similarity_links(spark.createDataFrame(points, "id long, words array<string>, at long"), percent, 20)
    assert pairs and groups(links.collect()) == groups(pairs)


def test_links_grow_with_the_sets_and_not_with_their_pairs(spark):
    # 400 titles that differ in one word: 79800 pairs.
    points = [(i, [*"abcdefgh", f"no{i}"], i) for i in range(400)]
    links = similarity_links(spark.createDataFrame(points, "id long, words array<string>, at long"), 70, 1000).collect()
    assert len(links) < 1000 and set(groups(links).values()) == {0} and len(groups(links)) == 400


def test_only_pairs_with_a_large_set(spark):
    rng = random.Random(3)
    sets = {i: set(rng.sample("abcdefghij", rng.randrange(4, 10))) for i in range(200)}
    table = spark.createDataFrame([(i, [*words]) for i, words in sets.items()], "id long, words array<string>")
    expected = {
        (a, b) for a, x in sets.items() for b, y in sets.items() if a < b and max(len(x), len(y)) > 7 and 10 * len(x & y) >= 7 * len(x | y)
    }
    assert {tuple(r) for r in similar_sets(table, 70, over=7).collect()} == expected


def by_hand(articles):
    """Stories by comparing every pair of articles."""
    dated = [
        (r.news_id, r.published_on, set(regex.findall(r"[\p{L}\p{N}]+", (r.title or "").lower()))) for r in articles if r.published_on
    ]
    dated = sorted((r for r in dated if r[2]), key=lambda r: r[1])
    story = {r.news_id: r.news_id for r in articles}

    def root(i):
        while story[i] != i:
            i = story[i]
        return i

    for place, (a, at, x) in enumerate(dated):
        for b, later, y in dated[place + 1 :]:
            if later - at > dt.timedelta(hours=24):
                break
            if 10 * len(x & y) >= 7 * len(x | y):
                low, high = sorted((root(a), root(b)))
                story[high] = low
    members = {}
    for r in articles:
        members.setdefault(root(r.news_id), []).append(r)
    return {
        (r.news_id, found, len(rows), len({s.source_id.lower() for s in rows if s.source_id is not None}))
        for found, rows in members.items()
        for r in rows
    }


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_stories_of_the_feed(spark, scale):
    wh = Warehouse(spark, data_dir(scale))
    expected = by_hand(current_articles(wh.news).collect())
    got = news_stories(wh).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_chains_repeats_and_a_very_frequent_title(spark):
    rng = random.Random(2)
    start = dt.datetime(2024, 5, 1)
    titles = ["Coin A rises again, says report", "coin a RISES again says", "rises again says report today", "Market falls", "", None, "!!"]
    rows = []
    for i in range(600):
        at = None if i % 50 == 0 else start + dt.timedelta(hours=rng.randrange(24 * 40))
        title = titles[0] if i % 3 == 0 else rng.choice(titles)
        rows.append((i, title, at, "u", rng.choice(["X", "x", None, "y"]), "", 0.0, "", start))
    news = spark.createDataFrame(rows, TABLE_SCHEMAS["fact_news"])
    got = news_stories(Warehouse(spark, tables={"fact_news": news.union(news.filter(F.col("news_id") < 99))})).collect()
    assert len(got) == 600 and {tuple(r) for r in got} == by_hand(news.collect())
