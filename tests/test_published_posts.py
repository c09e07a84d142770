"""Post facts, the published table and the reports on it, over small built rows."""

import datetime as dt
import glob

import pytest

from suara.operators import attention as A
from suara.operators.facts import observations, post_facts
from suara.plans.publish import PUBLISHED_COLUMNS, publish
from suara.plans.runs import publish_scored_posts
from suara.schemas import PERIODS, PLATFORMS, POST_ID_TYPES, posts_schema

SCORED = (
    "platform string, post_id string, text string, entity string, keyword string, search_term string, "
    "author_id string, sentiment string, score double"
)
DAY = 86400


def scrape(post_id, hour, likes, shares=None, url="u", name="n", ts=DAY, text="t"):
    at = dt.datetime(2024, 1, 1, hour)
    return (post_id, text, "E", "k", "s", ("a", name, 1, False), ts, "id", likes, shares, url, at)


def published(spark, rows):
    """Rows of (platform, post_id, text, entity, sentiment, day, likes, shares)."""
    full = [
        (p, i, t, e, f"k{n}", "s", "a", s, 0.1, d and dt.date(2024, 1, 1) + dt.timedelta(d - 1), likes, shares, "u", "n")
        for n, (p, i, t, e, s, d, likes, shares) in enumerate(rows)
    ]
    return spark.createDataFrame(full, SCORED + ", post_date date, likes long, shares long, url string, username string")


def test_files_between_the_jobs_are_compressed(spark, scratch):
    posts = {p: [scrape("1", 1, 1, text="made up: E"), scrape("2", 2, 1, text="halo")] for p in PLATFORMS}
    posts["tiktok"] = [(int(i), *rest) for i, *rest in posts["tiktok"]]
    for platform, rows in posts.items():
        spark.createDataFrame(rows, posts_schema(POST_ID_TYPES[platform])).write.parquet(f"{scratch}/in/{platform}_posts.parquet")
    spark.createDataFrame([], PERIODS).write.parquet(f"{scratch}/in/entity_periods.parquet")
    assert publish_scored_posts(spark, f"{scratch}/in", f"{scratch}/out").count() == 7
    made = glob.glob(f"{scratch}/out/*/alt/**/part-*", recursive=True)
    assert {m.split("/alt/")[1].split("/")[0] for m in made} == {"inference", "quarantine"}
    assert all(m.endswith(".json.gz") for m in made)
    table = glob.glob(f"{scratch}/out/published/**/part-*", recursive=True)
    assert table and all(".zstd." in t for t in table)


def test_facts_come_from_the_latest_scrape(spark):
    rows = [
        scrape("1", 3, 5, url="z", name=None, ts=None), scrape("1", 3, None, 2, url="b", name="ü", ts=3 * DAY),
        scrape("1", 2, 99, 99, url="a", name="a", ts=2 * DAY, text=None), scrape("2", 1, None, None, None, None, None),
    ]
    posts = spark.createDataFrame(rows, posts_schema())
    facts = post_facts(observations({"twitter": posts, "facebook": posts.where("post_id = '2'")}))
    found = {(r.platform, r.post_id): tuple(r)[3:] for r in facts.collect()}
    assert found == {
        ("twitter", "1"): (dt.date(1970, 1, 3), 5, 2, "b", "ü"),
        ("twitter", "2"): (None,) * 5, ("facebook", "2"): (None,) * 5,
    }
    # Facts of parts, put together, are the facts of all rows.
    seen = observations({"twitter": posts})
    early, late = post_facts(seen.where("hour(scraped_at) < 3")), seen.where("hour(scraped_at) >= 3")
    again = {r.post_id: tuple(r)[3:] for r in post_facts(early.unionByName(late)).collect()}
    assert again == {i: v for (p, i), v in found.items() if p == "twitter"}


def test_published_table_keeps_every_row(spark, scratch):
    posts = spark.createDataFrame([scrape("1", 1, 1), scrape("1", 2, 7), scrape("2", 1, 1, ts=None)], posts_schema())
    rows = [("twitter", i, "t", None, k, "s", "a", "netral", None) for i in ("1", "2", "3") for k in ("k1", None)]
    rows.append(("facebook", "1", "t", None, "k", "s", "a", "netral", None))
    result = publish(spark.createDataFrame(rows, SCORED), {"twitter": posts}, f"{scratch}/table")
    assert tuple(result.columns) == PUBLISHED_COLUMNS and result.count() == 7
    found = {(r.platform, r.post_id): (r.post_date, r.likes) for r in result.collect()}
    day = dt.date(1970, 1, 2)
    assert found == {("twitter", "1"): (day, 7), ("twitter", "2"): (None, 1), ("twitter", "3"): (None, None), ("facebook", "1"): (None, None)}
    assert glob.glob(f"{scratch}/table/v=1/platform=twitter/posting_month=197001/*.parquet")
    assert glob.glob(f"{scratch}/table/v=1/platform=twitter/posting_month=__HIVE_DEFAULT_PARTITION__/*.parquet")


def test_alerts_count_empty_days_as_zero(spark):
    bad = [("twitter", f"a{i}", "t", "E", "negatif", 1, 0, 0) for i in range(28)]
    bad += [("twitter", f"b{i}", "t", "E", "negatif", 29, 0, 0) for i in range(3)]
    bad += [("twitter", f"c{i}", "t", "E", "negatif", 30, 0, 0) for i in range(3)]
    bad += [("twitter", "c0", "other text", "E", "negatif", 30, 0, 0), ("facebook", "c0", "t", None, "negatif", 30, 0, 0)]
    bad += [("twitter", "d", "t", "E", "negatif", None, 0, 0), ("twitter", "e", "t", "E", "Negatif", 30, 0, 0)]
    found = {(r.entity, r.post_date.day): (r.negatives, r.baseline, r.alert) for r in A.negative_post_alerts(published(spark, bad)).collect()}
    # Day 29 has 28 posts before it, day 30 only those of day 29.
    assert found == {("E", 1): (28, 0, True), ("E", 29): (3, 1, False), ("E", 30): (3, 3 / 28, True), (None, 30): (1, 0, False)}


def test_top_posts_order_ties_and_cut_before_the_shuffle(spark):
    rows = [("twitter", "2", "b", "E", "negatif", 1, 5, None), ("twitter", "2", "a", "E", "negatif", 1, 5, None)]
    rows += [("twitter", "10", "a", "E", "negatif", 1, 2, 3), ("facebook", "9", "a", "E", "negatif", 1, None, 5)]
    rows += [("twitter", "2", "a", "E", "negatif", 1, 5, None), ("x", "1", "a", None, "negatif", None, None, None)]
    rows += [("twitter", "3", "a", "E", "positif", 1, 50, 50), ("twitter", "4", "a", "E", "negatif", 1, 9, 9)]
    top = A.top_negative_posts(published(spark, rows), k=4)
    found = [(r.entity, r["rank"], r.platform, r.post_id, r.text) for r in top.orderBy("entity", "rank").collect()]
    assert found == [
        (None, 1, "x", "1", "a"), ("E", 1, "twitter", "4", "a"), ("E", 2, "facebook", "9", "a"),
        ("E", 3, "twitter", "10", "a"), ("E", 4, "twitter", "2", "a"),
    ]
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_period_change_and_words(spark):
    d = dt.date
    periods = spark.createDataFrame(
        [("E", d(2024, 1, 3), d(2024, 1, 4), "p")] * 2 + [("F", d(2024, 1, 3), d(2024, 1, 3), "none"), ("E", d(2024, 1, 9), None, "open")], PERIODS
    )
    rows = [("twitter", str(i), "Bad https://x.y/bad @bad app", "E", s, day, 0, 0) for i, (s, day) in enumerate(
        [("negatif", 1), ("positif", 2), ("negatif", 3), ("inference_error", 3), ("negatif", 5), (None, 3)]
    )]
    rows.append(("twitter", "2", rows[0][2], "E", "negatif", 3, 0, 0))
    found = {r.entity: tuple(r)[4:] for r in A.period_sentiment_change(published(spark, rows), periods).collect()}
    assert found == {"E": (2, 0.5, 1, 1.0), "F": (0, None, 0, None)}
    words = {r.word: (r.negatives, r.others, r.lift) for r in A.words_in_negative_posts(published(spark, rows), least=3).collect()}
    assert words == {"bad": (3, 1, 1.0), "app": (3, 1, 1.0)}


@pytest.mark.parametrize("text, words", [("IÉ é", ["ié", "é"]), ("a_b-1 A", ["a", "b", "1"]), ("", [])])
def test_words_of_a_post(spark, text, words):
    rows = spark.createDataFrame([(text,)], "text string")
    assert rows.select(A.post_words("text").alias("words")).first().words == words
