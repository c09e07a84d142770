"""Updates of the published table, scoring under a quota, and groups of accounts, over built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from suara.clients.digest import DigestClient
from suara.clients.faults import CountingClient
from suara.operators.accounts import coordinated_accounts
from suara.operators.facts import observations, post_facts
from suara.plans.quota import plan_days, score_within_daily_quota
from suara.operators import posts as P
from suara.plans import updates as U
from suara.plans.updates import update_published
from suara.schemas import PERIODS, posts_schema
from suara.session import stored


def scrape(post_id, day, likes, text="some text", keyword="k", author="a"):
    at = dt.datetime(2024, 1, day)
    return (post_id, text, "E", keyword, "s", (author, "n", 1, False), 86400 * day, "id", likes, None, "u", at)


def test_updates_refresh_facts_and_score_only_new_candidates(spark, scratch):
    periods = spark.createDataFrame([], PERIODS)
    client = CountingClient(DigestClient(), f"{scratch}/calls")

    def update(run, rows):
        posts = {"twitter": spark.createDataFrame(rows, posts_schema())}
        table = update_published(posts, periods, f"{scratch}/table", run, client)
        return sorted((r.post_id, r.keyword or "", r.likes, r.post_date.day, r.first_run) for r in table.collect())

    def calls():
        return len({digest for call, _, digest in client.requests() if call == "classify"}), sum(c == "classify" for c, _, _ in client.requests())

    assert update(1, []) == []
    # The post "3" has no text yet, but its likes are known from now on.
    first = [scrape("1", 5, 10), scrape("2", 5, 1, "b"), scrape("3", 9, 70, text=None)]
    assert update(2, first) == [("1", "k", 10, 6, 2), ("2", "k", 1, 6, 2)]
    assert calls() == (2, 2)
    with pytest.raises(RuntimeError):
        update(4, first)
    # A later delivery brings an older scrape, a rescrape with null text and a new keyword.
    second = [scrape("1", 7, 3, text=None), scrape("2", 5, 1, "b", None), scrape("3", 8, 5, "c"), scrape("2", 2, 99, "b")]
    expected = [("1", "k", 3, 6, 2), ("2", "", 1, 3, 3), ("2", "k", 1, 3, 2), ("3", "k", 70, 9, 3)]
    assert update(3, second) == expected and calls() == (3, 4)
    assert update(3, second) == expected and update(2, first) == expected and calls() == (3, 4)


def test_texts_of_a_delivery_are_shuffled_once(spark):
    posts = {"twitter": spark.createDataFrame([scrape("1", 5, 10), scrape("1", 6, 11), scrape("2", 5, 1, "b")], posts_schema())}
    facts = stored(post_facts(observations(posts), F.count("*").alias("scrapes")))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        found = U.candidates_with_facts(posts, spark.createDataFrame([], PERIODS), facts, facts, tasks=3)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.post_id, r.likes) for r in found.collect()) == [("1", 11), ("2", 1)]
        assert found.rdd.getNumPartitions() == 3
    finally:
        spark.conf.set(limit, before)
    # One exchange of the texts and one of the facts; repeats, join and scoring need no other.
    assert plan.count("Exchange hashpartitioning") == plan.count("REPARTITION_BY_NUM") == 2
    assert "SortMergeJoin" in plan


@pytest.mark.parametrize("crowded, few, tidy", [(1000, 200_000, 10), (2, 200_000, 10), (1000, 0, 10), (1000, 200_000, 1)])
def test_updates_agree_however_rows_are_dealt_out(spark, scratch, monkeypatch, crowded, few, tidy):
    for name, value in (("CROWDED", crowded), ("FEW_POSTS", few), ("TIDY_EVERY", tidy)):
        monkeypatch.setattr(U, name, value)
    periods, client = spark.createDataFrame([], PERIODS), CountingClient(DigestClient(), f"{scratch}/calls")
    first = [scrape("1", 3, n, keyword=f"k{n}") for n in range(8)] + [scrape("2", 4, 1)]
    second = [scrape("1", 5, 50, keyword=f"k{n}") for n in range(4, 12)] * 2 + [scrape("3", 5, 9)]
    for run, rows in enumerate((first, second), 1):
        table = update_published({"twitter": spark.createDataFrame(rows, posts_schema())}, periods, f"{scratch}/table", run, client)
    found = sorted((r.post_id, r.keyword, r.likes, r.post_date.day, r.first_run) for r in table.collect())
    expected = [("1", f"k{n}", 50, 4, 1 if n < 8 else 2) for n in range(12)] + [("2", "k", 1, 5, 1), ("3", "k", 9, 6, 2)]
    assert found == sorted(expected)
    assert sum(call == "classify" for call, _, _ in client.requests()) == 14


def test_days_take_texts_by_engagement_until_the_quota_is_used_up(spark):
    texts = spark.createDataFrame([("b", 5, 4), ("a", 5, 4), ("c", 9, 25), ("d", 0, 1), ("é", 0, 1)], "text string, engagement long, size long")
    assert {r.text: r.day for r in plan_days(texts, 10).collect()} == {"c": 1, "a": 3, "b": 3, "d": 4, "é": 4}
    assert plan_days(texts.limit(0)).count() == 0


def test_quota_run_goes_on_where_it_ended(spark, scratch):
    posts = spark.createDataFrame([scrape(str(i), 1, i % 5, f"text {i % 10}") for i in range(40)], posts_schema())
    candidates = P.with_platform_id(P.candidate_posts(posts, spark.createDataFrame([], PERIODS)), "twitter")
    facts, client = post_facts(observations({"twitter": posts})), CountingClient(DigestClient(), f"{scratch}/calls")

    def run(days):
        rows = score_within_daily_quota(candidates, facts, f"{scratch}/run", client, days=days).collect()
        return {r.day for r in rows}, len(rows), sum(call == "classify" for call, _, _ in client.requests())

    days, rows, calls = run(1)
    assert days == {1} and rows == 4 * calls < 40
    assert run(None)[1:] == (40, 10) and run(None)[1:] == (40, 10)


def test_accounts_are_linked_by_bare_texts(spark):
    long = "Awas penipuan besar di kota"
    said = [
        ("c", f"@x {long}!"), ("b", f"{long.upper()} https://t.co/1"), ("b", "pinjaman online terbaik 2024"),
        ("a", "Pinjaman online terbaik, 2024"), ("d", long + " 2"), ("e", "halo"), ("f", "halo"), (None, long),
        ("g", None), ("d", long + " 2"), ("b", long),
    ]
    posts = spark.createDataFrame([scrape(str(i), 1, 1, text, author=author) for i, (author, text) in enumerate(said)], posts_schema())
    found = {tuple(r) for r in coordinated_accounts(posts).collect()}
    assert found == {("a", "a", 3, 1), ("b", "a", 3, 2), ("c", "a", 3, 1)}
    assert coordinated_accounts(posts.limit(0)).count() == 0
