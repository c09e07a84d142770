"""Selection rules on hand-built rows: period join, mention tests, deduplication."""

from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import types as T

from suara.functions.dates import utc_date
from suara.operators import posts as P
from suara.schemas import posts_schema
from suara.sources.tables import choose_platform
from tests.rows import edge_periods, edge_posts, post


def ids(df):
    return Counter(r.post_id for r in df.collect())


def test_left_join_keeps_every_row_and_repeats_overlaps(spark):
    joined = P.join_posts_periods(edge_posts(spark), edge_periods(spark))
    assert joined.count() == 12
    assert ids(joined)["p2"] == 2
    p3 = joined.where("post_id = 'p3'").first()
    assert p3.date_from is None and p3.period_name is None


def test_candidates_keep_posts_outside_periods(spark):
    cands = P.candidate_posts(edge_posts(spark), edge_periods(spark))
    assert ids(cands) == Counter(["p1", "p1", "p2", "p3", "p5", "p6", "p7", "p8", "p9"])
    p8 = cands.where("post_id = 'p8'").first()
    assert p8.author_id is None and p8.entity is None


def test_regex_mention_folds_unicode_case_and_keeps_metacharacters(spark):
    cands = P.candidate_posts(edge_posts(spark), edge_periods(spark), require_mention=True)
    assert ids(cands) == Counter(["p1", "p1", "p2", "p6", "p7"])


def test_literal_mention(spark):
    cands = P.candidate_posts(edge_posts(spark), edge_periods(spark), require_mention=True, literal=True)
    assert ids(cands) == Counter(["p1", "p1", "p2", "p6", "p9"])


def test_inside_and_outside_periods_partition_the_candidates(spark):
    posts, periods = edge_posts(spark), edge_periods(spark)
    inside = ids(P.posts_inside_periods(posts, periods))
    outside = ids(P.posts_outside_periods(posts, periods))
    assert inside == Counter(["p1", "p1", "p2"])
    assert inside + outside == ids(P.candidate_posts(posts, periods))


def test_invalid_pattern_fails_the_query(spark):
    rows = spark.createDataFrame([post("x", "text a(", "a(")], posts_schema())
    with pytest.raises((PySparkException, Py4JJavaError), match="Unclosed group"):
        P.filter_entity_mention(rows).collect()


def test_utc_date_ignores_session_time_zone_and_floors_before_1970(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
        df = spark.createDataFrame([(1704067199,), (-1,), (None,)], "t bigint")
        got = [r.d for r in df.select(utc_date("t").alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [str(d) if d else None for d in got] == ["2023-12-31", "1969-12-31", None]


def test_unknown_platform_warns_and_falls_back(caplog):
    choice = choose_platform("Twitter")
    assert choice.table_platform == "twitter" and choice.output_name == "Twitter"
    assert not choice.known and "unknown platform" in caplog.text
    with pytest.raises(ValueError):
        choose_platform(" tiktok", fallback=None)
    assert choose_platform("tiktok").requires_mention


def test_large_ids_stay_exact(spark):
    big = 2**53 + 1
    rows = spark.createDataFrame(
        [post(big, "Acme one", "Acme"), post(None, "Acme two", "Acme")], posts_schema(T.LongType())
    )
    cands = P.candidate_posts(rows, edge_periods(spark), require_mention=True)
    assert sorted((r.post_id for r in cands.collect()), key=lambda v: (v is None, v)) == [big, None]


def test_empty_input(spark):
    rows = spark.createDataFrame([], posts_schema())
    assert P.candidate_posts(rows, edge_periods(spark)).count() == 0


def test_period_join_without_broadcast_gives_the_same_rows(spark):
    posts = P.project_posts(edge_posts(spark), keep=("post_timestamp",))
    small = Counter(map(tuple, P.join_periods(posts, edge_periods(spark)).collect()))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        large = P.join_periods(posts, edge_periods(spark))
        assert "BroadcastHashJoin" not in large._jdf.queryExecution().sparkPlan().toString()
        assert Counter(map(tuple, large.collect())) == small
    finally:
        spark.conf.set(threshold, before)


def test_read_query_binds_named_tables(spark):
    from suara.plans.selection import CANDIDATE_SQL
    from suara.sources.sql import read_query

    posts, periods = edge_posts(spark), edge_periods(spark)
    got = read_query(spark, CANDIDATE_SQL, {"posts": posts, "periods": periods})
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, P.candidate_posts(posts, periods).collect()))
    counts = read_query(spark, "SELECT count(*) AS n FROM {a} JOIN {b} USING (entity)", {"a": posts, "b": periods})
    assert counts.first().n == 2 * sum(1 for r in posts.collect() if r.entity == "Acme")
