"""Reports and checks against brute-force versions on small built rows and the odd tables."""

import datetime as dt
import math
from collections import Counter

from pyspark.sql import functions as F

from suara.operators import quality as Q
from suara.operators import reports as R
from suara.plans import scoring, selection
from suara.schemas import PERIODS, scored_schema

SCHEMA = scored_schema()


def labelled(spark, n=400):
    # Made-up scored rows; one label is rare so that it has fewer rows than k.
    rows = []
    for i in range(n):
        label = "rare" if i % 97 == 0 else ["positif", "negatif", "netral"][i % 3]
        rows.append((f"id{i}", f"made-up {i}", "E" if i % 2 else None, "k", "s", None, label, (i % 9 - 4) / 8))
    return spark.createDataFrame(rows, SCHEMA)


def test_sample_per_label(spark):
    df = labelled(spark)
    a = R.sample_per_label(df, k=20, seed=3)
    b = R.sample_per_label(df.repartition(7), k=20, seed=3)
    got = Counter(r.sentiment for r in a.collect())
    truth = Counter(r.sentiment for r in df.collect())
    assert got == {lab: min(20, n) for lab, n in truth.items()}
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    inputs = set(map(tuple, df.collect()))
    sample = [tuple(r) for r in a.collect()]
    assert len(set(sample)) == len(sample) and set(sample) <= inputs


def test_quantiles_are_values_near_the_exact_rank(spark):
    df = labelled(spark)
    got = {r.entity: r for r in R.approx_score_quantiles(df).collect()}
    for entity in ("E", None):
        scores = sorted(r.score for r in df.collect() if r.entity == entity)
        n = len(scores)
        assert got[entity].scored == n
        for q, value in ((0.5, got[entity].p50), (0.9, got[entity].p90)):
            exact = math.ceil(q * n)
            # Tied scores fill a span of ranks; the wanted one lies in it or near its ends.
            ranks = [i + 1 for i, s in enumerate(scores) if s == value]
            assert ranks and max(ranks[0] - exact, exact - ranks[-1]) <= 0.01 * n


def test_approx_candidates_close_to_exact(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    approx = {(r.platform, r.entity): r.estimate for r in selection.approx_candidates_by_entity(spark, tables).collect()}
    exact = Counter()
    for platform in ("facebook", "twitter", "instagram", "tiktok"):
        for r in selection.platform_candidates(spark, tables, platform).collect():
            exact[(platform, r.entity)] += 1
    assert set(approx) == set(exact)
    for key, n in exact.items():
        if n >= 100:
            assert abs(approx[key] - n) <= 0.1 * n


def test_label_rules(spark):
    rows = [
        ("1", "t", "E", "k", "s", "u", "Positif", 0.1),
        ("2", "t", "E", "k", "s", "u", "netral", 0.5),
        ("3", "t", "E", "k", "s", "u", "inference_error", 0.5),
        ("4", "t", "E", "k", "s", "u", None, None),
        ("5", "t", "E", "k", "s", "u", "netral", 0.2),
        ("6", "t", "E", "k", "s", "u", "positif", None),
    ]
    got = sorted((r.post_id, r.reason) for r in Q.label_score_consistency(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [("1", "unknown_label"), ("2", "neutral_out_of_band"), ("3", "error_with_score"), ("4", "unknown_label")]


def test_period_issues(spark):
    d = dt.date
    periods = spark.createDataFrame(
        [
            ("A", d(2024, 1, 1), d(2024, 1, 31), "q"),
            ("A", d(2024, 1, 1), d(2024, 1, 31), "q"),
            ("A", d(2024, 3, 1), None, "open"),
            ("A", d(2024, 2, 1), d(2024, 2, 28), "alone"),
            ("B", d(2024, 3, 10), d(2024, 3, 1), "inverted"),
            ("B", d(2024, 3, 5), d(2024, 3, 5), "day"),
            ("C", d(2024, 1, 1), d(2024, 1, 2), "unused"),
        ],
        PERIODS,
    )
    entities = spark.createDataFrame([("A",), ("B",)], "entity string")
    got = Counter((r.period_name, r.issue) for r in Q.validate_entity_periods(periods, entities).collect())
    assert got == Counter({
        ("q", "duplicate"): 2, ("q", "overlap"): 2, ("open", "open_ended"): 1,
        ("inverted", "inverted"): 1, ("unused", "no_posts"): 1,
    })


def test_report_totals_agree(spark, data_dir):
    tables = str(data_dir / "odd")
    scored = scoring.score_sentiment(spark, tables)
    n = scored.count()
    daily = scoring.daily_sentiment_by_entity(spark, tables).agg(F.sum("posts")).first()[0]
    assert daily == n
    estimate = {r.platform: r for r in selection.estimate_model_calls(spark, tables).collect()}
    assert estimate["twitter"].candidates == n and estimate["twitter"].requests == 2 * n
