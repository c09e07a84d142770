"""Small hand-built posts and periods with the odd cases the selection must handle."""

from __future__ import annotations

import datetime as dt

from suara.schemas import PERIODS, posts_schema

SCRAPED = dt.datetime(2024, 2, 1, 12, 0, 0)


def post(post_id, text, entity, keyword="k1", ts=1704067200, author="u1", search="acme search"):
    author_row = None if author is None else (author, "name", 10, False)
    return (post_id, text, entity, keyword, search, author_row, ts, "id", 1, None, "https://x", SCRAPED)


EDGE_POSTS = [
    post("p1", "Acme is great", "Acme", ts=1704067200),
    post("p1", "Acme is great", "Acme", ts=1704153600),
    post("p1", "Acme is great", "Acme", keyword="k2", ts=1704067200),
    post("p2", "ACME again", "Acme", ts=1704931199),
    post("p3", "no mention", "Acme", ts=1706745600),
    post("p4", None, "Acme", ts=1704067200),
    post("p5", "", "Acme", ts=None),
    post("p6", "CAFÉ \U0001F600", "café", ts=1704067200),
    post("p7", "axb", "a.b", ts=1704067200),
    post("p8", "orphan", None, ts=1704067200, author=None),
    post("p9", "Acme (Group)", "Acme (Group)", ts=1704067200),
]

EDGE_PERIODS = [
    ("Acme", dt.date(2024, 1, 1), dt.date(2024, 1, 10), "first"),
    ("Acme", dt.date(2024, 1, 10), dt.date(2024, 1, 20), "second"),
]


def edge_posts(spark):
    return spark.createDataFrame(EDGE_POSTS, posts_schema())


def edge_periods(spark):
    return spark.createDataFrame(EDGE_PERIODS, PERIODS)
