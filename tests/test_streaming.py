"""Streaming selection, volumes and scoring over files that land in two goes."""

from collections import Counter

from suara.clients.digest import DigestClient
from suara.inference.policy import InferencePolicy
from suara.operators.posts import candidate_posts
from suara.operators.reports import daily_candidate_volume
from suara.plans.incremental import VersionedTable
from suara.schemas import CANDIDATE_COLUMNS, posts_schema, scored_schema
from suara.streaming import stream_candidates, stream_daily_volume, stream_scores
from tests.rows import EDGE_POSTS, edge_periods, post


def landing(spark, folder, rows, name):
    spark.createDataFrame(rows, posts_schema()).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def two_goes(spark, scratch, start):
    first = EDGE_POSTS[:6]
    # The second file repeats rows of the first and adds a late row for an old day.
    second = EDGE_POSTS[6:] + EDGE_POSTS[:3] + [post("p10", "Acme late", "Acme", ts=1701000000)]
    schema = posts_schema()
    landing(spark, f"{scratch}/in", first, "a")
    for batch in (None, second):
        if batch is not None:
            landing(spark, f"{scratch}/in", batch, "b")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{scratch}/in")
        query = start(stream)
        query.awaitTermination()
        assert query.exception() is None
    return spark.createDataFrame(first + second, schema)


def keys(df):
    return Counter(tuple(r[c] for c in CANDIDATE_COLUMNS) for r in df.collect())


def test_stream_candidates_once_each(spark, scratch):
    whole = two_goes(spark, scratch, lambda s: stream_candidates(s, f"{scratch}/out", f"{scratch}/ck", require_mention=True))
    want = candidate_posts(whole, edge_periods(spark), require_mention=True)
    assert keys(spark.read.parquet(f"{scratch}/out")) == keys(want)


def test_stream_daily_volume_counts_late_rows(spark, scratch):
    whole = two_goes(spark, scratch, lambda s: stream_daily_volume(s, f"{scratch}/table", f"{scratch}/ck"))
    got = Counter(map(tuple, VersionedTable(spark, f"{scratch}/table").read().select("entity", "post_date", "rows", "distinct_posts").collect()))
    want = Counter(map(tuple, daily_candidate_volume(whole).collect()))
    assert got == want


def test_volume_keeps_only_posts_as_state(spark, scratch):
    """The totals are in the table; keeping them as state too would cost each batch a second store."""
    queries = []

    def start(stream):
        queries.append(stream_daily_volume(stream, f"{scratch}/table", f"{scratch}/ck"))
        return queries[-1]

    whole = two_goes(spark, scratch, start)
    operators = [o for q in queries for p in q.recentProgress for o in p["stateOperators"]]
    assert {o["operatorName"] for o in operators} == {"dedupe"}
    posts = whole.where("text IS NOT NULL").selectExpr("entity", "floor(post_timestamp / 86400)", "post_id").distinct()
    assert operators[-1]["numRowsTotal"] == posts.count()


def test_stream_scores_each_candidate_once(spark, scratch):
    whole = two_goes(
        spark, scratch,
        lambda s: stream_scores(s, f"{scratch}/out", f"{scratch}/ck", DigestClient(), InferencePolicy(),
                                template="Classify: {text}", extraction_template="Extract: {reply}"),
    )
    got = spark.read.schema(scored_schema()).json(f"{scratch}/out")
    assert keys(got) == keys(candidate_posts(whole, edge_periods(spark)))


def test_replayed_batch_is_not_scored_again(spark, scratch):
    import os

    from suara.clients.faults import CountingClient, count_by_call

    counting = CountingClient(DigestClient(), f"{scratch}/log")
    out, ck = f"{scratch}/out", f"{scratch}/ck"

    def start(stream):
        return stream_scores(stream, out, ck, counting, InferencePolicy(),
                             template="Classify: {text}", extraction_template="Extract: {reply}")

    whole = two_goes(spark, scratch, start)
    before = count_by_call(counting.requests()).get("classify", 0)
    last = max(int(n) for n in os.listdir(f"{ck}/commits") if n.isdigit())
    # The query died after its output was written but before the batch was committed.
    os.remove(f"{ck}/commits/{last}")
    if os.path.exists(f"{ck}/commits/.{last}.crc"):
        os.remove(f"{ck}/commits/.{last}.crc")
    stream = spark.readStream.schema(posts_schema()).option("recursiveFileLookup", "true").parquet(f"{scratch}/in")
    query = start(stream)
    query.awaitTermination()
    assert query.exception() is None
    assert count_by_call(counting.requests()).get("classify", 0) == before
    got = spark.read.schema(scored_schema()).json(out)
    assert keys(got) == keys(candidate_posts(whole, edge_periods(spark)))


def test_replayed_volume_batch_keeps_the_table(spark, scratch):
    import os

    table, ck = f"{scratch}/table", f"{scratch}/ck"
    whole = two_goes(spark, scratch, lambda s: stream_daily_volume(s, table, ck))
    last = max(int(n) for n in os.listdir(f"{ck}/commits") if n.isdigit())
    # The query died after writing its table version but before committing the batch.
    os.remove(f"{ck}/commits/{last}")
    if os.path.exists(f"{ck}/commits/.{last}.crc"):
        os.remove(f"{ck}/commits/.{last}.crc")
    stream = spark.readStream.schema(posts_schema()).option("recursiveFileLookup", "true").parquet(f"{scratch}/in")
    query = stream_daily_volume(stream, table, ck)
    query.awaitTermination()
    assert query.exception() is None
    got = Counter(map(tuple, VersionedTable(spark, table).read().select("entity", "post_date", "rows", "distinct_posts").collect()))
    assert got == Counter(map(tuple, daily_candidate_volume(whole).collect()))
