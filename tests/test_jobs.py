"""The scoring job: output layout, read-back, refusal to overwrite, resume, increments."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from suara.clients.digest import DigestClient
from suara.clients.faults import CountingClient, count_by_call
from suara.inference.policy import InferencePolicy
from suara.plans import offline
from suara.plans.incremental import VersionedTable, score_new_candidates
from suara.plans.jobs import output_folder, quarantine_folder, score_posts_job
from suara.schemas import CANDIDATE_COLUMNS
from suara.sources.tables import choose_platform, read_periods, read_platform_posts


def run(spark, tables, root, name="twitter", client=None, **kw):
    choice = choose_platform(name)
    posts = kw.pop("posts", None)
    if posts is None:
        posts = read_platform_posts(spark, tables, choice.table_platform)
    return score_posts_job(
        spark, posts, read_periods(spark, tables), choice, root, client or DigestClient(),
        InferencePolicy(partitions=4), template=offline.GENERAL,
        extraction_template=offline.EXTRACTION, **kw,
    )


def keys(df):
    return Counter(tuple(r[c] for c in CANDIDATE_COLUMNS) for r in df.collect())


@pytest.fixture()
def tables(data_dir):
    return str(data_dir / "odd")


def test_writes_under_platform_folder_and_reads_back(spark, tables, scratch):
    result = run(spark, tables, scratch)
    out = output_folder(scratch, "twitter")
    assert result.output == out and os.path.isdir(f"{out}/chunk=0")
    assert all(n.endswith(".json") for n in os.listdir(f"{out}/chunk=0") if not n.startswith(("_", ".")))
    assert result.metrics.rows == result.rows.count()
    with pytest.raises(FileExistsError):
        run(spark, tables, scratch)


def test_unknown_name_reads_twitter_and_writes_under_its_own_name(spark, tables, scratch):
    result = run(spark, tables, scratch, name="Twitter")
    assert result.output == output_folder(scratch, "Twitter")
    twitter = run(spark, tables, f"{scratch}/other")
    assert keys(result.rows) == keys(twitter.rows)


def test_tiktok_quarantine_beside_output(spark, tables, scratch):
    run(spark, tables, scratch, name="tiktok")
    q = spark.read.json(quarantine_folder(scratch, "tiktok"))
    assert set(r.reason for r in q.select("reason").distinct().collect()) <= {"null_text", "null_entity", "no_mention"}


class Stopped(Exception):
    pass


def stop(chunk):
    raise Stopped(chunk)


def test_resume_scores_only_missing_chunks_in_a_new_session(spark, tables, scratch):
    counting = CountingClient(DigestClient(), f"{scratch}/log")
    with pytest.raises(Stopped):
        run(spark, tables, f"{scratch}/out", client=counting, chunks=4, after_chunk=stop)
    before = count_by_call(counting.requests())["classify"]
    # The stopped run keeps its own number of chunks.
    second = run(spark.newSession(), tables, f"{scratch}/out", client=counting, chunks=7)
    assert second.metrics.chunks_skipped == 1 and second.metrics.chunks_scored == 3
    after = count_by_call(counting.requests())["classify"]
    full = run(spark, tables, f"{scratch}/full")
    assert keys(second.rows) == keys(full.rows)
    assert after == full.rows.count() and before < after


def test_a_finished_output_is_refused_whatever_the_chunks(spark, tables, scratch):
    run(spark, tables, scratch)
    with pytest.raises(FileExistsError):
        run(spark, tables, scratch, chunks=4)


def halves(spark, tables):
    posts = read_platform_posts(spark, tables, "twitter")
    return posts.where("crc32(cast(text as binary)) % 2 = 0"), posts


def test_a_new_run_after_archiving_covers_posts_added_since(spark, tables, scratch):
    some, posts = halves(spark, tables)
    first = run(spark, tables, scratch, posts=some)
    os.rename(first.output, f"{scratch}/archive")
    again = run(spark, tables, scratch, posts=posts)
    assert keys(again.rows) == keys(run(spark, tables, f"{scratch}/full").rows)


def test_a_stopped_overwriting_run_ends_with_its_own_rows_only(spark, tables, scratch):
    some, posts = halves(spark, tables)
    run(spark, tables, scratch, posts=some, chunks=4)
    with pytest.raises(Stopped):
        run(spark, tables, scratch, posts=posts, chunks=4, overwrite=True, after_chunk=stop)
    again = run(spark, tables, scratch, posts=posts, chunks=4)
    assert keys(again.rows) == keys(run(spark, tables, f"{scratch}/full").rows)


def test_increments_wait_for_an_unfinished_run(spark, tables, scratch):
    with pytest.raises(Stopped):
        run(spark, tables, scratch, chunks=4, after_chunk=stop)
    posts = read_platform_posts(spark, tables, "twitter")
    with pytest.raises(RuntimeError, match="unfinished"):
        score_new_candidates(
            spark, posts, read_periods(spark, tables), choose_platform("twitter"),
            output_folder(scratch, "twitter"), DigestClient(),
        )


def test_overwriting_with_an_empty_selection_leaves_no_rows(spark, tables, scratch):
    run(spark, tables, scratch)
    posts = read_platform_posts(spark, tables, "twitter")
    assert run(spark, tables, scratch, posts=posts.limit(0), overwrite=True).rows.count() == 0


def test_compressed_output_and_quarantine_beside_a_given_path(spark, tables, scratch):
    result = run(spark, tables, scratch, name="tiktok", output=f"{scratch}/scored", writer_options={"compression": "gzip"})
    assert result.rows.count() == result.metrics.rows == result.metrics.rows_in > 0
    assert all(n.endswith(".json.gz") for n in os.listdir(f"{scratch}/scored/chunk=0") if not n.startswith(("_", ".")))
    assert os.path.isdir(f"{scratch}/scored-quarantine")


def test_merge_goes_on_after_a_crashed_one(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    rows = spark.createDataFrame([("1",)], "post_id string")
    table.write(rows)
    os.makedirs(f"{scratch}/t/v=2")
    table.merge(rows, keys=("post_id",))
    assert table.versions() == [1, 3] and table.read().count() == 1


def test_increment_appends_only_new_candidates(spark, tables, scratch):
    posts = read_platform_posts(spark, tables, "twitter")
    cutoff = F.lit("2024-04-01 00:00:00").cast("timestamp_ntz")
    earlier = run(spark, tables, scratch, posts=posts.where(F.col("scraped_at") < cutoff))
    result = score_new_candidates(
        spark, posts, read_periods(spark, tables), choose_platform("twitter"), earlier.output,
        DigestClient(), InferencePolicy(), template=offline.GENERAL, extraction_template=offline.EXTRACTION,
    )
    full = run(spark, tables, f"{scratch}/full")
    combined = keys(earlier.rows) + keys(result.rows)
    assert combined == keys(full.rows) and max(combined.values()) == 1


def test_versioned_table_merge(spark, scratch):
    schema = "post_id string, text string, entity string, keyword string, search_term string, author_id string, sentiment string, score double"
    table = VersionedTable(spark, f"{scratch}/t")
    table.write(spark.createDataFrame([("1", "a", None, "k", "s", None, "stale", None), ("2", "b", "E", "k", "s", "u", "stale", None)], schema))
    table.merge(spark.createDataFrame([("1", "a", None, "k", "s", None, "positif", 0.5), ("3", "c", "E", "k", "s", "u", "netral", 0.0)], schema))
    got = sorted((r.post_id, r.sentiment) for r in table.read().collect())
    assert got == [("1", "positif"), ("2", "stale"), ("3", "netral")] and table.versions() == [1, 2]


def test_issue_report_before_scoring(spark, tables, scratch):
    result = run(spark, tables, scratch, report_issues=True)
    assert set(result.issues) == {
        "null_text", "blank_text", "null_entity", "entity_without_period",
        "null_timestamp", "null_author_id", "repeated_row",
    }
    assert result.issues["null_text"] > 0


def test_job_sends_each_distinct_prompt_once(spark, tables, scratch):
    counting = CountingClient(DigestClient(), f"{scratch}/log")
    result = run(spark, tables, f"{scratch}/out", client=counting, chunks=3, once_per_prompt=True)
    texts = {r.text for r in result.rows.select("text").distinct().collect()}
    assert count_by_call(counting.requests())["classify"] == len(texts)
    assert result.metrics.classify_requests == len(texts)
    assert result.metrics.rows == result.rows.count()
    plain = run(spark, tables, f"{scratch}/plain")
    assert keys(result.rows) == keys(plain.rows)
    assert sorted(map(tuple, result.rows.collect()), key=str) == sorted(map(tuple, plain.rows.collect()), key=str)


def test_overwrite_replaces_the_whole_output(spark, tables, scratch):
    first = run(spark, tables, scratch, chunks=4)
    before = keys(first.rows)
    again = run(spark, tables, scratch, chunks=2, overwrite=True)
    chunks = sorted(n for n in os.listdir(first.output) if n.startswith("chunk="))
    assert chunks == ["chunk=0", "chunk=1"]
    assert keys(again.rows) == before and max(before.values()) == 1


def test_rows_set_aside_are_read_back_unchanged(spark, tables, scratch):
    from suara.operators.quality import quarantine_dropped
    from suara.plans.runs import quarantine_dropped_posts
    from suara.sources.tables import read_platform_posts

    got = quarantine_dropped_posts(spark, tables, scratch)
    want = quarantine_dropped(read_platform_posts(spark, tables, "tiktok"))
    assert got.schema == want.schema
    assert want.exceptAll(got).isEmpty() and got.exceptAll(want).isEmpty()
    assert os.path.isdir(quarantine_folder(scratch, "tiktok"))
