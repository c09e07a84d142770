"""Naming entities, judging scorers, importing and reconciling files, and the writer's options in the job."""

import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from suara.clients.digest import DigestClient
from suara.clients.faults import CountingClient, count_by_call
from suara.inference import InferencePolicy, ModelError, compare_sentiment
from suara.operators.evaluation import agreement_by_label, majority_verdicts
from suara.operators.mentions import monitored_entities, posts_by_named_entity
from suara.plans.reconcile import reconcile_output
from suara.plans.runs import run_platform_job_to_files, score_instagram_posts
from suara.plans.selection import platform_candidates
from suara.schemas import CANDIDATE_COLUMNS, PERIODS, posts_schema, scored_schema
from suara.sinks.jsonl import written_files
from suara.sources.earlier import import_earlier_output
from tests.rows import post


def test_all_named_entities_in_one_pass(spark, monkeypatch):
    names = ["Acme", "acme", "ACME Syariah", "A+ (Kredit)", " ", "", "ÉTÉ", "x"]
    periods = spark.createDataFrame([(n, None, None, "p") for n in names], PERIODS)
    texts = [
        ("1", "Acme syariah vs a+ (kredit)", "acme "), ("2", "no one", "Acme"), ("3", None, "Acme"),
        ("4", "l'été acme", "aCME"), ("4", "l'été acme", None), ("5", "", "Acme"),
    ]
    posts = spark.createDataFrame([post(*t) for t in texts], posts_schema())
    expected = [
        ("1", "A+ (Kredit)", False), ("1", "ACME Syariah", False), ("1", "Acme", False),
        ("4", "Acme", True), ("4", "ÉTÉ", False),
    ]
    for at_once in (200_000, 2):
        monkeypatch.setattr("suara.operators.mentions.NAMES_AT_ONCE", at_once)
        found = posts_by_named_entity(posts, monitored_entities(periods)).select("post_id", "entity", "searched")
        assert sorted(map(tuple, found.collect())) == expected


def test_verdicts_need_a_clear_majority(spark):
    votes = {"one": ["netral"], "two": ["netral", "negatif", "netral"], "tie": ["netral", "negatif"], "none": [None, None]}
    reviews = spark.createDataFrame([(t, v) for t, labels in votes.items() for v in labels], "text string, label string")
    verdicts = majority_verdicts(reviews)
    assert dict(map(tuple, verdicts.collect())) == {"one": "netral", "two": "netral"}
    scored = spark.createDataFrame([("one", "netral"), ("one", "inference_error"), ("tie", "netral")], "text string, sentiment string")
    found = {r.label: tuple(r)[1:] for r in agreement_by_label(scored, verdicts).collect()}
    assert found == {"netral": (2, 1, 1, 1.0, 0.5), "positif": (0, 0, 0, None, None), "negatif": (0, 0, 0, None, None)}


class FailsFor:
    """Answers every call but those of one kind."""

    def __init__(self, call):
        self.call = call

    def __call__(self):
        return self

    def generate(self, request):
        if request.call == self.call:
            raise ModelError("made-up failure")
        return "sentiment=netral; score=0.5"

    def extract(self, request):
        return DigestClient().extract(request)


@pytest.mark.parametrize("failing, left", [("general", "entity"), ("entity", "general")])
def test_a_failed_chain_leaves_the_other_alone(spark, failing, left):
    rows = spark.range(3).select(*[F.lit(None if c == "entity" else c).cast("string").alias(c) for c in CANDIDATE_COLUMNS])
    found = compare_sentiment(rows, FailsFor(f"{failing}_classify"), InferencePolicy(concurrency=2, min_batch=1, max_batch=1), extraction_template="{reply}").collect()
    assert len(found) == 3
    for r in found:
        assert (r[f"{failing}_sentiment"], r[f"{failing}_score"]) == ("inference_error", None)
        assert (r[f"{left}_sentiment"], r[f"{left}_score"]) == ("netral", 0.5)


def test_earlier_files_of_mixed_types(spark, scratch):
    base = {"text": "é", "entity": None, "keyword": "k", "search_term": "s", "author_id": "a"}
    rows = {
        "tiktok": [{"post_id": 9007199254740993, **base, "sentiment": "netral", "score": 0}],
        "twitter": [{"post_id": "01", **base, "sentiment": "inference_error", "score": ""}],
        "Twitter": [{"post_id": "01", **base, "sentiment": "netral", "score": 0.1}, {"post_id": "2", **base, "sentiment": "x", "score": ""}],
    }
    for folder, lines in rows.items():
        os.makedirs(f"{scratch}/in/{folder}/alt")
        with open(f"{scratch}/in/{folder}/alt/inference-00000-of-00001.json", "w") as out:
            out.writelines(json.dumps(line) + "\n" for line in lines)
    found = import_earlier_output(spark, f"{scratch}/in", f"{scratch}/out")
    assert sorted((r.platform, r.post_id, r.text, r.sentiment, r.score) for r in found.collect()) == [
        ("tiktok", "9007199254740993", "é", "netral", 0.0), ("twitter", "01", "é", "netral", 0.1), ("twitter", "2", "é", "x", None),
    ]


def test_a_sound_run_reconciles(spark, data_dir, scratch):
    tables = str(data_dir / "odd")
    candidates = platform_candidates(spark, tables, "instagram")
    score_instagram_posts(spark, tables, scratch)
    assert reconcile_output(spark, f"{scratch}/instagram/alt/inference", candidates).complete
    more = candidates.unionByName(candidates.limit(1).withColumn("post_id", F.lit("new")))
    found = reconcile_output(spark, f"{scratch}/instagram/alt/inference", more)
    assert not found.complete and [(r.post_id, r.problem, r.copies) for r in found.problems.collect()] == [("new", "missing", 0)]


def test_writer_options_cost_no_second_pass(spark, data_dir, scratch):
    tables, client = str(data_dir / "odd"), CountingClient(DigestClient(), f"{scratch}/calls")
    posts, n = spark.createDataFrame([post(str(i), "t", "E") for i in range(4)], posts_schema()), 4
    writer = {"suffix": ".json.gz", "num_shards": n * 3}
    result = run_platform_job_to_files(
        spark, tables, "instagram", scratch, writer=writer, client_factory=client, chunks=2, posts=posts
    )
    assert count_by_call(client.requests())["classify"] == n
    names = [f"inference-{i:05d}-of-{n * 3:05d}.json.gz" for i in range(n * 3)]
    assert sorted(f for f in os.listdir(result.output) if not f.startswith(("_", "."))) == names
    lines = [gzip.open(f"{result.output}/{name}", "rt", encoding="utf-8").read().splitlines() for name in names]
    assert sum(map(len, lines)) == n and [] in lines
    listed = {r.file_name: r.records for r in written_files(spark, result.output).collect()}
    assert listed == dict(zip(names, map(len, lines)))
    with pytest.raises(FileExistsError):
        run_platform_job_to_files(spark, tables, "instagram", scratch, writer=writer)


def test_a_write_that_was_cut_off_is_repeated_without_the_model(spark, data_dir, scratch, monkeypatch):
    tables, client = str(data_dir / "odd"), CountingClient(DigestClient(), f"{scratch}/calls")
    with monkeypatch.context() as patch:
        patch.setattr("suara.plans.named_output.write_jsonl", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run_platform_job_to_files(spark, tables, "instagram", scratch, client_factory=client)
    before = len(client.requests())
    result = run_platform_job_to_files(spark, tables, "instagram", scratch, client_factory=client)
    assert before == len(client.requests()) > 0
    assert spark.read.schema(scored_schema()).json(result.output).count() == platform_candidates(spark, tables, "instagram").count()
