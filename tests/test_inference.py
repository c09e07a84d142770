"""The model-call runner: retries, backoff, throttling, error modes, batching, request counts."""

import tracemalloc

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from suara.clients.digest import DigestClient, digest_bucket
from suara.clients.faults import CountingClient, FlakyClient, count_by_call
from suara.inference.client import SAFETY_OFF
from suara.inference.policy import FAIL, InferencePolicy
from suara.inference.runner import EXTRACT, GENERATE, ModelCall, _Task
from suara.inference.sentiment import SENTIMENT, generate_text, score_sentiment
from suara.inference.throttle import AdaptiveThrottle
from suara.inference.timing import RecordingTiming

GENERAL = "Classify: {text}"
EXTRACTION = "Extract: {reply}"
CALLS = (
    ModelCall("classify", GENERATE, prompt_column="p", output="reply"),
    ModelCall("extract", EXTRACT, template=EXTRACTION, declaration=SENTIMENT),
)


def prompt_with_bucket(bucket, start=0):
    i = start
    while True:
        text = f"made-up post {i}"
        if digest_bucket(f"Classify: {text}") == bucket:
            return text
        i += 1


def task(client, **policy):
    timing = RecordingTiming()
    return _Task(CALLS, client, InferencePolicy(timing=timing, jitter=0.0, **policy)), timing


def test_retry_backs_off_exponentially_then_succeeds():
    client = FlakyClient(DigestClient(), 3)()
    # A short window lets each rejection expire before the next attempt, so only
    # backoff delays are recorded.
    t, timing = task(client, retries=5, backoff_initial=1.0, backoff_multiplier=2.0, throttle_window=0.5)
    out, error, attempts, _ = t.score({"p": "Classify: " + prompt_with_bucket(11)}, "key")
    assert error is None and out["sentiment"] == "positif"
    assert attempts == [4, 4]
    assert timing.sleeps == [1.0, 2.0, 4.0] * 2


def test_retries_exhausted_marks_the_row():
    client = FlakyClient(DigestClient(), 3, kind="server")()
    t, _ = task(client, retries=2)
    out, error, attempts, _ = t.score({"p": "Classify: " + prompt_with_bucket(11)}, "key")
    assert error is not None and "ServerError" in error
    assert attempts == [3, 0] and out == {}


def test_permanent_error_is_not_retried():
    t, timing = task(DigestClient(), retries=5)
    _, error, attempts, _ = t.score({"p": "Classify: " + prompt_with_bucket(0)}, "key")
    assert "BlockedError" in error and attempts == [1, 0] and timing.sleeps == []


def test_strict_mode_raises():
    t, _ = task(DigestClient(), on_error=FAIL)
    with pytest.raises(Exception, match="BlockedError"):
        t.score({"p": "Classify: " + prompt_with_bucket(0)}, "key")


def test_throttle_refuses_in_proportion_to_rejections():
    timing = RecordingTiming(seed=1)
    throttle = AdaptiveThrottle(timing, delay=5.0, window=60.0, overload_ratio=2.0)
    assert throttle.probability() == 0.0
    for _ in range(9):
        throttle.record(False)
    assert throttle.probability() == pytest.approx(0.9)
    waited = throttle.wait()
    assert waited > 0 and waited % 5.0 == 0 and throttle.throttled_secs == waited
    timing.clock += 120
    assert throttle.probability() == 0.0


def test_throttle_memory_does_not_grow_with_the_request_rate():
    timing = RecordingTiming()
    throttle = AdaptiveThrottle(timing, window=60.0)

    def size_after(requests):
        tracemalloc.start()
        for i in range(requests):
            timing.clock += 30.0 / requests
            throttle.record(i % 4 == 0)
        size = tracemalloc.get_traced_memory()[0]
        tracemalloc.stop()
        return size

    assert size_after(50_000) < 200_000
    assert throttle.probability() == pytest.approx(0.5, abs=0.001)
    timing.clock += 60.0
    assert throttle.probability() == 0.0


def test_permanent_errors_do_not_throttle():
    t, timing = task(DigestClient(), retries=0)
    for i in range(20):
        t.score({"p": "Classify: " + prompt_with_bucket(0, start=i * 1000)}, "key")
    assert t.throttle.throttled_secs == 0.0 and timing.sleeps == []


def test_rate_limits_throttle():
    client = FlakyClient(DigestClient(), 100, kind="rate_limit")()
    t, timing = task(client, retries=0, throttle_delay=5.0)
    for i in range(10):
        t.score({"p": f"Classify: made-up {i}"}, f"k{i}")
    assert t.throttle.throttled_secs > 0 and set(timing.sleeps) == {5.0}


@pytest.fixture()
def texts(spark):
    # Made-up posts; repeated texts check deduplication of prompts.
    rows = [(f"id{i}", f"made-up post {i % 40}", "Acme", f"k{i % 3}", "s", f"u{i}") for i in range(120)]
    return spark.createDataFrame(rows, "post_id string, text string, entity string, keyword string, search_term string, author_id string")


def expected(text, fail_on_zero=True):
    b = digest_bucket(f"Classify: {text}")
    if b == 0 and not fail_on_zero:
        b = 9
    if b in (0, 2):
        label = "inference_error"
    elif b == 1:
        label = "netral"
    else:
        label = "negatif" if b <= 7 else "netral" if b <= 10 else "positif"
    score = None if b <= 1 else 0.5 if b == 2 else (b - 9) / 8
    return label, score


def rows_of(df):
    return sorted((r.post_id, r.sentiment, r.score) for r in df.collect())


def test_scores_match_the_digest_rule(spark, texts):
    got = score_sentiment(texts, DigestClient(), InferencePolicy(partitions=4), template=GENERAL, extraction_template=EXTRACTION)
    want = sorted((r.post_id, *expected(r.text)) for r in texts.collect())
    assert rows_of(got) == want


@pytest.mark.parametrize("max_batch,partitions", [(1, 1), (7, 3), (1000, 8)])
def test_results_do_not_depend_on_batches_or_partitions(spark, texts, max_batch, partitions):
    policy = InferencePolicy(min_batch=1, max_batch=max_batch, partitions=partitions)
    got = score_sentiment(texts, DigestClient(), policy, template=GENERAL, extraction_template=EXTRACTION)
    assert rows_of(got) == sorted((r.post_id, *expected(r.text)) for r in texts.collect())


def test_each_distinct_prompt_is_sent_once(spark, texts, scratch):
    client = CountingClient(DigestClient(), scratch)
    scored = score_sentiment(texts, client, InferencePolicy(partitions=4), template=GENERAL,
                             extraction_template=EXTRACTION, once_per_prompt=True)
    assert scored.count() == 120
    counts = count_by_call(client.requests())
    assert counts["classify"] == 40


def test_one_client_per_task_and_temperature(spark, texts, scratch):
    class Checking(DigestClient):
        def generate(self, request):
            assert request.temperature == 0.2
            return "netral"

    client = CountingClient(Checking(), scratch)
    prompted = texts.withColumn("prompt", F.concat(F.lit("Classify: "), "text"))
    # Strict, so that a wrong temperature fails the run instead of one row.
    out = generate_text(prompted, client, policy=InferencePolicy(partitions=3, on_error=FAIL))
    assert out.where("reply is not null").count() == 120
    import os
    assert len(os.listdir(scratch)) == 3
    assert sum(1 for _ in client.requests()) == 120


def test_clients_get_the_function_name_and_field_descriptions(spark, texts):
    class Checking(DigestClient):
        def generate(self, request):
            return "netral"

        def extract(self, request):
            assert request.function == "report_sentiment" and "sentiment" in request.description
            assert all(p["description"] for p in request.schema["properties"].values())
            return {"sentiment": "netral", "score": 0.1}

    out = score_sentiment(texts, Checking(), InferencePolicy(on_error=FAIL), template="Classify: {text}")
    assert out.where("sentiment = 'netral'").count() == 120


def test_strict_job_fails(spark, texts):
    scored = score_sentiment(texts, DigestClient(), InferencePolicy(on_error=FAIL), template=GENERAL,
                             extraction_template=EXTRACTION)
    with pytest.raises((PySparkException, Py4JJavaError), match="ModelCallFailed"):
        scored.collect()


def test_safety_settings_unblock(spark, texts):
    policy = InferencePolicy(request_options={"safety_settings": dict(SAFETY_OFF)})
    got = score_sentiment(texts, DigestClient(), policy, template=GENERAL, extraction_template=EXTRACTION)
    assert rows_of(got) == sorted((r.post_id, *expected(r.text, fail_on_zero=False)) for r in texts.collect())


def test_large_ids_pass_through_scoring(spark):
    big = 1745000000000000001
    df = spark.createDataFrame([(big, "made-up a"), (None, "made-up b")], "post_id bigint, text string")
    out = score_sentiment(df, DigestClient(), key_columns=["post_id", "text"], template=GENERAL,
                          extraction_template=EXTRACTION)
    assert sorted((r.post_id for r in out.collect()), key=lambda v: (v is None, v)) == [big, None]


def test_extracted_values_are_typed():
    from suara.inference.runner import coerce

    assert coerce("0.5", T.DoubleType()) == 0.5
    assert coerce("high", T.DoubleType()) is None
    assert coerce(True, T.DoubleType()) is None
    assert coerce(float("nan"), T.DoubleType()) is None
    assert coerce(3, T.StringType()) is None
    assert coerce("netral", T.StringType()) == "netral"
    assert coerce("9007199254740993", T.LongType()) == coerce(9007199254740993, T.LongType()) == 9007199254740993
    assert coerce("3.0", T.LongType()) == 3 and coerce(3.5, T.LongType()) is None
    assert coerce(2**63, T.LongType()) is None and coerce("1" * 400, T.DoubleType()) is None


def test_thread_pool_gives_the_same_rows(spark, texts):
    policy = InferencePolicy(partitions=2, concurrency=4, min_batch=1, max_batch=16)
    got = score_sentiment(texts, DigestClient(), policy, template=GENERAL, extraction_template=EXTRACTION)
    assert rows_of(got) == sorted((r.post_id, *expected(r.text)) for r in texts.collect())


def test_throttled_seconds_are_a_job_metric(spark, data_dir):
    from suara.plans.runs import run_platform_job

    policy = InferencePolicy(partitions=2, retries=1, timing=RecordingTiming(), throttle_delay=5.0, overload_ratio=1)
    flaky = FlakyClient(DigestClient(), 1)
    result = run_platform_job(spark, str(data_dir / "odd"), "twitter", policy=policy, client_factory=flaky)
    assert result.metrics.rows == result.rows.count() > 0
    assert result.metrics.throttled_secs > 0 and result.metrics.throttled_secs % 5 == 0


def test_rescoring_counts_attempts_across_rounds(spark, texts):
    from suara.inference.rescore import rescore_failed

    policy = InferencePolicy(partitions=2, retries=0, timing=RecordingTiming())

    def score(df):
        return score_sentiment(df, FlakyClient(DigestClient(), 1, kind="server"), policy, template=GENERAL,
                               extraction_template=EXTRACTION, with_metrics=True)

    first = score(texts)
    assert {r.sentiment for r in first.collect()} == {"inference_error"}
    got = rescore_failed(first, score, rounds=3)
    assert rows_of(got) == sorted((r.post_id, *expected(r.text)) for r in texts.collect())
    sent = [r._inference for r in got.where("sentiment != 'inference_error'").collect()]
    assert {(m.classify_attempts, m.extract_attempts) for m in sent} == {(3, 2)}


def test_latency_client_with_threads_keeps_rows(spark, texts):
    from suara.clients.faults import LatencyClient

    policy = InferencePolicy(partitions=4, concurrency=8, min_batch=1, max_batch=32)
    got = score_sentiment(texts, LatencyClient(DigestClient(), 0.005), policy, template=GENERAL,
                          extraction_template=EXTRACTION)
    assert rows_of(got) == sorted((r.post_id, *expected(r.text)) for r in texts.collect())


def test_prompts_are_not_shuffled(spark, texts):
    scored = score_sentiment(texts, DigestClient(), InferencePolicy(partitions=4), template=GENERAL, extraction_template=EXTRACTION)
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    above, dealt = plan.split("RepartitionByExpression")
    assert "_prompt" in above and "_prompt" not in dealt
