"""The physical plans keep the properties large inputs depend on."""

from suara.plans import selection


def plan(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_candidate_plan_drops_the_join_and_pushes_the_filter(spark, data_dir):
    text = plan(selection.candidate_posts(spark, str(data_dir / "sf0.001")))
    assert "Join" not in text
    assert "PushedFilters: [IsNotNull(text)]" in text
    assert "author:struct<id:string>" in text
    assert "post_timestamp" not in text.split("ReadSchema:")[1].split("\n")[0]
    assert text.count("Exchange (") == 1


def test_period_join_broadcasts_the_calendar(spark, data_dir):
    text = plan(selection.join_periods(spark, str(data_dir / "sf0.001")))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_scoring_has_one_python_step_and_no_row_udfs(spark, data_dir):
    from suara.plans import scoring

    text = plan(scoring.score_sentiment(spark, str(data_dir / "sf0.001")))
    assert text.count("MapInArrow (") == 1
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "REPARTITION_BY_NUM" in text


def test_daily_volume_aggregates_before_shuffling(spark, data_dir):
    text = plan(selection.daily_candidate_volume(spark, str(data_dir / "sf0.001")))
    assert "partial_count" in text


def test_dated_reports_read_their_posts_once(spark, data_dir):
    from suara.plans import scoring

    tables = str(data_dir / "sf0.001")
    for report in (scoring.daily_sentiment_by_entity, scoring.sentiment_by_entity_period):
        text = plan(report(spark, tables))
        assert text.split("\n\n")[0].count("Scan parquet") == text.count("_posts.parquet]") + text.count("_periods.parquet]")
        assert text.count("twitter_posts.parquet]") == 1
