"""Held-out accuracy and edge rows of the two trained models."""

from pyspark.sql import functions as F

from suara.llm import queries
from suara.llm.language_id import MAX_LANGUAGES, identify_languages, train_language_model, training_sample
from suara.llm.quality_classifier import classify_quality, train_quality_network
from tests.llm.texts import ODD, by_id, documents

#: Invented sentences, enough to tell the languages apart.
ENGLISH = "the river runs through the old town and they were walking with their children there"
GERMAN = "der fluss fließt durch die alte stadt und sie gingen mit ihren kindern dorthin spazieren"


def test_languages_of_documents_not_trained_on(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    rows = queries.predict_languages(spark, tables).where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)


def test_quality_of_documents_not_trained_on(spark, data_dir):
    tables = str(data_dir / "sf0.1")
    truth = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    rows = queries.score_quality(spark, tables).where("held_out").join(truth, "doc_id").collect()
    good = [r.predicted for r in rows if r.quality == 1]
    bad = [r.predicted for r in rows if r.quality == 0]
    assert sum(good) >= 0.97 * len(good) and sum(bad) <= 0.2 * len(bad)


def test_language_of_odd_texts(spark):
    model = train_language_model([("en", ENGLISH), ("de", GERMAN)] * 20)
    found = by_id(identify_languages(documents(spark, [*ODD, "12 + ²!", ENGLISH * 9000, GERMAN]), model))
    assert [found[i].lang_pred for i in (0, 1, 2, 6)] == ["und"] * 4 and found[6].rejected
    assert [found[i].lang_pred for i in (7, 8)] == ["en", "de"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert identify_languages(documents(spark, [ENGLISH]), train_language_model([])).first().lang_pred == "und"


def test_quality_of_odd_texts_and_of_a_late_passage(spark):
    bad = "BUY!! NOW!! CHEAP!! "
    net = train_quality_network([(1, ENGLISH * 8), (0, bad * 30), (1, GERMAN * 3), (0, bad * 5)] * 30, 0.5)
    found = by_id(classify_quality(documents(spark, [*ODD, ENGLISH * 20, bad * 40, ENGLISH * 20 + bad * 60]), net))
    assert found[0].score == found[1].score and all(0 <= r.score <= 1 for r in found.values())
    assert found[6].score > 0.9 > 0.1 > found[7].score and found[8].score < found[6].score
    mean = documents(spark, ["x"]).limit(0)
    assert classify_quality(mean, train_quality_network([], 0.0)).agg(F.count("*")).first()[0] == 0


def test_only_the_most_frequent_languages_are_learned(spark):
    rows = spark.range(700).selectExpr("concat('typo', id) AS lang", "concat('text ', id) AS text")
    rows = rows.unionByName(spark.range(20).selectExpr("'en' AS lang", "concat('more ', id) AS text"))
    sample = training_sample(rows, 5, 100, "text", "lang")
    languages = [lang for lang, _ in sample]
    assert len(set(languages)) == MAX_LANGUAGES and languages.count("en") == 5
