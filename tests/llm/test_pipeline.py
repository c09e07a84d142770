"""The corpus pipeline's stages on rows with missing, reused and repeated ids."""

import random

import corpus_pipeline as P

from tests.llm.texts import documents, prose


def saved(docs, folder, name="documents"):
    docs.write.parquet(f"{folder}/{name}.parquet")
    return docs.sparkSession.read.parquet(f"{folder}/{name}.parquet")


def test_near_duplicates_leave_one_row_a_group_and_every_other_document(spark, scratch):
    rng = random.Random(1)
    a, b, c, d = (prose(rng, 80) for _ in range(4))
    docs = documents(spark, [a, a, b, c, c, d, None], [None, 5, None, 7, 7, 7, None])
    kept = P.keep_one_of_near_duplicates(spark, saved(docs, scratch), scratch)
    assert kept.columns == docs.columns
    assert sorted((r.text or "", r.doc_id) for r in kept.collect()) == sorted(
        [("", None), (a, None), (b, None), (c, 7), (d, 7)]
    )


def test_only_the_documents_with_test_items_go(spark, scratch):
    rng = random.Random(2)
    item, clean, other = (prose(rng, 60) for _ in range(3))
    docs = documents(spark, [f"{clean} {item}", clean, other, item, None], [None, None, 3, 3, 4])
    saved(spark.createDataFrame([("t1", item), ("yes", clean.split()[0]), (None, None)], "item_id string, text string"), scratch, "benchmark")
    kept = P.remove_benchmark_leaks(spark, saved(docs, scratch), scratch)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, clean), (3, other), (4, None)}


def test_whole_run_keeps_clean_documents(spark, scratch):
    rng = random.Random(3)
    texts = [prose(rng, 120, 4000) for _ in range(12)]
    saved(documents(spark, [*texts, texts[0], None, "", "short"], [*range(12), 20, 21, None, 23]), scratch)
    saved(spark.createDataFrame([("t1", texts[3])], "item_id string, text string"), scratch, "benchmark")
    used = {r.text for r in P.run(spark, scratch).select("text").collect()}
    assert used == {t for i, t in enumerate(texts) if i != 3}


def test_whole_run_takes_empty_tables(spark, scratch):
    saved(documents(spark, []), scratch)
    saved(spark.createDataFrame([], "item_id string, text string"), scratch, "benchmark")
    assert P.run(spark, scratch).count() == 0
