import random

import pytest
from pyspark.sql import functions as F

from suara.llm.mixing import mix_sources
from tests.llm.texts import documents

LEVELS = {"domain": "left(source, 1)", "language": "lang", "origin": "source"}


def fill(budget, children):
    """Water-filling by hand: {name: (weight, capacity)} to {name: budget}."""
    given, open_ = {}, dict(children)
    while open_:
        level = budget / sum(w for w, _ in open_.values())
        full = {n for n, (w, c) in open_.items() if c <= level * w}
        if not full:
            return given | {n: level * w for n, (w, _) in open_.items()}
        for n in full:
            given[n] = open_.pop(n)[1]
            budget -= given[n]
    return given


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(10)
    leaves = {("a1", "en"): 300, ("a2", "en"): 20, ("a3", "de"): 10, ("b1", "en"): 40, ("b2", None): 15}
    rows = [(s, lang, " ".join(["w"] * rng.randint(1, 30))) for (s, lang), n in leaves.items() for _ in range(n)]
    rows = [(i, t, lang, s, len(t)) for i, (s, lang, t) in enumerate(rows)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


@pytest.mark.parametrize("total", [500, 3000, 12000, 10**6])
def test_leaves_meet_budgets_that_fill_siblings_first(spark, corpus, total):
    weights = {"domain": {"a": 3.0}, "origin": {"a1": 2.0}}
    size = {(r[0], r[1]): r[2] for r in corpus.groupBy("source", "lang").agg(F.sum(F.size(F.split("text", " ")))).collect()}
    cap = {k: 4 * v for k, v in size.items()}
    top = fill(total, {"a": (3, cap["a1", "en"] + cap["a2", "en"] + cap["a3", "de"]), "b": (1, cap["b1", "en"] + cap["b2", None])})
    a = fill(top["a"], {"en": (1, cap["a1", "en"] + cap["a2", "en"]), "de": (1, cap["a3", "de"])})
    b = fill(top["b"], {"en": (1, cap["b1", "en"]), "unknown": (1, cap["b2", None])})
    want = {**fill(a["en"], {"a1": (2, cap["a1", "en"]), "a2": (1, cap["a2", "en"])}), "a3": a["de"], "b1": b["en"], "b2": b["unknown"]}
    out = mix_sources(corpus, LEVELS, weights, total).cache()
    got = {r[0]: r[1] for r in out.groupBy("origin").agg(F.sum("n_tokens")).collect()}
    for name, budget in want.items():
        assert budget - 1 <= got[name] < budget + 31, name
    # A document is used once an epoch, and a later epoch only begins when all are used up.
    assert out.groupBy("doc_id", "epoch").count().where("count > 1").count() == 0
    uses = out.groupBy("origin", "doc_id").count().groupBy("origin").agg(F.max("count") - F.min("count"))
    assert all(r[1] <= 1 for r in uses.collect())
    out.unpersist()


def test_odd_rows_clashing_columns_and_an_empty_table(spark):
    docs = documents(spark, [None, "", " ", "a b", "a b", "c"], [1, 2, 3, 4, 4, None])
    docs = docs.withColumn("epoch", F.lit("x")).withColumn("rest", F.lit(1)).withColumn("key", F.lit(2))
    out = mix_sources(docs, LEVELS, {})
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "rest", "key", *LEVELS, "n_tokens", "epoch"]
    assert sorted((str(r.doc_id), r.n_tokens, r.epoch) for r in out.collect()) == [("4", 2, 0), ("4", 2, 0), ("None", 1, 0)]
    assert mix_sources(docs.limit(0), LEVELS, {}).collect() == []
    with pytest.raises(ValueError):
        mix_sources(docs, LEVELS, {"domain": {"s": 0}})


def test_levels_may_have_any_name(spark, corpus):
    usual = mix_sources(corpus, LEVELS, {"origin": {"a1": 2.0}}, 500)
    names = {"key": "left(source, 1)", "rest": "lang", "range": "source"}
    odd = mix_sources(corpus, names, {"range": {"a1": 2.0}}, 500)
    assert odd.columns[-5:] == ["key", "rest", "range", "n_tokens", "epoch"]
    assert sorted(r.doc_id for r in odd.collect()) == sorted(r.doc_id for r in usual.collect())
