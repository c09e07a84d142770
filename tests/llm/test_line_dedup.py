import random

import pytest
from pyspark.sql import functions as F

from suara.llm.line_dedup import _rank, common_prefix_intervals, drop_repeated_lines, suffix_ranks
from tests.llm.texts import ODD, by_id, documents


def brute_force(texts, size, words=50):
    """Texts without blank lines: drop lines in runs that also start at an earlier place."""
    lines, seen, gone = [t.split("\n") for t in texts], set(), set()
    for d, own in enumerate(lines):
        for i, n in ((i, n) for i in range(len(own)) for n in range(1, size + 1) if i + n <= len(own)):
            run = tuple(own[i : i + n])
            if run in seen and (n == size or len(" ".join(run).split()) >= words):
                gone.update((d, j) for j in range(i, i + n))
            seen.add(run)
    return ["\n".join(x for i, x in enumerate(own) if (d, i) not in gone) for d, own in enumerate(lines)]


@pytest.mark.parametrize("size", [1, 2, 3, 5])
def test_equals_brute_force(spark, size):
    rng = random.Random(size)
    texts = ["\n".join(f"line {rng.randrange(6)}" for _ in range(rng.randrange(1, 14))) for _ in range(60)]
    found = by_id(drop_repeated_lines(documents(spark, texts), size))
    assert [found[i].text for i in range(len(texts))] == brute_force(texts, size)


@pytest.mark.parametrize("size", [3, 5])
def test_short_runs_with_many_words_equal_brute_force(spark, size):
    rng = random.Random(size)
    kinds = [" ".join([f"kind{k}"] * n) for k, n in enumerate((1, 2, 12, 20, 24, 25, 26, 49, 50, 60) * 4)]
    texts = ["\n".join(rng.choice(kinds) for _ in range(rng.randrange(1, 9))) for _ in range(80)]
    found = by_id(drop_repeated_lines(documents(spark, texts), size))
    assert [found[i].text for i in range(len(texts))] == brute_force(texts, size)


def test_intervals_give_the_longest_earlier_runs_of_a_suffix_array(spark):
    rng = random.Random(7)
    docs = [[rng.choice("aab") for _ in range(rng.randrange(1, 25))] for _ in range(25)]
    docs += [docs[3] * 3, docs[3], docs[4][:5]]
    suffixes = sorted((own[i:], (d, i)) for d, own in enumerate(docs) for i in range(len(own)))
    longest = {}
    for at, (suffix, place) in enumerate(suffixes):
        for side in (range(at - 1, -1, -1), range(at + 1, len(suffixes))):
            common = len(suffix)
            for other, earlier in (suffixes[i] for i in side):
                common = next((n for n, (x, y) in enumerate(zip(suffix[:common], other)) if x != y), min(common, len(other)))
                if not common:
                    break
                if earlier < place:
                    longest[place] = max(longest.get(place, 0), common)
                    break
    rows = [((d, i), name) for d, own in enumerate(docs) for i, name in enumerate(own)]
    lines = spark.createDataFrame(rows, "place struct<doc:int,line:int>, name string")
    found = {}
    for r in common_prefix_intervals(suffix_ranks(lines)).where("place != first").collect():
        (d, i), (e, j) = r.place, r.first
        assert docs[d][i : i + r.size] == docs[e][j : j + r.size] and len(docs[d]) >= i + r.size
        found[d, i] = max(found.get((d, i), 0), r.size)
    assert found == longest


def test_a_very_frequent_line_is_split_among_tasks(spark):
    """Half of all lines are the same one; no task of a join gets them all."""
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = spark.range(0, 60_000, 1, 8).selectExpr("struct(sha2(string(id), 256) AS doc, 0 AS line) AS place", "if(id % 2 = 0, -1, id % 9000) AS name")
        ranked = _rank(rows, ["name"])
        sizes = [r["count"] for r in ranked.groupBy(F.spark_partition_id()).agg(F.count("*").alias("count"), F.max("place")).collect()]
        assert sum(sizes) == 60_000 and max(sizes) < 30_000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_only_texts_that_lose_lines_are_shuffled(spark):
    """The others stay in the partition that they were read in, however large the tables are."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        text = F.expr("if(id % 10 = 0, 'a\nb\nc', concat('text ', id))")
        docs = spark.range(0, 800, 1, 4).select(F.col("id").alias("doc_id"), text.alias("text"))
        found = drop_repeated_lines(docs).select("doc_id", "n_removed", F.spark_partition_id().alias("part")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(found) == 800 and sum(r.n_removed for r in found) == 3 * 79
    read_in = {}
    for r in found:
        if r.doc_id % 10:
            read_in.setdefault(r.part, set()).add(r.doc_id // 200)
    assert sorted(read_in.values(), key=min) == [{0}, {1}, {2}, {3}]


def test_a_paragraph_on_one_line_stays_once(spark):
    passage, short = " ".join(f"word{i}" for i in range(50)), "a short line"
    texts = [f"first\n{passage}\n{short}", f"{short}\nsecond\n{passage}", passage]
    found = by_id(drop_repeated_lines(documents(spark, texts)))
    assert [found[i].text for i in range(3)] == [texts[0], f"{short}\nsecond", ""]


def test_blank_lines_neither_make_nor_break_a_run(spark):
    texts = ["a\n\nb\nc\nd", "x\na\nb\n \n\nc", "\n\n\n\n", "\n\n\n\n", "\nlast\n"]
    found = by_id(drop_repeated_lines(documents(spark, texts)))
    assert [found[i].text for i in range(5)] == [texts[0], "x", *texts[2:]]
    assert [(found[i].n_lines, found[i].n_removed) for i in range(5)] == [(4, 0), (4, 3), (0, 0), (0, 0), (1, 0)]


def test_odd_rows_repeated_rows_and_clashing_columns(spark):
    copy = "a\nb\nc"
    docs = documents(spark, [*ODD, copy, copy, copy, copy], [*range(6), 9, 9, None, 10]).withColumnRenamed("n_chars", "n_removed")
    docs = docs.withColumnRenamed("source", "gone").withColumnRenamed("lang", "line")
    out = drop_repeated_lines(docs)
    assert out.columns == ["doc_id", "text", "line", "gone", "n_lines", "n_removed"]
    rows = out.collect()
    assert len(rows) == 10
    assert {r.doc_id: r.text for r in rows if r.doc_id is not None and r.doc_id < 6} == dict(enumerate(ODD))
    # The null id comes first in order, so its copy stays; equal rows share their fate.
    assert sorted((str(r.doc_id), r.text) for r in rows if r.doc_id in (9, 10, None)) == [
        ("10", ""), ("9", ""), ("9", ""), ("None", copy)
    ]
    assert drop_repeated_lines(docs.limit(0)).collect() == []


def test_plan_has_no_python(spark):
    plan = drop_repeated_lines(documents(spark, ["a\nb\nc"] * 2))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
