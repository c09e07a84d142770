"""Scalar pieces against plain-Python versions on generated values."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from suara.functions.dates import utc_date
from suara.functions.prompts import Template, render
from suara.inference.runner import _rebatch, coerce
from suara.sinks.jsonl import shard_name

EPOCH = dt.date(1970, 1, 1)
texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-10**10, 10**10)), min_size=1, max_size=30))
def test_utc_date_is_floor_division(spark, seconds):
    df = spark.createDataFrame([(s,) for s in seconds], "s bigint")
    got = [r.d for r in df.select(utc_date("s").alias("d")).collect()]
    want = [None if s is None else EPOCH + dt.timedelta(days=s // 86400) for s in seconds]
    assert got == want


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), texts), st.one_of(st.none(), texts)), min_size=1, max_size=20))
def test_render_equals_python_format(spark, rows):
    template = 'Classify toward "{entity}": {text}'
    df = spark.createDataFrame(rows, "text string, entity string")
    got = [r.p for r in df.select(render(template, {"text": "text", "entity": "entity"}).alias("p")).collect()]
    want = [Template(template).format(text="None" if t is None else t, entity="None" if e is None else e) for t, e in rows]
    assert got == want


@given(st.one_of(st.none(), st.booleans(), st.integers(), st.floats(allow_nan=True), texts))
def test_coerce_to_double(value):
    got = coerce(value, T.DoubleType())
    if value is None or isinstance(value, bool):
        assert got is None
    elif isinstance(value, str):
        try:
            parsed = float(value.strip())
        except ValueError:
            assert got is None
        else:
            assert got == parsed if math.isfinite(parsed) else got is None
    else:
        assert got == float(value) if math.isfinite(float(value)) else got is None


@given(st.lists(st.integers(0, 50), max_size=12), st.integers(1, 20))
def test_rebatch_keeps_rows_and_bounds(sizes, size):
    import pyarrow as pa

    batches, start = [], 0
    for n in sizes:
        batches.append(pa.RecordBatch.from_arrays([pa.array(range(start, start + n))], names=["x"]))
        start += n
    tables = list(_rebatch(iter(batches), size))
    values = [v for t in tables for v in t.column("x").to_pylist()]
    assert values == list(range(start))
    assert all(t.num_rows == size for t in tables[:-1])
    assert all(0 < t.num_rows <= size for t in tables)


@given(st.integers(0, 99999), st.integers(1, 99999))
def test_shard_name(index, total):
    assert shard_name("-SSSSS-of-NNNNN", index, total) == f"-{index:05d}-of-{total:05d}"


def test_utc_date_column_argument(spark):
    df = spark.createDataFrame([(86399,), (86400,)], "s bigint")
    assert [r.d for r in df.select(utc_date(F.col("s")).alias("d")).collect()] == [EPOCH, EPOCH + dt.timedelta(days=1)]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(texts, st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=4)),
                min_size=1, max_size=20))
def test_literal_mention_is_lowercase_containment(spark, rows):
    from suara.functions.text import mentions_literal

    df = spark.createDataFrame(rows, "text string, entity string")
    got = [r.m for r in df.select(mentions_literal("text", "entity").alias("m")).collect()]
    assert got == [e.lower() in t.lower() for t, e in rows]
