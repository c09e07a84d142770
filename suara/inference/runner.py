"""Run model calls for each row of a DataFrame, on the executors.

The rows stay in Arrow end to end (``mapInArrow``), so input columns pass through
unchanged, 64-bit ids included, and only the prompt crosses into Python objects.
Each task makes one client, one throttle and optionally a thread pool, re-slices
the incoming Arrow batches into batches of at most ``policy.max_batch`` rows, and
runs every row's calls in order: a failed call stops that row's later calls of the same
chain. With several requests in flight, the next batch starts before the slowest row of
the last one has ended.

Spark reruns this function whenever the plan is recomputed (a second action, a
retried task), and every rerun calls the model again. Jobs therefore write or
checkpoint the scored rows once and read them back.
"""

from __future__ import annotations

import logging
import math
import re
import sys
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from suara.functions.prompts import Template
from suara.inference.client import (
    RETRYABLE,
    Declaration,
    ModelCallFailed,
    ModelClient,
    PermanentError,
    Request,
    function_schema,
)
from suara.inference.policy import FAIL, InferencePolicy
from suara.inference.throttle import AdaptiveThrottle
from suara.inference.timing import Timing

log = logging.getLogger("suara.inference")

ROW_KEY = "_row_key"
METRICS = "_inference"

GENERATE = "generate"
EXTRACT = "extract"


@dataclass(frozen=True)
class ModelCall:
    """One model request per row.

    The prompt comes from ``prompt_column``, or from ``template`` filled with the
    previous call's reply as ``{reply}``. A ``generate`` call writes its reply to
    ``output``; an ``extract`` call offers ``declaration`` and writes one column per field of
    it, named with ``prefix``. A null prompt skips the call and leaves its outputs null.

    Calls of different ``chain`` know nothing of each other: neither replies nor failures of
    one reach the other.
    """

    name: str
    kind: str
    prompt_column: str | None = None
    template: str | None = None
    output: str | None = None
    declaration: Declaration | None = None
    prefix: str = ""
    chain: str = ""

    def output_fields(self) -> list[T.StructField]:
        if self.kind == GENERATE:
            return [] if self.output is None else [T.StructField(self.output, T.StringType())]
        return [T.StructField(self.prefix + f.name, f.dataType) for f in self.declaration.fields]


def metrics_type(calls: Sequence[ModelCall]) -> T.StructType:
    """Per-row counters: attempts per call, seconds throttled, whether a call failed."""
    fields = [T.StructField(f"{c.name}_attempts", T.IntegerType()) for c in calls]
    fields += [
        T.StructField("throttled_secs", T.DoubleType()),
        T.StructField("failed", T.BooleanType()),
    ]
    return T.StructType(fields)


def row_key(columns: Sequence[str]):
    """A stable hexadecimal id of a row's key columns, null flags included."""
    return F.hex(F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in columns]))


_WHOLE = re.compile(r"[+-]?[0-9]{1,300}")

_ARROW = {
    T.StringType: pa.string(),
    T.DoubleType: pa.float64(),
    T.FloatType: pa.float32(),
    T.IntegerType: pa.int32(),
    T.LongType: pa.int64(),
    T.BooleanType: pa.bool_(),
}


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    return _ARROW[type(dt)]


def coerce(value: Any, dt: T.DataType) -> Any:
    """An extracted value as ``dt``, or None when it is absent or not of that kind."""
    if value is None:
        return None
    if isinstance(dt, T.StringType):
        return value if isinstance(value, str) else None
    if isinstance(dt, T.BooleanType):
        return value if isinstance(value, bool) else None
    if isinstance(value, bool):
        return None
    if isinstance(value, str):
        try:
            # Whole numbers may have more digits than a float keeps.
            value = int(value) if _WHOLE.fullmatch(value.strip()) else float(value.strip())
        except ValueError:
            return None
    if not isinstance(value, (int, float)) or not -math.inf < value < math.inf:
        return None
    if isinstance(dt, (T.IntegerType, T.LongType)):
        bits = 31 if isinstance(dt, T.IntegerType) else 63
        return int(value) if value == int(value) and -(1 << bits) <= value < 1 << bits else None
    return float(value) if abs(value) <= sys.float_info.max else None


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup incoming batches into tables of exactly ``size`` rows, the last shorter."""
    pending: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        pending.append(batch)
        count += batch.num_rows
        while count >= size:
            table = pa.Table.from_batches(pending)
            yield table.slice(0, size)
            rest = table.slice(size)
            pending = rest.to_batches() if rest.num_rows else []
            count -= size
    if count:
        yield pa.Table.from_batches(pending)


class _Task:
    """Per-task state: client, throttle, timing; scores one row at a time."""

    def __init__(self, calls, client: ModelClient, policy: InferencePolicy) -> None:
        self.calls = calls
        self.client = client
        self.policy = policy
        self.timing = policy.timing or Timing()
        self.throttle = AdaptiveThrottle(
            self.timing, policy.throttle_delay, policy.throttle_window, policy.overload_ratio
        )
        self.schemas = {
            c.name: function_schema(c.declaration.fields) for c in calls if c.kind == EXTRACT
        }
        self.templates = {c.name: Template(c.template) for c in calls if c.template is not None}

    def send(self, call: ModelCall, prompt: str, key: str, before: int):
        """One request with its retries: (answer, attempts, error, seconds throttled).

        ``before`` attempts were made in earlier runs.
        """
        policy, timing = self.policy, self.timing
        attempt, waited = 0, 0.0
        while True:
            waited += self.throttle.wait()
            request = Request(
                prompt=prompt,
                call=call.name,
                attempt=before + attempt,
                row_key=key,
                temperature=policy.temperature,
                options=policy.request_options,
                schema=self.schemas.get(call.name),
                function=call.declaration and call.declaration.name,
                description=call.declaration and call.declaration.description,
            )
            try:
                if call.kind == GENERATE:
                    answer = self.client.generate(request)
                    if not isinstance(answer, str):
                        raise PermanentError("the reply holds no text")
                else:
                    answer = self.client.extract(request)
                    if answer is None:
                        raise PermanentError("the reply holds no function call")
            except RETRYABLE as err:
                self.throttle.record(False)
                if attempt >= policy.retries:
                    return None, attempt + 1, err, waited
                timing.sleep(policy.backoff(attempt, timing.random()))
                attempt += 1
                continue
            except Exception as err:
                self.throttle.record(True)
                return None, attempt + 1, err, waited
            self.throttle.record(True)
            return answer, attempt + 1, None, waited

    def score(self, prompts: dict[str, Any], key: str, earlier: dict | None = None) -> tuple[dict, str | None, list, float]:
        out: dict[str, Any] = {}
        attempts: list[int] = []
        throttled = 0.0
        errors: dict[str, str] = {}
        replies: dict[str, str | None] = {}
        for call in self.calls:
            before = (earlier or {}).get(f"{call.name}_attempts") or 0
            reply = replies.get(call.chain)
            if call.chain in errors:
                attempts.append(before)
                continue
            if call.prompt_column is not None:
                prompt = prompts[call.prompt_column]
            else:
                prompt = None if reply is None else self.templates[call.name].format(reply=reply)
            if prompt is None:
                attempts.append(before)
                replies[call.chain] = None
                continue
            answer, n, err, waited = self.send(call, prompt, key, before)
            attempts.append(before + n)
            throttled += waited
            if err is not None:
                errors[call.chain] = error = f"{call.name}: {type(err).__name__}: {err}"
                if self.policy.on_error == FAIL:
                    log.error(
                        "model request %r failed for row %s after %d attempts: %s",
                        call.name, key, n, err,
                    )
                    raise ModelCallFailed(f"row {key}: {error}") from err
                continue
            if call.kind == GENERATE:
                replies[call.chain] = answer
                if call.output is not None:
                    out[call.output] = answer
            else:
                for f in call.declaration.fields:
                    out[call.prefix + f.name] = coerce(answer.get(f.name), f.dataType)
        return out, "; ".join(errors.values()) or None, attempts, throttled


def deal_out(df: DataFrame, policy: InferencePolicy, key_columns: Sequence[str]) -> DataFrame:
    """``df`` with each row's key, in the tasks that are to score it.

    With ``policy.partitions`` the rows are hash-partitioned on that key into that many tasks,
    which spreads a skewed input evenly and caps concurrent requests. Prompts are best added
    afterwards, so that only their parts are shuffled.
    """
    key = row_key(key_columns)
    return (df.repartition(policy.partitions, key) if policy.partitions else df).withColumn(ROW_KEY, key)


def run_model_calls(
    df: DataFrame,
    calls: Sequence[ModelCall],
    client_factory: Callable[[], ModelClient],
    policy: InferencePolicy,
    key_columns: Sequence[str],
    error_column: str | None = "error",
    attempts_column: str | None = "attempts",
    metrics_column: str | None = METRICS,
) -> DataFrame:
    """Append each call's outputs, plus error, attempts and metrics columns, to ``df``.

    ``key_columns`` identify a row for logs and request ids. The rows are first dealt out to
    the scoring tasks, unless :func:`deal_out` has done so before.

    An input column ``_inference`` holds the counters of an earlier run over the same rows.
    Attempts then go on from there, and the new counters replace it.
    """
    keyed = df if ROW_KEY in df.columns else deal_out(df, policy, key_columns)

    new_fields: list[T.StructField] = []
    for call in calls:
        new_fields += call.output_fields()
    new_fields.append(T.StructField("_error", T.StringType()))
    new_fields.append(T.StructField("_attempts", T.IntegerType()))
    mtype = metrics_type(calls)
    new_fields.append(T.StructField("_metrics", mtype))
    out_schema = T.StructType(list(keyed.schema.fields) + new_fields)
    arrow_types = [_arrow_type(f.dataType) for f in new_fields]
    prompt_columns = sorted({c.prompt_column for c in calls if c.prompt_column})
    calls = tuple(calls)
    counted = METRICS in df.columns

    def finished(table: pa.Table, results: list) -> Iterator[pa.RecordBatch]:
        """The rows of a batch with what their calls gave."""
        columns: list[list[Any]] = [[] for _ in new_fields]
        for out, error, attempts, throttled in results:
            counters = {f"{c.name}_attempts": a for c, a in zip(calls, attempts)}
            counters |= {"throttled_secs": throttled, "failed": error is not None}
            values = [out.get(f.name) for call in calls for f in call.output_fields()]
            for column, value in zip(columns, [*values, error, sum(attempts), counters]):
                column.append(value)
        arrays = list(table.columns) + [pa.array(values, type=t) for values, t in zip(columns, arrow_types)]
        schema = pa.schema(list(table.schema) + [pa.field(f.name, t) for f, t in zip(new_fields, arrow_types)])
        yield from pa.Table.from_arrays(arrays, schema=schema).to_batches()

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = _Task(calls, client_factory(), policy)
        pool = ThreadPoolExecutor(policy.concurrency) if policy.concurrency > 1 else None
        try:
            waiting: deque = deque()
            for table in _rebatch(batches, policy.max_batch):
                keys = table.column(ROW_KEY).to_pylist()
                prompts = {c: table.column(c).to_pylist() for c in prompt_columns}
                earlier = table.column(METRICS).to_pylist() if counted else [None] * table.num_rows
                rows = [({c: prompts[c][i] for c in prompt_columns}, keys[i], earlier[i]) for i in range(table.num_rows)]
                if pool is None:
                    yield from finished(table, [task.score(*row) for row in rows])
                    continue
                waiting.append((table, [pool.submit(task.score, *row) for row in rows]))
                if len(waiting) > 1:
                    table, results = waiting.popleft()
                    yield from finished(table, [r.result() for r in results])
            for table, results in waiting:
                yield from finished(table, [r.result() for r in results])
        finally:
            if pool is not None:
                pool.shutdown(wait=False, cancel_futures=True)
            close = getattr(task.client, "close", None)
            if callable(close):
                close()

    scored = keyed.mapInArrow(score_partition, out_schema)
    keep = [F.col(c) for c in df.columns if c not in (METRICS, ROW_KEY)]
    keep += [F.col(f.name) for call in calls for f in call.output_fields()]
    if error_column:
        keep.append(F.col("_error").alias(error_column))
    if attempts_column:
        keep.append(F.col("_attempts").alias(attempts_column))
    if metrics_column:
        keep.append(F.col("_metrics").alias(metrics_column))
    return scored.select(*keep)
