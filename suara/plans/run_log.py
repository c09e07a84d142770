"""Record of the runs that wrote an output folder, so that a stopped one can go on.

The record lies beside the output, in ``<output>-runs``::

    000001/run.json     id, number of chunks, chunk columns, staged candidates
    000001/chunk-3      chunk 3 is written and complete
    000001/complete     all chunks are

A chunk counts as done only by its mark, which is made after the write has ended. The
record therefore also holds on stores where a folder does not appear in one step.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from suara.session import checkpoint_dir
from suara.sinks.fs import Files


@dataclass
class Run:
    """One run: ``replaces`` says that it was asked to replace earlier output."""

    folder: str
    id: str
    chunks: int
    by: list[str]
    staging: str
    replaces: bool
    done: set[int] = field(default_factory=set)
    complete: bool = False


class RunLog:
    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.path = f"{output.rstrip('/')}-runs"
        self.files = Files(spark)

    def latest(self) -> Run | None:
        """The newest run, or None."""
        names = sorted(n for n, is_dir, _ in self.files.list(self.path) if is_dir)
        for name in reversed(names):
            folder = f"{self.path}/{name}"
            marks = {n for n, _, _ in self.files.list(folder)}
            if "run.json" in marks:
                done = {int(n.removeprefix("chunk-")) for n in marks if n.startswith("chunk-")}
                state = json.loads(self.files.read_text(f"{folder}/run.json"))
                return Run(folder, **state, done=done, complete="complete" in marks)
        return None

    def begin(self, chunks: int, by: tuple[str, ...], replaces: bool) -> Run:
        """Record a new run; fails if another one has just begun."""
        names = [int(n) for n, is_dir, _ in self.files.list(self.path) if is_dir]
        run_id = uuid.uuid4().hex
        staging = f"{checkpoint_dir(self.spark)}/suara-staging/{run_id}"
        run = Run(f"{self.path}/{max(names, default=0) + 1:06d}", run_id, chunks, list(by), staging, replaces)
        state = {k: v for k, v in asdict(run).items() if k not in ("folder", "done", "complete")}
        self.files.write_text(f"{run.folder}/run.json", json.dumps(state))
        return run

    def mark_chunk(self, run: Run, chunk: int) -> None:
        self.files.write_text(f"{run.folder}/chunk-{chunk}", "")
        run.done.add(chunk)

    def mark_complete(self, run: Run) -> None:
        self.files.write_text(f"{run.folder}/complete", "")
        run.complete = True
