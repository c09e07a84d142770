"""Write rows as JSON Lines: one JSON object and a newline per row.

Nulls are always written (``"score":null``), keys follow the column order, and
files are UTF-8 (or pure ASCII with ``ascii_only``). The options mirror a sharded
file sink:

* ``num_shards``: a fixed number of shards; 0 lets Spark choose. A shard without rows
  has a file only if files are named by ``shard_template``.
* ``max_records``: start a new file after that many records.
* ``max_bytes``: start a new file when the next record would pass that many
  uncompressed bytes; a record longer than the cap gets a file of its own.
* ``compression``: ``gzip``, ``bzip2``, ``deflate``, ``none`` or ``auto`` (taken
  from the suffix: ``.gz``, ``.bz2``, ``.deflate``; otherwise none).
* ``suffix`` and ``shard_template``: file names ``<prefix><template><suffix>``,
  where the template's ``S`` run is the shard number and ``N`` run the shard count,
  zero-padded (default ``-SSSSS-of-NNNNN``). Files are renamed after the write is
  committed; without a template Spark's own part names are kept.
* ``skip_if_empty``: leave nothing for an empty input, which is computed once.

An existing non-empty folder is an error unless ``overwrite``.
"""

from __future__ import annotations

import bz2
import gzip
import re
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from suara.schemas import CANDIDATE_COLUMNS
from suara.sinks.fs import Files

CODEC_SUFFIXES = {".gz": "gzip", ".bz2": "bzip2", ".deflate": "deflate"}
CODEC_EXTENSIONS = {"gzip": ".gz", "bzip2": ".bz2", "deflate": ".deflate", None: ""}
#: A file without records, as each codec writes it.
EMPTY = {"gzip": gzip.compress(b"", mtime=0), "bzip2": bz2.compress(b""), "deflate": zlib.compress(b""), None: b""}
DEFAULT_TEMPLATE = "-SSSSS-of-NNNNN"
SHARD = "shard"
#: Byte caps up to which a task holds a whole file at once. Larger files are written line by
#: line, each in a folder of its own first, which takes far longer for many files.
HELD_BYTES = 8 << 20
#: Renames that are under way at once.
RENAMES = 16


@dataclass
class WriteResult:
    path: str
    files: list[str] = field(default_factory=list)


def codec_for(compression: str, suffix: str) -> str | None:
    """The codec to use: explicit, or picked from the file suffix for ``auto``."""
    if compression == "auto":
        for ending, codec in CODEC_SUFFIXES.items():
            if suffix.endswith(ending):
                return codec
        return None
    if compression in (None, "none", "uncompressed"):
        return None
    if compression not in CODEC_EXTENSIONS:
        raise ValueError(f"unknown compression {compression!r}")
    return compression


def _json_options(ascii_only: bool) -> dict[str, str]:
    opts = {"ignoreNullFields": "false"}
    if ascii_only:
        opts["writeNonAsciiCharacterAsCodePoint"] = "true"
    return opts


def shard_name(template: str, index: int, total: int) -> str:
    """Fill the ``S`` and ``N`` runs of a shard template, zero-padded to their width."""
    out = re.sub(r"S+", lambda m: str(index).zfill(len(m.group(0))), template, count=1)
    return re.sub(r"N+", lambda m: str(total).zfill(len(m.group(0))), out, count=1)


def _byte_capped_shards(cap: int):
    """Per task: number the output lines' files so each stays within ``cap`` bytes."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        shard, used = 0, 0
        for batch in batches:
            lines = batch.column(0)
            sizes = pc.binary_length(lines.cast(pa.binary())).to_pylist()
            ids = []
            for size in sizes:
                need = size + 1
                if used and used + need > cap:
                    shard, used = shard + 1, 0
                used += need
                ids.append(f"{part:05d}-{shard:05d}")
            yield pa.RecordBatch.from_arrays([lines, pa.array(ids, pa.string())], names=["value", SHARD])

    return assign


def _whole_files(cap: int, max_records: int | None):
    """Per task: join output lines to the contents of files that each stay within ``cap`` bytes."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines, used = [], 0
        for batch in batches:
            sizes = pc.binary_length(batch.column(0)).to_pylist()
            for line, size in zip(batch.column(0).to_pylist(), sizes):
                if lines and (used + size + 1 > cap or len(lines) == max_records):
                    yield pa.RecordBatch.from_arrays([pa.array(["\n".join(lines)], pa.string())], names=["value"])
                    lines, used = [], 0
                lines.append(line)
                used += size + 1
        if lines:
            yield pa.RecordBatch.from_arrays([pa.array(["\n".join(lines)], pa.string())], names=["value"])

    return join


def _check_target(files: Files, path: str, overwrite: bool) -> str:
    if overwrite:
        return "overwrite"
    if files.exists(path):
        if files.list(path):
            raise FileExistsError(f"output folder {path} exists and is not empty")
        return "append"
    return "errorifexists"


def write_jsonl(
    df: DataFrame,
    path: str,
    suffix: str = ".json",
    num_shards: int = 0,
    max_records: int | None = None,
    max_bytes: int | None = None,
    compression: str = "auto",
    shard_template: str | None = None,
    skip_if_empty: bool = False,
    ascii_only: bool = False,
    overwrite: bool = False,
) -> WriteResult:
    """Write ``df`` under the folder ``path``; returns the data files written."""
    spark = df.sparkSession
    files = Files(spark)
    mode = _check_target(files, path, overwrite)
    makes_folder = not files.exists(path)
    # Counted as it is written: asking first whether a frame is empty would compute it twice.
    written = Observation()
    if skip_if_empty:
        df = df.observe(written, F.count(F.lit(1)).alias("records"))
    codec = codec_for(compression, suffix)
    opts = _json_options(ascii_only)
    if num_shards and num_shards > 0:
        # By the input's columns, not by turns: a task that is repeated after a loss, with new
        # answers of a model, then still puts each row into the same shard.
        df = df.repartition(num_shards, *([c for c in CANDIDATE_COLUMNS if c in df.columns] or df.columns))

    in_folders = bool(max_bytes) and max_bytes > HELD_BYTES
    if max_bytes:
        df = df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]), opts).alias("value"))
    if max_bytes and not in_folders:
        contents = df.mapInArrow(_whole_files(max_bytes, max_records), "value string")
        contents.write.mode(mode).option("compression", codec or "none").option("maxRecordsPerFile", 1).text(path)
        sources = []
        for name, is_dir, size in files.visible(path):
            if size <= len(EMPTY[codec]):
                # Spark writes a file even if there are no rows at all.
                files.delete_own(f"{path}/{name}")
            elif not is_dir:
                sources.append((f"{path}/{name}", name))
        sources.sort(key=lambda source: _place(source[1]))
    elif in_folders:
        lines = df.mapInArrow(
            _byte_capped_shards(max_bytes),
            T.StructType([T.StructField("value", T.StringType()), T.StructField(SHARD, T.StringType())]),
        )
        writer = lines.write.mode(mode).partitionBy(SHARD).option("compression", codec or "none")
        if max_records:
            writer = writer.option("maxRecordsPerFile", max_records)
        writer.text(path)
        sources = _shard_files(files, path)
    else:
        writer = df.write.mode(mode).options(**opts).option("compression", codec or "none")
        if max_records:
            writer = writer.option("maxRecordsPerFile", max_records)
        writer.json(path)
        sources = [
            (f"{path}/{n}", n) for n, is_dir, _ in sorted(files.visible(path)) if not is_dir
        ]

    if skip_if_empty and not written.get["records"]:
        for made in [path] if makes_folder else [source for source, _ in sources]:
            files.delete_own(made)
        return WriteResult(path, [])
    ext = CODEC_EXTENSIONS[codec]
    final_suffix = suffix if suffix.endswith(ext) else suffix + ext
    needs_names = shard_template is not None or max_bytes or final_suffix != ".json" + ext
    if needs_names:
        if shard_template is not None and not (max_bytes or max_records):
            # Spark writes no file for an empty shard; the name scheme promises one.
            for i in range(len(sources), num_shards):
                name = f"part-empty-{i:05d}"
                files.write_bytes(f"{path}/{name}", EMPTY[codec])
                sources.append((f"{path}/{name}", name))
        names = _rename(files, path, sources, final_suffix, shard_template)
    else:
        names = [n for _, n in sources]
    if in_folders:
        for folder in {src.rsplit("/", 1)[0] for src, _ in sources}:
            files.delete_own(folder)
    return WriteResult(path, names)


def _shard_files(files: Files, path: str) -> list[tuple[str, str]]:
    """Data files of the ``shard=<tag>`` folders as (path, ``<tag>-<name>``), in order."""
    out = []
    for src in files.glob(f"{path}/{SHARD}=*/[!_.]*"):
        folder, name = src.rsplit("/", 1)
        tag = folder.rsplit("/", 1)[1].split("=", 1)[1]
        out.append((src, f"{tag}-{name}"))
    return sorted(out, key=lambda item: item[1])


def _place(name: str) -> tuple[str, int]:
    """Sort key of Spark's part names, which end in ``-c<number of the task's file>``."""
    task, _, number = name.split(".", 1)[0].rpartition("-c")
    return task, int(number)


def _rename(
    files: Files, path: str, sources: list[tuple[str, str]], suffix: str, template: str | None
) -> list[str]:
    """Move each (path, name) to ``path/<final name>`` in one rename; returns the names."""
    base = path.rstrip("/").rsplit("/", 1)[-1]
    total = len(sources)
    out, moves = [], []
    for i, (src, name) in enumerate(sources):
        if template is not None:
            new = f"{base}{shard_name(template, i, total)}{suffix}"
        else:
            new = f"{name.split('.', 1)[0]}{suffix}"
        if src != f"{path}/{new}":
            moves.append((src, f"{path}/{new}"))
        out.append(new)
    with ThreadPoolExecutor(RENAMES) as pool:
        for _ in pool.map(lambda move: files.rename(*move), moves):
            pass
    return out


def written_files(spark, path: str, with_bytes: bool = False) -> DataFrame:
    """One row per data file under ``path``: file_name, records and optionally bytes.

    Records are counted by Spark reading the files (compressed ones are decoded by
    their extension), sizes and names come from the folder's listing, so that files without
    records are there too.
    """
    listed = [(n, size) for n, is_dir, size in Files(spark).visible(path) if not is_dir]
    names = spark.createDataFrame(listed, "file_name string, bytes bigint")
    lines = spark.read.text(path).groupBy(F.col("_metadata.file_name").alias("file_name")).agg(F.count("*").alias("records"))
    out = names.join(lines, "file_name", "left").withColumn("records", F.coalesce("records", F.lit(0)))
    return out.select("file_name", "records", *(["bytes"] if with_bytes else []))
