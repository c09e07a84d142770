"""JSON Lines writer options and the quarantining reader, checked on the written files."""

import bz2
import gzip
import json
import os
import zlib

import pytest

from suara.schemas import scored_schema
from suara.sinks import jsonl
from suara.sinks.jsonl import shard_name, write_jsonl
from suara.sources.jsonl import read_jsonl

ROWS = [
    ("1", "line\nbreak\tand tab", "Acme", None, "s", "u1", "positif", 0.5),
    ("2", "emoji \U0001F600 and é", None, "k", "s", None, "netral", None),
    ("3", "", "Acme", "k", "s", "u3", "inference_error", None),
] + [(str(i), f"made-up text {i} " + "x" * (i % 50), "Acme", "k", "s", f"u{i}", "negatif", -0.25) for i in range(4, 60)]


@pytest.fixture()
def scored(spark):
    return spark.createDataFrame(ROWS, scored_schema())


def data_files(path):
    return sorted(n for n in os.listdir(path) if not n.startswith(("_", ".")))


def lines_of(path, opener=open):
    out = []
    for name in data_files(path):
        with opener(os.path.join(path, name), "rt", encoding="utf-8") as fh:
            out += fh.read().splitlines()
    return out


def read_rows(spark, path):
    return sorted(tuple(r) for r in spark.read.schema(scored_schema()).json(path).collect())


def test_round_trip_keeps_nulls_order_and_text(spark, scored, scratch):
    path = f"{scratch}/out"
    write_jsonl(scored, path)
    lines = lines_of(path)
    assert len(lines) == len(ROWS) and all(lines)
    first = json.loads(lines[0])
    assert list(first) == ["post_id", "text", "entity", "keyword", "search_term", "author_id", "sentiment", "score"]
    assert any('"keyword":null' in line for line in lines)
    assert read_rows(spark, path) == sorted(ROWS)


def test_existing_output_fails_unless_overwrite(spark, scored, scratch):
    path = f"{scratch}/out"
    write_jsonl(scored, path)
    with pytest.raises(FileExistsError):
        write_jsonl(scored, path)
    write_jsonl(scored, path, overwrite=True)
    assert read_rows(spark, path) == sorted(ROWS)


def test_empty_input_does_not_fail(spark, scored, scratch):
    empty = scored.limit(0)
    write_jsonl(empty, f"{scratch}/a")
    assert lines_of(f"{scratch}/a") == []
    result = write_jsonl(empty, f"{scratch}/b", skip_if_empty=True)
    assert result.files == [] and not os.path.exists(f"{scratch}/b")


def test_shards(spark, scored, scratch):
    result = write_jsonl(scored, f"{scratch}/s", num_shards=4)
    assert 1 <= len(result.files) <= 4
    many = write_jsonl(scored.limit(3), f"{scratch}/m", num_shards=10)
    assert len(many.files) <= 3 and len(lines_of(f"{scratch}/m")) == 3


def test_max_records(spark, scored, scratch):
    write_jsonl(scored.coalesce(1), f"{scratch}/r", max_records=10)
    counts = [len(lines_of_file(f"{scratch}/r", n)) for n in data_files(f"{scratch}/r")]
    assert sum(counts) == len(ROWS) and max(counts) <= 10 and min(counts) >= 1


def lines_of_file(path, name):
    with open(os.path.join(path, name), encoding="utf-8") as fh:
        return fh.read().splitlines()


@pytest.mark.parametrize("cap", [200, 1000])
def test_max_bytes_is_a_soft_cap(spark, scored, scratch, cap):
    big = spark.createDataFrame([("big", "y" * 3000, "Acme", "k", "s", "u", "netral", 0.0)], scored_schema())
    rows = scored.unionByName(big).coalesce(2)
    path = f"{scratch}/b{cap}"
    write_jsonl(rows, path, max_bytes=cap)
    total = 0
    for name in data_files(path):
        size = os.path.getsize(os.path.join(path, name))
        lines = lines_of_file(path, name)
        assert lines, "no file is empty"
        last = len(lines[-1].encode("utf-8")) + 1
        assert size <= cap or len(lines) == 1
        assert size - last < cap
        total += len(lines)
    assert total == len(ROWS) + 1
    assert read_rows(spark, path) == sorted(ROWS + [("big", "y" * 3000, "Acme", "k", "s", "u", "netral", 0.0)])


def test_small_files_need_no_folders_of_their_own(spark, scored, scratch, monkeypatch):
    deleted = []
    monkeypatch.setattr(jsonl.Files, "delete_own", lambda files, path: deleted.append(path))
    write_jsonl(scored.coalesce(1), f"{scratch}/out", max_bytes=200, max_records=1, shard_template="-SSS")
    assert deleted == []
    names = data_files(f"{scratch}/out")
    assert names == [f"out-{i:03d}.json" for i in range(len(ROWS))]
    assert [json.loads(lines_of_file(f"{scratch}/out", n)[0])["post_id"] for n in names] == [r[0] for r in ROWS]


@pytest.mark.parametrize("held", [0, 1 << 20])
def test_byte_cap_of_large_and_small_files(spark, scored, scratch, monkeypatch, held):
    monkeypatch.setattr(jsonl, "HELD_BYTES", held)
    write_jsonl(scored, f"{scratch}/out", max_bytes=1000)
    write_jsonl(scored.limit(0), f"{scratch}/none", max_bytes=1000)
    assert read_rows(spark, f"{scratch}/out") == sorted(ROWS)
    assert max(os.path.getsize(f"{scratch}/out/{n}") for n in data_files(f"{scratch}/out")) <= 1000
    assert data_files(f"{scratch}/none") == []


@pytest.mark.parametrize(
    "codec,suffix,opener,ext",
    [("gzip", ".json", gzip.open, ".gz"), ("bzip2", ".json", bz2.open, ".bz2"), ("auto", ".json.gz", gzip.open, ".gz")],
)
def test_compression(spark, scored, scratch, codec, suffix, opener, ext):
    path = f"{scratch}/c"
    write_jsonl(scored, path, compression=codec, suffix=suffix)
    assert all(n.endswith(ext) for n in data_files(path))
    assert len(lines_of(path, opener)) == len(ROWS)
    assert read_rows(spark, path) == sorted(ROWS)


def test_deflate_streams(spark, scored, scratch):
    path = f"{scratch}/d"
    write_jsonl(scored, path, compression="deflate")
    text = b"".join(zlib.decompress(open(os.path.join(path, n), "rb").read()) for n in data_files(path))
    assert len(text.decode("utf-8").splitlines()) == len(ROWS)


def test_named_shards(spark, scored, scratch):
    prefix = f"{scratch}/twitter/alt/inference"
    result = write_jsonl(scored, prefix, num_shards=3, shard_template="-SSSSS-of-NNNNN")
    assert result.files == [f"inference-0000{i}-of-00003.json" for i in range(3)]
    assert data_files(prefix) == result.files
    assert read_rows(spark, prefix) == sorted(ROWS)
    assert shard_name("-SS-of-NNN", 4, 12) == "-04-of-012"


def test_ascii_only(spark, scored, scratch):
    path = f"{scratch}/a"
    write_jsonl(scored, path, ascii_only=True)
    for name in data_files(path):
        assert all(b < 128 for b in open(os.path.join(path, name), "rb").read())
    assert read_rows(spark, path) == sorted(ROWS)


def test_reader_quarantines_bad_lines(spark, scored, scratch):
    path = f"{scratch}/q"
    write_jsonl(scored, path)
    # Made-up bad lines: not JSON, an array, a non-numeric score.
    with open(f"{path}/bad.json", "w") as fh:
        fh.write('not json\n[1, 2]\n{"post_id": "z", "score": "high"}\n')
    result = read_jsonl(spark, path, quarantine_path=f"{scratch}/bad")
    assert sorted(tuple(r) for r in result.rows.collect()) == sorted(ROWS)
    assert spark.read.json(f"{scratch}/bad").count() == 3
    assert sorted(r.raw_line for r in result.quarantine.collect()) == sorted(
        ['not json', '[1, 2]', '{"post_id": "z", "score": "high"}']
    )


def test_named_shards_without_rows_have_a_file_too(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n long, text string")
    for suffix in (".json", ".json.gz"):
        path = f"{scratch}/{suffix.count('.')}/inference"
        names = write_jsonl(rows, path, suffix=suffix, num_shards=5, shard_template="-SSSSS-of-NNNNN").files
        assert names == [f"inference-{i:05d}-of-00005{suffix}" for i in range(5)]
        assert spark.read.json(path).count() == 2


def test_skip_if_empty_computes_the_input_once(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(100).mapInArrow(watched, "id long")
    assert write_jsonl(rows, f"{scratch}/some", skip_if_empty=True).files and seen.value == 100
    assert write_jsonl(rows.where("id < 0"), f"{scratch}/none", skip_if_empty=True).files == []
