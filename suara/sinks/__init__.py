"""Writers: JSON Lines files with shard, size, compression and naming options."""

from suara.sinks.jsonl import WriteResult, codec_for, write_jsonl, written_files

__all__ = ["WriteResult", "codec_for", "write_jsonl", "written_files"]
