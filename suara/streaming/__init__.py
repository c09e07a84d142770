"""Structured Streaming versions of selection, daily volumes and scoring.

All three keep their progress in a checkpoint folder and resume from it; the
per-key state (which candidates were already seen) lives in Spark's state store,
so it is spread over the shuffle partitions and survives restarts.
"""

from suara.streaming.candidates import stream_candidates
from suara.streaming.scoring import stream_scores
from suara.streaming.volume import stream_daily_volume

__all__ = ["stream_candidates", "stream_daily_volume", "stream_scores"]
