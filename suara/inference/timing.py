"""Clock, sleep and random source used by retries and throttling.

Scoring code never calls ``time`` or ``random`` directly, so tests can pass a
:class:`RecordingTiming` that advances a virtual clock instead of waiting.
"""

from __future__ import annotations

import random
import time


class Timing:
    """Real time."""

    def __init__(self, seed: int | None = None) -> None:
        self._random = random.Random(seed)

    def now(self) -> float:
        return time.monotonic()

    def sleep(self, seconds: float) -> None:
        if seconds > 0:
            time.sleep(seconds)

    def random(self) -> float:
        return self._random.random()


class RecordingTiming(Timing):
    """A virtual clock: ``sleep`` advances it and records the delay, never waits."""

    def __init__(self, seed: int | None = 0, start: float = 0.0) -> None:
        super().__init__(seed)
        self.clock = start
        self.sleeps: list[float] = []

    def now(self) -> float:
        return self.clock

    def sleep(self, seconds: float) -> None:
        self.sleeps.append(seconds)
        self.clock += max(seconds, 0.0)
