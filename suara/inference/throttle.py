"""Client-side adaptive throttling of model requests.

Before each request, the throttle refuses with probability
``max(0, (requests - K * accepts) / (requests + 1))`` over a sliding window, where
``K`` is the overload ratio (the scheme of Beyer et al., *Site Reliability
Engineering*, 2016, ch. 21). While it refuses, the task waits one delay. A request
counts as accepted unless the service rejected it for load (rate limit or server
error); a permanent error is still an answer. State is per task, and its size does not
grow with the rate of requests: those of a thousandth of the window are counted together.
"""

from __future__ import annotations

import threading
from collections import deque

from suara.inference.timing import Timing

#: Parts of the window that are counted, and expire, as one.
SLOTS = 1000


class AdaptiveThrottle:
    def __init__(
        self,
        timing: Timing,
        delay: float = 5.0,
        window: float = 60.0,
        overload_ratio: float = 2.0,
    ) -> None:
        self.timing = timing
        self.delay = delay
        self.window = window
        self.ratio = overload_ratio
        #: Per slot its begin, requests and accepts.
        self._history: deque[list] = deque()
        self._requests = 0
        self._accepts = 0
        self.throttled_secs = 0.0
        self._lock = threading.Lock()

    def _expire(self, now: float) -> None:
        while self._history and self._history[0][0] <= now - self.window:
            _, requests, accepts = self._history.popleft()
            self._requests -= requests
            self._accepts -= accepts

    def probability(self) -> float:
        with self._lock:
            self._expire(self.timing.now())
            p = (self._requests - self.ratio * self._accepts) / (self._requests + 1)
        return max(0.0, p)

    def wait(self) -> float:
        """Wait while the throttle refuses; return the seconds waited."""
        waited = 0.0
        while self.timing.random() < self.probability():
            self.timing.sleep(self.delay)
            waited += self.delay
        self.throttled_secs += waited
        return waited

    def record(self, accepted: bool) -> None:
        with self._lock:
            now = self.timing.now()
            if not self._history or now - self._history[-1][0] >= self.window / SLOTS:
                self._history.append([now, 0, 0])
            self._history[-1][1] += 1
            self._history[-1][2] += accepted
            self._requests += 1
            self._accepts += accepted
