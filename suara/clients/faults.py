"""Client wrappers for testing failure handling: injected errors and request counts.

All of them wrap a client factory and are factories themselves, so they can be
passed wherever a factory is expected and shipped to executors.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable
from typing import Any

from suara.inference.client import ModelClient, RateLimitError, Request, ServerError

_KINDS = {"rate_limit": RateLimitError, "server": ServerError}


class _Wrapped:
    def __init__(self, inner: ModelClient, before: Callable[[Request], None]) -> None:
        self.inner = inner
        self.before = before

    def generate(self, request: Request) -> str:
        self.before(request)
        return self.inner.generate(request)

    def extract(self, request: Request):
        self.before(request)
        return self.inner.extract(request)


class FlakyClient:
    """Fails the first ``k`` attempts of every request with a retryable error.

    Attempts are counted by the request's own attempt number, so each row and call
    fails ``k`` times, over several runs too if these hand on their counters.
    """

    def __init__(self, factory: Callable[[], ModelClient], k: int, kind: str = "rate_limit") -> None:
        self.factory = factory
        self.k = k
        self.error = _KINDS[kind]

    def __call__(self) -> ModelClient:
        def before(request: Request) -> None:
            if request.attempt < self.k:
                raise self.error(f"injected failure {request.attempt + 1} of {self.k}")

        return _Wrapped(self.factory(), before)


class CountingClient:
    """Appends one line per request (call and prompt digest) to a file in ``folder``.

    Every task writes its own file, so counts can be summed after the job without
    relying on accumulators, which miss work done under some actions.
    """

    def __init__(self, factory: Callable[[], ModelClient], folder: str) -> None:
        self.factory = factory
        self.folder = folder

    def __call__(self) -> ModelClient:
        os.makedirs(self.folder, exist_ok=True)
        path = os.path.join(self.folder, f"requests-{uuid.uuid4().hex}.log")

        def before(request: Request) -> None:
            digest = hashlib.md5(request.prompt.encode("utf-8")).hexdigest()
            with open(path, "a", encoding="utf-8") as fh:
                fh.write(f"{request.call}\t{request.attempt}\t{digest}\n")

        return _Wrapped(self.factory(), before)

    def requests(self) -> list[tuple[str, int, str]]:
        """All requests logged so far, as (call, attempt, prompt digest)."""
        out: list[tuple[str, int, str]] = []
        if not os.path.isdir(self.folder):
            return out
        for name in sorted(os.listdir(self.folder)):
            with open(os.path.join(self.folder, name), encoding="utf-8") as fh:
                for line in fh:
                    call, attempt, digest = line.rstrip("\n").split("\t")
                    out.append((call, int(attempt), digest))
        return out


def count_by_call(requests: list[tuple[str, int, str]]) -> dict[str, Any]:
    """Requests per call name."""
    counts: dict[str, int] = {}
    for call, _, _ in requests:
        counts[call] = counts.get(call, 0) + 1
    return counts


class CrashOnceClient:
    """Kills the Python worker of the first task that creates a client.

    A marker file in ``folder`` records the crash, so the retried task (and every
    other task) gets a working client. Used to check that jobs survive a lost worker.
    """

    def __init__(self, factory: Callable[[], ModelClient], folder: str) -> None:
        self.factory = factory
        self.folder = folder

    def __call__(self) -> ModelClient:
        os.makedirs(self.folder, exist_ok=True)
        marker = os.path.join(self.folder, "crashed")
        try:
            fd = os.open(marker, os.O_CREAT | os.O_EXCL | os.O_WRONLY)
        except FileExistsError:
            return self.factory()
        os.close(fd)
        os._exit(1)


class LatencyClient:
    """Waits ``seconds`` before every request, like a remote model; for throughput tests."""

    def __init__(self, factory: Callable[[], ModelClient], seconds: float) -> None:
        self.factory = factory
        self.seconds = seconds

    def __call__(self) -> ModelClient:
        import time

        return _Wrapped(self.factory(), lambda request: time.sleep(self.seconds))
