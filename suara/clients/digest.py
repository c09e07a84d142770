"""A deterministic offline client: its answer is a function of the prompt's MD5.

It makes scoring runs reproducible without a model service (dry runs, CI), and the
same rule is easy to state in SQL, so whole jobs can be checked against a query.
It says nothing about sentiment quality. With ``b`` the first hex digit of
``md5(prompt)``:

* ``b = 0``: the first call fails (a blocked reply), unless blocking is switched
  off in every harm category or ``fail_on_zero`` is False; then it answers as 9.
  ``fail_on_zero`` may also name the calls that fail.
* ``b = 1``: ``sentiment=netral`` with no score; ``b = 2``: ``score=0.5`` with no
  sentiment.
* otherwise ``sentiment=<label>; score=<(b - 9) / 8>``, the label ``negatif`` for
  3 to 7, ``netral`` for 8 to 10, ``positif`` for 11 to 15.

The extraction call reads ``sentiment=<x>`` and ``score=<s>`` back from its prompt.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection, Mapping
from typing import Any

from suara.inference.client import BlockedError, Request, safety_is_off

_SENTIMENT = re.compile(r"sentiment=([^;\s]+)")
_SCORE = re.compile(r"score=([^;\s]+)")


def digest_bucket(prompt: str) -> int:
    """The first hex digit of the MD5 of the prompt's UTF-8 bytes, 0 to 15."""
    return int(hashlib.md5(prompt.encode("utf-8")).hexdigest()[0], 16)


def label_for(bucket: int) -> str:
    return "negatif" if bucket <= 7 else "netral" if bucket <= 10 else "positif"


class DigestClient:
    def __init__(self, fail_on_zero: bool | Collection[str] = True) -> None:
        self.fail_on_zero = fail_on_zero

    def __call__(self) -> DigestClient:
        """A client is its own factory, so an instance can be passed as one."""
        return self

    def generate(self, request: Request) -> str:
        b = digest_bucket(request.prompt)
        if b == 0:
            fails = self.fail_on_zero if isinstance(self.fail_on_zero, bool) else request.call in self.fail_on_zero
            if fails and not safety_is_off(request.options):
                raise BlockedError("reply withheld by the content filter")
            b = 9
        if b == 1:
            return "sentiment=netral"
        if b == 2:
            return "score=0.5"
        return f"sentiment={label_for(b)}; score={(b - 9) / 8!r}"

    def extract(self, request: Request) -> Mapping[str, Any]:
        args: dict[str, Any] = {}
        found = _SENTIMENT.search(request.prompt)
        if found:
            args["sentiment"] = found.group(1)
        found = _SCORE.search(request.prompt)
        if found:
            try:
                args["score"] = float(found.group(1))
            except ValueError:
                args["score"] = found.group(1)
        return args


class DigestFieldsClient:
    """Fills in the fields of any declared function from a digest of all that the request says.

    With ``h`` the MD5 of function name, description, field name, field description and prompt
    joined by ``|``: a field is missing if ``h`` begins with 0. Else a text is its first 8
    digits, a number its last 15 as a hexadecimal number, and a truth value whether its last
    digit is below 8.
    """

    def __call__(self) -> DigestFieldsClient:
        return self

    def generate(self, request: Request) -> str:
        return request.prompt

    def extract(self, request: Request) -> Mapping[str, Any]:
        args: dict[str, Any] = {}
        for name, field in request.schema["properties"].items():
            said = [request.function, request.description, name, field.get("description"), request.prompt]
            h = hashlib.md5("|".join(s or "" for s in said).encode("utf-8")).hexdigest()
            if h[0] != "0":
                kinds = {"string": h[:8], "boolean": h[-1] < "8"}
                args[name] = kinds.get(field["type"], int(h[-15:], 16))
        return args
