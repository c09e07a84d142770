"""What the scoring operators expect of a language-model client.

A client is made on each executor task by a picklable zero-argument factory, so one
connection serves a whole partition. It answers two kinds of request:

* ``generate(request) -> str``: free text for ``request.prompt``.
* ``extract(request) -> Mapping``: the arguments of a function call whose parameter
  schema is ``request.schema`` (a JSON-schema object).

Clients report failures with the exceptions below. Only :class:`RateLimitError` and
:class:`ServerError` are retried; anything else fails the request at once.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any, Protocol

from pyspark.sql import types as T


class ModelError(Exception):
    """A model request failed."""


class RateLimitError(ModelError):
    """The service refused the request for load; worth retrying later."""


class ServerError(ModelError):
    """The service failed internally; worth retrying later."""


class PermanentError(ModelError):
    """The request cannot succeed as sent (bad request, no usable answer)."""


class BlockedError(PermanentError):
    """The service withheld its answer under a content-safety rule."""


class ModelCallFailed(RuntimeError):
    """Raised in strict mode when a request still fails after its retries."""


RETRYABLE = (RateLimitError, ServerError)

# Request option that switches off content blocking: each harm category the hosted
# model API defines, mapped to its "block none" threshold.
HARM_CATEGORIES: tuple[str, ...] = (
    "HARM_CATEGORY_DANGEROUS_CONTENT",
    "HARM_CATEGORY_HARASSMENT",
    "HARM_CATEGORY_HATE_SPEECH",
    "HARM_CATEGORY_SEXUALLY_EXPLICIT",
    "HARM_CATEGORY_UNSPECIFIED",
)
BLOCK_NONE = "BLOCK_NONE"
SAFETY_OFF: Mapping[str, str] = {c: BLOCK_NONE for c in HARM_CATEGORIES}


@dataclass(frozen=True)
class Declaration:
    """A function that the model is offered: its name, what it does, and its parameters.

    The parameters are all optional; a field's comment tells the model what it means.
    """

    name: str
    description: str
    fields: T.StructType


@dataclass(frozen=True)
class Request:
    """One attempt at one model request.

    ``call`` names the step (``classify``, ``extract``). A structured request carries the
    name of the ``function`` that the model is offered, its ``description`` and its
    parameters' ``schema``. ``attempt`` counts from 0 within this request, earlier runs
    included where their counters are given; ``row_key`` identifies the input row, for logs
    and idempotency keys.
    """

    prompt: str
    call: str
    attempt: int
    row_key: str
    temperature: float
    options: Mapping[str, Any] = field(default_factory=dict)
    schema: Mapping[str, Any] | None = None
    function: str | None = None
    description: str | None = None


class ModelClient(Protocol):
    def generate(self, request: Request) -> str: ...

    def extract(self, request: Request) -> Mapping[str, Any]: ...


_JSON_TYPES = {
    T.StringType: "string",
    T.DoubleType: "number",
    T.FloatType: "number",
    T.IntegerType: "integer",
    T.LongType: "integer",
    T.BooleanType: "boolean",
}


def function_schema(fields: T.StructType) -> dict:
    """A JSON-schema object for a function whose parameters are ``fields``, all optional.

    A field's comment is its parameter's description.
    """
    props = {}
    for f in fields.fields:
        kind = _JSON_TYPES.get(type(f.dataType))
        if kind is None:
            raise TypeError(f"field {f.name}: unsupported type {f.dataType.simpleString()}")
        prop = {"type": kind}
        if "comment" in f.metadata:
            prop["description"] = f.metadata["comment"]
        props[f.name] = prop
    return {"type": "object", "properties": props}


def safety_is_off(options: Mapping[str, Any]) -> bool:
    """True when ``options["safety_settings"]`` sets every harm category to block none."""
    settings = options.get("safety_settings") or {}
    return all(settings.get(c) == BLOCK_NONE for c in HARM_CATEGORIES)
