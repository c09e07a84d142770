"""Presets for reproducible runs without a model service.

The digest client answers from the MD5 of the prompt, and the compact templates
keep prompts short and easy to state in SQL. Swap both for a real client and the
default templates of :mod:`suara.functions.prompts` in production.
"""

from __future__ import annotations

from collections.abc import Collection

from suara.clients.digest import DigestClient
from suara.inference.policy import InferencePolicy

GENERAL = "Classify: {text}"
ENTITY = 'Classify toward "{entity}": {text}'
EXTRACTION = "Extract: {reply}"


def client(fail_on_zero: bool | Collection[str] = True) -> DigestClient:
    """A digest client; with ``fail_on_zero`` False it never fails a request."""
    return DigestClient(fail_on_zero=fail_on_zero)


def policy(spark=None, **overrides) -> InferencePolicy:
    """The default policy with one scoring task per core of the session."""
    if spark is not None and "partitions" not in overrides:
        overrides["partitions"] = spark.sparkContext.defaultParallelism
    return InferencePolicy(**overrides)
