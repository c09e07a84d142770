"""Clients that need no model service: a deterministic digest client and fault wrappers."""

from suara.clients.digest import DigestClient, DigestFieldsClient
from suara.clients.faults import CountingClient, FlakyClient

__all__ = ["CountingClient", "DigestClient", "DigestFieldsClient", "FlakyClient"]
