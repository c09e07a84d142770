"""An offline client that labels a text by counting words of praise and complaint."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

from suara.inference.client import Request

COMPLAINT = frozenset({"gagal", "kecewa", "parah", "jelek", "rugi", "penipuan", "lambat", "marah"})
PRAISE = frozenset({"bagus", "mantap", "puas", "senang", "cepat", "mudah", "aman", "untung"})


def lexicon_label(text: str) -> str:
    """The label of the side with more words, repeats included; ``netral`` on a tie."""
    words = re.findall(r"[^\W\d_]+", text.lower())
    balance = sum(w in PRAISE for w in words) - sum(w in COMPLAINT for w in words)
    return "positif" if balance > 0 else "negatif" if balance < 0 else "netral"


class LexiconClient:
    """Never fails, and its labels can be learned from the texts, unlike those of a digest."""

    def __call__(self) -> LexiconClient:
        return self

    def generate(self, request: Request) -> str:
        return f"sentiment={lexicon_label(request.prompt)}"

    def extract(self, request: Request) -> Mapping[str, Any]:
        return {"sentiment": request.prompt.rsplit("=", 1)[-1]}
