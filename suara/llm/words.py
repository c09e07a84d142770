"""Word handling in tasks: exact names and coverage of repeated word windows."""

from __future__ import annotations

import numpy as np

#: Each byte's lower-cased letter, digit or part of a character beyond ASCII, else a space.
PLAIN_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space (space, tab to carriage return), as UTF-8; null has none."""
    return text.encode().split() if text else []


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and characters beyond ASCII; null has none."""
    return (text or "").encode().translate(PLAIN_BYTES).split()


def word_ids(words: list[bytes]) -> np.ndarray:
    """A number for each word, equal exactly where the words are."""
    known: dict[bytes, int] = {}
    return np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))


def window_names(ids: np.ndarray, width: int) -> np.ndarray:
    """A number for each window of ``width`` ids, equal exactly where the windows are.

    Windows of double width are named by their pair of halves, so nothing is hashed.
    """
    if len(ids) < width:
        return np.empty(0, np.int64)
    names, span = ids, 1
    while span < width:
        step = min(span, width - span)
        pairs = names[:-step] * (int(names.max()) + 1) + names[step:]
        names = np.unique(pairs, return_inverse=True)[1]
        span += step
    return names


def covered(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Flags for the ``length`` places that windows of ``width`` at ``starts`` cover."""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + width, length), -1)
    return np.cumsum(change[:-1]) > 0


def n_repeated_words(words: list[bytes], width: int) -> int:
    """Words in ``width``-word windows that occur twice or more, first occurrences included."""
    names = window_names(word_ids(words), width)
    if not len(names):
        return 0
    again = np.flatnonzero(np.bincount(names)[names] > 1)
    return int(covered(again, width, len(words)).sum()) if len(again) else 0
