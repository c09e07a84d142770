"""Runs of words that repeat with a period, caught while the words arrive."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from suara.llm.frames import with_text_columns
from suara.llm.words import split_words

#: Words appended at once; bounds the memory that the catchers' comparisons take.
WORDS_AT_ONCE = 1 << 18
#: Periods a run must span for its square to be caught whatever its place among the blocks.
LEAST_PERIODS = 4
ADDED = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _mixed(names: np.ndarray, level: int) -> np.ndarray:
    """64-bit numbers scattered one to one, in another way for each level."""
    names = names + np.uint64(0xD1B54A32D192ED03 * (level + 1) & (1 << 64) - 1)
    names = (names ^ (names >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return names ^ (names >> np.uint64(29))


class SquareCatcher:
    """Finds repeats in a sequence of word ids that grows at its end.

    Every completed block of ``2**k`` words is a catcher. It waits for its own words to come
    again ``2**k`` to ``2 * 2**k - 1`` places later, so each appended word compares one suffix
    a level with one block. Two neighbouring blocks that come again at the same distance are a
    square of that period. Its words are then compared one by one to both sides, and the
    resulting run goes on growing while appended words fit its period. Blocks out of reach are
    forgotten.

    ``runs`` maps (start, period) to the place after the last word. It has every stretch of
    four or more periods up to ``max_period``, and some shorter ones; periods are smallest
    ones. A square of a multiple of a known run's period within that run is that run again.
    Suffixes are compared by 64-bit hashes before their words are.
    """

    def __init__(self, max_period: int):
        self.words = np.empty(0, np.int64)
        self.runs: dict[tuple[int, int], int] = {}
        self.growing: list[tuple[int, int]] = []
        self.names = [np.empty(0, np.uint64) for _ in range(max(0, max_period).bit_length())]
        self.first = [0] * len(self.names)
        self.max_period = max_period

    def append(self, words: np.ndarray) -> None:
        """Add words and update the runs."""
        self.before = len(self.words)
        self.words = np.concatenate([self.words, words])
        # For each new word the run that covers it and starts first, among those known so far.
        self.run_start = np.full(len(words), np.iinfo(np.int64).max)
        self.run_period = np.ones(len(words), np.int64)
        growing, self.growing = sorted(self.growing, key=lambda run: run[1], reverse=True), []
        for level in range(len(self.names)):
            # Runs of longer periods come later, as they would hide shorter ones inside them.
            while growing and growing[-1][1] < 2 << level:
                self._record(*growing[-1], self.runs[growing.pop()])
            if self._name_suffixes(level):
                self._catch(level)
        for level, names in enumerate(self.names):
            spare = len(names) - (6 << level)
            if spare > 0:
                self.names[level], self.first[level] = names[spare:].copy(), self.first[level] + spare

    def _name_suffixes(self, level: int) -> bool:
        """Hash the new windows of ``2**level`` words from those of half the width."""
        width, half = 1 << level, 1 << level >> 1
        low, high = max(0, self.before - width + 1), len(self.words) - width + 1
        if high <= low:
            return False
        if level == 0:
            new = _mixed(self.words[low:high].astype(np.uint64), level)
        else:
            names, first = self.names[level - 1], self.first[level - 1]
            new = _mixed(names[low - first : high - first], level) + names[low + half - first : high + half - first]
        self.names[level] = np.concatenate([self.names[level], new])
        return True

    def _catch(self, level: int) -> None:
        """Compare each new suffix with its block and follow the squares that begin there."""
        width, names, first = 1 << level, self.names[level], self.first[level]
        low, high = max(0, self.before - width + 1), len(self.words) - width + 1
        # A square shows at its second block; a third one before them has shown it already.
        ends = np.arange(max(width, low - 2 * width), high)
        again = np.zeros(high - low + 2 * width, bool)
        again[len(again) - len(ends) :] = names[ends - first] == names[(ends & -width) - width - first]
        fresh = again[2 * width :] & again[width:-width] & ~again[: -2 * width]
        at = np.flatnonzero(fresh) + low
        period = (at & (width - 1)) + width
        last, start = at + width - 1 - self.before, at - width - period
        known = (self.run_start[last] <= start) & (period % self.run_period[last] == 0)
        for place, step in zip(at[~known].tolist(), period[~known].tolist()):
            if step <= self.max_period:
                self._follow(place - width, place + width, step)

    def _follow(self, low: int, high: int, period: int) -> None:
        """Record the run around ``low`` to ``high``, whose words equal those a period before."""
        words = self.words
        if not np.array_equal(words[low:high], words[low - period : high - period]):
            return
        size = 64
        while low > period:
            begin = max(period, low - size)
            other = np.flatnonzero(words[begin:low] != words[begin - period : low - period])
            if len(other):
                low = begin + int(other[-1]) + 1
                break
            low, size = begin, size * 2
        self._record(low - period, period, high)

    def _record(self, start: int, period: int, end: int) -> None:
        """Extend a run over the words after ``end`` that fit and note which new words it covers."""
        words, size = self.words, 64
        while end < len(words):
            stop = min(len(words), end + size)
            other = np.flatnonzero(words[end:stop] != words[end - period : stop - period])
            if len(other):
                end += int(other[0])
                break
            end, size = stop, size * 2
        else:
            self.growing.append((start, period))
        self.runs[start, period] = end
        new = slice(max(0, start - self.before), max(0, end - self.before))
        later = self.run_start[new] > start
        self.run_start[new][later] = start
        self.run_period[new][later] = period


def periodic_runs(
    texts: Sequence[Sequence[bytes]], min_periods: int = 4, min_length: int = 6
) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of the runs in each list of words, by start and period.

    The texts go through one catcher, each followed by a word of its own that no square can
    span. Runs have at least ``min_periods`` periods (four or more) and ``min_length`` words.
    """
    known: dict[bytes, int] = {}
    sizes = np.array([len(words) + 1 for words in texts], np.int64)
    begins = np.cumsum(sizes) - sizes
    stream = np.empty(int(sizes.sum()), np.int64)
    for i, (begin, words) in enumerate(zip(begins.tolist(), texts)):
        stream[begin : begin + len(words)] = [known.setdefault(w, len(known)) for w in words]
        stream[begin + len(words)] = -1 - i
    catcher = SquareCatcher(int(sizes.max(initial=1) - 1) // min_periods)
    for at in range(0, len(stream), WORDS_AT_ONCE):
        catcher.append(stream[at : at + WORDS_AT_ONCE])
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (start, period), end in sorted(catcher.runs.items()):
        if end - start >= max(min_length, min_periods * period):
            text = int(np.searchsorted(begins, start, "right")) - 1
            found[text].append((start - int(begins[text]), end - start, period))
    return found


def find_periodic_runs(
    docs: DataFrame,
    text_col: str = "text",
    keep: list[str] | None = None,
    min_periods: int = 4,
    min_length: int = 6,
) -> DataFrame:
    """Add the runs of words that repeat with a period, and the text with each collapsed.

    A run is a stretch of consecutive words in which each equals the one ``period`` words
    before, with the smallest such period; it cannot be made longer, and spans at least
    ``min_periods`` periods (four or more) and ``min_length`` words. Words stand between ASCII
    white space and are compared exactly.

    ``n_words`` counts the words. ``runs`` has start (words from 0), length and period of each
    run, ordered by start and period. ``collapsed`` has the words joined by one space, without
    those that any run holds after its first period. A null or blank text has no words, no
    runs and an empty ``collapsed``. Each of several equal rows gives a row. An input column
    named like an added one is replaced.
    """
    if min_periods < LEAST_PERIODS:
        raise ValueError(f"min_periods must be {LEAST_PERIODS} or more")

    def find(texts: list) -> dict:
        rows: dict[str, list] = {"n_words": [], "runs": [], "collapsed": []}
        at = 0
        while at < len(texts):
            group, size = [], 0
            while at < len(texts) and (not group or size < WORDS_AT_ONCE):
                group.append(split_words(texts[at]))
                size, at = size + len(group[-1]), at + 1
            for words, runs in zip(group, periodic_runs(group, min_periods, min_length)):
                rows["n_words"].append(len(words))
                rows["runs"].append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                if runs:
                    gone = np.zeros(len(words), bool)
                    for start, length, period in runs:
                        gone[start + period : start + length] = True
                    words = [w for w, out in zip(words, gone.tolist()) if not out]
                rows["collapsed"].append(b" ".join(words).decode())
        return rows

    return with_text_columns(docs, text_col, ADDED, lambda: find, keep)
