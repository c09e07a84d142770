import random

import numpy as np
import pytest

from suara.llm.periodic_runs import SquareCatcher, find_periodic_runs, periodic_runs
from tests.llm.texts import ODD, by_id, documents


def by_definition(words, min_periods=4, min_length=6):
    """Every maximal stretch of each period, kept under its smallest one."""
    spans = {}
    for q in range(1, len(words) // min_periods + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(min_length, min_periods * q):
                    spans.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted((s, n, q) for (s, n), q in spans.items())


def repetitive(rng):
    """Random words over a tiny alphabet with nested repeats put in."""
    out = []
    while len(out) < rng.randrange(1, 120):
        piece = [b"ab"[i : i + 1] if rng.random() < 0.9 else b"c" for i in (rng.randrange(2) for _ in range(rng.randrange(1, 8)))]
        if rng.random() < 0.3 and out:
            piece = out[-rng.randrange(1, len(out) + 1) :]
        out += piece * rng.randrange(1, 7)
    return out[:300]


def test_runs_equal_their_definition():
    rng = random.Random(3)
    texts = [repetitive(rng) for _ in range(400)] + [[], [b"a"], [b"a"] * 5, [b"a"] * 6, [b"a"] * 257]
    found = periodic_runs(texts)
    assert found == [by_definition(t) for t in texts]
    assert sum(map(len, found)) > 300 and any(len(f) > 2 for f in found)


def test_words_may_arrive_one_by_one():
    rng = random.Random(4)
    for _ in range(25):
        ids = np.array([w[0] for w in repetitive(rng)])
        whole, steps = SquareCatcher(len(ids)), SquareCatcher(len(ids))
        whole.append(ids)
        at = 0
        while at < len(ids):
            step = rng.choice([1, 1, 2, 7])
            steps.append(ids[at : at + step])
            at += step
        long_enough = lambda runs: {(s, q, e) for (s, q), e in runs.items() if e - s >= 4 * q}
        assert long_enough(steps.runs) == long_enough(whole.runs)


def test_a_long_text_of_one_word_is_one_run():
    assert periodic_runs([[b"spam"] * 600_000]) == [[(0, 600_000, 1)]]


def test_periods_below_four_are_refused(spark):
    with pytest.raises(ValueError):
        find_periodic_runs(documents(spark, ["a"]), min_periods=3)


def test_runs_and_collapsed_texts(spark):
    rows = documents(spark, [*ODD, "x a b\ta b a b a  b y", "x a b\ta b a b a  b y"]).withColumnRenamed("lang", "RUNS")
    found = by_id(find_periodic_runs(rows))
    assert "RUNS" not in found[0].asDict() and found[0].source == "src1"
    assert [found[i].collapsed for i in range(6)] == ["", "", "", *ODD[3:]]
    assert [(found[i].n_words, found[i].runs) for i in range(4)] == [(0, []), (0, []), (0, []), (1, [])]
    for i in (6, 7):
        assert [tuple(r) for r in found[i].runs] == [(1, 8, 2)]
        assert found[i].collapsed == "x a b y"
    assert find_periodic_runs(rows.limit(0)).count() == 0
