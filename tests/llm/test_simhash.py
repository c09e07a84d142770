import random

import numpy as np
import xxhash

from suara.operators.components import connected_components
from suara.llm.simhash import link_tries, near_duplicate_groups
from tests.llm.texts import ODD, by_id, documents, prose


def fingerprint(text, size):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(values, near):
    """Smallest member of each value's class, by comparing all pairs."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i in range(len(values)):
            for j in range(i):
                if label[i] != label[j] and near(values[i], values[j]):
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [*ODD]
    for _ in range(12):
        base = prose(rng, 150).split()
        for edits in (0, 0, 1, 2, 4):
            words = list(base)
            for _ in range(edits):
                words[rng.randrange(150)] = "Edited"
            texts.append(" ".join(words))
    found = by_id(near_duplicate_groups(documents(spark, texts), 4, 4))
    prints = [fingerprint(t, 4) for t in texts]
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [found[i].component_id for i in range(len(texts))] == classes(prints, lambda a, b: (a ^ b).bit_count() <= 4)


def test_trie_join_links_what_brute_force_links():
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 1 << 64, 8, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (600, 3), dtype=np.uint64), axis=1)
    prints = np.unique(np.r_[centres[rng.integers(0, 8, 600)] ^ flips, rng.integers(0, 1 << 64, 200, dtype=np.uint64)])
    for bits in (0, 2, 4):
        labels = link_tries(np.zeros(len(prints), np.int64), prints, bits)
        near = np.bitwise_count(prints[:, None] ^ prints[None]) <= bits
        truth = np.arange(len(prints))
        while not np.array_equal(truth, new := np.where(near, truth[None], len(prints)).min(axis=1)):
            truth = new
        assert np.array_equal(labels, truth)


def test_empty_table_null_and_repeated_ids(spark):
    assert near_duplicate_groups(documents(spark, ["x"]).limit(0)).collect() == []
    rows = near_duplicate_groups(documents(spark, ["same text", "same text", "same text"], [None, 5, 5])).collect()
    assert sorted(str(r.doc_id) for r in rows) == ["5", "5", "None"] and {r.component_id for r in rows} == {5}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 199), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "node long, other long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 199: 199, 200: 199}
