"""Near-duplicate documents by SimHash fingerprints and a self-join of their binary trie."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suara.llm.frames import cut, with_text_columns
from suara.llm.words import split_words
from suara.operators.components import connected_components

BITS = 64
HASH_SEED = 42
#: Shingles turned into bits at once (64 bytes each).
SHINGLES_AT_ONCE = 1 << 16
#: Node pairs expanded at once in the trie; more wait on a stack.
PAIRS_AT_ONCE = 1 << 20


def fingerprints(docs: DataFrame, shingle_words: int, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` (64 bits as a long) of each whole text.

    A-Z are lower-cased. Each run of ``shingle_words`` words, repeats included, votes with
    the bits of its XXH64; a bit is 1 if over half of them have it. A shorter text votes
    with all its words at once; one without words, or null, has fingerprint 0.
    """

    def make():
        from xxhash import xxh64_intdigest

        def one(text: str | None) -> int:
            words = split_words(text)
            words = b" ".join(words).lower().split(b" ") if words else []
            if not words:
                return 0
            ones, total = np.zeros(BITS, np.int64), max(1, len(words) - shingle_words + 1)
            for at in range(0, total, SHINGLES_AT_ONCE):
                hashes = np.array(
                    [
                        xxh64_intdigest(b" ".join(words[i : i + shingle_words]), HASH_SEED)
                        for i in range(at, min(total, at + SHINGLES_AT_ONCE))
                    ],
                    dtype=">u8",
                )
                ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
            return int(np.packbits(2 * ones > total).view(">i8")[0])

        return lambda texts: {"fingerprint": list(map(one, texts))}

    return with_text_columns(docs, text_col, "fingerprint long", make, keep)


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the classes of linked places; every class is labelled with its smallest place."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(labels, up := labels[labels]):
            labels[:] = up


def link_tries(groups: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Class labels of fingerprints within ``max_bits`` of each other inside their group.

    ``prints`` (unsigned) are distinct and sorted within each group, which makes every range
    with a common prefix a node of the group's binary trie. Pairs of nodes go down together,
    a bit at a time, adding up the bits in which they differ; a pair over the budget is
    dropped with all below it, and so is one whose members already share a class.
    """
    size = len(prints)
    labels = np.arange(size)
    bounds = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1], True])
    near = np.flatnonzero((groups[1:] == groups[:-1]) & (np.bitwise_count(prints[1:] ^ prints[:-1]) <= max_bits))
    _merge(labels, near, near + 1)
    wide = np.diff(bounds) > 1
    lo, hi = bounds[:-1][wide], bounds[1:][wide]
    stack = [(BITS - 1, np.stack([lo, hi, lo, hi, np.zeros_like(lo)]))]
    ones_at: dict[int, np.ndarray] = {}
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        # Leaves meet: compare them outright.
        leaves = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0, leaves], pairs[2, leaves]
        close = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        _merge(labels, a[close], b[close])
        pairs = pairs[:, ~leaves]
        # Where one class reaches to the end of a node, nothing new can be linked inside it.
        same_until = np.r_[np.flatnonzero(labels[1:] != labels[:-1]) + 1, size]
        ends = same_until[np.searchsorted(same_until, pairs[[0, 2]], side="right")]
        settled = (ends[0] >= pairs[1]) & (ends[1] >= pairs[3]) & (labels[pairs[0]] == labels[pairs[2]])
        pairs = pairs[:, ~settled]
        if not pairs.shape[1] or bit < 0:
            continue
        if bit not in ones_at:
            ones_at[bit] = np.r_[0, np.cumsum(prints >> np.uint64(bit) & np.uint64(1), dtype=np.int64)]
        ones = ones_at[bit]
        lo1, hi1, lo2, hi2, differ = pairs
        mid1, mid2 = hi1 - (ones[hi1] - ones[lo1]), hi2 - (ones[hi2] - ones[lo2])
        own = lo1 == lo2
        below = [
            np.stack([lo1, mid1, lo2, mid2, differ]),
            np.stack([mid1, hi1, mid2, hi2, differ]),
            np.stack([lo1, mid1, mid2, hi2, differ + 1]),
            np.stack([mid1, hi1, lo2, mid2, differ + 1])[:, ~own],
        ]
        pairs = np.concatenate(below, axis=1)
        alive = (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= max_bits)
        stack.append((bit - 1, pairs[:, alive]))
    return labels


def _trie_keys(max_bits: int) -> list[tuple[int, int]]:
    """(number, mask) of each choice of two among ``max_bits`` + 2 blocks of the bits.

    Two fingerprints that differ in at most ``max_bits`` bits agree in at least two blocks.
    """
    edges = np.linspace(0, BITS, max_bits + 3).astype(int)
    blocks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    masks = [x | y for x, y in combinations(blocks, 2)]
    return [(i, m - (1 << BITS) if m >> (BITS - 1) else m) for i, m in enumerate(masks)]


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(node, other)`` that connect distinct fingerprints within ``max_bits`` bits.

    Everything connected in truth is connected here, with at most one link per fingerprint
    and trie. Tries are cut at the top: each holds the fingerprints that agree in two blocks
    of bits, and every near pair agrees in some two. Copies of a text share one fingerprint,
    so groups of copies do not make a trie larger.
    """
    own = F.col("fingerprint")
    keys = F.explode(
        F.array(
            *[F.struct(F.lit(i).alias("part"), own.bitwiseAND(F.lit(m)).alias("top")) for i, m in _trie_keys(max_bits)]
        )
    )
    tries = prints.select("fingerprint", keys.alias("key")).select("key.part", "key.top", "fingerprint")
    tries = tries.repartition("part", "top").sortWithinPartitions("part", "top", "fingerprint")

    def link(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def solve(rows: np.ndarray):
            change = np.any(rows[:2, 1:] != rows[:2, :-1], axis=0)
            groups = np.r_[0, np.cumsum(change)]
            count = np.bincount(groups)
            rows, groups = rows[:, count[groups] > 1], groups[count[groups] > 1]
            if not len(groups):
                return
            own = rows[2]
            order = np.lexsort((own.view(np.uint64), groups))
            own, groups = own[order], groups[order]
            labels = link_tries(groups, own.view(np.uint64), max_bits)
            linked = np.flatnonzero(labels != np.arange(len(labels)))
            ends = [pa.array(own[linked]), pa.array(own[labels[linked]])]
            yield pa.RecordBatch.from_arrays(ends, names=["node", "other"])

        waiting: list[np.ndarray] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            last = np.flatnonzero(np.any(rows[:2] != rows[:2, -1:], axis=0))
            begins = last[-1] + 1 if len(last) else 0
            if waiting and (begins or np.any(waiting[-1][:2, -1] != rows[:2, 0])):
                yield from solve(np.concatenate([*waiting, rows[:, :begins]], axis=1))
                waiting = []
            elif begins:
                yield from solve(rows[:, :begins])
            waiting.append(np.ascontiguousarray(rows[:, begins:]))
        if waiting:
            yield from solve(np.concatenate(waiting, axis=1))

    return tries.mapInArrow(link, "node long, other long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` as 16 hex digits and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest id reachable over links, the document's own included.
    Texts without words, null ones too, all have fingerprint 0 and are linked like others.
    Repeated rows each get a row. A null id is never the smallest unless a component has no
    other. Other input columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = cut(fingerprints(rows, shingle_words, "text", ["id"]))
    least = marked.groupBy("fingerprint").agg(F.min("id").alias("least"))
    links = link_fingerprints(least.select("fingerprint"), max_bits)
    member = connected_components(links).withColumnRenamed("node", "fingerprint")
    joined = least.join(member, "fingerprint")
    smallest = joined.groupBy("component").agg(F.min("least").alias("smallest"))
    linked = joined.join(smallest, "component").select("fingerprint", "smallest")
    classes = least.join(linked, "fingerprint", "left")
    classes = cut(classes.select("fingerprint", F.coalesce("smallest", "least").alias("component_id")))
    return marked.join(classes, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
