"""Benchmark decontamination: rare n-gram seeds find passages, local alignment scores them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suara.llm.words import plain_words

#: Most words of a seed.
SEED_WORDS = 3
#: Shares of words are compared with this tolerance, as 0.6 * 10 and the like are not exact.
ROUNDING = 1e-9
#: Test items that are broadcast at once, and their characters in all; larger benchmarks go over the documents in blocks.
ITEMS_AT_ONCE, ITEM_CHARS_AT_ONCE = 20_000, 20_000_000
#: Documents searched at once; bounds the memory that their seeds take.
DOCS_AT_ONCE = 50
#: Stands between documents; no word has this byte.
BETWEEN = b"\xff"


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best Smith-Waterman score of two id sequences and the place after it in the passage.

    A match adds 1; a mismatch, an inserted and a missing word take 1 off.
    """
    places = np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        step = np.zeros_like(row)
        step[1:] = row[:-1] + np.where(passage == word, 1, -1)
        step = np.maximum(np.maximum(step, row - 1), 0)
        row = np.maximum.accumulate(step + places) - places
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


class ItemIndex:
    """Test items as word ids, with the rare n-grams by which to look for them in documents.

    An alignment of ``e`` edits and ``m`` matching words has at least
    ``m - (width - 1) * (e + 1)`` n-grams of the item. So a copy worth finding has ``needed`` of
    an item's ``n`` n-grams, whichever they are, and one of the ``n - needed + 1`` rarest is
    always among them. Only these are seeds. A phrase that many items or documents share is
    hardly ever one, and no copy is missed for it.
    """

    def __init__(self, items: list[tuple], min_words: int, min_score: float):
        self.known: dict[bytes, int] = {BETWEEN: -2}
        self.names, self.words = [], []
        for name, text in items:
            words = plain_words(text)
            if words:
                self.names.append(name)
                self.words.append(np.array([self.known.setdefault(w, len(self.known) - 1) for w in words]))
        self.length = np.array([*map(len, self.words)], np.int64)
        self.least = np.where(self.length < min_words, 1.0, min_score)
        self.edits = np.floor((1 - self.least) * self.length + ROUNDING).astype(np.int64)
        self.keys, self.postings = [], []
        for width in range(1, SEED_WORDS + 1):
            grams = [self.grams(words, width)[0] for words in self.words]
            self.keys.append(np.unique(np.concatenate([*grams, np.empty(0, np.uint64)])))
        self.width = np.ones(len(self.words), np.int64)
        self.needed = np.ones(len(self.words), np.int64)

    @classmethod
    def restored(cls, state: dict) -> ItemIndex:
        """An index from the ``vars`` of another one."""
        index = cls.__new__(cls)
        vars(index).update(state)
        return index

    def count(self, ids: np.ndarray, counts: list[np.ndarray]) -> None:
        """Add the occurrences of the items' n-grams in documents to ``counts``."""
        for width, (keys, count) in enumerate(zip(self.keys, counts), 1):
            _, which = self.looked_up(ids, width, keys)
            count += np.bincount(which, minlength=len(keys))

    def choose_seeds(self, counts: list[np.ndarray]) -> None:
        """Take each item's rarest n-grams of the width that meets documents least often.

        ``counts`` has the occurrences of each width's n-grams in the documents. What a seed
        costs is its occurrences times the items that have it.
        """
        best = np.full(len(self.words), np.inf)
        chosen: list = [None] * len(self.words)
        for width, (keys, count) in enumerate(zip(self.keys, counts), 1):
            places = [np.searchsorted(keys, self.grams(words, width)[0]) for words in self.words]
            cost = count * np.bincount(np.concatenate([*places, np.empty(0, np.int64)]), minlength=len(keys))
            words = np.ceil(self.least * self.length - ROUNDING)
            needed = words if width == 1 else np.ceil((width - 1) * (self.least * self.length - 1) - (width - 2) * self.length - ROUNDING)
            for i in np.flatnonzero((needed > 0) & (self.length >= width)).tolist():
                own = places[i]
                rarest = np.argsort(cost[own], kind="stable")[: len(own) - int(needed[i]) + 1]
                total = cost[own[rarest]].sum()
                # Of equal ones the wider n-grams are the surer sign of a copy.
                if total <= best[i]:
                    # What no document has cannot lead to one.
                    rarest = rarest[count[own[rarest]] > 0]
                    best[i], self.width[i], self.needed[i], chosen[i] = total, width, max(1, needed[i]), (own[rarest], rarest)
        for width, keys in enumerate(self.keys, 1):
            items = [i for i in np.flatnonzero(self.width == width).tolist() if chosen[i] is not None]
            which = np.concatenate([*(chosen[i][0] for i in items), np.empty(0, np.int64)])
            offset = np.concatenate([*(chosen[i][1] for i in items), np.empty(0, np.int64)])
            item = np.repeat(np.array(items, np.int64), [len(chosen[i][0]) for i in items])
            order = np.argsort(which, kind="stable")
            if len(order):
                used, first, copies = np.unique(which[order], return_index=True, return_counts=True)
                self.postings.append((width, keys[used], first, copies, item[order], offset[order]))
        self.keys = []

    def grams(self, ids: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """A number for each run of ``width`` ids, and whether all its words are in items.

        Equal runs have equal numbers. Different ones may too, by a chance that only costs an
        alignment more.
        """
        n = max(0, len(ids) - width + 1)
        out, good = np.zeros(n, np.uint64), np.ones(n, bool)
        for i in range(width):
            out = (out ^ (out >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + ids[i : i + n].astype(np.uint64)
            good &= ids[i : i + n] >= 0
        return out, good

    def looked_up(self, ids: np.ndarray, width: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``ids`` whose n-grams are among the sorted ``keys``, and which ones they are."""
        grams, good = self.grams(ids, width)
        places = np.flatnonzero(good)
        if not len(keys):
            return places[:0], places[:0]
        which = np.minimum(np.searchsorted(keys, grams[places]), len(keys) - 1)
        hit = keys[which] == grams[places]
        return places[hit], which[hit]

    def document_ids(self, texts: list) -> np.ndarray:
        """Word ids of several texts, each followed by -2; -1 is a word that no item has."""
        words: list[bytes] = []
        for text in texts:
            words += plain_words(text)
            words.append(BETWEEN)
        return np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))

    def find(self, ids: np.ndarray) -> np.ndarray:
        """Place in ``ids``, item, and where the item would start, for every seed found."""
        found = [np.empty((3, 0), np.int64)]
        for width, keys, first, count, item, offset in self.postings:
            places, which = self.looked_up(ids, width, keys)
            copies = count[which]
            posting = np.repeat(first[which] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
            places = np.repeat(places, copies)
            found.append(np.stack([places, item[posting], places - offset[posting]]))
        return np.concatenate(found, axis=1)

    def matches(self, ids: np.ndarray) -> Iterator[tuple[int, int, float, int, int]]:
        """(text, item, score, first and last word) of each item found in a text."""
        ends = np.flatnonzero(ids == -2)
        places, item, start = self.find(ids)
        text = np.searchsorted(ends, places)
        order = np.lexsort((start, item, text))
        text, item, start = text[order], item[order], start[order]
        if not len(item):
            return
        apart = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(start) > self.length[item[1:]])
        bounds = np.r_[0, np.flatnonzero(apart) + 1, len(item)]
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for a, b in zip(bounds[:-1], bounds[1:]):
            t, i = int(text[a]), int(item[a])
            words, least = self.words[i], self.least[i] - ROUNDING
            begin = 0 if t == 0 else int(ends[t - 1]) + 1
            low = max(begin, start[a] - self.edits[i])
            passage = ids[low : min(int(ends[t]), start[b - 1] + len(words) + self.edits[i])]
            # No alignment can score more than the passage has words of the item, nor without the n-grams needed.
            if np.isin(passage, words).sum() < least * len(words):
                continue
            width = int(self.width[i])
            if np.isin(self.grams(passage, width)[0], self.grams(words, width)[0]).sum() < self.needed[i]:
                continue
            score, end = align(words, passage)
            share = score / len(words)
            if share >= least and share > best.get((t, i), (0,))[0]:
                back = align(words[::-1], passage[:end][::-1])[1]
                best[t, i] = share, int(low) + end - back - begin, int(low) + end - 1 - begin
        for (t, i), found in best.items():
            yield t, i, *found


def _occurrences(rows: DataFrame, index: ItemIndex) -> list[np.ndarray]:
    """How often each n-gram of the items stands in all documents, by width."""
    import pyarrow as pa

    sizes = [*map(len, index.keys)]
    if not sum(sizes):
        return [np.zeros(n, np.int64) for n in sizes]
    ready = rows.sparkSession.sparkContext.broadcast(vars(index))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex.restored(ready.value)
        counts = [np.zeros(n, np.int64) for n in sizes]
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                index.count(index.document_ids(batch.column(0).slice(at, DOCS_AT_ONCE).to_pylist()), counts)
        flat = np.concatenate(counts)
        gram = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(flat[gram])], names=["gram", "n"])

    found = rows.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(sum(sizes), np.int64)
    counts[found["gram"].to_numpy()] = found["n"].to_numpy()
    return np.split(counts, np.cumsum(sizes)[:-1])


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    min_score: float = 0.6,
    min_words: int = 8,
    least_words: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Test items found in documents, also edited ones: one row per document and item.

    Words are compared in lower case without punctuation. An item's seeds are its rarest runs
    of up to three words in all of the documents, as many as it takes for any copy of
    ``min_score`` to have one. Where a seed stands in a document, the passage around it is
    aligned with the whole item, so that no such copy is missed. ``score`` is the Smith-Waterman score per word of the item, 1 for an
    exact copy; rows have at least ``min_score``. ``first_word`` and ``last_word`` bound the
    passage (words from 0).

    Of items under ``min_words`` words only exact copies of all their words are found, since
    chance would find edited ones; an item of one word is found wherever that word stands.
    Items of fewer than ``least_words`` words are not looked for.
    Items without words are never found, and null texts hold none. Repeated documents and
    items each give rows. Other columns are ignored.
    """
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import StructType

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    item_rows = items.select(F.col(item_id_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    size, chars = item_rows.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(1, -(-size // ITEMS_AT_ONCE), -(-chars // ITEM_CHARS_AT_ONCE))
    out = StructType.fromDDL("score double, first_word long, last_word long")
    out = StructType([rows.schema["id"], item_rows.schema["item"], *out])
    item_type = to_arrow_type(item_rows.schema["item"].dataType)
    found = None
    for block in range(blocks):
        own = item_rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        taken = [tuple(r) for r in own.collect() if least_words <= 1 or len(plain_words(r.text)) >= least_words]
        index = ItemIndex(sorted(taken, key=str), min_words, min_score)
        index.choose_seeds(_occurrences(rows, index))
        ready = docs.sparkSession.sparkContext.broadcast(vars(index))

        def search(batches: Iterator[pa.RecordBatch], ready=ready) -> Iterator[pa.RecordBatch]:
            index = ItemIndex.restored(ready.value)
            for batch in batches:
                for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                    part = batch.slice(at, DOCS_AT_ONCE)
                    hits = list(index.matches(index.document_ids(part.column(1).to_pylist())))
                    if hits:
                        text, item, *rest = zip(*hits)
                        columns = [part.column(0).take(pa.array(text)), pa.array([index.names[i] for i in item], item_type)]
                        yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, rest)], names=out.names)

        part = rows.mapInArrow(search, out)
        found = part if found is None else found.unionAll(part)
    return found.withColumnsRenamed({"id": id_col, "item": item_id_col})
