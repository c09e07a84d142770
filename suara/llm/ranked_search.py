"""Ranked lexical search: hashed sketches of the largest impacts bound every document's score."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from suara.llm.words import plain_words

#: Coordinates of a document's sketch.
COORDINATES = 1024
#: Items that are broadcast and searched at once, and their characters in all; further ones follow in blocks.
ITEMS_AT_ONCE, ITEM_CHARS_AT_ONCE = 2_000, 20_000_000
#: Documents whose sketches are held at once.
DOCS_AT_ONCE = 500
#: Bounds are summed in single precision; this share on top covers the rounding of 16,000 terms.
ROUNDING = 1e-3
#: Parts in which an item's rows are cut down before they meet.
PARTS = 32


class Queries:
    """The terms of a block of items, numbered, with their coordinates in the sketches."""

    def __init__(self, texts: list):
        self.known: dict[bytes, int] = {}
        own = [dict.fromkeys(plain_words(text)) for text in texts]
        self.sizes = np.array([*map(len, own)], np.int64)
        self.terms = np.array([self.known.setdefault(w, len(self.known)) for words in own for w in words], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.coordinate = np.array([zlib.crc32(w) % COORDINATES for w in self.known], np.int64)
        self.weight = np.zeros(len(self.known), np.int64)

    @classmethod
    def restored(cls, state: dict) -> Queries:
        """Queries from the ``vars`` of other ones."""
        queries = cls.__new__(cls)
        vars(queries).update(state)
        return queries

    def weigh(self, n_docs: int, holding: dict[int, int]) -> None:
        """Set the terms' weights from the number of documents that hold each."""
        ratios = [(2 * n_docs + 2) / (2 * holding.get(t, 0) + 1) for t in range(len(self.known))]
        self.weight = np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)

    def lookup(self) -> np.ndarray:
        """How many of an item's terms read each coordinate, an item a column."""
        out = np.zeros((COORDINATES, len(self.sizes)), np.float32)
        np.add.at(out, (self.coordinate[self.terms], np.repeat(np.arange(len(self.sizes)), self.sizes)), 1)
        return out

    def count(self, texts: list) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Terms of each text in all; for each known term in each text ``text * terms + term`` and its count."""
        sizes, ids = [], []
        for text in texts:
            words = plain_words(text)
            sizes.append(len(words))
            ids.append(np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words)))
        flat, text = np.concatenate([*ids, np.empty(0, np.int64)]), np.repeat(np.arange(len(texts)), sizes)
        found = flat >= 0
        return sizes, *np.unique(text[found] * len(self.known) + flat[found], return_counts=True)


class BestDocuments:
    """The ``k`` best documents of each item so far, and the score that a further one needs."""

    def __init__(self, n_items: int, k: int, id_type):
        import pyarrow as pa

        self.k = k
        self.least = np.ones(n_items, np.int64)
        self.table = pa.table({"item": pa.array([], pa.int64()), "score": pa.array([], pa.int64()), "id": pa.array([], id_type)})

    def add(self, item: np.ndarray, score: np.ndarray, ids) -> None:
        import pyarrow as pa

        new = pa.table({"item": item, "score": score, "id": ids}, schema=self.table.schema)
        table = pa.concat_tables([self.table, new])
        table = table.sort_by([("item", "ascending"), ("score", "descending"), ("id", "ascending")])
        item = table["item"].to_numpy()
        place = np.arange(len(item)) - np.searchsorted(item, item)
        self.table = table.filter(pa.array(place < self.k)).combine_chunks()
        last = place == self.k - 1
        self.least[item[last]] = table["score"].to_numpy()[last]


def rescore(queries: Queries, lookup: np.ndarray, texts: list, ids, mean: tuple[int, int], best: BestDocuments) -> None:
    """Let the best documents of ``texts`` into ``best``.

    A text's sketch has in each coordinate the greatest impact of its terms that fall there,
    so what an item's terms read from it is no less than the text's score. Texts are scored
    exactly in the order of these bounds, until the bounds fall below the score needed.
    """
    import pyarrow as pa

    n_docs, n_terms = mean
    sizes, keys, counts = queries.count(texts)
    if not len(keys):
        return
    text, term = np.divmod(keys, len(queries.known))
    norm = np.array([50 + 50 * n * n_docs // n_terms for n in sizes], np.int64)
    impact = queries.weight[term] * (1_000_000_000 * counts // (1000 * counts + 20 * norm[text]))
    sketches = np.zeros((len(texts), COORDINATES), np.float32)
    np.maximum.at(sketches, (text, queries.coordinate[term]), impact)
    bounds = sketches @ lookup * np.float32(1 + ROUNDING)
    order = np.argsort(-bounds, axis=0)
    for at in range(0, len(texts), best.k):
        doc = order[at : at + best.k]
        row, item = np.nonzero(np.take_along_axis(bounds, doc, 0) >= best.least)
        if not len(item):
            return
        doc, size = doc[row, item], queries.sizes[item]
        ends = np.cumsum(size)
        which = np.repeat(queries.starts[item] - ends + size, size) + np.arange(ends[-1])
        wanted = np.repeat(doc, size) * len(queries.known) + queries.terms[which]
        place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        score = np.add.reduceat(np.where(keys[place] == wanted, impact[place], 0), ends - size)
        good = score >= best.least[item]
        best.add(item[good], score[good], ids.take(pa.array(doc[good])))


def _term_statistics(rows: DataFrame, ready) -> tuple[int, int, dict[int, int]]:
    """Documents with terms, terms in all, and the documents that hold each known term."""
    import pyarrow as pa

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = Queries.restored(ready.value)
        holding, n_docs, n_terms = np.zeros(len(queries.known), np.int64), 0, 0
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                sizes, keys, _ = queries.count(batch.slice(at, DOCS_AT_ONCE).column("text").to_pylist())
                holding += np.bincount(keys % len(holding), minlength=len(holding))
                n_docs, n_terms = n_docs + sum(map(bool, sizes)), n_terms + sum(sizes)
        term = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([-1, -2, *term]), pa.array([n_docs, n_terms, *holding[term]])], names=["term", "n"])

    found = rows.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    holding = dict(map(tuple, found))
    return holding.pop(-1, 0), holding.pop(-2, 0), holding


def _first(rows: DataFrame, k: int, *groups: str) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``k`` documents that fit each item best: item id, ``rank`` from 1, document id and ``score``.

    Terms are runs of letters, digits and characters beyond ASCII, A to Z lower-cased. A rare
    term weighs more, ``floor(1000 ln((2N+2)/(2 df+1)))`` with N documents that have terms and
    df that have this one; its weight is multiplied by a share that grows with its count tf in
    the document and falls with the document's length n against the mean,
    ``10^9 tf div (1000 tf + 20 (50 + 50 n div mean))``. A score sums the item's different terms.

    Items get fewer rows if fewer documents score above 0, and none without terms. Of equal
    scores the smaller document id comes first, null ids last. Null and empty texts never
    match. Repeated documents and repeated items each count for themselves. Each task passes
    on ``k`` rows an item at most. Other columns are ignored.
    """
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_type

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    asked = items.select(F.col(item_id_col).alias("name"), F.col(item_text_col).alias("text")).where("text is not null")
    size, chars = asked.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(1, -(-size // ITEMS_AT_ONCE), -(-chars // ITEM_CHARS_AT_ONCE))
    context, id_type = docs.sparkSession.sparkContext, to_arrow_type(rows.schema["id"].dataType)
    # Names are joined on again at the end, so that they may be of any type and repeat.
    out, found = f"item long, score long, id {rows.schema['id'].dataType.simpleString()}", None
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).collect()
        queries = Queries([r.text for r in own])
        n_docs, n_terms, holding = _term_statistics(rows, context.broadcast(vars(queries))) if queries.known else (0, 0, {})
        queries.weigh(n_docs, holding)
        ready = context.broadcast((vars(queries), (n_docs, n_terms)))

        def search(batches: Iterator[pa.RecordBatch], ready=ready) -> Iterator[pa.RecordBatch]:
            state, mean = ready.value
            queries = Queries.restored(state)
            lookup, best = queries.lookup(), BestDocuments(len(queries.sizes), k, id_type)
            for batch in batches:
                for at in range(0, batch.num_rows if mean[1] else 0, DOCS_AT_ONCE):
                    part = batch.slice(at, DOCS_AT_ONCE)
                    rescore(queries, lookup, part.column("text").to_pylist(), part.column("id"), mean, best)
            yield from best.table.to_batches()

        part = _first(rows.mapInArrow(search, out).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS))), k, "item", "part")
        names = docs.sparkSession.createDataFrame([(i, r.name) for i, r in enumerate(own)], _named(asked))
        part = _first(part, k, "item").join(names, "item").select("name", "rank", "id", "score")
        found = part if found is None else found.unionAll(part)
    return found.withColumnsRenamed({"name": item_id_col, "id": id_col})


def _named(items: DataFrame):
    from pyspark.sql.types import LongType, StructField, StructType

    return StructType([StructField("item", LongType()), items.schema["name"]])
