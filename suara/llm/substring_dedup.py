"""Removal of long repeated word sequences, found through recompressed text.

Recompression rewrites a text in rounds: runs of one symbol, then pairs of neighbours, get
new names that depend on nothing but what they replace. Equal passages therefore come to
have equal symbols inside, wherever they stand. A window of words can only be repeated if
its highest symbol is, so these symbols sift the windows, and the few that are left are
compared as a whole.

Documents travel in sheets of a few megabytes. What crosses the network are sorted names
in one block per sheet and range of names, and as an answer one bit per name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text in one sheet; a task holds about 30 times as much while it works on one.
SHEET_BYTES = 4 << 20
MAX_ROUNDS = 8
#: Size limits of the broadcast filter of repeated symbols, as powers of two bits: 128 MB
#: at most. A full filter lets more windows through to the comparison and loses none.
FILTER_BITS = (20, 30)
BETWEEN = b"\xff"
U = np.uint64


def mix(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """A 64-bit name for each pair of names."""
    x = (a ^ (a >> U(32))) * U(0x9E3779B97F4A7C15) + b
    x = (x ^ (x >> U(29))) * U(0xBF58476D1CE4E5B9)
    return x ^ (x >> U(32))


class Sheet:
    """Several texts as one sequence of words, with a mark before the first and after each."""

    def __init__(self, texts: list):
        from xxhash import xxh64_intdigest

        self.words = [BETWEEN]
        for text in texts:
            self.words += (text or "").encode().split()
            self.words.append(BETWEEN)
        known: dict[bytes, int] = {}
        ids = np.fromiter((known.setdefault(w, len(known)) for w in self.words), np.int64, len(self.words))
        table = np.fromiter(map(xxh64_intdigest, known), U, len(known))
        self.names = table[ids]
        self.mark = ids == 0
        self.ends = np.flatnonzero(self.mark)[1:]

    def window_starts(self, width: int) -> np.ndarray:
        """Starts of the windows of ``width`` words that lie in one text."""
        marks = np.r_[0, np.cumsum(self.mark)]
        return np.flatnonzero(marks[width:] == marks[:-width]) if len(self.mark) >= width else np.empty(0, int)

    def window_names(self, width: int) -> np.ndarray:
        """Names of the windows of ``width`` words at all places, from those of their halves."""
        names, span = self.names, 1
        while span < width and len(names):
            step = min(span, width - span)
            names, span = mix(names[:-step], names[step:]), span + step
        return names

    def symbols(self, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rounds of recompression: names, and first and last word that each symbol hangs on.

        Those words decide that the symbol stands there: its own and those next to it that
        could have joined it. A window holding them holds the symbol, wherever it stands.
        """
        name, mark = self.names, self.mark
        low = high = np.arange(len(name))
        for level in range(MAX_ROUNDS):
            fits = (high - low < width) & ~mark
            if not fits.any():
                return
            yield name[fits], low[fits], high[fits]
            # Runs of one symbol become one; both neighbours show where a run ends.
            start = np.flatnonzero(np.r_[True, (name[1:] != name[:-1]) | mark[1:]])
            length = np.diff(np.r_[start, len(name)])
            low = np.where(mark[start], low[start], low[np.maximum(start - 1, 0)])
            after = np.minimum(start + length, len(name) - 1)
            high = np.where(mark[start], high[start], high[after])
            name = np.where(length > 1, mix(name[start], length.astype(U)), name[start])
            mark = mark[start]
            # A symbol's name makes it a left or a right one; each left-right pair becomes one.
            right = (mix(name, U(level)) & U(1)).astype(bool)
            pair = np.r_[~right[:-1] & right[1:] & ~mark[:-1] & ~mark[1:], False]
            second = np.r_[False, pair[:-1]]
            following = np.r_[np.arange(1, len(name)), len(name) - 1]
            before = np.r_[0, np.arange(len(name) - 1)]
            new_low = np.where(right & ~mark, low[before], low)
            new_high = np.where(~right & ~mark, high[following], high)
            name = np.where(pair, mix(name, name[following]), name)
            stay = ~second
            low, high, name, mark = np.where(pair, low, new_low)[stay], new_high[stay], name[stay], mark[stay]

    def key_symbols(self, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Name and number of each window's first symbol of the highest round that it holds."""
        out, open_ = np.zeros(len(starts), U), np.arange(len(starts))
        number = np.zeros(len(starts), np.int64)
        for level, (name, low, high) in reversed(list(enumerate(self.symbols(width)))):
            if not len(open_):
                break
            at = np.searchsorted(low, starts[open_])
            inside = np.minimum(at, len(low) - 1)
            held = (at < len(low)) & (high[inside] < starts[open_] + width)
            out[open_[held]] = name[inside[held]]
            number[open_[held]] = inside[held] * MAX_ROUNDS + level
            open_ = open_[~held]
        return out, number


def blocks_of(names: np.ndarray, range_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Sorted distinct names by range; a name that occurs again stands there twice."""
    names = np.sort(names)
    first = np.r_[True, names[1:] != names[:-1]][: len(names)]
    again = np.r_[False, ~first[1:] & first[:-1]][: len(names)]
    names = names[first | again]
    ranges = (names >> U(64 - range_bits)).astype(np.int64)
    bounds = np.flatnonzero(np.r_[True, ranges[1:] != ranges[:-1], True]) if len(names) else []
    for a, b in zip(bounds[:-1], bounds[1:]):
        yield int(ranges[a]), names[a:b]


def repeated(blocks: list[np.ndarray]) -> np.ndarray:
    """Sorted names that occur twice or more in the blocks of one range."""
    names = np.sort(np.concatenate(blocks))
    return np.unique(names[1:][names[1:] == names[:-1]])


def _names(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), U) for x in column]


def _is_in(names: np.ndarray, some: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(some, names), max(0, len(some) - 1))
    return some[at] == names if len(some) else np.zeros(len(names), bool)


def _repeated_symbols(rows: DataFrame, width: int, range_bits: int, filter_bits: int) -> np.ndarray:
    """A bit for each hash value: whether a window's key symbol with it occurs twice."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                sheet = Sheet(batch.column(0).slice(at, 500).to_pylist())
                keys, number = sheet.key_symbols(sheet.window_starts(width), width)
                # Windows next to each other share a symbol, which stands there only once.
                keys = keys[np.r_[True, number[1:] != number[:-1]][: len(keys)]]
                found = list(blocks_of(keys, range_bits))
                if found:
                    part, names = zip(*found)
                    yield pa.RecordBatch.from_arrays([pa.array(part), pa.array([n.tobytes() for n in names])], names=["part", "names"])

    def settle(table: pa.Table) -> pa.Table:
        part, size = table.column("part")[0].as_py(), filter_bits - range_bits
        places = (repeated(_names(table.column("names"))) >> U(64 - filter_bits)) & U((1 << size) - 1)
        bits = np.zeros(1 << size, bool)
        bits[places.astype(np.int64)] = True
        return pa.table({"part": [part], "bits": [np.packbits(bits).tobytes()]})

    blocks = rows.select("text").mapInArrow(emit, "part long, names binary")
    found = blocks.groupBy("part").applyInArrow(settle, "part long, bits binary")
    out = np.zeros((1 << range_bits, 1 << (filter_bits - range_bits - 3)), np.uint8)
    for part, bits in found.toLocalIterator():
        out[part] = np.frombuffer(bits, np.uint8)
    return out.reshape(-1)


def remove_repeated_passages(
    docs: DataFrame, width: int = 35, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every word of a passage of ``width`` or more words that occurs more than once.

    All copies go, the first included, within one text as well as across texts. Words stand
    between ASCII white space and are compared exactly. Returns one row per document: its id,
    ``text`` (the words left, joined by one space), ``n_words`` and ``n_removed``.

    A null or empty text gives an empty one with 0 words. Rows that are repeated repeat each
    other's passages, so both lose them. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sheets = max(size // SHEET_BYTES + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    range_bits = min(max(int(sheets - 1).bit_length(), 3), 16)
    filter_bits = min(max(int(size // 8).bit_length(), FILTER_BITS[0]), FILTER_BITS[1])
    sifted = spark.sparkContext.broadcast(_repeated_symbols(rows, width, range_bits, filter_bits))

    def suspects(sheet: Sheet) -> tuple[np.ndarray, np.ndarray]:
        """Starts and names of the windows whose key symbol is repeated."""
        starts = sheet.window_starts(width)
        places = sheet.key_symbols(starts, width)[0] >> U(64 - filter_bits)
        bits = sifted.value[(places >> U(3)).astype(np.int64)] >> (U(7) - (places & U(7))).astype(np.uint8) & 1
        starts = starts[bits.astype(bool)]
        return starts, sheet.window_names(width)[starts]

    def emit(table: pa.Table) -> pa.Table:
        number = table.column("sheet")[0].as_py()
        found = list(blocks_of(suspects(Sheet(table.column("text").to_pylist()))[1], range_bits))
        return pa.table(
            {"sheet": [number] * len(found), "part": [p for p, _ in found], "names": [n.tobytes() for _, n in found]},
            schema=pa.schema([("sheet", pa.int64()), ("part", pa.int64()), ("names", pa.binary())]),
        )

    def settle(table: pa.Table) -> pa.Table:
        blocks = _names(table.column("names"))
        some = repeated(blocks)
        bits = [np.packbits(_is_in(np.unique(b), some)).tobytes() for b in blocks]
        return pa.table({"sheet": table.column("sheet"), "part": table.column("part"), "bits": bits})

    def remove(docs: pa.Table, answers: pa.Table) -> pa.Table:
        sheet = Sheet(docs.column("text").to_pylist())
        starts, names = suspects(sheet)
        bits = dict(zip(answers.column("part").to_pylist(), answers.column("bits").to_pylist()))
        again = [
            own[np.unpackbits(np.frombuffer(bits[part], np.uint8), count=len(own)).astype(bool)]
            for part, own in ((p, np.unique(n)) for p, n in blocks_of(names, range_bits))
        ]
        starts = starts[_is_in(names, np.concatenate(again) if again else names[:0])]
        change = np.zeros(len(sheet.words) + 1, np.int64)
        change[starts] += 1
        change[starts + width] -= 1
        left = np.cumsum(change[:-1]) == 0
        texts, words, removed, begin = [], [], [], 1
        for end in sheet.ends.tolist():
            own, keep = sheet.words[begin:end], left[begin:end]
            words.append(end - begin)
            removed.append(end - begin - int(keep.sum()))
            kept = own if not removed[-1] else [own[i] for i in np.flatnonzero(keep)]
            texts.append(b" ".join(kept).decode())
            begin = end + 1
        return pa.table({"id": docs.column("id"), "text": texts, "n_words": words, "n_removed": removed})

    dealt = rows.withColumn("sheet", F.pmod(F.xxhash64("id", "text"), F.lit(sheets)))
    blocks = dealt.groupBy("sheet").applyInArrow(emit, "sheet long, part long, names binary")
    answers = blocks.groupBy("part").applyInArrow(settle, "sheet long, part long, bits binary")
    id_type = rows.schema["id"].dataType.simpleString()
    out = dealt.groupBy("sheet").cogroup(answers.groupBy("sheet")).applyInArrow(
        remove, f"id {id_type}, text string, n_words long, n_removed long"
    )
    return out.withColumnRenamed("id", id_col) if id_col != "text" else out
