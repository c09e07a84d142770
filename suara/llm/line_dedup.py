"""Removal of repeated runs of lines, by a suffix order of line sequences from prefix doubling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from suara.session import stored

#: A line break before a line with content; blank lines stay with the line above them.
LINE_END = r"\n(?=[\x20\x09\x0B-\x0D]*[^\x20\x09-\x0D])"
CONTENT = r"[^\x20\x09-\x0D]"
WORD = CONTENT + "+"
#: Bits of the filter that tells which documents may lose lines, and bits in each of its rows.
FILTER_BITS, ROW_BITS = 1 << 25, 64


def _rank(suffixes: DataFrame, by: list[str]) -> DataFrame:
    """Rank suffixes by the columns ``by``: equal ones get the first place that has them.

    Only suffixes that share their rank stay, since what occurs once begins no repeated run.
    The ranks are computed first: Spark then splits the suffixes of a very frequent one.
    """
    ranks = suffixes.groupBy(*by).agg(F.min("place").alias("rank"), F.max("place").alias("last"))
    return suffixes.join(stored(ranks.where("rank < last").drop("last")), by).drop(*by)


def _at(places: DataFrame, lines_on: Column | int, name: str) -> DataFrame:
    """The ranks ``name`` of the suffixes, by the place so many lines before them."""
    place = F.struct(F.col("place.doc").alias("doc"), (F.col("place.line") - lines_on).alias("line"))
    return places.select(place.alias("place"), F.col("rank").alias(name))


def suffix_ranks(lines: DataFrame) -> list[DataFrame]:
    """Ranks of all suffixes by their first 1, 2, 4, ... lines, until no two share a prefix.

    ``lines`` has ``place`` (a struct of ``doc`` and line number ``line``) and columns that
    together name the line. A prefix of twice the length is ranked by the ranks of its halves.
    """
    ranks = [stored(_rank(lines, [c for c in lines.columns if c != "place"]).distinct())]
    while not ranks[-1].isEmpty():
        halves = ranks[-1].withColumnRenamed("rank", "own").join(_at(ranks[-1], 1 << len(ranks) - 1, "next"), "place")
        ranks.append(stored(_rank(halves, ["own", "next"])))
    return ranks


def common_prefix_intervals(ranks: list[DataFrame]) -> DataFrame:
    """Groups of suffixes with a longest common prefix: ``first`` place, ``size`` in lines, ``place``.

    A row says that the run of ``size`` lines at ``place`` also stands at ``first``, the
    earliest place of the group. The lengths are found from the longest ranks down: a group
    is parted by the ranks of what follows its prefix. Parts of several suffixes go on as
    groups with the longer prefix, and of each part the first suffix stands for it in the group
    that was parted. So the groups never have more than twice the suffixes in all.
    """
    groups = None
    for level in reversed(range(len(ranks) - 1)):
        step, own = 1 << level, ranks[level]
        # Suffixes that share still more lines have their groups already; one stands for each.
        longer = ranks[level + 1].select("place", F.col("rank").alias("longer"))
        new = own.join(longer, "place", "left").where("longer IS NULL OR longer = place")
        new = new.select(F.col("rank").alias("first"), F.lit(step).alias("size"), "place")
        if groups is None:
            groups = stored(new)
            continue
        after = F.struct(F.col("place.doc").alias("doc"), (F.col("place.line") + F.col("size")).alias("line"))
        next_rank = own.select(F.col("place").alias("after"), F.col("rank").alias("next"))
        followed = groups.withColumn("after", after).join(next_rank, "after", "left")
        # Without a shared rank a suffix is a part of its own.
        followed = followed.withColumn("part", F.struct(F.isnull("next").alias("alone"), F.coalesce("next", "place").alias("by"))).drop("after", "next")
        parts = followed.groupBy("first", "size", "part").agg(F.min("place").alias("lead"), F.max("place").alias("last"))
        parts = stored(parts)
        shared = parts.where("NOT part.alone AND lead < last").drop("last")
        grown = followed.join(shared, ["first", "size", "part"]).select(F.col("lead").alias("first"), (F.col("size") + step).alias("size"), "place")
        groups = stored(grown.unionAll(parts.select("first", "size", "lead")).unionAll(new))
    return ranks[0].select(F.col("rank").alias("first"), F.lit(1).alias("size"), "place") if groups is None else groups


def repeated_runs(lines: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Lines that an earlier place has too, as runs apart: ``doc``, first ``line`` and ``size``.

    Each place's longest run that also starts earlier counts if it has ``min_lines`` lines, or
    ``min_words`` words in all. ``lines`` is as for :func:`suffix_ranks`, with ``words``.
    """
    ranks = suffix_ranks(lines.drop("words"))
    copies = common_prefix_intervals(ranks).where("place != first")
    longest = copies.groupBy("place").agg(F.max("size").alias("size")).select("place.doc", "place.line", "size")
    short = longest.where(F.col("size") < min_lines).withColumn("at", F.explode(F.expr("sequence(line, line + size - 1)")))
    words = lines.select("place.doc", F.col("place.line").alias("at"), "words").join(ranks[0].select("place.doc", F.col("place.line").alias("at")), ["doc", "at"], "left_semi")
    wordy = short.join(words.distinct(), ["doc", "at"]).groupBy("doc", "line", "size").agg(F.sum("words").alias("words"))
    runs = longest.where(F.col("size") >= min_lines).unionAll(wordy.where(F.col("words") >= min_words).drop("words"))
    # Runs overlap; of each only what goes beyond the earlier ones of its document is left.
    before = Window.partitionBy("doc").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.greatest("line", F.coalesce(F.max(F.col("line") + F.col("size")).over(before), F.lit(0)))
    apart = runs.withColumn("begin", begin).where("begin < line + size")
    return apart.select("doc", F.col("begin").alias("line"), F.expr("line + size - begin").alias("size"))


def _split_by_key(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` may be among ``keys``, and those whose key is surely not.

    Only the former then have to be shuffled to meet their key. The keys' hashes set bits in a
    filter of bounded size, which every task gets; with very many keys it lets more rows pass.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    at, within = F.floor(bit / ROW_BITS).alias("_at"), (bit % ROW_BITS).cast("int")
    bits = keys.select(at, within.alias("_bit")).groupBy("_at").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    marked = rows.select("*", at, within.alias("_bit")).join(F.broadcast(bits), "_at", "left")
    maybe = F.coalesce(F.getbit("_bits", F.col("_bit")) == 1, F.lit(False))
    return marked.where(maybe).select(*rows.columns), marked.where(~maybe).select(*rows.columns)


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 3, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50
) -> DataFrame:
    """Delete later copies of every run of ``min_lines`` or more lines, within and across texts.

    Shorter runs, single lines too, count as well if they hold ``min_words`` or more words,
    since a paragraph often stands on one line.

    The first copy, by document id and then by line, stays. Lines end at ``\\n`` and are
    compared exactly; blank ones belong to the line before them, so they neither make nor
    break a run. Returns all input columns with the new text, and ``n_lines`` (lines with
    content) and ``n_removed``, which replace input columns of these names.

    A null text stays null and an empty one empty, both with 0 lines. Rows equal in id and
    text are one document and keep or lose the same lines. Null ids come first in order.
    """
    own = [c for c in docs.columns if c.lower() not in ("n_lines", "n_removed")]
    rows = docs.select(
        F.struct(F.lit(0).alias("0"), *[F.col(f"`{c}`") for c in own if c != text_col]).alias("row"),
        F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")).alias("doc"),
        F.col(text_col).alias("text"),
    )
    pieces = F.split("text", LINE_END, -1)
    lines = rows.select("doc", F.posexplode(pieces).alias("line", "piece")).where(F.col("piece").rlike(CONTENT))
    content = F.substring_index("piece", "\n", 1)
    # Two hashes of 64 bits name a line; one would collide among billions of lines.
    names = [F.xxhash64(content).alias("name"), F.xxhash64(F.reverse(content)).alias("name2")]
    words = F.regexp_count(content, F.lit(WORD)).alias("words")
    # Splitting the texts costs more than reading their lines' names again.
    named = stored(lines.select(F.struct("doc", "line").alias("place"), words, *names))
    runs = repeated_runs(named, min_lines, min_words)
    gone = runs.select("doc", F.explode(F.sequence("line", F.col("line") + F.col("size") - 1)).alias("line"))
    gone = stored(gone.groupBy("doc").agg(F.collect_set("line").alias("gone")))

    # Most texts lose nothing and stay where they are.
    losing, whole = _split_by_key(rows, gone, "doc")
    none = F.array().cast("array<int>")
    joined = losing.join(gone, "doc", "left").withColumn("gone", F.coalesce("gone", none)).unionByName(whole.withColumn("gone", none))
    joined = joined.select("row", "gone", pieces.alias("pieces"))
    places = F.when(F.size("pieces") > 0, F.sequence(F.lit(0), F.size("pieces") - 1))
    left = F.transform(F.array_except(places, "gone"), lambda i: F.get("pieces", i))
    text = F.when(F.size("gone") > 0, F.array_join(left, "\n")).otherwise(F.array_join("pieces", "\n"))
    first_blank = (~F.get("pieces", F.lit(0)).rlike(CONTENT)).cast("long")
    return joined.select(
        *[text.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in own],
        F.coalesce(F.size("pieces") - first_blank, F.lit(0)).alias("n_lines"),
        F.size("gone").cast("long").alias("n_removed"),
    )
