"""Which monitored entities a post names, found in one pass over its text."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suara.functions.text import is_blank, lower_case

#: Names that one automaton holds; more of them take further passes over the texts.
NAMES_AT_ONCE = 200_000


def monitored_entities(periods: DataFrame) -> DataFrame:
    """The entities of the calendar: ``name`` in lower case, and ``entity`` as it is written.

    Blank and null names are left out. Names that differ only in case are one entity, written
    as the smallest of them in code point order.
    """
    names = periods.where(F.col("entity").isNotNull() & ~is_blank("entity"))
    return names.groupBy(lower_case("entity").alias("name")).agg(F.min("entity").alias("entity"))


def posts_by_named_entity(posts: DataFrame, names: DataFrame) -> DataFrame:
    """One row per post and entity that its text names: ``post_id, text, entity, searched``.

    ``names`` comes from :func:`monitored_entities`. A text names an entity if it contains its
    name as plain text, whatever the case. ``searched`` says whether a search for that entity
    found the post. All names are looked for at once by an Aho-Corasick automaton in each task
    (package ``pyahocorasick``), so the work does not grow with their number, and posts are
    never joined with entities. A post is a distinct post id and text; null texts name nothing.
    """
    rows = posts.where(F.col("text").isNotNull())
    rows = rows.select("post_id", "text", lower_case("text").alias("lowered"), lower_case("entity").alias("own"))
    out = f"post_id {posts.schema['post_id'].dataType.simpleString()}, text string, entity string, searched boolean"
    blocks = max(1, -(-names.count() // NAMES_AT_ONCE))
    found = None
    for block in range(blocks):
        known = [tuple(r) for r in names.where(F.pmod(F.xxhash64("name"), F.lit(blocks)) == block).select("name", "entity").collect()]
        ready = posts.sparkSession.sparkContext.broadcast(known)

        def scan(batches: Iterator[pa.RecordBatch], ready=ready) -> Iterator[pa.RecordBatch]:
            import ahocorasick

            automaton = ahocorasick.Automaton()
            for name, entity in ready.value:
                automaton.add_word(name, (name, entity))
            if not len(automaton):
                return
            automaton.make_automaton()
            for batch in batches:
                row, entities, searched = [], [], []
                for i, (text, own) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
                    for name, entity in {match for _, match in automaton.iter(text)}:
                        row.append(i)
                        entities.append(entity)
                        searched.append(name == own)
                if row:
                    kept = batch.select([0, 1]).take(pa.array(row))
                    columns = [*kept.columns, pa.array(entities, pa.string()), pa.array(searched, pa.bool_())]
                    yield pa.RecordBatch.from_arrays(columns, names=["post_id", "text", "entity", "searched"])

        part = rows.mapInArrow(scan, out)
        found = part if found is None else found.unionByName(part)
    return found.groupBy("post_id", "text", "entity").agg(F.max("searched").alias("searched"))
