"""Helpers the document operators share: computed text columns and lineage cuts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from suara.session import checkpoint_dir

#: Texts handed to a compute function at once; bounds a task's memory beside its longest text.
TEXTS_AT_ONCE = 1000
#: Groups (labels, languages) that a sample has at most.
MAX_GROUPS = 1000

Compute = Callable[[list], dict]


def with_text_columns(
    docs: DataFrame,
    text_col: str,
    added: str,
    make_compute: Callable[[], Compute],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add columns computed in Python from each whole text.

    ``make_compute`` is called once per task and returns a function from a list of texts
    (None where null) to a dict of equally long lists, one per column of the DDL string
    ``added``. ``keep`` names the input columns to return (default: all). An input column
    with the name of an added one is replaced.
    """
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    new = StructType.fromDDL(added)
    taken = {name.lower() for name in new.names}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    rows = docs.select(*[f"`{c}`" for c in dict.fromkeys([*kept, text_col])])
    out = StructType([rows.schema[c] for c in kept] + list(new))
    types = to_arrow_schema(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make_compute()
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                found = compute(part.column(text_col).to_pylist())
                columns = [part.column(c) for c in kept]
                columns += [pa.array(found[f.name], type=f.type) for f in types]
                yield pa.RecordBatch.from_arrays(columns, names=out.names)

    return rows.mapInArrow(run, out)


def cut(frame: DataFrame) -> DataFrame:
    """Compute a frame once into the shared checkpoint folder and go on from there.

    Lost executors then cost a read of the files, not the work before them.
    """
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def sample_by_hash(rows: DataFrame, group: str, value: str, per_group: int, groups: int = MAX_GROUPS) -> DataFrame:
    """Up to ``per_group`` different values of each group, those with the smallest hashes.

    The groups' sizes first set a limit on the hash which about four times as many rows meet,
    so that a large group does not send all its rows to the task that ranks them. Only the
    ``groups`` largest groups are sampled, which keeps the broadcast sizes small.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("size"))
    found = sizes.orderBy(F.desc("size"), group).limit(groups).collect()
    # A join that Spark plans as a shuffle would deal all rows by group before thinning them.
    known = F.broadcast(rows.sparkSession.createDataFrame(found, sizes.schema))
    place = F.xxhash64(value)
    likely = rows.join(known, group).where(place / F.lit(2.0**64) + 0.5 < 4.0 * per_group / F.col("size"))
    first = F.row_number().over(Window.partitionBy(group).orderBy(place, value))
    ranked = likely.select(group, value).distinct().withColumn("rank", first)
    return ranked.where(F.col("rank") <= per_group).select(group, value)
