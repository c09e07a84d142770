"""Composed jobs, and ready-made runs of each job over a folder of tables.

Every ``(spark, tables_dir)`` function here reads the tables it needs from a folder
holding ``<table>.parquet`` datasets and returns the job's result as a DataFrame.
The scoring runs use the offline presets of :mod:`suara.plans.offline`, so they are
reproducible without a model service; production callers use the same operators
with their own client factory and templates.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str | None:
    """The DuckDB SQL stating what run ``name`` returns, if one is written.

    ``{other}`` in a statement stands for the statement of the run ``other``.
    """
    path = _SQL_DIR / f"{name}.sql"
    if not path.exists():
        return None
    return re.sub(r"\{([a-z_]+)\}", lambda m: reference_sql(m[1]), path.read_text(encoding="utf-8"))


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
