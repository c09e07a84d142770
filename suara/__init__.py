"""suara: sentiment enrichment of social-media posts on Apache Spark.

The package selects and deduplicates scraped posts, matches them to entities and
reporting periods, scores their sentiment with a language-model client supplied by
the caller, and writes the scored rows as JSON Lines. Every step is a function from
DataFrame to DataFrame, so steps compose with ``DataFrame.transform``.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions and classes by value when Spark ships them.

    Executors then need pyspark, pyarrow and pandas but not this package, which
    keeps jobs runnable from any working directory without ``--py-files``.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
