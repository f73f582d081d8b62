"""eventide: event-stream analytics on Spark.

Call logs, login events and text lines are processed with plain
``DataFrame -> DataFrame`` functions that work on batch tables and, where
Structured Streaming allows it, on streams. Sub-packages:

* ``functions``  - column expressions (parsing, tokens, UTF-8, UTC time text)
* ``sources``    - readers: parquet tables, CSV tables, topic records, text, a
                   partitioned Python connector
* ``operators``  - the analytics: routing, windows, watermarks, lateness,
                   running totals, gaps, alerts, sequence matching, lookups
* ``plans``      - named jobs that read the tables of a data folder and return
                   the result DataFrame
* ``streaming``  - streaming forms, restartable jobs and stateful processors
* ``sinks``      - file, JDBC, topic and hash-store writers
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions and classes by value, so Python workers
    run user functions, table functions and pandas steps without the package
    being installed on the executors."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
