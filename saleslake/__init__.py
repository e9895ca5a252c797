"""saleslake: a Spark-native sales and distribution analytics engine.

The package turns six landed sales feeds (customers, orders, order items,
payments, products, sellers) into validated bronze tables, curated silver
masters and a sales fact, and then into sales KPIs, data-quality metrics and
reconciliations.  Every step is an ordinary DataFrame function so Catalyst can
push filters, prune columns and pick join strategies.

Layout:

* ``sources``   - feed contracts, feed/CSV scans, the table store (sinks).
* ``functions`` - column-level helpers (name cleaning, money, periods, text).
* ``operators`` - bronze, silver, KPI, analytics, quality and merge operators.
* ``plans``     - the refresh jobs that write the layers in order.
* ``streaming`` - Structured Streaming jobs that process landed files as they
  arrive.
* ``queries``   - one ``(spark, data_dir) -> DataFrame`` function per named
  query, reading the landed feed tables under ``data_dir``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
