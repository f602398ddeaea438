"""leakguard: revenue-leakage auditing of e-commerce billing data on Apache Spark.

The library loads raw order, order-line, product and customer data, checks its
quality, recomputes what every line, order and product should have been worth in
exact decimal arithmetic, and rolls the differences ("leakage") up by company,
product, acquisition channel and customer.

Layout:

* ``functions``  column-level helpers: exact money rounding and ratios, text folding.
* ``sources``    table readers, CSV loaders, the raw order-file parser, catalog storage.
* ``operators``  DataFrame -> DataFrame audits: quality checks, silver, gold, reports,
                 analytics, estimates and merges.
* ``plans``      runnable jobs taking ``(spark, tables_dir)``; each reads the stored
                 tables and returns the result DataFrame.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
