"""basketry: market-basket analytics as composable Spark DataFrame operators.

The package turns purchase rows ``(order, product)`` into baskets, expands
baskets into product pairs, counts the orders behind every pair and derives
rankings, similarities, rules, graphs and reports from those counts.  Every
step is a ``DataFrame -> DataFrame`` function built from Spark's own
functions, so Catalyst plans the whole job and the same code runs on a laptop
or on a cluster.

Layout:

* ``sources``   - table, text and CSV readers and writers
* ``functions`` - column expressions (line parsing, labels, name cleaning)
* ``operators`` - reusable DataFrame operators (baskets, pairs, sketches, ...)
* ``plans``     - named jobs over the grocery tables, ``(spark, base) -> DataFrame``
* ``streaming`` - Structured Streaming and incremental jobs
"""

__version__ = "0.1.0"
