"""tillwise: retail sales analytics as composable Spark DataFrame operators.

The library turns raw invoice lines and a live transaction feed into cleaned
tables, data-quality reports, market-basket rules, demand forecasts with
safety stock, customer segments, windowed live metrics and alerts, and the
report queries that sit on top of those results.

Layout:

* ``tillwise.sources``   -- reading and writing tables, the message feed, keyed result tables
* ``tillwise.functions`` -- reusable column expressions (parsing, calendars, ranking)
* ``tillwise.operators`` -- ``DataFrame -> DataFrame`` operators, grouped by subject
* ``tillwise.streaming`` -- Structured Streaming fan-out with upserting sinks
* ``tillwise.plans``     -- end-to-end jobs and the named query catalog
"""

__version__ = "0.1.0"
