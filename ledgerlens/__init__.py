"""ledgerlens: retail analytics on Spark.

Three business domains share one set of building blocks:

* sales performance (``operators.sales``): revenue, margin, growth, rankings, funnels;
* subscription retention (``operators.retention``): cohorts, churn, lifetime value, RFM;
* fulfilment operations and data quality (``operators.operations``, ``operators.quality``):
  SLA scorecards, rolling trends, bottlenecks, rule checks, scoring and cleaning.

Operators are plain ``DataFrame -> DataFrame`` functions built from Spark's own expressions,
so Catalyst plans them and they run unchanged from a laptop to a cluster. ``plans`` wires the
operators to tables on disk, ``sources`` reads and writes those tables with declared schemas,
and ``streaming`` keeps the feed-cleaning and data-quality jobs current as rows land.
"""

__version__ = "0.1.0"
