"""marketfold: equity market data ingestion, momentum model and rebalance plans on Spark.

The package is organised by role:

* ``sources``    read landed vendor and broker data with declared schemas, write and load CSV.
* ``functions``  column expressions (bar dates, attribute text, New York trade day, cents rounding).
* ``operators``  pure ``DataFrame -> DataFrame`` steps: batch checks, the keyed upsert fold,
                 model features, quantile bins, portfolios, order plans, trade bars, audits.
* ``plans``      jobs that tie operators to storage: the bar store, staged loads, query entry points.
* ``streaming``  Structured Streaming jobs that keep the stored tables current.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
