"""ledgerline: batch cleaning and spec-driven ETL on Spark DataFrames.

Every operator is an ordinary ``DataFrame -> DataFrame`` or ``Column -> Column``
function, so it can be used alone or chained into one lazy Spark plan:

* ``ledgerline.sources``   -- readers, writers, Parquet stages and run-stamped snapshots
* ``ledgerline.functions`` -- column expressions (blank tests, date rules, stamps, amounts)
* ``ledgerline.operators`` -- cleaning, data-quality reports, snapshot housekeeping,
  approximate statistics and holder linking
* ``ledgerline.plans``     -- YAML job specs, user-function binding and the pipelines
* ``ledgerline.streaming`` -- Structured Streaming ingest, dedup, counts and upserts
"""

__version__ = "0.1.0"
