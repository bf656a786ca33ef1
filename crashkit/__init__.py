"""crashkit: road-crash record analytics on Apache Spark.

The package turns the raw extracts a crash-records office publishes (crash
report versions, units, persons, charges, damaged property, licence
endorsements and restrictions) into reports. Every analysis is a lazy function
from DataFrames to a DataFrame built from Spark's own joins, aggregates,
windows and state, so Catalyst plans it and the work scales with the cluster.

Layout:

* ``crashkit.sources``   - reading the extracts (Parquet or header CSV) and
  writing one-file CSV reports.
* ``crashkit.functions`` - column expressions shared by the analyses (text
  normalisation, categories, bands, validity rules).
* ``crashkit.operators`` - reusable relational building blocks (current
  version per key, pair counting without materialising pairs, ranking,
  exact quantiles, connected components, k-means, sampling, sketches).
* ``crashkit.plans``     - the analyses and batch jobs themselves.
* ``crashkit.streaming`` - Structured Streaming jobs over landing folders.
"""

__version__ = "0.1.0"
