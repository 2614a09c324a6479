"""cairn: applied data science jobs expressed as Spark DataFrame plans.

Every operator takes and returns DataFrames. Profiling, feature engineering,
model fitting and scoring, regression diagnostics, text sentiment, sensor
smoothing, funnel flags and image/detection jobs all run as Spark SQL,
Spark ML or Structured Streaming plans, so they scale with the cluster.

Subpackages:

* ``sources``   - table loaders with explicit schemas, file readers and writers
* ``functions`` - column expressions (seeded draws, text cleaning, colour maths)
* ``operators`` - reusable DataFrame -> DataFrame operators
* ``plans``     - the named jobs, each ``(spark, base_dir) -> DataFrame``
* ``streaming`` - Structured Streaming versions of the post and frame jobs
"""

__version__ = "0.1.0"
