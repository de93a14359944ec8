"""Banking and insurance analytics on Spark DataFrames.

The package is layered:

* ``sources``   - declared schemas of the raw source tables, readers, catalog writes and merges.
* ``functions`` - Column-level helpers (exact money rounding, strict time parsing, rule chains,
  bands, great-circle distance) that stay inside Spark's generated code.
* ``operators`` - reusable DataFrame operators (profiling, shares, top-k, z-scores, correlation,
  exact quantiles, model metrics, feature pipelines) that know no business names.
* ``plans``     - the business reports and jobs for customer transactions, loans, card fraud,
  insurance claims and branch performance, composed from the operators.
* ``streaming`` - Structured Streaming jobs over the transaction and card-payment feeds.

Every public job takes a ``SparkSession`` and the folder that holds the source tables and returns
a lazy ``DataFrame`` (jobs that must write or fit do so and return what they stored).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
