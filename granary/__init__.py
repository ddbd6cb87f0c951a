"""granary: a Spark-native crop-production and rainfall warehouse.

The package turns delivered crop lines and an annual rainfall series into a
checked star schema (a staging table, five dimensions and a fact table),
reports across it, and reconciles the star with its staging data.

Layout:

* ``sources``   -- declared input schemas, file and table readers, table sinks.
* ``functions`` -- column expressions (title case, crop-year parsing, exact sums).
* ``operators`` -- schema-agnostic DataFrame operators (gap-free ids, joins,
  reconciliation, top-k, set-similarity joins, connected components).
* ``plans``     -- the warehouse's jobs and reports, built from the operators.
* ``streaming`` -- Structured Streaming versions of the landing and upkeep jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
