"""ledgerflow: batch and streaming data jobs for order and customer data on Apache Spark.

The library is a set of plain functions from DataFrames to DataFrames:

* ``sources``   -- table readers with declared schemas, file and database sources and sinks,
                   and a versioned snapshot store for tables that are updated in place.
* ``operators`` -- reusable relational building blocks (joins, aggregates, set operations,
                   per-group selection, data-quality checks).
* ``functions`` -- column expressions (strict typing of raw text, masking, rendering).
* ``plans``     -- the jobs themselves: order analytics, change detection and upserts,
                   effective-dated address history (type 2 dimension), landing-file routing.
* ``streaming`` -- the same jobs fed continuously by Structured Streaming.

Every job leaves planning and execution to Spark; the caller owns the session.
"""

__all__ = ["sources", "operators", "functions", "plans", "streaming", "jobs"]
