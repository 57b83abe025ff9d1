"""snapgate: safe publishing of department tables, as Spark DataFrame jobs.

Every dataset goes through the same pass: check the new snapshot against the
published copy (schema, types, row-count drift, content), publish it as a whole
replacement when the checks pass, reconcile who may read it, and record the run
and the date its data last changed.  Each step is a DataFrame-in,
DataFrame-out operator that runs over all datasets at once.

Subpackages:

* ``sources``   - reading the input tables and versioned writes.
* ``functions`` - column expressions shared by the operators.
* ``operators`` - the checks, diffs, grant planning, tracker and lookups.
* ``plans``     - multi-step jobs: preflight report, publishing, the whole pass.
* ``streaming`` - run facts consumed as a stream.
* ``jobs``      - one entry point per query, taking (spark, tables_dir).
"""

__all__ = ["functions", "jobs", "operators", "plans", "sources", "streaming"]
