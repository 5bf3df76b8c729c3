"""strata: bronze / silver / gold warehouse loading and ETL-corpus analysis on Spark.

Every public function takes and returns Spark DataFrames (or writes tables and
reads them back), so a whole load is one lazy logical plan that Catalyst
optimizes and the executors run.  Sub-packages:

* ``sources``   - reading landed tables, landing raw files, sinks
* ``operators`` - staging, versions, incremental loads, translations,
                  dimensional builds, quality checks, reconciliation, profiles
* ``functions`` - column functions of the legacy SQL dialect, custom functions
* ``plans``     - the warehouse models and the migration-analysis jobs
* ``streaming`` - Structured Streaming loads
"""

__version__ = "0.1.0"
