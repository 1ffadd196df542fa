"""tsrefinery: a PySpark engine for periodically republished statistical time series.

The library lands a remote folder of tab-separated series files and a JSON population
document, refines them through raw, cleaned and star-schema tables, and answers
analytical questions over the star model.  Every operator is a plain
``DataFrame -> DataFrame`` function on stock Apache Spark, so jobs compose into one
Catalyst plan and scale with the cluster.

Subpackages:

* ``functions`` - column expressions (space trimming, strict number parsing, labels).
* ``sources``   - readers and writers for the landed files and the project tables.
* ``operators`` - generic relational building blocks (latest-wins, expectations, top-1).
* ``plans``     - the domain jobs: cleaning, the star model, serving queries, sync plans,
  history, checks, statistics and the refresh pipeline.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
