"""strata: data validation and reconciliation on Spark.

The package answers point-in-time questions over system-versioned tables,
builds version timelines, compares JSON documents and ranks their
differences, validates documents against JSON Schemas, reconciles stored web
pages and API responses with the system of record, and summarises check
results across runs. Every operator is a plain function from DataFrames (or
Columns) to DataFrames (or Columns), so the optimizer sees one plan.

Sub-packages:

* ``sources``   - typed table readers, JDBC, named SQL catalog, HTTP fetch, result store
* ``functions`` - Column-level helpers (formatting, dates, URLs, JSON, HTML)
* ``operators`` - DataFrame operators (as-of, versions, diff, checks, reports)
* ``plans``     - ready-made jobs over a folder of tables, one function per job
* ``streaming`` - Structured Streaming variants of the incremental jobs
"""

__version__ = "0.1.0"
