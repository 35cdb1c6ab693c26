"""Ready-made jobs. Each takes a ``SparkSession`` and the folder holding the
tables (``{root}/{table}.parquet``) plus its own parameters, and returns a
lazy DataFrame; the jobs that also store results take an output folder."""
