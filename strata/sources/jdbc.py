"""Reading a database table in parallel over JDBC.

Spark splits the read into ``num_partitions`` range queries on a numeric
``partition_column``; each task opens its own connection, and filters and
column pruning are pushed into the queries. Without explicit bounds they are
read first with one small ``min``/``max`` query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict | None = None) -> tuple:
    """``(min, max)`` of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return row[0], row[1]


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              num_partitions: int = 8, lower: int | None = None, upper: int | None = None,
              properties: dict | None = None, fetch_size: int = 10_000) -> DataFrame:
    """A database table as a DataFrame, read in ``num_partitions`` ranges when
    ``partition_column`` is given."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower is None or upper is None:
        lo, hi = column_bounds(spark, url, table, partition_column, props)
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
    if lower is None or upper is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(lower),
                           upperBound=int(upper) + 1, numPartitions=num_partitions, properties=props)
