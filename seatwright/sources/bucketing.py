"""Read and write bucketed Spark tables without persistent catalog entries.

Spark can only get bucketing and sort metadata from a catalog, so each directory is registered as
an external table just long enough to write it or to plan a scan of it.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.seatwright_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class BucketSpec:
    """Table layout with ``count`` buckets, hash-partitioned by ``key``, each sorted by ``order``.

    Aggregations and windows that include the key, and joins on it, need no shuffle.
    """

    count: int
    key: str
    order: Sequence[str]

    def write(self, df: DataFrame, path: str) -> None:
        """Write a DataFrame to a new directory, with one file per bucket."""
        writer = df.repartition(self.count, self.key).write.bucketBy(
            self.count, self.key
        )
        with _temp_table_name(df.sparkSession) as table_name:
            writer.sortBy(*self.order).saveAsTable(
                table_name, format="parquet", path=path
            )

    def read(self, spark: SparkSession, schema: StructType, path: str) -> DataFrame:
        """Read a directory written with this spec as a bucketed table."""
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temp_table_name(spark) as table_name:
            spark.sql(f"""
                CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet
                CLUSTERED BY ({self.key}) SORTED BY ({", ".join(self.order)})
                INTO {self.count} BUCKETS LOCATION '{escaped_path}'""")
            return spark.table(table_name)
