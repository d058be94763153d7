"""Bucketed Parquet directories that Spark reads back hash-partitioned by the bucket key.

Joins, aggregations and windows on that key avoid shuffling the stored rows. Spark tracks
bucketing only in its catalog, so each directory is registered as an external table just long
enough to write or open it.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.sources import files


class BucketSpec(NamedTuple):
    key: str
    count: int

    def write(self, rows: DataFrame, path: str) -> None:
        """Write to a new directory. Input partitioned by this spec yields one file per bucket."""
        spark = rows.sparkSession
        writer = rows.write.bucketBy(self.count, self.key).sortBy(self.key)
        with _temporary_table_name(spark) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=files.qualify_path(spark, path)
            )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({self.key}) INTO {self.count} BUCKETS LOCATION :path",
                {"path": files.qualify_path(spark, path)},
            )
            return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = files.generate_unique_name("tillwise").replace("-", "_")
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
