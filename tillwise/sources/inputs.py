"""Readers for the input tables, each stored as a Parquet file or directory `<name>.parquet`."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.session import set_default_partition_sizes, scale_shuffle_partitions
from tillwise.sources import file_checks, files
from tillwise.sources.schemas import SCHEMAS, validate_schema

# Approximate micro-batch size when a stream processes a backlog. Each batch commits separately.
BATCH_BYTES = 64 * 2**30

# By default, Spark ignores late-arriving files that are over a week older than the newest file.
UNLIMITED_FILE_AGE = "36500d"


def read_table(
    spark: SparkSession, table: str, path: str, thorough: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    All files are validated first, because Spark would silently read a missing column as nulls.
    Validating timestamp and array columns requires a scan, so they are checked only in the first
    file unless `thorough` is set. Jobs that load tables or use those columns set it.

    Also sets partition sizes suited to these narrow rows, unless the session already overrides
    them, and scales the initial number of shuffle partitions to the table size.
    """
    set_default_partition_sizes(spark)
    if files.is_directory(spark, path):
        file_checks.validate_file_schemas(spark, table, path, thorough)
    validate_schema(table, spark.read.parquet(path).schema)
    df = spark.read.schema(SCHEMAS[table]).parquet(path)
    # Spark has already listed the files, so the size estimate also covers glob paths.
    scale_shuffle_partitions(
        spark, df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    )
    return df


class Inputs:
    """Lazy access to the tables in an input directory. Only requested tables need to exist.

    If `before_week` is set, `baskets` and `coupons` are filtered to earlier weeks.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, before_week: int | None = None
    ):
        self.spark = spark
        self.folder = input_dir
        self.before_week = before_week

    def before(self, week: int | None) -> "Inputs":
        """Return these inputs with purchases and offers limited to before `week`, if given."""
        if week is None or (self.before_week is not None and self.before_week <= week):
            return self
        return Inputs(self.spark, self.folder, week)

    def path(self, table: str) -> str:
        return files.join(self.folder, f"{table}.parquet")

    def read(self, table: str, thorough: bool = False) -> DataFrame:
        df = read_table(self.spark, table, self.path(table), thorough)
        if self.before_week is not None and table in ("baskets", "coupons"):
            return df.filter(F.col("week") < self.before_week)
        return df

    def stream(self, table: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Read the table's existing and new files as a stream with the declared schema.

        A file with a missing or mistyped column fails its micro-batch, whenever it arrives.
        """
        self.read(table)
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge=UNLIMITED_FILE_AGE
        )
        # File streams require a directory or a glob. This glob also matches a single-file table.
        glob_pattern = files.join(self.folder, f"{{{table}.parquet}}")
        return file_checks.read_validated_stream(reader, table, glob_pattern)

    def fingerprint(self, *tables: str) -> dict[str, int]:
        """Return a fingerprint of the tables' file metadata, used to detect stale results."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        files_df = reader.load([self.path(table) for table in tables])
        digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        stats = (
            files_df.agg(F.count("*").alias("files"), digest.alias("digest"))
            .first()
            .asDict()
        )
        return (
            stats
            if self.before_week is None
            else {**stats, "before_week": self.before_week}
        )

    @cached_property
    def baskets(self) -> DataFrame:
        return self.read("baskets")

    @cached_property
    def coupons(self) -> DataFrame:
        return self.read("coupons")

    @cached_property
    def shoppers(self) -> DataFrame:
        return self.read("shoppers")

    @cached_property
    def products(self) -> DataFrame:
        return self.read("products")
