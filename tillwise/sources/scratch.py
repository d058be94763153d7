"""Storage for intermediate results in the cluster's shared checkpoint directory."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`), optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillwise-")
    if not sc.getCheckpointDir():
        # Gradient boosting truncates its lineage only if the directory is set on the SparkContext.
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_directory(spark: SparkSession) -> str:
    """Create a shared temporary directory that is deleted when the application exits."""
    return files.create_temp_directory(spark, get_checkpoint_root(spark), "tillwise")


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared checkpoint directory and read it back.

    This truncates the lineage in a way that survives executor loss, and downstream reads still
    benefit from column pruning and filter pushdown.
    """
    spark = rows.sparkSession
    path = files.join(create_scratch_directory(spark), "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
