"""Five-stage pipeline that turns raw documents into token IDs.

Each stage takes a Spark session, the previous stage's output, and the input directory. Its
result is written as Parquet to the shared checkpoint directory and read back by the next stage, so
losing an executor only requires recomputing tasks from the current stage.

All stages except the last preserve the input columns and keep `n_chars` in sync with the text.
Null and empty texts are dropped in the first stage, and duplicate rows in the third. Nulls in other
columns pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import bpe
from tillwise.llm.decontamination import decontaminate
from tillwise.llm.frames import stored
from tillwise.llm.jaccard import JaccardJoin, JoinSettings
from tillwise.llm.line_dedup import remove_duplicate_lines
from tillwise.llm.quality_rules import clean_documents
from tillwise.llm.queries import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove menu, boilerplate and unpunctuated lines, and drop documents that fail the rules."""
    return _update_char_count(clean_documents(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left with no words."""
    return _update_char_count(remove_duplicate_lines(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per cluster (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return JaccardJoin(docs, JoinSettings(width=5, similarity=0.8)).deduplicated()


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table in `sf_dir`."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, the packed `tokens`, and the SHA-256 of the decoded text."""
    vocabulary = bpe.Vocabulary.from_file()
    decoded_df = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    digest = F.sha2("decoded", 256).alias("decoded_sha256")
    return decoded_df.select("doc_id", "n_tokens", "tokens", digest)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
