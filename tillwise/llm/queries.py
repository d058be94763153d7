"""Predefined corpus queries. Each applies one operator to a full table in an input folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import bpe
from tillwise.llm.decontamination import flag_contamination
from tillwise.llm.jaccard import JaccardJoin, JoinSettings
from tillwise.llm.licenses import scan_licenses
from tillwise.llm.line_dedup import dedup_lines
from tillwise.llm.quality_model import score_quality
from tillwise.llm.quality_rules import assess_quality
from tillwise.llm.sharding import assign_shards
from tillwise.llm.toxicity import flag_toxic
from tillwise.llm.urls import Rule, filter_urls
from tillwise.sources import files

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
N_SHARDS = 24
TOXIC_FROM, GOOD_FROM = 0.7, 0.5


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(files.join(folder, f"{table}.parquet"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    vocabulary = bpe.Vocabulary.from_file()
    encoded = bpe.encode(read_table(spark, folder, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component and links at 0.9 Jaccard similarity on 3-word shingles."""
    settings = JoinSettings(width=3, similarity=0.9)
    return JaccardJoin(read_table(spark, folder, "documents"), settings).classes()


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to similarity to rule-matched pages."""
    return filter_urls(read_table(spark, folder, "pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word and line metrics, its cleaned text, and whether it is kept."""
    return assess_quality(read_table(spark, folder, "documents"))


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the license phrases and license templates found in each document."""
    return scan_licenses(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. `predicted` uses a fixed threshold, `flagged` a per-language one."""
    labels = _read_training_labels(spark, folder, "toxic")
    return _with_prediction(
        flag_toxic(read_table(spark, folder, "documents"), labels), TOXIC_FROM
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, with the matching items and positions."""
    documents = read_table(spark, folder, "documents")
    return flag_contamination(documents, read_table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's model quality score and the passage with the highest attention weight."""
    labels = _read_training_labels(spark, folder, "quality")
    scores = score_quality(read_table(spark, folder, "documents"), labels)
    return _with_prediction(scores, GOOD_FROM)


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot across `N_SHARDS` shards of nearly equal byte size."""
    layout = assign_shards(read_table(spark, folder, "documents"), N_SHARDS)
    law_col = F.lit("bytes").alias("law")
    grown_shard_col = F.lit(None).cast("int").alias("grown_shard")
    return layout.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with exact and near-duplicates of earlier lines removed."""
    return dedup_lines(read_table(spark, folder, "documents"))


def _is_holdout() -> Column:
    """Return a predicate for the third of documents whose labels are held out from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def _read_training_labels(
    spark: SparkSession, folder: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, folder, "labels").filter(~_is_holdout())
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    extra_cols = scores.drop("doc_id", "score").columns
    return scores.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted, *extra_cols
    )
