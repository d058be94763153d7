"""Evaluate a previous model's logged scores against actual purchases."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.config import SPLIT_WEEKS
from tillwise.operators import baselines, events, metrics
from tillwise.operators.catalogue import build_catalogue
from tillwise.plans.training import evaluate_logged_scores
from tillwise.sources.inputs import Inputs


def evaluate_stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact AUC of the holdout week's logged scores and the current parameter set."""
    report = evaluate_logged_scores(Inputs(spark, data_dir))
    return report.select("n_rows", "positives", "auc", "param_set")


def fold_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss of each week's logged scores."""
    return metrics.mean_log_loss(_load_labelled_scores(spark, data_dir), ["week"])


def auc_by_shopper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC of the logged scores per week and shopper."""
    scores = _load_labelled_scores(spark, data_dir)
    return metrics.exact_auc(scores, ["week", "shopper"], small_groups=True)


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each week's AUC to within 0.001 without sorting the scores."""
    return metrics.estimated_auc(_load_labelled_scores(spark, data_dir), ["week"])


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean score with purchase rate per week and decile to assess calibration."""
    return metrics.calibration(_load_labelled_scores(spark, data_dir), ["week"])


def top_scored_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-scoring products per shopper and week, with purchase labels."""
    return metrics.top_products(_load_labelled_scores(spark, data_dir))


def history_baseline_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC of the popularity, frequency and recency baselines for each test week."""
    inputs = Inputs(spark, data_dir)
    purchases = events.purchases(inputs.baskets)
    catalogue = build_catalogue(inputs.products)
    return baselines.compute_baseline_auc(
        purchases, inputs.shoppers, catalogue, SPLIT_WEEKS
    )


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return metrics.label_scores(inputs.read("stored_scores"), inputs.baskets)
