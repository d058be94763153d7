"""Expected revenue and coupon selection for the prediction week, using the saved response model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.config import SPLIT_WEEKS
from tillwise.coupons.response import ResponseModel, backtest, replay_plans
from tillwise.coupons.search import SearchRules, build_initial_coupons
from tillwise.functions.values import coalesce_zero
from tillwise.operators import events
from tillwise.plans.issuing import publish, load_response_model
from tillwise.sources.inputs import Inputs
from tillwise.sources.stored import Workspace

COUPON = ["shopper", "slot", "product", "discount"]


def initial_coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial coupons for each shopper's greedy search."""
    return _build_initial_coupons(_load_model(spark, data_dir))


def score_prediction_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price and purchase probability per shopper and product, given the initial coupons."""
    model = _load_model(spark, data_dir)
    scores = model.score(_build_initial_coupons(model)).withColumn(
        "discount", coalesce_zero("discount")
    )
    return scores.select("shopper", "product", "discount", "price", "probability")


def expected_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shopper's expected revenue and purchases with initial coupons and with none."""
    model = _load_model(spark, data_dir)
    return model.compare(_build_initial_coupons(model))


def coupon_candidate_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected revenue of the initial coupons with each candidate in the first slot."""
    model = _load_model(spark, data_dir)
    other_slots = _build_initial_coupons(model).filter(F.col("slot") != 0)
    return model.candidates(other_slots).drop("revenue_without")


def best_single_coupon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shopper's highest-revenue coupon and whether it beats the no-coupon baseline."""
    return _load_model(spark, data_dir).best_single()


def greedy_coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shopper's coupons after one greedy pass, with the revenue after each slot."""
    plan = _load_model(spark, data_dir).search()
    return plan.selectExpr(*COUPON, "slot_revenue AS expected_revenue")


def greedy_coupons_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shopper's coupons at convergence, when no single-slot change adds revenue."""
    plan = _load_model(spark, data_dir).search(SearchRules(converge=True))
    return plan.selectExpr(*COUPON, "final_revenue AS expected_revenue", "sweeps")


def greedy_distinct_coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the `greedy_coupons` search, requiring five distinct products per shopper."""
    plan = _load_model(spark, data_dir).search(SearchRules(allow_repeats=False))
    return plan.selectExpr(*COUPON, "slot_revenue AS expected_revenue")


def coupon_plan_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected redemptions, revenue and discount cost of the selected coupons."""
    model = _load_model(spark, data_dir)
    return model.cost(model.search())


def publish_coupon_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the requested slots with the selected coupons and return the issued coupon table."""
    inputs = Inputs(spark, data_dir)
    return publish(
        load_response_model(inputs).search(), inputs, Workspace.temporary(spark)
    )


def revenue_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and actual revenue per test week and shopper, using historical offers."""
    inputs = Inputs(spark, data_dir)
    activity = events.activity(inputs.baskets, inputs.coupons)
    return backtest(
        activity, inputs.shoppers, load_response_model(inputs).catalogue, SPLIT_WEEKS
    )


def coupon_plan_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether historical offers earned more on products the search would have selected.

    The search is rerun for each test week using the purchases before that week.
    """
    inputs = Inputs(spark, data_dir)
    activity = events.activity(inputs.baskets, inputs.coupons)
    return replay_plans(load_response_model(inputs), activity, SPLIT_WEEKS)


def _load_model(spark: SparkSession, data_dir: str) -> ResponseModel:
    return load_response_model(Inputs(spark, data_dir))


def _build_initial_coupons(model: ResponseModel) -> DataFrame:
    return build_initial_coupons(model.shoppers, model.catalogue)
