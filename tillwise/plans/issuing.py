"""Coupon pipeline: train the final model, select each shopper's best coupons and publish them."""

from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.columns import FINAL_COLUMNS
from tillwise.config import CHUNK_SIZE, PREDICTION_WEEK, split_weeks_before
from tillwise.coupons.boosted import search_with_model
from tillwise.coupons.response import ResponseModel
from tillwise.coupons.search import PLAN_SCHEMA, SearchRules
from tillwise.learning.model import PurchaseModel
from tillwise.learning.settings import TreeSettings
from tillwise.learning.training import fit_model
from tillwise.learning.tuning import StepwiseSearch
from tillwise.operators.features import FeatureBuilder
from tillwise.operators.split import Split
from tillwise.plans.assortment import Assortment
from tillwise.plans.training import TrainingResult, run_training
from tillwise.sources.inputs import Inputs
from tillwise.sources.stored import Workspace


class CouponPipeline:
    """Pipeline that generates the next week's coupons from the full history.

    Each stage persists its output and first runs any upstream stages whose output is not stored.
    """

    def __init__(
        self,
        assortment: Assortment,
        workspace: Workspace,
        split: Split = Split(PREDICTION_WEEK, CHUNK_SIZE),
    ):
        self.assortment = assortment
        self.workspace = workspace
        self.split = split
        self.basis = {**assortment.basis, "split": asdict(split)}

    @cached_property
    def builder(self) -> FeatureBuilder:
        return FeatureBuilder.at(self.assortment.panel(), self.split)

    def training_set(self) -> DataFrame:
        """Build or load `final_training_set`, a balanced sample of all historical weeks."""
        return self.workspace.table("final_training_set").ensure(
            lambda: self.builder.training_rows().select(
                *self.split.scope, *FINAL_COLUMNS
            ),
            self.basis,
        )

    def model(self, settings: TreeSettings) -> PurchaseModel:
        """Load `final_model`, first fitting it on the full training set if it is missing or stale.

        The model is saved with its negative sampling rate.
        """
        model_output = self.workspace.output("final_model")
        build_params = {**self.basis, "settings": asdict(settings)}
        if not model_output.is_built_from(build_params):
            train_df = self.training_set()
            model = fit_model(train_df, settings, self.assortment.vectors)
            model = replace(model, negative_rate=self.builder.negative_rate(train_df))
            model_output.publish(model.save, basis=build_params)
        return PurchaseModel.load(self.workspace.spark, model_output.folder)

    def coupons(
        self,
        settings: TreeSettings,
        search_config: SearchRules = SearchRules(),
        calibrated: bool = False,
    ) -> DataFrame:
        """Build or load `coupon_plan`, which holds each shopper's coupons.

        The plan includes the expected revenue before and after the search. If `calibrated`,
        probabilities are corrected for negative downsampling in the training set, and the sampling
        rate is added as a `negative_rate` column. The result is empty if there are fewer priced
        products than coupon slots.
        """

        def build_plan() -> DataFrame:
            plan = self.workspace.spark.createDataFrame([], PLAN_SCHEMA)
            negative_rate = 1.0
            if self.builder.priced_products.size >= len(search_config.start_discounts):
                model = self.model(settings)
                negative_rate = model.negative_rate if calibrated else 1.0
                plan = search_with_model(
                    model, self.builder, search_config, negative_rate
                )
            expected_revenue = F.col("final_revenue").alias("expected_revenue")
            plan = plan.select(
                "shopper",
                "slot",
                "product",
                "discount",
                "start_revenue",
                expected_revenue,
            )
            return (
                plan.withColumn("negative_rate", F.lit(negative_rate))
                if calibrated
                else plan
            )

        plan_params = {
            "settings": asdict(settings),
            "rules": repr(search_config),
            "calibrated": calibrated,
        }
        return self.workspace.table("coupon_plan").ensure(
            build_plan, self.basis | plan_params
        )


def run_training_and_coupon_pipelines(
    inputs: Inputs,
    workspace: Workspace,
    split: Split = Split(PREDICTION_WEEK, CHUNK_SIZE),
    search: StepwiseSearch | None = None,
    split_weeks: Sequence[int] | None = None,
) -> tuple[TrainingResult, DataFrame]:
    """Run training, then generate coupons using its categories, embeddings and best settings.

    Coupons are generated for `split.week`. The cross-validation folds default to the weeks
    immediately before it.
    """
    split_weeks = split_weeks or split_weeks_before(split.week)
    training_result = run_training(inputs, workspace, split, search, split_weeks)
    pipeline = CouponPipeline(Assortment.stored(inputs, workspace), workspace, split)
    return training_result, pipeline.coupons(training_result.settings)


def load_response_model(inputs: Inputs) -> ResponseModel:
    """Load the response model used by coupon jobs that do not train their own model."""
    weights = inputs.read("response_model")
    return ResponseModel.of(inputs.baskets, inputs.shoppers, inputs.products, weights)


def publish(
    plan: DataFrame, inputs: Inputs, workspace: Workspace, week: int = PREDICTION_WEEK
) -> DataFrame:
    """Fill the week's requested slots from a plan and upsert them into `issued_coupons`.

    Slots with no match in the plan get the status 'unfilled'. Returns the full stored table.
    """
    key_columns = ["week", "shopper", "coupon"]
    requested_slots = (
        inputs.read("coupon_index").filter(F.col("week") == week).dropna().distinct()
    )
    planned_coupons = plan.select(
        "shopper", F.col("slot").alias("coupon"), "product", "discount"
    )
    # No broadcast hint: titles have no length limit, so let Spark decide from its size estimate.
    coupons_with_titles = planned_coupons.join(
        inputs.products.select("product", "title"), "product", "left"
    )
    status = F.when(F.col("product").isNotNull(), "issued").otherwise("unfilled")
    slots = requested_slots.join(
        coupons_with_titles, ["shopper", "coupon"], "left"
    ).select(*key_columns, status.alias("status"), "product", "discount", "title")
    issued_table = workspace.weekly_table("issued_coupons")
    issued_table.put(slots, key_columns)
    return issued_table.read()
