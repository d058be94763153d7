"""Run a job over an input folder, and store its results in an output folder."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame

from tillwise.config import (
    CHUNK_SIZE,
    FIRST_SPLIT_WEEK,
    HOLDOUT_WEEK,
    PREDICTION_WEEK,
    split_weeks_before,
)
from tillwise.coupons.search import SearchRules
from tillwise.learning.settings import load_saved_settings
from tillwise.learning.tuning import StepwiseSearch
from tillwise.operators.split import Split
from tillwise.plans import cycle, feature_store, issuing, loading, training
from tillwise.plans.assortment import Assortment
from tillwise.plans.folds import FoldSet
from tillwise.queries import get_all_queries
from tillwise.session import get_or_create_session
from tillwise.sources.inputs import Inputs
from tillwise.sources.stored import Workspace
from tillwise.streaming import offers, purchases
from tillwise.streaming.backfill import process_available_files

LIVE_TABLES = {
    table.name: table
    for table in (
        purchases.LivePurchases,
        purchases.LivePrices,
        purchases.LiveBaskets,
        purchases.LiveProductHistory,
        purchases.LiveCategoryWindows,
        offers.LiveRedemptions,
        offers.LiveOfferScores,
    )
}


def load(inputs: Inputs, workspace: Workspace, options: Namespace) -> None:
    """Store clean purchases and offers, and quarantine the rows without a key."""
    loading.ingest_purchases(inputs, workspace)
    loading.ingest_offers(inputs, workspace)


def merge_delivery(inputs: Inputs, workspace: Workspace, options: Namespace) -> None:
    """Merge the input folder's baskets, as one delivery, into the table of current prices."""
    loading.CurrentPrices(workspace).merge(
        inputs.read("baskets", thorough=True), options.number
    )


def roll_history(inputs: Inputs, workspace: Workspace, options: Namespace) -> None:
    """Add a week, or its late rows, to the stored purchase history, which is built if missing."""
    history = loading.PairHistory(workspace)
    if not history.table.exists():
        history.build(inputs.baskets, options.week)
    history.merge_week(inputs.baskets, options.week)


def features(inputs: Inputs, workspace: Workspace, options: Namespace) -> None:
    """Store the named feature tables of one split week."""
    tables = feature_store.write_feature_tables(inputs, workspace, options.week)
    _show(feature_store.summarize_feature_tables(tables))


def folds(inputs: Inputs, workspace: Workspace, options: Namespace) -> None:
    """Build or resume the cross-validation set."""
    _print_json(built_folds=_build_fold_set(inputs, workspace, options).build())


def tune(inputs: Inputs, workspace: Workspace, options: Namespace) -> None:
    """Choose tree settings on the stored folds, and store the best with their model."""
    choices = _build_search(options) or load_saved_settings(inputs.read("param_sets"))
    _show(training.tune(_build_fold_set(inputs, workspace, options), choices))


def train(inputs: Inputs, workspace: Workspace, options: Namespace) -> None:
    """Run or resume the training stage, and report the held-out AUC and the best settings."""
    if options.report_only:
        _print_json(settings=asdict(training.best_settings(workspace)))
    else:
        how = _build_split(options), _build_search(options), _get_split_weeks(options)
        result = training.run_training(inputs, workspace, *how)
        _print_json(auc=result.auc, settings=asdict(result.settings))


def evaluate(inputs: Inputs, workspace: Workspace, options: Namespace) -> None:
    """Report the AUC of one week of logged scores, with the settings in use."""
    report = training.evaluate_logged_scores(inputs, options.week)
    _show(workspace.table("logged_score_quality").write(report))


def coupons(inputs: Inputs, workspace: Workspace, options: Namespace) -> None:
    """Run or resume the coupon stage: fit the final model and choose every shopper's coupons."""
    tuned = training.best_settings(workspace) if options.tuned else None
    rules = SearchRules(converge=options.converge, allow_repeats=not options.distinct)
    stage = issuing.CouponPipeline(
        _build_assortment(inputs, workspace, options), workspace, _build_split(options)
    )
    _show(
        stage.coupons(
            tuned or training.settings_in_use(inputs), rules, options.calibrated
        )
    )


def run(inputs: Inputs, workspace: Workspace, options: Namespace) -> None:
    """Run or resume both stages, and hand the tuned settings from the first to the second."""
    how = _build_split(options), _build_search(options), _get_split_weeks(options)
    result, plan = issuing.run_training_and_coupon_pipelines(inputs, workspace, *how)
    _print_json(
        auc=result.auc, settings=asdict(result.settings), training_reused=result.reused
    )
    _show(plan)


def issue_week(inputs: Inputs, workspace: Workspace, options: Namespace) -> None:
    """Add one week's coupons to the stored ones. The first week tunes, and later ones refit."""
    issued = cycle.issue_week(
        inputs, workspace, options.week, _build_split(options), _build_search(options)
    )
    _show(issued.groupBy("week").count().orderBy("week"))


def publish(inputs: Inputs, workspace: Workspace, options: Namespace) -> None:
    """Fill the requested coupon slots from the stored plan, and upsert the issued coupons."""
    if options.response_model:
        plan = issuing.load_response_model(inputs).search()
    else:
        plan = workspace.table("coupon_plan").read()
    _show(
        issuing.publish(plan, inputs, workspace, options.week)
        .groupBy("week", "status")
        .count()
    )


def follow(inputs: Inputs, workspace: Workspace, options: Namespace) -> None:
    """Bring a stream-fed table up to date with the input folder, once or continuously."""
    live = LIVE_TABLES[options.table](inputs, workspace)
    if options.every:
        live.start(every=options.every)
        inputs.spark.streams.awaitAnyTermination()
    else:
        _show(process_available_files(live))


def query(inputs: Inputs, workspace: Workspace, options: Namespace) -> None:
    """Store the result of a ready-made query under `results/<name>`."""
    result = get_all_queries()[options.name](inputs.spark, inputs.folder)
    _show(workspace.table("results", options.name).write(result))


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillwise", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")

    def add_flag(command: ArgumentParser, name: str, purpose: str) -> None:
        command.add_argument(name, action="store_true", help=purpose)

    def add(job: Callable[..., None]) -> ArgumentParser:
        name = job.__name__.replace("_", "-")
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        command.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        command.add_argument("--output", required=True, help="folder for the results")
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        if job in (folds, tune, coupons):
            command.add_argument(
                "--categories", choices=["learned", "shelf"], default="learned"
            )
        if job in (folds, tune, coupons, train, run, issue_week, publish):
            purpose = "the week that coupons are for (default: %(default)s)"
            command.add_argument(
                "--week", type=int, default=PREDICTION_WEEK, help=purpose
            )
        if job in (folds, tune, coupons, train, run):
            purpose = "the folds' test weeks, the last held out (default: the four before --week)"
            command.add_argument("--split-weeks", type=int, nargs="+", help=purpose)
        if job in (folds, tune, coupons, train, run, issue_week):
            add_flag(
                command,
                "--strict-past",
                "build each row's features from earlier weeks only",
            )
        if job in (tune, train, run, issue_week):
            add_flag(
                command,
                "--stepwise",
                "search for settings instead of trying the saved ones",
            )
            purpose = "most trees in a trial of that search (default: %(default)s)"
            limit = StepwiseSearch.round_limit
            command.add_argument("--round-limit", type=int, default=limit, help=purpose)
        return command

    add(load)
    add(merge_delivery).add_argument("--number", type=int, required=True)
    add(roll_history).add_argument("--week", type=int, required=True)
    add(features).add_argument("--week", type=int, default=FIRST_SPLIT_WEEK)
    add(folds)
    add(tune)
    add_flag(add(train), "--report-only", "only print the stored best settings")
    add(evaluate).add_argument("--week", type=int, default=HOLDOUT_WEEK)
    choosing = add(coupons)
    add_flag(
        choosing,
        "--tuned",
        "use the stored best settings instead of the newest saved ones",
    )
    add_flag(choosing, "--converge", "search until no change of one slot earns more")
    add_flag(choosing, "--distinct", "give each slot a different product")
    add_flag(
        choosing,
        "--calibrated",
        "correct the probabilities for the balanced training set",
    )
    add(run)
    add(issue_week)
    add_flag(
        add(publish), "--response-model", "choose coupons by the stored response model"
    )
    following = add(follow)
    following.add_argument("table", choices=LIVE_TABLES)
    following.add_argument(
        "--every", help="keep running, with a batch this often: '10 minutes'"
    )
    add(query).add_argument(
        "name", choices=get_all_queries(), metavar="name", help="%(choices)s"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    spark = get_or_create_session(options.master)
    options.job(Inputs(spark, options.input), Workspace(spark, options.output), options)


def _build_assortment(
    inputs: Inputs, workspace: Workspace, options: Namespace
) -> Assortment:
    if options.categories == "shelf":
        return Assortment.shelved(inputs)
    first_split = replace(_build_split(options), week=_get_split_weeks(options)[0])
    return Assortment.learned(inputs, workspace, first_split.horizon)


def _build_split(options: Namespace) -> Split:
    return Split(options.week, CHUNK_SIZE, strict_past=options.strict_past)


def _get_split_weeks(options: Namespace) -> Sequence[int]:
    return options.split_weeks or split_weeks_before(options.week)


def _build_search(options: Namespace) -> StepwiseSearch | None:
    return StepwiseSearch(options.round_limit) if options.stepwise else None


def _build_fold_set(
    inputs: Inputs, workspace: Workspace, options: Namespace
) -> FoldSet:
    assortment = _build_assortment(inputs, workspace, options)
    return FoldSet(
        assortment, workspace, _get_split_weeks(options), _build_split(options)
    )


def _show(rows: DataFrame) -> None:
    rows.show(truncate=False)


def _print_json(**facts: object) -> None:
    print(json.dumps(facts, indent=2))
