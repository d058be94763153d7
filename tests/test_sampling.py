from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.checks import (
    assert_unique_subset,
    assert_same_rows,
    is_negative,
    run_sql,
    session_settings,
)
from tests.tables import with_on_time_arrival, write_tables
from tillwise.columns import KEY_COLUMNS
from tillwise.operators import layout, sampling
from tillwise.operators.features import FeatureBuilder
from tillwise.operators.sampling import Draw
from tillwise.operators.split import Split
from tillwise.plans.assortment import Assortment
from tillwise.queries import samples, samples_sql

STRATA_SCHEMA = "shopper long, kept long, negatives long"


def collect_quotas(spark, strata, config=Draw()) -> list[int]:
    quotas_df = sampling.with_negative_quota(
        spark.createDataFrame(strata, STRATA_SCHEMA), config
    )
    return [row.quota for row in quotas_df.orderBy("shopper").collect()]


@pytest.mark.parametrize("small_groups", [False, True])
def test_running_totals_span_partitions(spark, small_groups):
    amounts = [n * n % 17 for n in range(300)]
    rows = [(n % 10 == 0, n, amount) for n, amount in enumerate(amounts)]
    df = spark.createDataFrame(rows, "rare boolean, n long, amount long")
    totals_df = layout.with_running_totals(
        df, ["rare"], [F.desc("n")], ["amount"], small_groups
    )
    actual = totals_df.orderBy(F.desc("n")).collect()
    for rare in (False, True):
        group = [row for row in actual if row.rare == rare]
        *prefix_sums, total = accumulate((row.amount for row in group), initial=0)
        assert [row.amount_before for row in group] == prefix_sums
        assert {row.amount_total for row in group} == {total}


def test_quotas_use_largest_remainder_with_ties_broken_by_lowest_shopper_id(spark):
    assert collect_quotas(spark, [(1, 1, 10), (2, 1, 10), (3, 1, 10), (4, 0, 13)]) == [
        1,
        1,
        0,
        1,
    ]


def test_quotas_are_exact_when_multiplying_counts_overflows_64_bits(spark):
    strata = [(1, 10**12, 3 * 10**13), (2, 1, 10**13)]
    assert collect_quotas(spark, strata) == [750_000_000_001, 250_000_000_000]


def test_negative_sampling_is_unbiased(spark, medium_dir):
    sample = samples.downsample_train(spark, medium_dir).toArrow().to_pandas()
    labels = run_sql(medium_dir, samples_sql.TRAINING_LABELS).to_pandas()
    sample = sample[is_negative(sample)]
    negatives = labels[is_negative(labels)]
    for column in ("week", "product"):
        standard_error = negatives[column].std() / np.sqrt(len(sample))
        assert (
            abs(sample[column].mean() - negatives[column].mean()) < 4 * standard_error
        )


def test_sample_depends_on_seed_but_not_on_physical_plan(spark, awkward, monkeypatch):
    def sample(seed):
        panel = Assortment.shelved(awkward).panel()
        return FeatureBuilder.at(panel, Split(86)).training_rows(seed).toArrow()

    baseline, reseeded = sample(5), sample(6)
    monkeypatch.setattr(layout, "BROADCAST_ROWS", 2)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(sample(5), baseline)
    assert reseeded.num_rows == baseline.num_rows
    assert (
        reseeded.select(KEY_COLUMNS)
        .join(baseline.select(KEY_COLUMNS), KEY_COLUMNS, join_type="left anti")
        .num_rows
    )


def test_approx_downsample_samples_negatives_at_a_uniform_rate(spark, small_dir):
    sample = samples.approx_downsample(spark, small_dir).toArrow()
    labels = run_sql(small_dir, samples_sql.TRAINING_LABELS)
    assert_unique_subset(sample.drop_columns("weight"), labels, KEY_COLUMNS)

    sample = sample.to_pandas()
    labels = labels.to_pandas()
    sampled_negatives = sample[is_negative(sample)]
    negatives = labels[is_negative(labels)]
    n_retained = len(labels) - len(negatives)
    rate = n_retained / len(negatives)
    assert sample["weight"][~is_negative(sample)].tolist() == [1] * n_retained
    np.testing.assert_allclose(sampled_negatives["weight"], 1 / rate)
    for column in KEY_COLUMNS:
        expected = negatives[column].value_counts().sort_index() * rate
        error = (
            sampled_negatives[column].value_counts().sub(expected, fill_value=0).abs()
        )
        assert (error <= 5 * np.sqrt(expected) + 5).all()


def test_negatives_are_not_downsampled_when_they_are_the_minority_class(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        baskets=with_on_time_arrival((1, 1, 1, 5), (1, 1, 2, 5), (2, 1, 1, 5)),
        shoppers=[(1,)],
        products=[(1, 0, None), (2, 0, None)],
    )
    assert samples.downsample_train(spark, data_dir).distinct().count() == 4
    assert [
        row.weight for row in samples.approx_downsample(spark, data_dir).collect()
    ] == [1] * 4
