"""Check that a strict split leaks no data from a row's week or later into its features."""

import pyarrow.compute as pc

from tests.checks import assert_same_rows, run_sql
from tests.tables import make_edge_case_tables, with_on_time_arrival, write_tables
from tillwise.operators.features import FeatureBuilder
from tillwise.operators.split import Split
from tillwise.plans.assortment import Assortment
from tillwise.queries import datasets_sql


def write_tables_with_altered_purchases(data_dir, first_week: int) -> str:
    """Write the edge-case tables, replacing all purchases from `first_week` onward.

    In those weeks, shoppers buy exactly the products they were offered, at a price of 9,999.
    """
    tables = make_edge_case_tables()
    earlier = [row for row in tables["baskets"] if (row[0] or 0) < first_week]
    later = [
        (*row[:3], 9_999) for row in tables["coupons"] if (row[0] or 0) >= first_week
    ]
    return write_tables(
        data_dir, **{**tables, "baskets": earlier + with_on_time_arrival(*later)}
    )


def test_test_rows_use_same_point_in_time_logic_as_training_rows(awkward):
    splits = [Split(week, strict_past=True) for week in (61, 62, 88)]
    missing_week_builder, *builders = FeatureBuilder.at_each(
        Assortment.shelved(awkward).panel(), splits
    )
    expected = run_sql(awkward.folder, datasets_sql.build_point_in_time_cells_sql(90))
    for builder in builders:
        assert_same_rows(
            builder.test_rows(), expected.filter(pc.field("week") == builder.split.week)
        )
    assert missing_week_builder.test_rows().filter("target = 0").count() == 13 * 11
