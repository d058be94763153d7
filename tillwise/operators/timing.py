"""Recency and rolling purchase counts per shopper and product or category.

Both features are measured in grid weeks and use only purchases before the row's own week. Without
an earlier purchase, recency is measured from the start of the calendar. A rolling count is 0 until
its full window fits within the calendar.

No window function runs over the grid. Each week of a series has a slot, and the purchases are
encoded as two arrays that give each cell constant-time lookups. For purchases in slots 2, 4 and 5:

    slot    0  1  2  3  4  5  6  7
    before  0  0  0  1  1  2  3  3     prefix sum: purchases in earlier slots
    edges  -1  2  4  5  7              purchase slots, between two sentinels

Slot 6 has before[6] - before[3] = 2 purchases in the previous three weeks, and its latest purchase
was 6 - edges[before[6]] = 1 week earlier.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.columns import (
    LEVELS,
    count_column_name,
    count_column_names,
    recency_column_name,
)
from tillwise.config import ROLLING_WINDOW_WEEKS
from tillwise.functions.values import coalesce_empty_array
from tillwise.operators.catalogue import Catalogue
from tillwise.operators.dimension import Dimension
from tillwise.operators.grid import Grid
from tillwise.operators.split import Split
from tillwise.operators.timeline import Timelines

# The column that holds a cell's or event's position at each level.
POSITION_COLUMNS = {"product": "position", "category": "category_position"}


def build_dense_timing_features(
    purchases: DataFrame, grid: Grid, dimension: Dimension
) -> DataFrame:
    """Compute timing features and `purchases` per grid week, shopper and product or category."""
    level, index = dimension.key, F.col("index")
    slots = F.collect_list("index").alias("slots")
    series = dimension.summarize(grid.numbered(purchases), grid.shoppers, slots)
    series = _with_running_counts(
        series, level, coalesce_empty_array("slots"), F.size(grid.weeks)
    )
    cells = series.select("*", F.posexplode(grid.weeks).alias("index", "week"))
    weekly_count = _before(level, index + 1) - F.col(f"{level}_so_far")
    return _lookup_timing_features(
        _with_lags(cells, index), level, start=F.lit(0)
    ).select(
        "week",
        "shopper",
        level,
        weekly_count.cast("long").alias("purchases"),
        recency_column_name(level),
        *count_column_names(level),
    )


def index_purchases(timelines: Timelines) -> Timelines:
    """Add the lookup arrays required by `with_timing_features` to the timelines.

    Each product and each category gets a series with one slot per week.
    """
    df = timelines.rows.withColumn(
        "bought", F.filter("events", lambda event: event.target == 1)
    )
    for dimension in (timelines.catalogue, timelines.catalogue.categories):
        n_slots = dimension.size * F.size("weeks")
        df = _with_running_counts(
            df, dimension.key, _purchase_slots(dimension.key), n_slots
        )
    return timelines.with_rows(df)


def with_timing_features(cells: DataFrame, split: Split) -> DataFrame:
    """Add timing features and `<level>_purchases` to the cells of training timelines."""
    n_history_weeks = F.col("index") if split.strict_past else F.size("weeks")
    cells = _with_lags(cells, F.col("index"))
    for level in LEVELS:
        start = F.col(f"{level}_start")
        n_purchases = _before(level, start + n_history_weeks) - _before(level, start)
        cells = _lookup_timing_features(
            cells, level, _series_start(F.col(POSITION_COLUMNS[level]))
        )
        cells = cells.withColumn(f"{level}_purchases", n_purchases)
    return cells


def build_split_week_cells(
    activity: DataFrame, roster: DataFrame, catalogue: Catalogue, split: Split
) -> DataFrame:
    """Build split-week timing features and `<level>_purchases` per roster shopper and product.

    `roster` has each shopper's training `weeks` and the `split_week`. Recency is null if there are
    no training weeks. Rolling counts are null unless the week just before the split week is a
    training week. With `strict_past`, neither exception applies and the split week is treated like
    a training week.
    """
    n_weeks = F.size("weeks")
    # The split week follows the training weeks, so all of its cells have the same lags.
    has_previous_week = F.try_element_at("weeks", F.lit(-1)) == F.col("split_week") - 1
    n_ignored_weeks = F.when(n_weeks > 0, 0 if split.reset_recency else 1)
    if split.strict_past:
        has_previous_week = F.lit(True)
        n_ignored_weeks = F.lit(0)
    extended_roster = _with_lags(
        roster, F.when(has_previous_week, n_weeks)
    ).withColumns(
        {
            "unseen": n_ignored_weeks,
            "weeks": F.array_append("weeks", F.col("split_week")),
        }
    )
    cells = index_purchases(
        Timelines.of(activity, extended_roster, catalogue)
    ).last_week_cells()
    for level in LEVELS:
        cells = _lookup_timing_features(
            cells, level, _series_start(F.col(POSITION_COLUMNS[level])), F.col("unseen")
        )
        n_purchases = F.col(f"{level}_so_far") - _before(level, F.col(f"{level}_start"))
        cells = cells.withColumn(f"{level}_purchases", n_purchases)
    return cells


def _with_running_counts(
    df: DataFrame, level: str, slots: Column, n_slots: Column
) -> DataFrame:
    """Add the sorted purchase slots as `<level>_edges`, and the prefix sums read by `_before`."""
    edges = F.col(f"{level}_edges")
    # The slots after edges[n], up to and including edges[n + 1], have n purchases before them.
    count_runs = F.transform(
        F.sequence(F.lit(0), F.size(edges) - 2),
        lambda n: F.array_repeat(n, edges[n + 1] - edges[n]),
    )
    padded_slots = F.concat(F.array(F.lit(-1)), F.sort_array(slots), F.array(n_slots))
    return df.withColumn(f"{level}_edges", padded_slots).withColumn(
        f"{level}_before", F.flatten(count_runs)
    )


def _before(level: str, slot: Column) -> Column:
    """Return the number of purchases in all slots before `slot`."""
    return F.get(f"{level}_before", slot)


def _with_lags(df: DataFrame, n_prior_weeks: Column) -> DataFrame:
    """Add each rolling window's lag: its full length if there is enough history, otherwise 0."""
    return df.withColumns(
        {
            f"lag_{n}": F.when(n_prior_weeks >= n, n).when(n_prior_weeks < n, 0)
            for n in ROLLING_WINDOW_WEEKS
        }
    )


def _lookup_timing_features(
    cells: DataFrame, level: str, start: Column, n_ignored_weeks: Column | None = None
) -> DataFrame:
    """Look up each cell's timing features in the series that begins at slot `start`.

    Recency ignores purchases in the last `n_ignored_weeks` weeks.
    """
    start_slot, slot, running_count = (
        F.col(f"{level}_{suffix}") for suffix in ("start", "slot", "so_far")
    )
    edge_index = (
        running_count
        if n_ignored_weeks is None
        else _before(level, slot - n_ignored_weeks)
    )
    last_purchase_slot = F.get(f"{level}_edges", edge_index)
    features = {
        recency_column_name(level): slot
        - F.when(last_purchase_slot < start_slot, start_slot - 1).otherwise(
            last_purchase_slot
        )
    }
    for span in ROLLING_WINDOW_WEEKS:
        rolling_count = running_count - _before(level, slot - F.col(f"lag_{span}"))
        features[count_column_name(level, span)] = rolling_count.cast("long")
    return (
        cells.withColumn(f"{level}_start", start)
        .withColumn(f"{level}_slot", start_slot + F.col("index"))
        .withColumn(f"{level}_so_far", _before(level, slot))
        .withColumns(features)
    )


def _purchase_slots(level: str) -> Column:
    position_col = POSITION_COLUMNS[level]
    return F.transform(
        "bought", lambda event: _series_start(event[position_col]) + event["index"]
    )


def _series_start(position: Column) -> Column:
    return position.cast("int") * F.size("weeks")
