"""Business constants used as job defaults."""

from datetime import date

# Time is represented as a week number. Week w starts 7 * w days after this Monday.
WEEK_ZERO = date(2023, 1, 2)

PREDICTION_WEEK = 90
N_FOLDS = 4


def split_weeks_before(prediction_week: int) -> tuple[int, ...]:
    """Return the `N_FOLDS` split weeks preceding the prediction week.

    Each fold trains on the weeks before its split week and tests on the split week itself.
    """
    return tuple(range(prediction_week - N_FOLDS, prediction_week))


SPLIT_WEEKS = split_weeks_before(PREDICTION_WEEK)
FIRST_SPLIT_WEEK = SPLIT_WEEKS[0]
HOLDOUT_WEEK = SPLIT_WEEKS[-1]

# Number of consecutive shopper IDs per chunk. Fold statistics are computed per chunk.
CHUNK_SIZE = 100

N_CATEGORIES = 25

# Window sizes, in weeks, for the rolling purchase counts.
ROLLING_WINDOW_WEEKS = (3, 5, 15, 30)

# Candidate discount percentages for the coupon search, and the initial discount for each slot.
DISCOUNT_PERCENTS = (15, 20, 25, 30)
INITIAL_DISCOUNTS = (15, 20, 20, 25, 30)

SEED = 0
