"""Admission scoring formulas, applied to rows that contain an applicant's scores and a programme's weights."""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, nullifzero, try_divide, when

from cutline.domain import (
    CORE_WEIGHTS,
    ELECTIVE_WEIGHTS,
    MANDATORY_TESTS,
    OLD_SCORE_SCALE,
    SCALE_CHANGE_YEAR,
    SCORE_SCALE,
)
from cutline.functions.columns import (
    ColumnOrName,
    as_column,
    or_zero,
    rescale,
    row_mean,
    row_sum,
)

# Minimum access probability for each traffic light colour; anything lower is red.
GREEN_THRESHOLD = 0.66
AMBER_THRESHOLD = 0.33


def academic_weight() -> Column:
    """Return the total weight of grades and tests in percent: the core weights plus the larger elective weight."""
    return row_sum([*CORE_WEIGHTS, greatest(*map(nullifzero, ELECTIVE_WEIGHTS))])


def weighted_score() -> Column:
    """The weighted mean of an applicant's scores, with missing scores as 0. Null if the programme has no weights.

    The elective that contributes most is used, while the divisor takes the greatest elective weight, even if that
    belongs to the other test. Dividing by the academic weight assumes that a special test goes as well as the rest.
    """
    core_terms = [
        col(weight) * or_zero(score) for weight, score in CORE_WEIGHTS.items()
    ]
    elective_terms = [
        nullifzero(weight) * or_zero(score)
        for weight, score in ELECTIVE_WEIGHTS.items()
    ]
    return try_divide(
        row_sum([*core_terms, greatest(*elective_terms)]), academic_weight()
    )


def to_current_scale(score: ColumnOrName, year: ColumnOrName) -> Column:
    """Convert scores from before ``SCALE_CHANGE_YEAR`` to the current scale, leaving later scores unchanged."""
    rescaled_score = rescale(score, OLD_SCORE_SCALE, SCORE_SCALE)
    return when(as_column(year) < SCALE_CHANGE_YEAR, rescaled_score).otherwise(
        as_column(score)
    )


def mandatory_test_mean() -> Column:
    """Return the mean of the two mandatory test scores, or null if either is missing."""
    return row_mean(MANDATORY_TESTS)


def to_traffic_light(probability: ColumnOrName) -> Column:
    prob = as_column(probability)
    return (
        when(prob >= GREEN_THRESHOLD, "green")
        .when(prob >= AMBER_THRESHOLD, "amber")
        .when(prob.isNotNull(), "red")
    )
