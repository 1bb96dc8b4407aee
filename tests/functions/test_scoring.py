import pytest

from cutline.domain import GRADE_SCORE_COLUMNS, TESTS, WEIGHT_COLUMNS
from cutline.functions.scoring import to_current_scale, to_traffic_light, weighted_score

COLUMNS = (*WEIGHT_COLUMNS, *GRADE_SCORE_COLUMNS, *TESTS)
CASES = {
    "weighted mean": (
        {"pct_notas": 25, "pct_leng": 75, "ptje_nem": 800, "clec": 600},
        650,
    ),
    "missing score counts as zero": (
        {"pct_notas": 50, "pct_leng": 50, "ptje_nem": 800},
        400,
    ),
    "weights short of 100": (
        {"pct_notas": 30, "pct_leng": 30, "ptje_nem": 800, "clec": 600},
        700,
    ),
    "better elective": (
        {
            "pct_leng": 90,
            "pct_hycs": 10,
            "pct_cien": 10,
            "clec": 600,
            "hcsoc": 500,
            "cien": 700,
        },
        610,
    ),
    "elective maxima are independent": (
        {"pct_hycs": 10, "pct_cien": 20, "hcsoc": 900, "cien": 300},
        450,
    ),
    "no weights": ({"pct_notas": 0, "ptje_nem": 800}, None),
}


@pytest.mark.parametrize(("values", "expected"), CASES.values(), ids=CASES)
def test_weighted_score(table, values, expected):
    df = table(
        [[values.get(name) for name in COLUMNS]],
        ", ".join(f"{name} double" for name in COLUMNS),
    )
    assert df.select(weighted_score()).first()[0] == expected


def test_to_current_scale_converts_only_scores_before_scale_change(table):
    df = table([(850.0, 2022), (850.0, 2023)], "score double, year int")
    assert df.select(to_current_scale("score", "year")).collect() == [(1000,), (850,)]


def test_traffic_light_lower_bounds_are_inclusive(evaluate):
    lights = evaluate(to_traffic_light("x"), [0.66, 0.659, 0.33, 0.329, None], "double")
    assert lights == ["green", "amber", "amber", "red", None]
