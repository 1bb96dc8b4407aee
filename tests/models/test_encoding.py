from cutline.models.encoding import (
    MISSING_CATEGORY,
    OTHER_CATEGORY,
    CategoryEncoder,
    with_ordinal_codes,
)
from tests.support import assert_same_rows

VALUES = [*"aaaa", None, None, None, *"bb", *"cc"]


def test_keeps_all_categories_within_limit_and_appends_other(table):
    encoder = CategoryEncoder.fit(
        table(zip(VALUES), "x string"), ["x"], max_categories=4
    )
    assert list(encoder.counts["x"].items()) == [
        (MISSING_CATEGORY, 3),
        ("a", 4),
        ("b", 2),
        ("c", 2),
        (OTHER_CATEGORY, 0),
    ]


def test_groups_infrequent_categories_over_limit_and_breaks_ties_by_value(
    table, evaluate
):
    encoder = CategoryEncoder.fit(
        table(zip([*VALUES, "d"]), "x string"), ["x"], max_categories=4
    )
    assert list(encoder.counts["x"].items()) == [
        (MISSING_CATEGORY, 3),
        (OTHER_CATEGORY, 3),
        ("a", 4),
        ("b", 2),
    ]
    assert evaluate(encoder.code("x"), [None, "c", "unseen", "a", "b"]) == [
        0,
        1,
        1,
        2,
        3,
    ]


def test_null_is_encoded_as_unseen_when_training_data_has_no_nulls(table, evaluate):
    encoder = CategoryEncoder.fit(table(zip("a"), "x string"), ["x"])
    assert evaluate(encoder.code("x"), ["a", None]) == [0, 1]


def test_ordinal_codes_follow_code_point_order(table):
    df = table(
        [(1, "10"), (2, "9"), (3, " 9"), (4, None), (5, "9")], "id int, x string"
    )
    assert_same_rows(
        with_ordinal_codes(df, ["x"]).select("id", "x"),
        [(1, 1), (2, 2), (3, 0), (4, -1), (5, 2)],
    )
