import pytest
from pyspark.errors import SparkRuntimeException

from cutline.functions.parsing import (
    to_code,
    to_integer,
    to_integer_or_fail,
    to_number,
    to_numbers,
    to_percentage,
    to_year,
)


def test_to_number_accepts_decimal_comma_sign_and_surrounding_spaces(evaluate):
    texts = ["855,2", " 5 ", "7.0", "-3,25", "+12", "007", "0"]
    assert evaluate(to_number("x"), texts) == [855.2, 5.0, 7.0, -3.25, 12.0, 7.0, 0.0]


def test_to_number_returns_null_for_invalid_input(evaluate):
    texts = [
        "NA",
        "",
        " ",
        "5d",
        "NaN",
        "Infinity",
        "1e3",
        "1,234,5",
        ",5",
        "5,",
        "- 5",
        "5\n",
        "\t5",
        "٥",
        None,
    ]
    assert set(evaluate(to_number("x"), [*texts, "9" * 400])) == {None}


def test_missing_value_marker_requires_exact_match(evaluate):
    assert evaluate(to_number("x", missing=["0"]), ["0", "0,0", " 0", "00"]) == [
        None,
        0.0,
        0.0,
        0.0,
    ]


def test_column_names_need_no_quoting(table):
    df = table([("1,5",)], "x string").toDF("% a.b `c`")
    assert df.select(to_number("% a.b `c`")).first()[0] == 1.5


def test_to_percentage_strips_percent_sign_at_any_position(evaluate):
    assert evaluate(to_percentage("x"), ["85,1%", "%7", "50 %", "%"]) == [
        85.1,
        7.0,
        50.0,
        None,
    ]


def test_to_integer_returns_null_for_fractions_and_overflow(evaluate):
    texts = ["12", " 12,0 ", "-4.00", "12.5", "NA", "3000000000"]
    assert evaluate(to_integer("x", "int"), texts) == [12, 12, -4, None, None, None]


def test_to_integer_or_fail_allows_nulls_and_reports_invalid_value(evaluate):
    assert evaluate(to_integer_or_fail("x"), ["3", None]) == [3, None]
    with pytest.raises(SparkRuntimeException, match="must hold integers, found: 3b"):
        evaluate(to_integer_or_fail("x"), ["3b"])


def test_to_code_returns_canonical_form(evaluate):
    assert evaluate(to_code("x"), ["02", "2.0", " 2,9", "-0", "two"]) == [
        "2",
        "2",
        "2",
        "0",
        None,
    ]


def test_to_year_extracts_first_four_consecutive_digits(evaluate):
    texts = ["MAT_2018", "tit 12 20245", "MAT_18", "", None]
    assert evaluate(to_year("x"), texts) == [2018, 2024, None, None, None]


def test_to_numbers_matches_to_number(evaluate):
    texts = ["855,2", " 5 ", "-3.25", "0,0", "0", "5d", "NaN", "", None]
    expected = [855.2, 5.0, -3.25, 0.0, None, None, None, None, None]
    assert (
        evaluate(to_numbers(["x"], ["0"])["x"], texts)
        == evaluate(to_number("x", ["0"]), texts)
        == expected
    )
