from pyspark.sql.functions import col

from cutline.operators.reshape import unpivot_columns, union_with_tag, wide_to_long
from tests.support import assert_same_rows


def test_union_matches_columns_by_name_and_widens_types(table):
    dfs_by_year = {
        2025: table([(1, "a")], "x int, y string"),
        2026: table([("b", 2.5)], "y string, x double"),
    }
    assert_same_rows(
        union_with_tag("year", dfs_by_year), [(2025, 1.0, "a"), (2026, 2.5, "b")]
    )


def test_unpivot_keeps_nulls(table):
    df = table([(1, 5, None)], "id int, a int, b int")
    unpivoted_df = unpivot_columns(
        df, {"twice": col("a") * 2, "b": col("b")}, "name", ["id"]
    )
    assert_same_rows(unpivoted_df, [(1, "twice", 10), (1, "b", None)])


def test_wide_to_long_unpivots_only_requested_slots(table):
    wide_df = table(
        [("p", 11, None, 13)], "id string, code_01 int, code_02 int, code_03 int"
    )
    long_df = wide_to_long(wide_df, ["id"], {"code": "code_{:02d}"}, [1, 2], "slot")
    assert_same_rows(long_df, [("p", 1, 11), ("p", 2, None)])
