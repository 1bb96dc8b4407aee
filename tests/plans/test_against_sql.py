"""Compare every job that has an exact result with its reference SQL, on sample feeds with injected nulls and skew."""

import re
from pathlib import Path

import pyarrow.parquet
import pytest

from cutline.cli import find_jobs
from cutline.plans.advice import sql as advice_sql
from cutline.plans.analysis import sql as analysis_sql
from cutline.plans.data import sql as data_sql
from cutline.plans.training import sql as training_sql
from cutline.sources import feeds
from tests.support import assert_matches_sql, get_physical_plan, write_feed

JOBS = find_jobs()
STATEMENTS = {
    name.lower(): statement
    for module in (data_sql, analysis_sql, training_sql, advice_sql)
    for name, statement in vars(module).items()
    if name.lower() in JOBS
}
NON_NULL_COLUMNS = ("id_aux", "anio", "request_id", "sent_at", "cod_carrera")


def inject_nulls_and_skew(rows: list[dict]) -> list[dict]:
    """Null one value in every fifth row, cycling through nullable columns, and duplicate one row to fill a third of the result."""
    nullable_cols = [name for name in rows[0] if name not in NON_NULL_COLUMNS]
    for i, row in enumerate(rows[::5]):
        row[nullable_cols[i % len(nullable_cols)]] = None
        if "request_id" in row:
            row["request_id"] = -i - 1
    return rows + [rows[1]] * (len(rows) // 2)


@pytest.fixture(scope="module")
def awkward_feeds(data_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> Path:
    feeds_dir = tmp_path_factory.mktemp("awkward")
    for feed in feeds.FEEDS.values():
        rows = pyarrow.parquet.read_table(
            data_dir / "sf0.001" / f"{feed.name}.parquet"
        ).to_pylist()
        write_feed(
            feeds_dir,
            feed,
            inject_nulls_and_skew(rows) if feed in feeds.RECORD_FEEDS else rows,
        )
    return feeds_dir


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, awkward_feeds, name):
    result_df = JOBS[name](spark, str(awkward_feeds))
    assert_matches_sql(result_df, STATEMENTS[name], awkward_feeds)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )
