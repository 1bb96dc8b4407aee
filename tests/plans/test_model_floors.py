"""Test minimum model quality thresholds on the sample feeds, always using held-out rows."""

import pandas
import pytest
from pytest import approx
from cutline.plans.data import sql
from cutline.plans.training.forest import first_choice_forest


@pytest.fixture
def run(spark, data_dir, tmp_path):
    def run_job(job, scale_factor: str) -> pandas.DataFrame:
        return (
            job(spark, str(data_dir / scale_factor), str(tmp_path))
            .toArrow()
            .to_pandas()
        )

    return run_job


def test_first_choice_forest_meets_minimum_auc_on_small_sample(run):
    assert run(first_choice_forest, "sf0.01").auc.min() >= 0.70
