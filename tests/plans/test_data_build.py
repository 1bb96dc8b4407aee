"""Test data job outputs and build behaviour on interruption or missing input."""

import pytest

from cutline.plans.data import sql
from cutline.plans.data.cohort import load_cohort
from cutline.plans.data.cutoffs import compute_cutoff_trends
from cutline.plans.data.labels import CODEBOOK_LABELS, TERRITORY_LABELS, parse_codebook
from cutline.sources import feeds
from cutline.sources.workspace import Workspace
from tests.support import (
    assert_same_rows,
    get_physical_plan,
)


def test_cohort_uses_predicate_pushdown_and_column_pruning(spark, invented):
    plan = get_physical_plan(
        load_cohort(Workspace(spark, invented)).select("margen_corte", "ptje_nem")
    )
    assert "EqualTo(orden_pref,1)" in plan and "EqualTo(tipo_pref,REGULAR)" in plan
    assert "ReadSchema: struct<id_aux:string,anio:int,ptje_nem:string>" in plan


def test_trends_round_half_up_and_classify_three_point_change_as_stable(table):
    cutoffs = [
        (2024, 1, 655.25),
        (2026, 1, 658.3),
        (2024, 2, 600.0),
        (2025, 2, 596.94),
        (2026, 3, 500.0),
    ]
    expected = [
        (1, 655.3, None, 658.3, 2, 3.0, "stable"),
        (2, 600.0, 596.9, None, 2, -3.1, "easier"),
        (3, None, None, 500.0, 1, None, None),
    ]
    assert_same_rows(
        compute_cutoff_trends(
            table(cutoffs, "anio int, cod_carrera int, corte double")
        ),
        expected,
    )


def test_codebook_section_ends_at_long_line_but_not_short_line(table):
    lines = [
        ("1. before any section", None),
        ("GRUPO_DEPENDENCIA", "2. on the header line"),
        ("1.", "old label"),
        ("a remark", None),
        (None, " 1) new label \nsecond line"),
        ("02. padded", None),
        ("the description of some other variable of the file", None),
        ("3. of that variable", None),
        ("RAMA_EDUCACIONAL", None),
        ("H1. branch", None),
        ("h2. wrong case", None),
    ]
    codebook_df = table(
        [(line_number, *cells, None) for line_number, cells in enumerate(lines)][::-1],
        feeds.CODEBOOK.schema,
    )
    expected = [
        ("dependencia", "1", "new label"),
        ("dependencia", "02", "padded"),
        ("rama", "H1", "branch"),
    ]
    assert_same_rows(parse_codebook(codebook_df), expected)
