"""Current-year first choices across all routes and statuses, for exploratory analysis and classifier comparison."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cutline.domain import ACCESS_COLUMN, CURRENT_YEAR, GRADE_COLUMNS, TEST_FLAGS, TESTS
from cutline.functions.columns import to_flag, percent
from cutline.operators.aggregates import count_rows
from cutline.operators.skew import to_counted_rows, join_with_counts, salted_join
from cutline.plans.data.catalogue import load_programmes
from cutline.plans.data.preferences import (
    is_first_choice,
    is_selected,
    load_preferences,
)
from cutline.plans.data.profiles import MASTER_BACKGROUND_COLUMNS, load_profile_master
from cutline.sources.workspace import Workspace

FIRST_CHOICES = "first_choices"


def get_current_first_choices(preferences: DataFrame) -> DataFrame:
    return preferences.filter((col("anio") == CURRENT_YEAR) & is_first_choice())


def load_first_choices(workspace: Workspace) -> DataFrame:
    return workspace.stored_or(FIRST_CHOICES, lambda: _derive_first_choices(workspace))


def count_first_choices(workspace: Workspace, *columns: str) -> DataFrame:
    """Return the given preference and profile columns for aggregation, with frequency weights in ``COPIES_COL``."""
    if workspace.use_stored(FIRST_CHOICES):
        return to_counted_rows(workspace.store.read_table(FIRST_CHOICES), columns)
    return join_with_counts(
        _load_choices_with_outcome(workspace),
        load_profile_master(workspace),
        ["id_aux"],
        columns,
    )


def first_choice_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the current year's first choices with profile and offer features, and report the class balance."""
    workspace = Workspace(spark, input_dir, output_dir)
    first_choices = workspace.store.write_table(
        FIRST_CHOICES, _derive_first_choices(workspace)
    )
    class_counts = count_rows(
        first_choices,
        n_access=col(ACCESS_COLUMN) == 1,
        n_no_access=col(ACCESS_COLUMN) == 0,
    )
    pct_exprs = {
        "pct_access": percent("n_access", "n_rows"),
        "pct_no_access": percent("n_no_access", "n_rows"),
    }
    workspace.report(FIRST_CHOICES, class_counts.withColumns(pct_exprs))
    return first_choices


def _load_choices_with_outcome(workspace: Workspace) -> DataFrame:
    return get_current_first_choices(load_preferences(workspace)).withColumn(
        ACCESS_COLUMN, to_flag(is_selected())
    )


def _derive_first_choices(workspace: Workspace) -> DataFrame:
    """Join first choices to the profile master, and add the programme's vacancies and the margin to its minimum score."""
    programmes = load_programmes(workspace).withColumnRenamed(
        "codigo_carrera", "cod_carrera_pref"
    )
    programme_lookup = programmes.select(
        "cod_carrera_pref", "ponderado_minimo", "vacantes_1sem"
    )
    joined = salted_join(
        _load_choices_with_outcome(workspace),
        load_profile_master(workspace),
        ["id_aux"],
    )
    return joined.join(programme_lookup, "cod_carrera_pref", "left").select(
        "id_aux",
        "cod_carrera_pref",
        "tipo_pref",
        *MASTER_BACKGROUND_COLUMNS,
        *GRADE_COLUMNS,
        *TESTS,
        *TEST_FLAGS,
        to_flag(col("rindio_proceso_actual") == 0).alias("es_reintento"),
        "ptje_pref",
        (col("ptje_pref") - col("ponderado_minimo")).alias("margen_puntaje"),
        "vacantes_1sem",
        ACCESS_COLUMN,
    )
