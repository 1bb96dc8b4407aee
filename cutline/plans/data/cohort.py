"""The access cohort: the base table for the models and most access analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnull

from cutline.domain import (
    ACCESS_COLUMN,
    COHORT_YEARS,
    STATUS_SELECTED,
    STATUS_WAITLISTED,
)
from cutline.functions.columns import to_flag
from cutline.operators.joins import with_previous_period
from cutline.operators.skew import (
    COPIES_COL,
    to_counted_rows,
    join_with_counts,
    salted_join,
)
from cutline.plans.data.cutoffs import compute_cutoffs_and_intakes
from cutline.plans.data.preferences import (
    is_first_choice,
    is_regular,
    is_selected,
    load_preferences,
)
from cutline.plans.data.profiles import clean_profiles
from cutline.runtime import broadcast_if_small
from cutline.sources.feeds import PROFILES
from cutline.sources.workspace import Workspace

ACCESS_COHORT = "access_cohort"
PERSON_KEYS = ("id_aux", "cohorte")
APPLICATION_COLUMNS = ("cohorte", "cod_carrera_pref", "ptje_pref", ACCESS_COLUMN)
DIFFICULTY_COLUMNS = ("corte_anterior", "cupos_anterior", "es_carrera_nueva")


def get_ranked_first_choices(preferences: DataFrame) -> DataFrame:
    """Return both cohorts' selected or wait-listed regular first choices. Other statuses did not compete."""
    is_in_scope = col("estado_pref").isin(STATUS_SELECTED, STATUS_WAITLISTED) & col(
        "anio"
    ).isin(*COHORT_YEARS)
    return preferences.filter(is_first_choice() & is_regular() & is_in_scope).select(
        "id_aux",
        col("anio").alias("cohorte"),
        "cod_carrera_pref",
        "ptje_pref",
        to_flag(is_selected()).alias(ACCESS_COLUMN),
    )


def with_difficulty(applicants: DataFrame, preferences: DataFrame) -> DataFrame:
    """Add the programme's previous-year cutoff and intake, and the applicant's margin to that cutoff.

    Using the same year's cutoff would cause target leakage. The cutoffs are broadcast after a size check to avoid
    shuffling applicants by programme, which is a heavily skewed join key.
    """
    previous_preferences = preferences.filter(
        col("anio").isin([year - 1 for year in COHORT_YEARS])
    )
    cutoffs = compute_cutoffs_and_intakes(previous_preferences).toDF(
        "cohorte", "cod_carrera_pref", "corte_anterior", "cupos_anterior"
    )
    return with_previous_period(
        applicants, broadcast_if_small(cutoffs), ["cod_carrera_pref"], "cohorte"
    ).select(
        *applicants.columns,
        "corte_anterior",
        "cupos_anterior",
        to_flag(isnull("corte_anterior")).alias("es_carrera_nueva"),
        (col("ptje_pref") - col("corte_anterior")).alias("margen_corte"),
    )


def load_cohort(workspace: Workspace) -> DataFrame:
    return workspace.stored_or(ACCESS_COHORT, lambda: _derive_cohort(workspace))


def load_applicants(workspace: Workspace) -> DataFrame:
    """Load the cohort rows for jobs that do not need cutoffs, avoiding an extra scan of the preferences."""
    return workspace.stored_or(ACCESS_COHORT, lambda: _derive_applicants(workspace))


def count_applicants(workspace: Workspace, *columns: str) -> DataFrame:
    """Return the given cohort columns for aggregation, with each row's frequency weight in ``COPIES_COL``."""
    if workspace.use_stored(ACCESS_COHORT):
        return to_counted_rows(workspace.store.read_table(ACCESS_COHORT), columns)
    return join_with_counts(
        *_load_applications_and_profiles(workspace), PERSON_KEYS, columns
    )


def count_margins(workspace: Workspace) -> DataFrame:
    """Return the cohort's applications with programme difficulty and cutoff margin, weighted by ``COPIES_COL``."""
    columns = (*APPLICATION_COLUMNS, *DIFFICULTY_COLUMNS, "margen_corte")
    if workspace.use_stored(ACCESS_COHORT):
        return to_counted_rows(workspace.store.read_table(ACCESS_COHORT), columns)
    application_counts = join_with_counts(
        *_load_applications_and_profiles(workspace), PERSON_KEYS, APPLICATION_COLUMNS
    )
    return with_difficulty(application_counts, load_preferences(workspace)).select(
        *columns, COPIES_COL
    )


def load_cohort_members(workspace: Workspace) -> DataFrame:
    """Load the cohort's applications for jobs that are insensitive to duplicate rows."""

    def derive_members() -> DataFrame:
        applications, profiles = _load_applications_and_profiles(workspace)
        return applications.distinct().join(
            profiles.select(*PERSON_KEYS).distinct(), list(PERSON_KEYS), "left_semi"
        )

    return workspace.stored_or(ACCESS_COHORT, derive_members).select(
        "id_aux", *APPLICATION_COLUMNS
    )


def filter_by_year(cohort: DataFrame, year: int) -> DataFrame:
    return cohort.filter(col("cohorte") == year)


def access_cohort_build(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the modelling table for both cohorts: first choice, outcome, profile and previous-year cutoff."""
    workspace = Workspace(spark, input_dir, output_dir)
    cohort = workspace.store.write_table(
        ACCESS_COHORT, _derive_cohort(workspace), partition_by="cohorte"
    )
    summary = cohort.groupBy("cohorte").agg(
        count("*").alias("n_rows"),
        avg(ACCESS_COLUMN).alias("access_rate"),
        F.sum("es_carrera_nueva").alias("n_without_cutoff"),
    )
    workspace.report(ACCESS_COHORT, summary)
    return cohort


def _load_applications_and_profiles(
    workspace: Workspace,
) -> tuple[DataFrame, DataFrame]:
    return get_ranked_first_choices(load_preferences(workspace)), clean_profiles(
        workspace.feed(PROFILES, COHORT_YEARS)
    )


def _derive_applicants(workspace: Workspace) -> DataFrame:
    return salted_join(*_load_applications_and_profiles(workspace), PERSON_KEYS)


def _derive_cohort(workspace: Workspace) -> DataFrame:
    return with_difficulty(_derive_applicants(workspace), load_preferences(workspace))
