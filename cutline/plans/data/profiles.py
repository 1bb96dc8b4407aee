"""Applicant profiles: grades, school background, and test scores from up to three sessions.

Profiles are prepared in two ways. Clean profiles feed the models: ranges are validated and no rows are dropped. The
profile master is for exploratory analysis: it retains out-of-range values and drops applicants missing a mandatory test.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    when,
)

from cutline.domain import (
    GRADE_AVERAGE_SCALE,
    ZERO_TOKENS,
    BLANK_TOKENS,
    CURRENT_YEAR,
    GRADE_SCORE_COLUMNS,
    GRADE_COLUMNS,
    MANDATORY_TESTS,
    MISSING_TOKENS,
    OPTIONAL_TESTS,
    BACKGROUND_COLUMNS,
    SCORE_SCALE,
    SESSION_SCORE_COLUMNS,
    TEST_SESSIONS,
    TEST_FLAGS,
    TESTS,
)
from cutline.functions.columns import (
    all_not_null,
    to_flag,
    nullify_out_of_range,
    nullify_tokens,
    or_zero,
    row_sum,
)
from cutline.functions.parsing import to_number, to_numbers
from cutline.operators.aggregates import count_rows
from cutline.runtime import materialise
from cutline.sources.delimited import CORRUPT_RECORD, SOURCE_FILE, read_delimited
from cutline.sources.feeds import PROFILES
from cutline.sources.workspace import Workspace

PROFILE_MASTER = "profile_master"
LOADED_PROFILES = "profiles_loaded"
QUARANTINE = "profiles_quarantine"

VALID_RANGES = {"promedio_notas": GRADE_AVERAGE_SCALE} | dict.fromkeys(
    (*GRADE_SCORE_COLUMNS, *SESSION_SCORE_COLUMNS), SCORE_SCALE
)
MASTER_BACKGROUND_COLUMNS = ("grupo_dependencia", "rama_educacional", "codigo_region")
REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def with_test_flags(profiles: DataFrame) -> DataFrame:
    """Add a 0/1 flag for each optional test indicating whether its score is non-null."""
    return profiles.withColumns(
        {
            name: to_flag(isnotnull(test))
            for name, test in zip(TEST_FLAGS, OPTIONAL_TESTS)
        }
    )


def clean_profiles(raw: DataFrame) -> DataFrame:
    """Parse and validate raw profiles without dropping any rows.

    Ranges are checked per session before coalescing, so an invalid score never masks a valid fallback.
    """
    code_exprs = {
        name: nullify_tokens(name, MISSING_TOKENS)
        for name in ("id_aux", *BACKGROUND_COLUMNS)
    }
    numeric_exprs = to_numbers((*GRADE_COLUMNS, *SESSION_SCORE_COLUMNS), ZERO_TOKENS)
    validated = (
        raw.withColumns(code_exprs | numeric_exprs)
        .withColumns(
            {
                name: nullify_out_of_range(name, *bounds)
                for name, bounds in VALID_RANGES.items()
            }
        )
        .withColumns(
            {
                test: coalesce(*[f"{test}_{session}" for session in TEST_SESSIONS])
                for test in TESTS
            }
        )
        .withColumnRenamed("anio", "cohorte")
    )
    return with_test_flags(
        validated.select(
            "id_aux", "cohorte", *BACKGROUND_COLUMNS, *GRADE_COLUMNS, *TESTS
        )
    )


def get_sitting_scores(test: str) -> list[Column]:
    """Return a test's parsed score for each session, in order of precedence and without range checks."""
    return [to_number(f"{test}_{session}", ZERO_TOKENS) for session in TEST_SESSIONS]


def with_coalesced_scores(raw: DataFrame) -> DataFrame:
    """Coalesce each test's scores across sessions and parse the grades, without range checks."""
    numeric_exprs = {
        name: to_number(name) for name in (*GRADE_COLUMNS, "rindio_proceso_actual")
    }
    return raw.withColumns(
        numeric_exprs | {test: coalesce(*get_sitting_scores(test)) for test in TESTS}
    )


def build_profile_master(raw: DataFrame) -> DataFrame:
    """Build the profile master from one year's raw profiles."""
    eligible = with_test_flags(with_coalesced_scores(raw)).filter(
        all_not_null(MANDATORY_TESTS)
    )
    return eligible.select(
        "id_aux",
        *MASTER_BACKGROUND_COLUMNS,
        *GRADE_COLUMNS,
        *TESTS,
        *TEST_FLAGS,
        "rindio_proceso_actual",
    )


def read_current_profiles(workspace: Workspace) -> DataFrame:
    """Read the current year's raw profiles."""
    return workspace.feed(PROFILES, [CURRENT_YEAR])


def load_profile_master(workspace: Workspace) -> DataFrame:
    return workspace.stored_or(
        PROFILE_MASTER, lambda: build_profile_master(read_current_profiles(workspace))
    )


def profile_clean(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and range-check the profiles for all years, filling missing test scores from other sessions."""
    workspace = Workspace(spark, input_dir, output_dir)
    profiles = clean_profiles(workspace.feed(PROFILES))
    null_counts = count_rows(
        profiles, "cohorte", n_null_nem=isnull("ptje_nem"), n_null_clec=isnull("clec")
    )
    workspace.report("profile_clean", null_counts)
    return profiles


def profile_master_build(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write current-year profiles for exploration, dropping applicants missing a mandatory test in every session."""
    workspace = Workspace(spark, input_dir, output_dir)
    raw = read_current_profiles(workspace)
    master = workspace.store.write_table(PROFILE_MASTER, build_profile_master(raw))
    counts = raw.agg(count("*").alias("n_read")).withColumn(
        "n_kept", master.agg(count("*")).scalar()
    )
    workspace.report(
        PROFILE_MASTER, counts.withColumn("n_dropped", col("n_read") - col("n_kept"))
    )
    return master


def profile_tolerant_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the yearly profile files, tolerating malformed data, and return data quality counts per year.

    Records with the wrong number of fields are quarantined with their raw text and source file. In the remaining
    records, invalid bytes are replaced and unparseable numeric values are set to null.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    # Materialise to prevent column pruning: the CSV reader only validates the field count when all columns are read.
    records = materialise(
        _parse_numeric_columns(
            read_delimited(spark, workspace.input_dir, PROFILES, tolerant=True)
        )
    )
    is_well_formed = isnull(CORRUPT_RECORD)
    workspace.store.write_table(
        LOADED_PROFILES,
        records.filter(is_well_formed).select(*PROFILES.columns),
        partition_by="anio",
    )
    workspace.store.write_table(
        QUARANTINE,
        records.filter(~is_well_formed).select("anio", SOURCE_FILE, CORRUPT_RECORD),
    )
    return records.groupBy("anio").agg(
        count("*").alias("n_records"),
        count_if(is_well_formed).alias("n_loaded"),
        count_if(~is_well_formed).alias("n_quarantined"),
        count_if(
            is_well_formed & col("rama_educacional").contains(REPLACEMENT_CHARACTER)
        ).alias("n_repaired"),
        or_zero(F.sum(when(is_well_formed, col("n_bad_values")))).alias("n_bad_values"),
    )


def _parse_numeric_columns(records: DataFrame) -> DataFrame:
    """Parse grades and scores as numbers, counting non-blank values that fail to parse in ``n_bad_values``."""
    numeric_cols = (*GRADE_COLUMNS, *SESSION_SCORE_COLUMNS)
    n_missing = row_sum(to_flag(isnull(name)) for name in numeric_cols)
    return (
        records.withColumns(
            {name: nullify_tokens(name, BLANK_TOKENS) for name in numeric_cols}
        )
        .withColumn("n_blank", n_missing)
        .withColumns({name: to_number(name) for name in numeric_cols})
        .withColumn("n_bad_values", n_missing - col("n_blank"))
    )
