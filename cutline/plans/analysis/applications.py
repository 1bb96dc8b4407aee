"""Analysis of application volumes, admission routes and weighted scores across years."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    percentile_approx,
    when,
)

from cutline.domain import (
    CURRENT_YEAR,
    GRADE_SCORE_COLUMNS,
    MARGIN_DECIMALS,
    TESTS,
    WEIGHT_COLUMNS,
)
from cutline.functions.columns import percent
from cutline.functions.parsing import to_number
from cutline.functions.scoring import academic_weight, to_current_scale, weighted_score
from cutline.functions.statistics import weighted_count, weighted_mean
from cutline.operators.distributions import compute_frequencies, estimate_kernel_density
from cutline.operators.joins import with_group_aggregates
from cutline.operators.quantiles import describe
from cutline.operators.reshape import unpivot_columns, union_all
from cutline.operators.skew import COPIES_COL, join_with_counts
from cutline.plans.data.catalogue import load_programmes
from cutline.plans.data.history import load_history_master
from cutline.plans.data.preferences import load_preferences
from cutline.plans.data.profiles import clean_profiles
from cutline.sources.feeds import (
    HISTORY,
    PREFERENCES,
    PROFILES,
    APPLICANT_STATUS_COLUMNS,
)
from cutline.sources.workspace import Workspace

# Candidate columns for the first score in the history feed, whose schema varies by year.
FIRST_SCORE_COLUMNS = ("ptje_pref", "ptje_pref_01", "ptje_pref01")
STATUS_COLUMNS = ("estado_pref_01", "estado_pref")
TOP_STATUS_COUNT = 10

# Relative standard error of the distinct counts, and the inverse of the rank error of the percentiles.
APPROX_DISTINCT_RSD = 0.02
QUANTILE_ACCURACY = 4000
PERCENTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# A recomputed score that differs from the official score by more than this is a mismatch.
SCORE_DIFF_TOLERANCE = 1


def first_score() -> Column:
    """Return the first weighted score of a raw history row, on that year's original scale."""
    return coalesce(*map(to_number, FIRST_SCORE_COLUMNS))


def application_frequencies(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute frequencies of applicant statuses, current-year routes and preference statuses.

    Historical and current-year preference statuses are each limited to the ten most frequent values.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    feeds = (
        workspace.feed(HISTORY).select(*APPLICANT_STATUS_COLUMNS, "estado_pref_01"),
        workspace.feed(PREFERENCES, [CURRENT_YEAR]).select("tipo_pref", "estado_pref"),
    )
    values = union_all(
        unpivot_columns(
            df, {name: col(name).cast("string") for name in df.columns}, "column_name"
        )
        for df in feeds
    )
    is_reported = ~col("column_name").isin(*STATUS_COLUMNS) | (
        col("position") <= TOP_STATUS_COUNT
    )
    return compute_frequencies(values, ["column_name"]).filter(is_reported)


def scale_homologation_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report yearly mean and max scores on the original and current scales, to check that years are comparable."""
    history = Workspace(spark, input_dir, output_dir).feed(HISTORY)
    scores = history.select("anio", first_score().alias("original"))
    return (
        scores.filter(col("original") > 0)
        .withColumn("converted", to_current_scale("original", "anio"))
        .groupBy("anio")
        .agg(
            count("*").alias("n"),
            avg("original").alias("mean_original"),
            F.max("original").alias("max_original"),
            avg("converted").alias("mean_converted"),
            F.max("converted").alias("max_converted"),
        )
    )


def route_score_distribution(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each admission route's share of applications and exact score quartiles across all years."""
    route_stats = describe(
        load_history_master(Workspace(spark, input_dir, output_dir)),
        ["tipo_pref"],
        "ptje_pref",
    )
    return with_group_aggregates(route_stats, [], F.sum("n").alias("n_all")).select(
        "tipo_pref",
        "n",
        percent("n", "n_all").alias("pct"),
        "min",
        "q1",
        "median",
        "q3",
        "max",
    )


def score_density_by_preference(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the kernel density of weighted scores for first, second and third preferences across all years."""
    history = load_history_master(Workspace(spark, input_dir, output_dir))
    return estimate_kernel_density(
        history.filter(col("orden_pref").between(1, 3)), ["orden_pref"], "ptje_pref"
    )


def approx_programme_applicants(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct applicant counts per programme and year, and per year, without shuffling applicant IDs."""
    applications = _key_by_programme(
        load_preferences(Workspace(spark, input_dir, output_dir))
    )
    counts = applications.groupingSets(
        [["anio", "cod_carrera"], ["anio"]], "anio", "cod_carrera"
    ).agg(
        count("*").alias("n_rows"),
        approx_count_distinct("id_aux", APPROX_DISTINCT_RSD).alias("n_persons"),
    )
    return counts.select(
        when(isnull("cod_carrera"), "year").otherwise("programme").alias("scope"), "*"
    )


def approx_score_quantiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate five applicant score percentiles per programme and year using bounded-size sketches."""
    applications = _key_by_programme(
        load_preferences(Workspace(spark, input_dir, output_dir))
    )
    estimates = percentile_approx(
        "ptje_pref", list(PERCENTILES.values()), QUANTILE_ACCURACY
    )
    return (
        applications.filter(col("ptje_pref") > 0)
        .groupBy("anio", "cod_carrera")
        .agg(
            count("*").alias("n"),
            *[estimates[index].alias(name) for index, name in enumerate(PERCENTILES)]
        )
    )


def weighted_score_reconciliation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile official weighted scores with scores recomputed from applicant profiles and programme weights.

    The models are trained on official scores but use recomputed ones for inference, so advice is less reliable
    for programmes where the two differ.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    applications = _key_by_programme(load_preferences(workspace)).filter(
        col("ptje_pref") > 0
    )
    profiles = clean_profiles(workspace.feed(PROFILES)).withColumnRenamed(
        "cohorte", "anio"
    )
    weights = load_programmes(workspace).select(
        col("codigo_carrera").alias("cod_carrera"), *WEIGHT_COLUMNS
    )
    required_cols = "anio", "cod_carrera", "ptje_pref", *GRADE_SCORE_COLUMNS, *TESTS
    return (
        join_with_counts(applications, profiles, ["id_aux", "anio"], required_cols)
        .join(weights.filter(academic_weight() != 0), "cod_carrera")
        .withColumn("rebuilt", weighted_score())
        .withColumn(
            "gap", F.round(F.abs(col("ptje_pref") - col("rebuilt")), MARGIN_DECIMALS)
        )
        .groupBy("anio", "cod_carrera")
        .agg(
            weighted_count(COPIES_COL).alias("n"),
            weighted_mean("ptje_pref", COPIES_COL).alias("mean_official"),
            weighted_mean("rebuilt", COPIES_COL).alias("mean_rebuilt"),
            weighted_mean("gap", COPIES_COL).alias("mean_gap"),
            F.max("gap").alias("max_gap"),
            weighted_count(COPIES_COL, col("gap") > SCORE_DIFF_TOLERANCE).alias(
                "n_off"
            ),
        )
    )


def _key_by_programme(preferences: DataFrame) -> DataFrame:
    return preferences.withColumnRenamed("cod_carrera_pref", "cod_carrera").filter(
        isnotnull("cod_carrera")
    )
