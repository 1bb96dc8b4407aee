"""Random forest on minimally preprocessed data, measuring how much the weighted score helps predict selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cutline.domain import (
    ACCESS_COLUMN,
    GRADE_SCORE_COLUMNS,
    REGULAR_SESSION_SCORE_COLUMNS,
    SEED,
)
from cutline.functions.columns import to_flag, or_zero
from cutline.functions.parsing import to_number
from cutline.models.deep_forest import BaggingConfig, Forest
from cutline.models.forest_export import save_for_spark_ml
from cutline.models.training import (
    FOREST_ROWS_PER_TASK,
    MIN_ROWS_PER_LEAF,
    TreeFeatures,
    materialise_training_rows,
)
from cutline.operators.evaluation import (
    DECISION_THRESHOLD,
    compute_classification_report,
    compute_ranking_metrics,
)
from cutline.operators.reshape import union_with_tag
from cutline.operators.sampling import stratified_split
from cutline.operators.skew import salted_join
from cutline.plans.data.first_choice import get_current_first_choices
from cutline.plans.data.preferences import is_selected, load_preferences
from cutline.plans.data.profiles import read_current_profiles
from cutline.runtime import local_table, materialise, map_concurrently_by_name
from cutline.sources.store import METADATA_FILE
from cutline.sources.workspace import Workspace

FIRST_CHOICE_FOREST = "first_choice_forest"

REQUIRED_FEATURES = ("cod_carrera_pref", "ptje_pref", *GRADE_SCORE_COLUMNS)
ZERO_FILLED_FEATURES = (
    *REGULAR_SESSION_SCORE_COLUMNS,
    "grupo_dependencia",
    "codigo_region",
)
ALL_FEATURES = (*REQUIRED_FEATURES, *ZERO_FILLED_FEATURES)
FEATURE_VARIANTS = {
    "with_score": TreeFeatures(ALL_FEATURES),
    "without_score": TreeFeatures(
        [name for name in ALL_FEATURES if name != "ptje_pref"]
    ),
}
# The programme code is a proxy for the programme's cutoff, so it needs enough bins to distinguish programmes.
FOREST_PARAMS = BaggingConfig(
    trees=100, depth=16, bins=128, leaf_rows=MIN_ROWS_PER_LEAF, seed=SEED
)


def build_forest_dataset(preferences: DataFrame, raw_profiles: DataFrame) -> DataFrame:
    """Join the current year's scored first preferences, across all admission routes, to numeric profile features."""
    first_choices = get_current_first_choices(preferences).filter(col("ptje_pref") > 0)
    numeric_columns = {
        name: to_number(name) for name in (*GRADE_SCORE_COLUMNS, *ZERO_FILLED_FEATURES)
    }
    profiles = raw_profiles.withColumns(numeric_columns).select(
        "id_aux", *numeric_columns
    )
    joined = (
        salted_join(first_choices, profiles, ["id_aux"])
        .dropna(subset=REQUIRED_FEATURES)
        .fillna(0.0, ZERO_FILLED_FEATURES)
    )
    return joined.select(
        "id_aux", or_zero(to_flag(is_selected())).alias(ACCESS_COLUMN), *ALL_FEATURES
    )


def first_choice_forest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train random forests with and without the weighted score and return their feature importances and metrics.

    Only the model trained with the score is saved.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    dataset = build_forest_dataset(
        load_preferences(workspace), read_current_profiles(workspace)
    )
    split_df = materialise_training_rows(
        stratified_split(dataset, ACCESS_COLUMN, ["id_aux", *ALL_FEATURES], SEED),
        FOREST_ROWS_PER_TASK,
    )
    train_df, test_df = (
        split_df.filter(col("split") == split) for split in ("train", "test")
    )

    def train(variant: str) -> Forest:
        return FOREST_PARAMS.fit(
            train_df, FEATURE_VARIANTS[variant].array(), ACCESS_COLUMN
        )

    def predict(variant: str) -> DataFrame:
        return materialise(
            test_df.select(
                ACCESS_COLUMN,
                forests[variant]
                .predict(spark, FEATURE_VARIANTS[variant].array())
                .alias("p"),
            )
        )

    forests = map_concurrently_by_name(spark, train, FEATURE_VARIANTS)
    predictions = union_with_tag(
        "variant", map_concurrently_by_name(spark, predict, FEATURE_VARIANTS)
    )
    classification_report = compute_classification_report(
        predictions, ["variant"], col("p") >= DECISION_THRESHOLD, ACCESS_COLUMN
    )
    accuracies = {
        row.variant: row.accuracy
        for row in workspace.report(FIRST_CHOICE_FOREST, classification_report)
    }
    with workspace.store.new_version(FIRST_CHOICE_FOREST) as version_dir:
        save_for_spark_ml(spark, forests["with_score"], f"{version_dir}/model")
        metadata = {"features": ALL_FEATURES, "accuracy": accuracies.get("with_score")}
        workspace.store.files.write_json(f"{version_dir}/{METADATA_FILE}", metadata)

    split_counts = train_df.count(), test_df.count()
    importances = [
        (variant, feature, *split_counts, importance, accuracies.get(variant))
        for variant, forest in forests.items()
        for feature, importance in zip(
            FEATURE_VARIANTS[variant].names, forest.importances()
        )
    ]
    schema = "variant string, feature string, n_train bigint, n_test bigint, importance double, accuracy double"
    auc_df = compute_ranking_metrics(
        predictions, ["variant"], "p", ACCESS_COLUMN
    ).select("variant", col("auc_roc").alias("auc"))
    return local_table(spark, importances, schema).join(auc_df, "variant", "left")
