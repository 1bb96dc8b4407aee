"""Grouped aggregations. All use partial aggregation before the shuffle, so hot keys do not cause skew.

The optional ``weight`` argument names a frequency weight column: the number of observations each row represents.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    covar_pop,
    get,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from cutline.functions.columns import ColumnOrName, clip, or_zero, percent
from cutline.functions.statistics import weighted_count
from cutline.operators.reshape import union_all
from cutline.runtime import local_table


def compute_group_rate(
    df: DataFrame, keys: Sequence[ColumnOrName], outcome: str, weight: str | None = None
) -> DataFrame:
    """Return each group's row count ``n``, its count with outcome 1 as ``n_selected``, and their ratio as ``rate``."""
    counts = df.groupBy(*keys).agg(
        weighted_count(weight).alias("n"),
        weighted_count(weight, col(outcome) == 1).alias("n_selected"),
    )
    return counts.withColumn("rate", try_divide("n_selected", "n"))


def count_rows(df: DataFrame, *keys: str, **conditions: Column) -> DataFrame:
    """Return ``n_rows`` per group, plus a count of the matching rows for each named condition."""
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    return df.groupBy(*keys).agg(count("*").alias("n_rows"), *counts)


def compute_stage_funnel(
    df: DataFrame, stages: Mapping[str, Column], weight: str | None = None
) -> DataFrame:
    """Return one row per stage with the count of matching rows and its percentage of the first stage's count."""
    counts = df.agg(
        array(
            *[weighted_count(weight, condition) for condition in stages.values()]
        ).alias("counts")
    )
    return counts.select("counts", posexplode("counts").alias("index", "n")).select(
        (col("index") + 1).alias("position"),
        get(lit(list(stages)), "index").alias("stage"),
        "n",
        percent("n", get("counts", 0)).alias("pct"),
    )


def build_membership_flags(
    tables: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return one row per key found in any table, combining each non-key flag column with a logical OR.

    Counting flag combinations gives set sizes and overlaps without materialising the sets.
    """
    flags = list(
        dict.fromkeys(
            name for table in tables for name in table.columns if name not in keys
        )
    )
    aligned = union_all(
        table.select(
            *keys,
            *[
                name if name in table.columns else lit(False).alias(name)
                for name in flags
            ],
        )
        for table in tables
    )
    return aligned.groupBy(*keys).agg(*[bool_or(name).alias(name) for name in flags])


def compute_correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]], weight: str | None = None
) -> DataFrame:
    """Compute Pearson's ``r`` for each column pair over the ``n`` rows where both are non-null.

    ``r`` is null if either column is constant. Only central moments are summed, which preserves precision for values
    far from zero. Spark's moment aggregates are unweighted, so they are computed per distinct weight and then pooled.
    """
    pair_values = array(
        *[array(col(a).cast("double"), col(b).cast("double")) for a, b in pairs]
    )
    a, b = col("both")[0], col("both")[1]
    partial_moments = (
        df.select(
            (col(weight) if weight else lit(1)).alias("weight"),
            posexplode(pair_values).alias("pair", "both"),
        )
        .filter(a.isNotNull() & b.isNotNull())
        .groupBy("pair", "weight")
        .agg(
            (count("*") * col("weight")).alias("n"),
            covar_pop(a, b).alias("covariance"),
            *[
                _aggregate_moments(values).alias(name)
                for name, values in (("a", a), ("b", b))
            ],
        )
    )

    def mean_offset(side: str) -> Column:
        window = Window.partitionBy("pair")
        return col(f"{side}.mean") - F.sum(col(f"{side}.mean") * col("n")).over(
            window
        ) / F.sum("n").over(window)

    def pool_moment(moment: str, left: str, right: str) -> Column:
        return F.sum(
            col("n") * (col(moment) + col(f"{left}_off") * col(f"{right}_off"))
        )

    has_variance = (F.min("a.min") < F.max("a.max")) & (F.min("b.min") < F.max("b.max"))
    denominator = sqrt(pool_moment("a.variance", "a", "a")) * sqrt(
        pool_moment("b.variance", "b", "b")
    )
    r = when(
        has_variance,
        clip(try_divide(pool_moment("covariance", "a", "b"), denominator), -1.0, 1.0),
    )
    centred = partial_moments.withColumns(
        {f"{side}_off": mean_offset(side) for side in "ab"}
    )
    correlations = centred.groupBy("pair").agg(F.sum("n").alias("n"), r.alias("r"))
    indexed_pairs = [(i, *pair) for i, pair in enumerate(pairs)]
    pairs_df = local_table(
        df.sparkSession, indexed_pairs, "pair int, variable_a string, variable_b string"
    )
    return pairs_df.join(correlations, "pair", "left").select(
        "variable_a", "variable_b", or_zero("n").alias("n"), "r"
    )


def _aggregate_moments(values: Column) -> Column:
    aggregates = {"mean": avg, "variance": var_pop, "min": F.min, "max": F.max}
    return struct(
        *[aggregate(values).alias(name) for name, aggregate in aggregates.items()]
    )
