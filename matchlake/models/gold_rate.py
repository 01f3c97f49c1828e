"""Predict gold per minute from the hero and match context."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    stddev_pop,
    when,
)

from matchlake.functions.columns import all_not_null, floor_to, alias_columns
from matchlake.functions.players import has_picked_hero, player_win
from matchlake.models.training import ModelRun, training_condition
from matchlake.sources.matches import read_source_rows
from matchlake.workspace import materialize

PLAYER_KEY = ["match_id", "player_slot", "hero_id"]
EXAMPLE_KEY = [*PLAYER_KEY, "gold_per_min"]

# Categorical features. The model is log-linear, so each value scales the rate by its own factor.
CONTEXT_COLUMNS = ["lobby_type", "win", "leaver_status", "length"]
FEATURE_COLUMNS = ["hero_id", *CONTEXT_COLUMNS]
LENGTH_STEP_SECONDS = 300
MAX_LENGTH_SECONDS = 4500

# Clip log rates to this many standard deviations from the mean so outliers do not distort the fit.
CLIPPED_DEVIATIONS = 3


def gold_rate_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit gold per minute on hero and match context, and predict it for each holdout example."""
    source_df = read_source_rows(spark, data_dir)
    gold = col("gold_per_min")
    is_training = training_condition(source_df)
    train_df = materialize(_build_examples(source_df.filter(is_training)))
    holdout_df = _prevent_target_leakage(
        _build_examples(source_df.filter(~is_training))
    )

    log_gold = log(greatest(gold, lit(1)))
    stats = train_df.agg(
        avg(log_gold), stddev_pop(log_gold), percentile_approx(gold, 0.5, 1000)
    )
    mean, stddev, median = stats.first()
    if mean is None:
        return holdout_df.select(*EXAMPLE_KEY, lit(0.0).alias("expected_gold"))

    low, high = (lit(mean + sign * CLIPPED_DEVIATIONS * stddev) for sign in (-1, 1))
    # Aggregate examples with identical features into one weighted mean; the coefficients are the same.
    aggregated = train_df.groupBy(*FEATURE_COLUMNS).agg(
        *alias_columns(
            label=avg(greatest(low, least(log_gold, high))), examples=count("*")
        )
    )
    run = ModelRun(spark, out_dir)
    regression = LinearRegression(weightCol="examples", regParam=1e-3)
    model = run.fit(_with_features(materialize(aggregated)), regression)
    expected = exp("prediction").alias("expected_gold")
    scored = materialize(
        model.transform(_with_features(holdout_df)).select(*EXAMPLE_KEY, expected)
    )
    metrics = alias_columns(
        mean_absolute_error=avg(F.abs(gold - col("expected_gold"))),
        error_of_training_median=avg(F.abs(gold - float(median))),
    )
    run.report(**scored.agg(*metrics).first().asDict())
    return scored


def _build_examples(df: DataFrame) -> DataFrame:
    duration_bucket = when(
        col("duration") > MAX_LENGTH_SECONDS, MAX_LENGTH_SECONDS
    ).otherwise(floor_to(col("duration").cast("bigint"), LENGTH_STEP_SECONDS))
    return (
        df.filter(all_not_null(*EXAMPLE_KEY) & has_picked_hero())
        .withColumns({"win": player_win(), "length": duration_bucket})
        .groupBy(*EXAMPLE_KEY)
        .agg(*[F.max(name).alias(name) for name in CONTEXT_COLUMNS])
    )


def _prevent_target_leakage(examples: DataFrame) -> DataFrame:
    """Give rows with the same player key identical features, so they cannot depend on the target."""
    player_window = Window.partitionBy(*PLAYER_KEY)
    return examples.withColumns(
        {name: F.max(name).over(player_window) for name in CONTEXT_COLUMNS}
    )


def _with_features(examples: DataFrame) -> DataFrame:
    features = [concat_ws(" ", lit(name), name) for name in FEATURE_COLUMNS]
    return examples.withColumn("traits", array(*features))
