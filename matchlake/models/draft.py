"""Predict the winning side from the ten drafted heroes."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, lit, size, transform

from matchlake.functions.columns import explode_rows
from matchlake.models.training import ModelRun, area_under_roc, training_condition
from matchlake.sources.matches import get_decided_match_teams, read_source_rows
from matchlake.workspace import materialize

TEAM_SIZE = 5

# L2 penalty on hero coefficients, expressed as the precision of a Gaussian prior. It assumes effects
# of about 0.15 in log odds, and its influence decreases as the number of matches grows.
PRIOR_PRECISION = 40


def draft_win_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit per-hero effects and predict radiant's win probability for each holdout match."""
    has_full_teams = (size("radiant") == TEAM_SIZE) & (size("dire") == TEAM_SIZE)
    drafts = materialize(
        get_decided_match_teams(read_source_rows(spark, data_dir)).filter(
            has_full_teams
        )
    )
    is_training = training_condition(drafts)
    train_df = drafts.filter(is_training)
    holdout_df = drafts.filter(~is_training)
    num_examples = 2 * train_df.count()
    if not num_examples:
        return holdout_df.select(
            "match_id", "radiant_win", lit(0.5).alias("probability")
        )

    # Emit one example per side so that a hero has the same effect whichever side picks it.
    radiant_won = col("radiant_win").cast("double")
    mirrored_examples = explode_rows(
        {"traits": _draft_features("radiant", "dire"), "label": radiant_won},
        {"traits": _draft_features("dire", "radiant"), "label": 1 - radiant_won},
    )
    regression = LogisticRegression(
        regParam=PRIOR_PRECISION / num_examples,
        fitIntercept=False,
        standardization=False,
        tol=1e-4,
    )
    run = ModelRun(spark, out_dir)
    model = run.fit(train_df.select(mirrored_examples), regression)
    scored = model.transform(
        holdout_df.withColumn("traits", _draft_features("radiant", "dire"))
    ).select(
        "match_id",
        "radiant_win",
        vector_to_array("probability")[1].alias("probability"),
    )
    run.report(area_under_roc=area_under_roc(scored, "radiant_win", "probability"))
    return scored


def _draft_features(team_col: str, opponent_col: str) -> Column:
    """Build categorical draft features from the perspective of ``team_col``."""
    return concat(
        array(lit(f"side {team_col}")),
        transform(team_col, lambda hero: concat(lit("with "), hero)),
        transform(opponent_col, lambda hero: concat(lit("against "), hero)),
    )
