"""Shared training utilities: train/test split by match id, model persistence and metrics."""

import logging
import uuid
from fractions import Fraction
from math import floor

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull

from matchlake.files import Folder
from matchlake.operators.ordering import with_position
from matchlake.operators.sizing import estimate_num_tasks
from matchlake.workspace import resolve_output_folder

TRAINING_FRACTION = Fraction(4, 5)
QUALITY_FILE = "quality.json"

# Estimators cache each partition as vectors for all iterations, at many times its stored size.
TRAINING_ROWS_PER_TASK = 250_000

_SCORE_BINS = 10_000
_MAX_FEATURES = (1 << 31) - 1

logger = logging.getLogger(__name__)


def training_condition(rows: DataFrame) -> Column:
    """Return a predicate selecting the lowest 80 percent of the distinct match ids in ``rows``.

    Ids increase over time, so a model is evaluated on matches later than its training data.
    """
    ids = rows.filter(isnotnull("match_id")).select("match_id").distinct()
    ranked, total = with_position(ids, ["match_id"])
    first_held_out = ranked.filter(
        col("position") == floor(total * TRAINING_FRACTION)
    ).collect()
    return col("match_id") < (first_held_out[0].match_id if first_held_out else 0)


def repartition_for_training(train_df: DataFrame) -> DataFrame:
    """Repartition ``train_df`` based on its row count, unless a single task is enough.

    Estimators zip separate passes over a partition by position, so row order must be deterministic.
    """
    num_tasks = estimate_num_tasks(
        train_df.sparkSession, train_df.count(), TRAINING_ROWS_PER_TASK
    )
    if num_tasks == 1:
        return train_df
    return train_df.repartition(num_tasks).sortWithinPartitions(*train_df.columns)


class ModelRun:
    """A training run with a unique output folder, so a new model never overwrites one in use."""

    def __init__(self, spark: SparkSession, out_dir: str | None):
        self._spark = spark
        self.folder = (
            f"{resolve_output_folder(spark, out_dir)}/run-{uuid.uuid4().hex[:12]}"
        )
        self.model_path = f"{self.folder}/model"

    def fit(self, train_df: DataFrame, estimator: Estimator) -> PipelineModel:
        """Multi-hot encode the ``traits`` string array, then fit, save and reload the model."""
        vectorizer = CountVectorizer(
            inputCol="traits",
            outputCol="features",
            binary=True,
            vocabSize=_MAX_FEATURES,
        ).fit(train_df)
        model = estimator.fit(vectorizer.transform(repartition_for_training(train_df)))
        PipelineModel([vectorizer, model]).save(self.model_path)
        logger.info("saved a model to %s", self.model_path)
        return PipelineModel.load(self.model_path)

    def report(self, **metrics: float | None) -> None:
        """Log the evaluation metrics and save them alongside the model."""
        logger.info("quality of %s: %s", self.model_path, metrics)
        Folder(self._spark, self.folder).create(QUALITY_FILE, metrics)


def area_under_roc(
    predictions: DataFrame, label: str, probability_col: str
) -> float | None:
    """Compute ROC AUC over a fixed number of score bins; return None if either class is absent."""
    score_bin = F.floor(col(probability_col) * _SCORE_BINS)
    bins = predictions.groupBy(score_bin).agg(count_if(label), count_if(~col(label)))
    area = total_positives = total_negatives = 0
    for _, positives, negatives in sorted(bins.collect()):
        area += positives * (total_negatives + negatives / 2)
        total_positives += positives
        total_negatives += negatives
    return (
        area / (total_positives * total_negatives)
        if total_positives and total_negatives
        else None
    )
