"""Item build archetypes from k-means clustering of final inventories."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, split

from matchlake.functions.items import item_build, has_build, format_id_list
from matchlake.models.training import ModelRun
from matchlake.sources.matches import read_distinct_rows
from matchlake.workspace import materialize

ARCHETYPES = 12


def assign_archetypes(builds: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the nearest ``archetype`` for each ``build``, a comma-separated list of item ids."""
    return model.transform(_with_features(builds)).select(*builds.columns, "archetype")


def build_archetypes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster the distinct builds, weighted by usage count, into twelve archetypes."""
    builds = materialize(
        read_distinct_rows(spark, data_dir)
        .filter(has_build())
        .groupBy(format_id_list(item_build()).alias("build"))
        .agg(count("*").alias("uses"))
    )
    if builds.isEmpty():
        return builds.withColumn("archetype", lit(0))
    # The row solver suits sparse vectors and, unlike the block solver, handles fewer than k builds.
    kmeans = KMeans(
        k=ARCHETYPES,
        weightCol="uses",
        predictionCol="archetype",
        solver="row",
        seed=1,
        tol=0.01,
    )
    model = ModelRun(spark, out_dir).fit(_with_features(builds).drop("build"), kmeans)
    return assign_archetypes(builds, model)


def _with_features(builds: DataFrame) -> DataFrame:
    return builds.withColumn("traits", split("build", ","))
