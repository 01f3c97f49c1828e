"""Refresh the dashboard directly from the topic when no keyed table is needed."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.sources.tables import stream_table
from matchlake.streaming.serving import AppendJob, ServingTargets
from matchlake.workspace import resolve_output_folder


class DashboardJob(AppendJob):
    """Appends serving rows and refreshes the dashboard from them, every 30 seconds by default."""

    def __init__(self, spark: SparkSession, folder: str | None, dictionary_dir: str):
        folder = resolve_output_folder(spark, folder)
        super().__init__(
            spark, folder, dictionary_dir, ServingTargets(panels=f"{folder}/panels")
        )

    def result(self) -> DataFrame:
        return self.dashboard.panels()


def dashboard_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process the topic and return the dashboard's volume, win rate and farm per panel label."""
    messages = stream_table(spark, data_dir, "change_messages")
    return DashboardJob(spark, out_dir, data_dir).catch_up(messages).result()
