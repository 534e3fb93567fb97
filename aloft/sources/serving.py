"""Which saved model serves: a small table under one folder that names it, switched in one commit."""

from __future__ import annotations

from pyspark.sql import SparkSession

from aloft.sources.snapshots import SnapshotTable


class ServingModel:
    """The model in service, as the path it was saved to and the number of examples it was fitted on.

    A switch writes a new version of the entry and leaves the saved models as
    they are, so scoring jobs that loaded the old one finish with it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = SnapshotTable(spark, root)

    def current(self) -> tuple[str, int]:
        """Path and training rows of the serving model; fails if none serves yet."""
        row = self.table.read().first()
        return row.model_path, row.train_rows

    def switch(self, model_path: str, train_rows: int) -> None:
        """Let the model saved at ``model_path`` serve from now on."""
        version = self.table.latest_version()
        entry = self.spark.createDataFrame([(model_path, train_rows)], "model_path string, train_rows long")
        self.table.commit(entry, 0 if version is None else version + 1)
