"""A table kept as numbered versions with commit markers, for restartable jobs.

Layout below ``path``: each attempt at version N writes its Parquet files to a new
folder below ``data``, and then a one-row JSON marker with that folder's name to
``commits/v=N``. Readers see committed folders only, so a job stopped between the
two writes simply redoes version N: nothing is lost and nothing counts twice.
Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def _data(self, folder: str) -> str:
        return os.path.join(self.path, "data", folder)

    def _commit(self, version: int) -> str:
        return os.path.join(self.path, "commits", f"v={version}")

    def commits(self) -> DataFrame | None:
        """The markers of all committed versions, or None before the first."""
        try:
            commits = self.spark.read.json(os.path.join(self.path, "commits"))
        except AnalysisException:
            return None
        return commits if "v" in commits.columns else None

    def last_commit(self, before: int | None = None) -> dict | None:
        """The marker of the highest committed version (below ``before`` if given), or None."""
        commits = self.commits()
        if commits is None:
            return None
        if before is not None:
            commits = commits.filter(F.col("v") < before)
        row = commits.orderBy(F.col("v").desc(), "folder").limit(1).collect()
        return row[0].asDict() if row else None

    def read(self, version: int | None) -> DataFrame:
        """Version ``version``; an empty table for None (nothing committed yet)."""
        if version is None:
            return self.read_attempt(None)
        marker = self.spark.read.schema("folder string").json(self._commit(version)).orderBy("folder").first()
        return self.read_attempt(marker["folder"])

    def read_attempt(self, folder: str | None) -> DataFrame:
        """The rows of one attempt, committed or not; an empty table for None."""
        if folder is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._data(folder))

    def write_attempt(self, version: int, df: DataFrame) -> str:
        """Write rows for version ``version`` without a commit; returns their folder.

        Tables that belong together are written this way, and the commit of one of
        them names the folders of the others.
        """
        folder = f"{version}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(self._data(folder))
        return folder

    def write(self, version: int, df: DataFrame, **marker) -> None:
        """Write version ``version``, then commit it. Repeated attempts must hold the same rows."""
        folder = self.write_attempt(version, df)
        # The version number is the folder name (partition column v), not a field.
        row = {"folder": folder, **{k: ("" if v is None else str(v)) for k, v in marker.items()}}
        self.spark.createDataFrame([row]).coalesce(1).write.mode("append").json(self._commit(version))
