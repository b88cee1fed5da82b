"""One run's own folder on the storage that all executors share."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from salesmart.session import checkpoint_root


class SharedFolder:
    """Keeps intermediate tables and files of one run under the session's checkpoint folder.

    A kept table is written once as Parquet and read back, which cuts its lineage: after the loss
    of an executor, readers read files again instead of repeating the work.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.url = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
        self.count = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """The frame's rows, written here once."""
        self.count += 1
        path = f"{self.url}/table-{self.count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def mounted(self) -> str:
        """The folder as a path that tasks open directly, for files they map into memory."""
        scheme, _, path = self.url.partition(":")
        if scheme != "file":
            raise ValueError(f"{self.url}: tasks map these files into memory, so "
                             "spark.checkpoint.dir must be a file: folder mounted on every machine")
        return "/" + path.lstrip("/")


def write_whole(path: str, write) -> None:
    """Write a file under a name of this attempt, then move it into place in one step.

    A task that is run again, or twice at once, leaves the same whole file.
    """
    os.makedirs(os.path.dirname(path), exist_ok=True)
    own = f"{path}.{uuid.uuid4().hex}"
    with open(own, "wb") as out:
        write(out)
    os.replace(own, path)
