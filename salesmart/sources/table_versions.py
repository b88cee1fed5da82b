"""A stored table that can be reset: whole versions side by side, and a record of the one that counts.

Each version is a stored table of its own (see sources.stored_table).  A reset fills a new one that
nobody reads yet, then makes it the current one by adding one small file to the record.  That file
appears in a single step, so a reader finds the old table or the new one, and a reset that is stopped
earlier changes nothing.  Readers that began on the old version finish on it.  Former versions stay on
disk, where an administrator can delete them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.stored_table import create_table, read_stored

T = TypeVar("T")
RECORD = "number bigint, version string"


class TableVersions:
    """The versions of one table, under a folder of their own."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def _published(self) -> tuple[int, str | None]:
        """Number and name of the current version; 0 and None before the first."""
        try:
            record = self.spark.read.schema(RECORD).json(os.path.join(self.root, "current"))
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return 0, None
            raise
        row = record.orderBy(F.desc("number"), F.desc("version")).first()
        return (row["number"], row["version"]) if row else (0, None)

    def current(self) -> str:
        """Folder of the current version; raises if there is none yet."""
        _, version = self._published()
        if version is None:
            raise FileNotFoundError(f"{self.root} holds no published table")
        return self._folder(version)

    def _folder(self, version: str) -> str:
        return os.path.join(self.root, "versions", version)

    def read(self) -> DataFrame:
        """The current version's rows."""
        return read_stored(self.spark, self.current())

    def reset(self, fill: Callable[[str], T], rows: DataFrame | None = None) -> T:
        """Replace the table by a new one that starts empty, or with `rows`, and that `fill` loads.

        `fill` gets the new version's folder and may take as long as it needs: readers keep the old
        table until it returns.  If it raises, the old table stays.  Returns what `fill` returns.
        """
        number, _ = self._published()
        version = uuid.uuid4().hex
        result = fill(create_table(self.spark, self._folder(version), rows))
        self.spark.createDataFrame([(number + 1, version)], RECORD).coalesce(1) \
            .write.mode("append").json(os.path.join(self.root, "current"))
        return result
