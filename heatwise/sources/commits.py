"""A log of commits, for stored tables that consist of parts.

A part (a batch of alerts, a day of features, a sorted run) is written first and becomes visible
when a commit names it. A commit is one small file, so a reader finds all of it or nothing, and a
job that stops before its commit leaves only files that nobody reads. Putting a part under a name
that is in use replaces the earlier part, hence a repeated run changes nothing.

Jobs may commit different names at the same time. Files of replaced parts stay on disk, for readers
that still use them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

ENTRY = "number bigint, name string, part string"


class CommitLog:
    """The commits of one table, kept as small JSON files in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _latest(self) -> dict[str, tuple[int, str | None]]:
        try:
            entries = self.spark.read.schema(ENTRY).option("recursiveFileLookup", "true").json(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        latest: dict[str, tuple[int, str | None]] = {}
        for row in entries.collect():  # a few short rows per commit
            if row["name"] not in latest or row["number"] >= latest[row["name"]][0]:
                latest[row["name"]] = (row["number"], row["part"])
        return latest

    def parts(self) -> dict[str, str]:
        """The part that stands under each name."""
        return {name: part for name, (_, part) in sorted(self._latest().items()) if part is not None}

    def commit(self, put: Mapping[str, str], drop: Iterable[str] = ()) -> None:
        """Puts parts under their names and takes the names of ``drop`` away, all at once."""
        number = max((n for n, _ in self._latest().values()), default=0) + 1
        entries = [(number, name, part) for name, part in put.items()]
        entries += [(number, name, None) for name in drop if name not in put]
        if entries:
            self.spark.createDataFrame(entries, ENTRY).coalesce(1).write.json(f"{self.path}/{uuid.uuid4().hex}")
