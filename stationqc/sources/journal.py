"""A durable commit log of job progress, stored as numbered JSON files in a directory."""

import bisect
import json

from pyspark.sql import SparkSession

from stationqc.sources.folders import HadoopDirectory


class CommitLog:
    """An append-only log of atomically written entries. The latest entry is the current state.

    Entries are numbered consecutively, so binary search finds the latest without a file listing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = HadoopDirectory(spark, path)
        self._known = 0

    def latest(self) -> dict | None:
        """Return the latest entry, or None if the log is empty."""
        length = self._length()
        return (
            json.loads(self._folder.read_text(_entry_file_name(length)))
            if length
            else None
        )

    def add(self, entry: dict) -> None:
        """Append an entry to the log."""
        text = json.dumps(entry, indent=1, sort_keys=True)
        self._folder.add_text(_entry_file_name(self._length() + 1), text)

    def _length(self) -> int:
        def is_missing(version: int) -> bool:
            return not self._folder.holds(_entry_file_name(version))

        step = 1
        while not is_missing(self._known + step):
            self._known, step = self._known + step, 2 * step
        search_range = range(self._known + 1, self._known + step)
        self._known += bisect.bisect_left(search_range, True, key=is_missing)
        return self._known


def _entry_file_name(version: int) -> str:
    return f"{version:012d}.json"
