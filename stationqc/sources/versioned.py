"""Copy-on-write Parquet tables that support atomic merges without modifying existing files."""

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationqc.functions.literals import create_literal_df
from stationqc.schemas import column_names
from stationqc.sources.folders import HadoopDirectory
from stationqc.sources.journal import CommitLog

MAX_FOLDERS = 64


class VersionedTable:
    """A partitioned Parquet table with atomic updates.

    An update writes the changed partitions to a new directory, then commits a log entry listing
    the current directories of every partition. Readers see the previous snapshot until the commit,
    so an interrupted update is safe to retry. Only one writer per table is supported at a time.

    Superseded directories are retained for one more update to protect in-flight readers, then
    deleted if the same run wrote them. Those from earlier runs are listed by `superseded_folders`.

    `partition` is the expression that derives a row's partition value. It must have bounded
    cardinality and produce values that are safe as directory names, such as years or hash buckets.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition: Column):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = column_names(schema)
        self._partition = F.coalesce(partition.cast("string"), F.lit("other"))
        self._journal = CommitLog(spark, f"{path}/_journal")

    def exists(self) -> bool:
        """Return whether any update has been committed."""
        return self._journal.latest() is not None

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions."""
        partition_dirs = self._current()
        selected_partitions = (
            partition_dirs if partitions is None else partition_dirs.keys() & partitions
        )
        return _read_partitions(
            self.spark,
            self.path,
            self.schema,
            [partition_dirs[name] for name in selected_partitions],
        )

    def partitions(self) -> set[str]:
        """Return the non-empty partitions."""
        return set(self._current())

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in `df`."""
        return {row[0] for row in df.select(self._partition).distinct().collect()}

    def append(self, df: DataFrame) -> None:
        """Append rows, compacting only partitions that span at least `MAX_FOLDERS` directories."""
        fragmented_partitions = {
            name for name, dirs in self._current().items() if len(dirs) >= MAX_FOLDERS
        }
        self.replace(
            df.select(self.columns).unionByName(self.read(fragmented_partitions)),
            fragmented_partitions,
        )

    def replace(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Atomically drop the given partitions and append the rows in `df`."""
        previous_commit = self._journal.latest() or {"partitions": {}}
        partition_dirs = previous_commit["partitions"]
        superseded_dirs = [
            directory
            for name in partitions
            for directory in partition_dirs.pop(name, [])
        ]
        root_dir = HadoopDirectory(self.spark, self.path)
        update_name = root_dir.create_unique("update")
        update_dir = HadoopDirectory(self.spark, f"{self.path}/{update_name}")
        output_df = df.select(*self.columns, self._partition.alias("part"))
        # Rebalance to write one file per small partition and split large ones across tasks.
        output_df.hint("rebalance", "part").write.parquet(
            update_dir.path, "append", "part"
        )
        for name in update_dir.names("part=*"):
            partition_dirs.setdefault(name.removeprefix("part="), []).append(
                f"{update_name}/{name}"
            )
        self._journal.add(
            {
                "schema": self.schema,
                "partitions": partition_dirs,
                "retired": superseded_dirs,
            }
        )

        referenced_updates = {
            path.partition("/")[0]
            for dirs in (superseded_dirs, *partition_dirs.values())
            for path in dirs
        }
        for path in [
            *previous_commit.get("retired", []),
            *({update_name} - referenced_updates),
        ]:
            parent_update = path.partition("/")[0]
            root_dir.discard(
                path if parent_update in referenced_updates else parent_update
            )

    def merge(
        self, df: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> set[str]:
        """Union `df` with the existing rows in its partitions and store the result of `reduce_fn`.

        Returns the partitions that were rewritten.
        """
        partitions = self.partitions_of(df)
        if partitions:
            combined_df = self.read(partitions).unionByName(df.select(self.columns))
            self.replace(reduce_fn(combined_df), partitions)
        return partitions

    def upsert(self, df: DataFrame, keys: list[str]) -> None:
        """Upsert rows by `keys` within the affected partitions. Null keys never match."""
        partitions = self.partitions_of(df)
        if partitions:
            unchanged_df = self.read(partitions).join(df, keys, "left_anti")
            self.replace(unchanged_df.unionByName(df), partitions)

    def superseded_folders(self) -> list[str]:
        """List unreferenced directories, for a retention job to delete between updates."""
        active_dirs = {
            directory for dirs in self._current().values() for directory in dirs
        }
        return [
            f"{self.path}/{update_name}/{name}"
            for update_name in HadoopDirectory(self.spark, self.path).names("update-*")
            for name in HadoopDirectory(self.spark, f"{self.path}/{update_name}").names(
                "part=*"
            )
            if f"{update_name}/{name}" not in active_dirs
        ]

    def _current(self) -> dict[str, list[str]]:
        commit = self._journal.latest()
        return commit["partitions"] if commit else {}


def read_versioned(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the versioned table at `path`."""
    commit = CommitLog(spark, f"{path}/_journal").latest()
    if commit is None:
        raise FileNotFoundError(f"no versioned table at {path}")
    return _read_partitions(
        spark, path, commit["schema"], commit["partitions"].values()
    )


def _read_partitions(
    spark: SparkSession, path: str, schema: str, partitions: Iterable[list[str]]
) -> DataFrame:
    paths = sorted(f"{path}/{directory}" for dirs in partitions for directory in dirs)
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_literal_df(spark, [], schema)
    )
