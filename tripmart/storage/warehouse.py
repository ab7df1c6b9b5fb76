"""Versioned Parquet tables with atomic publishing.

Overwriting in place would expose partial writes, or a new dimension alongside a stale fact table.
Instead, each write goes to a new version folder, and a small release manifest then lists the
folders that make up each table. Creating the manifest is the only step visible to readers:

    <root>/<table>/version=<unique>/[<column>=<value>/]part-*.parquet
    <root>/_releases/<number>.json

Concurrent writers are not supported. Nothing is deleted; `retired_folders` lists the folders that
a retention job may remove.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from tripmart.session import in_parallel, write_partitioned
from tripmart.storage.files import FileStore, unique_name
from tripmart.storage.named_tables import CURRENT_RELEASE_VIEW, switch_views
from tripmart.storage.scratch import resolve_output_folder

Partition = Mapping[str, str]


def get_folder_version(folder: str) -> str:
    """Return the `version=<unique>` segment of a table folder's relative path."""
    return folder.split("/")[1]


@dataclass(frozen=True)
class Table:
    """A table snapshot: its schema and its data folders, relative to the warehouse root."""

    name: str
    columns: dict[str, str]
    folders: list[str]

    def partitions(self) -> list[Partition]:
        """Return the partition values of each folder."""
        return [
            dict(part.split("=") for part in folder.split("/")[2:])
            for folder in self.folders
        ]

    def only(self, predicate: Callable[[Partition], bool]) -> Table:
        """Return a snapshot pruned to the partitions that match `predicate`."""
        pairs = zip(self.folders, self.partitions())
        return replace(
            self, folders=[folder for folder, values in pairs if predicate(values)]
        )

    def without(self, column: str) -> Table:
        """Return a snapshot with `column` dropped from its schema."""
        return replace(
            self, columns={k: v for k, v in self.columns.items() if k != column}
        )

    def appended_to(self, previous: Table | None) -> Table:
        """Return a snapshot with this one's folders appended to those of `previous`."""
        return (
            replace(self, folders=previous.folders + self.folders) if previous else self
        )

    def laid_over(self, previous: Table | None) -> Table:
        """Return the result of applying this snapshot to `previous` as a partition overwrite."""
        replaced = self.partitions()
        return self.appended_to(
            previous and previous.only(lambda values: values not in replaced)
        )


@dataclass(frozen=True)
class Release:
    """A consistent set of table snapshots and the last committed batch ID of each stream.

    `databases` lists the catalog databases in which the tables are registered.
    """

    number: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    databases: list[str] = field(default_factory=list)


class Warehouse:
    """Reads, writes and publishes the versioned tables under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileStore(spark, root)

    @classmethod
    def below(
        cls, spark: SparkSession, out_dir: str | None, name: str = "warehouse"
    ) -> Warehouse:
        """Return a warehouse under `out_dir`, or under a scratch folder if none is given."""
        return cls(spark, f"{resolve_output_folder(spark, out_dir)}/{name}")

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Table:
        """Write a DataFrame to a new version folder, invisible to readers until published."""
        version = f"{name}/version={unique_name()}"
        path = f"{self.root}/{version}"
        write_partitioned(df, path, partition_by)
        leaf_dirs = self.files.glob(
            path + "".join(f"/{column}=*" for column in partition_by)
        )
        return Table(
            name, dict(df.dtypes), [leaf[leaf.index(version) :] for leaf in leaf_dirs]
        )

    def write_all(self, dfs: Mapping[str, DataFrame]) -> list[Table]:
        """Write independent tables in parallel."""
        return in_parallel(self.spark, lambda name: self.write(name, dfs[name]), dfs)

    def load(self, table: Table) -> DataFrame:
        """Load a table snapshot, whether or not it is published."""
        columns = {f"`{name}`": dtype for name, dtype in table.columns.items()}
        reader = self.spark.read.schema(", ".join(map(" ".join, columns.items())))
        if table.folders:
            reader = reader.option(
                "basePath", f"{self.root}/{table.folders[0].split('/')[0]}"
            )
        df = reader.parquet(*(f"{self.root}/{folder}" for folder in table.folders))
        return df.selectExpr(*columns)

    def load_all(self, tables: Iterable[Table]) -> dict[str, DataFrame]:
        """Load several snapshots, keyed by table name, listing their files in parallel."""
        return dict(
            in_parallel(
                self.spark, lambda table: (table.name, self.load(table)), tables
            )
        )

    def publish(
        self, tables: Iterable[Table], batches: Mapping[str, int] | None = None
    ) -> None:
        """Publish the given snapshots atomically, leaving other tables unchanged."""
        current = self.release()
        changed = {table.name: table for table in tables}
        batch_ids = {**current.batches, **(batches or {})}
        self._follow(current, tables=current.tables | changed, batches=batch_ids)
        for database in current.databases:
            if self.spark.catalog.tableExists(f"`{database}`.{CURRENT_RELEASE_VIEW}"):
                self._name(database, current.number + 1, current.tables, changed)
            else:
                self.register(database)

    def release(self) -> Release:
        """Return the current release, or an empty one if nothing has been published."""
        paths = self.files.glob(f"{self.root}/_releases/*.json")
        if not paths:
            return Release()
        manifest = json.loads(self.files.read_text(paths[-1]))
        tables = {name: Table(**table) for name, table in manifest["tables"].items()}
        return Release(**manifest | {"tables": tables})

    def read_together(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read several published tables from the same release."""
        tables = self.release().tables
        try:
            return self.load_all([tables[name] for name in names])
        except KeyError as missing:
            raise LookupError(
                f"no table {missing} is published in {self.root}"
            ) from None

    def read(self, name: str) -> DataFrame:
        """Read a published table."""
        return self.read_together([name])[name]

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Fully replace one table and return its stored rows."""
        table = self.write(name, df, partition_by)
        self.publish([table])
        return self.load(table)

    def register(self, database: str) -> list[str]:
        """Register all tables as views in a catalog database and return their names.

        Each later release repoints the views to its own data, so dashboard queries never need to
        change. Registering again also repairs the views after a crash between committing a release
        and updating them.
        """
        current = self.release()
        if database not in current.databases:
            self._follow(current, databases=[*current.databases, database])
        self._name(database, current.number, {}, current.tables)
        return list(current.tables)

    def retired_folders(self) -> list[str]:
        """List version folders not in the current release (superseded or never published)."""
        tables = self.release().tables.values()
        in_use = {
            get_folder_version(folder) for table in tables for folder in table.folders
        }
        versions = self.files.glob(f"{self.root}/*/version=*")
        return [path for path in versions if posixpath.basename(path) not in in_use]

    def _follow(self, current: Release, **changes: object) -> None:
        next_release = replace(current, number=current.number + 1, **changes)
        path = f"{self.root}/_releases/{next_release.number:010d}.json"
        self.files.create_text(path, json.dumps(asdict(next_release), indent=1))

    def _name(
        self,
        database: str,
        release: int,
        before: Mapping[str, Table],
        after: Mapping[str, Table],
    ) -> None:
        location = _quote_sql_string(
            f"{self.files.full_path(self.root)}/_databases/{database}"
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {location}"
        )
        new_queries = {name: self._select(table) for name, table in after.items()}
        old_queries = {
            name: self._select(table)
            for name, table in before.items()
            if name in after and table.columns == after[name].columns
        }
        switch_views(self.spark, database, release, old_queries, new_queries)

    def _select(self, table: Table) -> str:
        """Build the SQL query equivalent to `load(table)`."""
        select_exprs = (
            f"CAST({f'`{name}`' if table.folders else 'NULL'} AS {dtype}) AS `{name}`"
            for name, dtype in table.columns.items()
        )
        if not table.folders:
            return f"SELECT {', '.join(select_exprs)} WHERE false"
        root = self.files.full_path(self.root)
        base = _quote_sql_string(f"{root}/{table.folders[0].split('/')[0]}")
        folders = f"{root}/{{{','.join(table.folders)}}}"
        return f"SELECT {', '.join(select_exprs)} FROM parquet.`{folders}` WITH (basePath = {base})"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
