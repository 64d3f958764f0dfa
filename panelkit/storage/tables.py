"""Versioned Parquet tables and CSV outputs maintained by jobs."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, greatest, lit, row_number
from pyspark.sql.types import IntegerType, StructField, StructType

from panelkit.errors import NotStoredError
from panelkit.functions.frames import conform_to_schema, create_local_dataframe, quoted
from panelkit.storage.csv_files import read_csv, write_csv
from panelkit.storage.folders import Folder
from panelkit.storage.layouts import Layout
from panelkit.storage.versions import (
    WriteMode,
    Version,
    list_active_versions,
    publish,
    until_published,
)

# Metadata files written alongside the data, so that readers do not have to supply these values.
KEY_FILE = "_key.json"
LAYOUT_FILE = "_layout.json"
HIGH_WATER_MARK_FILE = "_highest.json"

CHANGES_PER_MERGE = 16


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table with atomic writes whose cost is proportional to the number of changed rows.

    If ``schema`` is set, DataFrames are conformed to it on write. ``key`` is the primary key for ``upsert``. Appends
    and upserts record the high-water mark of the integer column ``counter``, so new IDs can be assigned without a scan.
    ``layout`` applies to every full replacement, while appends and upserts inherit the stored layout.

    A change derived from the table's rows passes the versions it read as ``based_on``. It raises ``ConflictError`` if
    a conflicting write has been committed since then or, without ``based_on``, while it was being written.
    """

    location: Folder
    schema: StructType | None = None
    key: Sequence[str] = ()
    counter: str | None = None
    layout: Layout | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(list_active_versions(self.location))

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        versions = list_active_versions(self.location)
        if not versions:
            raise NotStoredError(
                f"No table stored at {self.location.path}. Run the job that writes it first."
            )
        stored_table = self._as_stored(versions)
        base_versions = [version for version in versions if version.kind != "upsert"]
        upserts = [version for version in versions if version.kind == "upsert"]
        if not upserts:
            return stored_table._scan(base_versions).drop("version")
        key = upserts[-1].folder.read_json(KEY_FILE)
        upserted_df = stored_table._newest_rows(upserts, key)
        if not base_versions:
            return upserted_df
        unchanged_df = stored_table._scan(base_versions).join(
            stored_table._scan(upserts), key, "left_anti"
        )
        return upserted_df.unionByName(unchanged_df.drop("version"))

    def read_or_default(self, rows: Sequence[Sequence] = ()) -> DataFrame:
        """Read the table, or return ``rows`` with the declared schema if it does not exist yet."""
        return (
            self.read()
            if self.exists()
            else create_local_dataframe(self.location.spark, rows, self.schema)
        )

    def replace(self, frame: DataFrame, label: str = "") -> DataFrame:
        """Replace the table's contents with the DataFrame and return the written rows."""
        return self._write(frame, "replace", label=label)

    def append(
        self, frame: DataFrame, based_on: Sequence[Version] | None = None
    ) -> DataFrame:
        """Append rows, whose keys must be new, and return the written rows."""
        return self._change(frame, "append", based_on)

    def upsert(
        self, frame: DataFrame, based_on: Sequence[Version] | None = None
    ) -> DataFrame:
        """Insert or update rows by key and return the written rows. The input must have one row per key."""
        if not self.key:
            raise ValueError("Only a table with a key can take upserts.")
        return self._change(frame, "upsert", based_on)

    def highest(self) -> int | None:
        """Return the high-water mark of ``counter``, or None if empty. Needs no scan after an append or upsert."""
        versions = list_active_versions(self.location)
        latest_folders = {
            version.kind: version.folder
            for version in versions
            if version.kind != "replace"
        }.values()
        if versions and not (
            latest_folders
            and all(
                (folder / HIGH_WATER_MARK_FILE).exists() for folder in latest_folders
            )
        ):
            return self.read().agg(F.max(self.counter)).first()[0]
        return max(
            {folder.read_json(HIGH_WATER_MARK_FILE) for folder in latest_folders}
            - {None},
            default=None,
        )

    def merge_changes(self) -> None:
        """Run tiered compaction to keep reads fast under frequent small writes, without rewriting the base version.

        Once enough changes accumulate at one level, they are merged into one version at the next level. Both the
        version count and the write amplification therefore grow logarithmically with the number of writes.
        """
        while until_published(self.location, self._merge_one_level):
            pass

    def compact(self) -> None:
        """Rewrite the whole table as a single version, keeping the label of the last full replacement."""
        versions = list_active_versions(self.location)
        if len(versions) > 1:
            self._as_stored(versions)._write(
                self.read(), "replace", versions, label=versions[0].label
            )

    def _as_stored(self, versions: Sequence[Version]) -> "StoredTable":
        """Return this table with the stored layout. Also load the schema, since data files omit partition columns."""
        if not versions:
            return self
        if not (versions[0].folder / LAYOUT_FILE).exists():
            return replace(self, layout=None)
        metadata = versions[0].folder.read_json(LAYOUT_FILE)
        schema = self.schema or StructType.fromJson(metadata["schema"])
        return replace(self, schema=schema, layout=Layout(**metadata["files"]))

    def _change(
        self, frame: DataFrame, kind: WriteMode, based_on: Sequence[Version] | None
    ) -> DataFrame:
        snapshot = list_active_versions(self.location) if based_on is None else based_on
        return self._as_stored(snapshot)._write(frame, kind, snapshot)

    def _merge_one_level(self, versions: Sequence[Version]) -> bool:
        for kind in ("append", "upsert"):
            changes = [version for version in versions if version.kind == kind]
            candidates = [
                version for version in changes if version.level == changes[-1].level
            ]
            if len(candidates) >= CHANGES_PER_MERGE:
                stored_table = self._as_stored(versions)
                df = (
                    stored_table._newest_rows(candidates, self.key)
                    if kind == "upsert"
                    else stored_table._scan(candidates)
                )
                stored_table._write(
                    df.drop("version").hint("rebalance"),
                    kind,
                    versions,
                    merging=candidates,
                )
                return True
        return False

    def _write(
        self,
        frame: DataFrame,
        kind: WriteMode,
        based_on: Sequence[Version] | None = None,
        label: str = "",
        merging: Sequence[Version] = (),
    ) -> DataFrame:
        df = frame if self.schema is None else conform_to_schema(frame, self.schema)
        with publish(self.location, kind, label, merging, based_on) as folder:
            if self.layout:
                self.layout.write(df, folder)
                folder.write_json(
                    LAYOUT_FILE,
                    {"schema": df.schema.jsonValue(), "files": vars(self.layout)},
                )
            else:
                df.write.parquet(folder.path)
            written_df = self._in_declared_order(
                folder.spark.read.schema(df.schema).parquet(folder.path), df.schema
            )
            if kind == "upsert":
                folder.write_json(KEY_FILE, self.key)
            if self.counter and kind != "replace":
                high_water_mark = greatest(F.max(self.counter), lit(self.highest()))
                folder.write_json(
                    HIGH_WATER_MARK_FILE, written_df.agg(high_water_mark).first()[0]
                )
        return written_df

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        reader = self.location.spark.read.option("basePath", self.location.path)
        paths = [version.folder.path for version in versions]
        if self.schema is None:
            return reader.parquet(*paths)
        schema = StructType([*self.schema, StructField("version", IntegerType())])
        return self._in_declared_order(reader.schema(schema).parquet(*paths), schema)

    def _in_declared_order(self, df: DataFrame, schema: StructType) -> DataFrame:
        """Restore the schema's column order, since Spark puts partition columns last."""
        return df.selectExpr(*map(quoted, schema.names)) if self.layout else df

    def _newest_rows(self, upserts: Sequence[Version], key: Sequence[str]) -> DataFrame:
        df = self._scan(upserts)
        if len(upserts) > 1:
            latest_first_window = Window.partitionBy(*key).orderBy(desc("version"))
            df = df.withColumn(
                "version", row_number().over(latest_first_window)
            ).filter("version = 1")
        return df.drop("version")


def compact_table(table: Folder) -> DataFrame:
    """Compact a table's appends and upserts into a single version that any Parquet reader can use."""
    stored_table = StoredTable(table)
    stored_table.compact()
    return stored_table.read()


def replace_csv(frame: DataFrame, location: Folder, label: str = "") -> DataFrame:
    """Publish the DataFrame as the location's current CSV output and read it back."""
    with publish(location, label=label) as folder:
        write_csv(frame, folder)
    return read_csv(folder, frame.schema)
