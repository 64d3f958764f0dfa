"""Read job inputs with their declared schemas."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelkit.errors import NotStoredError, UnusableDataError
from panelkit.functions.cells import with_inferred_types
from panelkit.sources.csv_tables import read_csv_table
from panelkit.sources.schemas import DOUBLE, INPUT_SCHEMAS, STRING, build_schema
from panelkit.storage.csv_files import CSV_GLOB, read_csv_header
from panelkit.storage.folders import Folder
from panelkit.storage.tables import StoredTable
from panelkit.storage.versions import list_active_versions

log = logging.getLogger(__name__)


def get_table_location(spark: SparkSession, data_dir: str, table_name: str) -> Folder:
    """Return the location of an input table under ``data_dir``."""
    return Folder(spark, str(data_dir)) / f"{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        get_table_location(spark, data_dir, table_name).path
    )


def read_location(location: Folder, schema: StructType) -> DataFrame:
    """Read Parquet or CSV with a declared schema from a file, a folder or another job's output.

    For Parquet, missing measure (double) columns are read as null. Any other missing column indicates the wrong
    table and raises ``UnusableDataError``.
    """
    data_folder = _resolve_data_folder(location)
    if _contains_csv(data_folder):
        return read_csv_table(data_folder, schema)
    stored_columns = {
        name.lower() for name in _read_parquet(location, data_folder).columns
    }
    missing = [field for field in schema if field.name not in stored_columns]
    if missing_required := [
        field.name for field in missing if field.dataType != DOUBLE
    ]:
        raise UnusableDataError(
            f"The table at {location.path} lacks the columns {', '.join(missing_required)}."
        )
    if missing:
        log.warning(
            "The table at %s lacks %s",
            location.path,
            ", ".join(field.name for field in missing),
        )
    if data_folder != location:
        return StoredTable(location, schema).read()
    return location.spark.read.schema(schema).parquet(location.path)


def read_all_columns(
    location: Folder, schema: StructType = build_schema()
) -> DataFrame:
    """Read a source like ``read_location``, but accept any set of columns.

    Types are inferred for CSV columns not in ``schema``. Unnamed CSV columns, such as a row index, are dropped.
    """
    data_folder = _resolve_data_folder(location)
    if not _contains_csv(data_folder):
        return _read_parquet(location, data_folder)
    header = read_csv_header(data_folder)
    declared_types = {field.name: field.dataType for field in schema}
    df = read_csv_table(
        data_folder,
        build_schema(**{name: declared_types.get(name, STRING) for name in header}),
    ).drop("")
    return with_inferred_types(
        df, [name for name in df.columns if name not in declared_types]
    )


def _read_parquet(location: Folder, data_folder: Folder) -> DataFrame:
    return (
        location.spark.read.parquet(location.path)
        if data_folder == location
        else StoredTable(location).read()
    )


def _contains_csv(folder: Folder) -> bool:
    name = folder.first_name(f"{{{CSV_GLOB},*.parquet,*=*}}")
    return name is not None and (
        _contains_csv(folder / name) if "=" in name else name.lower().endswith(".csv")
    )


def _resolve_data_folder(location: Folder) -> Folder:
    versions = list_active_versions(location)
    if not versions and (not location.exists() or location.names("version=*")):
        raise NotStoredError(f"No finished table at {location.path}.")
    return versions[-1].folder if versions else location
