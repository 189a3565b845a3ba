"""Source table discovery and readers."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from larder.sources.csv import read_csv
from larder.sources.files import FileSystem
from larder.sources.schemas import TABLE_ALIASES, SCHEMAS

# Either a directory containing the tables by name, or a mapping from table name to path.
TableLocations = str | Mapping[str, str]

PHOTOS_TABLE = "food_images"
# String columns in these tables are categorical and never contain line breaks.
_SINGLE_LINE_TABLES = ("model_predictions",)
_CSV_EXTENSIONS = (".csv", ".csv.gz", ".csv.bz2")
_FILE_EXTENSIONS = (".parquet", *_CSV_EXTENSIONS, "")


def read_tables(
    spark: SparkSession, locations: TableLocations, *tables: str
) -> list[DataFrame]:
    """Read source tables from Parquet or CSV, or raise an error listing all missing tables."""
    paths = {table: find_table_path(spark, locations, table) for table in tables}
    missing = [
        f"{table}.csv or {table}.parquet" for table, path in paths.items() if not path
    ]
    if missing:
        raise FileNotFoundError(
            f"Missing source files in {locations}: {'; '.join(missing)}"
        )
    return [_read_path(spark, table, path) for table, path in paths.items()]


def read_table(spark: SparkSession, locations: TableLocations, table: str) -> DataFrame:
    """Read one source table."""
    return read_tables(spark, locations, table)[0]


def find_table_path(
    spark: SparkSession, locations: TableLocations, table: str
) -> str | None:
    """Return a table's path, or None. Directory search is case-insensitive and one level deep."""
    if isinstance(locations, Mapping):
        path = locations.get(table)
        return path if path and FileSystem(spark, path).exists(path) else None
    fs = FileSystem(spark, locations)
    if fs.exists(default_path := f"{locations}/{table}.parquet"):
        return default_path
    candidates = [
        stem + ext
        for stem in (table, *TABLE_ALIASES.get(table, ()))
        for ext in _FILE_EXTENSIONS
    ]
    for directory in _iter_search_dirs(fs, locations):
        entries = {name.lower(): name for name in fs.names(directory)}
        for name in candidates:
            if name in entries:
                return f"{directory}/{entries[name]}"
    return None


def is_csv(path: str) -> bool:
    return path.rstrip("/").lower().endswith(_CSV_EXTENSIONS)


def read_photo_recipes(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV or Parquet table that maps each photo's `file_path` to its `recipe_id`."""
    schema = StructType.fromDDL("file_path string, recipe_id bigint")
    if is_csv(path):
        return read_csv(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def read_photo_folder(spark: SparkSession, directory: str) -> DataFrame:
    """Read all files recursively, keyed by relative path. Content is loaded only if it is used."""
    prefix = FileSystem(spark, directory).qualified(directory).rstrip("/") + "/"
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(directory)
    )
    return files_df.selectExpr(
        f"substring(path, {len(prefix) + 1}) AS file_path",
        "bigint(NULL) AS recipe_id",
        "content",
    )


def _iter_search_dirs(fs: FileSystem, root_dir: str) -> Iterator[str]:
    yield root_dir
    yield from (f"{root_dir}/{name}" for name in fs.names(root_dir) if "." not in name)


def _read_path(spark: SparkSession, table: str, path: str) -> DataFrame:
    if is_csv(path):
        schema = StructType.fromDDL(SCHEMAS[table])
        return read_csv(
            spark, path, schema, line_breaks=table not in _SINGLE_LINE_TABLES
        )
    if table == PHOTOS_TABLE and not path.rstrip("/").lower().endswith(".parquet"):
        return read_photo_folder(spark, path)
    return spark.read.schema(SCHEMAS[table]).parquet(path)
