"""Versioned storage for the tables, models and reports that jobs produce.

Each write creates a version directory, such as `<results>/<name>/00000001`, and commits it with a
`_COMPLETE` marker. Readers use the latest committed version, so a rerun replaces a result
atomically and a failed job leaves the previous version readable. Versions are never deleted.
Concurrent writes to the same name are not supported.
"""

from __future__ import annotations

import dataclasses
import json
import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from larder.runtime import new_staging_path
from larder.sources.csv import read_csv, write_csv
from larder.sources.files import FileSystem

log = logging.getLogger(__name__)

COMPLETION_MARKER = "_COMPLETE"
_CSV_SCHEMA_FILE = "_schema.json"


class ResultStore:
    """A store of named, versioned results under `root_dir`, by default a new staging directory."""

    def __init__(self, spark: SparkSession, root_dir: str | None = None):
        self.spark = spark
        self.folder = (root_dir or new_staging_path(spark)).rstrip("/")
        self._files = FileSystem(spark, self.folder)

    def versions(self, name: str, label: str | None = None) -> Iterator[str]:
        """Yield the paths of committed versions, latest first, optionally filtered by label."""
        for version in reversed(self._version_names(name)):
            path = f"{self.folder}/{name}/{version}"
            if label in (None, version.partition("-")[2]):
                if self._files.exists(f"{path}/{COMPLETION_MARKER}"):
                    yield path

    def has(self, name: str, label: str | None = None) -> bool:
        """Return whether a committed version exists, optionally filtered by label."""
        return any(self.versions(name, label))

    def path(self, name: str, label: str | None = None) -> str:
        """Return the path of the latest committed version, optionally filtered by label."""
        for path in self.versions(name, label):
            return path
        raise FileNotFoundError(f"No result named {name} in {self.folder}")

    def version(self, name: str) -> str | None:
        """Return the name of the latest committed version, or None if there is none."""
        return next((path.rpartition("/")[2] for path in self.versions(name)), None)

    @contextmanager
    def new_version(self, name: str, label: str = "") -> Iterator[str]:
        """Yield the path for a new version and commit it if the block succeeds."""
        if not re.fullmatch(r"[\w.-]*", label):
            raise ValueError(
                f"A label may hold letters, digits, '.', '_' and '-' only: {label!r}"
            )
        version_numbers = [
            int(version.partition("-")[0]) for version in self._version_names(name)
        ]
        version = f"{max(version_numbers, default=0) + 1:08d}" + (
            f"-{label}" if label else ""
        )
        yield f"{self.folder}/{name}/{version}"
        self._files.create(f"{self.folder}/{name}/{version}/{COMPLETION_MARKER}")

    def write(self, name: str, df: DataFrame, label: str = "") -> DataFrame:
        """Write a new version as Parquet and return a DataFrame backed by the written files."""
        with self.new_version(name, label) as path:
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write a new version as CSV with a header and a sidecar schema file."""
        with self.new_version(name) as path:
            write_csv(df, path)
            self._files.create(f"{path}/{_CSV_SCHEMA_FILE}", df.schema.json())

    def read(self, name: str, label: str | None = None) -> DataFrame:
        """Read the version resolved by `path`, using the schema it was written with."""
        path = self.path(name, label)
        if self._files.exists(f"{path}/{_CSV_SCHEMA_FILE}"):
            schema = json.loads(self._files.read_text(f"{path}/{_CSV_SCHEMA_FILE}"))
            return read_csv(self.spark, path, StructType.fromJson(schema))
        return self.spark.read.parquet(path)

    def write_text(self, name: str, content: str, extension: str = "txt") -> None:
        with self.new_version(name) as path:
            self._files.create(f"{path}/content.{extension}", content)

    def read_text(self, name: str, extension: str = "txt") -> str:
        return self._files.read_text(f"{self.path(name)}/content.{extension}")

    def write_json(self, name: str, value: Any) -> None:
        """Write a small JSON document, e.g. fitted parameters. Supports dataclasses and arrays."""
        self.write_text(name, json.dumps(value, default=_to_serialisable), "json")

    def read_json(self, name: str) -> Any:
        return json.loads(self.read_text(name, "json"))

    def report(self, name: str, /, **metrics: Any) -> None:
        """Log run metrics and save them under `reports/<name>`."""
        log.info("%s: %s", name, metrics)
        self.write_json(f"reports/{name}", metrics)

    def read_report(self, name: str) -> dict[str, Any]:
        return self.read_json(f"reports/{name}")

    def _version_names(self, name: str) -> list[str]:
        names = self._files.names(f"{self.folder}/{name}")
        return [version for version in names if re.fullmatch(r"\d{8}(-.*)?", version)]


def _to_serialisable(value: Any) -> Any:
    return vars(value) if dataclasses.is_dataclass(value) else value.tolist()
