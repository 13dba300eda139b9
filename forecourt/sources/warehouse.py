"""Warehouse storage layout, silver and gold catalog schemas, and atomic gold table updates.

A Parquet table cannot be overwritten by a job that reads it, and a partial write would corrupt
it. Each update is therefore written to a new directory. Only after the write completes is it
committed with a small numbered manifest, and one catalog statement then repoints the table.
"""

from __future__ import annotations

import json
import logging
import re
import threading
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from forecourt.schema import DIMENSIONS, GOLD_SCHEMAS, DimensionTables
from forecourt.session import run_in_parallel
from forecourt.sources import catalog
from forecourt.sources.files import FileStore, OwnedPath, unique_name
from forecourt.sources.headers import (
    conform_to_schema,
    align_to_table_schema,
    normalize_header,
)

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")
CATALOGUED_LAYERS = ("silver", "gold")


@dataclass(frozen=True)
class Version(catalog.CatalogEntry):
    """A published snapshot of a table. Version 0 means that the table does not exist.

    loads: the ids of the loads applied up to and including this version.
    side_outputs: the directories of the table's side outputs, keyed by output type.
    key_floor: if nonzero, the lowest surrogate key that may be assigned.
    """

    number: int = 0
    loads: list[str] = field(default_factory=list)
    side_outputs: dict[str, list[str]] = field(default_factory=dict)
    key_floor: int = 0


class Warehouse:
    """A root directory and the catalog schemas for its silver and gold layers.

    Each layer is stored under the root unless overridden in `locations`. The schemas are
    `<name>_silver` and `<name>_gold` unless overridden in `schemas`, and `name` defaults to the
    root's last path segment.

    All state lives in these directories, so any session can reopen the warehouse regardless of its
    catalog state. A gold table registered in the catalog by another tool is used as is, and keeps
    its column names and order. Each table supports one writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str | None = None,
        *,
        locations: Mapping[str, str] | None = None,
        schemas: Mapping[str, str] | None = None,
    ):
        locations, schemas = locations or {}, schemas or {}
        if unknown := (locations.keys() - LAYERS) | (
            schemas.keys() - CATALOGUED_LAYERS
        ):
            raise ValueError(f"there is no such layer: {', '.join(sorted(unknown))}")
        self.spark = spark
        self.files = FileStore(spark)
        self.root = self.files.qualified(root)
        self.name = re.sub(
            r"[^a-z0-9]", "_", (name or self.root.rpartition("/")[2]).lower()
        )
        self.locations = {
            layer: self.files.qualified(path) for layer, path in locations.items()
        }
        self.schemas = {
            layer: f"{self.name}_{layer}" for layer in CATALOGUED_LAYERS
        } | {**schemas}
        self._registered: dict[str, Version] = {}
        self._registering = threading.Lock()
        self._written: dict[str, set[OwnedPath]] = defaultdict(set)
        for layer, schema in self.schemas.items():
            catalog.create_schema(
                spark, schema, self.path(layer), may_exist=layer in schemas
            )

    def path(self, *parts: str) -> str:
        top_dir, *rest = "/".join(parts).split("/")
        return "/".join([self.locations.get(top_dir, f"{self.root}/{top_dir}"), *rest])

    def catalog_name(self, table: str, layer: str = "gold") -> str:
        return f"{self.schemas[layer]}.{table}"

    def version(self, table: str, number: int | None = None) -> Version:
        """Return the given version of the table, defaulting to the current one."""
        number = number or self._newest_number(table)
        if not number:
            return self._found_in_catalog(table)
        if (cached := self._registered.get(table)) and cached.number == number:
            return cached
        return Version(
            **json.loads(self.files.read_text(self._record_path(table, number)))
        )

    def exists(self, table: str) -> bool:
        return self.version(table).number > 0

    def read(self, table: str) -> DataFrame:
        """Read the table through the catalog, with canonical column names."""
        version = self.version(table)
        if not version.number:
            raise LookupError(f"{self.root} has no table {table}")
        self._register(table, version)
        return self._read_from_catalog(table)

    def read_or_empty(self, table: str, schema: StructType) -> DataFrame:
        """Read the table, or return an empty DataFrame with `schema` if it does not exist yet."""
        if self.exists(table):
            return self.read(table)
        return self.spark.createDataFrame([], schema).limit(0)

    def dimensions(self) -> DimensionTables:
        return {dimension: self.read(dimension.table) for dimension in DIMENSIONS}

    def side_output(self, table: str, output_type: str) -> DataFrame:
        """Read the table's side output of the given type."""
        return self.spark.read.parquet(*self.version(table).side_outputs[output_type])

    def publish(
        self,
        table: str,
        df: DataFrame,
        *,
        loads: Sequence[str] = (),
        side_outputs: Mapping[str, DataFrame] | None = None,
        settled: Collection[str] = (),
        key_floor: int = 0,
    ) -> DataFrame:
        """Publish `df`, which may be derived from the table, as its new version and read it back.

        The data, the ids of the `loads` it includes and the `side_outputs` are committed
        atomically. Side outputs are appended to earlier ones of the same type, unless that type is
        listed in `settled`, which resets it. The only schema change allowed is int to bigint.
        """
        previous = self.version(table)
        if previous.number:
            df = align_to_table_schema(df, previous.columns)
        label = f"v{previous.number + 1}"
        version_dir = self.files.new_folder(self.path("gold", table), label)
        writes = [partial(df.write.parquet, version_dir.path)]
        side_paths = {
            output_type: paths
            for output_type, paths in previous.side_outputs.items()
            if output_type not in settled
        }
        for output_type, side_df in (side_outputs or {}).items():
            path = self.path("set_aside", table, output_type, unique_name(label))
            side_paths[output_type] = [*side_paths.get(output_type, []), path]
            # Side outputs have few rows, so rebalance to avoid writing one small file per task.
            writes.append(partial(side_df.hint("rebalance").write.parquet, path))
        run_in_parallel(self.spark, writes)

        if previous.number == 1 and not self.files.exists(self._record_path(table, 1)):
            self._record(table, previous)
        version = Version(
            location=version_dir.path,
            columns=dict(df.dtypes),
            number=previous.number + 1,
            loads=[*previous.loads, *loads],
            side_outputs=side_paths,
            key_floor=max(previous.key_floor, key_floor),
        )
        self._commit(table, version)
        self._written[table].add(version_dir)
        return self._read_from_catalog(table)

    def adopt(self, table: str, location: str, schema: StructType) -> None:
        """Register existing Parquet data as the table's first version, unless it has one already.

        The data must have the schema's columns, under canonical or source system names. It is not
        copied, and it is never modified because updates are written to new directories.
        """
        if not self.files.exists(location):
            raise FileNotFoundError(location)
        if not self.exists(table):
            existing_df = self.spark.read.parquet(location)
            conform_to_schema(existing_df, schema, allow_wider=True)
            stored_columns = {
                normalize_header(header): (header, dtype)
                for header, dtype in existing_df.dtypes
            }
            columns = dict(
                stored_columns[name] for name in [*schema.names, *stored_columns]
            )
            self._commit(
                table, Version(self.files.qualified(location), columns, number=1)
            )

    def superseded(self, table: str, keep: int = 3) -> list[str]:
        """List the paths in the table's own directory of versions older than the latest `keep`."""
        expired_numbers = range(1, self._newest_number(table) - max(keep, 1) + 1)
        paths = [self.version(table, number).location for number in expired_numbers]
        table_dir = self.path("gold", table, "")
        return [
            path
            for path in paths
            if path.startswith(table_dir) and self.files.exists(path)
        ]

    def discard_superseded(self, keep: int = 3) -> None:
        """Delete only the `superseded` directories that this instance wrote."""
        for table, written_dirs in self._written.items():
            retained_numbers = range(self._newest_number(table), 0, -1)[: max(keep, 1)]
            retained_paths = {
                self.version(table, number).location for number in retained_numbers
            }
            for version_dir in [
                owned for owned in written_dirs if owned.path not in retained_paths
            ]:
                version_dir.remove()
                written_dirs.remove(version_dir)

    def _read_from_catalog(self, table: str) -> DataFrame:
        df = self.spark.table(self.catalog_name(table))
        schema = GOLD_SCHEMAS.get(table)
        return conform_to_schema(df, schema, allow_wider=True) if schema else df

    def _found_in_catalog(self, table: str) -> Version:
        """Treat a table with no manifests as version 1 if it is in the catalog. Writes nothing."""
        name = self.catalog_name(table)
        location = catalog.get_table_location(self.spark, name)
        if location is None:
            return Version()
        self._read_from_catalog(table)
        version = Version(location, dict(self.spark.table(name).dtypes), number=1)
        return self._registered.setdefault(table, version)

    def _newest_number(self, table: str) -> int:
        """Find the latest version number.

        Uses exponential search from the last known version, since streams write many manifests.
        """
        number = self._registered.get(table, Version()).number
        step = 1
        while step:
            if self.files.exists(self._record_path(table, number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number

    def _record_path(self, table: str, number: int) -> str:
        return self.path("gold", table, "_versions", f"{number:010d}.json")

    def _record(self, table: str, version: Version) -> OwnedPath:
        manifest_json = json.dumps(asdict(version), indent=2)
        return self.files.create_text(
            self._record_path(table, version.number), manifest_json
        )

    def _commit(self, table: str, version: Version) -> None:
        """Write the version's manifest and update the catalog, rolling back the manifest on failure.

        If the process crashes between the two steps, the next reader completes the catalog update.
        """
        manifest = self._record(table, version)
        try:
            self._register(table, version)
        except Exception:
            if (
                catalog.get_table_location(self.spark, self.catalog_name(table))
                != version.location
            ):
                manifest.remove()
            raise
        log.info("%s is now version %d, at %s", table, version.number, version.location)

    def _register(self, table: str, version: Version) -> None:
        with self._registering:
            if self._registered.get(table) == version:
                return
            name = self.catalog_name(table)
            catalog_location = catalog.get_table_location(self.spark, name)
            if catalog_location is None:
                catalog.create_table(self.spark, name, version)
            elif catalog_location != version.location:
                prior_versions = (
                    self.version(table, number)
                    for number in range(version.number - 1, 0, -1)
                )
                catalog_version = next(
                    (
                        prior
                        for prior in prior_versions
                        if prior.location == catalog_location
                    ),
                    None,
                )
                if catalog_version is None:
                    raise ValueError(
                        f"{name} was pointed to {catalog_location} by someone else"
                    )
                if catalog_version.columns != version.columns:
                    catalog.widen_table(self.spark, name, version)
                catalog.move_table(self.spark, name, version)
            self._registered[table] = version


def with_load_id(df: DataFrame, loads: Sequence[str]) -> DataFrame:
    """Tag side output rows with the load ids that produced them, generating one if none is given."""
    return df.withColumn("load_id", lit(",".join(loads) or unique_name("load")))
