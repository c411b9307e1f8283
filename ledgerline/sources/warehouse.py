"""Layered table storage: raw, staging and marts namespaces over Parquet folders.

A table is a folder with one subfolder for each load, and the list of loads
that belong to it. Replacing a table writes a new version folder; appending adds
a load. Only a finished write enters the list, so a job that fails or runs again
leaves no half or double rows behind, and no job overwrites files it is reading.
The session catalog has a view of each table's current loads.
"""

from __future__ import annotations

import copy
import itertools
import json
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.schema import LAYER_OF

#: Partition column that tells the loads of a table apart.
LOAD = "load_key"
#: Partition column that is true for rows stored beside a table's own, such as those with errors.
#: Neither it nor other columns that start with an underscore are seen in the table.
ASIDE = "_aside"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """Tables of one pipeline, kept under ``root`` and named in the catalog.

    ``database_prefix`` lets several pipelines share one session catalog
    (for example a replay and a comparison build); the default gives the
    plain ``raw``, ``staging`` and ``marts`` namespaces.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database_prefix: str = "",
        register: bool = True,
        upsert_buckets: int = 1,
    ):
        self.spark = spark
        # Staging tables merged on a key are stored in this many key buckets;
        # an incremental merge then rewrites only the buckets its batch
        # touches. With one bucket, tables of events are stored by arrival
        # date and only the dates with replaced rows are rewritten.
        self.upsert_buckets = upsert_buckets
        self.root = root.rstrip("/")
        self.prefix = database_prefix
        self.register = register
        self.locations: dict[str, str] = {}
        self.loads: dict[str, list[str]] = {}
        self.schemas: dict[str, StructType] = {}
        self.partitions: dict[str, list[str]] = {}
        # Partition values, as text, that later loads have replaced: table -> load -> values.
        self.replaced: dict[str, dict[str, list[str]]] = {}
        self._version = itertools.count(1)
        # Each table as last read, with the list of its files; kept until its loads change.
        self._read: dict[str, DataFrame] = {}
        if register:
            for layer in sorted(set(LAYER_OF.values()) | {"landing"}):
                spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` LOCATION '{self.root}/{layer}'"
                )

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def qualified(self, name: str) -> str:
        return f"`{self.database(LAYER_OF.get(name, 'landing'))}`.`{name}`"

    def _catalog_point(self, name: str) -> None:
        self._read.pop(name, None)
        if not self.register:
            return
        columns = ", ".join(f"`{c}`" for c in self._listed(name))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} AS SELECT {columns} FROM parquet.`{self.locations[name]}` WHERE {self._current(name)}"
        )

    def _current(self, name: str, leave_out: Collection[str] = ()) -> str:
        """The condition, on partition columns only, that tells a table's rows from replaced and unfinished ones."""
        gone = {load: values for load, values in self.replaced.get(name, {}).items() if load not in leave_out}
        whole = [x for x in self.loads[name] if x not in gone and x not in leave_out]
        terms = [f"{LOAD} IN ({', '.join(map(_quoted, whole))})"] if whole else []
        for load, values in gone.items():
            part = f"coalesce(CAST(`{self.partitions[name][0]}` AS STRING), '')"
            terms.append(f"({LOAD} = {_quoted(load)} AND {part} NOT IN ({', '.join(map(_quoted, values))}))")
        current = " OR ".join(terms) or "false"
        return f"NOT {ASIDE} AND ({current})" if ASIDE in self.partitions.get(name, []) else current

    def _listed(self, name: str) -> list[str]:
        return [c for c in self.schemas[name].fieldNames() if not c.startswith("_")]

    def _write_load(self, name: str, df: DataFrame, path: str, partition_by: list[str]) -> str:
        """Write rows into a folder of their own under ``path``; returns the load's name."""
        load = f"l{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{path}/{LOAD}={load}")
        return load

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the table's new version and return the stored table."""
        # The random part keeps folders unique when a restarted job restores
        # an earlier state and numbers versions from one again.
        path = f"{self.root}/{LAYER_OF.get(name, 'landing')}/{name}/v{next(self._version)}-{uuid.uuid4().hex[:8]}"
        load = self._write_load(name, df, path, partition_by or [])
        self.locations[name] = path
        self.loads[name] = [load]
        self.replaced.pop(name, None)
        self.schemas[name] = df.schema
        self.partitions[name] = list(partition_by or [])
        self._catalog_point(name)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows to the table's current version (insert-only loads)."""
        if name not in self.locations:
            return self.replace(name, df)
        rows = df.select(*self.schemas[name].fieldNames())
        load = self._write_load(name, rows, self.locations[name], self.partitions[name])
        self.loads[name] = [*self.loads[name], load]
        self._catalog_point(name)
        return self.read(name)

    def replace_partitions(self, name: str, df: DataFrame, values: list) -> DataFrame:
        """Put ``df`` in place of the partitions with these values of the table's first partition column.

        The rows become a load of their own, and from then on the earlier loads
        count without those partitions. No file is overwritten, so ``df`` may
        read the table itself, and a write that fails changes nothing.
        """
        earlier, texts = self.loads[name], {"" if v is None else str(v) for v in values}
        self.append(name, df)
        if texts:
            gone = self.replaced.get(name, {})
            self.replaced[name] = {load: sorted({*gone.get(load, []), *texts}) for load in earlier}
            self._catalog_point(name)
        return self.read(name)

    def register_all(self) -> None:
        """Point the catalog at every table's current version (after unregistered writes)."""
        self.register = True
        for layer in sorted(set(LAYER_OF.values())):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` LOCATION '{self.root}/{layer}'")
        for name in self.locations:
            self._catalog_point(name)

    MANIFEST_SCHEMA = "table_name string, location string, partitions string, table_schema string, loads string"

    def manifest(self) -> list[tuple[str, str, str, str, str]]:
        """Where every table currently lives, as rows a job can store and restore."""
        return [
            (name, self.locations[name], json.dumps(self.partitions.get(name, [])), self.schemas[name].json(),
             json.dumps([self.loads[name], self.replaced.get(name, {})]))
            for name in self.locations
        ]

    def restore(self, rows) -> None:
        """Point this warehouse at the tables listed by an earlier :meth:`manifest`."""
        self.locations = {r[0]: r[1] for r in rows}
        self.partitions = {r[0]: json.loads(r[2]) for r in rows}
        self.schemas = {r[0]: StructType.fromJson(json.loads(r[3])) for r in rows}
        self.loads = {r[0]: json.loads(r[4])[0] for r in rows}
        self.replaced = {r[0]: json.loads(r[4])[1] for r in rows}
        self._read.clear()
        if self.register:
            for name in self.locations:
                self._catalog_point(name)

    def as_now(self) -> Warehouse:
        """The tables as they are now, to be read beside later writes."""
        now = copy.copy(self)
        for state in ("locations", "loads", "schemas", "partitions", "replaced", "_read"):
            setattr(now, state, dict(getattr(self, state)))
        return now

    def has(self, name: str) -> bool:
        return name in self.locations

    def read(self, name: str, leave_out: Collection[str] = ()) -> DataFrame:
        """The table's current rows, without those of the loads to leave out."""
        return self._files(name).where(self._current(name, leave_out)).select(*self._listed(name))

    def set_aside(self, name: str) -> DataFrame:
        """The rows that the table's newest load stored beside its own, with all their columns."""
        return self._files(name).where(f"{ASIDE} AND {LOAD} = {_quoted(self.loads[name][-1])}").drop(LOAD)

    def _files(self, name: str) -> DataFrame:
        if name not in self._read:
            schema = StructType([*self.schemas[name].fields, StructField(LOAD, StringType())])
            self._read[name] = self.spark.read.schema(schema).parquet(self.locations[name])
        return self._read[name]

    def publish_view(self, name: str, layer: str, select_sql: str) -> DataFrame:
        """Name a query that is evaluated whenever it is read."""
        fq = f"`{self.database(layer)}`.`{name}`"
        if self.register:
            self.spark.sql(f"CREATE OR REPLACE VIEW {fq} AS {select_sql}")
            return self.spark.table(fq)
        return self.spark.sql(select_sql)
