"""Declared schemas and readers for the fleet tables.

Every table is read with an explicit schema, so a file whose columns or
types drift fails at read time instead of being silently re-interpreted,
and column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _B, _I, _TS = T.LongType(), T.StringType(), T.BooleanType(), T.IntegerType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "slots": _schema(("slot_id", _L), ("ip", _S), ("ignored", _B), ("environment", _S)),
    "instances": _schema(("slot_id", _L), ("group_id", _L)),
    "default_slot": _schema(("slot_id", _L)),
    "conn_groups": _schema(("group_id", _L), ("parent_id", _L), ("name", _S)),
    "connections": _schema(("connection_id", _L), ("group_id", _L), ("name", _S),
                           ("protocol", _S), ("proxy_host", _S), ("proxy_port", _I)),
    "conn_params": _schema(("connection_id", _L), ("name", _S), ("value", _S)),
    "project_requests": _schema(("request_id", _L), ("op", _S), ("name", _S),
                                ("submitted_at", _TS), ("reachable", _B), ("aborted", _B)),
    "captures": _schema(("capture_id", _L), ("host", _S), ("vm_id", _L), ("storage", _S),
                        ("kind", _S), ("command", _S), ("ts", _TS), ("output", _S)),
    "job_events": _schema(("event_id", _L), ("host", _S), ("job_id", _S), ("ts", _TS),
                          ("phase", _S), ("direction", _S), ("output", _S)),
    "auth_events": _schema(("event_id", _L), ("gateway", _S), ("source_ip", _S), ("ts", _TS),
                           ("user_name", _S), ("failed", _B)),
    "profile_docs": _schema(("profile", _S), ("host", _S), ("exported_at", _TS),
                            ("content", T.BinaryType())),
    "vpn_versions": _schema(("version_id", _L), ("project", _S), ("file", _S), ("ts", _TS),
                            ("content", _S)),
    "events": _schema(("event_id", _L), ("ts", T.TimestampNTZType()), ("user_id", _L),
                      ("event_type", _S)),
    "documents": _schema(("doc_id", _L), ("text", _S)),
}

CATALOG_TABLES = ("slots", "instances", "default_slot", "conn_groups", "connections", "conn_params")

# Columns that may never be NULL in a valid catalog row.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "slots": ("slot_id",),
    "instances": ("slot_id", "group_id"),
    "default_slot": ("slot_id",),
    "conn_groups": ("group_id",),
    "connections": ("connection_id",),
    "conn_params": ("connection_id",),
}


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _check_file_schema(spark: SparkSession, path: str, name: str, declared: T.StructType) -> None:
    stored = spark.read.parquet(path).schema
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored_types:
            problems.append(f"missing column {field.name}")
        elif stored_types[field.name] != field.dataType:
            problems.append(f"{field.name} is {stored_types[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    extra = set(stored_types) - {f.name for f in declared.fields}
    if extra:
        problems.append(f"undeclared columns {sorted(extra)}")
    if problems:
        raise SchemaMismatch(f"{name} at {path}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, strict: bool = False) -> DataFrame:
    """Read one table under ``root`` with its declared schema.

    With ``strict`` the file footer is compared with the declaration first
    and any difference raises :class:`SchemaMismatch`.
    """
    declared = SCHEMAS[name]
    path = table_path(root, name)
    if strict:
        _check_file_schema(spark, path, name, declared)
    return spark.read.schema(declared).parquet(path)


class Tables:
    """Lazy access to the tables under one folder: ``Tables(spark, root).slots``."""

    def __init__(self, spark: SparkSession, root: str, strict: bool = False):
        self.spark, self.root, self.strict = spark, root, strict
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, self.strict)
        return self._cache[name]
