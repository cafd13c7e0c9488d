"""Loading the raw exports with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from engagekit.sources.files import CSV_READ_OPTIONS, exists
from engagekit.sources.schemas import RAW_SCHEMAS

EXPORT_NAMES = ("posts", "engagement", "users")


@dataclass(frozen=True)
class RawExports:
    """The three raw exports as DataFrames."""

    posts: DataFrame
    engagement: DataFrame
    users: DataFrame

    def items(self):
        return (("posts", self.posts), ("engagement", self.engagement),
                ("users", self.users))


def export_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


class MissingColumnsError(ValueError):
    """An export lacks columns its declared schema requires."""


def check_columns(stored: T.StructType, declared: T.StructType, name: str) -> None:
    """Fail when a declared column is missing from the stored schema."""
    present = {f.name for f in stored.fields}
    missing = [f.name for f in declared.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(f"export {name!r} lacks columns {missing}")


def export_format(spark: SparkSession, root: str, name: str) -> str:
    """The format in which the folder has an export: the first of Parquet, CSV and JSON."""
    return next((fmt for fmt in ("parquet", "csv", "json") if exists(spark, export_path(root, name, fmt))), "parquet")


def read_export(spark: SparkSession, root: str, name: str, fmt: str | None = None,
                validate: bool = False, extra: bool = False) -> DataFrame:
    """Read one export with its declared schema, never inferring types.

    Without ``fmt``, the export is read in the format that the folder has. With
    ``extra``, columns of Parquet files that are not declared are kept as stored.

    Parquet exports are matched to the declared schema by column name; with
    ``validate`` the stored schema (file metadata only) is checked first.
    CSV exports have a header; an unquoted empty field is NULL, a quoted one the
    empty text, and quoted values may hold separators, quotes and line breaks.
    """
    schema, fmt = RAW_SCHEMAS[name], fmt or export_format(spark, root, name)
    path = export_path(root, name, fmt)
    if fmt == "parquet":
        if validate or extra:
            stored = spark.read.parquet(path).schema
            check_columns(stored, schema, name)
            schema = T.StructType(schema.fields + [f for f in stored.fields if extra and f.name not in schema.names])
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        reader = spark.read.options(**CSV_READ_OPTIONS)
        if validate:
            check_columns(reader.csv(path).schema, schema, name)
        return reader.schema(schema).option("enforceSchema", False).csv(path)
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    raise ValueError(f"unsupported export format {fmt!r}")


def load_exports(spark: SparkSession, root: str, fmt: str | None = None,
                 validate: bool = False) -> RawExports:
    """Read ``posts``, ``engagement`` and ``users`` from the folder ``root``."""
    return RawExports(*(read_export(spark, root, n, fmt, validate) for n in EXPORT_NAMES))


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read an export with the schema stored in its Parquet files."""
    return spark.read.parquet(export_path(root, name))
