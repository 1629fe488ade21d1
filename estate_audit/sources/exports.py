"""Readers for the inventory exports.

Each export can be a Parquet file or folder, a JSON array file (the exporter's own
format), JSON Lines, or (for declarations) a CSV with a header row. Every reader
applies the declared schema and attaches the row-order columns ``_src_file`` and
``_src_row``, so "first row in table order" stays exact and is recomputed the same
way after a lost task.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from estate_audit import schemas
from estate_audit.operators.columns import conform_columns, ident, normalize_headers
from estate_audit.operators.rows import ORDER_COLS, ORDER_FILE, ORDER_ROW

CORRUPT = "_corrupt_record"
FORMATS = ("parquet", "json", "jsonl", "csv")
SUFFIXES = {".parquet": "parquet", ".json": "json", ".jsonl": "jsonl", ".ndjson": "jsonl", ".csv": "csv"}


# Exports whose jobs never depend on table order.
UNORDERED = frozenset({"option_evidence", "virtual_devices", "all_devices"})


class MissingExport(FileNotFoundError):
    """No usable file for a required export."""


def format_of(path: str, fmt: str | None = None) -> str:
    """The format given, or else the one that the path's suffix tells."""
    if fmt:
        return fmt
    return SUFFIXES.get(os.path.splitext(path.rstrip("/"))[1].lower(), "parquet")


def json_fields(schema: T.StructType) -> T.StructType:
    """The schema to read JSON records with: numbers and booleans as variants, quoted or not.

    As text fields they would cost a read of the file each, since Spark looks up how a bare
    value is written there.
    """
    return T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.StringType) else T.VariantType(), True)
        for f in schema.fields
    ])


def variants_as_text(df: DataFrame) -> DataFrame:
    """Variant columns as text; the others stay."""
    return df.withColumns({f.name: F.col(ident(f.name)).cast("string") for f in df.schema.fields if isinstance(f.dataType, T.VariantType)})


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path (file or folder) exists on its file system."""
    try:
        spark.read.format("binaryFile").load(path).schema
        return True
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in (e.getCondition() or "") or "Path does not exist" in str(e):
            return False
        raise


def read_export(spark: SparkSession, path: str, schema: T.StructType, fmt: str | None = None,
                corrupt_column: bool = False, with_order: bool = True) -> DataFrame:
    """Reads one export against its declared schema, with row-order columns.

    Parquet is read with the file's own types and conformed to the declared schema
    (``try_cast`` where a collector wrote another type, such as counts as doubles).
    JSON values become text and are converted with ``try_cast``, because exporters
    quote numbers. A nested ``raw_data`` object arrives as its JSON text. With
    ``corrupt_column`` the JSON reader keeps malformed records in ``_corrupt_record``.
    Without ``with_order`` no row-order columns are attached (for exports whose
    jobs never ask for a first row, such as evidence).
    """
    kind = format_of(path, fmt)
    if kind == "parquet":
        raw = spark.read.parquet(path)
        if with_order:
            raw = raw.withColumns({ORDER_FILE: F.col("_metadata.file_path"),
                                   ORDER_ROW: F.col("_metadata.row_index")})
        return conform_columns(raw, schema, keep=ORDER_COLS)
    if kind in ("json", "jsonl"):
        fields = json_fields(schema)
        reader = spark.read.option("multiLine", kind == "json").option("mode", "PERMISSIVE")
        if corrupt_column:
            fields = fields.add(CORRUPT, T.StringType(), True)
            reader = reader.option("columnNameOfCorruptRecord", CORRUPT)
        raw = variants_as_text(reader.schema(fields).json(path))
        if with_order:
            raw = raw.withColumns({ORDER_FILE: F.col("_metadata.file_path"),
                                   ORDER_ROW: F.monotonically_increasing_id()})
        keep = [*ORDER_COLS, CORRUPT] if corrupt_column else list(ORDER_COLS)
        return conform_columns(raw, schema, keep=keep)
    if kind == "csv":
        return conform_columns(read_csv(spark, path), schema, keep=ORDER_COLS)
    raise ValueError(f"unknown export format {kind!r}")


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV as text with its headers normalized and in file order.

    Values may be quoted and then hold line breaks, and quotes written twice. Outer white
    space stays; an empty value is null.
    """
    reader = spark.read.option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
    raw = normalize_headers(reader.option("inferSchema", False).csv(path))
    filled = raw.selectExpr(*[f"nullif({ident(c)}, '') AS {ident(c)}" for c in raw.columns], "_metadata.file_path AS _path")
    return filled.withColumnRenamed("_path", ORDER_FILE).withColumn(ORDER_ROW, F.monotonically_increasing_id())


def read_declarations(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Reads the hand-written VM-to-host declarations.

    CSV headers are trimmed and lower-cased, then mapped to column names
    ('Virtual Device' -> virtual_device, '# Processors' -> total_number_of_processors).
    """
    kind = format_of(path, fmt)
    if kind != "csv":
        return read_export(spark, path, schemas.HOST_DECLARATIONS, kind)
    raw = read_csv(spark, path)
    raw = raw.withColumnsRenamed({h: c for h, c in schemas.DECLARATION_HEADERS.items() if h in raw.columns})
    return conform_columns(raw, schemas.HOST_DECLARATIONS, keep=ORDER_COLS)


def exported_any(spark: SparkSession, path: str, columns: Sequence[str]) -> bool:
    """True if an export came with one of the columns.

    JSON records have no header, so there a column counts once any record has a value in it;
    the search stops at the first one.
    """
    kind = format_of(path)
    if kind in ("json", "jsonl"):
        table = read_export(spark, path, T.StructType([T.StructField(c, T.StringType()) for c in columns]), with_order=False)
        return not table.where(F.coalesce(*columns).isNotNull()).isEmpty()
    table = read_csv(spark, path) if kind == "csv" else spark.read.parquet(path)
    return any(c in table.columns for c in columns)


def check_footers(spark: SparkSession, path: str) -> None:
    """Reads the footers of all Parquet files of an export, in tasks; a damaged file is an error."""
    spark.read.option("mergeSchema", True).parquet(path).schema


def has_malformed_records(df: DataFrame) -> bool:
    """True when a read kept a malformed record; stops at the first one found."""
    if CORRUPT not in df.columns:
        return False
    return len(df.where(F.col(CORRUPT).isNotNull()).limit(1).collect()) > 0


def resolve_export(spark: SparkSession, root: str, name: str, candidates: Sequence[str] | None = None) -> str | None:
    """Finds an export under ``root``: its table name, or else the exporter's own file name,
    with a known suffix or as a folder."""
    stems = list(candidates) if candidates else [name, *filter(None, [schemas.EXPORTER_NAMES.get(name)])]
    for stem in stems:
        for suffix in (".parquet", ".json", ".jsonl", ".csv", ""):
            path = f"{root.rstrip('/')}/{stem}{suffix}"
            if path_exists(spark, path):
                return path
    return None


def first_available_source(spark: SparkSession, paths: Sequence[tuple[str, str | None]]) -> tuple[int, str]:
    """Index and path of the first existing export in preference order, else an error."""
    for i, (path, _fmt) in enumerate(paths):
        if path and path_exists(spark, path):
            return i, path
    raise MissingExport("none of the exports exist: " + ", ".join(p for p, _ in paths if p))


def read_with_fallback(spark: SparkSession, primary: str | None, schema: T.StructType,
                       fallback: str | None = None) -> tuple[str, DataFrame | None]:
    """Reads the host export, falling back to the declarations when the export is
    missing or malformed. Returns ('primary' | 'fallback' | 'none', DataFrame).

    A readable but empty export is not a fallback case.
    """
    if primary and path_exists(spark, primary):
        try:
            if format_of(primary) == "parquet":
                check_footers(spark, primary)
            df = read_export(spark, primary, schema, corrupt_column=format_of(primary) != "parquet")
            if not has_malformed_records(df):
                return "primary", df.drop(CORRUPT) if CORRUPT in df.columns else df
        except AnalysisException:
            pass
        except Exception as e:  # unreadable Parquet footers surface as execution errors
            if "Parquet" not in str(e) and "parquet" not in str(e):
                raise
    if fallback and path_exists(spark, fallback):
        return "fallback", read_declarations(spark, fallback)
    return "none", None


def load_exports(spark: SparkSession, root: str, names: Mapping[str, T.StructType] | None = None) -> dict[str, DataFrame]:
    """Reads every export found under ``root``; absent ones are left out."""
    out = {}
    for name, schema in (names or schemas.EXPORTS).items():
        path = resolve_export(spark, root, name)
        if path is None:
            continue
        if name == "host_declarations":
            out[name] = read_declarations(spark, path)
        else:
            out[name] = read_export(spark, path, schema, with_order=name not in UNORDERED)
    return out


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads one named export under ``root`` with its declared schema; missing is an error."""
    path = resolve_export(spark, root, name)
    if path is None:
        raise MissingExport(f"{name} not found under {root}")
    if name == "host_declarations":
        return read_declarations(spark, path)
    return read_export(spark, path, schemas.EXPORTS[name], with_order=name not in UNORDERED)
