"""Lossless CSV I/O for annotations and exported mutation sheets.

Files follow RFC 4180. Nulls are written as empty fields and empty strings as ``""``.
"""

import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from histomill.operators.labels import MutationSheets
from histomill.sources import schemas
from histomill.sources.files import Folder, ManagedFolder, escape_glob

_UNUSED_SHEET_COLUMNS = {"curator_note"}

_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str, name: str, suffix: str = ".csv") -> str:
    """Stage ``FOLDER/NAME.csv`` with one part file per task, then replace any previous export."""
    output = Folder(df.sparkSession, folder)
    staging = ManagedFolder(output, "_staging")
    df.write.options(**_DIALECT).csv(staging.path)
    output.publish(staging.name, name + suffix)
    return output / (name + suffix)


def write_annotations(
    df: DataFrame, folder: str, name: str = "annotations", suffix: str = ".csv"
) -> str:
    """Export annotations, sorting each part file by patient and slide, and return the path."""
    sorted_df = df.select(*schemas.ANNOTATION_COLUMNS).sortWithinPartitions(
        "patient", "slide"
    )
    return write_csv(sorted_df, folder, name, suffix)


def read_annotations(spark: SparkSession, path: str) -> DataFrame:
    """Read an annotations export. Its header must match the annotation columns exactly."""
    header = _header(spark, path)
    if tuple(header) != schemas.ANNOTATION_COLUMNS:
        raise ValueError(
            f"{path} has the header {header}, not {list(schemas.ANNOTATION_COLUMNS)}"
        )
    return _reader(spark).schema(schemas.ANNOTATIONS).csv(escape_glob(path))


def read_sheets(spark: SparkSession, folder: str) -> MutationSheets:
    """Read ``driver_mutations.csv``, ``other_mutations.csv`` and ``wild_type_patients.csv``.

    Curators may add and reorder columns; a missing required column raises `ValueError`.
    """
    return MutationSheets(
        *(_read_sheet(spark, folder, table) for table in schemas.SHEET_TABLES)
    )


def _read_sheet(spark: SparkSession, folder: str, table: str) -> DataFrame:
    path = f"{folder}/{table}.csv"
    types = schemas.column_types(schemas.TABLES[table])
    required_columns = [name for name in types if name not in _UNUSED_SHEET_COLUMNS]
    header = _header(spark, path)
    if missing_columns := [name for name in required_columns if name not in header]:
        raise ValueError(f"{path} lacks the columns {missing_columns}")
    schema = ", ".join(
        f"`{c.replace('`', '``')}` {types.get(c, 'string')}" for c in header
    )
    return (
        _reader(spark).schema(schema).csv(escape_glob(path)).select(*required_columns)
    )


def _header(spark: SparkSession, path: str) -> list[str]:
    return _reader(spark).csv(escape_glob(path)).columns


def _reader(spark: SparkSession) -> DataFrameReader:
    # Spark applies nullValue to quoted fields too, so use a sentinel that appears in no file.
    return spark.read.options(
        **_DIALECT,
        nullValue=uuid.uuid4().hex,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
