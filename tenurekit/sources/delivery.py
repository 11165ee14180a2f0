"""Tables delivered as CSV files, read with their declared types.

Files start with a header line, which must name the table's columns in order.  Fields
may be quoted and then hold separators, doubled quotes and line breaks; an empty field
is null and a quoted empty one is an empty text.  As a quoted field may run over
lines, each file is read by one task: deliver large tables as many files.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tenurekit.sources import readers, schemas

#: Holds a line that doesn't fit the declared types, whole.
UNREADABLE = "_unreadable"
#: What the parser makes of a quoted empty field, so that it isn't taken for null.
_EMPTY = "\x00"


def read_csv_table(spark: SparkSession, path: str, name: str, line_end: str = "\n") -> DataFrame:
    """The raw table ``name`` from the CSV files in ``path``, and ``_unreadable``, null for good lines."""
    declared = schemas.RAW_SCHEMAS[name]
    rows = spark.read.schema(StructType([*declared.fields, StructField(UNREADABLE, StringType())])).csv(
        path, header=True, enforceSchema=False, mode="PERMISSIVE", columnNameOfCorruptRecord=UNREADABLE, multiLine=True, lineSep=line_end, quote='"', escape='"', emptyValue=_EMPTY
    )
    text = lambda f: F.when(F.col(f.name) == _EMPTY, "").otherwise(F.col(f.name)).alias(f.name)
    return rows.select(*[text(f) if isinstance(f.dataType, StringType) else F.col(f.name) for f in declared.fields], UNREADABLE)


class Loaded(NamedTuple):
    """A table as other jobs read it, the rows set aside, and the file name of the table."""

    rows: DataFrame
    quarantine: DataFrame
    file: str


def type_table(raw: DataFrame, name: str) -> Loaded:
    """Type a raw table by its name; label tables are typed as delivered."""
    if name in readers.RELEASES:
        return Loaded(*readers.type_transactions(raw, readers.RELEASES[name]), readers.typed_name(name))
    if name == "user_logs":
        return Loaded(*readers.type_user_logs(raw), readers.typed_name(name))
    if name == "members":
        return Loaded(readers.typed_members(raw), raw.where(F.lit(False)), readers.typed_name(name))
    return Loaded(raw, raw.where(F.lit(False)), name)
