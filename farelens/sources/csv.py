"""Headed CSV scans and sinks.

Trip files arrive as headed CSVs whose columns drift between years. Reading
several vintages in one call would bind columns by position, so each vintage
is read on its own and matched by header name (``enforceSchema=False``).

Two dialects are known. The plain one is what other tools write and expect:
quoted values may hold line breaks, doubled quotes stand for quotes, an empty
value is missing and a quoted empty one is empty text. The escaped one loses
nothing at all and keeps every row on one line, so that Spark can split files
of any size: in text, ``\\\\``, ``\\n``, ``\\r`` and ``\\0`` stand for a backslash,
the two line breaks and the zero character, and ``\\N`` alone for a missing value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

MISSING = "\\N"
#: Characters written as a backslash and a letter; the backslash itself comes first.
ESCAPES = {"\\": "\\\\", "\n": "\\n", "\r": "\\r", "\0": "\\0"}
#: Spark reads an empty unquoted value as its mark for null. No real text is this mark, a code point without a character.
_NO_TEXT = "\uffff"
_COMMON = {
    "header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC",
}


def _escaped(text: Column) -> Column:
    for raw, written in ESCAPES.items():
        text = F.replace(text, F.lit(raw), F.lit(written))
    return text


def _unescaped(text: Column) -> Column:
    def between_backslashes(part: Column) -> Column:
        for raw, written in list(ESCAPES.items())[1:]:
            part = F.replace(part, F.lit(written), F.lit(raw))
        return part

    parts = F.transform(F.split(text, r"\\\\", -1), between_backslashes)
    return F.when(F.contains(text, F.lit("\\")), F.array_join(parts, "\\")).otherwise(text)


def _change_texts(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
                       for f in df.schema])


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             partitions: int | None = None, escaped: bool = False) -> DataFrame:
    """Read a headed CSV file or folder in the plain or the ``escaped`` dialect.

    With no ``schema`` the types are inferred, which costs an extra pass over
    the input; give a schema for large inputs. The header is always checked
    against the schema's names, so a file whose columns moved fails loudly
    instead of shifting values into the wrong columns. A value that doesn't fit
    its type fails too when a schema is given. ``partitions`` spreads the rows
    over that many partitions (a shuffle); without it a plain file, whose rows
    may run over several lines, is read by one task, and an escaped one is split.
    """
    reader = spark.read.options(**_COMMON, enforceSchema=False, multiLine=not escaped, nullValue=MISSING if escaped else _NO_TEXT)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema).option("mode", "FAILFAST")
    df = reader.csv(path)
    if partitions:
        df = df.repartition(partitions)
    return _change_texts(df, _unescaped) if escaped else df


def write_csv(df: DataFrame, path: str, single_file: bool = False, escaped: bool = False) -> str:
    """Write ``df`` as headed CSV under ``path``, replacing what was there.

    Each task writes its own headed part file, so the export scales with the
    cluster. ``single_file`` funnels every row through one task and should be
    kept for small outputs that a person will open. Timestamps are written in
    UTC to the microsecond and spaces around values are kept. ``escaped`` asks
    for the dialect that any value survives, for exports that Spark will read again.
    """
    if single_file:
        df = df.coalesce(1)
    if escaped:
        df = _change_texts(df, _escaped)
    df.write.mode("overwrite").options(**_COMMON, nullValue=MISSING if escaped else "", emptyValue='""').csv(path)
    return path
