"""Readers and writers for the text formats the raw exports arrive in.

The catalog crawl is delivered as newline-delimited JSON whose list columns
may hold a bare ``NaN``; exported tables are CSV with a header, their list
columns written as JSON text. Readers take a declared schema; for CSV files
that come without one, ``read_csv_finding_types`` looks at every value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlytics.sources.raw import GAME_CATALOG

# CSV options that keep every character of text: all fields quoted, embedded
# quotes doubled, records may span lines, no trimming.
CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}


# Everything up to the next bare NaN; quoted text is passed over as a whole.
BARE_NAN = r'\G((?:[^"N]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|N(?!aN))*+)NaN'


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType = GAME_CATALOG) -> DataFrame:
    """Newline-delimited JSON with a declared schema; a bare NaN is null, a quoted one is text."""
    line = F.regexp_replace("value", BARE_NAN, "$1null")
    lines = spark.read.text(path).where(F.trim("value") != "")
    return lines.select(F.from_json(line, schema).alias("record")).select("record.*")


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV files with a header row, read with a declared schema."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


# What every value of a column must match, and convert to, for the column to have a type; the first that fits counts.
INTEGER, DECIMAL = r"-?[0-9]+", r"-?[0-9]+\.[0-9]+"
VALUE_PATTERNS = {
    "bigint": rf"^{INTEGER}\z",
    "double": rf"^({INTEGER}|{DECIMAL})\z",
    "boolean": r"^(?i:true|false)\z",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def _fits(col: Column, data_type: str) -> Column:
    fits = col.rlike(VALUE_PATTERNS[data_type]) & col.try_cast(data_type).isNotNull()
    if data_type == "double":  # whole numbers beyond 64 bits, such as long account numbers, would lose digits
        fits &= col.contains(".") | col.try_cast("bigint").isNotNull()
    return fits


def read_csv_finding_types(spark: SparkSession, path: str) -> tuple[DataFrame, list[tuple[str, str, int, int]]]:
    """CSV files with a header row, typed by their text, and per column its name, type, rows and values.

    All values decide, in one pass over the files: a column is ``bigint``, ``double``, ``boolean`` or ``date`` when
    each of its values is one, else ``string``. Null and empty text are missing values; a column without values
    is ``string``. Nothing is trimmed.
    """
    raw = spark.read.options(**CSV_OPTIONS).csv(path)
    text = raw.toDF(*[f"c{n}" for n in range(len(raw.columns))])
    counts = [F.struct(F.count_if(F.col(c) != "").alias("values"), *[
        F.count_if((F.col(c) != "") & _fits(F.col(c), data_type)).alias(data_type) for data_type in VALUE_PATTERNS]).alias(c)
        for c in text.columns]
    found = text.agg(F.count(F.lit(1)).alias("rows"), *counts).first()
    types = [next((t for t in VALUE_PATTERNS if found[c]["values"] and found[c][t] == found[c]["values"]), "string")
             for c in text.columns]
    typed = text.select(*[F.when(F.col(c) != "", F.col(c)).cast(t).alias(name)
                          for c, t, name in zip(text.columns, types, raw.columns)])
    return typed, [(name, t, found["rows"], found[c]["values"]) for c, t, name in zip(text.columns, types, raw.columns)]


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header row, list and map columns as JSON text."""
    flat = df.select(*[
        F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
        else F.col(f.name)
        for f in df.schema.fields
    ])
    flat.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def list_text(col: Column) -> Column:
    """List-shaped text (``['a', 'b']`` or ``["a", "b"]``) as ``a, b``; other text unchanged.

    The JSON reader takes single-quoted lists too, and any character after a backslash.
    """
    parsed = F.from_json(col, T.ArrayType(T.StringType()), {
        "allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true"})
    return F.coalesce(F.array_join(parsed, ", "), col)
