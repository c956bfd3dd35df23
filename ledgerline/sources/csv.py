"""CSV layers: exact-text writes and reads, null tokens, and the indexed silver export.

Writes keep text exact: quotes are doubled, line breaks stay inside quoted
fields, and leading or trailing spaces are not trimmed.  Timestamps keep
microseconds.  Every write goes out as a folder of part files from the
executors; nothing is gathered on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from ledgerline.schemas import NULL_TOKENS

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}

# Nulls are written as nothing and empty text as a pair of quotes.  The null
# token is a text that cannot occur, so quoted empty text is read as it was.
READ_OPTIONS = {
    "header": "true",
    "nullValue": "\u0001",
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
}


# Rows of one CSV file.  A file whose fields may hold line breaks is read by a single
# task, so files are kept to a task's share: about 200 MB of sale lines.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str, mode: str = "overwrite",
              rows_per_file: int = ROWS_PER_FILE, compressed: bool = False) -> None:
    """Write a folder of CSV part files with a header, replacing ``path`` by default.

    ``compressed`` files are gzipped; CSV readers open them as they are.
    """
    (df.write.mode(mode).options(**WRITE_OPTIONS, compression="gzip" if compressed else "none")
     .option("maxRecordsPerFile", rows_per_file).csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multiline: bool = True) -> DataFrame:
    """Read CSV written by :func:`write_csv` under a declared schema.

    Without ``schema`` the types are inferred, which costs an extra pass
    over the files; declare one for large inputs.
    """
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", str(multiline).lower())
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)


def read_csv_strings(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read CSV with every column as text, names taken from the header."""
    return (spark.read.options(**READ_OPTIONS).option("multiLine", str(multiline).lower())
            .option("inferSchema", "false").csv(path))


def _null_tokens(c: Column, tokens=NULL_TOKENS) -> Column:
    return F.when(c.isin(*tokens) | (c == F.lit("")), F.lit(None).cast("string")).otherwise(c)


def _integral(c: Column, type_name: str) -> Column:
    # "12" and "12.0" both read as 12, without going through a double.
    whole = F.regexp_extract(c, r"^\s*(-?\d+)(\.0*)?\s*$", 1)
    return F.when(whole != F.lit(""), whole.try_cast(type_name))


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType,
                   multiline: bool = True, tokens=NULL_TOKENS) -> DataFrame:
    """Read CSV as text, turn missing-value tokens into nulls and cast to ``schema``.

    Reading as text first keeps strings exact and lets integers written
    as ``12.0`` come back as 12.  A leading unnamed index column (an empty
    header field, which Spark names ``_c0``) is dropped.
    """
    raw = read_csv_strings(spark, path, multiline)
    if raw.columns and raw.columns[0] == "_c0" and "_c0" not in schema.fieldNames():
        raw = raw.drop("_c0")
    out = []
    for field in schema.fields:
        c = _null_tokens(F.col(f"`{field.name}`"), tokens)
        dtype = field.dataType
        if isinstance(dtype, (T.LongType, T.IntegerType)):
            c = _integral(c, dtype.simpleString())
        elif isinstance(dtype, T.StringType):
            pass
        elif isinstance(dtype, T.TimestampType):
            c = F.coalesce(F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT)), c.try_cast("timestamp"))
        else:
            c = c.try_cast(dtype.simpleString())
        out.append(c.alias(field.name))
    return raw.select(*out)


def write_csv_indexed(df: DataFrame, path: str, index_col: str = "_c0",
                      mode: str = "overwrite") -> None:
    """Write CSV led by ``index_col`` under an empty header field, as a row-index export.

    Readers such as Spark then name that first column ``_c0``.
    """
    ordered = df.select(F.col(index_col).alias(""), *[c for c in df.columns if c != index_col])
    write_csv(ordered, path, mode)
