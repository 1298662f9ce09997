"""CSV export and import with an exact round trip.

Written files have a header line, comma-separated fields and UTF-8 text. A
NULL is an empty unquoted field and an empty string is two quotes. Fields
holding a comma, quote, line break or leading or trailing white space are
quoted, with quotes doubled. Timestamps use ``yyyy-MM-dd HH:mm:ss.SSSSSS``.

Spark's own CSV writer neither quotes padded fields nor keeps NULL and empty
text apart on reading, so each line is formatted with built-in expressions on
the executors and written as text. Since quoted fields may span lines, a file
can only be read as a whole, so no file holds more than a set number of records.
The header is put in front of the first record of every file, which is found from
the partition-local part of ``monotonically_increasing_id``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType, TimestampNTZType, TimestampType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"
# About the size of the largest files written; one task reads a file.
FILE_BYTES = 64 << 20
_PARTITION_LOCAL_BITS = 33


def _text(col: Column, dtype) -> Column:
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return F.date_format(col, TIMESTAMP_FORMAT)
    if isinstance(dtype, DateType):
        return F.date_format(col, DATE_FORMAT)
    return col.cast("string")


def csv_field(text: Column) -> Column:
    needs_quotes = text.rlike('[,"\\r\\n\\x00]') | text.rlike("^\\s|\\s$") | (text == "")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(text)


def csv_lines(df: DataFrame, records: int) -> DataFrame:
    """One column ``value``: each row as a CSV record, the header in front of
    the first of every ``records`` records of a partition."""
    fields = [csv_field(_text(F.col(f"`{f.name}`"), f.dataType)) for f in df.schema.fields]
    header = ",".join(_header_name(f.name) for f in df.schema.fields)
    line = F.concat_ws(",", *fields)
    local = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _PARTITION_LOCAL_BITS) - 1))
    value = F.when(local % records == 0, F.concat(F.lit(header + "\n"), line)).otherwise(line)
    return df.select(value.alias("value"))


def _header_name(name: str) -> str:
    if any(ch in name for ch in ',"\r\n') or name != name.strip() or name == "":
        return '"' + name.replace('"', '""') + '"'
    return name


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", file_bytes: int = FILE_BYTES) -> None:
    """Write ``df`` as CSV files of about ``file_bytes`` at most, by the mean length of its records."""
    texts = [_text(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields]
    mean = df.agg(F.avg(F.octet_length(F.concat_ws(",", *texts)) + 1)).first()[0]
    records = max(1, int(file_bytes / (mean or 1)))
    lines = csv_lines(df, records)
    if mean is None:
        header = ",".join(_header_name(f.name) for f in df.schema.fields)
        lines = df.sparkSession.range(1).select(F.lit(header).alias("value"))
    lines.write.mode(mode).option("lineSep", "\n").option("maxRecordsPerFile", records).text(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv`` (or any file following its rules)
    back into typed rows. Quoted fields may span lines."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        # Unquoted empty fields are NULL; no text is, so the mark is one that no file holds.
        .option("nullValue", uuid.uuid4().hex)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("dateFormat", DATE_FORMAT)
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .csv(path)
    )
