"""Load regional CSV exports into typed tables, reporting every value that fails conversion.

The exports use a byte-order mark, CRLF line ends, a header and ``;`` separators; decimals
carry a comma and no trailing zeros (``4,2``, ``12``); timestamps are ``dd.MM.yyyy``, with
``HH:mm``, seconds and their fraction as far as they are needed; booleans are ``0``/``1``; an
empty field is NULL and ``""`` an empty text. Fields holding ``;``, quotes, tabs or edge spaces
are double-quoted, quotes doubled, and so are fields with line breaks.

Spark's CSV defaults would silently corrupt such files (``3,5`` read as decimal becomes 35.00,
``0``/``1`` read as boolean becomes NULL), so every column is read as text and converted
explicitly with the ``try_`` functions. A value that fails conversion is reported in a rejects
table with its raw text rather than turned into NULL, and so is a line with too few or too many
fields. Decimals must fit the column's scale and hold no dot, since ``1.234`` may be a number of
thousands and ``4,257`` would lose a digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DataType, DateType, DecimalType, IntegerType, LongType, StringType, StructType,
    TimestampNTZType,
)

from tabulon.sources.csv_records import fields, read_records

_STAMP = r"^(\d{2})\.(\d{2})\.(\d{4})(?: (\d{2}):(\d{2})(?::([0-5]\d(?:[.,]\d{1,6})?))?)?$"
MALFORMED = "__malformed"
RECORD = "__record"
_FAILURES = "__failures"


def read_text_columns(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a regional CSV export with every column as text, keeping spaces, tabs and line breaks.

    A further column ``__malformed`` holds the whole record where its number of fields is wrong; of such
    a record only the first field is read.
    """
    rows = read_records(spark, path).select("record", fields(F.col("record")).alias("fields"))
    whole = F.size("fields") == len(schema)
    columns = [F.when(whole | F.lit(i == 0), F.get("fields", F.lit(i))).alias(name) for i, name in enumerate(schema.names)]
    return rows.select(*columns, F.when(~F.coalesce(whole, F.lit(False)), F.col("record")).alias(MALFORMED), F.col("record").alias(RECORD))


def convert(text: Column, to: DataType) -> Column:
    """Convert regional text to ``to``; NULL when it does not convert."""
    if isinstance(to, StringType):
        return text
    if isinstance(to, (IntegerType, LongType)):
        return F.when(text.rlike(r"^-?\d+$"), text).try_cast(to)
    if isinstance(to, DecimalType):
        exact = rf"^[+-]?\d+(,\d{{1,{to.scale}}})?$" if to.scale else r"^[+-]?\d+$"
        return F.when(text.rlike(exact), F.regexp_replace(text, ",", ".")).try_cast(to)
    if isinstance(to, BooleanType):
        return F.when(text == "1", F.lit(True)).when(text == "0", F.lit(False))
    if isinstance(to, (TimestampNTZType, DateType)):
        part = [F.regexp_extract(text, _STAMP, i) for i in range(1, 7)]
        num = [F.when(p != "", p.cast("int")) for p in part[:5]]
        seconds = F.when(part[5] != "", F.regexp_replace(part[5], ",", ".").cast("decimal(16,6)"))
        ts = F.try_make_timestamp_ntz(
            num[2], num[1], num[0],
            F.coalesce(num[3], F.lit(0)), F.coalesce(num[4], F.lit(0)),
            F.coalesce(seconds, F.lit(0).cast("decimal(16,6)")),
        )
        return F.when(part[3] == "", ts.cast("date")) if isinstance(to, DateType) else ts
    raise TypeError(f"no regional conversion for {to.simpleString()}")


def load_regional_csv(
    spark: SparkSession, path: str, schema: StructType, table: str, staging: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Typed rows that converted fully, and one reject row per failure of the others.

    Rejects carry ``table_name``, the row's first column as ``row_key``, ``failure`` (1 for a
    row's first failure, 2 for its second, so counting the ones counts rejected rows),
    ``column_name`` and ``raw_value``. A line with too few or too many fields has one failure
    with no column name and the whole line as its raw value. A row with any failure is kept out
    of the typed table.

    With ``staging`` the converted rows are first written to that folder, so that writing both
    outputs parses the CSV once.
    """
    raw = read_text_columns(spark, path, schema)
    values = [(f.name, F.col(f.name), convert(F.col(f.name), f.dataType)) for f in schema.fields]
    unreadable = F.array_compact(F.array(*[
        F.when(text.isNotNull() & value.isNull(),
               F.struct(F.lit(name).alias("column_name"), text.alias("raw_value")))
        for name, text, value in values
    ]))
    malformed = F.array(F.struct(F.lit(None).cast("string").alias("column_name"),
                                 F.col(MALFORMED).alias("raw_value")))
    key = schema.names[0]
    converted = raw.select(
        *[value.alias(name) for name, _, value in values],
        F.col(key).alias("__key"),
        F.when(F.col(MALFORMED).isNotNull(), malformed).otherwise(unreadable).alias(_FAILURES),
    )
    if staging:
        converted.write.parquet(staging)
        converted = spark.read.schema(converted.schema).parquet(staging)
    good = converted.where(F.size(_FAILURES) == 0).select(*schema.names)
    rejects = converted.where(F.size(_FAILURES) > 0).select(
        F.col("__key").alias("row_key"), F.posexplode(_FAILURES).alias("at", "bad")
    ).select(
        F.lit(table).alias("table_name"), "row_key", (F.col("at") + 1).alias("failure"),
        "bad.column_name", "bad.raw_value",
    )
    return good, rejects


def read_with_faults(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One row per record: its typed columns, ``faults`` and the record's text (``original``).

    A value that is not exactly of its column's type is NULL, and ``faults`` names these columns in table
    order, joined by commas. Of a record with too few or too many fields only the first is read, and
    ``faults`` is ``fields``. Sound records have no faults.
    """
    text = read_text_columns(spark, path, schema)
    typed = [convert(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields]
    failed = [F.when(F.col(f.name).isNotNull() & value.isNull(), F.lit(f.name)) for f, value in zip(schema.fields, typed)]
    columns = F.nullif(F.concat_ws(",", *failed), F.lit(""))
    return text.select(*typed, F.when(F.col(MALFORMED).isNotNull(), F.lit("fields")).otherwise(columns).alias("faults"), F.col(RECORD).alias("original"))
