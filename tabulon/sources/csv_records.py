"""Records of regional CSV exports of any size, line breaks inside quoted fields included.

A large file is read in pieces, and a piece cannot know whether it begins inside a quoted field. So
every line is first written down with its place and the number of quotes before it in its piece, odd or even.
Adding up the pieces of a file tells which of them begin inside quotes, and with that which lines begin a
record. Only the lines of records that span several lines are brought together by a shuffle.

A quote that is never closed takes all lines up to the next quote into its record, as in every CSV reader.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.session import new_run_dir

# A separator and a field: quoted with doubled quotes inside, or plain text up to the next separator.
_FIELD = r'(?s);("[^"]*+(?:""[^"]*+)*+"(?=;|$)|(?!")[^;]*+)'


def _located(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number the lines of each piece; tell whether an odd number of quotes comes before and after each.

    ``if_closed`` and ``if_open`` are the line that begins the record of this line, should the piece
    begin outside or inside quotes; -1 stands for a line of an earlier piece.
    """
    piece, line, odd, begun = None, 0, 0, [-1, -1]
    for batch in batches:
        for at, rows in batch.groupby(["file", "piece"], sort=False):
            if at != piece:
                piece, line, odd, begun = at, 0, 0, [-1, -1]
            after = (rows["value"].str.count('"').cumsum() + odd) % 2
            before = after.shift(fill_value=odd)
            number = pd.Series(range(line, line + len(rows)), index=rows.index)
            first = [number.where(before == state).ffill().fillna(begun[state]).astype("int64") for state in (0, 1)]
            yield rows.assign(line=number, odd_before=before, odd_after=after, if_closed=first[0], if_open=first[1])
            line, odd, begun = line + len(rows), int(after.iloc[-1]), [int(f.iloc[-1]) for f in first]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record below the header lines of the files at ``path``, as ``record`` text without its line end."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("piece")
    )
    staged = new_run_dir(spark, "csv_lines")
    lines.mapInPandas(
        _located, "value string, file string, piece bigint, line bigint, odd_before int, odd_after int, if_closed bigint, if_open bigint"
    ).write.parquet(staged)
    lines = spark.read.parquet(staged)

    # One row per piece: does it begin inside quotes, and where does the record begin that it continues?
    earlier = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = lines.groupBy("file", "piece").agg(F.max_by(F.struct("odd_after", "if_closed", "if_open"), "line").alias("end"))
    pieces = pieces.withColumn("open", F.coalesce(F.sum("end.odd_after").over(earlier), F.lit(0)) % 2)
    begun = F.when(F.col("open") == 1, F.col("end.if_open")).otherwise(F.col("end.if_closed"))
    pieces = pieces.withColumn("begun", F.when(begun >= 0, F.struct("piece", begun.alias("line"))))
    pieces = pieces.select("file", "piece", "open", F.last("begun", ignorenulls=True).over(earlier).alias("continues"))

    placed = lines.join(pieces, ["file", "piece"])
    own = F.when(F.col("open") == 1, F.col("if_open")).otherwise(F.col("if_closed"))
    begins, ends = F.col("odd_before") == F.col("open"), F.col("odd_after") == F.col("open")
    header = F.struct(F.lit(0).cast("bigint").alias("piece"), F.lit(0).cast("bigint").alias("line"))
    placed = placed.withColumn("start", F.when(own >= 0, F.struct("piece", own.alias("line"))).otherwise(F.col("continues"))).where(F.col("start") != header)
    single = placed.where(begins & ends).select(F.col("value").alias("record"))
    parts = F.array_sort(F.collect_list(F.struct("piece", "line", "value")))
    spread = placed.where(~(begins & ends)).groupBy("file", "start").agg(F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("record"))
    return single.union(spread.select("record")).select(F.regexp_replace("record", "\r$", "").alias("record")).where("record != ''")


def fields(record: Column) -> Column:
    """The fields of a record as an array: NULL for an empty field, the empty text for ``""``.

    The whole array is NULL if quotes stand where they may not.
    """
    found = F.regexp_extract_all(F.concat(F.lit(";"), record), F.lit(_FIELD), F.lit(1))
    length = F.aggregate(found, F.lit(0), lambda total, field: total + F.length(field) + 1)
    plain = F.transform(
        found,
        lambda f: F.when(f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).when(f != "", f),
    )
    return F.when(length == F.length(record) + 1, plain)
