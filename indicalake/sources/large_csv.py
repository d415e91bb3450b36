"""CSV files of any size, line breaks inside quotes included, read by many tasks.

A task that starts in the middle of a file knows neither its line number nor
whether it is inside a quoted value.  Both follow from two counts of everything
before it: the lines and the double quotes.  So every split counts its own first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicalake.session import materialize
from indicalake.sources.csv_files import CSV_COLUMNS, fields_of

STRETCH = 1 << 16  # lines that are summed up in one piece


def with_total_before(lines: DataFrame, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier lines of the file.

    Lines are summed within their stretch of a split, and stretches, of which there are
    few, within their file.  So a split's lines are shared out among many tasks.
    """
    stretch = ["arquivo", "split", "stretch"]
    order = Window.partitionBy(*stretch).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("arquivo").orderBy("split", "stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = (lines.groupBy(*stretch).agg(F.sum(value).alias("_sum"))
            .select(*stretch, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    return (lines.withColumn("_here", F.coalesce(F.sum(value).over(order), F.lit(0))).join(sums, stretch)
            .withColumn(name, F.col("_before") + F.col("_here")).drop("_before", "_here"))


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """``arquivo, linha, registro, texto, alone``: every line with its number from 1, the number
    of the record that it belongs to and whether it is all of that record."""
    quotes = F.length("texto") - F.length(F.replace("texto", F.lit('"'), F.lit("")))
    lines = materialize(spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("texto"), F.col("_metadata.file_path").alias("arquivo"),
        F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place"))
        .withColumn("stretch", F.floor(F.col("place") / STRETCH)))
    lines = with_total_before(with_total_before(lines, F.lit(1), "_lines"), quotes, "_quotes")
    begins = F.col("_quotes") % 2 == 0
    lines = materialize(lines.select("arquivo", "split", "stretch", "place", "texto", (F.col("_lines") + 1).alias("linha"),
                                     begins.alias("begins"), (begins & (quotes % 2 == 0)).alias("alone")))
    begun = F.col("begins").cast("int")
    return with_total_before(lines, begun, "_records").select(
        "arquivo", "linha", (F.col("_records") + begun).alias("registro"), "texto", "alone")


def read_large_csv(spark: SparkSession, path: str, delimiter: str = ",",
                   columns: tuple[str, ...] = CSV_COLUMNS) -> DataFrame:
    """``arquivo, linha``, the ``columns`` as untouched text and ``corrupt, _raw``.

    ``path`` is a UTF-8 file or a folder of them, plain or gzipped (one task each).  Files
    whose first line does not name exactly ``columns``, in any order, give no rows.
    ``linha`` is the line that a record begins on; blank ones count but give no row.
    An unquoted empty field is NULL, a quoted one an empty text.  A record with another
    number of fields or a misplaced quote has NULL in all ``columns``.  A quote that is
    never closed takes in the rest of its file.
    """
    lines = materialize(csv_lines(spark, path))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("linha", "texto"))), lambda x: x["texto"]), "\n")
    longer = lines.filter("NOT alone").groupBy("arquivo", "registro").agg(F.min("linha").alias("linha"), text.alias("_raw"))
    records = lines.filter("alone").select("arquivo", "linha", F.col("texto").alias("_raw")).unionByName(
        longer.select("arquivo", "linha", "_raw"))
    first = fields_of(F.regexp_replace("texto", r"\r\z", ""), delimiter, len(columns))
    headers = (lines.filter("linha = 1").select("arquivo", first.alias("header"))
               .filter(F.array_sort("header") == F.array(*[F.lit(c) for c in sorted(columns)])))
    rows = (records.filter((F.col("linha") > 1) & F.col("_raw").rlike(r"[^ \t\r]")).join(F.broadcast(headers), "arquivo")
            .withColumn("_raw", F.regexp_replace("_raw", r"\r\z", ""))
            .withColumn("fields", fields_of(F.col("_raw"), delimiter, len(columns))))
    named = [F.get("fields", F.array_position("header", F.lit(c)).cast("int") - 1).alias(c) for c in columns]
    return rows.select("arquivo", "linha", *named, F.col("fields").isNull().alias("corrupt"), "_raw")
