"""Saving analysis results: tables and the plain-text count report.

The text report is a ``Top-K:`` line followed by one ``rank. (value, count)``
line per kept group, with the value written as a Python literal (strings
quoted, numbers bare).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _literal(value: Column, dtype: T.DataType) -> Column:
    if not isinstance(dtype, T.StringType):
        return value.cast("string")
    # Python's repr: single quotes, unless the text holds a single quote and no double quote.
    use_double = value.contains("'") & ~value.contains('"')
    escaped = F.replace(value, F.lit("\\"), F.lit("\\\\"))
    single = F.concat(F.lit("'"), F.replace(escaped, F.lit("'"), F.lit("\\'")), F.lit("'"))
    double = F.concat(F.lit('"'), escaped, F.lit('"'))
    return F.when(use_double, double).otherwise(single)


def count_report_lines(top: DataFrame, value: str, k: int | None = None) -> DataFrame:
    """``(line_no, line)`` rows of the text report of a ranked top-N table.

    ``k`` is the number of ranked rows when the caller knows it already.
    """
    dtype = top.schema[value].dataType
    spark = top.sparkSession
    k = top.count() if k is None else k
    body = top.select(
        F.col("rank").cast("int").alias("line_no"),
        F.concat(F.col("rank").cast("string"), F.lit(". ("), _literal(F.col(value), dtype),
                 F.lit(", "), F.col("count").cast("string"), F.lit(")")).alias("line"))
    head = spark.createDataFrame([(0, f"Top-{k}:")], "line_no int, line string")
    return head.unionByName(body)


def write_report(report_lines: DataFrame, path: str) -> None:
    """Write report lines, in order, as one text file with a newline after each line."""
    (report_lines.coalesce(1).sortWithinPartitions("line_no").select("line")
     .write.mode("overwrite").text(path))


def report_text_lines(rows: list, value: str, k: int | None = None) -> list[str]:
    """The text report of ranked rows already on the driver (at most N of them).

    Values are written as Python literals, exactly as ``count_report_lines``.
    """
    k = len(rows) if k is None else k
    return [f"Top-{k}:"] + [f"{r['rank']}. ({r[value]!r}, {r['count']})" for r in rows]


def write_lines(spark, path: str, lines: list[str]) -> None:
    """Write a few lines held on the driver as one UTF-8 text file at ``path``.

    This goes through the cluster's Hadoop file system (HDFS, object stores,
    local disk alike) without a Spark job; it is meant for bounded results
    such as a top-N report, never for row-sized data.
    """
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(target, True)
    try:
        stream.write(bytearray("".join(line + "\n" for line in lines).encode("utf-8")))
    finally:
        stream.close()


def write_result(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Save an analysis table."""
    df.write.format(fmt).mode("overwrite").save(path)


def write_results(outputs: list[tuple]) -> None:
    """Save several independent outputs as concurrent Spark jobs.

    Each item is ``(df, path)`` or ``(df, path, writer)`` where ``writer``
    is a function of (df, path); small outputs then share the cluster
    instead of waiting for each other's commit.
    """
    from concurrent.futures import ThreadPoolExecutor

    def run(item):
        df, path = item[0], item[1]
        writer = item[2] if len(item) > 2 else write_result
        writer(df, path)

    with ThreadPoolExecutor(max_workers=min(4, max(1, len(outputs)))) as pool:
        for f in [pool.submit(run, item) for item in outputs]:
            f.result()
