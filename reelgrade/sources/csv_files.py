"""Read and write the source CSV dialect: header, multiline fields, doubled quotes and no types."""

from pyspark.sql import DataFrame, SparkSession

CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
LINE_BREAKS_SETTING = "spark.reelgrade.csv.lineBreaks"


def read_options(
    spark: SparkSession, line_breaks: bool | None = None
) -> dict[str, str | bool]:
    """Return CSV reader options. ``multiLine`` defaults to true unless the session disables it."""
    if line_breaks is None:
        line_breaks = spark.conf.get(LINE_BREAKS_SETTING, "true").lower() != "false"
    # Disable ``enforceSchema`` so a mismatched header fails instead of misaligning columns.
    return {**CSV_DIALECT, "multiLine": line_breaks, "enforceSchema": False}


def read_csv(
    spark: SparkSession, path: str, *, line_breaks: bool | None = None
) -> DataFrame:
    """Read a CSV file or directory. All columns are strings; empty fields are null.

    Multiline CSV files are not splittable, so each is read by a single task. Supply large tables
    as multiple files. If no field spans lines, pass ``line_breaks=False``, or set
    ``LINE_BREAKS_SETTING`` to false for every job in the session.
    """
    return spark.read.options(**read_options(spark, line_breaks)).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files that round-trip exactly through ``read_csv``."""
    df.write.options(**CSV_DIALECT, quoteAll=True).csv(path)
