"""Reading raw CSV exports by header, with declared types and null tokens.

Each table is a folder of CSV files with a header row. Columns bind by header
name in any order; extra columns are ignored and a missing declared column
fails the read. Empty cells and the usual spreadsheet null tokens become null;
all other text is kept exactly, including surrounding spaces.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.sources.schemas import RAW_SCHEMAS
from deskpulse.sources.tables import conform

# Cell texts read as null, besides the empty cell (the pandas defaults).
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "1.#IND",
    "1.#QNAN",
)


# A file whose cells may hold newlines is read by one task, so exports are written as many files, of some 50 MB for tickets.
MAX_ROWS_PER_FILE = 250_000


def _files_by_header(spark: SparkSession, folder: str) -> list[list[str]]:
    """The files of a folder, those with the same header line together."""
    lines = spark.read.text(folder).select(
        "value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("line")
    )
    first = F.min_by("value", F.struct("file_block_start", "line"))
    headers = lines.groupBy("file_path").agg(first.alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file_path")).alias("files"))
    return [row["files"] for row in groups.orderBy("header").collect()]


def read_csv_export(spark: SparkSession, folder: str, table: str, multiline: bool = True) -> DataFrame:
    """One raw table from a folder of CSV files, typed as declared.

    Each file's columns bind by its own header, so files may order them
    differently. ``multiline`` allows quoted newlines inside cells; it makes each
    file one task, so large exports should be split into many files.
    """
    declared = {f.name for f in RAW_SCHEMAS[table].fields}

    def read(files: list[str]) -> DataFrame:
        text = (
            spark.read.option("header", True)
            .option("multiLine", multiline)
            .option("quote", '"')
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(files)
        )
        cleaned = text.select(
            *[
                F.when(F.col(c).isin(*NULL_TOKENS) | (F.col(c) == ""), F.lit(None)).otherwise(F.col(c)).alias(c)
                for c in text.columns
                if c in declared
            ]
        )
        return conform(cleaned, table)

    return reduce(DataFrame.unionByName, [read(files) for files in _files_by_header(spark, folder) or [[folder]]])


def write_csv_export(df: DataFrame, folder: str, max_rows_per_file: int = MAX_ROWS_PER_FILE) -> None:
    """Write a table as a CSV export: header, quoted where needed, nulls as empty cells, in files of bounded length."""
    (
        df.write.option("header", True)
        .option("maxRecordsPerFile", max_rows_per_file)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .mode("errorifexists")
        .csv(folder)
    )
