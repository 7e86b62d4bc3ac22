"""Loading raw tables: CSV ingest, full replacement, and the load report.

Executors read and write the data; only row counts come back to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.sources.csv_exports import read_csv_export
from deskpulse.sources.schemas import RAW_SCHEMAS, RAW_TABLE_NAMES
from deskpulse.sources.warehouse import RAW_NAMESPACE, Warehouse


def load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: its columns joined by commas in table order, their number, and all rows."""
    rows = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"),
            F.lit(",".join(df.columns)).alias("column_names"),
            F.lit(len(df.columns)).cast("bigint").alias("column_count"),
            "rows",
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, rows)


def load_replace(
    tables: dict[str, DataFrame], warehouse: Warehouse, namespace: str = RAW_NAMESPACE
) -> DataFrame:
    """Replace each raw table in full from its source; returns (table_name, rows) of what is published."""
    warehouse.ensure_namespace(namespace)
    published = {name: warehouse.replace_table(df, namespace, name) for name, df in tables.items()}
    return load_report(published).select("table_name", "rows")


def ingest_csv_exports(
    spark: SparkSession,
    csv_root: str,
    warehouse: Warehouse,
    namespace: str = RAW_NAMESPACE,
    multiline: bool = True,
) -> DataFrame:
    """Read the six CSV export folders ``<csv_root>/<table>``, replace the raw tables, report them.

    Returns (table_name, column_names, rows) of the written tables.
    """
    tables = {name: read_csv_export(spark, f"{csv_root}/{name}", name, multiline) for name in RAW_TABLE_NAMES}
    warehouse.ensure_namespace(namespace)
    published = {name: warehouse.replace_table(df, namespace, name) for name, df in tables.items()}
    return load_report(published).select("table_name", "column_names", "rows")


# --- reference SQL (DuckDB) --------------------------------------------------------

LOAD_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{','.join(f.name for f in RAW_SCHEMAS[t].fields)}' AS column_names, "
    f"CAST({len(RAW_SCHEMAS[t].fields)} AS BIGINT) AS column_count, count(*) AS rows FROM {t}"
    for t in RAW_TABLE_NAMES
)

LOAD_REPLACE_SQL = "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in RAW_TABLE_NAMES)
