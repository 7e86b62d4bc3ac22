"""Reading the six raw tables from a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.sources.schemas import (
    ENTITIES,
    FUND_CLOSES,
    INVESTORS,
    PARTNERS,
    RAW_SCHEMAS,
    RELATIONSHIP_MANAGERS,
    TICKETS,
)


_FIELDS = {
    "tickets": TICKETS,
    "investors": INVESTORS,
    "relationship_managers": RELATIONSHIP_MANAGERS,
    "entities": ENTITIES,
    "partners": PARTNERS,
    "fund_closes": FUND_CLOSES,
}


class RawTables:
    """The six raw support-desk relations, as lazy DataFrames.

    Tables may be given directly or opened on first use by ``loader`` (table
    name -> DataFrame), so a job that needs one table never lists the others.
    ``paths`` may say where tables are stored, for views that read them anew.
    """

    def __init__(
        self,
        tickets: DataFrame | None = None,
        investors: DataFrame | None = None,
        relationship_managers: DataFrame | None = None,
        entities: DataFrame | None = None,
        partners: DataFrame | None = None,
        fund_closes: DataFrame | None = None,
        loader: Callable[[str], DataFrame] | None = None,
        paths: dict[str, str] | None = None,
    ):
        given = {
            TICKETS: tickets,
            INVESTORS: investors,
            RELATIONSHIP_MANAGERS: relationship_managers,
            ENTITIES: entities,
            PARTNERS: partners,
            FUND_CLOSES: fund_closes,
        }
        self._frames = {k: v for k, v in given.items() if v is not None}
        self._loader = loader
        self.paths = {name: path for name, path in (paths or {}).items() if name not in self._frames}
        missing = [k for k in given if k not in self._frames]
        if missing and loader is None:
            raise ValueError(f"no DataFrame and no loader for {', '.join(missing)}")

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._loader(name)
        return self._frames[name]

    @property
    def tickets(self) -> DataFrame:
        return self.table(TICKETS)

    @property
    def investors(self) -> DataFrame:
        return self.table(INVESTORS)

    @property
    def relationship_managers(self) -> DataFrame:
        return self.table(RELATIONSHIP_MANAGERS)

    @property
    def entities(self) -> DataFrame:
        return self.table(ENTITIES)

    @property
    def partners(self) -> DataFrame:
        return self.table(PARTNERS)

    @property
    def fund_closes(self) -> DataFrame:
        return self.table(FUND_CLOSES)

    def by_name(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in _FIELDS.values()}

    def replace(self, **changes: DataFrame) -> RawTables:
        """The same tables with some replaced (by field name, e.g. ``tickets=...``)."""
        given = {field: self._frames.get(name) for field, name in _FIELDS.items() if name not in self.paths}
        return RawTables(**(given | changes), loader=self._loader, paths=self.paths)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns by name, in source order, with declared types.

    Extra columns are dropped; a missing declared column raises, naming it.
    """
    schema = RAW_SCHEMAS[table]
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{table}: missing declared column(s) {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """One raw table from ``<tables_dir>/<table>.parquet`` (a file or a folder of files)."""
    return conform(spark.read.parquet(table_path(tables_dir, table)), table)


def spread(df: DataFrame, min_partitions: int) -> DataFrame:
    """Round-robin ``df`` over ``min_partitions`` tasks if its scan yields fewer.

    A fact table exported as a few large unsplittable files (one Parquet row
    group, a multi-line CSV) would otherwise run all row-level work in a
    handful of tasks. A scan that is already wide enough is left as it is.
    """
    if min_partitions > 1 and df.rdd.getNumPartitions() < min_partitions:
        return df.repartition(min_partitions)
    return df


def read_raw_tables(spark: SparkSession, tables_dir: str, min_ticket_partitions: int = 0) -> RawTables:
    """All six raw tables of a folder, each opened on first use; scans stay lazy, so pruning reaches Parquet.

    The ticket table, the one fact table, is spread over at least
    ``min_ticket_partitions`` tasks; the directories are left as scanned.
    """

    def load(name: str) -> DataFrame:
        df = read_table(spark, tables_dir, name)
        return spread(df, min_ticket_partitions) if name == TICKETS else df

    return RawTables(loader=load, paths={name: table_path(tables_dir, name) for name in _FIELDS.values()})
