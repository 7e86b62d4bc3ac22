"""Named tables in catalog namespaces, replaced atomically.

Each write of a table goes to a fresh version folder under the warehouse root;
only after Spark has committed every file is the catalog entry pointed at the
new folder. A reader by name therefore sees the previous complete version or
the new complete one, never a partial write, and a write that fails leaves
the previous version in place. A superseded version stays for readers in
mid-scan; the ``Warehouse`` object that wrote it removes it at a later publish,
once ``retention_seconds`` have passed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

RAW_NAMESPACE = "raw"
ANALYTICS_NAMESPACE = "analytics"
RETENTION_SECONDS = 3600


class Warehouse:
    """Catalog tables backed by Parquet version folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str, retention_seconds: float = RETENTION_SECONDS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.retention_seconds = retention_seconds
        self._written: set[str] = set()
        self._superseded: list[tuple[float, str]] = []

    def ensure_namespace(self, namespace: str) -> None:
        """Create the namespace if it is missing."""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{self.root}/{namespace}'")

    def _location(self, full_name: str) -> str | None:
        if not self.spark.catalog.tableExists(full_name):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {full_name}").where("col_name = 'Location'").collect()
        return rows[0]["data_type"] if rows else None

    def write_version(self, df: DataFrame, namespace: str, name: str) -> str:
        """Write ``df`` to a new version folder; the table name does not see it yet."""
        version = f"{self.root}/{namespace}/{name}/v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(version)
        self._written.add(version)
        return version

    def publish_version(self, namespace: str, name: str, version: str) -> None:
        """Point the table name at a fully written version folder."""
        full = f"`{namespace}`.`{name}`"
        previous = self._location(full)
        if previous and previous.removeprefix("file:") == version.removeprefix("file:"):
            return
        if previous is None:
            self.spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{version}'")
        else:
            columns = [(f.name, f.dataType) for f in self.spark.read.parquet(version).schema]
            current = [(f.name, f.dataType) for f in self.spark.table(full).schema]
            if columns != current:
                raise ValueError(f"{full} has other columns than its new version; drop it or publish under another name")
            self.spark.sql(f"ALTER TABLE {full} SET LOCATION '{version}'")
            self.spark.sql(f"REFRESH TABLE {full}")
            self._superseded.append((time.monotonic(), previous))
            expired = [s for s in self._superseded if time.monotonic() - s[0] >= self.retention_seconds]
            for entry in expired:
                self._superseded.remove(entry)
                self._drop_own_version(entry[1])

    def replace_table(self, df: DataFrame, namespace: str, name: str) -> DataFrame:
        """Replace a table's whole content with ``df``; returns the table as now published."""
        self.ensure_namespace(namespace)
        version = self.write_version(df, namespace, name)
        self.publish_version(namespace, name, version)
        return self.table(namespace, name)

    def replace_bucketed(self, df: DataFrame, namespace: str, name: str, column: str) -> DataFrame:
        """Like ``replace_table``, with rows stored by ``column``: joins on it then leave this table's rows where they are.

        ``df`` should come partitioned by ``column``. The name is a view of the newest version, as each may have other buckets.
        """
        self.ensure_namespace(namespace)
        buckets, version = int(self.spark.conf.get("spark.sql.shuffle.partitions")), f"{name}_{uuid.uuid4().hex}"
        stored = df.write.format("parquet").bucketBy(buckets, column).option("path", f"{self.root}/{namespace}/{name}/{version}")
        stored.saveAsTable(f"`{namespace}`.`{version}`")
        self.spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS SELECT * FROM `{namespace}`.`{version}`")
        return self.table(namespace, name)

    def table(self, namespace: str, name: str) -> DataFrame:
        return self.spark.table(f"`{namespace}`.`{name}`")

    def _drop_own_version(self, location: str) -> None:
        """Delete a superseded version folder, only if this object wrote it."""
        plain = location.removeprefix("file:")
        own = next((v for v in self._written if v.removeprefix("file:") == plain), None)
        if own is None:
            return
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(own)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self._written.discard(own)

    def discard_unpublished(self) -> None:
        """Delete version folders this object wrote that no table points at (left by a stopped run)."""
        published = {location.removeprefix("file:") for _, location in self._superseded}
        for ns in {v[len(self.root) + 1 :].split("/")[0] for v in self._written}:
            if not self.spark.catalog.databaseExists(ns):
                continue
            for t in self.spark.catalog.listTables(ns):
                loc = self._location(f"`{ns}`.`{t.name}`")
                if loc:
                    published.add(loc.removeprefix("file:"))
        for version in list(self._written):
            if version.removeprefix("file:") not in published:
                jvm = self.spark.sparkContext._jvm
                path = jvm.org.apache.hadoop.fs.Path(version)
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
                self._written.discard(version)
