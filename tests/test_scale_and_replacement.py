"""Row numbering, table replacement, CSV headers, time text and long labels, on small made-up rows."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from deskpulse.functions.time import parse_utc_timestamp
from deskpulse.operators.labels import partner_label_resolution
from deskpulse.operators.ordering import number_rows
from deskpulse.session import run_folder
from deskpulse.sources.csv_exports import read_csv_export, write_csv_export
from deskpulse.sources.warehouse import Warehouse


@pytest.mark.parametrize("ranges", [8, 64, 200])
def test_positions_are_gapless(spark, ranges):
    rows = spark.range(50_000).select((F.xxhash64("id") % 900).alias("k"), "id", F.lit("x").alias("other"))
    found = number_rows(rows, [F.col("k"), F.col("id")], "position", ranges).toPandas().sort_values(["k", "id"])
    assert found.position.tolist() == list(range(1, 50_001))


def test_replacing_keeps_the_old_version_for_readers(spark):
    store = Warehouse(spark, run_folder(spark, "tables"))
    old = store.replace_table(spark.range(100), "kept", "numbers")
    store.replace_table(spark.range(5), "kept", "numbers")
    assert old.count() == 100
    assert store.table("kept", "numbers").count() == 5


def test_other_columns_are_refused(spark):
    store = Warehouse(spark, run_folder(spark, "tables"))
    store.replace_table(spark.range(3), "kept", "columns")
    with pytest.raises(ValueError, match="other columns"):
        store.replace_table(spark.range(3).withColumnRenamed("id", "b"), "kept", "columns")
    assert store.table("kept", "columns").columns == ["id"]


def test_each_csv_file_binds_by_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("partner_id,partner_name,partner_type\nP1,Alder,family_office\n")
    (tmp_path / "b.csv").write_text("partner_name,partner_type,partner_id\nBirch,family_office,P2\n")
    rows = read_csv_export(spark, str(tmp_path), "platform_partners").orderBy("partner_id").collect()
    assert [(r.partner_id, r.partner_name) for r in rows] == [("P1", "Alder"), ("P2", "Birch")]


def test_long_csv_exports_are_many_files(spark, tmp_path):
    partners = spark.range(5).coalesce(1).selectExpr("concat('P', id) AS partner_id", "'two\\nlines' AS partner_name", "'family_office' AS partner_type")
    write_csv_export(partners, f"{tmp_path}/export", max_rows_per_file=2)
    assert len(list((tmp_path / "export").glob("*.csv"))) == 3
    assert sorted(map(tuple, read_csv_export(spark, f"{tmp_path}/export", "platform_partners").collect())) == sorted(map(tuple, partners.collect()))


def test_time_text_with_a_final_newline_is_refused(spark):
    row = spark.createDataFrame([("2024-01-01 00:00:00\n",)], "t string")
    with pytest.raises(PySparkException):
        row.select(parse_utc_timestamp("t")).collect()


def test_all_words_of_a_label_count(spark):
    name = "Alder " + " ".join(f"w{i}" for i in range(1100))
    tickets = spark.createDataFrame([(name + " x",)], "partner_label string")
    partners = spark.createDataFrame([("P1", name + " xy"), ("P2", name + " zz")], "partner_id string, partner_name string")
    assert partner_label_resolution(tickets, partners).first()["partner_id"] == "P1"
