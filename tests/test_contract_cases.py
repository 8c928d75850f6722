"""Small cases with literal expected values. All input is made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.text import collation_key
from ledgerlens.operators import feeds, files, quality
from ledgerlens.streaming import landing


@pytest.mark.parametrize(("body", "reason"), [
    ('{"a":1}', None), (' {"a":1} \n', None), ('{"a":1,"a":2}', None), ("{}", None),
    ('{"a":1} trailing', "bad_json"), ('{"a":1}{"b":2}', "bad_json"), ('{"a":1}<html>', "bad_json"),
    ('{"a":1},{"b":2}', "bad_json"), ('{"a":1},"~end"', "bad_json"), ("[1]", "bad_json"), ("", "blank_body"),
])
def test_a_body_must_be_one_json_object(spark, body, reason):
    row = feeds.validate(spark.createDataFrame([(200, body)], "status int, body string")).first()
    assert row["reason"] == reason


def test_a_body_beyond_the_parser_is_not_called_malformed(spark):
    df = spark.range(2).select(F.lit(200).alias("status"), F.concat(
        F.lit('{"a":"'), F.repeat(F.lit("x"), (F.col("id") * 21_000_000).cast("int")), F.lit('"}')).alias("body"))
    assert [r["reason"] for r in feeds.validate(df).select("reason").collect()] == [None, "too_long"]


def test_collation_key_removes_spaces_only(spark):
    rows = spark.createDataFrame([("PAID  ",), ("PAID \n",)], "s string").select(collation_key("s")).collect()
    assert [r[0] for r in rows] == ["paid", "paid \n"]


def test_a_sheet_of_only_a_header_gives_no_rows(spark):
    cells = spark.createDataFrame([("a.xlsx", "Data", 1, 1, 1, "head", "s"), ("b.xlsx", "Data", 1, 1, 1, "head", "s"),
                                   ("b.xlsx", "Data", 1, 2, 1, "x", "s")],
                                  "file_name string, sheet_name string, sheet_index int, row_num int, col_num int, "
                                  "cell_value string, cell_type string")
    rows = files.consolidate(cells, "Data", header=True).collect()
    assert [(r["source_file"], r["row_index"], r["cells"]) for r in rows] == [("b.xlsx", 2, ["x"])]


def test_a_missing_table_has_no_columns(spark, tmp_path):
    assert quality.column_count(spark, f"file://{tmp_path}/none.parquet") == 0
    assert quality.column_count(spark, f"{tmp_path}/none.parquet") == 0


def test_running_count_keeps_rows_without_a_group(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "g string, pos long")
    rows = files.running_count(df, "g", "pos", F.lit(True), "n").orderBy("pos").collect()
    assert [(r["g"], r["n"]) for r in rows] == [(None, 1), (None, 2), ("a", 1)]


def test_a_deal_without_a_numeric_id_is_rejected(spark):
    body = '{"items":[{"id":"abc","name":"x"},{"id":7,"name":"y"}]}'
    df = spark.createDataFrame([(1, "deals", None, 200, body)], "response_id long, feed string, appid long, status int, "
                               "body string").withColumn("fetched_at", F.expr("timestamp_ntz'2024-01-01 00:00:00'"))
    df = df.withColumn("landed_at", F.col("fetched_at"))
    assert [r["game_id"] for r in feeds.extract_deals(df).collect()] == [7]
    assert [(r["item"], r["reason"]) for r in feeds.rejects(df).collect()] == [("0", "item_without_id")]


def test_streams_read_folder_tables_in_any_landing_order(spark, data_root, tmp_path):
    source = spark.read.parquet(os.path.join(data_root, "sf0.001", "api_responses.parquet"))
    source.repartitionByRange(3, F.desc("landed_at")).write.parquet(f"{tmp_path}/in/api_responses.parquet")
    stream = landing.read_stream(spark, f"{tmp_path}/in", "api_responses")
    counts = landing.hourly_feed_counts(spark, stream, f"{tmp_path}/job")
    assert counts.agg(F.sum("responses")).first()[0] == source.select("response_id").distinct().count()
