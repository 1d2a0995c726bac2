"""Cases that only show with many rows, late messages, deep trees or damaged input."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.jobs import quality
from ledgerlake.plans.ledger import account_rollup


@pytest.fixture
def late_messages(spark, small_folder, tmp_path):
    """The messages as four part files of one table folder, newest first, each delivered twice."""
    messages = spark.read.parquet(f"{small_folder}/bronze_messages.parquet")
    days = messages.select(F.ntile(4).over(Window.orderBy(F.desc("kafka_timestamp"))).alias("part"), "*").toPandas()
    for part, rows in days.groupby("part"):
        one = spark.createDataFrame(rows.drop(columns="part"), messages.schema)
        one.unionByName(one).coalesce(1).write.mode("append").parquet(str(tmp_path / "in/bronze_messages.parquet"))
    return messages.dropDuplicates(["topic", "kafka_partition", "kafka_offset"]), str(tmp_path / "in")


def test_account_tree_of_any_depth(spark):
    chart = spark.createDataFrame([(f"a{i}", f"a{i - 1}" if i else None) for i in range(40)], "account_id string, parent_account string")
    own = spark.createDataFrame([("a39", 5)], "account_id string, own long").withColumn("own", F.col("own").cast("decimal(18,2)"))
    top = account_rollup(chart, own).where("account_id = 'a0'").first()
    deepest = account_rollup(chart, own).agg(F.max("depth")).first()[0]
    assert top["rolled_net"] == 5 and deepest == 39
    circle = spark.createDataFrame([("a", "b"), ("b", "a")], "account_id string, parent_account string")
    with pytest.raises(ValueError, match="circle"):
        account_rollup(circle, own)


def test_damaged_table_is_reported_as_error(spark, tmp_path):
    (tmp_path / "broken.parquet").write_bytes(b"not a table, made up for the test")
    row = quality.freshness_check(spark, str(tmp_path), now="2027-01-01 00:00:00", watch=[("bronze", "broken", "ingested_at", 5)]).first()
    assert "ERROR" in row.asDict().values() and -1 in row.asDict().values()
