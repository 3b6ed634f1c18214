"""Tables addressed by name, tables kept as folders, and long chains of linked ids."""

import shutil

from pyspark.sql import functions as F

from hindcast import jobs
from hindcast.operators.components import connected_components
from hindcast.sources.tables import sink_overwrite, sink_overwrite_partitions


def test_replacing_one_partition_of_a_named_table_keeps_the_others(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "n long, day string")
    sink_overwrite(rows, "reload_test.history", ("day",))
    batch = spark.createDataFrame([("a", 9)], "day string, n long")
    for _ in range(2):
        assert sink_overwrite_partitions(batch, "reload_test.history", ("day",)) == 1
        assert {tuple(r) for r in spark.table("reload_test.history").collect()} == {(9, "a"), (3, "b")}


def test_streams_read_tables_of_several_part_files(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/forecast_history.parquet").repartition(3).write.parquet(f"{tmp_path}/forecast_history.parquet")
    shutil.copy(f"{sf0001}/payloads.parquet", tmp_path)
    got = jobs.stream_pull_counts(spark, str(tmp_path))
    expected = jobs.stream_pull_counts(spark, sf0001)
    assert got.count() > 0 and got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0


def test_a_long_chain_is_one_group(spark):
    nodes = spark.range(302).withColumnRenamed("id", "n")
    links = nodes.where("n < 300").select("n", F.explode(F.array(F.col("n"), F.col("n") + 1)).alias("k"))
    groups = {r.n: r.group_id for r in connected_components(nodes, links, "n", "k").collect()}
    assert groups == {**dict.fromkeys(range(300), 0), 300: 300, 301: 301}
