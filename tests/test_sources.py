import os
import tempfile

from pyspark.sql import functions as F

from seclog.sinks.tables import append_attacks


def test_partitioned_append_writes_one_file_per_partition(spark, small):
    path = os.path.join(tempfile.mkdtemp(prefix="parts-"), "t")
    df = spark.read.parquet(f"{small}/attack_list.parquet").repartition(8)
    append_attacks(df, path)
    files = [f for _, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")]
    parts = df.select("year", "month", "day", "hour").distinct().count()
    assert len(files) <= parts + 8
    assert spark.read.parquet(path).count() == df.count()


def test_topic_stream_from_files_keeps_chosen_topics(spark, small):
    from seclog.sources.messages import topic_stream
    log = spark.read.parquet(f"{small}/feed_messages.parquet")
    folder = os.path.join(tempfile.mkdtemp(prefix="topics-"), "log")
    log.write.parquet(folder)
    stream = topic_stream(spark, ["webmiddle", "reportcve"], source="parquet", path=folder,
                          schema=log.schema)
    out = os.path.join(os.path.dirname(folder), "out")
    q = (stream.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", out + "_ckpt").trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.read.parquet(out)
    assert got.columns == ["msg_id", "topic", "ts", "value"]
    assert got.count() == log.filter(F.col("topic").isin("webmiddle", "reportcve")).count()


def test_catalog_overwrite_and_append_match_columns_by_name(spark):
    from seclog.sinks.tables import append_table, overwrite_table
    spark.sql("DROP TABLE IF EXISTS seclog_t")
    spark.sql("CREATE TABLE seclog_t (a STRING, n BIGINT) USING parquet")
    df = spark.createDataFrame([(1, "x")], "n bigint, a string")
    append_table(spark, df, "seclog_t")
    append_table(spark, df, "seclog_t")
    assert spark.table("seclog_t").count() == 2
    overwrite_table(spark, df, "seclog_t")
    assert [tuple(r) for r in spark.table("seclog_t").collect()] == [("x", 1)]
