import random

import pytest
from seclog.streaming.bursts import BurstReport, start_burst_report
from tests.conftest import rows_of_spark


def test_any_batches_in_any_order_give_the_same_bursts(spark, tmp_path):
    # Login attempts made up for the test: bursts of one pair that touch, and others between them.
    seconds = [0, 0, 50, 110, 171, 172, 173, 300, 360, 420, 481]
    rows = [(f"2024-05-01 10:{s // 60:02}:{s % 60:02}", r, "1.1.1.1", d) for s in seconds for r, d in (("4625", "a"), ("success", "b"))]
    rows += [("junk", None, "1.1.1.1", "a"), (None, None, "1.1.1.1", "a"), ("2024-05-01 10:00:00", None, None, "a")]
    schema = "collecttime string, loginresult string, srcip string, destip string"
    whole = BurstReport(spark, str(tmp_path / "whole"))
    whole.add(spark.createDataFrame(rows, schema), "all")
    want = rows_of_spark(whole.bursts())
    assert len(want) == 6
    random.Random(3).shuffle(rows)
    source = str(tmp_path / "in")
    report = BurstReport(spark, str(tmp_path / "parts"))
    for part in range(4):
        spark.createDataFrame(rows[part::4], schema).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).parquet(source)
        start_burst_report(stream, report, str(tmp_path / "checkpoint"), {"availableNow": True}).awaitTermination()
        report.tidy(most=2)
    assert rows_of_spark(report.bursts()) == want
