"""Feed lines whose numbers are valid alone but not together; the lines are made up."""

import datetime as dt
import re

from pyspark.sql import functions as F
from strata.streaming.feed import FEED_SCHEMA, FeedIngest, feed_stream

LINES = [
    "header",
    "SO1,P1,1,20150101,20150102,20150103,10,2,5",
    "SO2,P1,1,20150101,20150102,20150103,,100000,100000",
    "SO3,P1,1,20150101,20150102,20150103,5,1,-2147483648",
    "SO4,P1,1,20150101,20150102,20150103,-2147483648,-1,",
    "SO5,P1,1,20150101,20150102,20150103,,46341,-46340",
]


def feed(spark):
    return spark.createDataFrame([("f.csv", i + 1, line, dt.datetime(2015, 1, 2)) for i, line in enumerate(LINES)], FEED_SCHEMA)


def test_the_stream_goes_on_after_such_a_line(spark, tmp_path):
    feed(spark).write.parquet(str(tmp_path / "landing"))
    ingest = FeedIngest(str(tmp_path / "out"))
    ingest.run_available(feed_stream(spark, str(tmp_path / "landing")))
    assert ingest.ingested(spark).count() == 2 and ingest.quarantined(spark).count() == 3


def test_a_redelivery_reads_no_earlier_output(spark, tmp_path):
    """Earlier output is replaced by a file that can't be read; only a continued delivery would notice."""
    first = feed(spark)
    ingest = FeedIngest(str(tmp_path))
    ingest.process_batch(first, 0)
    spoilt = tmp_path / "silver_feed" / "batch_id=0" / "part-spoilt.parquet"
    spoilt.write_text("not a Parquet file")
    ingest.process_batch(first.withColumn("delivered_at", F.lit(dt.datetime(2015, 2, 1)).cast("timestamp_ntz")), 1)
    assert spark.read.schema("file_name string").parquet(str(tmp_path / "silver_feed" / "batch_id=1")).count() == 0
