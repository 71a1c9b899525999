"""The account-day stream keeps its state in few partitions, whatever number the session shuffles into."""

import os

from moodledger.sources.tables import read_fear_greed
from moodledger.streaming.common import FILL_SCHEMA, STATE_PARTITIONS_PER_CORE
from moodledger.streaming.fills import run_account_day_stream


def test_state_partitions_follow_the_cores(spark, small_dir, tmp_path):
    wide = spark.newSession()
    wide.conf.set("spark.sql.shuffle.partitions", "40")
    wide.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    wide.createDataFrame([(None,) * 17], FILL_SCHEMA).write.parquet(landing)
    run_account_day_stream(wide, landing, read_fear_greed(wide, small_dir), out, checkpoint)
    partitions = [name for name in os.listdir(f"{checkpoint}/state/0") if name.isdigit()]
    assert len(partitions) == STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism < 40
    assert wide.conf.get("spark.sql.shuffle.partitions") == "40"
