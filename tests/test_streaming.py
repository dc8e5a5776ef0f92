"""Streams over made-up card files: same result as batch, and restarts repeat nothing."""

import datetime as dt
import os
import shutil
import tempfile
from furlong.sources import history as H

SCHEMA = ("race_id long, runner_id long, name string, draw string, odds string, weight string, "
          "form string, age_sex string, jockey string, arrival_ts timestamp_ntz")


def _cards(race_ids, start_ts):
    rows = []
    for race in race_ids:
        arrival = start_ts + dt.timedelta(hours=race)
        for i in range(1 + race % 6):
            # Made-up runners; odds repeat on purpose so ranks need the tie rule.
            rows.append((race, race * 100 + i, f"H{race}-{i}", str(i + 1), f"{2 + (i * 3) % 5},5",
                         "56", "1a2a", "4H", None, arrival))
    return rows


def _write_feed(spark, folder, name, rows):
    """Drop one Parquet file into the feed folder, as an upstream writer would."""
    staging = tempfile.mkdtemp(prefix="feed-staging-")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(staging + "/out")
    part = [f for f in os.listdir(staging + "/out") if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    shutil.copy(os.path.join(staging, "out", part), os.path.join(folder, f"{name}.parquet"))


def test_leftovers_of_a_crashed_first_append_are_no_history(spark):
    folder = tempfile.mkdtemp(prefix="history-")
    os.makedirs(f"{folder}/_temporary/0")
    assert H.read_batches(spark, folder) is None
