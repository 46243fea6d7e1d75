"""Which late rows count in windows that are published once."""

import os
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from trendloom.streaming.closed import read_closed_windows, start_closed_windows
from trendloom.streaming.sources import run

START = datetime(2016, 3, 1)
SCHEMA = pa.schema([("ts", pa.timestamp("us", "UTC")), ("kind", pa.string()), ("key", pa.string()), ("w", pa.int32())])


def _land(folder, number, hours):
    rows = [{"ts": None if h is None else START + timedelta(hours=h), "kind": "hashtags", "key": key, "w": 1}
            for h, key in hours]
    path = os.path.join(folder, f"{number}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), path)
    os.utime(path, (1_000_000 + number * 60,) * 2)


def test_late_rows_count_while_their_hour_is_open(spark, scratch_dir):
    folder, root = f"{scratch_dir}/in", f"{scratch_dir}/out"
    os.makedirs(folder)

    def replay():
        stream = (spark.readStream.schema("ts timestamp, kind string, key string, w int")
                  .option("maxFilesPerTrigger", 1).parquet(folder))
        run(start_closed_windows(stream, root, f"{root}/_checkpoint"))

    _land(folder, 0, [(0.5, "early"), (14.5, "early"), (None, "early")])
    replay()
    # The watermark stands at 13:30: the hour from 12 is closed, the hour from 13 is open.
    _land(folder, 1, [(12.9, "late"), (13.1, "in time")])
    replay()
    _land(folder, 2, [(60, "flush")])
    replay()
    got = {}
    for row in read_closed_windows(spark, root).collect():
        assert row.n == 1
        got.setdefault(row.key, []).append((row.window_end - START) // timedelta(hours=1))
    assert {key: sorted(ends) for key, ends in got.items()} == {
        "early": [*range(1, 13), *range(15, 27)], "in time": [*range(14, 26)]}
