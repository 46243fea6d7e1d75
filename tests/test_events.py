"""Events of the tweet stream: bursts by hand, and a stream that stops and goes on."""

from datetime import datetime, timedelta, timezone

from trendloom.functions.lexicon import Lexicon
from trendloom.schemas import TWEETS
from trendloom.streaming.events import event_sentiment, find_events, read_hours, start_hourly_mentions
from trendloom.streaming.sources import read_tweet_stream, run

START = datetime(2016, 3, 1, tzinfo=timezone.utc)
NAMES = ["Ada Holt", "Rowan Vale"]


def _tweets(spark, rows):
    """Tweets made up for the test, given as (hour, text)."""
    times = [START + timedelta(hours=h, minutes=i % 60) for i, (h, _) in enumerate(rows)]
    return spark.createDataFrame([(i, t, t, text, None, "en") for i, (t, (_, text)) in enumerate(zip(times, rows))], TWEETS)


def test_busy_hours_join_into_events(spark):
    # Hour 30 is alone after a silent day, so nothing tells that it is busy.
    counts = {0: 2, 1: 7, 2: 40, 3: 2, 4: 60, 30: 500}
    hours = spark.createDataFrame([(h * 3600, None, n, 0.0) for h, n in counts.items()],
                                  "hour long, candidate string, n long, score double")
    assert sorted(tuple(e) for e in find_events(hours).collect()) == [(3600, 3 * 3600), (4 * 3600, 5 * 3600)]


def test_a_restarted_stream_reports_each_event_once(spark, scratch_dir):
    folder, root = f"{scratch_dir}/tweets", f"{scratch_dir}/out"
    lexicon = Lexicon(["good"], ["bad"])

    def step(rows):
        _tweets(spark, rows).coalesce(1).write.mode("append").parquet(folder)
        run(start_hourly_mentions(read_tweet_stream(spark, folder), root, f"{root}/_checkpoint", NAMES, lexicon))
        return [tuple(r)[2:] for r in event_sentiment(read_hours(spark, root), NAMES).orderBy("event_start", "candidate").collect()]

    assert step([(0, "rowan vale is good"), (0, "nothing")]) == []
    burst = [(1, "Rowan Vale: bad, bad, good")] * 3 + [(1, "")] * 4
    want = [("Ada Holt", 0, None, 0, None), ("Rowan Vale", 3, (1 - 2) / 3, 1, 1.0)]
    assert step(burst) == want
    # Late rows of the quiet hour still count; here they leave the event as it is.
    assert step([(3, "quiet")]) == want
    assert step([(0, "late")]) == []
