"""Explicit schemas of every input table; nothing is inferred at run time."""

from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)

POSTS = StructType([
    StructField("post_id", LongType()),
    StructField("subreddit", StringType()),
    StructField("author", StringType()),
    StructField("body", StringType()),
    StructField("created_utc", StringType()),
    StructField("source_file", StringType()),
])

# One line of a monthly JSON dump. created_utc is read as a string because
# dumps hold it as a number, a string, "None" or nothing.
POST_JSON = StructType([
    StructField("post_id", LongType()),
    StructField("subreddit", StringType()),
    StructField("author", StringType()),
    StructField("body", StringType()),
    StructField("created_utc", StringType()),
])

PLACE = StructType([
    StructField("full_name", StringType()),
    StructField("country_code", StringType()),
])

TWEETS = StructType([
    StructField("tweet_id", LongType()),
    StructField("ts", TimestampType()),
    StructField("received_at", TimestampType()),
    StructField("text", StringType()),
    StructField("place", PLACE),
    StructField("lang", StringType()),
])

SNAPSHOT_LINES = StructType([
    StructField("file_path", StringType()),
    StructField("line", StringType()),
])

REPORT_LINES = StructType([
    StructField("file_path", StringType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
])

REVIEWS = StructType([
    StructField("file_id", StringType()),
    StructField("category", StringType()),
    StructField("text", StringType()),
])

LABELED_POSTS = StructType([
    StructField("label", DoubleType()),
    StructField("text", StringType()),
])

STOPWORD_LINES = StructType([StructField("line", StringType())])

SENTIMENT_WORDS = StructType([
    StructField("word", StringType()),
    StructField("polarity", IntegerType()),
])

CANDIDATES = StructType([
    StructField("candidate_id", LongType()),
    StructField("full_name", StringType()),
    StructField("party", StringType()),
])

TABLES = {
    "posts": POSTS,
    "tweets": TWEETS,
    "snapshot_lines": SNAPSHOT_LINES,
    "report_lines": REPORT_LINES,
    "reviews": REVIEWS,
    "labeled_posts": LABELED_POSTS,
    "stopword_lines": STOPWORD_LINES,
    "sentiment_words": SENTIMENT_WORDS,
    "candidates": CANDIDATES,
}
