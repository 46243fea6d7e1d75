"""trendloom: social-media text analytics on Spark DataFrames.

The package measures how often people and topics are mentioned over time in
forum comment dumps and tweet streams, ranks communities, keywords and parts
of speech, scores sentiment from a word lexicon, trains a presence-feature
Naive Bayes classifier, counts hashtags, places, keywords and repeated texts
in sliding windows, and rolls the stream's output up into hourly and daily
reports.

Layout:

* ``sources``    readers for the tables, dumps, stream files and logs
* ``functions``  column expressions (tokenizers, hashtags, time, lexicons)
* ``operators``  DataFrame -> DataFrame building blocks
* ``streaming``  Structured Streaming jobs with checkpointed, idempotent sinks
* ``plans``      the named jobs, each a function of (spark, data_dir)
"""

__version__ = "0.1.0"
