"""Reports on the people behind the posts: which communities suit them, which candidates they follow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.operators.mentions import tag_listed_names
from trendloom.operators.ranking import top_k_per_group
from trendloom.plans.common import YEARS, tables
from trendloom.plans.posts import _SECS, _TS, politics_mentions
from trendloom.session import checkpointed


def is_user() -> Column:
    """True for rows of a user: removed accounts and missing names are none."""
    return F.col("author").isNotNull() & (F.col("author") != "[deleted]")


# -- candidates gaining and losing users -----------------------------------

def yearly_choices(mentions: DataFrame) -> DataFrame:
    """(author, year, candidate): the candidate that most of a user's distinct posts of a year name.

    Ties go to the first name in code-point order.
    """
    counts = mentions.groupBy("author", "year", "candidate").agg(F.count_distinct("post_id").alias("n"))
    return counts.groupBy("author", "year").agg(
        F.min(F.struct((-F.col("n")).alias("n"), "candidate")).getField("candidate").alias("candidate"))


def candidate_audience_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who moved from one candidate to another, arrived or left, from each year to the next.

    A user's choice of a year counts as where they are that year and as where they come
    from the year after, so one grouping pairs the two years and no join is needed.
    """
    posts, candidates = tables(spark, data_dir, "posts", "candidates")
    mentions = (politics_mentions(posts.where(is_user()), candidates)
                .withColumn("year", F.year("ts")).where(F.col("year").between(*YEARS)))
    nobody = F.lit(None).cast("string")
    years = F.array(
        F.struct(F.col("year"), nobody.alias("before"), F.col("candidate").alias("now")),
        F.struct((F.col("year") + 1).alias("year"), F.col("candidate").alias("before"), nobody.alias("now")))
    moves = (yearly_choices(mentions).select("author", F.inline(years))
             .where(F.col("year").between(YEARS[0] + 1, YEARS[1]))
             .groupBy("author", "year").agg(F.max("before").alias("from_candidate"), F.max("now").alias("to_candidate")))
    return moves.groupBy("year", "from_candidate", "to_candidate").agg(F.count("*").alias("users"))


CANDIDATE_AUDIENCE_FLOW_SQL = f"""
WITH named AS (
  SELECT author, CAST(year({_TS}) AS INTEGER) AS year, full_name AS candidate, count(DISTINCT post_id) AS n
  FROM posts JOIN (SELECT DISTINCT full_name FROM candidates) ON strpos(body, full_name) > 0
  WHERE subreddit = 'politics' AND author <> '[deleted]' AND ({_SECS}) BETWEEN 1167609600 AND 1451606399
  GROUP BY ALL
), choice AS (
  SELECT author, year, candidate FROM named
  QUALIFY row_number() OVER (PARTITION BY author, year ORDER BY n DESC, candidate) = 1
), later AS (SELECT author, year + 1 AS year, candidate FROM choice)
SELECT year, l.candidate AS from_candidate, c.candidate AS to_candidate, count(*) AS users
FROM choice c FULL JOIN later l USING (author, year)
WHERE year BETWEEN 2008 AND 2015 GROUP BY ALL
"""


# -- communities for each user ---------------------------------------------

#: Similarities are summed as whole numbers of such parts of one: quick, and in any order the same. Sums have room up to 92,000.
SIMILARITY_PARTS = 10**14


def similar_communities(profiles: DataFrame) -> DataFrame:
    """(community, other, similarity): shared users over the root of the product of both user numbers, in parts.

    ``profiles`` has one row per distinct set of ``communities``, with its number of ``users``.
    Each pair of a set is counted once for all users who share it, and summed before the
    shuffle.
    """
    sizes = (profiles.select("users", F.explode("communities").alias("community"))
             .groupBy("community").agg(F.sum("users").alias("size")))
    first = profiles.select("users", "communities", F.posexplode("communities").alias("at", "community"))
    # The sets are sorted: what follows a community pairs with it.
    together = (first.select("users", "community", F.explode(F.expr("slice(communities, at + 2, size(communities))"))
                             .alias("other"))
                .groupBy("community", "other").agg(F.sum("users").alias("shared")))
    pairs = (together.join(sizes, "community")
             .join(sizes.select(F.col("community").alias("other"), F.col("size").alias("other_size")), "other")
             .withColumn("similarity", F.round(SIMILARITY_PARTS * (
                 F.col("shared") / F.sqrt(F.col("size").cast("double") * F.col("other_size")))).cast("long")))
    both = F.array(F.struct(F.col("community"), F.col("other")),
                   F.struct(F.col("other").alias("community"), F.col("community").alias("other")))
    return pairs.select(F.inline(both), "similarity")


def recommend_communities(posts: DataFrame, k: int = 5) -> DataFrame:
    """(author, rank, subreddit, score): the k best communities that each user has not posted in.

    Users with the same set of communities get the same advice, so it is worked out once
    per distinct set. A user who posts in nearly all communities costs as many pairs as
    there are pairs of communities, which pass one by one and are never held.
    """
    users = checkpointed(
        posts.where(is_user() & F.col("subreddit").isNotNull())
        .groupBy("author").agg(F.sort_array(F.collect_set("subreddit")).alias("communities"))
        .withColumn("profile", F.unhex(F.md5(F.to_json("communities")))))
    # A stated number of partitions: the sets are few bytes, but each becomes many pairs.
    tasks = int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    profiles = checkpointed(users.groupBy("profile").agg(
        F.first("communities").alias("communities"), F.count("*").alias("users")).repartition(tasks, "profile"))
    joined = profiles.select("profile", F.explode("communities").alias("community"))
    offered = joined.join(similar_communities(profiles), "community").select(
        "profile", F.col("other").alias("subreddit"), "similarity", F.lit(False).alias("known"))
    known = joined.select("profile", F.col("community").alias("subreddit"),
                          F.lit(0).cast("long").alias("similarity"), F.lit(True).alias("known"))
    scores = (offered.unionByName(known).groupBy("profile", "subreddit")
              .agg(F.round(F.sum("similarity") / SIMILARITY_PARTS, 9).alias("score"), F.max("known").alias("known"))
              .where(~F.col("known") & (F.col("score") > 0)))
    best = top_k_per_group(scores, ["profile"], [F.desc("score"), F.col("subreddit")], k)
    return users.select("author", "profile").join(best, "profile").select("author", "rank", "subreddit", "score")


def community_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five communities for each user, by the likeness of their users to those of the user's own."""
    (posts,) = tables(spark, data_dir, "posts")
    return recommend_communities(posts)


COMMUNITY_RECOMMENDATIONS_SQL = """
WITH m AS (SELECT DISTINCT author, subreddit FROM posts WHERE author <> '[deleted]'),
size AS (SELECT subreddit, count(*) AS n FROM m GROUP BY subreddit),
sim AS (
  SELECT a.subreddit AS a, b.subreddit AS b, count(*) / sqrt(any_value(x.n)::DOUBLE * any_value(y.n)) AS s
  FROM m a JOIN m b ON a.author = b.author AND a.subreddit <> b.subreddit
  JOIN size x ON x.subreddit = a.subreddit JOIN size y ON y.subreddit = b.subreddit GROUP BY 1, 2),
scored AS (
  SELECT author, b AS subreddit, round(sum(s), 9) AS score FROM m JOIN sim ON m.subreddit = sim.a
  WHERE NOT EXISTS (SELECT 1 FROM m own WHERE own.author = m.author AND own.subreddit = sim.b) GROUP BY 1, 2)
SELECT author, CAST(row_number() OVER (PARTITION BY author ORDER BY score DESC, subreddit) AS INTEGER) AS rank,
  subreddit, score
FROM scored WHERE score > 0 QUALIFY rank <= 5
"""


# -- communities that speak of each other ------------------------------------

def references(posts: DataFrame) -> DataFrame:
    """(subreddit, named, posts): distinct posts of a community that name another one as a whole word.

    The names are those of all communities in ``posts``, so their number grows with it.
    """
    texts = posts.where(F.col("subreddit").isNotNull()).select("subreddit", "post_id", "body")
    found = tag_listed_names(texts, posts.select("subreddit"), "body", "named", whole_words=True)
    return (found.where(F.col("named") != F.col("subreddit")).select("subreddit", "named", "post_id").distinct()
            .groupBy("subreddit", "named").agg(F.count("post_id").alias("posts")).where("posts > 0"))


def community_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which communities name which others, and in how many posts."""
    (posts,) = tables(spark, data_dir, "posts")
    return references(posts)


COMMUNITY_REFERENCES_SQL = """
WITH names AS (SELECT DISTINCT subreddit AS named FROM posts WHERE subreddit <> '')
SELECT subreddit, named, count(DISTINCT post_id) AS posts
FROM posts JOIN names ON subreddit <> named AND strpos(body, named) > 0
  AND regexp_matches(body, '(^|[^A-Za-z0-9_])' || regexp_escape(named) || '($|[^A-Za-z0-9_])')
GROUP BY ALL HAVING count(DISTINCT post_id) > 0
"""
