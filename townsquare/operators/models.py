"""Learned reports: likes prediction, tag suggestions, post topics and a
comment volume forecast, built with Spark ML so training and scoring run
as distributed jobs over the clean tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townsquare.operators.analytics import tag_occurrences
from townsquare.session import checkpoint_dir

# Posts published before this instant train the likes model; later ones are scored.
LIKES_SPLIT = dt.datetime(2025, 1, 1)


def _post_features(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Per post: numbers about the post and its author that a model may learn from, and no likes of other posts."""
    authors = users.select(F.col("id").alias("ownerId"), "registerDate", F.col("loc_country").isNotNull().cast("double").alias("author_placed"))
    member_days = F.greatest(F.datediff("publishDate", "registerDate"), F.lit(0)).cast("double")
    return posts.join(authors, "ownerId", "left").select(
        "id", "likes", "publishDate",
        F.coalesce(F.size("tags"), F.lit(0)).cast("double").alias("n_tags"),
        F.col("tags").isNull().cast("double").alias("untagged"),
        F.col("link").isNotNull().cast("double").alias("has_link"),
        F.col("image").isNotNull().cast("double").alias("has_image"),
        F.log1p(F.coalesce(F.length("text"), F.lit(0)).cast("double")).alias("text_length"),
        F.log1p(F.coalesce(member_days, F.lit(0.0))).alias("member_days"),
        F.coalesce("author_placed", F.lit(0.0)).alias("author_placed"))


def likes_model(posts: DataFrame, users: DataFrame, split: dt.datetime = LIKES_SPLIT) -> DataFrame:
    """Predicted likes of posts published on or after ``split``, learned from earlier posts.

    Likes are heavy-tailed, and the error that matters is on ``ln(1 + likes)``.
    A linear regression predicts that from fields of the post and its author;
    its Huber loss keeps a few posts with very many likes from moving it.
    Predictions go back through ``exp(x) - 1``.
    """
    features = _post_features(posts, users)
    at = F.lit(split).cast("timestamp_ntz")
    earlier = features.filter(F.col("likes").isNotNull() & (F.col("publishDate") < at)).withColumn("label", F.log1p(F.col("likes").cast("double")))
    assembler = VectorAssembler(inputCols=features.columns[3:], outputCol="features")
    model = Pipeline(stages=[assembler, LinearRegression(loss="huber", regParam=0.02)]).fit(earlier)
    return model.transform(features.filter(F.col("publishDate") >= at)).select("id", F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_likes"))


def dense_ids(values: DataFrame, column: str, name: str) -> DataFrame:
    """Distinct values of ``column`` numbered 0, 1, 2, ... as integer column ``name``.

    Numbering is distributed (``zipWithIndex`` counts rows per partition, then
    numbers each partition from its offset), so no value list passes through
    the driver.  Values are sorted first and the numbers checkpointed, so that
    training and mapping back see the same ones.
    """
    distinct = values.select(column).filter(F.col(column).isNotNull()).distinct().orderBy(column)
    numbered = distinct.rdd.zipWithIndex().map(lambda pair: (pair[0][0], int(pair[1])))
    checkpoint_dir(values.sparkSession)
    return numbered.toDF(f"{column} string, {name} int").checkpoint()


def tag_suggestions(posts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` tags each author is most likely to use, from implicit-feedback ALS.

    Author-by-tag use counts are the implicit ratings; alternating least
    squares learns author and tag factors, so an author is suggested tags that
    similar authors use.  Ids are indexed to integers for ALS and mapped back.
    """
    uses = (tag_occurrences(posts.filter(F.col("ownerId").isNotNull()).select("ownerId", "tags"), "ownerId")
            .groupBy("ownerId", "tag").agg(F.count(F.lit(1)).cast("float").alias("uses")))
    user_ids = dense_ids(uses, "ownerId", "u")
    tag_ids = dense_ids(uses, "tag", "t")
    indexed = uses.join(user_ids, "ownerId").join(tag_ids, "tag").select("u", "t", "uses")
    als = ALS(userCol="u", itemCol="t", ratingCol="uses", implicitPrefs=True, rank=16, maxIter=10,
              regParam=0.05, alpha=10.0, coldStartStrategy="drop", seed=7)
    model = als.fit(indexed)
    recs = model.recommendForAllUsers(k).select("u", F.posexplode("recommendations").alias("pos", "r"))
    return (recs.select("u", (F.col("pos") + 1).cast("int").alias("rank"), F.col("r.t").alias("t"),
                        F.col("r.rating").cast("double").alias("score"))
            .join(user_ids, "u").join(tag_ids, "t")
            .select(F.col("ownerId").alias("user_id"), "rank", "tag", "score"))


def post_topic_clusters(posts: DataFrame, k: int = 8) -> DataFrame:
    """Topic (0 to ``k`` - 1) of each post, by its tags and caption words.

    Posts are clustered by the direction of their term counts, in which a tag
    counts as much as two words.  All posts and terms take part: terms are
    hashed, so no vocabulary is gathered.  A post without terms is in the topic
    whose centre is nearest to the origin.
    """
    tags = F.transform(F.coalesce("tags", F.array().cast("array<string>")), lambda t: F.concat(F.lit("#"), F.lower(F.trim(t))))
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 1)
    docs = posts.select("id", F.array_compact(F.concat(tags, tags, words)).alias("terms"))
    checkpoint_dir(posts.sparkSession)
    terms = HashingTF(inputCol="terms", outputCol="counts", numFeatures=1 << 16).transform(docs)
    features = Normalizer(inputCol="counts", outputCol="features").transform(terms).select("id", "features").checkpoint()
    model = KMeans(k=k, seed=7, maxIter=20, predictionCol="topic").fit(features)
    return model.transform(features).select("id", "topic")


def comment_volume_forecast(comments: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Daily comment counts forecast for ``horizon_days`` after the last dated comment.

    A linear model of the count on a time trend and day-of-week indicators is
    fitted to the daily series (one row per day, computed by a distributed
    aggregation); future days are generated from the last day and scored.
    Forecasts are clipped at zero.
    """
    daily = (comments.filter(F.col("publishDate").isNotNull())
             .groupBy(F.to_date("publishDate").alias("day")).agg(F.count(F.lit(1)).cast("double").alias("label")))
    bounds = daily.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    first_day = daily.agg(F.min("day")).scalar()

    def featured(df: DataFrame) -> DataFrame:
        out = df.withColumn("t", F.datediff("day", "first_day").cast("double"))
        for d in range(2, 8):
            out = out.withColumn(f"dow{d}", (F.dayofweek("day") == d).cast("double"))
        return out

    cols = ["t"] + [f"dow{d}" for d in range(2, 8)]
    train = featured(daily.withColumn("first_day", first_day))
    future = featured(bounds.select("first_day", F.explode(F.sequence(
        F.date_add("last_day", 1), F.date_add("last_day", horizon_days))).alias("day")))
    assembler = VectorAssembler(inputCols=cols, outputCol="features")
    model = Pipeline(stages=[assembler, LinearRegression(featuresCol="features", labelCol="label",
                                                         regParam=0.1)]).fit(train)
    return model.transform(future).select(
        "day", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_comments"))


#: The quarter whose activity is predicted.
QUARTER_START = dt.datetime(2025, 10, 1)
#: Days before a quarter over which recent activity is counted.
RECENT_DAYS = (30, 91, 365)


def _activity_before(users: DataFrame, activity: DataFrame, start: dt.datetime) -> DataFrame:
    """What is known of each user registered before ``start``: counts of earlier activity, and times since."""
    at = F.lit(start).cast("timestamp_ntz")
    age = F.datediff(at, "publishDate")
    known = activity.filter(F.col("publishDate") < at).groupBy("ownerId").agg(
        F.sum("is_post").alias("posts"), F.count(F.lit(1)).alias("all"), F.min(age).alias("since_last"), F.count_distinct(F.trunc("publishDate", "month")).alias("months"),
        *[F.count(F.when(age <= days, 1)).alias(f"last_{days}") for days in RECENT_DAYS])
    counts = ["posts", "all", "months", *[f"last_{days}" for days in RECENT_DAYS]]
    member_days = F.datediff(at, "registerDate")
    features = [F.log1p(F.coalesce(c, F.lit(0)).cast("double")).alias(c) for c in counts]
    return users.filter(F.col("registerDate") < at).join(known, users["id"] == known["ownerId"], "left").select(
        "id", *features, F.log1p(F.coalesce("since_last", member_days).cast("double")).alias("since_last"),
        F.log1p(member_days.cast("double")).alias("member"), (F.coalesce("all", F.lit(0)) / (member_days + 30)).alias("rate"))


def returning_users(users: DataFrame, posts: DataFrame, comments: DataFrame, start: dt.datetime = QUARTER_START) -> DataFrame:
    """How likely each user registered before ``start`` is to post or comment in the quarter from then on.

    A logistic regression learns from the quarters before: what was known of
    each user at a quarter's start, and whether they were active in it.  Nothing
    published from ``start`` on is read.
    """
    activity = posts.select("ownerId", "publishDate", F.lit(1).alias("is_post")).unionByName(
        comments.select("ownerId", "publishDate", F.lit(0).alias("is_post"))).filter(
        F.col("ownerId").isNotNull() & (F.col("publishDate") < F.lit(start).cast("timestamp_ntz")))
    people = users.select("id", "registerDate")
    checkpoint_dir(users.sparkSession)
    activity, people = activity.checkpoint(), people.checkpoint()

    learned = None
    for back in (1, 2, 3, 4):
        month = start.year * 12 + start.month - 1 - 3 * back
        began, ended = (dt.datetime(m // 12, m % 12 + 1, 1) for m in (month, month + 3))
        active = activity.filter(F.col("publishDate").between(F.lit(began).cast("timestamp_ntz"), F.lit(ended - dt.timedelta(seconds=1)).cast("timestamp_ntz")))
        known = _activity_before(people, activity, began).join(active.select(F.col("ownerId").alias("id"), F.lit(1.0).alias("label")).distinct(), "id", "left").fillna(0.0, ["label"])
        learned = known if learned is None else learned.union(known)
    scored = _activity_before(people, activity, start)
    assembler = VectorAssembler(inputCols=scored.columns[1:], outputCol="features")
    model = Pipeline(stages=[assembler, LogisticRegression(regParam=0.01, standardization=True)]).fit(learned)
    return model.transform(scored).select(F.col("id").alias("user_id"), vector_to_array("probability")[1].alias("score"))
