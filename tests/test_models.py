"""Learned reports: held-out accuracy for likes, sanity of the others."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from townsquare.operators import models
from townsquare.plans import reports
from townsquare.sources import tables as t


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_likes_model_beats_training_median(spark, scale):
    folder = tables_dir(scale)
    predicted = reports.likes_model(spark, folder)
    posts = t.clean_posts(spark, folder)
    train = posts.filter(F.col("likes").isNotNull() & (F.col("publishDate") < F.lit(models.LIKES_SPLIT)))
    median = train.agg(F.percentile("likes", 0.5)).first()[0]
    scored = posts.filter(F.col("publishDate") >= F.lit(models.LIKES_SPLIT))
    assert predicted.count() == scored.count()
    assert predicted.filter(F.col("predicted_likes") < 0).count() == 0
    truth = scored.filter(F.col("likes").isNotNull()).select("id", F.log1p("likes").alias("y"))
    errors = truth.join(predicted, "id").agg(
        F.avg(F.abs(F.log1p("predicted_likes") - F.col("y"))).alias("model"),
        F.avg(F.abs(F.lit(float(median)).cast("double").alias("m") * 0 + F.log1p(F.lit(float(median)))
                    - F.col("y"))).alias("baseline"),
    ).first()
    assert errors["model"] <= 0.9 * errors["baseline"], errors


def test_returning_users_are_told_from_others_by_earlier_activity_alone(spark):
    folder = tables_dir("sf0.01")
    users, posts, comments = t.clean_users(spark, folder), t.clean_posts(spark, folder), t.clean_comments(spark, folder)
    scores = {r.user_id: r.score for r in reports.returning_users(spark, folder).collect()}
    began, ended = (F.lit(d).cast("timestamp_ntz") for d in (models.QUARTER_START, dt.datetime(2026, 1, 1)))
    assert set(scores) == {r.id for r in users.filter(F.col("registerDate") < began).select("id").collect()}
    active = posts.select("ownerId", "publishDate").union(comments.select("ownerId", "publishDate")).filter((F.col("publishDate") >= began) & (F.col("publishDate") < ended))
    back = {r.ownerId for r in active.select("ownerId").distinct().collect()}
    returned, gone = ([s for u, s in scores.items() if (u in back) == side] for side in (True, False))
    assert min(len(returned), len(gone)) >= 50
    won = sum((a > b) + (a == b) / 2 for a in returned for b in gone)
    assert won / (len(returned) * len(gone)) >= 0.65
    # Without what happened from the quarter's start on, every score is the same.
    before = [df.filter(F.col("publishDate") < began) for df in (posts, comments)]
    again = {r.user_id: r.score for r in models.returning_users(users, *before).collect()}
    assert again == pytest.approx(scores, abs=1e-6)


def test_forecast_covers_following_days(spark):
    folder = tables_dir("odd")
    forecast = reports.comment_volume_forecast(spark, folder).collect()
    last = t.clean_comments(spark, folder).agg(F.max(F.to_date("publishDate"))).first()[0]
    assert [r["day"] for r in forecast] == [last + dt.timedelta(days=i) for i in range(1, 29)]
    assert all(r["predicted_comments"] >= 0 for r in forecast)


def test_topics_cover_every_post(spark):
    folder = tables_dir("odd")
    topics = reports.post_topic_clusters(spark, folder)
    posts = t.clean_posts(spark, folder)
    assert topics.count() == posts.count()
    sizes = {r["topic"]: r["count"] for r in topics.groupBy("topic").count().collect()}
    assert set(sizes) == set(range(8)) and max(sizes.values()) < posts.count() / 2

    # Posts that share a tag are in one topic more often than any two posts are.
    tagged = posts.join(topics, "id").select("id", "topic", F.explode("tags").alias("tag")).distinct()

    def pairs(*keys):
        return tagged.groupBy(*keys).count().agg(F.sum(F.expr("count * (count - 1)"))).first()[0]

    chance = sum(n * n for n in sizes.values()) / posts.count() ** 2
    assert pairs("tag", "topic") / pairs("tag") > 1.5 * chance


def test_tag_suggestions_rank_known_tags(spark):
    folder = tables_dir("odd")
    suggestions = reports.tag_suggestions(spark, folder)
    rows = suggestions.collect()
    assert rows
    assert {r["rank"] for r in rows} <= {1, 2, 3, 4, 5}
    per_user = suggestions.groupBy("user_id").agg(F.countDistinct("tag").alias("n"), F.count("*").alias("c"))
    assert per_user.filter(F.col("n") != F.col("c")).count() == 0
