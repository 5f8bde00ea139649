"""Runnable reports: each takes a session and the folder of landed tables.

Every function reads the landed record tables (``user_records``,
``post_records``, ``comment_records``, ``list_pages``, ``fetch_log``), cleans
what it needs as a lazy plan, and returns the report as a DataFrame.  Nothing
is collected; the caller decides whether to show, write or count it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from townsquare.operators import (
    activity,
    analytics,
    approximate,
    attention,
    dashboard,
    graph,
    history,
    integrity,
    messages,
    models,
    people,
    requests,
    tags,
)
from townsquare.operators import cleaning
from townsquare.plans import refresh
from townsquare.session import scratch_path
from townsquare.sources import pages
from townsquare.streaming import jobs as stream_jobs
from townsquare.sources import tables as t


def _records(spark: SparkSession, d: str) -> dict[str, DataFrame]:
    return {
        t.USER_RECORDS: t.user_records(spark, d),
        t.POST_RECORDS: t.post_records(spark, d),
        t.COMMENT_RECORDS: t.comment_records(spark, d),
    }


# Cleaning -------------------------------------------------------------------

def clean_users(spark: SparkSession, d: str) -> DataFrame:
    return t.clean_users(spark, d)


def clean_posts(spark: SparkSession, d: str) -> DataFrame:
    return t.clean_posts(spark, d)


def clean_comments(spark: SparkSession, d: str) -> DataFrame:
    return t.clean_comments(spark, d)


# Questions of the original analysis ------------------------------------------

def daily_new_users(spark: SparkSession, d: str) -> DataFrame:
    return analytics.daily_new_users(t.clean_users(spark, d))


def avg_comment_gap(spark: SparkSession, d: str) -> DataFrame:
    return analytics.avg_comment_gap(t.clean_users(spark, d), t.clean_comments(spark, d))


def avg_time_to_first_comment(spark: SparkSession, d: str) -> DataFrame:
    return analytics.avg_time_to_first_comment(t.clean_users(spark, d), t.clean_comments(spark, d))


def city_daily_posts(spark: SparkSession, d: str) -> DataFrame:
    return analytics.city_daily_posts(t.clean_users(spark, d), t.clean_posts(spark, d)).select(
        "city", "day", "posts")


def city_peak_daily_posts(spark: SparkSession, d: str) -> DataFrame:
    return analytics.city_peak_daily_posts(t.clean_users(spark, d), t.clean_posts(spark, d))


def tag_frequency_slots(spark: SparkSession, d: str) -> DataFrame:
    return analytics.tag_frequency_slots(t.clean_posts(spark, d))


def tag_frequency(spark: SparkSession, d: str) -> DataFrame:
    return analytics.tag_frequency(t.clean_posts(spark, d))


def top_tags(spark: SparkSession, d: str) -> DataFrame:
    return analytics.top_tags(t.clean_posts(spark, d))


def tags_json_text(spark: SparkSession, d: str) -> DataFrame:
    return analytics.tags_json_text(t.clean_posts(spark, d))


# Activity ---------------------------------------------------------------------

def comments_per_post(spark: SparkSession, d: str) -> DataFrame:
    return activity.comments_per_post(t.clean_posts(spark, d), t.clean_comments(spark, d))


def top_commented_posts(spark: SparkSession, d: str) -> DataFrame:
    return activity.top_commented_posts(t.clean_posts(spark, d), t.clean_comments(spark, d))


def user_activity_summary(spark: SparkSession, d: str) -> DataFrame:
    return activity.user_activity_summary(t.clean_users(spark, d), t.clean_posts(spark, d),
                                          t.clean_comments(spark, d))


def daily_active_users(spark: SparkSession, d: str) -> DataFrame:
    return activity.daily_active_users(t.clean_posts(spark, d), t.clean_comments(spark, d))


def hourly_activity_heatmap(spark: SparkSession, d: str) -> DataFrame:
    return activity.hourly_activity_heatmap(t.clean_posts(spark, d), t.clean_comments(spark, d))


def post_first_response(spark: SparkSession, d: str) -> DataFrame:
    return activity.post_first_response(t.clean_posts(spark, d), t.clean_comments(spark, d))


def time_to_first_post(spark: SparkSession, d: str) -> DataFrame:
    return activity.time_to_first_post(t.clean_users(spark, d), t.clean_posts(spark, d))


def registration_cumulative(spark: SparkSession, d: str) -> DataFrame:
    return activity.registration_cumulative(t.clean_users(spark, d))


def post_likes_rank_daily(spark: SparkSession, d: str) -> DataFrame:
    return activity.post_likes_rank_daily(t.clean_posts(spark, d))


def comment_sessions(spark: SparkSession, d: str) -> DataFrame:
    return messages.comment_sessions(t.clean_comments(spark, d))


def retention_cohorts(spark: SparkSession, d: str) -> DataFrame:
    return people.retention_cohorts(t.clean_users(spark, d), t.clean_posts(spark, d), t.clean_comments(spark, d))


# Sketches -----------------------------------------------------------------------

def approx_distinct_commenters_daily(spark: SparkSession, d: str) -> DataFrame:
    return approximate.approx_distinct_commenters_daily(t.clean_comments(spark, d))


def approx_distinct_commenters_per_post(spark: SparkSession, d: str) -> DataFrame:
    return approximate.approx_distinct_commenters_per_post(t.clean_comments(spark, d))


def approx_likes_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return approximate.approx_likes_quantiles(t.clean_posts(spark, d))


def frequent_tags_monthly(spark: SparkSession, d: str) -> DataFrame:
    return tags.frequent_tags_monthly(t.clean_posts(spark, d))


# Tags ---------------------------------------------------------------------------

def tag_daily_counts(spark: SparkSession, d: str) -> DataFrame:
    return tags.tag_daily_counts(t.clean_posts(spark, d))


def trending_tags_7d(spark: SparkSession, d: str) -> DataFrame:
    return tags.trending_tags_7d(t.clean_posts(spark, d))


def tag_cooccurrence(spark: SparkSession, d: str) -> DataFrame:
    return tags.tag_cooccurrence(t.clean_posts(spark, d))


def avg_likes_by_tag(spark: SparkSession, d: str) -> DataFrame:
    return tags.avg_likes_by_tag(t.clean_posts(spark, d))


def tag_itemsets(spark: SparkSession, d: str) -> DataFrame:
    return tags.tag_itemsets(t.clean_posts(spark, d))


# Request log ----------------------------------------------------------------------

def request_summary(spark: SparkSession, d: str) -> DataFrame:
    return requests.request_summary(t.fetch_log(spark, d))


def latency_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return requests.latency_quantiles(t.fetch_log(spark, d))


def page_gaps(spark: SparkSession, d: str) -> DataFrame:
    return requests.page_gaps(t.fetch_log(spark, d))


def detail_coverage(spark: SparkSession, d: str) -> DataFrame:
    return requests.detail_coverage(t.fetch_log(spark, d))


def run_throughput(spark: SparkSession, d: str) -> DataFrame:
    return requests.run_throughput(t.fetch_log(spark, d))


def resume_point(spark: SparkSession, d: str) -> DataFrame:
    return requests.resume_point(t.fetch_log(spark, d))


# Landed list pages ------------------------------------------------------------------

def decode_list_pages(spark: SparkSession, d: str) -> DataFrame:
    """Decoded comment records of the landed list pages, stored as a table and read back."""
    return refresh.land_list_pages(spark, d)


def sync_change_summary(spark: SparkSession, d: str) -> DataFrame:
    decoded = pages.decode_list_pages(t.list_pages(spark, d), strict=True, keep_order_columns=True)
    return refresh.sync_change_summary(t.clean_comments(spark, d), decoded)


# Published tables -------------------------------------------------------------------

def full_refresh(spark: SparkSession, d: str) -> DataFrame:
    return refresh.full_refresh(spark, d)


def merge_synced_comments(spark: SparkSession, d: str) -> DataFrame:
    return refresh.merge_synced_comments(spark, d)


def comments_monthly_export(spark: SparkSession, d: str) -> DataFrame:
    return refresh.comments_monthly_export(spark, d)


def landing_page_audit(spark: SparkSession, d: str) -> DataFrame:
    return pages.landing_page_audit(t.list_pages(spark, d))


# Data checks ----------------------------------------------------------------------

def primary_key_check(spark: SparkSession, d: str) -> DataFrame:
    return integrity.primary_key_check(_records(spark, d))


def owner_foreign_key_check(spark: SparkSession, d: str) -> DataFrame:
    return integrity.owner_foreign_key_check(t.clean_users(spark, d), t.clean_posts(spark, d),
                                             t.clean_comments(spark, d))


def orphan_comment_posts(spark: SparkSession, d: str) -> DataFrame:
    return integrity.orphan_comment_posts(t.clean_posts(spark, d), t.clean_comments(spark, d))


def conform_violations(spark: SparkSession, d: str) -> DataFrame:
    return integrity.conform_violations(t.clean_users(spark, d), t.clean_posts(spark, d), t.clean_comments(spark, d))


def timestamp_parse_rejects(spark: SparkSession, d: str) -> DataFrame:
    return integrity.timestamp_parse_rejects(_records(spark, d))


def column_null_profile(spark: SparkSession, d: str) -> DataFrame:
    return integrity.column_null_profile(_records(spark, d))


def copy_conflicts(spark: SparkSession, d: str) -> DataFrame:
    return integrity.copy_conflicts(_records(spark, d))


def owner_snapshot_mismatch(spark: SparkSession, d: str) -> DataFrame:
    return integrity.owner_snapshot_mismatch(
        t.clean_users(spark, d), cleaning.kept_posts(t.post_records(spark, d)),
        cleaning.kept_comments(t.comment_records(spark, d)))


def early_comments(spark: SparkSession, d: str) -> DataFrame:
    return integrity.early_comments(t.clean_users(spark, d), t.clean_posts(spark, d), t.clean_comments(spark, d))


def late_arrivals(spark: SparkSession, d: str) -> DataFrame:
    return integrity.late_arrivals(t.comment_records(spark, d))


def refresh_audit(spark: SparkSession, d: str) -> DataFrame:
    return refresh.refresh_audit(*_records(spark, d).values())


# Users ------------------------------------------------------------------------------

def user_history(spark: SparkSession, d: str) -> DataFrame:
    return history.record_versions(t.user_records(spark, d))


def activity_dashboard(spark: SparkSession, d: str) -> DataFrame:
    return dashboard.activity_dashboard(t.clean_users(spark, d), t.clean_posts(spark, d), t.clean_comments(spark, d))


def comment_bursts(spark: SparkSession, d: str) -> DataFrame:
    return attention.comment_bursts(t.clean_posts(spark, d), t.clean_comments(spark, d))


def user_feeds(spark: SparkSession, d: str) -> DataFrame:
    return attention.user_feeds(t.clean_posts(spark, d), t.clean_comments(spark, d))


def possible_duplicate_users(spark: SparkSession, d: str) -> DataFrame:
    return people.possible_duplicate_users(t.clean_users(spark, d))


def invalid_emails(spark: SparkSession, d: str) -> DataFrame:
    return people.invalid_emails(t.clean_users(spark, d))


def users_by_country(spark: SparkSession, d: str) -> DataFrame:
    return people.users_by_country(t.clean_users(spark, d))


def city_name_variants(spark: SparkSession, d: str) -> DataFrame:
    return people.city_name_variants(t.clean_users(spark, d))


def user_age_bands(spark: SparkSession, d: str) -> DataFrame:
    return people.user_age_bands(t.clean_users(spark, d))


# Messages ---------------------------------------------------------------------------

def copy_paste_messages(spark: SparkSession, d: str) -> DataFrame:
    return messages.copy_paste_messages(t.clean_comments(spark, d))


def near_duplicate_messages(spark: SparkSession, d: str) -> DataFrame:
    return messages.near_duplicate_messages(t.clean_comments(spark, d))


def self_comments(spark: SparkSession, d: str) -> DataFrame:
    return messages.self_comments(t.clean_posts(spark, d), t.clean_comments(spark, d))


# Interaction graph ------------------------------------------------------------------

def interaction_edges(spark: SparkSession, d: str) -> DataFrame:
    return graph.interaction_edges(t.clean_posts(spark, d), t.clean_comments(spark, d))


def mutual_pairs(spark: SparkSession, d: str) -> DataFrame:
    return graph.mutual_pairs(interaction_edges(spark, d))


def author_pagerank(spark: SparkSession, d: str) -> DataFrame:
    return graph.author_pagerank(interaction_edges(spark, d))


def interaction_components(spark: SparkSession, d: str) -> DataFrame:
    return graph.interaction_components(interaction_edges(spark, d))


# Streams ---------------------------------------------------------------------------
# Each call replays the landed table as a stream into a fresh run folder under
# the shared checkpoint folder, runs it to the end and reads the output back.

def _stream_run(spark: SparkSession, name: str) -> tuple[str, str]:
    run = scratch_path(spark, f"streams/{name}-{uuid.uuid4().hex}")
    return f"{run}/output", f"{run}/checkpoint"


def _landed_stream(spark: SparkSession, d: str, table: str) -> DataFrame:
    # A stream's path must be a folder or a pattern, and a table may be one file: hence the brackets.
    return stream_jobs.record_stream(spark, f"{d}/{table}.parque[t]", t.read_table(spark, d, table).schema, "*")


def stream_dedup_comments(spark: SparkSession, d: str) -> DataFrame:
    output, checkpoint = _stream_run(spark, "dedup_comments")
    records = _landed_stream(spark, d, t.COMMENT_RECORDS)
    stream_jobs.dedup_comments(records, output, checkpoint).awaitTermination()
    return stream_jobs.appended(spark, output, records.schema)


def stream_comment_counts_per_post(spark: SparkSession, d: str) -> DataFrame:
    output, checkpoint = _stream_run(spark, "comment_counts_per_post")
    stream_jobs.comment_counts_per_post(
        _landed_stream(spark, d, t.COMMENT_RECORDS), output, checkpoint).awaitTermination()
    return stream_jobs.current_comment_counts(spark, output)


def stream_daily_new_users(spark: SparkSession, d: str) -> DataFrame:
    output, checkpoint = _stream_run(spark, "daily_new_users")
    stream_jobs.daily_new_users(_landed_stream(spark, d, t.USER_RECORDS), output, checkpoint).awaitTermination()
    return stream_jobs.current_daily_new_users(spark, output)


def stream_notifications(spark: SparkSession, d: str) -> DataFrame:
    output, checkpoint = _stream_run(spark, "notifications")
    stream_jobs.notifications(_landed_stream(spark, d, t.POST_RECORDS), _landed_stream(spark, d, t.COMMENT_RECORDS), output, checkpoint).awaitTermination()
    return spark.read.schema("comment_id string, post_id string, recipient string, sender string, message string, publishDate timestamp_ntz").parquet(output)


def stream_hourly_comments_watermark(spark: SparkSession, d: str) -> DataFrame:
    output, checkpoint = _stream_run(spark, "hourly_comments")
    stream_jobs.hourly_comments(
        _landed_stream(spark, d, t.COMMENT_RECORDS), output, checkpoint).awaitTermination()
    return spark.read.schema("hour_start timestamp_ntz, hour_end timestamp_ntz, comments bigint").parquet(output)


def stream_page_ingest(spark: SparkSession, d: str) -> DataFrame:
    output, checkpoint = _stream_run(spark, "page_ingest")
    stream_jobs.page_ingest(_landed_stream(spark, d, t.LIST_PAGES), output, checkpoint).awaitTermination()
    return stream_jobs.ingested_records(spark, output)


# Learned reports ---------------------------------------------------------------------

def likes_model(spark: SparkSession, d: str) -> DataFrame:
    return models.likes_model(t.clean_posts(spark, d), t.clean_users(spark, d))


def tag_suggestions(spark: SparkSession, d: str) -> DataFrame:
    return models.tag_suggestions(t.clean_posts(spark, d))


def post_topic_clusters(spark: SparkSession, d: str) -> DataFrame:
    return models.post_topic_clusters(t.clean_posts(spark, d))


def comment_volume_forecast(spark: SparkSession, d: str) -> DataFrame:
    return models.comment_volume_forecast(t.clean_comments(spark, d))


def returning_users(spark: SparkSession, d: str) -> DataFrame:
    return models.returning_users(t.clean_users(spark, d), t.clean_posts(spark, d), t.clean_comments(spark, d))
