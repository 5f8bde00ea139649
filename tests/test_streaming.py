"""Streams give the batch answer whatever the batching, and survive a restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, tables_dir
from townsquare.operators import analytics
from townsquare.plans import reports
from townsquare.sources import tables as t


def test_daily_new_users_match_batch(spark):
    folder = tables_dir("odd")
    assert_same_rows(reports.stream_daily_new_users(spark, folder), analytics.DAILY_NEW_USERS_SQL, duck(folder))


def test_page_ingest_matches_batch_decode(spark):
    folder = tables_dir("odd")
    streamed = sorted(map(tuple, reports.stream_page_ingest(spark, folder).collect()))
    batch = sorted(map(tuple, reports.decode_list_pages(spark, folder).collect()))
    assert streamed == batch


def _arrivals(spark, folder, table, parts, key="seq"):
    """A table's records in files by ranges of ``key``, as functions that let one more file arrive in a new landing folder."""
    landing = tempfile.mkdtemp(prefix="landing-")
    records = t.read_table(spark, folder, table)
    order = F.ntile(parts).over(Window.orderBy(key))
    records.withColumn("_part", order).repartition(parts, "_part").write.partitionBy("_part").parquet(os.path.join(landing, "all"))

    def arrive(part):
        spark.read.schema(records.schema).parquet(os.path.join(landing, "all", f"_part={part}")).coalesce(1).write.mode("append").parquet(os.path.join(landing, "in"))

    os.makedirs(os.path.join(landing, "in"))
    return os.path.join(landing, "in"), records.schema, arrive


def _land_in_parts(spark, folder: str, parts: int) -> str:
    """Split the landed comment records into ``parts`` files by seq range, landed one by one."""
    landing = tempfile.mkdtemp(prefix="landing-")
    records = t.comment_records(spark, folder)
    bounds = records.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        part = records
        if edges[i] is not None:
            part = part.filter(records.seq > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(records.seq <= edges[i + 1])
        part.coalesce(1).write.parquet(os.path.join(landing, f"part-{i}"))
    return landing


def test_hourly_comments_of_a_table_in_several_files(spark):
    # Made-up comments, two an hour; the last one closes the hours up to seven.
    rows = [(f"c{hour}-{n}", f"2024-05-01T{hour:02}:{n}0:00.000Z") for hour in range(10) for n in (1, 3)]
    landed = tempfile.mkdtemp(prefix="landed-")
    spark.createDataFrame(rows, "id string, publishDate string").repartition(3).write.parquet(f"{landed}/{t.COMMENT_RECORDS}.parquet")
    found = sorted((r.hour_start.hour, r.comments) for r in reports.stream_hourly_comments_watermark(spark, landed).collect())
    assert found == [(hour, 2) for hour in range(7)]
