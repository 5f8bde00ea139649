"""Reports over the bulk fetch's request log.

The log has one row per HTTP request.  Listing progress is judged per fetch
job and entity over all of the job's runs: a page is done when any request for
it answered 200, and the end page is the lowest done page whose answer listed
no records.  Page ranges are processed in fixed-size blocks so that no task
ever holds a whole listing, however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_BLOCK = 4096


def _failed(status: Column) -> Column:
    return status.isNull() | (status == 429) | (status >= 500)


def request_summary(log: DataFrame) -> DataFrame:
    """Requests, retries, failures, not-found answers and records per run, entity and kind."""
    return log.groupBy("run_id", "entity", "kind").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("attempt") > 1, 1)).alias("retries"),
        F.count(F.when(_failed(F.col("status")), 1)).alias("failed"),
        F.count(F.when(F.col("status") == 404, 1)).alias("not_found"),
        F.coalesce(F.sum(F.col("n_records").cast("bigint")), F.lit(0)).alias("records"),
    )


def latency_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate latency quantiles per entity and kind (relative rank error 1/accuracy)."""
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        log.filter(F.col("elapsed_ms").isNotNull())
        .groupBy("entity", "kind")
        .agg(F.count(F.lit(1)).alias("requests"), q.alias("q"))
        .select("entity", "kind", "requests", F.col("q")[0].cast("int").alias("p50"),
                F.col("q")[1].cast("int").alias("p95"), F.col("q")[2].cast("int").alias("p99"))
    )


def run_throughput(log: DataFrame) -> DataFrame:
    """Requests, successful requests and records per run and minute."""
    return log.groupBy("run_id", F.date_trunc("minute", "started_at").cast("timestamp_ntz").alias("minute")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status") == 200, 1)).alias("ok"),
        F.coalesce(F.sum(F.col("n_records").cast("bigint")), F.lit(0)).alias("records"),
    )


def detail_coverage(log: DataFrame) -> DataFrame:
    """Detail items never answered with 200: attempts and the latest status."""
    latest = F.max_by(F.col("status"), F.struct("started_at", "request_id"))
    return (
        log.filter((F.col("kind") == "detail") & F.col("item_id").isNotNull())
        .groupBy("entity", "item_id")
        .agg(F.count(F.lit(1)).alias("attempts"), F.count(F.when(F.col("status") == 200, 1)).alias("_ok"),
             latest.alias("last_status"))
        .filter(F.col("_ok") == 0)
        .select("entity", "item_id", "attempts", F.col("last_status").cast("int").alias("last_status"))
    )


def done_pages(log: DataFrame) -> DataFrame:
    """One row per done list page: (job_id, entity, page, n_records, page_limit) of its latest 200 answer."""
    answer = F.max_by(F.struct("n_records", "page_limit"), F.struct("started_at", "request_id"))
    return (
        log.filter((F.col("kind") == "list") & (F.col("status") == 200) & F.col("page").isNotNull())
        .groupBy("job_id", "entity", "page")
        .agg(answer.alias("a"))
        .select("job_id", "entity", "page", "a.n_records", "a.page_limit")
    )


def listing_bounds(log: DataFrame, done: DataFrame) -> DataFrame:
    """Per job and entity: end page (NULL if none), highest requested page, done count."""
    requested = (
        log.filter(F.col("kind") == "list")
        .groupBy("job_id", "entity")
        .agg(F.max("page").alias("max_requested"))
    )
    ends = done.groupBy("job_id", "entity").agg(
        F.min(F.when(F.col("n_records") == 0, F.col("page"))).alias("end_page"),
        F.count(F.lit(1)).alias("pages_done"),
    )
    return requested.join(ends, ["job_id", "entity"], "left")


def missing_pages(log: DataFrame) -> DataFrame:
    """(job_id, entity, page) of every page from 0 to the listing's upper page that is not done.

    The upper page is the end page, or the highest requested page without one.
    The range is cut into blocks of ``PAGE_BLOCK`` pages; each block compares
    its own pages with the done pages that fall into it.
    """
    done = done_pages(log)
    bounds = listing_bounds(log, done).withColumn(
        "upper", F.coalesce("end_page", "max_requested")).filter(F.col("upper").isNotNull())
    blocks = bounds.select(
        "job_id", "entity", "upper",
        F.explode(F.sequence(F.lit(0), F.floor(F.col("upper") / PAGE_BLOCK))).alias("block"),
    )
    done_by_block = done.groupBy("job_id", "entity", F.floor(F.col("page") / PAGE_BLOCK).alias("block")).agg(
        F.collect_list("page").alias("done"))
    return (
        blocks.join(done_by_block, ["job_id", "entity", "block"], "left")
        .select("job_id", "entity", F.explode(F.filter(
            F.sequence(F.col("block") * PAGE_BLOCK, F.least(F.col("upper"), F.col("block") * PAGE_BLOCK + PAGE_BLOCK - 1)),
            lambda p: ~F.coalesce(F.array_contains(F.col("done"), p), F.lit(False)),
        )).alias("page"))
        .select("job_id", "entity", F.col("page").cast("int").alias("page"))
    )


def page_gaps(log: DataFrame) -> DataFrame:
    """Missing pages, and short pages before the end of a listing."""
    done = done_pages(log)
    bounds = listing_bounds(log, done).select("job_id", "entity", "end_page")
    short = (
        done.join(bounds, ["job_id", "entity"], "inner")
        .filter(F.col("end_page").isNotNull() & (F.col("page") < F.col("end_page") - 1)
                & (F.col("n_records") < F.col("page_limit")))
        .select("job_id", "entity", F.col("page").cast("int").alias("page"), F.lit("short").alias("problem"))
    )
    missing = missing_pages(log).withColumn("problem", F.lit("missing"))
    return missing.unionByName(short)


def resume_point(log: DataFrame) -> DataFrame:
    """How far each job's listing got, and the page to request next.

    The next page is the smallest page that is not done: 0 when page 0 is not
    done, else the smallest ``p + 1`` whose page is not done, found with an
    anti join of the done pages against themselves shifted by one.
    """
    done = done_pages(log)
    bounds = listing_bounds(log, done)
    keys = done.select("job_id", "entity", "page")
    after_done = keys.select("job_id", "entity", (F.col("page") + 1).alias("page")).join(
        keys, ["job_id", "entity", "page"], "left_anti")
    has_zero = keys.filter(F.col("page") == 0).select("job_id", "entity", F.lit(True).alias("_zero"))
    first_gap = after_done.groupBy("job_id", "entity").agg(F.min("page").alias("_gap"))
    out = (
        bounds.join(has_zero, ["job_id", "entity"], "left")
        .join(first_gap, ["job_id", "entity"], "left")
        .withColumn("_next", F.when(F.col("_zero").isNull(), F.lit(0)).otherwise(F.col("_gap")))
    )
    complete = F.col("end_page").isNotNull() & (F.col("_next") >= F.col("end_page"))
    return out.select(
        "job_id", "entity",
        F.coalesce(F.col("pages_done"), F.lit(0)).cast("bigint").alias("pages_done"),
        F.coalesce(complete, F.lit(False)).alias("complete"),
        F.when(complete, F.lit(None)).otherwise(F.col("_next")).cast("int").alias("next_page"),
    )


# Reference SQL (DuckDB, over the landed tables as views of the same names)
# stating what the reports above return; the tests compare the jobs with it.

REQUEST_SUMMARY_SQL = """
SELECT run_id, entity, kind, count(*) AS requests, count(*) FILTER (WHERE attempt > 1) AS retries,
       count(*) FILTER (WHERE status IS NULL OR status = 429 OR status >= 500) AS failed,
       count(*) FILTER (WHERE status = 404) AS not_found, CAST(coalesce(sum(n_records), 0) AS BIGINT) AS records
FROM fetch_log GROUP BY 1, 2, 3
"""

DETAIL_COVERAGE_SQL = """
SELECT entity, item_id, count(*) AS attempts,
       CAST(first(status ORDER BY started_at DESC, request_id DESC) AS INTEGER) AS last_status
FROM fetch_log WHERE kind = 'detail' AND item_id IS NOT NULL
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE status = 200) = 0
"""

RUN_THROUGHPUT_SQL = """
SELECT run_id, date_trunc('minute', started_at) AS minute, count(*) AS requests,
       count(*) FILTER (WHERE status = 200) AS ok, CAST(coalesce(sum(n_records), 0) AS BIGINT) AS records
FROM fetch_log GROUP BY 1, 2
"""

RESUME_POINT_SQL = """
WITH l AS (SELECT * FROM fetch_log WHERE kind = 'list'),
keys AS (SELECT DISTINCT job_id, entity FROM l),
done AS (SELECT job_id, entity, page, arg_max(n_records, (started_at, request_id)) AS n
         FROM l WHERE status = 200 AND page IS NOT NULL GROUP BY 1, 2, 3),
ends AS (SELECT job_id, entity, min(page) FILTER (WHERE n = 0) AS end_page, count(*) AS pages_done
         FROM done GROUP BY 1, 2),
gaps AS (SELECT k.job_id, k.entity,
                CASE WHEN NOT EXISTS (SELECT 1 FROM done d WHERE d.job_id = k.job_id AND d.entity = k.entity
                                      AND d.page = 0) THEN 0
                     ELSE (SELECT min(d.page + 1) FROM done d WHERE d.job_id = k.job_id AND d.entity = k.entity
                           AND NOT EXISTS (SELECT 1 FROM done e WHERE e.job_id = d.job_id
                                           AND e.entity = d.entity AND e.page = d.page + 1)) END AS first_gap
         FROM keys k)
SELECT k.job_id, k.entity, coalesce(e.pages_done, 0) AS pages_done,
       coalesce(e.end_page IS NOT NULL AND g.first_gap >= e.end_page, false) AS complete,
       CASE WHEN e.end_page IS NOT NULL AND g.first_gap >= e.end_page THEN NULL
            ELSE CAST(g.first_gap AS INTEGER) END AS next_page
FROM keys k LEFT JOIN ends e USING (job_id, entity) LEFT JOIN gaps g USING (job_id, entity)
"""
