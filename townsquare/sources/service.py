"""Fetching users, posts and comments from the paginated HTTP service.

A listing is asked for page by page until an empty page ends it; users and
posts are then asked for one by one, since their list records are incomplete.
Requests are rows, so Spark spreads them over its tasks.  What answers them is
passed in: :func:`over_http` calls a service, :func:`from_recording` looks
answers up in a table of recorded ones.

Answers are stored as they come, round by round, and what to ask for next is
found from the stored ones.  So a fetch that is stopped goes on where it was,
and asks for nothing twice.

An answer is *usable* when its status is 200 and its body is a JSON object that
holds a ``data`` array (lists) or the requested ``id`` (details).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from townsquare.session import scratch_path, scratch_table
from townsquare.sources.pages import MissingPages

#: Entities of the service and the length of their list pages.
PAGE_LIMITS = {"user": 10, "post": 20, "comment": 20}
#: Entities whose records are also asked for by id.
DETAILED = ("user", "post")
#: Pages of each listing that are asked for at first; later rounds ask for half as many as are known.
FIRST_PAGES = 32

#: Answers requests (service, path): returns service, path, the number of ``requests`` made, and ``answer_id`` and ``body``
#: of the usable answer, NULL without one.  Paths that nothing is recorded for may be absent.
Answer = Callable[[DataFrame], DataFrame]

#: Stored answers.  ``records`` is the number of records of a usable page, ``ids`` are the ids it lists.
STORED = ("service string, entity string, page int, id string, path string, requests bigint, answer_id bigint, body string, "
          "records int, ids array<string>")

_OWNER = "struct<id:string>"
USER_FIELDS = {
    **dict.fromkeys(("id", "title", "firstName", "lastName", "email", "picture", "dateOfBirth", "registerDate", "updatedDate", "phone"), "string"),
    "location": "struct<street:string,city:string,state:string,country:string,timezone:string>",
}
POST_FIELDS = {**dict.fromkeys(("id", "text", "image", "link", "publishDate"), "string"),
               "likes": "bigint", "tags": "array<string>", "owner": _OWNER}
COMMENT_FIELDS = {**dict.fromkeys(("id", "message", "post", "publishDate"), "string"), "owner": _OWNER}


def is_usable(path: Column, status: Column, body: Column) -> Column:
    """Whether an answer is usable; never NULL."""
    content = F.when(status == 200, F.try_parse_json(body))
    whole = F.when(path.contains("/?page="), F.try_variant_get(content, "$.data", "array<variant>").isNotNull()).otherwise(
        F.try_variant_get(content, "$.id", "string") == F.element_at(F.split(path, "/", 3), -1))
    return F.coalesce(whole, F.lit(False))


def from_recording(answers: DataFrame) -> Answer:
    """Answer from recorded answers (recording_id, path, attempt, answer_id, status, body).

    Like a client that repeats a request until it succeeds or hears that there
    is nothing, it takes attempts in order; a path may have been asked for
    again later.
    """
    recorded = answers.select(F.col("recording_id").alias("service"), "path", "attempt", "answer_id", "status", "body")

    def answer(requests: DataFrame) -> DataFrame:
        in_order = Window.partitionBy("service", "path").orderBy("attempt", "answer_id")
        tried = recorded.join(requests, ["service", "path"], "left_semi").withColumn("n", F.row_number().over(in_order)).withColumn(
            "usable", is_usable(F.col("path"), F.col("status"), F.col("body")))
        last = F.min_by(F.struct("n", F.when(F.col("usable"), F.struct("answer_id", "body")).alias("found")), F.when(F.col("usable") | (F.col("status") == 404), F.col("n")))
        return tried.groupBy("service", "path").agg(last.alias("last"), F.max("n").alias("all")).select(
            "service", "path", F.coalesce("last.n", "all").cast("bigint").alias("requests"), "last.found.answer_id", "last.found.body")

    return answer


def over_http(get: Callable[[str, str], tuple[int, str]], tasks: int, attempts: int = 4) -> Answer:
    """Answer by ``get(service, path)``, which returns a status and a body, from ``tasks`` tasks at a time.

    A request is repeated up to ``attempts`` times while its status is neither 200 nor 404.
    """

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            answers = []
            for service, path in zip(batch["service"], batch["path"]):
                for n in range(1, attempts + 1):
                    status, body = get(service, path)
                    if status in (200, 404):
                        break
                answers.append((service, path, n, status, body))
            yield pd.DataFrame(answers, columns=["service", "path", "requests", "status", "body"])

    def answer(requests: DataFrame) -> DataFrame:
        asked = requests.repartition(tasks, "path").mapInPandas(ask, "service string, path string, requests bigint, status int, body string")
        usable = is_usable(F.col("path"), F.col("status"), F.col("body"))
        return asked.select("service", "path", "requests", F.lit(None).cast("bigint").alias("answer_id"), F.when(usable, F.col("body")).alias("body"))

    return answer


def _listings(stored: DataFrame) -> DataFrame:
    """Per listing: how many pages have been asked for, and ``end``, the first page that is empty or unknown to the service.

    Stored, so that Spark knows how few listings there are and need not gather all answers of a listing in one task to find its end.
    """
    ends = F.min(F.when((F.col("records") == 0) | (F.col("requests") == 0), F.col("page")))
    listings = stored.filter(F.col("page").isNotNull()).groupBy("service", "entity").agg((F.max("page") + 1).alias("known"), ends.alias("end"))
    return scratch_table(stored.sparkSession, "listings", listings)


def _open_requests(services: DataFrame, stored: DataFrame) -> DataFrame:
    """What to ask ``services``, each one row, for next: pages after the known ones of listings without an end, and details of listed ids."""
    limits = F.explode(F.create_map(*[F.lit(x) for pair in PAGE_LIMITS.items() for x in pair])).alias("entity", "limit")
    begun = _listings(stored)
    listings = services.select("service", limits).join(begun, ["service", "entity"], "left")
    known = F.coalesce("known", F.lit(0))
    following = F.sequence(known, known + F.greatest(F.lit(FIRST_PAGES), F.floor(known / 2).cast("int")) - 1)
    pages = listings.filter(F.col("end").isNull()).select("service", "entity", "limit", F.explode(following).alias("page")).select(
        "service", "entity", "page", F.lit(None).cast("string").alias("id"), F.format_string("/%s/?page=%d&limit=%d", "entity", "page", "limit").alias("path"))
    # One pass finds the ids that pages list and those that were asked for already.
    named = stored.filter(F.col("entity").isin(*DETAILED)).join(begun, ["service", "entity"]).filter(
        F.col("page").isNull() | F.col("end").isNull() | (F.col("page") < F.col("end"))).select(
        "service", "entity", F.col("page").isNull().alias("asked"), F.explode(F.when(F.col("page").isNull(), F.array("id")).otherwise(F.col("ids"))).alias("id"))
    details = named.groupBy("service", "entity", "id").agg(F.bool_or("asked").alias("asked")).filter(~F.col("asked"))
    return pages.unionByName(details.select("service", "entity", F.lit(None).cast("int").alias("page"), "id", F.concat(F.lit("/"), "entity", F.lit("/"), "id").alias("path")))


def fetch_into(services: DataFrame, answer: Answer, store: str, most_rounds: int | None = None) -> bool:
    """Ask ``services`` (column ``service``) for all they list, adding answers to the table at ``store``.

    Goes on from what ``store`` holds, which may be nothing.  Stops after
    ``most_rounds`` rounds, if given.  Returns whether everything has been asked for.
    """
    spark = services.sparkSession
    spark.createDataFrame([], STORED).write.mode("ignore").parquet(store)
    each = scratch_table(spark, "services", services.select("service").distinct())
    rounds = 0
    while most_rounds is None or rounds < most_rounds:
        # Stored, so that Spark knows how few requests there are and need not shuffle all that could answer them.
        asked = scratch_table(spark, "requests", _open_requests(each, spark.read.schema(STORED).parquet(store)))
        if asked.isEmpty():
            return True
        records = F.when(F.col("page").isNotNull(), F.try_variant_get(F.try_parse_json("body"), "$.data", "array<variant>"))
        ids = F.array_distinct(F.array_compact(F.transform("data", lambda r: F.try_variant_get(r, "$.id", "string"))))
        answered = asked.join(answer(asked.select("service", "path")), ["service", "path"], "left").withColumn("data", records)
        answered.withColumns({"requests": F.coalesce("requests", F.lit(0)), "records": F.when(F.col("data").isNotNull(), F.size("data")), "ids": ids}).select(
            *[part.split()[0] for part in STORED.split(", ")]).write.mode("append").parquet(store)
        rounds += 1
    return False


def fetched(spark: SparkSession, store: str) -> DataFrame:
    """The stored answers up to each listing's end, without paths that the service doesn't know."""
    stored = spark.read.schema(STORED).parquet(store)
    ends = _listings(stored).select("service", "entity", "end")
    return stored.join(ends, ["service", "entity"]).filter((F.col("requests") > 0) & (F.col("page").isNull() | F.col("end").isNull() | (F.col("page") <= F.col("end")))).drop("end")


def require_whole_listings(spark: SparkSession, store: str) -> None:
    """Raise :class:`MissingPages` when a page below a listing's end has no usable answer, or no empty page ends it."""
    stored = spark.read.schema(STORED).parquet(store).filter(F.col("page").isNotNull())
    below = stored.join(_listings(stored), ["service", "entity"]).filter(F.col("page") <= F.coalesce("end", "page"))
    lost = below.filter(F.col("records").isNull()).select("service", "path").limit(20).collect()
    if lost:
        raise MissingPages(f"list pages without a usable answer: {[tuple(r) for r in lost]}")


def records_of(answers: DataFrame, entity: str) -> DataFrame:
    """Listed records of ``entity`` among ``answers``, by their details where there are some: service, page, pos, record.

    Records of a detailed entity go when they have no id or no usable detail.
    """
    own = answers.filter((F.col("entity") == entity) & F.col("body").isNotNull())
    listed = own.filter(F.col("page").isNotNull()).select(
        "service", "page", F.posexplode(F.variant_get(F.parse_json("body"), "$.data", "array<variant>")).alias("pos", "record"))
    if entity not in DETAILED:
        return listed
    details = own.filter(F.col("page").isNull()).select("service", "id", F.parse_json("body").alias("detail"))
    return listed.withColumn("id", F.try_variant_get("record", "$.id", "string")).join(details, ["service", "id"]).select(
        "service", "page", "pos", F.col("detail").alias("record"))


def decode(records: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Typed ``fields`` of the records and ``seq``, their place in the listing; absent fields are NULL, others are ignored."""
    return records.select(F.struct("service", "page", "pos").alias("seq"),
                          *[F.try_variant_get("record", f"$.{name}", kind).alias(name) for name, kind in fields.items()])


def decoded(answers: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """User, post and comment records among ``answers``, ready for cleaning."""
    fields = {"user": USER_FIELDS, "post": POST_FIELDS, "comment": COMMENT_FIELDS}
    return tuple(decode(records_of(answers, entity), own) for entity, own in fields.items())


def fetch(services: DataFrame, answer: Answer, store: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """User, post and comment records of all ``services`` (column ``service``), ready for cleaning.

    Name a ``store`` to be able to go on after a stop.  Raises
    :class:`MissingPages` when a listing isn't whole.
    """
    spark = services.sparkSession
    store = store or scratch_path(spark, f"answers-{uuid.uuid4().hex}")
    fetch_into(services, answer, store)
    require_whole_listings(spark, store)
    return decoded(fetched(spark, store))
