"""Fetching from the paginated service and publishing what it returns.

All answers, people and texts here are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from townsquare.sources import service

ANSWERS = "recording_id string, path string, attempt int, status int, body string, answer_id bigint"


def listing(entity, number, records):
    return f"/{entity}/?page={number}&limit={service.PAGE_LIMITS[entity]}", json.dumps({"data": records})


def answers():
    """One service: two users with details, one without, two posts, two comments."""
    ann = {"id": "u1", "firstName": "Ann", "registerDate": "2024-01-02T03:04:05.000Z", "location": {"city": "Örebro"}, "extra": 1}
    first = {
        **dict([listing("user", 0, [{"id": "u1"}, {"id": None}, {"id": "u2"}]), listing("user", 1, [{"id": "u3"}, {"id": "u1"}]),
                listing("user", 2, []), listing("user", 3, [{"id": "u9"}]),
                listing("post", 0, [{"id": "p1"}, {"id": "p2"}, {"id": "p3"}]), listing("post", 1, []),
                listing("comment", 0, [{"id": "c1", "message": "first", "post": "p1", "owner": {"id": "u1"}},
                                       {"id": "c1", "message": "again", "post": "p1", "owner": {"id": "u1"}},
                                       {"id": "c2", "message": "no owner", "post": "p1"}]), listing("comment", 1, [])]),
        "/user/u1": json.dumps(ann), "/user/u9": json.dumps({"id": "u9"}), "/user/u3": json.dumps({"id": "u3", "phone": "1"}),
        "/post/p1": json.dumps({"id": "p1", "likes": 3, "tags": ["a", "b,c"], "owner": {"id": "u1"}}),
        "/post/p2": json.dumps({"id": "p2", "likes": -1, "owner": {"id": "u1"}}),
        "/post/p3": json.dumps({"id": "p3", "likes": 1, "owner": {"id": "u2"}}),
    }
    rows = [("r", path, 2, 200, body) for path, body in first.items()]
    rows += [("r", "/user/u1", 1, 200, '{"id": "u1", "firstN'), ("r", "/user/u1", 3, 200, '{"id": "u1", "firstName": "Changed"}'),
             ("r", "/user/u2", 1, 404, '{"error": "not found"}'), ("r", "/post/p1", 1, 200, '{"error": "busy"}'),
             ("r", listing("user", 1, [])[0], 1, 500, "<html>")]
    return [(*row, i) for i, row in enumerate(rows)]


def stored(frame):
    return {(r.table_name, r.id): r for r in frame.collect()}


def test_calls_give_what_a_recording_gives(spark):
    known = {path: (status, body) for _, path, attempt, status, body, _ in answers() if attempt == 2}

    def get(_service, path):
        return known.get(path, (404, ""))

    recorded = spark.createDataFrame(answers(), ANSWERS)
    services = spark.createDataFrame([("r",)], "service string")
    called, read = (service.fetch(services, a) for a in (service.over_http(get, tasks=3), service.from_recording(recorded)))
    for a, b in zip(called, read):
        assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_a_stopped_fetch_goes_on_and_asks_for_nothing_twice(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(service, "FIRST_PAGES", 2)
    pages_of = {entity: [[{"id": f"{entity}{page}-{i}"} for i in range(3)] for page in range(9)] + [[], [{"id": "beyond"}]] for entity in service.PAGE_LIMITS}
    known = dict(listing(entity, page, records) for entity, own in pages_of.items() for page, records in enumerate(own))
    known |= {f"/{entity}/{r['id']}": json.dumps(r) for entity in service.DETAILED for page in pages_of[entity] for r in page}
    rows = [("r", path, 1, 500, "busy", 2 * i) for i, path in enumerate(known)] + [("r", path, 2, 200, body, 2 * i + 1) for i, (path, body) in enumerate(known.items())]
    recorded = spark.createDataFrame(rows, ANSWERS)
    services, asked = spark.createDataFrame([("r",)], "service string"), []
    source = service.from_recording(recorded)

    def answer(requests):
        asked.extend(r.path for r in requests.collect())
        return source(requests)

    results = []
    for stop in (0, 1, 3):
        asked.clear()
        store = str(tmp_path / str(stop))
        assert not service.fetch_into(services, answer, store, most_rounds=stop)
        assert service.fetch_into(services, answer, store)
        assert len(asked) == len(set(asked)) and not any("beyond" in path for path in asked)
        assert sum("page=" in path for path in asked) <= 3 * 15
        results.append(sorted(map(tuple, service.fetched(spark, store).select("path", "requests", "answer_id", "body").collect())))
    assert results[0] == results[1] == results[2]
    assert {path for path, *_ in results[0]} == {path for path in known if "beyond" not in path and "page=10" not in path}
    assert all(requests == 2 and known[path] == body for path, requests, _, body in results[0])


def test_a_round_looks_up_its_requests_without_shuffling_all_answers(spark, tmp_path):
    recorded = spark.createDataFrame(answers() + [("r", listing("post", 2, [])[0], 1, 500, "busy", 99)], ANSWERS)
    source, asked, plans = service.from_recording(recorded), [], []

    def answer(requests):
        asked.extend(r.path for r in requests.collect())
        found = source(requests)
        plans.append(found._jdf.queryExecution().executedPlan().toString())
        return found

    services = recorded.select(F.col("recording_id").alias("service"))
    assert service.fetch_into(services, answer, str(tmp_path / "store"))
    assert len(plans) == 2 and all("LeftSemi, BuildRight" in plan for plan in plans)
    # Ids that are listed twice, or that the service doesn't know, are asked for once; a page without answer lists none.
    assert sorted(path for path in asked if "page=" not in path) == ["/post/p1", "/post/p2", "/post/p3", "/user/u1", "/user/u2", "/user/u3"]
    # Nor are answers gathered by listing, which would put most of them in one task.
    assert "hashpartitioning(service" not in service.fetched(spark, str(tmp_path / "store"))._jdf.queryExecution().executedPlan().toString()
