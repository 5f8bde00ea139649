"""Rules that small built rows show: date text, addresses, tag slots, lost pages, reruns, components."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from townsquare.functions.timestamps import parse_timestamp
from townsquare.operators import analytics, approximate, graph, people

PAGE = "page_key long, run_id string, page int, status int, fetched_at timestamp, body string"
AT = dt.datetime(2026, 1, 1)
RECORD = '{"data": [{"id": "c1", "message": "m", "owner": {"id": "u1"}, "post": "p1"}]}'


def test_date_text_with_a_final_line_break_is_no_date(spark):
    rows = spark.createDataFrame([("2024-01-02 03:04:05",), ("2024-01-02 03:04:05\n",)], "t string")
    assert [r[0] for r in rows.select(parse_timestamp("t")).collect()] == [dt.datetime(2024, 1, 2, 3, 4, 5), None]


def test_addresses_match_without_outer_white_space(spark):
    users = spark.createDataFrame([("a", "\tX@y.org "), ("b", "x@Y.org"), ("c", " ")], "id string, email string")
    assert [tuple(r) for r in people.possible_duplicate_users(users).collect()] == [("a", "b", "x@y.org")]


def test_tag_slots_of_few_and_many_tags(spark):
    posts = spark.createDataFrame([("p1", ["a"]), ("p2", ["a", "b"]), ("p3", list("abcdef")), ("p4", ["x,y"])], "id string, tags array<string>")
    counts = {r.tag: r.cnt for r in analytics.tag_frequency_slots(posts).collect()}
    # One tag fills all slots; of two the second also stands last; of six only the first, second and last count.
    assert counts == {"a": 5, "b": 3, "f": 1, "x": 1, "y": 2}


def test_commenters_of_small_groups_are_exact(spark):
    rows = spark.createDataFrame([("p", f"u{i % 4}") for i in range(9)], "post string, ownerId string")
    assert [tuple(r) for r in approximate.approx_distinct_commenters_per_post(rows).collect()] == [("p", 4, 9)]


def test_components_of_a_chain_a_pair_and_a_cycle(spark):
    chain = [(i, i + 1) for i in range(40)]
    pairs = spark.createDataFrame([*chain, (101, 100), (201, 202), (202, 203), (203, 201), (5, 5)], "u long, v long")
    found = {r.node: r.component for r in graph.star_components(pairs).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 201: 201, 202: 201, 203: 201}
    with pytest.raises(RuntimeError):
        graph.star_components(pairs, max_rounds=1)


def test_pagerank_of_a_star_gives_its_centre_most(spark):
    edges = spark.createDataFrame([("a", "c", 1), ("b", "c", 1)], "src string, dst string, weight long")
    ranks = {r.user_id: r.rank for r in graph.author_pagerank(edges).collect()}
    leaf = 1 / (3 + 2 * 0.85)  # base mass of a leaf: the centre has 1 + 2 * 0.85 times as much
    assert ranks == pytest.approx({"a": leaf, "b": leaf, "c": leaf * (1 + 2 * 0.85)}, rel=1e-4)
