"""Items with the most members in common, against comparing all items."""

import random

import pytest

from feedlens.operators import overlap
from feedlens.operators.overlap import closest_items


def brute_force(members, k):
    rows = set()
    for a, own in members.items():
        near = []
        for b, other in members.items():
            common = len(own & other)
            if a != b and common:
                near.append((-common / len(own | other), -common, b))
        rows |= {(a, rank, b, -common, -share) for rank, (share, common, b) in enumerate(sorted(near)[:k], 1)}
    return rows


@pytest.mark.parametrize("part", [4, 30, 1000])
def test_closest_items_with_members_that_have_nearly_all_items(spark, part):
    rng = random.Random(part)
    members = {i: {rng.randrange(40) for _ in range(rng.choice([0, 1, 1, 4]))} for i in range(120)}
    for i in members:
        members[i] |= {100} | {m for m in range(101, 112) if rng.random() < 0.6}  # 100 has every item
    members |= {200: {500}, 201: {501, 502}, 202: {502}, 203: {100}, 204: {100}}
    pairs = spark.createDataFrame([(i, m, "x") for i, ms in members.items() for m in ms], "movie int, user int, item string")
    got = {tuple(r) for r in closest_items(pairs, "movie", "user", 5, part).collect()}
    assert got == brute_force({i: m for i, m in members.items() if m}, 5)


def test_tasks_pass_on_only_the_closest_items(spark, monkeypatch):
    monkeypatch.setattr(overlap, "BLOCK_ROWS", 50)
    monkeypatch.setattr(overlap, "LISTED", 100)
    passed = []
    by_others = overlap._closest_by_others
    monkeypatch.setattr(overlap, "_closest_by_others", lambda *a: passed.append(by_others(*a)) or passed[0])
    rng = random.Random(2)
    members = {f"m{i}": {"all", f"u{i % 7}", f"u{rng.randrange(30)}"} for i in range(200)}
    pairs = spark.createDataFrame([(i, m) for i, ms in members.items() for m in ms], "movie string, user string")
    assert {tuple(r) for r in closest_items(pairs, "movie", "user", 2).collect()} == brute_force(members, 2)
    # all 200 items share a member, which makes 39,800 pairs
    assert passed[0].count() <= 200 * 2 * -(-pairs.count() // 50)


def test_no_items_have_no_neighbours(spark):
    assert closest_items(spark.createDataFrame([], "a int, b int"), "a", "b").count() == 0
    assert closest_items(spark.createDataFrame([(1, 2)], "a int, b int"), "a", "b").count() == 0
