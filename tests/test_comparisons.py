"""Turning points and competitors against their SQL, and competitors of very active reviewers against brute force."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest

from reviewloom.operators import comparisons as cmp
from reviewloom.plans import comparisons as pc
from tests.conftest import assert_matches_sql

CASES = [(pc.rating_turning_points, pc.RATING_TURNING_POINTS_SQL), (pc.competing_businesses, pc.COMPETING_BUSINESSES_SQL)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_comparison_matches_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("most_visits", [1, 4, 100])
def test_competitors_are_the_same_however_active_reviewers_are(spark, most_visits):
    """Reviews made up for the test: one reviewer visits every business, others a few or many."""
    draw = random.Random(5)
    reviews = [(f"b{b:02}", "food", "everywhere", 3.0) for b in range(40)]
    for u in range(25):
        reviews += [(f"b{b:02}", "food", f"u{u}", float(draw.randint(1, 5))) for b in draw.choices(range(40), k=draw.choice([1, 2, 3, 12]))]
    reviews += [("b00", None, "u1", 1.0), (None, "food", "u1", 1.0), ("b01", "food", None, 1.0)]
    users = defaultdict(set)
    for business, category, user, _ in reviews:
        if business and category and user:
            users[business].add(user)
    shared = defaultdict(list)
    for a, b in itertools.permutations(users, 2):
        if users[a] & users[b]:
            shared[a].append((-len(users[a] & users[b]), b))
    want = {(a, i, b, -n) for a, rivals in shared.items() for i, (n, b) in enumerate(sorted(rivals)[:5], 1)}
    df = spark.createDataFrame(reviews, "business_id string, general_category string, user_id string, stars double")
    got = cmp.competitors(df, most_visits=most_visits).collect()
    assert {(r["business_id"], r["rank_num"], r["competitor_id"], r["n_shared"]) for r in got} == want and len(got) == len(want)
    means = {(r["business_id"], r["competitor_id"]): (r["avg_stars"], r["competitor_avg_stars"]) for r in got}
    assert all(means[b, a] == means[a, b][::-1] for a, b in means if (b, a) in means)


def test_turning_points_of_small_histories(spark):
    rows = [("turn", 5.0, "2020-01-01 00:00:00"), ("turn", 5.0, "2020-01-01 10:00:00"), ("turn", 1.0, "2020-01-01 11:00:00"), ("turn", 1.0, "2020-02-01 00:00:00")]
    rows += [("same", 3.0, "2020-01-01 00:00:00"), ("same", 3.0, "2020-01-02 00:00:00"), ("once", 1.0, "2020-01-01 00:00:00"), ("once", 5.0, "2020-01-01 00:00:00")]
    rows += [("turn", 9.0, "2020-03-01 00:00:00"), (None, 1.0, "2020-01-01 00:00:00"), ("turn", 1.0, None)]
    df = spark.createDataFrame(rows, "business_id string, stars double, date string").selectExpr("business_id", "stars", "timestamp(date) date")
    (row,) = cmp.turning_points(df).collect()
    assert str(row["turned_at"]) == "2020-01-01 11:00:00" and tuple(row)[2:] == (2, 2, 5.0, 1.0, 16.0)
    assert cmp.turning_points(df.limit(0)).count() == 0
