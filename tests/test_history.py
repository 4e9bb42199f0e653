"""Last scores, recent means and subtotals: against SQL and against plain loops on small rows."""

import datetime
import random

import pytest

from oracle import assert_matches_sql, duck_rows
from sparkwise.operators.subtotals import count_cube
from sparkwise.operators.timelines import last_before, recent_means
from sparkwise.plans import history as PH

DAY = 86_400


@pytest.mark.parametrize(
    "job, sql",
    [
        (PH.last_score_before_review, PH.LAST_SCORE_BEFORE_REVIEW_SQL),
        (PH.recent_product_ratings, PH.RECENT_PRODUCT_RATINGS_SQL),
    ],
)
def test_jobs_match_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), sql, small_dir)


def test_last_before_takes_the_latest_earlier_change(spark):
    draw = random.Random(1)
    epoch = datetime.datetime(1970, 1, 1)
    # Times in a few days, many of them equal; impossible times; a null key.
    events = [(i, draw.choice("ab"), draw.randrange(0, 5 * DAY, DAY // 4)) for i in range(300)]
    events += [(300, "a", 2**63 - 1), (301, "a", -(2**63)), (302, "c", 2**62), (303, None, DAY), (304, "b", 1_600_000_000_000)]
    changes = [(draw.choice("ab"), draw.randrange(0, 5 * DAY, DAY // 4), i) for i in range(40)]
    rows = [(k, epoch + datetime.timedelta(seconds=at), i) for k, at, i in changes] + [(None, epoch, 99), ("a", None, 98)]
    got = last_before(
        spark.createDataFrame(events, "id long, key string, ts long"),
        spark.createDataFrame(rows, "key string, changed timestamp, value int"),
        "key",
        "ts",
        "changed",
    ).collect()
    want = {}
    for i, key, ts in events:
        earlier = [(at, value) for k, at, value in changes if k == key and at < ts]
        want[i] = max(earlier)[1] if earlier else None
    assert {r.id: r.last and r.last.value for r in got} == want


def test_recent_means_equal_a_loop(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice(["a", "b", None]), draw.randrange(0, 9 * DAY, DAY // 3), draw.choice([1.0, 2.5, 5.0])) for i in range(400)]
    # A huge value must not disturb frames that start after it.
    rows.append((400, "a", DAY, 1e300))
    got = recent_means(spark.createDataFrame(rows, "id long, key string, ts long, v double"), "key", "ts", "v", days=3)
    for row in got.collect():
        values = [v for _, key, ts, v in rows if key == row.key and row.ts - 3 * DAY < ts <= row.ts]
        assert row.n_recent == len(values) and row.mean_recent == pytest.approx(sum(values) / len(values))
    assert got.count() == len(rows)


def test_cube_counts_near_exact(spark, small_dir):
    _, rows = duck_rows(PH.REVIEW_CUBE_SQL, small_dir)
    exact = {row[:3]: row[3:] for row in rows}
    got = PH.review_cube(spark, small_dir).collect()
    assert len(got) == len(exact)
    for row in got:
        n_reviews, n_users = exact[tuple(row[:3])]
        assert row.n_reviews == n_reviews and abs(row.n_users_estimate - n_users) <= 0.05 * n_users


def test_cube_estimates_many_values(spark):
    rows = spark.range(300_000).selectExpr("cast(id % 3 as string) as a", "if(id % 7 = 0, null, 'x') as b", "id % 90000 as v")
    total = {(r.a, r.b): r for r in count_cube(rows, ["a", "b"], "v").collect()}
    assert total[None, None].n_rows == 300_000 - 42_858
    assert abs(total[None, None].n_distinct - 90_000) < 0.05 * 90_000
    assert len(total) == 8
