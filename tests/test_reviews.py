import datetime

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches_sql
from sparkwise.operators import reviews as V
from sparkwise.plans import reviews as P
from sparkwise.sources.tables import REVIEW_SCHEMA, read_review_csv, write_review_csv

ORACLE_QUERIES = [
    "describe_scores",
    "five_star_reviews",
    "preview_reviews",
    "review_csv_profile",
    "product_score_summary",
    "review_top_products",
    "cross_posted_reviews",
    "late_reviews",
    "review_table_ingest",
]


@pytest.mark.parametrize("name", ORACLE_QUERIES)
def test_matches_sql_statement(spark, small_dir, name):
    df = getattr(P, name)(spark, small_dir)
    assert_matches_sql(df, getattr(P, name.upper() + "_SQL"), small_dir)


T0 = datetime.datetime(2020, 1, 1)


def _reviews(spark, rows):
    full = [
        (rid, p, u, name, 1, 2, score, rt, "s", body, T0 + datetime.timedelta(days=d))
        for rid, p, u, name, score, rt, body, d in rows
    ]
    return spark.createDataFrame(full, REVIEW_SCHEMA)


def test_csv_round_trip_with_quotes_commas_and_newlines(spark, tmp_path):
    # made-up reviewer names and bodies with the characters a CSV export must escape
    rows = [
        (1, "P1", "U1", 'Kami, "Dr."', 5, 1577836800, 'He said ""hi"", then\nleft', 0),
        (2, "P2", "U2", None, None, 0, "", 1),
        (3, "P3", "U3", "Łucja 鵷", 4, 1577923200, "emoji \U0001f600, ok", 2),
        (4, "P4", "U4", "  padded  ", 3, 1577923200, " leading and trailing spaces ", 3),
    ]
    df = _reviews(spark, rows)
    path = str(tmp_path / "reviews_csv")
    write_review_csv(df, path, null_value="\\N")
    back = read_review_csv(spark, path, null_value="\\N")
    assert sorted(back.collect()) == sorted(df.collect())


def test_five_star_literal_compared_as_number(spark):
    df = _reviews(spark, [(1, "P", "U", "n", 5, 1, "b", 0), (2, "P", "U", "n", None, 1, "b", 0), (3, "P", "U", "n", 4, 1, "b", 0)])
    assert [r.review_id for r in V.filter_equals(df, "score", "5.0").collect()] == [1]


def test_describe_without_scores(spark):
    df = _reviews(spark, [(1, "P", "U", "n", None, 1, "b", 0)])
    row = V.describe_column(df, "score").first()
    assert row.n == 0 and row.mean is None and row.stddev is None and row.min is None


def test_cross_posts_need_two_products_and_exact_bodies(spark):
    rows = [
        (1, "P1", "U1", "n", 5, 1, "Same text", 0),
        (2, "P2", "U1", "n", 5, 1, "Same text", 0),
        (2, "P2", "U1", "n", 5, 1, "Same text", 0),
        (3, "P3", "U1", "n", 5, 1, "same text", 0),
        (4, "P1", "U2", "n", 5, 1, "Other", 0),
        (5, "P1", "U2", "n", 5, 1, "Other", 0),
        (6, "P1", "U3", "n", 5, 1, "", 0),
        (7, "P2", "U3", "n", 5, 1, "", 0),
    ]
    out = [r.asDict() for r in V.cross_posted_reviews(_reviews(spark, rows)).collect()]
    assert out == [{"first_review_id": 1, "user_id": "U1", "n_reviews": 2, "n_products": 2}]


def test_merge_is_idempotent_and_keeps_first_rows(spark, tmp_path):
    rows = [(1, "P1", "U1", "n", 5, 1, "a", 0), (1, "P1", "U1", "n", 5, 1, "a", 0), (2, "P2", "U2", "n", None, 0, "", 1)]
    table = str(tmp_path / "table")
    first = P.merge_reviews(spark, _reviews(spark, rows), table).collect()
    again = P.merge_reviews(spark, _reviews(spark, rows), table).collect()
    subset = P.merge_reviews(spark, _reviews(spark, rows[:1]), table).collect()
    assert len(first) == 2 and sorted(first) == sorted(again) == sorted(subset)
    more = P.merge_reviews(spark, _reviews(spark, [(3, "P3", "U3", "n", 1, 1, "c", 0)]), table)
    assert more.count() == 3


def test_late_reviews_skip_unknown_dates(spark):
    base = int(T0.replace(tzinfo=datetime.timezone.utc).timestamp())
    rows = [(1, "P", "U", "n", 5, base, "b", 3), (2, "P", "U", "n", 5, base, "b", 1), (3, "P", "U", "n", 5, 0, "b", 3)]
    out = V.late_reviews(_reviews(spark, rows)).collect()
    assert [(r.review_id, r.delay_seconds) for r in out] == [(1, 3 * 86400)]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_approx_distinct_reviewers_within_bounds(spark, data_root, size):
    import os

    data_dir = os.path.join(data_root, size)
    est = {r.product_id: r.n_users_estimate for r in P.approx_distinct_reviewers(spark, data_dir).collect()}
    exact = {
        r.product_id: r.n
        for r in P._reviews(spark, data_dir).groupBy("product_id").agg(F.count_distinct("user_id").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for product, n in exact.items():
        assert abs(est[product] - n) <= round(0.05 * n)


def test_small_distinct_counts_are_exact(spark):
    from sparkwise.operators.reviews import approx_distinct_per_key

    users = spark.range(60000).selectExpr("id % 3000 AS product_id", "concat('u', id) AS user_id")
    assert approx_distinct_per_key(users, "product_id", "user_id").where("n_estimate != 20").count() == 0
