import pytest
from pyspark.sql import functions as F

from oracle import assert_matches_sql
from sparkwise.operators import ratings as R
from sparkwise.plans import ratings as P
from sparkwise.sources import ratings as S

ORACLE_QUERIES = [
    "parse_rating_lines",
    "rating_line_rejects",
    "rating_feed_ingest",
    "rating_reject_summary",
    "product_source_comparison",
    "dataset_size",
    "user_mean_rating",
    "normalize_ratings",
    "user_product_ratings",
    "max_normalized_rating",
    "top_products",
    "top_normalized_products",
    "repeated_user_product_reviews",
    "top_products_per_month",
    "heavy_reviewers",
    "monthly_rating_counts",
]


@pytest.mark.parametrize("name", ORACLE_QUERIES)
def test_matches_sql_statement(spark, small_dir, name):
    df = getattr(P, name)(spark, small_dir)
    assert_matches_sql(df, getattr(P, name.upper() + "_SQL"), small_dir)


def _lines(spark, texts):
    return spark.createDataFrame(
        [("f.csv", i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no long, line string"
    )


def test_line_classification(spark):
    # made-up feed lines covering each way a line can be valid or fail
    texts = [
        "P1,U1,5.0,100",
        "P1,U1, 5 ,100\r",
        "P1,U1,5.00,100,web",
        "P1,U1,-0.5,-7",
        "P1,U1,1e1,+3",
        "",
        "   ",
        "P1,U1",
        ",U1,4.0,1",
        "P1, ,4.0,1",
        "P1,U1,abc,1",
        "P1,U1,NaN,1",
        "P1,U1,inf,1",
        "P1,U1,,1",
        "P1,U1,4.0.1,1",
        "P1,U1,1e400,1",
        "P1,U1,4.0,1.5",
        "P1,U1,4.0,99999999999999999999",
        "ProductId,UserId,Rating,Timestamp",
    ]
    rows = {r.line_no: r for r in S.classify_rating_lines(_lines(spark, texts)).collect()}
    reasons = [rows[i + 1].reason for i in range(len(texts))]
    assert reasons == [
        None, None, None, None, None,
        "too_few_fields", "too_few_fields", "too_few_fields",
        "empty_id", "empty_id",
        "bad_rating", "bad_rating", "bad_rating", "bad_rating", "bad_rating", "bad_rating",
        "bad_ts", "bad_ts", "bad_rating",
    ]
    assert rows[2].rating == 5.0 and rows[2].ts == 100
    assert rows[4].rating == -0.5 and rows[4].ts == -7
    assert rows[5].rating == 10.0 and rows[5].ts == 3


def test_parsed_and_rejected_cover_every_line_once(spark, small_dir):
    lines = P._lines(spark, small_dir)
    good = S.parse_rating_lines(lines).select("file_name", "line_no")
    bad = S.rating_line_rejects(lines).select("file_name", "line_no")
    union = good.unionByName(bad)
    assert union.count() == lines.count() == union.distinct().count()


def test_spread_lines_carry_their_text_only_if_malformed(spark):
    texts = ["P1,U1,4.0,100", "P2,U1,3.5,x", "P3,U2,1,200,more"]
    spread = P.spread_ratings(_lines(spark, texts), 5)
    rows = sorted(spread.collect(), key=lambda r: r.product_id or "")
    assert spread.rdd.getNumPartitions() == 5
    assert [tuple(r)[:3] for r in rows] == [(None, None, None), ("P1", "U1", 4.0), ("P3", "U2", 1.0)]
    assert [r.reject and (r.reject.line_no, r.reject.line, r.reject.reason) for r in rows] == [(2, texts[1], "bad_ts"), None, None]


def _reviews(spark):
    # made-up (product, user, rating) rows: a repeated review, a tie and a one-review user
    rows = [("P1", "U1", 1.0), ("P1", "U1", 5.0), ("P2", "U1", 3.0), ("P1", "U2", 4.0), ("P3", "U2", 2.0), ("P4", "U3", 5.0)]
    return spark.createDataFrame(
        [("f", i, p, u, r, 0) for i, (p, u, r) in enumerate(rows)],
        "file_name string, line_no long, product_id string, user_id string, rating double, ts long",
    )


def test_top_products_scalar_maximum_and_ties(spark):
    top = [(r.rank, r.product_id, r.max_norm_rating) for r in R.top_products(_reviews(spark), 10).collect()]
    assert top == [(1, "P1", 2.0), (2, "P2", 0.0), (3, "P4", 0.0), (4, "P3", -1.0)]


def test_normalized_ratings_sum_to_zero_and_ignore_shifts(spark):
    reviews = _reviews(spark)
    norm = R.normalize_ratings(reviews)
    sums = norm.groupBy("user_id").agg(F.sum("norm_rating").alias("s")).collect()
    assert all(abs(r.s) < 1e-9 for r in sums)
    shifted = R.normalize_ratings(reviews.withColumn("rating", F.col("rating") + 7.5))
    a = {r.line_no: r.norm_rating for r in norm.collect()}
    b = {r.line_no: r.norm_rating for r in shifted.collect()}
    assert all(abs(a[k] - b[k]) < 1e-9 for k in a)
    assert a[5] == 0.0


def test_hot_user_split_gives_same_means(spark):
    rows = [("f", i, f"P{i % 7}", "HOT" if i % 3 else f"U{i}", float(i % 5 + 1), 0) for i in range(3000)]
    reviews = spark.createDataFrame(
        rows, "file_name string, line_no long, product_id string, user_id string, rating double, ts long"
    )
    norm = {r.line_no: r.norm_rating for r in R.normalize_ratings(reviews).collect()}
    hot = [float(i % 5 + 1) for i in range(3000) if i % 3]
    mean = sum(hot) / len(hot)
    assert len(norm) == 3000
    assert abs(norm[1] - (2.0 - mean)) < 1e-9
    assert norm[0] == 0.0


def test_quantiles_are_data_values_within_rank_error(spark, small_dir):
    out = P.normalized_rating_quantiles(spark, small_dir).orderBy("q").collect()
    values = sorted(r.norm_rating for r in R.normalize_ratings(P._reviews(spark, small_dir)).collect())
    n = len(values)
    previous = None
    for row in out:
        assert row.value in values
        lo = values.index(row.value)
        hi = n - 1 - values[::-1].index(row.value)
        target = row.q * n
        assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n
        if previous is not None:
            assert row.value >= previous
        previous = row.value


def test_dataset_size_counts_partitions(spark):
    lines = _lines(spark, ["a", "b", "c"])
    assert R.dataset_size(lines, 8).first().asDict() == {"n_rows": 3, "n_partitions": 3}
    many = _lines(spark, [str(i) for i in range(100)])
    assert R.dataset_size(many, 8).first().asDict() == {"n_rows": 100, "n_partitions": 8}


def test_feed_ingest_rerun_replaces(spark, small_dir, tmp_path):
    lines = P._lines(spark, small_dir)
    first = P.ingest_rating_feed(spark, lines, str(tmp_path / "t"), str(tmp_path / "r")).count()
    second = P.ingest_rating_feed(spark, lines, str(tmp_path / "t"), str(tmp_path / "r")).count()
    assert first == second == S.parse_rating_lines(lines).count()


def test_dataset_size_leaves_no_partition_empty(spark):
    from sparkwise.operators.ratings import dataset_size

    for rows in (5, 8, 9, 16):
        for splits in (1, 4, 7):
            found = dataset_size(spark.range(0, rows, 1, splits), 8).first()
            assert (found.n_rows, found.n_partitions) == (rows, min(rows, 8))
