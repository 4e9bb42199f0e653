"""Predicted ratings: better than a simple rule on the feed, and taste is learned where there is any."""

import random

import pytest

from sparkwise.operators.prediction import fit_ratings, numbered_ids
from sparkwise.plans.prediction import SPLIT_TS, predict_later_ratings, predict_newer_scores
from sparkwise.sources.ratings import parse_rating_lines
from sparkwise.sources.tables import read_table

COLUMNS = "user_id string, product_id string, rating double, ts long"


def test_feed_errors_stay_below_the_simple_rule(spark, small_dir):
    reviews = parse_rating_lines(read_table(spark, small_dir, "rating_lines"))
    predicted, errors = predict_later_ratings(reviews)
    assert errors["model"] <= errors["simple_rule"]
    rows = predicted.collect()
    assert len(rows) == reviews.where(f"ts >= {SPLIT_TS}").count()
    assert all(r.predicted_rating == r.predicted_rating and abs(r.predicted_rating) < 10 for r in rows)


def test_taste_is_learned(spark):
    # Made-up users who like products of their own kind and dislike the others.
    draw = random.Random(1)
    rows = []
    for _ in range(6000):
        user, product = draw.randrange(80), draw.randrange(60)
        rating = (5.0 if user % 2 == product % 2 else 1.0) if draw.random() < 0.95 else 3.0
        rows.append((f"u{user}", f"p{product}", rating, SPLIT_TS - 1 if draw.random() < 0.7 else SPLIT_TS))
    rows += [("new", "p1", 5.0, SPLIT_TS), ("u1", "new", 1.0, SPLIT_TS), ("new", "new", 1.0, SPLIT_TS)]
    reviews = spark.createDataFrame(rows, COLUMNS)
    predicted, errors = predict_later_ratings(reviews)
    assert errors["model"] < 0.5 * errors["simple_rule"]
    guesses = {}
    for r in predicted.collect():
        guesses.setdefault((r.user_id, r.product_id), set()).add(r.predicted_rating)
    assert all(len(g) == 1 for g in guesses.values())
    assert min(guesses["new", "new"]) == pytest.approx(3.0, abs=0.3)


def test_few_or_no_reviews(spark):
    one = spark.createDataFrame([("u", "p", 4.0, 1)], COLUMNS)
    assert fit_ratings(one).predict(one).first().predicted_rating == pytest.approx(4.0)
    with pytest.raises(ValueError):
        fit_ratings(one.where("ts > 1"))


def test_numbers_have_no_gaps(spark):
    ids = numbered_ids(spark.range(1000).selectExpr("cast(id % 300 as string) as k").repartition(7), "k", "no")
    assert sorted(r.no for r in ids.collect()) == list(range(300))


def test_scores_follow_telling_words_only(spark, small_dir):
    reviews = read_table(spark, small_dir, "product_reviews")
    newer = reviews.where(f"unix_seconds(ingested_at) >= {SPLIT_TS}").select("review_id").distinct().count()
    predicted, errors = predict_newer_scores(reviews)
    assert errors["model"] <= 1.05 * errors["simple_rule"]
    assert predicted.count() == newer == predicted.where("abs(predicted_score) < 100").count()


def test_scores_are_learned_from_words(spark):
    # Made-up reviews: their words are drawn by chance, and one of them decides the score.
    draw = random.Random(2)
    rows = []
    for k in range(4000):
        words = [f"w{int(draw.paretovariate(0.6)) % 3000}" for _ in range(30)]
        liked = draw.random() < 0.1
        words[draw.randrange(30)] = draw.choice(["great", "Great,", "GREAT!"]) if liked else "w1"
        score = None if k % 50 == 0 else 5 if liked else 1
        rows.append((k, None if k % 3 else "title", " ".join(words), score, k % 4 == 0))
    rows += [(9001, None, None, None, True), (9002, "", "", 5, True), (9003, None, None, 1, True)]
    made = spark.createDataFrame(rows, "review_id long, summary string, body string, score int, newer boolean")
    made = made.selectExpr("*", f"timestamp_seconds({SPLIT_TS} - if(newer, 0, 1)) as ingested_at")
    predicted, errors = predict_newer_scores(made.union(made.where("review_id < 100")))
    assert errors["model"] <= 0.5 * errors["simple_rule"]
    found = {r.review_id: r.predicted_score for r in predicted.collect()}
    assert len(found) == predicted.count() == 1003
    assert found[9001] == found[9002] == found[9003]
    with pytest.raises(ValueError):
        predict_newer_scores(made.where("newer"))
