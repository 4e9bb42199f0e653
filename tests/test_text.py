import pytest
from pyspark.sql import functions as F

from oracle import assert_matches_sql
from sparkwise.functions.tokens import java_space_tokens, space_tokens, whitespace_tokens
from sparkwise.operators import sketches as K
from sparkwise.operators import text as X
from sparkwise.plans import text as P

ORACLE_QUERIES = [
    "tokenize_documents",
    "explode_tokens",
    "leading_stopwords",
    "remove_stopwords",
    "leading_stopword_removal",
    "doc_word_counts",
    "word_count",
    "distinct_word_count",
    "avg_word_length",
    "word_count_report",
    "top_words",
    "word_document_frequency",
    "corpus_line_profile",
    "document_keywords",
    "review_word_count",
]


@pytest.mark.parametrize("name", ORACLE_QUERIES)
def test_matches_sql_statement(spark, small_dir, name):
    df = getattr(P, name)(spark, small_dir)
    assert_matches_sql(df, getattr(P, name.upper() + "_SQL"), small_dir)


def _docs(spark, texts):
    return spark.createDataFrame(
        [("f", i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no long, text string"
    )


def test_tokenizers(spark):
    texts = ["", " ", " a  b  ", "a\nb", "A\tb C\u001fd", "Ünï CODE\r"]
    df = _docs(spark, texts).select(
        space_tokens(F.col("text")).alias("space"),
        java_space_tokens(F.col("text")).alias("trim"),
        whitespace_tokens(F.col("text")).alias("ws"),
    )
    rows = df.collect()
    assert [r.space for r in rows[:4]] == [[""], ["", ""], ["", "a", "", "b", "", ""], ["a\nb"]]
    assert [r.trim for r in rows[:4]] == [[""], [], ["", "a", "", "b"], ["a\nb"]]
    assert [r.ws for r in rows] == [[], [], ["a", "b"], ["a", "b"], ["a", "b", "c", "d"], ["ünï", "code"]]


def test_vocabulary_over_distinct_words(spark):
    docs = _docs(spark, ["a a a bbbb"])
    assert X.distinct_word_count(docs).first().n_words == 2
    row = X.avg_word_length(docs).first()
    assert row.avg_len == 2.5 and row.avg_len_floor == 2


def test_emoji_counts_one_code_point(spark):
    docs = _docs(spark, ["\U0001f600 ab"])
    assert X.avg_word_length(docs).first().avg_len == 1.5


def test_empty_corpus(spark):
    docs = _docs(spark, []).where(F.lit(False))
    assert X.distinct_word_count(docs).first().n_words == 0
    row = X.avg_word_length(docs).first()
    assert row.avg_len is None and row.avg_len_floor is None
    report = X.vocabulary_report(docs).first()
    assert report.n_lines == 0 and report.n_tokens == 0 and report.n_distinct_words == 0


def test_word_counts_agree_across_plans(spark, small_dir):
    docs = P._corpus(spark, small_dir)
    plain = {r.word: r.n for r in X.word_count(docs).collect()}
    salted = {r.word: r.n for r in X.word_count_salted(docs, 8).collect()}
    spread = {r.word: r.n for r in X.word_count(docs.repartition(5)).collect()}
    assert plain == salted == spread
    total = docs.select(F.sum(F.size(space_tokens(F.col("text"))))).first()[0]
    assert sum(plain.values()) == total


def test_stop_words_keep_positions(spark):
    docs = _docs(spark, ["The cat and the, hat", "a dog"])
    rows = X.remove_words(X.explode_tokens(docs, ["file_name", "line_no"]), P.STOP_WORDS).collect()
    assert [(r.line_no, r.pos, r.word) for r in rows] == [(1, 1, "cat"), (1, 3, "the,"), (1, 4, "hat"), (2, 1, "dog")]


def test_leading_stop_words_are_shown(spark, small_dir, capsys):
    P.leading_stopword_removal(spark, small_dir)
    words = [r.word for r in P.leading_stopwords(spark, small_dir).orderBy(*P.CORPUS_ORDER).collect()]
    assert f"Stop words: {' '.join(words)}\n" in capsys.readouterr().out


def test_heavy_hitters_against_exact_counts(spark):
    # a skewed stream: word i occurs 2000 // (i + 1) times
    words = [f"w{i}" for i in range(400) for _ in range(2000 // (i + 1))]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    total = len(words)
    exact = {}
    for w in words:
        exact[w] = exact.get(w, 0) + 1
    found = {r.word: r.n_estimate for r in K.heavy_hitters(df, 0.002, 0.00025).collect()}
    assert {w for w, c in exact.items() if c >= 0.002 * total} <= set(found)
    assert all(exact[w] >= 0.001 * total for w in found)
    assert all(abs(found[w] - exact[w]) <= 0.0005 * total for w in found)


def test_approx_distinct_within_two_percent(spark, small_dir):
    docs = P._corpus(spark, small_dir)
    exact = X.words(docs, mode="whitespace", lower=True).distinct().count()
    estimate = X.approx_distinct_words(docs).first().n_words_estimate
    assert abs(estimate - exact) <= 0.02 * exact


def test_review_word_count_counts_each_review_once(spark):
    rows = [(1, "Good  GOOD<br />x"), (1, "Good  GOOD<br />x"), (2, None), (3, "x y")]
    reviews = spark.createDataFrame(rows, "review_id long, body string")
    bodies = reviews.dropDuplicates(["review_id"]).where(F.col("body").isNotNull())
    got = {r.word: r.n for r in X.word_count(bodies, "body", "whitespace", True).collect()}
    assert got == {"good": 1, "good<br": 1, "/>x": 1, "x": 1, "y": 1}


def test_blank_lines_are_white_space_only(spark):
    docs = _docs(spark, ["", " \t 　", "\u001c", " x "])
    counts = X.line_profile(docs).first()
    assert counts.n_blank == 2 and counts.n_tokens == 1


def test_document_keywords_take_more_tasks_for_more_documents(spark, monkeypatch):
    docs = spark.range(400).selectExpr("concat('f', id % 2) file_name", "id line_no", "concat('Every line ', id, ' line ', id % 7) text")
    keys = ["file_name", "line_no"]
    few = X.document_keywords(docs, keys, 2)
    monkeypatch.setattr(X, "DOCUMENTS_PER_TASK", 10)
    many = X.document_keywords(docs, keys, 2)
    assert many.select(F.spark_partition_id()).distinct().count() > 20
    assert sorted(many.collect()) == sorted(few.collect())
