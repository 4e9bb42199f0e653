import os
import random
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwise.operators import ratings as R
from sparkwise.operators import text as X
from sparkwise.sources import ratings as S
from sparkwise.streaming import ratings as SR
from sparkwise.streaming import reviews as SV
from sparkwise.streaming import text as ST
from sparkwise.streaming.common import run_until_done, start
from sparkwise.sources.tables import REVIEW_SCHEMA


def _land(spark, df, landing, i):
    df.coalesce(1).write.parquet(os.path.join(landing, f"arrival={i:05d}"))


def _export(spark, name, lines):
    return spark.createDataFrame(
        [(name, i + 1, t) for i, t in enumerate(lines)], "file_name string, line_no long, line string"
    )


# made-up export files: three months of feed lines, with bad lines mixed in
EXPORTS = [
    ("ratings/2020-01.csv", ["P1,U1,5.0,1", "P2,U1,1.0,2", "bad line", "P1,U2,3,3"]),
    ("ratings/2020-02.csv", ["P3,U3,4.0,4", "P1,U1,2.0,5\r", "P3,U3,4.0,4"]),
    ("ratings/2020-03.csv", ["P2,U2,5.0,6", ",U9,1,1", "P4,U1,4.0,7,web"]),
]


def test_ingest_survives_restart_without_doubling(spark, tmp_path):
    landing, base = str(tmp_path / "landing"), str(tmp_path)
    args = (landing, f"{base}/reviews", f"{base}/rejects", f"{base}/cp")
    _land(spark, _export(spark, *EXPORTS[0]), landing, 0)
    SR.ingest_feed_stream(spark, *args)
    SR.ingest_feed_stream(spark, *args)
    for i, export in enumerate(EXPORTS[1:], start=1):
        _land(spark, _export(spark, *export), landing, i)
    SR.ingest_feed_stream(spark, *args)
    got = SR.read_review_table(spark, f"{base}/reviews")
    everything = _export(spark, *EXPORTS[0])
    for export in EXPORTS[1:]:
        everything = everything.unionByName(_export(spark, *export))
    assert sorted(got.collect()) == sorted(S.parse_rating_lines(everything).collect())
    rejects = spark.read.parquet(f"{base}/rejects").count()
    assert rejects == 2


def test_running_top_products_equal_batch_result(spark, tmp_path):
    landing, base = str(tmp_path / "landing"), str(tmp_path)
    everything = None
    for i, export in enumerate(EXPORTS):
        frame = _export(spark, *export)
        everything = frame if everything is None else everything.unionByName(frame)
        _land(spark, frame, landing, i)
        SR.top_products_stream(spark, landing, f"{base}/result", f"{base}/cp", t=3)
        got = [tuple(r) for r in SR.current_top_products(spark, f"{base}/result").orderBy("rank").collect()]
        assert got == [tuple(r) for r in R.top_products(S.parse_rating_lines(everything), 3).collect()]


def test_running_top_products_resume_a_broken_batch(spark, tmp_path, monkeypatch):
    landing, base = str(tmp_path / "landing"), str(tmp_path)
    for i, export in enumerate(EXPORTS):
        _land(spark, _export(spark, *export), landing, i)
    args, write = (spark, landing, f"{base}/result", f"{base}/cp", 3), SR.write_batch

    def broken(rows, folder, batch_id):
        write(rows, folder, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped during a batch")

    monkeypatch.setattr(SR, "write_batch", broken)
    with pytest.raises(Exception, match="stopped during a batch"):
        SR.top_products_stream(*args)
    monkeypatch.setattr(SR, "write_batch", write)
    SR.top_products_stream(*args)
    everything = reduce(DataFrame.unionByName, [_export(spark, *export) for export in EXPORTS])
    got = [tuple(r) for r in SR.current_top_products(spark, f"{base}/result").orderBy("rank").collect()]
    assert got == [tuple(r) for r in R.top_products(S.parse_rating_lines(everything), 3).collect()]


def test_running_top_products_follow_changing_means(spark, tmp_path):
    landing, base = str(tmp_path / "landing"), str(tmp_path)
    draw, lines = random.Random(7), []
    for i in range(3):
        # made-up reviews: few users, so their means move with every file and many products tie
        new = [f"P{draw.randrange(40):02d},U{draw.randrange(25)},{draw.randint(1, 5)},{j}" for j in range(120)]
        _land(spark, _export(spark, f"f{i}", new), landing, i)
        lines += new
        SR.top_products_stream(spark, landing, f"{base}/result", f"{base}/cp", t=6)
        got = [tuple(r) for r in SR.current_top_products(spark, f"{base}/result").orderBy("rank").collect()]
        assert got == [tuple(r) for r in R.top_products(S.parse_rating_lines(_export(spark, "all", lines)), 6).collect()]


def test_lines_of_one_file_are_parsed_in_many_tasks(spark, tmp_path):
    _land(spark, _export(spark, "f", [f"P{i},U{i},5,1" for i in range(400)]), str(tmp_path / "landing"), 0)
    tasks = []

    def handle(batch, _):
        tasks.append(batch.select(F.spark_partition_id()).distinct().count())

    run_until_done(start(SR.line_stream(spark, str(tmp_path / "landing")), handle, str(tmp_path / "cp")))
    assert tasks == [spark.sparkContext.defaultParallelism]


def test_word_count_stream_survives_restart(spark, tmp_path):
    landing, base = str(tmp_path / "landing"), str(tmp_path)
    chunks = [["a b", "b  c"], ["", "a"], ["c c c", " d"]]
    all_lines = []
    for i, chunk in enumerate(chunks):
        frame = spark.createDataFrame(
            [("f", 10 * i + j, t) for j, t in enumerate(chunk)], "file_name string, line_no long, text string"
        )
        all_lines.extend(chunk)
        _land(spark, frame, landing, i)
        if i != 1:
            ST.word_count_stream(spark, landing, f"{base}/counts", f"{base}/cp")
    got = {r.word: r.n for r in ST.current_word_counts(spark, f"{base}/counts").collect()}
    docs = spark.createDataFrame([(t,) for t in all_lines], "text string")
    assert got == {r.word: r.n for r in X.word_count(docs).collect()}


def test_daily_counts_drop_late_rows_and_redeliveries(spark, tmp_path):
    import datetime

    landing, base = str(tmp_path / "landing"), str(tmp_path)
    day = 18262 * 86400  # 2020-01-01 00:00 UTC

    # made-up reviews: on time, redelivered, at the deadline, late, and without a date
    def row(rid, product, review_day, ingest_seconds):
        at = datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=ingest_seconds)
        return (rid, product, "U", "n", 1, 1, 5, review_day, "s", "b", at)

    batches = [
        [row(1, "P1", day, day + 3600), row(1, "P1", day, day + 3600), row(2, "P1", day, day + 2 * 86400)],
        [row(3, "P1", day, day + 4 * 86400 - 1), row(4, "P1", day, day + 4 * 86400)],
        [row(5, "P2", day + 86400, day + 6 * 86400), row(6, "P2", day + 9 * 86400, day + 9 * 86400 + 5), row(7, "P3", 0, day)],
    ]
    for i, rows in enumerate(batches):
        _land(spark, spark.createDataFrame(rows, REVIEW_SCHEMA), landing, i)
        SV.daily_review_counts_stream(
            spark, landing, f"{base}/counts", f"{base}/late", f"{base}/cp", finished_dir=f"{base}/finished"
        )
    got = {(r.product_id, str(r.review_date)): r.n_reviews for r in SV.current_daily_counts(spark, f"{base}/counts").collect()}
    assert got == {("P1", "2020-01-01"): 3, ("P2", "2020-01-10"): 1}
    assert SV.late_row_count(spark, f"{base}/late") == 2
    finished = SV.finished_daily_counts(spark, f"{base}/finished").collect()
    assert [(r.product_id, str(r.review_date), r.n_reviews) for r in finished] == [("P1", "2020-01-01", 3)]
