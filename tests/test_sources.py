import gzip

from sparkwise.operators import reviews as V
from sparkwise.sources.tables import read_csv_inferred, read_text_lines


def test_text_lines_plain_and_gzipped_agree(spark, tmp_path):
    lines = ["first line", "", "  spaced  ", "last"]
    plain = tmp_path / "plain" / "notes.txt"
    plain.parent.mkdir()
    plain.write_text("\n".join(lines) + "\n")
    zipped = tmp_path / "zipped" / "notes.txt.gz"
    zipped.parent.mkdir()
    with gzip.open(zipped, "wt") as fh:
        fh.write("\n".join(lines) + "\n")
    a = [(r.line_no, r.line) for r in read_text_lines(spark, str(plain.parent)).orderBy("line_no").collect()]
    b = [(r.line_no, r.line) for r in read_text_lines(spark, str(zipped.parent)).orderBy("line_no").collect()]
    assert a == b == list(enumerate(lines, start=1))
    dealt = read_text_lines(spark, str(plain.parent), partitions=3)
    assert dealt.rdd.getNumPartitions() == 3 and dealt.count() == len(lines)


def test_inferred_csv_with_escaped_quotes_and_numeric_filter(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text('1,"x ""y"", z",5\n2,plain,4\n3,"q",5\n')
    df = read_csv_inferred(spark, str(path))
    rows = df.orderBy("_c0").collect()
    assert rows[0]._c1 == 'x "y", z' and len(df.columns) == 3
    assert [r._c0 for r in V.filter_equals(df, "_c2", "5.0").orderBy("_c0").collect()] == [1, 3]


def test_text_lines_numbered_across_splits(spark, tmp_path):
    folder = tmp_path / "big"
    folder.mkdir()
    lines = [f"line {i} " + "x" * (i % 50) for i in range(20000)]
    (folder / "a.txt").write_text("\n".join(lines) + "\n")
    (folder / "b.txt").write_text("first\nsecond\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_text_lines(spark, str(folder))
        got = {(r.file_name.rsplit("/", 1)[-1], r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {("a.txt", i + 1): t for i, t in enumerate(lines)}
    want.update({("b.txt", 1): "first", ("b.txt", 2): "second"})
    assert got == want


def test_no_line_is_lost_when_the_split_size_changes(spark, tmp_path):
    lines = [f"line {i}\rsame line" for i in range(20000)]
    (tmp_path / "a.txt").write_bytes("\n".join(lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_text_lines(spark, str(tmp_path))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
        got = [r.line for r in df.orderBy("line_no").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == lines
