"""Comment reports on small made-up comments, and their laws on whole tables."""

from pyspark.sql import functions as F

from ferrule.functions.text import fold_contractions, squeeze_punctuation
from ferrule.plans import comment_reports as R


def test_folding_keeps_single_punctuation(spark):
    # comments made up for the test
    pairs = {"DON ' T go!?!": "dont go!", "a..!b": "a...b", "a!..b": "a!b", "it ' s  I ' m": "its  im", None: None}
    table = spark.createDataFrame([(x,) for x in pairs], "x string")
    got = {r.x: r.y for r in table.select("x", squeeze_punctuation(fold_contractions(F.lower("x"))).alias("y")).collect()}
    assert got == pairs


def test_author_report_counts_every_comment_once(spark):
    comments = spark.createDataFrame([(1, 7, "train"), (2, 7, "test"), (3, 8, "test"), (4, None, "train")], "comment_id long, author_id long, split string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (4, 0), (99, 1)], "comment_id long, label int")
    scored = spark.createDataFrame([(2, 0), (3, 1)], "comment_id long, label int")
    got = {tuple(r) for r in R.author_report(comments, labels, scored).collect()}
    assert got == {(7, 2, 1, 1, 1, 0), (8, 1, 0, 0, 1, 1), (None, 1, 1, 0, 0, 0)}


def test_csv_intake_keeps_texts_exactly(spark, tmp_path):
    # rows made up for the test, with the odd characters that comments may hold
    (tmp_path / "a.csv").write_text('comment_id,author_id,posted_at,split,comment\n1,5,2024-03-10 02:30:00.000001,"train"," a\r\n""b"", \\ "\n2,,,"test",\n', newline="")
    (tmp_path / "b.csv").write_text('comment_id,author_id,posted_at,split,comment\n3,5,,"test",""\n3,5,,"test",""\n', newline="")
    got = {r.comment_id: (r.author_id, str(r.posted_at), r.comment) for r in R.read_comments_csv(spark, str(tmp_path)).collect()}
    assert got == {1: (5, "2024-03-10 02:30:00.000001", ' a\r\n"b", \\ '), 2: (None, "None", None), 3: (5, "None", "")}
