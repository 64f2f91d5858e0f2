"""Reports and other views of the comments: folded texts, vocabulary coverage, authors, CSV intake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.functions.text import fold_contractions, normalize_text, squeeze_punctuation, tokenize
from ferrule.plans import text
from ferrule.sources.tables import SCHEMAS, read_table


def comment_fold_contractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased comments that keep their punctuation, with split contractions joined and
    runs of punctuation shortened."""
    folded = squeeze_punctuation(fold_contractions(F.lower("comment")))
    return text.distinct_comments(spark, data_dir).select("comment_id", folded.alias("text"))


def vocabulary_coverage(comments: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per month and split: comments, their tokens, those the vocabulary lacks, comments cut
    at the sequence length and comments without tokens."""
    group = ["month", "split"]
    tokens = comments.select(F.trunc("posted_at", "month").alias("month"), "split", tokenize(normalize_text(F.col("comment"))).alias("tokens"))
    totals = tokens.groupBy(*group).agg(
        F.count("*").alias("comments"), F.sum(F.size("tokens")).alias("tokens"),
        F.count_if(F.size("tokens") > text.SEQ_LEN).alias("cut_comments"), F.count_if(F.size("tokens") == 0).alias("empty_comments"),
    )
    known = vocabulary.where("count IS NOT NULL").select("token")
    # counted before the join, so a frequent token travels once for each month
    counts = tokens.select(*group, F.explode("tokens").alias("token")).groupBy(*group, "token").agg(F.count("*").alias("n"))
    unknown = counts.join(known, "token", "left_anti").groupBy(*group).agg(F.sum("n").alias("unknown_tokens"))
    unknown = unknown.select(F.struct(*group).alias("of"), "unknown_tokens")
    joined = totals.join(unknown, F.struct(*group).eqNullSafe(F.col("of")), "left").withColumn("unknown_tokens", F.coalesce("unknown_tokens", F.lit(0)))
    share = F.when(F.col("tokens") > 0, F.col("unknown_tokens") / F.col("tokens"))
    return joined.select(*group, "comments", "tokens", "unknown_tokens", share.alias("unknown_share"), "cut_comments", "empty_comments")


def comment_vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the vocabulary of the training comments covers each month's comments."""
    return vocabulary_coverage(text.distinct_comments(spark, data_dir), text.comment_vocabulary(spark, data_dir))


def author_report(comments: DataFrame, labels: DataFrame, scored: DataFrame) -> DataFrame:
    """Per author: comments, given labels and predicted labels, each with the offensive ones."""
    given = labels.dropDuplicates(["comment_id"]).select("comment_id", F.col("label").alias("given"), F.lit(True).alias("labelled"))
    rows = comments.join(given, "comment_id", "left").join(scored.select("comment_id", F.col("label").alias("predicted")), "comment_id", "left")
    return rows.groupBy("author_id").agg(
        F.count("*").alias("comments"), F.count("labelled").alias("labelled"), F.count_if(F.col("given") == 1).alias("labelled_offensive"),
        F.count_if(F.col("split") == "test").alias("scored"), F.count_if(F.col("predicted") == 1).alias("scored_offensive"),
    )


def comment_author_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offensive comments by author, by given label and by the saved classifier."""
    comments = text.distinct_comments(spark, data_dir).select("comment_id", "author_id", "split")
    return author_report(comments, read_table(spark, data_dir, "comment_labels"), text.text_score_job(spark, data_dir))


def read_comments_csv(spark: SparkSession, path: str) -> DataFrame:
    """Comments from CSV files with a header, one row for each distinct comment_id.

    Texts may hold line breaks, and quotes written twice. An empty field is null, a quoted
    empty one is the empty string. posted_at has the form 2024-01-31 23:59:59.123456.
    """
    # no text field holds this, so that only fields left empty read as null
    reader = spark.read.schema(SCHEMAS["user_comments"]).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    rows = reader.csv(
        path, header=True, multiLine=True, quote='"', escape='"', nullValue="\u0000null", emptyValue="", mode="FAILFAST",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )
    return rows.dropDuplicates(["comment_id"])
