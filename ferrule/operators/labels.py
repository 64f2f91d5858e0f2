"""Pairing samples with labels by key, with an account of what did not match."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class MatchReport:
    matched: int
    unlabelled: int
    orphan_labels: int

    def as_dict(self) -> dict[str, int]:
        return {"matched": self.matched, "unlabelled": self.unlabelled, "orphan_labels": self.orphan_labels}


def attach_labels(samples: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Inner equi-join of samples and labels on ``key``; both sides must already
    hold one row per key."""
    return samples.join(labels, key, "inner")


def match_report(samples: DataFrame, labels: DataFrame, key: str) -> MatchReport:
    """Counts of matched keys, samples without a label and labels without a sample."""
    s = samples.select(key, F.lit(1).alias("_sample"))
    both = s.join(labels.select(key, F.lit(1).alias("_label")).distinct(), key, "full")
    n = both.agg(F.count(F.col("_sample") + F.col("_label")), F.count("_sample"), F.count("_label")).first()
    return MatchReport(matched=n[0], unlabelled=n[1] - n[0], orphan_labels=n[2] - n[0])
