"""A bounded, repeatable sample of labelled rows to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that no classifier may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """(doc_id, label) of about ``per_label`` rows for each label, or of all if there are fewer.

    Rows are chosen by their hashed id against the label's share, so the same
    rows come out in every run and nothing is sorted or gathered. Rows
    without an id or a label are not used.
    """
    rows = labels.select("doc_id", F.col(label).alias("label")).filter("doc_id is not null and label is not null")
    shares = rows.groupBy("label").agg((F.lit(float(per_label)) / F.count("*")).alias("share"))     # one row per label
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return rows.join(F.broadcast(shares), "label").filter(draw < F.col("share")).select("doc_id", "label").distinct()
