"""Choosing labelled rows to learn from."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_is(id_col: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id's text leaves the remainder ``fold``, as for rows kept back for a test."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_label: int) -> tuple[DataFrame, dict]:
    """Documents (``doc_id``, ``text``) with their ``label``, about ``per_label`` of each, and the rows of each label.

    Only the sample's ids and labels, a bounded table, are sent to all tasks.
    """
    labels = labels.select("doc_id", F.col(label_col).alias("label")).where("label is not null")
    counts = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    chosen = labels.sampleBy("label", {label: min(1.0, per_label / n) for label, n in counts.items()}, seed=5)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), counts


def with_id(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """The first column of a batch with new columns beside it."""
    return pa.RecordBatch.from_arrays([batch.column(0), *columns.values()], names=[batch.schema.names[0], *columns])
