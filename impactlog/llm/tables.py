"""Selecting documents by id."""

from __future__ import annotations

from pyspark.sql import DataFrame

from impactlog.sources.written import small_side


def keep_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``; the texts move only if the ids are many."""
    return docs.join(small_side(ids.select("doc_id")), "doc_id", "left_semi")
