"""Build document keys and join operator results back to the document table.

Ids may be null or duplicated, so operators key their results by `doc_key`: the id plus a hash of
the text. Every operator treats rows that match on both as the same document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, struct, xxhash64

from tillhouse.operators.grouping import first_per_group
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.scratch import store


def doc_key() -> Column:
    """Build a non-null composite key from `doc_id` and a hash of `text`."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("doc_key")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_key` and `text`, replacing null text with an empty string."""
    return docs.select(doc_key(), coalesce("text", lit("")).alias("text"))


def join_findings(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join documents, each nested in a `row` struct, to materialized findings on `doc_key`.

    Nesting avoids column name collisions. The texts are shuffled only if the findings are too
    large to broadcast.
    """
    keyed_docs = docs.select(doc_key(), struct("*").alias("row"))
    return keyed_docs.join(broadcast_if_small(findings), "doc_key", how)


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose `doc_key` is not in `rejected`, preserving all columns."""
    keys = store(rejected.select("doc_key").distinct())
    return join_findings(docs, keys, "left_anti").select("row.*")


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Deterministically select one row for each `doc_key` in `keys`."""
    matched_docs = join_findings(
        docs, store(keys.select("doc_key").distinct()), "left_semi"
    )
    return first_per_group(
        matched_docs, ["doc_key"], ["xxhash64(to_json(row))"]
    ).select("row.*")
