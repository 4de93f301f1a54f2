"""Pipeline that turns raw documents into packed training windows.

Each stage takes a Spark session, the previous stage's output, and the data directory. Its result is
written as Parquet to shared storage and read back, so losing an executor never causes an earlier
stage to be recomputed.

All stages process texts of any length without truncation, accept nulls in any column, and return
empty output for empty input. All but the last preserve the input columns, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import decontamination, pii, plans, simhash, toxicity
from tillhouse.scratch import new_scratch_path, store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic. Null and empty texts are kept; duplicates are treated alike."""
    return toxicity.drop_toxic(docs, plans.training_labels(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest ID.

    Null and blank texts form one group. A hash breaks ties between duplicate rows or equal IDs.
    """
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows containing a benchmark item, including duplicates. Keep null and empty texts."""
    return decontamination.drop_contaminated(
        docs, plans.read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` for the redacted rows.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    return pii.redact_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into training window pieces with their token IDs.

    Duplicates are each packed, null text is treated as empty, and null counts as a distinct source.
    """
    return plans.training_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed pieces."""
    docs = plans.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), new_scratch_path(spark, name))
    return docs
