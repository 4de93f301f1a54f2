"""Corpus processing jobs that take a SparkSession and a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, lit, xxhash64

from tillhouse.llm import (
    decontamination,
    embedding_dedup,
    main_text,
    packing,
    pii,
    sharding,
    simhash,
    toxicity,
)
from tillhouse.llm.documents import doc_key
from tillhouse.llm.pii_labelers import PII_KINDS
from tillhouse.operators.grouping import aggregate
from tillhouse.operators.joins import skew_join

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
# Hold out a third of the documents from training so that accuracy can be measured.
IS_HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and keeping identical texts adjacent.

    Document size is the UTF-8 byte length of the text plus a separator. The sharding strategy
    (`law`) is `bytes`, so `grown_shard`, the assignment after adding a shard, is always null.
    """
    size = expr("bigint(coalesce(octet_length(text), 0)) + 1")
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    sharded_df = sharding.assign_shards(
        docs_df, num_shards, key=xxhash64("text"), tie=col("doc_id"), size=size
    )
    return sharded_df.withColumn("size", size).selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item ID and matching word span."""
    matches_df = decontamination.find_benchmark_passages(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches_df.select(
        "doc_key.doc_id", "item_id", "first_word", "n_words", "similarity"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its near-duplicate group."""
    return simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_key.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "leader.doc_id AS component_id",
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the training split."""
    return read_table(spark, data_dir, "labels").filter(f"NOT ({IS_HELD_OUT})")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and nearest training examples."""
    scored_df = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), training_labels(spark, data_dir)
    )
    return scored_df.select("doc_key.doc_id", "score", "evidence").selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {toxicity.THRESHOLD}) AS predicted",
        "to_json(evidence) AS evidence",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, group and group representative flag."""
    return embedding_dedup.embedding_groups(read_table(spark, data_dir, "embeddings"))


def training_pieces(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents without reweighting sources, adding a checksum of each piece's token IDs.

    `tokenizer_dir` defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packing.pack_documents(docs_df, path, END_OF_DOCUMENT_ID).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return training_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages_df).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those flagged `certain`."""
    docs_df = read_table(spark, data_dir, "documents")
    spans_df = pii.find_personal_data(docs_df).withColumn(
        "place", array_position(lit(list(PII_KINDS)), col("kind"))
    )
    sorted_spans_expr = (
        "sort_array(collect_list(struct(place, start, end, kind, certain)))"
    )
    doc_spans_df = aggregate(spans_df, ["doc_key"], found=sorted_spans_expr)
    joined_df = skew_join(
        docs_df.select(doc_key()), doc_spans_df, ["doc_key"], "left"
    ).selectExpr(
        "doc_key.doc_id",
        "found",
        "coalesce(filter(found, s -> s.certain), array()) AS base",
    )

    def serialize_spans(column: str) -> str:
        return f"concat_ws(',', transform({column}, s -> concat_ws(':', s.kind, s.start, s.end)))"

    return joined_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in ("email", "ip", "card", "phone")
        ),
        f"sha2({serialize_spans('base')}, 256) AS base_sha256",
        f"{serialize_spans('found')} AS spans",
    )
