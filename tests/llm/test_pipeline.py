"""The toxic term and the email address in these tests are synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.builders import rows_of
from tests.llm.corpus import documents, random_text
from tillhouse.scratch import store

BENCHMARK_ITEM = (
    "how many legs does a three legged stool have when it stands on the floor"
)
LONG_TEXT = random_text(30_000, 1)
CLEAN_DOCS = [(n, random_text(40, n), "web") for n in range(30, 90)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    toxic_docs = [
        (n, f"{random_text(40, n)} grobnik", "web") for n in (*range(30), 100)
    ]
    duplicate_docs = [
        (101, LONG_TEXT, "books"),
        (102, f"{LONG_TEXT} end", "web"),
        *[(103, "said twice", None)] * 2,
    ]
    edge_cases = [
        (104, None, None),
        (105, "", "web"),
        (106, f"{random_text(50, 2)} {BENCHMARK_ITEM}", "web"),
    ]
    edge_cases += [
        (None, "write to kim@example.org", "mail"),
        (106, "same id, other text", "web"),
    ]
    documents(
        spark, toxic_docs + CLEAN_DOCS + duplicate_docs + edge_cases
    ).write.parquet(f"{path}/documents.parquet")
    labels = spark.range(90).selectExpr("id AS doc_id", "int(id < 30) AS toxic")
    labels.write.parquet(f"{path}/labels.parquet")
    spark.sql(f"SELECT 1L AS item_id, '{BENCHMARK_ITEM}' AS text").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return path


def test_each_stage_changes_only_expected_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    input_dtypes, before, changes_by_stage = (
        docs.dtypes,
        rows_of(docs, "doc_id", "text"),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, folder))
        assert docs.dtypes == input_dtypes
        after = rows_of(docs, "doc_id", "text")
        changes_by_stage[name] = (
            [row[0] for row in before if row not in after],
            len(before) - len(after),
        )
        before = after
    assert changes_by_stage == {
        "toxicity": ([*range(30), 100], 31),
        "near_dedup": ([102, 105], 3),
        "decontamination": ([106], 1),
        "pii": ([None], 0),
    }
    assert before[-1] == (None, "write to [EMAIL]")


def test_run_packs_all_retained_documents_without_truncation(spark, folder):
    packed = (
        corpus_pipeline.run(spark, folder).groupBy("doc_id", "doc_tokens").sum("length")
    )
    rows = rows_of(packed)
    assert [row[0] for row in rows] == [*range(30, 90), 101, 103, 104, 106, None]
    assert all(doc_tokens == packed_tokens for _, doc_tokens, packed_tokens in rows)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input(spark, folder, name):
    assert dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, []), folder
    ).isEmpty()
