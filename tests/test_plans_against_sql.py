"""Check that every plan with an exact result matches its reference SQL query."""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import physical_plan, watching_plans
from tests.compare import assert_same_rows, connect_duckdb
from tillhouse.cli import all_plans
from tillhouse.plans import loads, sales
from tillhouse.plans.sql import has_statement, build_statement

PLANS = {name: plan for name, plan in all_plans().items() if has_statement(name)}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected plans concurrently, since a single plan leaves most cores idle."""
    sc = spark.sparkContext
    executed_plans = defaultdict(list)

    def record_plan(plan):
        executed_plans[sc.getLocalProperty("plan")].append(plan)

    def run_plan(name):
        sc.setLocalProperty("plan", name)
        result_df = PLANS[name](spark, data_dir)
        return result_df.toArrow(), "".join(
            [physical_plan(result_df), *executed_plans[name]]
        )

    callspecs = (getattr(item, "callspec", None) for item in request.session.items)
    selected_names = dict.fromkeys(
        spec.params.get("plan_name") for spec in callspecs if spec
    )
    with watching_plans(spark, record_plan), ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_plan, name) for name in selected_names if name}


@pytest.mark.parametrize("plan_name", PLANS)
def test_plan_matches_reference_sql(results, data_dir, plan_name):
    actual, plan_text = results[plan_name].result()
    assert_same_rows(actual, connect_duckdb(data_dir).sql(build_statement(plan_name)))
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan_text]


def test_run_log_has_submitted_row_counts_and_unique_run_ids(spark, data_dir):
    log = loads.etl_run_log(spark, data_dir).toArrow()
    expected = connect_duckdb(data_dir).sql(build_statement("submitted_row_counts"))
    assert_same_rows(log.drop_columns("run_id"), expected)
    assert len(log["run_id"].drop_null().unique()) == log.num_rows


def test_insight_summary_metrics_match_reference_sql(spark, data_dir):
    metrics = sales.insight_summary(spark, data_dir).drop("briefing").toArrow()
    assert_same_rows(
        metrics, connect_duckdb(data_dir).sql(build_statement("briefing_figures"))
    )
