"""Steps that scan the full history must not buffer an entire partition in memory."""

from contextlib import contextmanager

from bidloom.jobs.screening import quarantine_history
from bidloom.operators.conform import add_missing_columns
from bidloom.schema import EXPORT_COLUMNS, ROW_KEY


def make_keyword_history(spark, n_keywords, n_days):
    df = spark.range(n_keywords * n_days, numPartitions=2).selectExpr(
        "1L AS account_id",
        f"date_add(DATE '2026-01-01', int(id DIV {n_keywords})) AS report_date",
        "id AS source_row",
        "'Keyword' AS entity",
        "'1' AS campaign_id",
        f"string(nullif(id % {n_keywords}, 0)) AS keyword_id",
    )
    return add_missing_columns(df, [*ROW_KEY, *EXPORT_COLUMNS])


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the physical plans of the block's actions."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_recent_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return [
            executions.apply(n)
            for n in range(max(executions.size() - 20, 0), executions.size())
        ]

    last_id = max((run.executionId() for run in get_recent_executions()), default=-1)
    yield plans
    plans.extend(
        run.physicalPlanDescription()
        for run in get_recent_executions()
        if run.executionId() > last_id
    )


def test_quarantines_invalid_rows_without_sorting(spark, tmp_path):
    with executed_plans(spark) as plans:
        result_df = quarantine_history(
            make_keyword_history(spark, 100, 5), str(tmp_path / "rows")
        )
    assert plans and not any("Sort" in plan for plan in plans)
    assert dict(result_df.groupBy("outcome").count().collect()) == {
        "sound": 495,
        "quarantine": 5,
    }
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
