"""Check that every plan with a reference SQL statement matches DuckDB's result for it.

Small jobs spend most of their time waiting between stages, so each test class runs its plans concurrently.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import suppress
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from takerflow.cli import get_plans
from takerflow.plans import sql
from takerflow.schemas import TABLE_SCHEMAS
from takerflow.sources.committed import CommittedTable
from takerflow.sources.tables import table_path
from takerflow.streaming.runner import LAST_BATCH
from tests.comparison import assert_matches_sql, connect_duckdb

MAX_CONCURRENT_PLANS = 6
# Physical operators that compare every pair of rows or run Python outside the JVM.
FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def check_plan(spark, data_dir, plan):
    result_df = get_plans()[plan](spark, data_dir)
    assert_matches_sql(result_df, connect_duckdb(data_dir), sql.build_statement(plan))
    physical_plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [
        operator for operator in FORBIDDEN_OPERATORS if operator in physical_plan
    ]


def check_restarted_stream(spark, data_dir, plan, scratch):
    """Write the input in two halves, restart the stream between them, and compare with DuckDB."""
    landing_dir = scratch / plan / "landing"
    output_dir = str(scratch / plan / "output")

    def write_input_half(half):
        for name in TABLE_SCHEMAS:
            table = pq.read_table(table_path(data_dir, name))
            table_dir = Path(table_path(landing_dir, name))
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(table[half::2], table_dir / f"{half}.parquet")

    write_input_half(0)
    with suppress(StreamingQueryException):
        get_plans()[plan](spark, str(landing_dir), output_dir)
    write_input_half(1)
    result_df = get_plans()[plan](spark, str(landing_dir), output_dir)
    assert_matches_sql(result_df, connect_duckdb(data_dir), sql.build_statement(plan))


def start_checks(
    request, spark, data_dir, check=check_plan
) -> Iterator[dict[str, Future]]:
    """Submit a check for each selected test in the class and yield the futures by plan name."""
    tests = (test for test in request.session.items if test.cls is request.cls)
    plans = [test.callspec.params["plan"] for test in tests]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_PLANS)
    yield {plan: pool.submit(check, spark, data_dir, plan) for plan in plans}
    pool.shutdown(cancel_futures=True)


class TestStreamsThatStopBetweenWritingABatchAndRecordingIt:
    @pytest.fixture(scope="class")
    @staticmethod
    def checks(request, narrow, awkward_dir, tmp_path_factory):
        original_commit = CommittedTable._commit

        def commit_then_fail_first_batch(table, folders, progress):
            original_commit(table, folders, progress)
            if progress == {LAST_BATCH: 0}:
                raise InterruptedError

        check = partial(
            check_restarted_stream, scratch=tmp_path_factory.mktemp("streams")
        )
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(CommittedTable, "_commit", commit_then_fail_first_batch)
            yield from start_checks(request, narrow, awkward_dir, check)

    @pytest.mark.parametrize(
        "plan", [p for p in sql.list_sql_plans() if p.startswith("stream_")]
    )
    def test_plan_matches_reference_sql(self, checks, plan):
        checks[plan].result()
