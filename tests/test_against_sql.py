"""Test every job that has a reference SQL query against DuckDB on sample, edge-case and empty tables."""

import importlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_tables_equal, get_physical_plan, run_sql
from txnrisk.cli import get_table_jobs
from txnrisk.operators.ordered import SLICE_ROWS_SETTING

JOBS = get_table_jobs()
SQL_STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
    )
}
DATA_DIR_FIXTURES = ("data_dir", "odd_data_dir", "empty_data_dir")


@pytest.fixture(scope="module")
def comparisons(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons in a thread pool, since a single small job leaves most cores idle."""
    paths = {
        fixture_name: request.getfixturevalue(fixture_name)
        for fixture_name in DATA_DIR_FIXTURES
    }

    def assert_job_matches_sql(fixture_name: str, job_name: str) -> None:
        session = spark.newSession()
        if fixture_name == "odd_data_dir":
            session.conf.set(SLICE_ROWS_SETTING, "5")
        result_df = JOBS[job_name](session, paths[fixture_name])
        expected = run_sql(SQL_STATEMENTS[job_name], paths[fixture_name])
        assert expected.num_rows > 0 or fixture_name == "empty_data_dir"
        assert_tables_equal(result_df, expected)
        assert not any(
            operator in get_physical_plan(result_df)
            for operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["folder"], params["name"]) for params in selected_params]
    with ThreadPoolExecutor(5) as pool:
        yield {case: pool.submit(assert_job_matches_sql, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_job_matches_reference_sql(comparisons, folder, name):
    comparisons[folder, name].result()
