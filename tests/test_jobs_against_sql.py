"""Compare each job's output with its reference SQL query, where one exists."""

import importlib
import itertools
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from scoped_retrieval.__main__ import discover_jobs
from tests.support.compare import assert_rows_equal, collect_rows, run_sql
from tests.support.sessions import LARGE_PLAN_CONF, configured

JOBS = discover_jobs()
SQL_STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
    )
}

# Jobs that select an execution plan based on a size threshold.
SIZE_DEPENDENT_JOBS = """
    index_sync chunk_table_restore retrieve knn_join retrieve_above_threshold
    retrieve_distinct_articles similarity_topk retrieve_with_context retrieve_trusted retrieve_as_of
    retrieve_hybrid metadata_filter acl_apply_grants acl_copy_conflicts access_domains
    effective_coverage served_text_audit withheld_demand stream_acl_coverage updates_to_answers
""".split()

# Count columns of the jobs that return rows even for empty tables and have no reference SQL.
LAG_COUNT_COLUMNS = "table_rows", "indexed_rows", "stale_text"
REPORT_COLUMNS = {
    "chunk_table_compact": ("partitions", "rows"),
    "index_lag": LAG_COUNT_COLUMNS,
    "index_status": LAG_COUNT_COLUMNS,
}


def run_jobs_concurrently(
    request, spark, input_dirs: list[str]
) -> dict[tuple[str, str], Future]:
    """Run the jobs for a class's selected tests on each input directory.

    Jobs run concurrently because a single job leaves most cores idle.
    """
    tests = [item for item in request.session.items if item.cls is request.cls]
    job_names = dict.fromkeys(item.callspec.params["name"] for item in tests)

    def run_job(name: str, input_dir: str) -> list[dict]:
        return collect_rows(JOBS[name](spark, input_dir))

    with ThreadPoolExecutor(4) as pool:
        return {
            case: pool.submit(run_job, *case)
            for case in itertools.product(job_names, input_dirs)
        }


@pytest.mark.parametrize("name", SQL_STATEMENTS)
class TestOrdinaryPlans:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, sample_dir, awkward_dir):
        return run_jobs_concurrently(request, spark, [sample_dir, awkward_dir])

    def test_job_matches_reference_sql(self, results, data_dir, name):
        expected = run_sql(data_dir, SQL_STATEMENTS[name])
        assert expected
        assert_rows_equal(results[name, data_dir].result(), expected)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
class TestPlansForLargeData:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, awkward_dir):
        with configured(spark, LARGE_PLAN_CONF):
            return run_jobs_concurrently(request, spark, [awkward_dir])

    def test_job_matches_reference_sql(self, results, awkward_dir, name):
        assert_rows_equal(
            results[name, awkward_dir].result(),
            run_sql(awkward_dir, SQL_STATEMENTS[name]),
        )


@pytest.mark.parametrize("name", REPORT_COLUMNS)
def test_report_counts_are_zero_for_empty_tables(spark, empty_dir, name):
    rows = collect_rows(JOBS[name](spark, empty_dir))
    assert {row[column] for row in rows for column in REPORT_COLUMNS[name]} == {0}


@pytest.mark.parametrize(
    "name", sorted(set(JOBS) - {"embed_with_model", *REPORT_COLUMNS})
)
class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, empty_dir):
        return run_jobs_concurrently(request, spark, [empty_dir])

    def test_job_handles_empty_input(self, results, empty_dir, name):
        expected = (
            run_sql(empty_dir, SQL_STATEMENTS[name]) if name in SQL_STATEMENTS else []
        )
        assert_rows_equal(results[name, empty_dir].result(), expected)
