"""Parity tests that compare each job's output with its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfmark import plain_sql
from shelfmark.jobs import discover_jobs
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    run_sql,
    settings,
    write_tables,
)

ALL_JOBS = discover_jobs()
JOBS_WITH_SQL = sorted(ALL_JOBS.keys() & plain_sql.names())


class SqlParityBase:
    """Base class for parity tests. Selected jobs run concurrently because they mostly wait on small inputs."""

    spark_settings: dict[str, str] = {}

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, data_dir):
        job_names = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.cls is cls
        ]
        with settings(spark, cls.spark_settings), ThreadPoolExecutor(4) as pool:
            yield {
                name: pool.submit(
                    lambda job: job(spark, data_dir).toArrow(), ALL_JOBS[name]
                )
                for name in job_names
            }
            pool.shutdown(cancel_futures=True)

    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_job_matches_sql(self, results, data_dir, name):
        expected = run_sql(plain_sql.statement(name), data_dir)
        assert expected.num_rows > 0
        assert_same_rows(results[name].result(), expected)


class TestOnTheSampleTables(SqlParityBase):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, sample_dir):
        return sample_dir


class TestOnAwkwardRowsSpreadOutInAnotherTimeZone(SqlParityBase):
    spark_settings = LARGE_DATA_CONF | {"spark.sql.session.timeZone": "Asia/Kathmandu"}

    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, awkward_dir):
        return awkward_dir


@pytest.mark.parametrize(
    "name",
    [
        "daily_repricing_run",
        "reprice_day_by_day",
        "apply_repricing",
        "reprice_and_repair_feed",
        "maintain_shared_catalog",
        "edit_and_sync_feed",
        "insert_under_constraints",
        "review_stock_by_key",
        "maintain_stock_table",
        "publish_catalog",
        "flush_checkpoints",
        "edition_groups",
        "upsert_latest_quotes",
        "predict_missing_costs",
        "predict_disapproval",
        "suggest_product_types",
    ],
)
def test_eager_job_handles_empty_input(spark, tmp_path, name):
    assert ALL_JOBS[name](spark, write_tables(tmp_path)).collect() == []


def test_only_approximate_and_ml_jobs_lack_reference_sql():
    jobs_without_sql = ALL_JOBS.keys() - set(JOBS_WITH_SQL)
    assert all(
        name.startswith(("approx_", "predict_", "suggest_"))
        for name in jobs_without_sql
    ), jobs_without_sql
