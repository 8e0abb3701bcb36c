"""Table jobs that write or check data, each against the statement that says what it returns."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_connect
from walletlake.plans import io_jobs

CASES = [
    (io_jobs.parquet_overwrite, io_jobs.PARQUET_OVERWRITE_SQL),
    (io_jobs.parquet_partitioned_append, io_jobs.PARQUET_PARTITIONED_APPEND_SQL),
    (io_jobs.create_table_if_absent, io_jobs.CREATE_TABLE_IF_ABSENT_SQL),
    (io_jobs.landed_duplicate_files, io_jobs.LANDED_DUPLICATE_FILES_SQL),
    (io_jobs.table_readiness, io_jobs.TABLE_READINESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_returns_what_its_statement_says(spark, sf_small, job, sql):
    tables = ["rw_transaction_data", "employee", "feed_lines", "landed_files"]
    assert_same_rows(job(spark, sf_small), duck_connect(sf_small, tables), sql)


def test_preview_shows_rows_of_the_table(spark, sf_small):
    shown = io_jobs.preview_rows(spark, sf_small, 7)
    table = spark.read.parquet(f"{sf_small}/rw_transaction_data.parquet").select("txn_id")
    assert shown.count() == 7
    if "txn_id" in shown.columns:
        assert shown.join(table.distinct(), "txn_id", "left_semi").count() == 7
