"""Every job with reference SQL beside its code returns the same rows as the SQL."""

from __future__ import annotations

import importlib
from pathlib import Path

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same_rows, duckdb_rows, spark_rows

PLANS = Path(__file__).resolve().parent.parent / "tidemark" / "plans"
MODULES = ["dimension", "feed", "ledger", "boxoffice", "hourly", "hourly_job", "charts", "fanout", "wiki_trends"]


def job_for(name: str):
    for module in MODULES:
        mod = importlib.import_module(f"tidemark.plans.{module}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


SQL_FILES = sorted(PLANS.glob("*.sql"))
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda p: p.stem)
def test_job_matches_reference_sql(spark, sql_file, folder):
    base_dir = data_root() / folder
    if not base_dir.exists():
        base_dir = data_root().parent / folder
    if not base_dir.exists():
        pytest.skip(f"no {folder} tables")
    job = job_for(sql_file.stem)
    expected = duckdb_rows(sql_file.read_text(), str(base_dir))
    actual = spark_rows(job(spark, str(base_dir)))
    assert_same_rows(actual, expected)
