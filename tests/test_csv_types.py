"""Type inference for CSV files whose columns nobody declared. All fields are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.plans.csv_types import field_kind, store_inferred
from tidemark.sources.csv_files import read_hour_csvs

FILES = {"2025/03/12/00": ['1,true,1.5,07,"a, ""b"""', "2,FALSE, -2e3 ,+7, x ", "NA,null,,-1,NaN"],
         "2025/03/12/01": ["3,False,4,99999999999999999999,", "4,,.5,1,1"]}


def test_every_column_gets_the_type_that_fits_all_its_fields(spark, tmp_path):
    for hour, lines in FILES.items():
        (tmp_path / hour).mkdir(parents=True)
        (tmp_path / hour / "data.csv").write_text("\n".join(["n,flag,share,big,a.b`c", *lines]) + "\n")
    for _ in range(2):
        report = store_inferred(spark, f"{tmp_path}/2025/*/*/*/data.csv", f"{tmp_path}/table").collect()
    assert {(r.hour_path[-2:], r.position): (r.file_type, r.table_type, r.n_missing) for r in report} == {
        ("00", 1): ("bigint", "bigint", 1), ("00", 2): ("boolean", "boolean", 1), ("00", 3): ("double", "double", 1),
        ("00", 4): ("bigint", "string", 0), ("00", 5): ("string", "string", 1),
        ("01", 1): ("bigint", "bigint", 0), ("01", 2): ("boolean", "boolean", 1), ("01", 3): ("double", "double", 0),
        ("01", 4): ("string", "string", 0), ("01", 5): ("bigint", "string", 1)}
    table = spark.read.parquet(f"{tmp_path}/table")
    assert table.dtypes[:4] == [("n", "bigint"), ("flag", "boolean"), ("share", "double"), ("big", "string")]
    rows = {tuple(r)[:5] for r in table.collect()}
    assert table.count() == 5 and (1, True, 1.5, "07", 'a, "b"') in rows and (2, False, -2000.0, "+7", " x ") in rows
    assert (None, None, None, "-1", None) in rows and (3, False, 4.0, "9" * 20, None) in rows and (4, None, 0.5, "1", "1") in rows


@pytest.mark.parametrize("kind, fields", {
    "missing": [None, "", "NaN", "-1.#IND"], "boolean": ["true", "FALSE", "tRuE"], "integer": ["0", " +7 ", "-9223372036854775808"],
    "digits": ["9223372036854775808"], "fraction": ["1.", " .5", "-2E3", "1e-400"],
    "text": ["true ", "1\n", "\t1", "1 2", ".", "e5", "+", " ", "0x1", "١", "falſe", "1.5\n"]}.items())
def test_every_field_is_of_one_kind(spark, kind, fields):
    rows = spark.createDataFrame([(f,) for f in fields], "field string")
    assert [r.kind for r in rows.select(field_kind(F.col("field")).alias("kind")).collect()] == [kind] * len(fields)


def test_hour_is_sought_only_in_the_end_of_a_path(spark, tmp_path):
    folder = tmp_path / "2024/01/01/00" / "a2025/03/12/01"
    folder.mkdir(parents=True)
    (folder / "data.csv").write_text("name,value\na,1\n")
    rows = read_hour_csvs(spark, f"{folder}/data.csv")
    assert [tuple(r) for r in rows.collect()] == [("2025/03/12/01", "a", "1")]
    assert "substring_index" in rows._jdf.queryExecution().optimizedPlan().toString()
