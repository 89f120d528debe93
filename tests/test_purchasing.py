"""Questions to the purchasing extracts, against DuckDB and pandas."""

import os

import pandas as pd
import pytest

from strata.plans import purchasing, reference_sql
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vendor_scorecard_matches_duckdb(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    df = purchasing.vendor_scorecard(spark, data_dir)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(data_dir), reference_sql.load("vendor_scorecard")), df.columns)


def test_null_audit_matches_pandas(spark):
    data_dir = os.path.join(data_root(), "odd")
    tables = {t: pd.read_parquet(f"{data_dir}/{t}.parquet", dtype_backend="pyarrow") for t in purchasing.TABLES}
    expected = set()
    for name, table in tables.items():
        for column in table.columns:
            values = table[column].dropna()
            blank = sum(not v.strip() for v in values if isinstance(v, str))
            loose = None
            if (name, column) in purchasing.REFERENCES:
                other, key = purchasing.REFERENCES[name, column]
                loose = sum(v not in known for known in [set(tables[other][key].dropna())] for v in values)
            expected.add((name, column, len(table), len(table) - len(values), blank, loose))
    assert {tuple(r) for r in purchasing.purchasing_null_audit(spark, data_dir).collect()} == expected


def test_blank_means_any_unicode_white_space(spark):
    # made-up strings: no-break space, ideographic space, newline at the end
    df = spark.createDataFrame([("  　",), ("",), ("\t\n",), ("a ",), (None,)], "s string")
    assert tuple(purchasing.column_gaps(df).first()) == ("s", 5, 1, 3)
