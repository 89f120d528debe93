"""The one-pass history replay and extract-by-extract loading give the same
dimensions."""

import os

import pytest

from strata.plans import dimensions as D
from strata.sources.tables import read_table
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_employee_paths_agree(spark, folder):
    raw = read_table(spark, os.path.join(data_root(), folder), "staff_snapshots")
    a = sorted(map(tuple, D.build_employee_dimension(spark, raw).collect()), key=str)
    b = sorted(map(tuple, D.build_employee_dimension_by_loads(spark, raw).collect()), key=str)
    assert a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_paths_agree(spark, folder):
    raw, flat = D.product_source(spark, os.path.join(data_root(), folder))
    a = sorted(map(tuple, D.build_product_dimension(spark, raw, flat).collect()), key=str)
    b = sorted(map(tuple, D.build_product_dimension_by_loads(spark, raw, flat).collect()), key=str)
    assert a == b
