"""Every query with reference SQL returns exactly the rows the SQL states."""

import pytest

import compare
from tables import data_dir
from encore.operators.sql import available, reference_sql
from encore.plans import warehouse

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    root = data_dir(request.param)
    return root, compare.duck_connection(root)


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, scale, name):
    root, con = scale
    df = getattr(warehouse, name)(spark, root)
    problem = compare.diff(df, con, reference_sql(name), ordered=name.endswith("_sorted"))
    assert problem is None, problem
