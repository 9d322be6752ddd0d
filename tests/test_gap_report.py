import os

import pytest

from clipstream.plans import operations
from tests.conftest import data_root
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, scale):
    root = os.path.join(data_root(), scale)
    assert_same(operations.operations_gap_report(spark, root), root, operations.OPERATIONS_GAP_REPORT_SQL)
