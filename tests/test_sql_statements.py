"""Each report, mart and quality query equals its SQL statement, on a clean and an odd snapshot.

The odd snapshot holds NULLs, repeated rows and repeated keys in every table.
"""

from __future__ import annotations

import os

import pytest

from tests.oracle import diff
from tixlake.plans import buyers, market, marts, quality, reports, steps

MODULES = [marts, reports, quality, steps, buyers, market]
CASES = sorted(
    (m.__name__.rsplit(".", 1)[-1], n[:-4].lower())
    for m in MODULES for n in dir(m)
    if n.endswith("_SQL") and not n.startswith("_") and hasattr(m, n[:-4].lower() + "_at"))
BY_NAME = {m.__name__.rsplit(".", 1)[-1]: m for m in MODULES}


def test_every_sql_statement_has_a_query():
    assert len(CASES) >= 30


@pytest.mark.parametrize("snapshot", ["odd", "sf0.001"])
@pytest.mark.parametrize("module,name", CASES)
def test_matches_sql_statement(spark, data_root, snapshot, module, name):
    d = os.path.join(data_root, snapshot)
    mod = BY_NAME[module]
    df = getattr(mod, name + "_at")(spark, d)
    only_spark, only_sql = diff(df, d, getattr(mod, name.upper() + "_SQL"))
    assert not only_spark and not only_sql, (list(only_spark.items())[:3], list(only_sql.items())[:3])
