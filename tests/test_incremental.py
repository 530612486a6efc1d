"""The mart that grows with each load equals the mart built at once."""

from __future__ import annotations

import os
import random

import pytest

from tests.oracle import bag, diff
from tixlake.plans import marts, publishing, reports
from tixlake.sources.tables import MART_ROLES, read_roles


def _split(df, parts, seed):
    return df.randomSplit([1.0] * parts, seed)


def test_every_published_group_has_enough_buyers(spark, data_root):
    tables = read_roles(spark, os.path.join(data_root, "sf0.01"), ("sales", "user"))
    assert not any(diff(publishing.anonymous_sales(tables["sales"], tables["user"]), os.path.join(data_root, "sf0.01"), publishing.ANONYMOUS_SALES_SQL))


def test_revenue_of_tables_that_were_loaded_twice(spark, data_root):
    tables = {r: df.unionByName(df) for r, df in read_roles(spark, os.path.join(data_root, "odd"), MART_ROLES).items()}
    by_category = reports.revenue_by_category(marts.sales_by_category(tables, strict=False))
    assert bag(reports.revenue_by_category_counted(tables).collect(), 4) == bag(by_category.collect(), 4)
    assert bag(reports.revenue_by_month_counted(tables).collect()) == bag(reports.revenue_by_month(marts.sales_by_date(tables)).collect())
