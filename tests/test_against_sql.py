"""Every query with a SQL statement of its result, compared row for row on sf0.001."""

from __future__ import annotations

import pytest

from roamcart.jobs import diagnostics, equivalent_sql, incremental, metrics, modeling, planning, rates, reports
from roamcart.jobs.common import Models
from rowcompare import assert_same_rows

_JOB_MODULES = (modeling, metrics, reports, diagnostics, incremental, rates, planning)
_STORED = {"build_orders_mart", "stream_status_upsert"}


def _job(name):
    for module in _JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(n for n in equivalent_sql.EQUIVALENT_SQL if n not in _STORED))
def test_query_matches_sql(spark, data_dir, name):
    source = f"{data_dir}/sf0.001"
    assert_same_rows(_job(name)(spark, source), equivalent_sql.EQUIVALENT_SQL[name], source)


@pytest.mark.parametrize("name", sorted(n for n in equivalent_sql.SQL_OVER_ENRICHED if n not in _STORED))
def test_query_over_enriched_orders_matches_sql(spark, data_dir, enriched_orders, name):
    source = f"{data_dir}/sf0.001"
    before = incremental.DEFAULT_WINDOW_END if name == "history_of_changed_users" else None
    assert_same_rows(_job(name)(spark, source), equivalent_sql.SQL_OVER_ENRICHED[name], source,
                     extra={"orders_enriched": enriched_orders("sf0.001", before)})


@pytest.fixture(scope="module")
def customers_path(spark, data_dir, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('mart')}/customers"
    Models(spark, f"{data_dir}/sf0.001").customers.write.parquet(path)
    return path


@pytest.mark.parametrize("name", sorted(equivalent_sql.SQL_OVER_CUSTOMERS))
def test_query_over_the_customers_mart_matches_sql(spark, data_dir, customers_path, enriched_orders, name):
    source = f"{data_dir}/sf0.001"
    assert_same_rows(_job(name)(spark, source), equivalent_sql.SQL_OVER_CUSTOMERS[name], source,
                     extra={"customers": customers_path, "orders_enriched": enriched_orders("sf0.001")})
