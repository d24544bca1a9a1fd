"""Tests that jobs needing several views of the order lines join them to orders only once."""

import pytest

from basketspace.plans import advice
from basketspace.plans.context import JobContext
from basketspace.settings import DEFAULTS, Settings
from basketspace.sources.tables import Shop
from tests.comparing import assert_same_rows


@pytest.fixture
def scans(monkeypatch) -> list[Shop]:
    """Record each access to ``Shop.order_lines`` to count the plans built on that table."""
    calls, original_getter = [], Shop.order_lines.fget

    def spy_order_lines(shop):
        calls.append(shop)
        return original_getter(shop)

    monkeypatch.setattr(Shop, "order_lines", property(spy_order_lines))
    return calls


def test_recommend_metric_scans_order_lines_once(spark, data_dirs, scans):
    assert advice.recommend_metric(spark, data_dirs["odd"]).count() == 2
    assert len(scans) == 1


@pytest.mark.parametrize(
    "settings", [DEFAULTS, Settings(features=("total_orders", "category_spread"))]
)
def test_both_spaces_matches_separately_built_spaces(spark, data_dirs, settings):
    context = JobContext(spark, data_dirs["odd"], settings)
    profiles, purchases = context.both_spaces
    assert_same_rows(profiles.features.toArrow(), context.profiles.features.toArrow())
    assert sorted(purchases.points.collect()) == sorted(
        context.purchases.points.collect()
    )


def test_metric_verdicts_scans_order_lines_once(spark, data_dirs, scans):
    verdicts_df = advice.metric_verdicts(spark, data_dirs["odd"])
    assert verdicts_df.filter("dataset in ('profile', 'purchase')").count() == 10
    assert len(scans) == 1
