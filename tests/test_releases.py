"""Tests for publishing silver and gold releases with concurrent readers."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from farehouse.analyses import ANALYSES
from farehouse.layers import PublishedLayers
from farehouse.plans import releases as releases_module
from farehouse.plans.refresh import register_layers
from farehouse.plans.releases import ReleaseManager
from tests.building import YELLOW_FEBRUARY, YELLOW_JANUARY, open_warehouse, make_trip
from tests.comparing import collect_sorted_rows


@pytest.fixture
def releases(warehouse, inbox):
    manager = ReleaseManager(warehouse)
    manager.publish(inbox.accepted([make_trip(total_amount=1.0)]))
    return manager


@pytest.fixture
def newer(inbox):
    return inbox.accepted([make_trip("2023-02-01", total_amount=2.0)], YELLOW_FEBRUARY)


def collect_amounts(*dfs):
    return [
        amount for df in dfs for (amount,) in collect_sorted_rows(df, "total_amount")
    ]


def read_published_views(warehouse):
    view_names = ("trips", "trips_by_hour")
    return [
        warehouse.spark.table(f"{warehouse.name}_published.{name}")
        for name in view_names
    ]


def test_current_raises_before_first_publish(warehouse):
    with pytest.raises(LookupError):
        ReleaseManager(warehouse).current()


def test_publish_updates_views_without_changing_pinned_release(
    warehouse, releases, newer
):
    pinned_release = releases.current()
    assert releases.publish(newer) == 2
    assert collect_amounts(pinned_release.silver, pinned_release.gold) == [1.0, 1.0]
    assert collect_amounts(*read_published_views(warehouse)) == [2.0, 2.0]


def test_report_reads_consistent_snapshot_during_publish(releases, newer):
    def run_report():
        layers = PublishedLayers(releases.current(), [YELLOW_JANUARY, YELLOW_FEBRUARY])
        return tuple(collect_sorted_rows(ANALYSES["monthly_average_amount"](layers)))

    results = [run_report()]
    with ThreadPoolExecutor(1) as pool:
        publish_future = pool.submit(releases.publish, newer)
        while not publish_future.done():
            results.append(run_report())
    assert {*results, run_report()} == {
        (("yellow", 2023, 1, 1.0),),
        (("yellow", 2023, 2, 2.0),),
    }


def test_partially_written_release_is_not_visible(
    warehouse, releases, inbox, newer, monkeypatch
):
    def raise_interrupted(*_args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(releases_module, "hourly_rollup", raise_interrupted)
        releases.publish(inbox.accepted([make_trip("2023-01-20", total_amount=66.0)]))

    restarted = open_warehouse(warehouse.spark, warehouse.location)
    register_layers(restarted)
    assert (
        collect_amounts(
            *read_published_views(warehouse), *read_published_views(restarted)
        )
        == [1.0] * 4
    )
    assert ReleaseManager(restarted).publish(newer) == 2
    assert collect_amounts(*read_published_views(restarted)) == [2.0, 2.0]


def test_expire_retains_latest_releases_and_preserves_numbering(
    warehouse, releases, newer
):
    releases.publish(newer)
    releases.expire(keep=1)
    assert collect_amounts(
        warehouse.spark.table(f"{warehouse.name}_published.trips_by_release")
    ) == [2.0]
    assert releases.publish(newer) == 3
    with pytest.raises(ValueError):
        releases.expire(keep=0)
