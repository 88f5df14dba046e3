"""Tables kept in the catalog from session to session: daily flags and releases of the models."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import duck, mismatch
from events import events, t
from funnelspark import jobs
from funnelspark.plans import refresh, releases
from funnelspark.plans.models import MODELS, build_models
from funnelspark.plans.refresh import REFRESH_DAILY_FLAGS_SQL, FlagRefresh
from funnelspark.plans.releases import PUBLISH_RELEASES_SQL, ModelReleases
from funnelspark.session import new_work_path


def _same(a, b) -> bool:
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("name,sql", [("refresh_daily_flags", REFRESH_DAILY_FLAGS_SQL), ("publish_releases", PUBLISH_RELEASES_SQL)])
def test_odd_tables_match_reference(spark, odd_dir, name, sql):
    got = [tuple(r) for r in getattr(jobs, name)(spark, odd_dir).collect()]
    assert mismatch(got, duck(odd_dir).sql(sql).fetchall()) is None


def _first(spark):
    return events(spark, [(t(1), "view", 2, "s0"), (t(1), "view", 2, "s0"), (t(2), "cart", 3, "s1"), (None, "view", 2, "s0")])


def _second(spark):
    # One row sent again, one late row for the first day, one for a new day and one without a time.
    return events(spark, [(t(1), "view", 2, "s0"), (t(1, 13), "purchase", 2, "s0"), (t(3), "view", None, None), (None, "cart", 2, "s0")])


def test_each_delivery_has_a_session_of_its_own(spark):
    folder = new_work_path(spark, "flags")
    assert FlagRefresh(spark.newSession(), "three_runs", folder).run(_first(spark), 0) == (4, 4)
    second = spark.newSession()
    day_2 = [r for r in second.table("three_runs.daily_flags").where("event_date = '2025-10-02'").inputFiles()]
    assert FlagRefresh(second, "three_runs", folder).run(_second(second), 1) == (3, 7)
    later = spark.newSession()
    flags = {(r.user_id, r.event_date and r.event_date.day): r for r in later.table("three_runs.daily_flags").collect()}
    assert set(flags) == {(2, 1), (3, 2), (None, 3), (2, None)}
    assert (flags[2, 1].viewed, flags[2, 1].purchased, flags[2, 1].total_events) == (1, 1, 3)
    assert (flags[2, None].viewed, flags[2, None].added_to_cart, flags[2, None].total_events) == (1, 1, 2)
    # A day without new rows keeps its files, and a delivery that comes again adds nothing.
    assert later.table("three_runs.daily_flags").where("event_date = '2025-10-02'").inputFiles() == day_2
    assert FlagRefresh(later, "three_runs", folder).run(_second(later), 1) == (3, 7)
    assert [tuple(r) for r in later.table("three_runs.runs").orderBy("delivery").collect()] == [(0, 4, 4), (1, 3, 7)]


def test_a_stopped_run_is_repeated_and_names_are_found_again(spark, monkeypatch):
    folder = new_work_path(spark, "flags")
    refresh = FlagRefresh(spark, "stopped_run", folder)
    refresh.run(_first(spark), 0)
    monkeypatch.setattr(refresh.database, "append", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        refresh.run(_second(spark), 1)
    # A catalog without memory knows none of the names.
    for table in ("events", "daily_flags", "runs"):
        spark.sql(f"DROP TABLE stopped_run.{table}")
    again = FlagRefresh(spark.newSession(), "stopped_run", folder)
    assert again.run(_second(spark), 1) == (3, 7)
    assert again.flags().agg(F.sum("total_events")).first()[0] == 7


@pytest.mark.parametrize("most", [refresh.MOST_HELD, 0])
def test_a_delivery_is_added_without_a_shuffle_of_its_rows(spark, monkeypatch, most):
    monkeypatch.setattr(refresh, "MOST_HELD", most)
    flags, plans = FlagRefresh(spark, f"held_{most}", new_work_path(spark, "flags")), []
    replace = flags.database.replace_partition

    def kept(table, column, value, rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        replace(table, column, value, rows)

    monkeypatch.setattr(flags.database, "replace_partition", kept)
    assert [flags.run(_first(spark), 0), flags.run(_second(spark), 1)] == [(4, 4), (3, 7)]
    assert not any("Repartition" in p or "Rebalance" in p for p in plans) and "Join" not in plans[0]
    # Few keys go to every task, so that the delivery's rows stay where they are.
    assert ("strategy=broadcast" in plans[1]) == (most > 0)


def test_readers_see_whole_releases(spark, monkeypatch):
    folder, rows = new_work_path(spark, "releases"), [_first(spark), _second(spark)]
    ModelReleases(spark.newSession(), "whole_releases", folder).publish(rows[0], 0)
    reader = spark.newSession()

    def check(delivered):
        for name, want in build_models(delivered).items():
            assert _same(reader.table(f"whole_releases.{name}"), want), name

    check(rows[0])
    before = ModelReleases(reader, "whole_releases", folder).test_results().collect()
    # The second release fails at its last model: readers stay with the first.
    with monkeypatch.context() as broken:
        broken.setattr(releases, "conversion_by_arm", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ModelReleases(spark.newSession(), "whole_releases", folder).publish(rows[1], 1)
    check(rows[0])
    for _ in range(2):  # publishing again replaces the release
        ModelReleases(spark.newSession(), "whole_releases", folder).publish(rows[1], 1)
        reader = spark.newSession()
        check(rows[0].unionByName(rows[1]))
    results = ModelReleases(reader, "whole_releases", folder).test_results()
    assert sorted(results.where("release = 0").collect()) == sorted(before)
    with pytest.raises(ValueError):
        ModelReleases(reader, "whole_releases", folder).publish(rows[0], 0)
    assert len(MODELS) == 9
