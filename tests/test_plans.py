"""Physical plan shapes: pushdown, pruning, broadcasts and shuffles."""

import pytest

from sitelens.plans import clicks, forms, pages, panel, touch, viewport


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_aqe(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_band_filter_pushes_literal_bounds_into_the_scan(spark, sf001):
    plan = plan_of(viewport.band_filter_events(spark, sf001))
    assert "GreaterThanOrEqual(width,981)" in plan
    assert "ReadSchema: struct<event_id:bigint,user_id:bigint,ts:timestamp,width:int>" in plan


def test_band_tagging_needs_no_join(spark, sf001):
    plan = plan_of(viewport.band_assign_events(spark, sf001))
    assert "Join" not in plan


def test_field_specs_are_broadcast(spark, sf001):
    plan = plan_of(forms.placeholder_fill_values(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("query", [touch.swipes, panel.panel_states, viewport.band_dwell_time])
def test_sequence_input_is_shuffled_once(no_aqe, sf001, query):
    plan = plan_of(query(no_aqe, sf001))
    shuffles = [ln for ln in plan.splitlines() if "REPARTITION_BY_COL" in ln and "ReusedExchange" not in ln]
    assert len(shuffles) == 1
    assert "ReusedExchange" in plan


def test_only_page_ids_and_bodies_reach_the_html_reader(spark, sf001):
    plan = plan_of(pages.nav_links_all(spark, sf001))
    assert "ReadSchema: struct<page_id:bigint,html:string>" in plan
    assert "ArrowEvalPython" in plan


@pytest.mark.parametrize("query", [lambda spark, source: pages.current_menus(pages.read_table(spark, source, "site_pages")), pages.nav_broken_links])
def test_page_bodies_are_read_once_and_not_shuffled(no_aqe, sf001, query):
    plan = plan_of(query(no_aqe, sf001))
    assert len([line for line in plan.splitlines() if "ReadSchema" in line and "html:string" in line]) == 1
    assert plan.count("ArrowEvalPython") == 1


def test_clicks_are_counted_before_their_targets_are_joined(no_aqe, sf001):
    plan = plan_of(clicks.click_broken_targets(no_aqe, sf001))
    assert "HashAggregate" not in plan[: plan.index("Join")]


def test_latest_fetch_is_one_aggregation(spark, sf001):
    plan = plan_of(pages.page_latest_fetch(spark, sf001))
    assert "Window" not in plan
    assert "partial_max_by" in plan


def test_job_folders_are_keyed_by_source(spark):
    from sitelens.storage import job_dir

    a = job_dir(spark, "form_values_clean", "/data/site-a")
    assert a == job_dir(spark, "form_values_clean", "/data/site-a/")
    assert a != job_dir(spark, "form_values_clean", "/data/site-b")
