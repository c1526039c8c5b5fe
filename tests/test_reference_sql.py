"""Each report equals its DuckDB reference SQL on the sample tables.

Run on the regular sample and on the sample with nulls, repeated rows and
repeated keys.
"""

import pytest

from sitelens.plans import activity, assets, clicks, forms, menus, pages, panel, touch, viewport
from tests.oracle import assert_same

CASES = [
    (viewport.viewport_band_report, viewport.VIEWPORT_BAND_REPORT_SQL),
    (viewport.band_assign_events, viewport.BAND_ASSIGN_SQL),
    (viewport.band_filter_events, viewport.BAND_FILTER_ABOVE_MEDIUM_SQL),
    (viewport.band_condition_matrix, viewport.BAND_CONDITION_MATRIX_SQL),
    (viewport.media_query_text, viewport.MEDIA_QUERY_TEXT_SQL),
    (viewport.band_daily_share, viewport.BAND_DAILY_SHARE_SQL),
    (viewport.band_primary_per_user, viewport.BAND_PRIMARY_PER_USER_SQL),
    (viewport.band_dwell_time, viewport.BAND_DWELL_TIME_SQL),
    (viewport.band_transition_events, viewport.BAND_TRANSITIONS_SQL),
    (viewport.band_transition_daily, viewport.BAND_TRANSITION_DAILY_SQL),
    (viewport.viewport_orientation_report, viewport.VIEWPORT_ORIENTATION_SQL),
    (viewport.parallax_audience_report, viewport.PARALLAX_AUDIENCE_SQL),
    (clicks.new_window_share_daily, clicks.NEW_WINDOW_SHARE_DAILY_SQL),
    (clicks.link_action_events, clicks.LINK_ACTIONS_SQL),
    (clicks.click_log_ingest, clicks.CLICK_LOG_INGEST_SQL),
    (clicks.click_action_job, clicks.CLICK_ACTION_DAILY_SQL),
    (clicks.click_top_hrefs, clicks.CLICK_TOP_HREFS_SQL),
    (clicks.click_broken_targets, clicks.CLICK_BROKEN_TARGETS_SQL),
    (activity.late_arrival_report, activity.LATE_ARRIVAL_REPORT_SQL),
    (activity.user_daily_activity, activity.USER_DAILY_ACTIVITY_SQL),
    (activity.user_sessions, activity.USER_SESSIONS_SQL),
    (forms.placeholder_fill_values, forms.PLACEHOLDER_FILL_SQL),
    (forms.placeholder_strip_values, forms.PLACEHOLDER_STRIP_SQL),
    (forms.defaults_reset_values, forms.DEFAULTS_RESET_EVEN_SQL),
    (forms.form_field_blank_rate, forms.FORM_FIELD_BLANK_RATE_SQL),
    (forms.form_spec_coverage, forms.FORM_SPEC_COVERAGE_SQL),
    (forms.form_repeat_submitters, forms.FORM_REPEAT_SUBMITTERS_SQL),
    (forms.form_submission_clean_job, forms.FORM_SUBMISSION_CLEAN_SQL),
    (menus.prioritize_menu_entries, menus.PRIORITIZE_PINNED_SQL),
    (menus.menu_top_entries, menus.MENU_TOP_ENTRIES_SQL),
    (menus.menu_moved_summary, menus.MENU_MOVED_SUMMARY_SQL),
    (menus.menu_priority_job, menus.MENU_LABEL_ORDERS_SQL),
    (assets.text_rewrite_assets, assets.TEXT_REWRITE_ASSET_PATHS_SQL),
    (assets.text_rewrite_rule_hits, assets.TEXT_REWRITE_SVG_RULE_HITS_SQL),
    (assets.style_asset_encode_job, assets.STYLE_ASSET_ENCODE_SQL),
    (assets.asset_duplicate_bodies, assets.ASSET_DUPLICATE_BODIES_SQL),
    (touch.swipes, touch.SWIPES_SQL),
    (touch.gestures, touch.GESTURES_SQL),
    (touch.swipe_side_daily, touch.SWIPE_SIDE_DAILY_SQL),
    (touch.swipe_user_rate, touch.SWIPE_USER_RATE_SQL),
    (panel.panel_states, panel.PANEL_STATES_SQL),
    (panel.panel_episodes, panel.PANEL_EPISODES_SQL),
    (panel.panel_close_causes, panel.PANEL_CLOSE_CAUSES_SQL),
    (panel.panel_state_snapshot, panel.PANEL_STATE_SNAPSHOT_SQL),
    (activity.visit_table_job, activity.VISIT_TABLE_SQL),
    (forms.form_source_attribution, forms.FORM_SOURCE_SQL),
    (forms.form_common_answers, forms.FORM_COMMON_ANSWERS_SQL),
    (panel.panel_open_bands, panel.PANEL_OPEN_BANDS_SQL),
    (viewport.responsive_rule_audience, viewport.RESPONSIVE_RULES_SQL),
    (pages.page_latest_fetch, pages.PAGE_LATEST_FETCH_SQL),
    (pages.page_fetch_ingest, pages.PAGE_FETCH_INGEST_SQL),
]


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, data_root, sample, query, sql):
    source = f"{data_root}/{sample}"
    assert_same(query(spark, source), sql, source)


def test_form_reset_job_matches_reference_and_is_idempotent(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.01"
    first = forms.form_reset_job(spark, source, str(tmp_path))
    assert_same(first, forms.FORM_RESET_SQL, source)
    again = forms.form_reset_job(spark, source, str(tmp_path))
    assert_same(again, forms.FORM_RESET_SQL, source)
