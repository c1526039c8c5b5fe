"""Reports that join several logs, against plain loops on made-up events and exact counts on the samples."""

import collections
import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from sitelens.functions.bands import default_bands, parse_condition
from sitelens.operators.asof import latest_before
from sitelens.operators.menu_changes import common_in_order, compare_menus
from sitelens.operators.stats import frequent_values
from sitelens.plans import activity, clicks, erasure, pages, viewport
from sitelens.sources import read_table
from sitelens.sources.tables import SCHEMAS
from sitelens.storage import read_snapshot
from sitelens.streaming.clicks import run_click_count_job
from tests.oracle import duck_rows

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def test_latest_before_matches_a_loop(spark):
    rng = random.Random(4)
    events = [(k, rng.choice([1, 1, 1, 2, None]), at(rng.randrange(0, 40_000, 50)), f"p{k}") for k in range(400)]
    rows = [(k, rng.choice([1, 1, 2, 3, None]), at(rng.randrange(0, 40_000, 50)) if k % 11 else None) for k in range(300)] * 2
    left = spark.createDataFrame(rows, "n int, who long, sent timestamp")
    right = spark.createDataFrame(events, "id long, who long, ts timestamp, page string")
    found = latest_before(left, right, "who", "sent", "ts", "id", ["page", "id"], split_seconds=900)
    expected = []
    for n, who, sent in rows:
        earlier = [(ts, k, page) for k, w, ts, page in events if who is not None and sent and w == who and ts <= sent]
        _, k, page = max(earlier, default=(None, None, None))
        expected.append((n, page, k))
    assert sorted(((r.n, r.page, r.id) for r in found.collect()), key=str) == sorted(expected, key=str)
    assert "CartesianProduct" not in (plan := found._jdf.queryExecution().toString()) and "BroadcastNestedLoopJoin" not in plan


def test_visits_fold_events_before_sorting_them(spark):
    """Events around the half hours of the clock; only their pieces are sorted into visits."""
    times = {1: [0, 1799, 1800, 3600, 5400, 7201, 9001], 2: [1799, 3599, 5400, 5401, 9000, 10_801], None: [5]}
    rows = [(who, at(t), t % 2 == 1) for who, seconds in times.items() for t in seconds] + [(3, None, True), (3, at(7), True)]
    found = activity.visits(spark.createDataFrame(rows, "user_id long, ts timestamp, odd boolean").where("user_id IS NOT NULL"), {"events": F.lit(True), "odd": F.col("odd")})
    assert sorted((r.user_id, r.visit_start.timestamp() - START.timestamp(), r.visit_end.timestamp() - START.timestamp(), r.events, r.odd) for r in found.collect()) == [
        (1, 0, 5400, 5, 1), (1, 7201, 9001, 2, 2), (2, 1799, 3599, 2, 2), (2, 5400, 5401, 2, 1), (2, 9000, 9000, 1, 0), (2, 10_801, 10_801, 1, 1), (3, 7, 7, 1, 1),
    ]
    assert found._jdf.queryExecution().sparkPlan().toString().count("MergingSessions") == 1


def longest_common(a, b):
    lengths = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, j in itertools.product(range(len(a)), range(len(b))):
        lengths[i + 1][j + 1] = lengths[i][j] + 1 if a[i] == b[j] else max(lengths[i][j + 1], lengths[i + 1][j])
    return lengths[-1][-1]


def test_menu_comparison_matches_a_plain_dynamic_program():
    rng = random.Random(2)
    for _ in range(400):
        before, after = ([(rng.choice("abcdef"), rng.choice("xy")) for _ in range(rng.randrange(14))] for _ in range(2))
        old, new = [h for h, _ in before], [h for h, _ in after]
        assert common_in_order(old, new) == longest_common(old, new)
        added, removed, renamed, moved = compare_menus(before, after)
        assert sorted(old + added) == sorted(new + removed) and not set(added) & set(removed)
        texts = [{h: {t for g, t in links if g == h} for h in set(old) & set(new)} for links in (before, after)]
        assert renamed == sorted(h for h in texts[0] if texts[0][h] != texts[1][h])
        assert moved == len(old) - len(removed) - longest_common(old, new)
        assert compare_menus(after, before) == (removed, added, renamed, moved)


def test_menu_change_log_has_a_row_per_changed_menu(spark, sf001, tmp_path):
    log = {r.page_id: r for r in pages.nav_menu_diff_job(spark, sf001, str(tmp_path)).collect()}
    changes = {r.page_id: r for r in pages.nav_menu_changes(spark, sf001).collect()}
    assert log.keys() == changes.keys() and log
    assert all(r.prev_page_id == changes[k].prev_page_id and len(r.added) - len(r.removed) == changes[k].n_links_after - changes[k].n_links_before for k, r in log.items())


def test_link_usage_matches_counting_one_by_one(spark, sf001, tmp_path):
    latest = {}
    for r in read_table(spark, sf001, "site_pages").where("http_status = 200 AND html <> ''").collect():
        latest[r.url] = max(latest.get(r.url, (START - dt.timedelta(999),)), (r.fetched_at.astimezone(dt.timezone.utc), r.page_id, r.host))
    current = {page: (url, host) for url, (_, page, host) in latest.items()}
    menus = collections.defaultdict(set)
    for r in pages.nav_links_all(spark, sf001).collect():
        if r.page_id in current and r.href not in (None, "", "#", "#navPanel"):
            menus[current[r.page_id][1], r.href].add(current[r.page_id][0])
    used = collections.defaultdict(dict)
    for r in read_table(spark, sf001, "click_log").collect():
        used[r.page_url[8:].split("/")[0], r.href][r.event_id] = r.user_id
    expected = {(*k, len(urls), len(used[k]), len(set(used[k].values()) - {None})) for k, urls in menus.items()}
    assert {tuple(r) for r in pages.nav_link_usage_job(spark, sf001, str(tmp_path)).collect()} == expected


def logs(spark, folder, events):
    """Made-up clicks of (visitor, second, page), and empty other logs."""
    rows = [(k, who, at(s), at(s), page, "/", None, "x") for k, (who, s, page) in enumerate(events)]
    spark.createDataFrame(rows + rows[:5], SCHEMAS["click_log"]).write.parquet(f"{folder}/click_log.parquet")
    for name in ("viewport_log", "touch_log", "panel_log"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def test_path_patterns_match_counting_every_subsequence(spark, tmp_path):
    rng = random.Random(9)
    events, paths = [], []
    for visit in range(120):
        who, start = visit % 7, 10_000 * (visit // 7)
        trail = [rng.choice("aaabbcd") for _ in range(rng.randrange(1, 8))]
        events += [(who, start + 60 * k, f"{page}?ref=nav" if k % 2 else page) for k, page in enumerate(trail)]
        path = [page for page, _ in itertools.groupby(trail)]
        if len(path) > 1:
            paths.append(path)
    logs(spark, str(tmp_path), events + [(None, 5, "a"), (None, 6, "b")])
    held = collections.Counter(s for path in paths for s in {c for n in range(2, len(path) + 1) for c in itertools.combinations(path, n)})
    for share in (0.05, 0.3):
        found = activity.click_path_patterns(spark, str(tmp_path), share=share).collect()
        assert {tuple(r.pages): r.visits for r in found} == {s: n for s, n in held.items() if n >= 2 and n >= share * len(paths)}
        assert all(r.share == r.visits / len(paths) for r in found)


def test_path_patterns_without_visits(spark, tmp_path):
    logs(spark, str(tmp_path), [(1, 0, "a"), (2, 0, "b")])
    assert activity.click_path_patterns(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("sample", ["sf0.01", "odd", "sf0.1"])
def test_visitor_reach_is_close_to_exact_counts(spark, data_root, tmp_path, sample):
    found = {(r.event_date, r.band): r for r in viewport.visitor_reach_job(spark, f"{data_root}/{sample}", str(tmp_path)).collect()}
    columns, rows = duck_rows(viewport.VISITOR_REACH_EXACT_SQL, f"{data_root}/{sample}")
    assert found.keys() == {row[:2] for row in rows}
    for row in rows:
        for name, exact in zip(columns[2:], row[2:], strict=True):
            assert abs(found[row[:2]][name] - exact) <= 0.05 * exact


def test_frequent_values_are_all_found(spark):
    rng = random.Random(3)
    rows = [(g, None if v == 0 else f"v{v}" if v < 30 else f"rare{k}") for k in range(6000) for g in [rng.choice(["a", "a", None])] for v in [min(rng.randrange(200), rng.randrange(200))]]
    counts, totals = collections.Counter(rows), collections.Counter(g for g, _ in rows)
    found = frequent_values(spark.createDataFrame(rows, "g string, v string"), ["g"], "v", 0.01, least=2, buckets=64).collect()
    assert {(r.g, r.v): (r.rows, r.share) for r in found} == {k: (n, n / totals[k[0]]) for k, n in counts.items() if n >= 2 and 100 * n >= totals[k[0]]}


def test_restated_counts_complete_the_stream(spark, tmp_path):
    # Made-up clicks: on time, late, replayed, and one dated ahead of its arrival.
    def click(k, ts, received, href="/"):
        return (k, 1, at(ts), at(received), "https://a/", href, None, None)

    rows = [click(1, 100, 100), click(1, 100, 100), click(2, 200, 900), click(3, 4000, 9000, "#"), click(4, 9000, 100), click(5, 7300, 7300), click(6, 90_000, 90_000)]
    log = spark.createDataFrame(rows, SCHEMAS["click_log"])
    log.coalesce(1).write.parquet(f"{tmp_path}/in/0")
    spark.createDataFrame([click(7, 10**6, 10**6)], SCHEMAS["click_log"]).coalesce(1).write.parquet(f"{tmp_path}/in/1")
    counts = run_click_count_job(spark, f"{tmp_path}/in/*", f"{tmp_path}/counts", f"{tmp_path}/check", max_files_per_trigger=1)
    hour = F.unix_timestamp("window_start") - int(START.timestamp())
    seen = {(r.h // 3600, r.action, r.clicks) for r in counts.select(hour.alias("h"), "action", "clicks").collect()}
    assert seen == {(0, "same_window", 1), (2, "same_window", 2), (25, "same_window", 1)}
    for _ in range(2):
        table = clicks.restate_click_counts(spark, counts, log, f"{tmp_path}/restated")
        found = {(r.h // 3600, r.action, r.clicks, r.late_clicks) for r in table.select(hour.alias("h"), "action", "clicks", "late_clicks").collect()}
        assert found == {(0, "same_window", 2, 1), (1, "ignore", 1, 1), (2, "same_window", 2, 0), (25, "same_window", 1, 0)}


def test_conditions_are_read_as_stylesheets_write_them():
    bands = default_bands()
    read = {text: (op, band.name) for text in ("<=medium", ">=small", "<large", ">large", "!small", "default") for op, band in [parse_condition(text, bands)]}
    assert read == {"<=medium": ("<=", "medium"), ">=small": (">=", "small"), "<large": ("<", "large"), ">large": (">", "large"), "!small": ("!", "small"), "default": ("=", "default")}
    for wrong in ("<= medium", "Medium", "", "=medium", "<=", "medium "):
        with pytest.raises(ValueError):
            parse_condition(wrong, bands)


def test_every_link_query_reads_each_page_once(spark, sf001):
    for query in (pages.nav_links_all, pages.nav_menu_all, pages.nav_distinct_hrefs_approx):
        plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_erasing_visitors_leaves_all_other_rows(spark, data_root, tmp_path, sample):
    source = f"{data_root}/{sample}"
    asking = read_table(spark, source, "click_log").where("user_id % 10 = 1").select("user_id")
    asking = asking.union(read_table(spark, source, "touch_log").where("user_id % 10 = 1").select("user_id")).union(spark.createDataFrame([(None,)], "user_id long"))
    gone = {r.user_id for r in asking.collect()} - {None}
    report = {r.table_name: r for r in erasure.erase_visitors(spark, source, asking, str(tmp_path)).collect()}
    sent = {r.submission_id for r in read_table(spark, source, "form_submissions").collect() if r.user_id in gone}
    for name, row in report.items():
        key, keys = ("submission_id", sent) if name == "form_values" else ("user_id", gone)
        before = read_table(spark, source, name).collect()
        left = collections.Counter(read_snapshot(spark, f"{tmp_path}/{name}").select(*SCHEMAS[name].names).collect())
        assert left == collections.Counter(r for r in before if r[key] not in keys)
        assert (row.rows_before, row.rows_left) == (len(before), left.total()) and row.rows_erased == len(before) - left.total()
    assert len(report) == 6 and gone
