"""Operators on small hand-built inputs, and running scans against loops."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sitelens.functions.bands import Band, condition, default_bands
from sitelens.operators.bands import band_assign, band_filter, band_in_force, band_transitions
from sitelens.operators.clicks import link_actions
from sitelens.operators.forms import defaults_reset, placeholder_fill, placeholder_strip
from sitelens.operators.links import nav_menu
from sitelens.operators.panel import open_episodes, toggle_state
from sitelens.operators.ranking import prioritize
from sitelens.operators.rewrite import  text_rewrite_many
from sitelens.operators.sequence import sequence_scan
from sitelens.operators.stats import exact_median
from sitelens.operators.touch import gesture_summary, swipe_detect

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def ts(seconds):
    return T0 + dt.timedelta(seconds=seconds)


SPEC_COLS = "field_id int, form_id int, name string, type string, placeholder string, default_value string, seq int"
# Made-up field specs for the tests.
SPECS = [
    (0, 1, "name", "text", "Name", "", 1),
    (1, 1, "message", "textarea", "Message", "Hello", 2),
    (2, 1, "pw", "password", "Password", "", 3),
    (3, 1, "pw-polyfill-field", "text", "Password", "", 4),
    (4, 1, "email", "email", "Email", None, 5),
    (5, 1, "optin", "checkbox", None, "on", 6),
    (6, 1, "topic", "select", None, "general", 7),
    (7, 1, "send", "submit", None, "Send", 8),
]


def specs(spark):
    return spark.createDataFrame(SPECS, SPEC_COLS)


def test_link_actions_first_rule_wins(spark):
    df = spark.createDataFrame(
        [(1, "#", "_blank"), (2, "#top", None), (3, "/x", "_BLANK"), (4, None, None), (5, "#navPanel", "_blank"),
         (6, "", None), (7, "https://e.org/", "_blank")],
        "event_id long, href string, target string",
    )
    got = dict(link_actions(df).select("event_id", "action").collect())
    assert got == {1: "ignore", 2: "same_window", 3: "same_window", 4: "ignore", 5: "close", 6: "ignore",
                   7: "new_window"}


def test_band_assign_edges_and_nulls(spark):
    df = spark.createDataFrame([(1, 360), (2, 361), (3, 1680), (4, 1681), (5, None), (6, -5), (7, 0)], "id int, width int")
    got = dict(band_assign(df, "width", default_bands()).select("id", "band").collect())
    assert got == {1: "xxsmall", 2: "xsmall", 3: "xlarge", 4: "default", 5: None, 6: "xxsmall", 7: "xxsmall"}
    frac = spark.createDataFrame([(360.5,)], "width double")
    assert band_assign(frac, "width", default_bands()).first()["band"] is None


def test_overlapping_bands_are_rejected(spark):
    bands = spark.createDataFrame([("a", None, 10), ("b", 10, 20)], "band string, lo int, hi int")
    with pytest.raises(ValueError):
        band_assign(spark.createDataFrame([(1,)], "width int"), "width", bands)


@pytest.mark.parametrize(
    "op,expected",
    [(">=", {1000, 1100, 980, 981, 737}), ("<=", {500, 980, 737}), (">", {1000, 1100, 981}), ("<", {500}),
     ("!", {500, 1000, 1100, 981}), ("=", {980, 737})],
)
def test_band_filter_operators(spark, op, expected):
    df = spark.createDataFrame([(w,) for w in [1000, 1100, 980, 981, 737, 500, None]], "width int")
    got = {r["width"] for r in band_filter(df, "width", default_bands(), op, "medium").collect()}
    assert got == expected


def test_band_filter_unbounded_ends(spark):
    df = spark.createDataFrame([(-5,), (9999,), (None,)], "width int")
    bands = default_bands()
    assert band_filter(df, "width", bands, "<", "xxsmall").count() == 0
    assert band_filter(df, "width", bands, ">", "default").count() == 0
    assert band_filter(df, "width", bands, ">=", "xxsmall").count() == 2
    with pytest.raises(ValueError):
        band_filter(df, "width", bands, "=", "huge")


def test_band_filter_reaches_the_scan(spark, tmp_path):
    path = str(tmp_path / "v")
    spark.createDataFrame([(1, 1000), (2, 10)], "event_id long, width int").write.parquet(path)
    plan = band_filter(spark.read.parquet(path), "width", default_bands(), ">", "medium")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(width), GreaterThanOrEqual(width,981)]" in plan


def test_band_transitions_example(spark):
    rows = [(1, ts(i), i, w) for i, w in enumerate([1000, 1100, 980, 981])]
    df = spark.createDataFrame(rows, "user_id long, ts timestamp, event_id long, width int")
    got = [(r["width"], r["edge"]) for r in band_transitions(df, "user_id", "width", default_bands(), ">", "medium").orderBy("ts").collect()]
    assert got == [(1000, "enter"), (980, "leave"), (981, "enter")]


def _touch_df(spark, rows):
    return spark.createDataFrame(rows, "user_id long, ts timestamp, event_id long, kind string, x int, y int")


def test_swipe_detect_example(spark):
    rows = [(1, ts(0), 1, "start", 100, 100), (1, ts(1), 2, "move", 150, 100), (1, ts(2), 3, "move", 151, 120),
            (1, ts(3), 4, "move", 151, 119), (1, ts(4), 5, "move", 200, 100)]
    got = [tuple(r) for r in swipe_detect(_touch_df(spark, rows)).select("gesture_id", "side", "event_id").collect()]
    assert got == [(1, "right", 4)]


def test_swipe_detect_ignores_moves_before_start_and_null_coordinates(spark):
    rows = [(1, ts(0), 1, "move", 0, 0), (1, ts(1), 2, "start", None, 5), (1, ts(2), 3, "start", 100, 100),
            (1, ts(3), 4, "move", None, 100), (1, ts(4), 5, "end", None, None), (1, ts(5), 6, "move", 100, 40),
            (1, ts(6), 7, "move", 100, 30)]
    got = [tuple(r) for r in swipe_detect(_touch_df(spark, rows)).select("gesture_id", "side", "event_id").collect()]
    assert got == [(3, "top", 6)]
    summary = gesture_summary(_touch_df(spark, rows)).collect()
    assert [(r["gesture_id"], r["moves"], r["max_abs_dy"], r["swiped"], r["duration_ms"]) for r in summary] == [
        (3, 2, 70, True, 4000)
    ]


def test_toggle_state_example(spark):
    kinds = ["toggle", "escape", "toggle", "toggle", "outside_click", "outside_click", "Toggle", None]
    rows = [(1, "navPanel", ts(i), i, k) for i, k in enumerate(kinds)]
    df = spark.createDataFrame(rows, "user_id long, panel string, ts timestamp, event_id long, kind string")
    got = [r["visible"] for r in toggle_state(df, hide_on=()).orderBy("event_id").collect()]
    assert got == [True, True, False, True, False, False, False, False]


def _loop_state(kinds, hide):
    out, v = [], False
    for k in kinds:
        if k == "toggle":
            v = not v
        elif k in hide:
            v = False
        out.append(v)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_toggle_state_and_episodes_match_a_loop_across_slices(spark, seed):
    rnd = random.Random(seed)
    kinds = ["toggle", "toggle", "escape", "nav_link", "inside_click", "outside_click", "swipe", "close_link", None]
    rows = []
    eid = 0
    for user in range(3):
        t = 0.0
        for _ in range(rnd.randint(1, 60)):
            t += rnd.choice([0.0, 0.5, 3.0, 70.0])
            eid += 1
            rows.append((user, "navPanel", ts(t), eid, rnd.choice(kinds)))
    rows += rows[:5]  # replayed copies
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "user_id long, panel string, ts timestamp, event_id long, kind string")
    hide = {"outside_click", "close_link", "nav_link", "swipe"}
    got = {r["event_id"]: r["visible"] for r in toggle_state(df, split_seconds=5).collect()}
    uniq = sorted(set(rows), key=lambda r: (r[0], r[2], r[3]))
    want = {}
    episodes = []
    for user in range(3):
        evs = [r for r in uniq if r[0] == user]
        states = _loop_state([r[4] for r in evs], hide)
        want.update({r[3]: s for r, s in zip(evs, states)})
        prev, open_row = False, None
        for r, s in zip(evs, states):
            if s and not prev:
                open_row = r
            if prev and not s:
                episodes.append((open_row[3], r[3]))
                open_row = None
            prev = s
        if open_row is not None:
            episodes.append((open_row[3], None))
    assert got == want
    eps = sorted((r["open_event_id"], r["close_event_id"]) for r in open_episodes(df, split_seconds=5).collect())
    assert eps == sorted(episodes, key=lambda e: (e[0], e[1] if e[1] is not None else -1))


@pytest.mark.parametrize("seed", [4, 5])
def test_sequence_scan_matches_loops(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for key in range(4):
        for pos in range(rnd.randint(1, 40)):
            rows.append((key, pos, rnd.randint(0, 9) // 3, rnd.choice([None, rnd.randint(0, 5)])))
    df = spark.createDataFrame(rows, "k int, pos int, split long, v int").repartition(3)
    out = sequence_scan(
        df, ["k"], ["pos"], "split",
        {"s": ("sum", F.coalesce(F.col("v"), F.lit(0))), "tot": ("total", F.lit(1)), "last": ("last", F.col("v")),
         "lastb": ("last_before", F.col("v")), "prev": ("prev", F.col("pos")), "next": ("next", F.col("pos"))},
    ).collect()
    # The split column must grow with the order; sort rows so it does.
    got = {(r["k"], r["pos"]): (r["s"], r["tot"], r["last"], r["lastb"], r["prev"], r["next"]) for r in out}
    by_key = {}
    for k, pos, split, v in rows:
        by_key.setdefault(k, []).append((split, pos, v))
    for k, items in by_key.items():
        items.sort()
        s, last = 0, None
        for i, (_split, pos, v) in enumerate(items):
            lastb = last
            s += v or 0
            last = v if v is not None else last
            prev = items[i - 1][1] if i else None
            nxt = items[i + 1][1] if i + 1 < len(items) else None
            assert got[(k, pos)] == (s, len(items), last, lastb, prev, nxt)


def test_prioritize_examples(spark):
    cases = {1: set("bc"), 2: set("ac"), 3: set()}
    rows = [(m, i, p, lab in chosen, lab) for m, chosen in cases.items() for i, (p, lab) in enumerate(zip([1, 2, 3, 4], "abcd"))]
    df = spark.createDataFrame(rows, "menu_id long, entry_id long, pos int, pinned boolean, label string")
    out = prioritize(df, "menu_id", "pos", F.col("pinned"), "entry_id", split_positions=2).collect()
    orders = {}
    for r in sorted(out, key=lambda r: (r["menu_id"], r["new_pos"])):
        orders.setdefault(r["menu_id"], []).append(r["label"])
    assert {m: "".join(v) for m, v in orders.items()} == {1: "cbad", 2: "cabd", 3: "abcd"}


def test_form_rules(spark):
    values = spark.createDataFrame(
        [(1, 0, ""), (1, 0, " "), (1, 0, "Name"), (2, 0, None), (2, 2, ""), (2, 4, "Email"), (2, 3, "x"), (3, 99, "keep")],
        "submission_id long, field_id int, value string",
    )
    fill = placeholder_fill(values, specs(spark)).collect()
    assert [(r["value"], r["is_placeholder"]) for r in fill] == [
        ("Name", True), (" ", False), ("Name", True), ("Name", True), ("", False), ("Email", False), ("x", False),
        ("keep", False)]
    strip = placeholder_strip(values, specs(spark)).collect()
    assert [(r["field_id"], r["value"]) for r in strip] == [(0, ""), (0, " "), (0, ""), (0, None), (2, ""), (4, "Email"), (99, "keep")]
    reset_in = spark.createDataFrame([(2, f, "x") for f in (0, 1, 2, 5, 6, 7, 99)] + [(1, 0, "x")], "submission_id long, field_id int, value string")
    order = [F.col("submission_id").desc(), "field_id"]
    reset = defaults_reset(reset_in, specs(spark), F.col("submission_id") % 2 == 0).orderBy(*order).collect()
    assert [r["value"] for r in reset] == ["Name", "Hello", "", "on", "general", "x", "x", "x"]
    again = defaults_reset(defaults_reset(reset_in, specs(spark), F.col("submission_id") % 2 == 0), specs(spark), F.col("submission_id") % 2 == 0)
    assert [r["value"] for r in again.orderBy(*order).collect()] == [r["value"] for r in reset]


def test_many_rules_equal_every_rule_in_order(spark):
    """Short made-up rules over two letters, so that replacements keep making room for later rules."""
    rnd = random.Random(4)

    def word(least, most):
        return "".join(rnd.choices("ab", k=rnd.randint(least, most)))

    texts = [(i, None if i == 7 else word(0, 60)) for i in range(300)]
    df = spark.createDataFrame(texts, "i int, t string")
    for _ in range(4):
        rules = [(word(2, 6), rnd.choice([None, word(0, 4)])) for _ in range(60)]
        want = {}
        for i, text in texts:
            new = text
            for search, replacement in rules:
                new = new if new is None else new.replace(search, replacement or "")
            want[i] = (new, new != text)
        assert {r["i"]: (r["t"], r["changed"]) for r in text_rewrite_many(df, "t", rules).collect()} == want
    assert text_rewrite_many(df, "t", []).where("changed").isEmpty()
    with pytest.raises(ValueError, match="empty"):
        text_rewrite_many(df, "t", [("", "a")])


def test_band_in_force_matches_trying_every_band(spark):
    rnd = random.Random(6)
    history = []
    for site in ("a", "b"):
        for since in (0, 500, 7000):
            cuts = sorted(rnd.sample(range(1, 90), 3))
            ends = zip([None, *[c + 1 for c in cuts]], [*cuts, None if since else 95], strict=True)
            history += [(site, ts(since), f"{site}{since}-{n}", lo, hi) for n, (lo, hi) in enumerate(ends)]
    rows = [(i, rnd.choice(["a", "a", "b", "c", None]), ts(rnd.choice([-5, 0, 499, 500, 501, 6999, 7000, 90_000])), rnd.choice([None, *range(100)])) for i in range(400)]
    rows += [(1000, "a", None, 5), *rows[:3]]

    def plain(site, at, width):
        starts = [since for s, since, *_ in history if s == site and at is not None and since <= at]
        return next((band for s, since, band, lo, hi in history if starts and width is not None and (s, since) == (site, max(starts))
                     and (lo is None or lo <= width) and (hi is None or width <= hi)), None)

    df = spark.createDataFrame(rows, "i int, site string, at timestamp, width int")
    found = band_in_force(df, "width", "site", "at", spark.createDataFrame(history, "site string, valid_from timestamp, band string, lo int, hi int"))
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["i"], r["band"] or "") for r in found.collect()) == sorted((i, plain(site, at, width) or "") for i, site, at, width in rows)


def test_nav_menu_markup_and_escaping(spark):
    links = spark.createDataFrame(
        [(1, 1, 1, "", "_blank", "C"), (1, 0, 0, '/a?x=1&y="2"', None, "A & <B>")],
        "page_id long, link_pos int, depth int, href string, target string, text string",
    )
    menu = nav_menu(links).first()
    assert menu["n_links"] == 2
    assert menu["menu_html"] == (
        '<a class="link depth-0" href="/a?x=1&amp;y=&quot;2&quot;"><span class="indent-0"></span>A &amp; &lt;B&gt;</a>'
        '<a class="link depth-1" target="_blank"><span class="indent-1"></span>C</a>'
    )


def test_exact_median_even_and_odd(spark):
    df = spark.createDataFrame([("a", 1.0, 1), ("a", 5.0, 2), ("a", 3.0, 3), ("b", 2.0, 4), ("b", 4.0, 5)], "k string, v double, id int")
    got = dict(exact_median(df, ["k"], "v", "id", 1.0).collect())
    assert got == {"a": 3.0, "b": 3.0}


def test_condition_never_matches_null(spark):
    df = spark.createDataFrame([(None,)], "v int")
    assert df.filter(condition(F.col("v"), Band("all", None, None), ">=")).count() == 0
