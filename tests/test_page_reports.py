"""Page and link reports against brute-force Python over the sample tables."""

import collections
import hashlib
import html as htmllib
import random
import re

import pyarrow.parquet as pq
import pytest

from sitelens.functions.html import nav_links_of
from sitelens.operators.links import good_pages
from sitelens.plans import activity, clicks, forms, pages, viewport
from sitelens.sources import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request, data_root):
    return f"{data_root}/{request.param}"


def rows(source, table):
    return pq.read_table(f"{source}/{table}.parquet").to_pylist()


def good(p):
    return p["http_status"] == 200 and p["html"] not in (None, "")


def latest(fetches):
    return max(fetches, key=lambda p: (p["fetched_at"], p["page_id"]))


def latest_good_by_url(source):
    by_url = collections.defaultdict(list)
    for p in rows(source, "site_pages"):
        if good(p):
            by_url[p["url"]].append(p)
    return {u: latest(ps) for u, ps in by_url.items()}


def latest_by_url(source):
    by_url = collections.defaultdict(list)
    for p in rows(source, "site_pages"):
        by_url[p["url"]].append(p)
    return {u: latest(ps) for u, ps in by_url.items()}


def esc(s):
    return htmllib.escape(s, quote=False).replace('"', "&quot;")


def render(links):
    out = []
    for d, h, t, tx in links:
        attrs = (f' target="{esc(t)}"' if t else "") + (f' href="{esc(h)}"' if h else "")
        out.append(f'<a class="link depth-{d}"{attrs}><span class="indent-{d}"></span>{esc(tx)}</a>')
    return "".join(out)


def internal(href, host):
    if href is None:
        return None
    site = "https://" + host
    if href.startswith("/") and not href.startswith("//"):
        url = site + href
    elif href.startswith(site + "/"):
        url = href
    else:
        return None
    return re.split(r"[?#]", url, maxsplit=1)[0]


def test_nav_menu_build_and_upsert_equal_brute_force(spark, sample, tmp_path):
    want = {}
    for url, p in latest_good_by_url(sample).items():
        links = nav_links_of(p["html"])
        want[url] = (p["host"], p["page_id"], len(links), render(links))
    built = {r["url"]: (r["host"], r["page_id"], r["n_links"], r["menu_html"])
             for r in pages.nav_menu_build(spark, sample, str(tmp_path / "b")).collect()}
    assert built == want
    up_dir = str(tmp_path / "u")
    first = {r["url"]: (r["host"], r["page_id"], r["n_links"], r["menu_html"])
             for r in pages.nav_menu_upsert(spark, sample, up_dir).collect()}
    assert first == want
    again = {r["url"]: (r["host"], r["page_id"], r["n_links"], r["menu_html"])
             for r in pages.nav_menu_upsert(spark, sample, up_dir).collect()}
    assert again == want


def test_nav_menu_changes_and_variants(spark, sample):
    by_url = collections.defaultdict(list)
    for p in rows(sample, "site_pages"):
        if good(p):
            by_url[p["url"]].append(p)
    want = set()
    for url, ps in by_url.items():
        ps.sort(key=lambda p: (p["fetched_at"], p["page_id"]))
        menus = [(p, nav_links_of(p["html"])) for p in ps]
        for (a, la), (b, lb) in zip(menus, menus[1:]):
            if render(la) != render(lb):
                want.add((url, a["page_id"], b["page_id"], len(la), len(lb)))
    got = {(r["url"], r["prev_page_id"], r["page_id"], r["n_links_before"], r["n_links_after"])
           for r in pages.nav_menu_changes(spark, sample).collect()}
    assert got == want

    per_host = collections.defaultdict(collections.Counter)
    for url, p in latest_good_by_url(sample).items():
        per_host[p["host"]][render(nav_links_of(p["html"]))] += 1
    want_v = {h: (sum(c.values()), len(c), max(c.values())) for h, c in per_host.items()}
    got_v = {r["host"]: (r["urls"], r["variants"], r["top_variant_urls"]) for r in pages.nav_menu_variants(spark, sample).collect()}
    assert got_v == want_v


def test_link_reports(spark, sample):
    status = {u: p["http_status"] for u, p in latest_by_url(sample).items()}
    depth = collections.Counter()
    depth_pages = collections.defaultdict(set)
    external = collections.defaultdict(lambda: [0, set(), 0])
    broken = set()
    texts = collections.defaultdict(lambda: [set(), 0])
    for url, p in latest_good_by_url(sample).items():
        host = p["host"]
        for pos, (d, h, t, tx) in enumerate(nav_links_of(p["html"])):
            depth[(host, d)] += 1
            depth_pages[(host, d)].add(url)
            if h is not None and re.match(r"(?i)https?://", h):
                ext = re.match(r"[^/:?#]*", h.split("//", 1)[1]).group(0).lower()
                if ext != host.lower():
                    e = external[(host, ext)]
                    e[0] += 1
                    e[1].add(url)
                    e[2] += t == "_blank"
            target = internal(h, host)
            if target is not None and status.get(target) != 200:
                broken.add((url, p["page_id"], pos, h, target, status.get(target)))
            if h:
                entry = texts[(host, h)]
                entry[0].add(" ".join(re.split(r"[ \t\n\r\f\v]+", tx)).strip(" "))
                entry[1] += 1
    got = {(r["host"], r["depth"]): (r["links"], r["pages"]) for r in pages.nav_link_depth_profile(spark, sample).collect()}
    assert got == {k: (v, len(depth_pages[k])) for k, v in depth.items()}
    got = {(r["host"], r["external_host"]): (r["links"], r["pages"], r["new_window_links"])
           for r in pages.nav_external_links(spark, sample).collect()}
    assert got == {k: (v[0], len(v[1]), v[2]) for k, v in external.items()}
    got = {tuple(r) for r in pages.nav_broken_links(spark, sample).collect()}
    assert got == broken
    got = {(r["host"], r["href"]): (r["texts"], r["n_texts"], r["links"]) for r in pages.nav_anchor_text_variants(spark, sample).collect()}
    assert got == {k: (sorted(v[0]), len(v[0]), v[1]) for k, v in texts.items() if len(v[0]) >= 2}


def test_click_link_depth(spark, sample):
    menu_depth = {}
    for url, p in latest_good_by_url(sample).items():
        for d, h, _t, _tx in nav_links_of(p["html"]):
            if h is not None:
                menu_depth[(url, h)] = min(d, menu_depth.get((url, h), d))
    seen = {}
    for c in rows(sample, "click_log"):
        seen[c["event_id"]] = c
    want = collections.defaultdict(lambda: [0, set()])
    for c in seen.values():
        d = menu_depth.get((c["page_url"].split("?", 1)[0], c["href"])) if c["href"] is not None else None
        want[d][0] += 1
        if c["user_id"] is not None:
            want[d][1].add(c["user_id"])
    got = {r["depth"]: (r["clicks"], r["users"]) for r in clicks.click_link_depth(spark, sample).collect()}
    assert got == {d: (v[0], len(v[1])) for d, v in want.items()}


def test_reachability(spark, sample):
    graph = collections.defaultdict(set)
    good_urls = latest_good_by_url(sample)
    for url, p in good_urls.items():
        for _d, h, _t, _tx in nav_links_of(p["html"]):
            t = internal(h, p["host"])
            if t is not None and t != url:
                graph[url].add(t)
    dist = {}
    for url, p in good_urls.items():
        if url == f"https://{p['host']}/":
            dist[url] = 0
    frontier = list(dist)
    while frontier:
        nxt = []
        for u in frontier:
            for v in graph[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    nxt.append(v)
        frontier = nxt
    got = {r["url"]: r["clicks"] for r in pages.nav_reachability(spark, sample).collect()}
    assert got == {u: dist.get(u) for u in latest_by_url(sample)}


def test_estimates_are_within_their_bounds(spark, sample):
    users = collections.defaultdict(set)
    for log in ("click_log", "viewport_log", "touch_log", "panel_log"):
        for r in rows(sample, log):
            if r["user_id"] is not None:
                users[r["ts"].date()].add(r["user_id"])
    got = {r["event_date"]: r["users"] for r in activity.user_distinct_approx_daily(spark, sample).collect()}
    assert set(got) == set(users)
    assert all(abs(got[d] - len(u)) <= 0.02 * len(u) for d, u in users.items())

    hrefs = collections.defaultdict(set)
    for p in rows(sample, "site_pages"):
        for _d, h, _t, _tx in nav_links_of(p["html"]):
            if h is not None:
                hrefs[p["host"]].add(h)
    got = {r["host"]: r["distinct_hrefs"] for r in pages.nav_distinct_hrefs_approx(spark, sample).collect()}
    assert set(got) == {h for h in hrefs if hrefs[h]} | {h for h in got if h in hrefs}
    assert all(abs(got[h] - len(v)) <= 0.05 * len(v) for h, v in hrefs.items() if v)


def test_width_quantiles_are_observed_widths_within_rank_error(spark, sample):
    bands = [(r["band"], r["lo"], r["hi"]) for r in rows(sample, "width_bands")]
    seen = {}
    for r in rows(sample, "viewport_log"):
        seen[r["event_id"]] = r["width"]
    per_band = collections.defaultdict(list)
    for w in seen.values():
        if w is None:
            continue
        for name, lo, hi in bands:
            if (lo is None or w >= lo) and (hi is None or w <= hi):
                per_band[name].append(w)
    for r in viewport.viewport_width_quantiles(spark, sample).collect():
        ws = sorted(per_band[r["band"]])
        assert r["events"] == len(ws)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in ws
            lo_rank = ws.index(v)
            hi_rank = len(ws) - 1 - ws[::-1].index(v)
            target = q * len(ws)
            assert lo_rank - 0.01 * len(ws) - 1 <= target <= hi_rank + 0.01 * len(ws) + 1


def test_form_submission_wide_maps_cleaned_values(spark, sample):
    clean, _q = forms.clean_tables(spark, sample)
    per_sub = collections.defaultdict(dict)
    for r in clean.collect():
        per_sub[r["submission_id"]][r["name"]] = r["value"]
    got = {r["submission_id"]: dict(r["fields"]) for r in forms.form_submission_wide(spark, sample).collect()}
    subs = {r["submission_id"] for r in rows(sample, "form_submissions")}
    assert got == {s: f for s, f in per_sub.items() if s in subs}


def test_menu_drift_is_found_in_every_template_of_a_site(spark, tmp_path):
    # Made up for the test: a site with two section menus, each with a page that lacks its last link, and a page without links.
    def menu(section, n):
        return "<nav><ul>" + "".join(f'<li><a href="/{section}/{k}">{section} {k}</a></li>' for k in range(n)) + "</ul></nav>"

    bodies = [menu("shop", 10)] * 4 + [menu("shop", 9)] + [menu("help", 10)] * 3 + [menu("help", 9), "<p>none</p>"]
    fetches = [(k, f"https://a.example/{k}", "a.example", 200, body) for k, body in enumerate(bodies)]
    table = spark.createDataFrame(fetches, "page_id long, url string, host string, http_status int, html string")
    table.selectExpr("page_id", "url", "host", "timestamp'2024-01-01' AS fetched_at", "http_status", "html").write.parquet(f"{tmp_path}/site_pages.parquet")
    found = pages.nav_menu_near_duplicates(spark, str(tmp_path)).collect()
    assert sorted((r.page_id, r.template_page_id, r.template_urls, r.similarity, r.links_added, r.links_missing) for r in found) == [
        (4, 0, 4, 0.9, 0, 1), (8, 5, 3, 0.9, 0, 1),
    ]


def test_links_of_stored_fetches_are_not_broadcast(spark, sf001, tmp_path):
    good_pages(read_table(spark, sf001, "site_pages")).write.parquet(f"{tmp_path}/links")
    plan = pages.compared_menus(spark.read.parquet(f"{tmp_path}/links"))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[page_id", plan) and not re.search(r"BroadcastHashJoin \[(prev_)?page_id", plan), plan


def test_near_duplicate_menus_equal_comparing_all_pairs(spark, tmp_path):
    # Made up for the test: 60 random menus of a site, many of them alike.
    rnd, menus = random.Random(4), []
    for _ in range(60):
        base = set(rnd.choice(menus)) if menus and rnd.random() < 0.8 else set(rnd.sample(range(40), rnd.randint(3, 15)))
        menus.append(frozenset(base ^ set(rnd.sample(range(40), rnd.randint(0, 2))) or {0}))
    bodies = ["<nav>" + "".join(f'<a href="/{k}">{k}</a>' for k in sorted(menu)) + "</nav>" for menu in menus]
    table = spark.createDataFrame([(k, f"https://a.example/{k}", "a.example", 200, body) for k, body in enumerate(bodies)], "page_id long, url string, host string, http_status int, html string")
    table.selectExpr("page_id", "url", "host", "timestamp'2024-01-01' AS fetched_at", "http_status", "html").write.parquet(f"{tmp_path}/site_pages.parquet")
    count = collections.Counter(menus)
    digest = {menu: hashlib.sha256(render(nav_links_of(bodies[menus.index(menu)])).encode()).hexdigest() for menu in count}
    want = {}
    for k, menu in enumerate(menus):
        near = [(len(menu & other) / len(menu | other), count[other], -menus.index(other)) for other in count if (count[other], digest[menu]) > (count[menu], digest[other])]
        if near and max(near)[0] >= 0.8:
            want[k] = max(near)
    found = pages.nav_menu_near_duplicates(spark, str(tmp_path)).collect()
    assert {r.page_id: (r.similarity, r.template_urls, -r.template_page_id) for r in found} == want and want
