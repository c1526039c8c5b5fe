"""Navigation-link extraction from hand-written pages."""

from sitelens.functions.html import nav_links_of


def test_depth_counts_enclosing_list_items():
    html = "<nav><a>A</a><ul><li><a>B</a><ul><li><a>C</a></li></ul></li></ul></nav>"
    assert [d for d, *_ in nav_links_of(html)] == [0, 0, 1]


def test_unclosed_li_is_closed_by_next_li_and_entities_decoded():
    html = "<nav><ul><li><a>A</a><li><a>B &amp; <b>C</b></a></ul></nav>"
    assert nav_links_of(html) == [(0, None, None, "A"), (0, None, None, "B & C")]


def test_upper_case_tags_attributes_and_empty_values():
    html = '<NAV><UL><LI><A HREF="/x?a=1&amp;b" TARGET="">x\r\ny</A><LI><a href>q</a></UL></NAV>'
    assert nav_links_of(html) == [(0, "/x?a=1&b", "", "x\ny"), (0, "", None, "q")]


def test_links_outside_nav_never_appear():
    html = '<a href="/out">o</a><nav><a href="/in">i</a></nav><p><a href="/after">a</a></p>'
    assert [h for _, h, _, _ in nav_links_of(html)] == ["/in"]


def test_li_ancestors_outside_the_nav_count():
    html = "<ul><li><nav><ul><li><a>deep</a></li></ul></nav></li></ul>"
    assert nav_links_of(html) == [(1, None, None, "deep")]


def test_cut_short_page_keeps_complete_links_and_drops_the_broken_tag():
    html = '<nav><ul><li><a href="/a">A</a></li><li><a href="/b">B'
    assert nav_links_of(html) == [(0, "/a", None, "A"), (0, "/b", None, "B")]
    assert nav_links_of('<nav><a href="/a">A</a><a href="/cu') == [(0, "/a", None, "A")]


def test_new_anchor_closes_open_anchor_and_repeats_are_kept():
    html = '<nav><a href="/a">A<a href="/a">A</a></nav>'
    assert nav_links_of(html) == [(0, "/a", None, "A"), (0, "/a", None, "A")]


def test_two_navs_and_untrimmed_text():
    html = '<nav id="nav"><a href="/"> Home </a></nav><nav class="crumbs"><a href="/x">X</a></nav>'
    assert nav_links_of(html) == [(0, "/", None, " Home "), (0, "/x", None, "X")]


def test_empty_null_and_nav_free_pages():
    assert nav_links_of(None) == []
    assert nav_links_of("") == []
    assert nav_links_of("<p><a href='/x'>x</a></p>") == []


def test_stray_end_tags_are_ignored():
    html = "<nav></li></span><ul><li><a>A</a></li></ul></nav>"
    assert nav_links_of(html) == [(0, None, None, "A")]


def test_links_after_an_inner_close_of_an_unclosed_outer_nav_are_kept():
    # Made-up malformed page: the outer nav is never closed.
    html = '<nav><nav><a href="/a">A</a></nav><a href="/b">B</a><p>body</p>'
    assert [h for _d, h, _t, _x in nav_links_of(html, "nav")] == ["/a", "/b"]


def test_a_batch_of_pages_takes_little_memory():
    """The objects made for 4,000 made-up pages of 100 links stay below what one dict per link would need."""
    import tracemalloc

    import pyarrow as pa

    from sitelens.operators.links import links_of_pages

    page = "<nav>" + "".join(f'<a href="/page/{k}">Page {k}</a>' for k in range(100)) + "</nav>"
    pages = pa.array([page, None, "<p>no menu</p>", *[page] * 4000])
    tracemalloc.start()
    links = links_of_pages(pages, "nav")
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10 << 20
    assert links[0].as_py()[99] == {"link_pos": 99, "depth": 0, "href": "/page/99", "target": None, "text": "Page 99"}
    assert links[1].as_py() == links[2].as_py() == [] and links[0] == links[4002]


def test_nav_links_reads_whole_pages(spark):
    from sitelens.operators.links import nav_links

    # Made-up pages: links follow the last end tag inside a still-open container.
    pages = spark.createDataFrame(
        [
            (1, '<nav><nav><a href="/a">A</a></nav><a href="/b">B</a>'),
            (2, '<nav><a href="/c">C</a></nav><main>' + "x" * 5000 + '</main><nav><a href="/d">D</a>'),
            (3, "<p>no menu</p>"),
        ],
        "page_id long, html string",
    )
    got = sorted((r["page_id"], r["link_pos"], r["href"]) for r in nav_links(pages).collect())
    assert got == [(1, 0, "/a"), (1, 1, "/b"), (2, 0, "/c"), (2, 1, "/d")]


# Made-up malformed markup; the expected links follow the HTML standard's tree building.


def test_attribute_entities_need_a_semicolon_before_letters_and_equals_signs():
    html = '<nav><a href="/x?a=1&param=2&section=3">A</a><a href="/y?a&amp;b&#38;c&copy">B</a></nav>'
    assert [h for _, h, _, _ in nav_links_of(html)] == ["/x?a=1&param=2&section=3", "/y?a&b&c©"]


def test_an_unclosed_link_before_the_menu_does_not_hide_it():
    html = '<a href="/skip">Skip<nav><a href="/x">X</a><a href="/y">Y</a></nav>'
    # The nav opened inside the unclosed link keeps an empty anchor of it, as in a browser.
    assert nav_links_of(html) == [(0, "/skip", None, ""), (0, "/x", None, "X"), (0, "/y", None, "Y")]


def test_inline_end_tags_do_not_close_the_menu():
    for opening in ("<span><nav></span>", "<b><nav></b>", "<em><nav><ul></em>"):
        assert nav_links_of(opening + '<a href="/x">X</a></nav>') == [(0, "/x", None, "X")]


def test_text_only_elements_hold_no_links():
    for tag in ("textarea", "title", "script", "style"):
        assert nav_links_of(f'<{tag}><nav><a href="/x">X</a></nav></{tag}>') == []
    assert nav_links_of('<title>A &lt;nav&gt;</title><nav><a href="/x">X</a></nav>') == [(0, "/x", None, "X")]


def test_a_link_that_its_list_item_cut_short_goes_on_in_the_next():
    html = '<nav><ul><li><a href="/x">X</li><li>Y</li></ul></nav>'
    assert nav_links_of(html) == [(0, "/x", None, "X"), (0, "/x", None, "Y")]


def test_a_block_inside_a_closed_link_is_part_of_its_text():
    assert nav_links_of('<nav><a href="/x">a<div>b</div>c</a></nav>') == [(0, "/x", None, "abc")]


def test_cells_end_their_links_and_svg_elements_may_close_themselves():
    html = '<nav><table><tr><td><a href="/x">X<td>Y</table><a href="/z"><svg><title/><path d="M0 0"/></svg>Z</a></nav>'
    assert nav_links_of(html) == [(0, "/x", None, "X"), (0, "/z", None, "Z")]
