"""Tests for HTML main text extraction. All sites and pages are synthetic."""

import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from auscult.llm.html_extraction import extract_main_text
from auscult.llm.html_pages import read_page
from auscult.llm.wrappers import unify
from auscult.operators.relational import create_small_df
from tests.llm.corpora import prose, sorted_rows

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING, host INT, text INT, blocks INT"
TEMPLATES = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><div id=cookieBar>We bake.</div>
        <main><article><h1>{title}</h1><div class="ad-slot">{noise}</div>{body}
        <form><p>Sign up</p></form><section id=comments>{comments}</section></article>
        <aside><article><p>{noise}</article></aside></main><footer>{noise}</footer>""",
    "unnamed": """<div class=a>{menu}</div><div class=b><h1>{title}</h1><div class=c>{body}
        <p class=d>All rights reserved by this site.</p></div><div class=e>{comments}</div></div>
        <div class=f><p>{terms}</p></div><div class=g>{noise}</div>""",
    "table": """<form><table><tr><td>{menu}<td class=story><h1>{title}</h1>{body}
        <tr><td class=footer>{noise}</table></form>""",
    "teasers": """<div class=topnav>{terms}</div><div class="box with-comments"><h1>{title}</h1>
        {body}</div><div><article><p>{noise}</article><article><p>{noise}</article></div>""",
    "blog": """<article><header><h1>{title}</h1><p>By {noise}</header>{body}
        <div>{comments}</div></article>""",
    "layout": """<div class="has-sidebar"><article class="post comments-open"><h1>{title}</h1>
        {body}</article><div class=sidebar>{terms}{noise}</div></div>""",
    "bare": """<div>{menu}</div><div><div><h1>{title}</h1>{body}</div><div>{comments}</div></div>
        <div><h3>More</h3><p>{noise}</div><div>{noise}</div>""",
    "grid": """<div class=row><div class=col-8><h1>{title}</h1>{body}</div>
        <div class=col-4><p>{noise}</div></div>""",
    "cells": """<table><tr><td>{noise}<tr><td>{menu}<td><h1>{title}</h1>{body}<td><p>{noise}
        <tr><td>{terms}</table>""",
    "entry": """<div class=site-header><h1>Site</h1></div><div class=post><div class=entry-header>
        <h1>{title}</h1><p>{noise}</div><div class=entry-content>{body}</div></div>""",
    "main": "<main><header><h1>{title}</h1></header>{body}</main><aside>{noise}</aside>",
}


def make_site_page(site, page_id):
    paragraphs = [prose(100 * page_id + i, 30) for i in range(1 + page_id % 4)]
    html = TEMPLATES[site].format(
        title=prose(page_id + 7000, 4),
        body="".join(f"<p>{text}</p>" for text in paragraphs),
        menu="<ul>"
        + "".join(f"<li><a href=/>{prose(page_id + k, 9)}</a>" for k in range(9))
        + "</ul>",
        comments="".join(
            f"<div class=h><div class=i>Reader {k}</div><p>{prose(page_id + k + 5000, 50)}</p></div>"
            for k in range(page_id % 5)
        ),
        noise=prose(page_id + 6000, 12),
        terms=prose(9000, 400),
    )
    return (
        f"https://{site}.example/{page_id}",
        html,
        "\n\n".join([prose(page_id + 7000, 4), *paragraphs]),
    )


def assert_extracts(spark, cases, **options):
    pages_df = create_small_df(
        spark, [(*case[:3], 0, 0, 0) for case in cases], PAGES_SCHEMA
    ).repartition(3)
    expected = [(page_id, url, text) for page_id, url, _, text in cases]
    assert sorted_rows(extract_main_text(pages_df, **options).collect()) == sorted_rows(
        expected
    )


def induce_wrapper(*pages):
    return str(reduce(unify, (read_page(page)[0] for page in pages)))


def test_extracts_exact_article_text_for_each_template(spark):
    assert_extracts(
        spark, [(n, *make_site_page(site, n)) for site in TEMPLATES for n in range(12)]
    )


def test_extracts_articles_from_host_with_multiple_layouts(spark):
    layouts = ["semantic", "table", "layout", "grid", "entry"] * 6
    pages = [
        (n, "https://one.example/", *make_site_page(site, n)[1:])
        for n, site in enumerate(layouts)
    ]

    assert_extracts(spark, pages)


def test_extracts_full_article_across_ads_sections_and_linked_blocks(spark):
    bodies = [
        "<div class=t><p>{}<p>{}</div><div class=ad>Buy</div><div class=t><p>{}<p>{}</div>",
        "<div class=s><h2>{}</h2><div class=t><p>{}</div></div>" * 2,
        "<p>{}<h2 id=social-life><a href=#top>{}</a></h2><p><a href=/>{}</a><pre>{}</pre>",
    ]
    cases = []
    for site, body in enumerate(bodies):
        for n, host in enumerate(["alone", "busy", "busy", "busy"]):
            blocks = [
                prose(10 * n + i, num_words)
                for i, num_words in enumerate([4, 9, 40, 9, 30])
            ]
            html = f"<div class=w><h1>{{}}</h1>{body}</div><div class=z>{prose(n + 500, 8)}</div>"
            cases.append(
                (
                    n,
                    f"//{host}{site}.example",
                    html.format(*blocks),
                    "\n\n".join(blocks),
                )
            )

    assert_extracts(spark, cases)


def test_handles_edge_case_pages_and_multiple_wrappers_per_host(spark):
    paragraphs = [prose(n, 10) for n in range(10_000)]
    cases = [
        (1, "https://a.example/", None, ""),
        (2, "https://a.example/", "", ""),
        (3, "https://b.example/", "<nav>Only a menu</nav>", ""),
        *[(None, None, "Bare &amp; plain", "Bare & plain")] * 2,
        (4, "https://c.example/", "<div>" * 5000 + "Deep", "Deep"),
        (
            5,
            "https://d.example/",
            "<p>" + "<p>".join(paragraphs),
            "\n\n".join(paragraphs),
        ),
        *[(n, *make_site_page("semantic", n)) for n in range(12)],
    ]
    assert_extracts(spark, cases, shapes_per_wrapper=2)


def test_extracts_full_article_without_boilerplate_at_any_nesting_depth(spark):
    cases = []
    blocks = [prose(n, 20) for n in range(4)]
    for depth in (63, 5000):
        open_tags = "<div>" * depth
        close_tags = "</div>" * depth
        html = """<div><nav>{down}Menu{up}</nav><article><h1>{}</h1><p>{}</p>{down}<p>{}</p>{up}
            <div class=topbanner>{down}Buy{up}</div><p>{}</p></article><footer>Imprint</footer>
            </div>""".format(
            *blocks, down=open_tags, up=close_tags
        )
        for n, page in enumerate([html, open_tags + html]):
            cases.append((n, f"//{n}.{depth}.example", page, "\n\n".join(blocks)))
        for site in TEMPLATES:
            for n in range(4):
                _, html, text = make_site_page(site, n)
                cases.append((n, f"//{site}{depth}.example", open_tags + html, text))

    assert_extracts(spark, cases)


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    def make_case(host, page_id, block="", footer=""):
        texts = [prose(page_id, 4), prose(page_id + 100, 30), prose(page_id + 200, 10)][
            : 3 if block else 2
        ]
        html = f"<article><h1>{{}}</h1><p>{{}}</p>{block}<p class=d>All rights reserved.</article>"
        html = f"{html.format(*texts)}<footer>{footer}</footer>"
        return page_id, f"//{host}.example", html, "\n\n".join(texts)

    cases = [make_case(host, n) for host in ("copied", "refetched") for n in range(3)]
    for n, block in enumerate(
        ["<ul><li>{}</ul>", "<blockquote>{}</blockquote>", "<pre>{}</pre>"]
    ):
        cases += [make_case("copied", n + 3, block)] * 3
        cases += [
            make_case("refetched", n + 3, block, f"Visit {visit}") for visit in range(3)
        ]

    assert_extracts(spark, cases)


def test_empty_input_returns_no_rows(spark):
    assert_extracts(spark, [])


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a<b>b</b>\n c&#33;&nbsp;&lt;p&gt;<p><i>d<br>e<br> <br>f",
            ["ab c! <p>", "d e", "f"],
        ),
        (
            '<title>t</title><script>s="</p>x"</script><style>p{}</style><!-- c -->a',
            ["a"],
        ),
        (
            "<![odd[x]]>a<span hidden>b<span>c</span>d</span><button>e</button></div>f",
            ["a", "f"],
        ),
        ("<div><button><p>a</p>b</div><p>c &amp d<a hre", ["c & d"]),
        ("a&#" + "9" * 5000 + ";<!-- cut off", ["a\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=["inline", "unread", "hidden", "unclosed", "endless"],
)
def test_parsed_text_matches_browser_rendering(html, blocks):
    assert [block["text"] for block in read_page(html)[1]] == blocks


def test_mismatches_become_optional_and_repeated_groups():
    single_entry_html = "<h1>a</h1><dl><dt>b<dd>c</dl>"
    repeated_entry_html = "<h1>d</h1><h2>e</h2><dl><dt>f<dd>g<dt>h<dd>i</dl><p>j<p>k"

    assert induce_wrapper(single_entry_html, repeated_entry_html) == (
        "<page><h1>#text</h1>(<h2>#text</h2>)?"
        "<dl>(<dt>#text</dt><dd>#text</dd>)+</dl>(<p>#text</p>)*</page>"
    )


HTML_ELEMENT_STRATEGY = st.recursive(
    st.sampled_from(["<p>x</p>", "<h2>x</h2>", "<pre>x</pre>"]),
    lambda children: st.lists(children, min_size=1, max_size=6).map(
        lambda x: f"<div>{''.join(x)}</div>"
    ),
    max_leaves=10,
)


@settings(deadline=None)
@given(st.lists(HTML_ELEMENT_STRATEGY, min_size=1, max_size=4))
def test_induced_wrapper_matches_all_input_pages(pages):
    wrapper = induce_wrapper(*pages).replace("#text", "x")

    assert all(re.fullmatch(wrapper, f"<page>{page}</page>") for page in pages)
