"""Test article extraction from synthetic HTML pages in several layouts."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from isotach.llm.html_blocks import parse_blocks
from isotach.llm.html_extraction import extract_articles
from isotach.llm.page_templates import Template
from isotach.llm.tables import PAGES
from tests.builders import make_dataframe, collect_sorted_tuples
from tests.llm.corpus import generate_text, add_conflicting_columns

LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header>
        <h1>{title}</h1></header>{first}<div class="ad">{advert}</div>{rest}</article>
        <section id="comments">{comments}</section></main><aside><p>{side}</aside>
        <form><p>Join us<input></form><footer>Imprint</footer>""",
    "meaningless": """<div class="k1">We use crumbs to make this site work for you.</div>
        <div class="k2">{menu}</div><div class="k3"><h1>{title}</h1><div class="k4">{first}
        <div class="k5">Tell your friends</div>{rest}<div class="k9">{menu}</div></div>
        <div class="k6">{comments}</div></div><div class="k7"><p>{side}</p></div>
        <div class="k8">{advert}</div>""",
    "bare": """<div>{menu}</div><div><div><h1>{title}</h1>{first}{rest}</div><div><p>{side}</div>
        </div><div>{advert}</div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{first}{rest}<td>{side}
        <tr><td>Imprint</table>""",
    "inline_comments": """<div class="a">{menu}</div><div class="b"><h1>{title}</h1>{first}{rest}
        <div class="c">{comments}</div></div>""",
    "described": """<div class="page has-sidebar"><div class="post tag-social"><h2>{title}</h2>
        {first}{rest}</div><div class="sidebar"><p>{side}</div></div>""",
    "lesser_headline": """<div class="a"><h1>Site</h1>{menu}</div><div class="b"><h2>{title}</h2>
        <div class="c">Staff writer</div><div class="d">{first}{rest}</div></div>
        <div class="e"><h2>About us</h2><p>{side}</div>""",
}


def make_page(layout: str, page_seed: int, article_seed: int) -> tuple[str, str]:
    """Return a page's HTML and its expected article text."""
    blocks = [
        generate_text(100 * article_seed + n, 4 if n == 0 else 30)
        for n in range(4 + article_seed % 3)
    ]
    comment_template = '<div class="r"><div class="s">{}</div><p>{}</p></div>'
    comments = (
        comment_template.format(n, generate_text(7000 + 9 * page_seed + n, 35))
        for n in range(page_seed % 7)
    )
    links = "".join(
        f'<li><a href="/">{generate_text(page_seed + n, 2)}</a>' for n in range(5)
    )
    body = LAYOUTS[layout].format(
        title=blocks[0],
        first=f"<p><b>{blocks[1]}<br>",
        rest="".join(f"<p>{block}</p>" for block in blocks[2:]),
        menu=f"<ul>{links}</ul>",
        advert=generate_text(page_seed + 5000, 8),
        side=generate_text(page_seed + 6000, 20),
        comments="".join(comments),
    )
    head = '<!DOCTYPE html><head><title>T</title><script>var t="</p>";</script></head>'
    return f"{head}<body>{body}", "\n".join(" ".join(block.split()) for block in blocks)


@pytest.fixture(scope="module")
def extracted(spark) -> dict[str, list[tuple[str, str]]]:
    """Return the (actual, expected) article text of each page, grouped by host."""
    pages_by_host = {
        layout: [make_page(layout, n, n) for n in range(12)] for layout in LAYOUTS
    }
    pages_by_host["hot"] = [
        make_page("meaningless", n, n if n % 3 else 0) for n in range(300)
    ]
    pages_by_host["copies"] = [make_page("semantic", n, 0) for n in range(5)]
    pages_by_host["mixed"] = pages_by_host["semantic"] + pages_by_host["table"]
    pages_by_host |= {
        f"only-{layout}": [make_page(layout, 3, 3)]
        for layout in ("semantic", "bare", "table")
    }
    rows = [
        (host, *page)
        for host, host_pages in pages_by_host.items()
        for page in host_pages
    ]
    pages = [
        (n, f"https://{host}.example.org/{n}", html)
        for n, (host, html, _) in enumerate(rows)
    ]
    articles_df = extract_articles(
        add_conflicting_columns(make_dataframe(spark, PAGES.schema, pages))
    )
    results = {host: [] for host in pages_by_host}
    for (_, text), (host, _, expected) in zip(
        collect_sorted_tuples(articles_df, "page_id", "text"), rows, strict=True
    ):
        results[host].append((text, expected))
    return results


@pytest.mark.parametrize(
    "host",
    [*LAYOUTS, "hot", "copies", "mixed", "only-semantic", "only-bare", "only-table"],
)
def test_extracts_exact_article_text(extracted, host):
    for actual, expected in extracted[host]:
        assert actual == expected


def test_extracts_multiline_headline_and_lead_with_body(spark):
    pages, expected = [], []
    for n in range(6):
        sizes = enumerate([3, 3, 24, 2, 200, 200])
        title_line1, title_line2, lead, author, *body = (
            generate_text(10 * n + part, size) for part, size in sizes
        )
        header = f'<h1>{title_line1}<br>{title_line2}</h1><p class="a">{lead}<p class="b">{author}'
        html = (
            f'<div class="c">{header}</div><div class="d"><p>{"<p>".join(body)}</div>'
        )
        pages.append((n, "a.org", html))
        blocks = (
            " ".join(block.split()) for block in (title_line1, title_line2, lead, *body)
        )
        expected.append((n, "\n".join(blocks)))
    articles_df = extract_articles(make_dataframe(spark, PAGES.schema, pages))
    assert collect_sorted_tuples(articles_df, "page_id", "text") == expected


def test_detects_rare_layout_boilerplate_across_host(spark):
    generated_pages = [
        make_page("semantic" if n % 250 else "meaningless", n, n) for n in range(2000)
    ]
    pages = [
        (n, f"https://large.example.org/{n}", html)
        for n, (html, _) in enumerate(generated_pages)
    ]
    actual = collect_sorted_tuples(
        extract_articles(make_dataframe(spark, PAGES.schema, pages)), "page_id", "text"
    )
    assert sum("Tell your friends" in text for _, text in actual) == 0
    assert actual == [(n, text) for n, (_, text) in enumerate(generated_pages)]


def test_handles_edge_case_pages(spark):
    cases = [
        (None, None, None, ""),
        (1, "", "", ""),
        (2, "a.org", "<nav><p>Home</nav>", ""),
        (
            3,
            "b.org",
            "<P title='>'>1 &lt; 2&nbsp; <i>é</i>&#x1F600;<!-- <p>x -->!",
            "1 < 2 é😀!",
        ),
        (4, "c.org", "plain\n text", "plain text"),
        (4, "c.org", "plain\n text", "plain text"),
        (5, "d.org", "<div>" * 5000 + "deep", "deep"),
        (6, "e.org", "<p>long" * 20_000 + "<a href='cut", "\n".join(["long"] * 20_000)),
    ]
    pages_df = make_dataframe(spark, PAGES.schema, cases)
    assert collect_sorted_tuples(extract_articles(pages_df)) == [
        (*case[:2], case[3]) for case in cases
    ]
    assert extract_articles(pages_df.limit(0)).isEmpty()


def test_cooccurring_tokens_form_nested_equivalence_classes():
    pages = [
        f"<h2>Reviews</h2>{f'<div><h3>By</h3><p>{n}</div>' * n}" for n in (1, 2, 3)
    ]
    template = Template([parse_blocks(html) for html in pages])
    classes = {role.tag: template.class_of(role) for role in template.roles}
    assert classes["body"] is classes["h2"] and not classes["body"].repeats
    assert classes["div"] is classes["h3"] is classes["p"] and classes["div"].repeats
    assert [entry.part.text for entry in template.fillings[1] if entry.slot] == [
        "2",
        "2",
    ]


HTML_TOKEN_STRATEGY = st.sampled_from(
    "<p> </p> <div> </div> <li> <td> </ul> <ul> <h1> <br> a b".split()
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(HTML_TOKEN_STRATEGY, max_size=14).map(" ".join), min_size=1, max_size=4
    )
)
def test_template_preserves_all_text_for_arbitrary_markup(pages):
    template = Template([parse_blocks(html) for html in pages])
    for html, entries in zip(pages, template.fillings):
        words = [word for word in html.split() if word in "ab"]
        assert " ".join(entry.part.text for entry in entries) == " ".join(words)
