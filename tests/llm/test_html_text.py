"""Test article extraction and boilerplate removal on synthetic pages and sites."""

import random
import re
from collections import Counter
from html import unescape

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from reeltally.llm.html_blocks import Page
from reeltally.llm.html_text import (
    RecurrenceThreshold,
    extract_main_text,
    extract_article_text,
    detect_page_templates,
)
from reeltally.llm.queries import page_texts
from tests.helpers import get_final_plan, collect_sorted_rows, settings
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    sort_rows,
    generate_words,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

BODY = "The first paragraph is long enough to be the article."
HTML_FRAGMENTS = '<p> </p> <div> </div> <li> <td> <tr> <a> </a> <article> </body> <h1> <main> < > " x'.split()
HTML_FRAGMENTS += ["<a href=x>", "<ul>", "<form>", "<div class=content>", "<header>"]
EXPECTED_TEXT_BY_HTML = {
    None: "",
    "": "",
    "just  text": "just text",
    "<nav>menu</nav><footer>end</footer>": "",
    "<p>a &amp;&nbsp;b &lt;p&gt; &#x1F600;\n c<b>d</b> 1 < 2<p>e<br>f": "a & b <p> 😀 cd 1 < 2\ne\nf",
    '<title>t</title><SCRIPT>x="</p>"</SCRIPT><style>p{}</style><!-- <p>c --><p title="a>b">kept': "kept",
    "<article><header><h1>T</h1></header><p>a<aside>ad</aside><ul><li>x<li>y</ul><form>f</form>": "T\na\nx\ny",
    f"<article><p>short</p><section id=comments><article>{BODY}</article></section></article>": "short",
    f"<body class=has-sidebar><form><h1>T</h1><p>{BODY}<button>Buy</button></p><div class=ad-1>x</div>": f"T\n{BODY}",
    f"<div><a href=/>Home</a> | <a href=/a>About</a></div><div class=x><p>{BODY}<p hidden>no</div>": BODY,
    f"<h1>T</h1><div class=s><p>{BODY}</div><div class=s><p>More.</div><div class=u><p>Nice!": f"T\n{BODY}\nMore.",
    f"<table><tr><td class=l>Sale<td class=m><h2>T</h2>{BODY}<br><br>End.<tr><td>(c)</table>": f"T\n{BODY}\nEnd.",
    f"<div>Intro</div><main><p>{BODY}<p><a href=x>A linked paragraph</a></main>": f"{BODY}\nA linked paragraph",
    f"<div class=with-sidebar><div class=a><h1>T</h1><p>{BODY}</div><div class=b><p>{BODY * 2}": f"T\n{BODY}",
    "<article><p>kept<div class=adslot>Buy</div><ol class=commentlist><li>Nice!</ol></article>": "kept",
    "<p>cut off<script>never closed": "cut off",
    "<article><h2 id=social-history>Social history</h2><p>a<h3 id=comments>2 comments</h3>": "Social history\na",
    "<article><pre><code>x = 1 <span class=hl-comment># one</span></code></pre>": "x = 1 # one",
    "<article><ul><li>Flour, sifted<li><a href=s>Salt</a></ul><ul><li><a href=n>Next</a></ul>": "Flour, sifted\nSalt",
    "<article><table><tr><td><a href=p>Paris</a><td>two million</table>": "Paris\ntwo million",
    f"<table><tr><td><a href=/>Home</a><td><h2>T</h2>{BODY}</table>": f"T\n{BODY}",
    f'<article><h1>T</h1><a name="top"/><div><svg/>{BODY}</div></article>': f"T\n{BODY}",
    f"<main><h1>T</h1><article><p>{BODY}</article></main>": f"T\n{BODY}",
    f"<h1>Site</h1><article><h2>T</h2><p>{BODY}</article>": f"T\n{BODY}",
    f"<body class=post><header>Site</header><div class=post><header><h1>T</h1></header><p>{BODY}": f"T\n{BODY}",
    f"<article class='post comments-open'><h2>T</h2><p>{BODY}</article>": f"T\n{BODY}",
    f"<div class=content-sidebar-wrap><div class=content><p>{BODY}</div><div class=sidebar>side</div></div>": BODY,
    f"<form><div class=content><h2>T</h2><p>{BODY}</div></form>": f"T\n{BODY}",
    f"<form><h2>Sign in</h2><p>{BODY}</form><div class=comments><div class=content>{BODY * 2}</div></div>": "",
    f"<div><h1>T</h1><div>{BODY}</div><ul><li>last</ul></div><p>(c)": f"T\n{BODY}\nlast",
    "<article><p>a</p><div aria-label=Advertisement>Buy</div><p style='visibility: hidden'>b</article>": "a",
    f"<div><p>{BODY * 4}</div><div role=main><h2>T</h2><p>{BODY}</div>": f"T\n{BODY}",
    f"<body style=display:none><p>{BODY}": BODY,
    f"<div><h1>T</h1><p>{BODY}</div><div id=disqus_thread><p>{BODY * 9}</div>": f"T\n{BODY}",
    f"<div id=top><h1><a href=/>Site</a></h1><p>Slogan</div><div class=x><h2>T</h2><p>{BODY}</div>": f"T\n{BODY}",
    "<div class='layout right-sidebar'><article><h2>T</h2><p>a</article><div class=sidebar>side</div></div>": "T\na",
    f"<p>Slogan</p><div class='page menu-open'><article><h2>T</h2><p>{BODY}</article></div>": f"T\n{BODY}",
    "<article class='post social'><h2>T</h2><p>a<div class='x share-buttons'>Share</div></article>": "T\na",
    "<article><p>a<section id=market-share><p>b</section><section id=related-work><p>c</section>": "a\nb\nc",
    "<p>The <span class=share-price>12 dollars</span> price<span class=ad>Buy</span>": "The 12 dollars price",
    "<article><h1>Live</h1><article>one</article><article>two</article><article class=comment>Hi": "Live\none\ntwo",
    f"<div><h2>T</h2><p>short</div><div id=comments><article>{BODY}</article></div>": "T\nshort",
}


def pages(spark, rows):
    return with_conflicting_columns(
        table(spark, "page_id bigint, url string, html string", rows)
    )


@pytest.mark.parametrize("html, expected", EXPECTED_TEXT_BY_HTML.items())
def test_extracts_article_text_from_single_page(html, expected):
    assert extract_article_text(html) == expected


def test_handles_deeply_nested_and_long_pages():
    assert extract_article_text(f"<form><article>&#{'9' * 5000};") == "\ufffd"
    assert extract_article_text("<article>" + "<ul><li>x" * 20_000) == "\n".join(
        "x" * 20_000
    )
    assert extract_article_text("<div>" * 20_000 + "<p>x" * 20_000) == "\n".join(
        "x" * 20_000
    )


@hypothesis_settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_nonempty_blocks(fragments):
    text = extract_article_text("".join(fragments))
    assert not text or all(
        block and block == block.strip() for block in text.split("\n")
    )


@pytest.mark.parametrize("session", [{}, NO_BROADCAST_CONF])
def test_boilerplate_removal_is_scoped_to_host(spark, session):
    slogan = "Thank you for reading us."
    quote = "A saying that several articles quote."
    about_text = " ".join(generate_words(99, 200))

    def make_article(page_number):
        return [
            f"Title {page_number}",
            " ".join(generate_words(page_number, 30)),
            *[quote] * (page_number < 4),
        ]

    def render_html(blocks, boilerplate=""):
        return f"<div><div>{boilerplate}</div></div><div><h1>{blocks[0]}</h1><p>{'<p>'.join(blocks[1:])}</div>"

    # No markup identifies the slogan or the about text as boilerplate, and the about text is longer than the articles.
    site_cases = [
        (
            f"http://A.example/{n}",
            render_html([*make_article(n), slogan], about_text * (n % 3 == 0)),
            make_article(n),
        )
        for n in range(12)
    ]
    other_host_cases = [
        (url, render_html([*make_article(5), slogan]), [*make_article(5), slogan])
        for url in ("http://b.example/", None)
    ]
    duplicate_cases = [
        ("http://c.example/", render_html(make_article(6)), make_article(6))
    ] * 8
    cases = [
        *site_cases,
        *other_host_cases,
        *duplicate_cases,
        ("http://a.example/null", None, []),
    ]
    with settings(spark, session):
        actual = collect_sorted_rows(
            extract_main_text(
                pages(spark, [(None, url, html) for url, html, _ in cases])
            )
        )
    assert actual == sort_rows(
        (None, url, "\n".join(blocks)) for url, _, blocks in cases
    )


def test_removes_in_article_boilerplate_but_preserves_quotes_and_near_duplicates(spark):
    boilerplate = "<div class=k7><h3>Enjoying this?</h3><p>Tell a friend.</div>"
    quote = "A saying that several articles quote."

    def make_case(page_number, html, blocks):
        title = f"Series {page_number // 4}"
        return (
            f"http://a.example/{page_number}",
            f"<article><h1>{title}</h1>{html}</article>",
            "\n".join([title, *blocks]),
        )

    texts = [" ".join(generate_words(seed, 30)) for seed in range(13)]
    boilerplate_cases = [
        make_case(n, f"<p>{texts[n]}</p>{boilerplate}<p>{quote}", [texts[n], quote])
        for n in range(4)
    ]
    plain_cases = [make_case(n, f"<p>{texts[n]}", [texts[n]]) for n in range(4, 12)]
    near_duplicate_cases = [
        make_case(
            n, f"<div><p>{texts[12]}</div><p>Update {n}", [texts[12], f"Update {n}"]
        )
        for n in range(12, 16)
    ]
    cases = boilerplate_cases + plain_cases + near_duplicate_cases
    actual = collect_sorted_rows(
        extract_main_text(pages(spark, [(None, url, html) for url, html, _ in cases]))
    )
    assert actual == sort_rows((None, url, text) for url, _, text in cases)


@pytest.mark.parametrize("session", [{}, NO_BROADCAST_CONF])
def test_removes_boilerplate_from_small_sections_of_large_host(spark, session):
    def make_case(page_number, host):
        text = " ".join(generate_words(page_number, 30))
        boilerplate = f"Follow section {page_number % 12}."
        quote = f"Saying {page_number % 12}."
        html = f"<article><h1>T{page_number}</h1><p>{text}</p><div class=k7><p>{boilerplate}</div><p>{quote}</article>"
        return (
            f"http://{host}.example/{page_number}",
            html,
            "\n".join([f"T{page_number}", text, *[boilerplate] * (host == "b"), quote]),
        )

    cases = [
        *(make_case(page_number, "a") for page_number in range(240)),
        make_case(0, "a"),
        make_case(0, "b"),
    ]
    with settings(spark, session):
        actual = collect_sorted_rows(
            extract_main_text(
                pages(spark, [(None, url, html) for url, html, _ in cases])
            )
        )
    assert actual == sort_rows((None, url, text) for url, _, text in cases)


def test_detects_unmarked_boilerplate_with_varying_text_per_host(spark):
    def make_case(page_number, host):
        text = " ".join(generate_words(page_number, 30))
        teaser = f"Read story {page_number + 1} next"
        html = f"<article><h1>T{page_number}</h1><p>{text}</p><div class=k7><p><a href=x>{teaser}</a></div></article>"
        return (
            f"http://{host}.example/{page_number}",
            html,
            "\n".join([f"T{page_number}", text, *[teaser] * (host == "b")]),
        )

    cases = [
        *(make_case(page_number, "a") for page_number in range(4)),
        make_case(0, "b"),
    ]
    with settings(spark, NO_BROADCAST_CONF):
        result_df = extract_main_text(
            pages(spark, [(None, url, html) for url, html, _ in cases])
        )
        assert (
            get_final_plan(result_df).partition("Initial Plan")[0].count("Exchange")
            == 2
        )
        assert collect_sorted_rows(result_df) == sort_rows(
            (None, url, text) for url, _, text in cases
        )


def test_templates_match_reference_subtree_counts(spark):
    rng = random.Random(0)

    def generate_html():
        divs = (
            f"<div><p>{rng.choice('aaab')}<p>{rng.randrange(cardinality)}</div>"
            for cardinality in (2, 6, 30)
        )
        return "".join(divs)

    rows = [(rng.choice("xxxy"), generate_html()) for _ in range(150)]
    digests_by_page = {
        row: {digest for digest, _, _ in Page(row[1]).subtrees()} for row in rows
    }
    subtree_counts = Counter(
        (host, digest)
        for (host, _), digests in digests_by_page.items()
        for digest in digests
    )
    pages_per_host = Counter(host for host, _ in digests_by_page)

    def get_frequent_digests(host, digests, min_count):
        return sorted(
            digest for digest in digests if subtree_counts[host, digest] >= min_count
        )

    expected = (
        (
            host,
            get_frequent_digests(
                host, digests, min(max(3, pages_per_host[host] / 4), 20)
            ),
            get_frequent_digests(host, digests, max(5, pages_per_host[host] / 2)),
        )
        for (host, _), digests in digests_by_page.items()
    )
    templates_df = detect_page_templates(
        table(spark, "host string, html string", rows),
        RecurrenceThreshold(3, 0.25),
        RecurrenceThreshold(5, 0.5),
    )
    assert sorted(
        (host, *map(sorted, digest_lists))
        for host, _, *digest_lists in templates_df.collect()
    ) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).isEmpty()


def test_sample_page_text_matches_article_element(spark, sample_folder):
    def extract_reference_text(html):
        article_html = html[html.index("<article>") : html.index("</article>")].replace(
            "<b>", ""
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(fragment).split())
                    for fragment in re.split("<[^>]*>", article_html)
                ),
            )
        )

    rows = read_sample_rows(sample_folder, "pages", "page_id", "url", "html")
    expected = sort_rows(
        (page_id, url, extract_reference_text(html), len(extract_reference_text(html)))
        for page_id, url, html in rows
    )
    assert collect_sorted_rows(page_texts(spark, sample_folder)) == expected
