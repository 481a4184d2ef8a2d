from __future__ import annotations

import html
import re
import time

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyward.llm import jobs
from tallyward.llm.decision_tree import Split, grow
from tallyward.llm.html_blocks import parse_blocks
from tallyward.llm.html_examples import generate_example_pages
from tallyward.llm.html_extraction import extract_main_text, fit_block_tree
from tests.llm.samples import collect_sorted, prose
from tests.support.tables import make_df

ONE = prose(1, 60)
TWO = prose(2, 35)
OTHER = prose(3, 70)
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>Local news</a></ul>"
ARTICLE = f"<h1>Flood</h1><p>{ONE}<p>No.</p><p>{TWO}</p>"
TEXT = f"Flood\n\n{ONE}\n\nNo.\n\n{TWO}"
UNDER_H2 = ARTICLE.replace("h1", "h2")
BODY = f"<p>{ONE}<p>No.</p><p>{TWO}</p>"
# Layouts held out from the decision tree's training data.
UNSEEN_LAYOUTS = [
    "<div class='site-top'>{links}</div><div id='page'><div class='story tag-cookies'>{article}</div>"
    "<div class='rail'><h3>{label}</h3>{menu}</div></div><div class='legal'>{links}</div>",
    "<header>{menu}</header><main><article>{headline}<section id='intro'>{opening}</section><section id='discussion'>"
    "{middle}</section><section>{closing}</section></article><div><h2>3 Comments</h2><p>{passage}</p></div></main>",
    "<form id='shell'><table><tr><td class='nav'>{menu}</td><td class='no-ads'>{article}</td></tr></table>"
    "<div class='copyright'>{note}</div></form>",
    "<div class='cookie-banner'><p>{note}</p></div>{menu}<section>{article}</section>"
    "<aside>{teaser}<p>{note}</p></aside>",
]
PAGES = [
    (
        f"<article class='post category-advertising'>{ARTICLE}</article><div id=comments>{f'<p>{OTHER}' * 9}</div>",
        TEXT,
    ),
    (f"{MENU_HTML}<article class='post tag-social-media'>{UNDER_H2}</article>", TEXT),
    (f"{MENU_HTML}<main class=no-sidebar>{UNDER_H2}</main>", TEXT),
    (
        f"<form>{MENU_HTML}<article>{UNDER_H2}</article><footer>{TWO}</footer></form>",
        TEXT,
    ),
    (f"<form>{MENU_HTML}<div>{UNDER_H2}</div></form>", TEXT),
    (f"{MENU_HTML}<h1>Flood</h1><div class='content has-sidebar'>{BODY}</div>", TEXT),
    (
        f"<article><h1>Flood</h1><p>{ONE}</p><section id=side-effects><h2>No.</h2><p>{TWO}</section></article>",
        TEXT,
    ),
    (
        f"<main><h1>Flood</h1><p>{ONE}</p><section id=binary-search><h2>No.</h2><p>{TWO}</section></main>",
        TEXT,
    ),
    (
        f"<article><h1>Flood</h1><p>{ONE}<span class=advert>Buy <span>this</span> now</span><p>No.<p>{TWO}",
        TEXT,
    ),
    (f"<div>{ARTICLE}</div><div id=kommentare><p>{OTHER}</p></div>", TEXT),
    (
        f"<header><h1>Daily</h1>{MENU_HTML}</header><article>{ARTICLE}</article><aside><p>{OTHER}</aside><footer>©",
        TEXT,
    ),
    (
        f"<article><header><h1>Flood</h1></header><p>{ONE}<div class=adSlot>{OTHER}</div><p>No.<p>{TWO}</article>",
        TEXT,
    ),
    (
        f"<div id=cookie-bar><p>{TWO}</div><main>{ARTICLE}<div class=comments>{f'<p>{OTHER}' * 9}</div></main>",
        TEXT,
    ),
    (
        f"<form><div class=has-sidebar>{MENU_HTML}<div class=post>{ARTICLE}</div><div class=sidebar>{TWO}</div></form>",
        TEXT,
    ),
    (f"{MENU_HTML}<div>{ARTICLE}</div>{MENU_HTML}<div>All rights reserved</div>", TEXT),
    (
        f"<article>{ARTICLE}<form>Your name<textarea>{TWO}</textarea></form></article><div><p>{OTHER}</div>",
        TEXT,
    ),
    ("<article>" + f"<p>{ONE}" * 3000, "\n\n".join([ONE] * 3000)),
    ("<div>" * 20_000 + f"<article><p>😀 {ONE}", f"😀 {ONE}"),
    (f"<nav>{MENU_HTML}</nav>", ""),
    ("", ""),
    (None, ""),
]


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(generate_example_pages(spark))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&#x41;&nbsp;&amp;amp;", ["a&b <i> éA &amp;"]),
        (
            "<p> un<b>broken</b>\n\tword<br>next<br> <br>apart",
            ["unbroken word next", "apart"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>no -->yes",
            ["yes"],
        ),
        (
            "<p title='a>b'>seen<span hidden>not</span><p style='display: none'>nor<p>this is",
            ["seen", "this is"],
        ),
        ("<![odd]>1 < 2</div></p>rest", ["1 < 2", "rest"]),
        # These synthetic pages are intentionally malformed.
        ('<p>cut off <a href="/ne', ["cut off"]),
        ("<p>seen<!-- never <b>closed", ["seen"]),
        ("""<p>one <a href="/x>two</a><p title='y>three""", ["one two", "three"]),
        ("<p>kept<script>if (a<b) {", ["kept"]),
        ("<p>AT&T", ["AT&T"]),
        ("<p>1 <", ["1 <"]),
        pytest.param(
            f"<p>&#{'9' * 5000}; &#{'0' * 5000}65; &#{'0' * 5000};",
            ["\ufffd A \ufffd"],
            id="long numbers",
        ),
    ],
)
def test_parse_blocks_returns_visible_text(page, blocks):
    assert [block.text for block in parse_blocks(page)] == blocks


@pytest.mark.parametrize(
    "opening", ["<a ", "<a b='", "</a", "<!--", "<!-- >", "<?", "<!x"]
)
def test_parses_repeated_unterminated_markup_within_time_limit(opening):
    start_time = time.process_time()
    assert [block.text for block in parse_blocks("<p>kept" + opening * 50_000)] == [
        "kept"
    ]
    assert time.process_time() - start_time < 5


def test_unclosed_link_ends_at_block_boundary():
    assert [block[1:3] for block in parse_blocks("<p>ab <a href=x>cd</p><p>ef")] == [
        (2, 0.5),
        (1, 0.0),
    ]


def test_decision_tree_learns_conjunction():
    x = np.tile([0, 0, 4, 4], 3)
    y = np.tile([0, 2, 0, 2], 3)
    assert grow({"x": x, "y": y}, (x > 0) & (y > 0), 3, 1) == Split(
        "x", 2.0, False, Split("y", 1.0, False, True)
    )


def test_extracts_main_text_from_known_pages(spark, tree):
    rows = [
        (page_id, page, "mine", "b")
        for page_id, (page, _) in enumerate(PAGES)
        for _ in range(2)
    ]
    pages_df = make_df(spark, "id int, html string, text string, blocks string", rows)
    actual = collect_sorted(extract_main_text(pages_df, tree), "id")
    assert [(row["text"], row["n_chars"], row["blocks"]) for row in actual] == [
        (text, len(text), "b") for _, text in PAGES for _ in range(2)
    ]


def test_tree_uses_adjacent_block_features_and_generalizes_to_unseen_pages(spark, tree):
    assert re.search("previous_|next_", repr(tree))
    unseen_pages = collect_sorted(
        extract_main_text(generate_example_pages(spark, seed=1), tree), "html"
    )
    assert np.mean([page["text"] == page["main_text"] for page in unseen_pages]) >= 0.85


def extract_text_brute_force(page: str, tree: Split | bool) -> str:
    """Extract the main text by evaluating the decision tree on one block at a time."""
    blocks = [None, *parse_blocks(page), None]
    content_texts = []
    for previous_block, block, next_block in zip(blocks, blocks[1:], blocks[2:]):
        node = tree
        while isinstance(node, Split):
            prefix, feature_name = re.fullmatch(
                "(previous_|next_|)(.*)", node.feature
            ).groups()
            value = getattr(
                {"previous_": previous_block, "": block, "next_": next_block}[prefix],
                feature_name,
                0,
            )
            node = node.at_most if value <= node.threshold else node.above
        content_texts += [block.text] * node
    return "\n\n".join(content_texts)


@pytest.mark.parametrize(
    "attributes",
    ["", " (class|id)='[^']*'"],
    ids=["as written", "without classes and ids"],
)
def test_block_precision_and_recall_on_unseen_layouts(spark, tree, attributes):
    layouts = [re.sub(attributes, "", layout) for layout in UNSEEN_LAYOUTS]
    pages = collect_sorted(
        extract_main_text(generate_example_pages(spark, 50, 2, layouts), tree), "html"
    )
    assert [page["text"] for page in pages] == [
        extract_text_brute_force(page["html"], tree) for page in pages
    ]
    predicted, expected = (
        {
            (page_id, block)
            for page_id, page in enumerate(pages)
            for block in page[column].split("\n\n")
        }
        for column in ("text", "main_text")
    )
    assert len(predicted & expected) >= 0.97 * len(expected) and len(
        predicted & expected
    ) >= 0.9 * len(predicted)


def test_empty_inputs(spark, tree):
    empty_df = generate_example_pages(spark, 1).limit(0)
    assert fit_block_tree(empty_df) is True
    assert extract_main_text(empty_df, tree).count() == 0


def test_job_extracts_article_text(spark, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                [
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ],
            )
        )

    pages = (
        pq.read_table(f"{sample_dir}/pages.parquet")
        .sort_by("page_id")["html"]
        .to_pylist()
    )
    assert [
        row["text"]
        for row in collect_sorted(jobs.main_texts(spark, sample_dir), "page_id")
    ] == list(map(extract_article, pages))
