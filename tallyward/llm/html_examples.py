"""Generate a small labelled set of synthetic pages to train the block classifier when no labelled crawl is available."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# The decision tree uses counts rather than the words themselves, so any prose works.
_SAMPLE_TEXT = """the river rose through the night and by morning the lower fields were under water so the farmers moved their
animals to the ridge while the council met to decide whether the old bridge could stay open for another
season""".split()

# Templates for common page layouts, from fully semantic markup to none. Only {article} is main text; it is also
# available in parts as {headline}, {opening}, {middle} and {closing}.
LAYOUTS = (
    "<header><h1>{label}</h1><nav>{menu}</nav></header><div class='cookie-notice'><p>{note}</p></div>"
    "<article>{article}</article><aside><h3>{label}</h3><p>{note}</p>{menu}</aside><footer><p>{note}</p></footer>",
    "<nav>{menu}</nav><div class='ad'>{note}</div><article>{article}<footer>{label}</footer></article>"
    "<section id='comments'><h2>{label}</h2><article><p>{passage}</p></article><p>{note}</p></section>",
    "<div>{links}</div><div><p>{note}</p></div><article>{article}{menu}</article><div><h3>{label}</h3><p>{passage}</p>"
    "<p>{note}</p></div><div>{note}</div>",
    "<div id='header'>{label}{menu}</div><div class='content'>{article}<div class='share'>{links}</div></div>"
    "<div class='sidebar'><p>{passage}</p></div><form><p>{note}</p></form><div id='footer'>{note}</div>",
    "<p>{note}</p><main><div>{links}</div>{article}<div class='promo'><p>{passage}</p></div></main>"
    "<div>{passage}</div>",
    "<div>{label}</div>{menu}<div>{article}</div>{menu}<div>{label}</div><div>{links}</div>",
    "<table><tr><td>{links}</td></tr><tr><td>{label}{menu}</td><td>{article}</td></tr>"
    "<tr><td>{links}</td><td>{note}</td></tr></table>",
    "<nav>{menu}</nav><div>{article}</div><div><h3>{label}</h3>{menu}</div><footer>{note}</footer>",
    "<div>{teaser}</div><article>{article}</article>{menu}<div>{teaser}<p>{note}</p></div>",
    "<header>{teaser}</header><aside>{teaser}<p>{note}</p></aside><div>{article}</div>",
    "<article>{article}<div class='related'>{teaser}{teaser}</div></article>",
    "<article>{article}</article>",
    "<article>{article}</article><div><p>{passage}</p><p>{passage}</p><p>{note}</p><p>{passage}</p></div>",
    "<div class='consent'><p>{note}</p></div>{menu}<div>{article}</div><div class='comments'><p>{passage}</p>{menu}"
    "<p>{passage}</p></div>{menu}",
    # The remaining layouts have misleading markup.
    "{menu}<article class='post topic-banner-printing'>{article}</article><div id='replies'><p>{passage}</p></div>",
    "<nav>{menu}</nav><main class='without-menu'>{article}</main><div class='acme-footer'>{note}</div>",
    "<form>{menu}<div>{article}</div>{menu}<div>{label}</div></form>",
    "<form><div>{links}</div><article>{article}</article><div><p>{passage}</p></div></form>",
    "{menu}{headline}<div class='content with-toolbar'>{opening}{middle}{closing}</div><div>{links}</div>",
    "<div>{label}</div>{headline}<article>{opening}{middle}{closing}</article><footer>{note}</footer>",
    "<article>{headline}{opening}<section id='foot-care'>{middle}</section>{closing}</article>",
    "{menu}<div>{headline}{opening}<div id='social-history'>{middle}</div>{closing}</div>{menu}",
    "<article>{headline}{opening}<div class='acme-promo'>{label}</div>{middle}{closing}</article>",
    "{menu}<div class='entry-intro'>{headline}{opening}{middle}</div><div>{closing}</div>{menu}",
    "<div class='layout-with-nav'>{menu}<div>{article}</div><div class='acme-widget'>{label}{menu}</div></div>",
)


def _generate_page(layout: str, rng: random.Random) -> tuple[str, str]:
    def sample_words(min_words: int, max_words: int) -> str:
        return " ".join(rng.choices(_SAMPLE_TEXT, k=rng.randint(min_words, max_words)))

    def make_link(text: str) -> str:
        return f"<a href='/'>{text}</a>"

    def link_random_prefix(text: str, max_fraction: float) -> str:
        words = text.split()
        n_linked = int(len(words) * rng.uniform(0, max_fraction))
        return " ".join([make_link(" ".join(words[:n_linked])), *words[n_linked:]])

    blocks, section_starts = [(rng.choice(["h1", "h1", "h2"]), sample_words(1, 12))], []
    paragraph_tag = rng.choice(["p", "p", "p", "div"])
    for _ in range(rng.randint(3 if "{middle}" in layout else 1, 5)):
        section_starts.append(len(blocks))
        blocks.append((paragraph_tag, sample_words(20, 120)))
        blocks += rng.choice(
            [
                [],
                [("p", sample_words(1, 19))],
                [("p", sample_words(1, 3))] * 2,
                [("blockquote", sample_words(5, 40))],
            ]
        )
        blocks += rng.choice(
            [
                [],
                [],
                [("h2", sample_words(1, 7)), ("p", sample_words(5, 60))],
                [("li", sample_words(1, 14))] * 2,
            ]
        )
    blocks = [(tag, f"{text.capitalize()}.") for tag, text in blocks]
    linked_blocks = [
        (tag, link_random_prefix(text, rng.choice([0, 0, 0.2, 0.7])))
        for tag, text in blocks
    ]
    if rng.random() < 0.3:
        linked_blocks[0] = (blocks[0][0], make_link(blocks[0][1]))
    elements = [f"<{tag}>{text}</{tag}>" for tag, text in linked_blocks]
    if rng.random() < 0.4:
        elements[rng.randint(0, 1)] += "<{0}>{1}</{0}>".format(
            rng.choice(["p", "div"]), make_link(sample_words(1, 9))
        )
    middle_start = section_starts[:2][-1]
    closing_start = section_starts[-1]
    html = layout.format(
        article="".join(elements),
        headline=elements[0],
        opening="".join(elements[1:middle_start]),
        middle="".join(elements[middle_start:closing_start]),
        closing="".join(elements[closing_start:]),
        menu="<ul>"
        + "".join(
            f"<li>{make_link(sample_words(1, 8))}</li>"
            for _ in range(rng.randint(2, 5))
        )
        + "</ul>",
        links=" | ".join(
            make_link(sample_words(1, 3)) for _ in range(rng.randint(2, 12))
        ),
        teaser=f"<h2>{make_link(sample_words(1, 12))}</h2>",
        label=sample_words(1, 4),
        note=sample_words(4, 18),
        passage=sample_words(20, 90),
    )
    return html, "\n\n".join(text for _, text in blocks)


def generate_example_pages(
    spark: SparkSession,
    pages_per_layout: int = 20,
    seed: int = 0,
    layouts: Sequence[str] = LAYOUTS,
) -> DataFrame:
    """Generate ``html`` and ``main_text`` for each layout, filled with text blocks of random length."""
    rng = random.Random(seed)
    html, main_text = zip(
        *[
            _generate_page(layout, rng)
            for layout in layouts
            for _ in range(pages_per_layout)
        ]
    )
    return spark.createDataFrame(pa.table({"html": html, "main_text": main_text}))
