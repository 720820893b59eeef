"""Tests for HTML main text extraction. All pages defined here are synthetic."""

import html
import re

import numpy as np
import pytest

from frostdock.llm import queries
from frostdock.llm.html.blocks import parse_page
from frostdock.llm.html.extraction import (
    extract_main_text,
    label_blocks,
    train_labeller,
)
from frostdock.llm.html.layouts import generate_page
from frostdock.llm.html.lstm import BiLstm
from tests.llm.corpus import generate_text, with_clashing_columns

ARTICLE = [
    "A day at the harbour",
    *(f"{generate_text(seed, 40 + 9 * seed)}." for seed in range(4)),
]
ARTICLE_HTML = f"<h1>{ARTICLE[0]}</h1>" + "".join(
    f"<p>{text}</p>" for text in ARTICLE[1:]
)
LINKS_HTML = "<ul>" + '<li><a href="/x">Elsewhere</a>' * 4 + "</ul>"
COMMENT_HTML = f"<div><a href='/u'>A reader</a></div><p>{generate_text(9, 30)}.</p>"
LAYOUTS = {
    "landmarks": f"""
        <header><h1>The Site</h1><nav>{LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}
        <aside><p>{generate_text(8, 30)}.</p></aside></article>
        <section id=comments><h2>Comments</h2><article>{COMMENT_HTML}</article></section></main>
        <form><p>Join our list.</p><button>Send</button></form><footer>&copy; The Site</footer>""",
    "class names": f"""
        <body class="single has-sidebar"><div id="cookieNotice">We use cookies on this site.</div>
        <div class="top-menu">{LINKS_HTML}</div><div class="wrap with-sidebar"><div class="post-body">
        {ARTICLE_HTML}<div class="ad-slot">Buy more things today.</div></div>
        <div class="sidebar"><p>{generate_text(8, 40)}.</p></div></div>
        <div class="comment">{COMMENT_HTML}</div><div style="display: none">Thank you.</div>""",
    "one big form": f"""
        <form id="page"><table><tr><td class="leftnav">{LINKS_HTML}</td><td>{ARTICLE_HTML}</td></tr></table>
        <div class="footer">Contact us at any time.</div></form>""",
    "no hints": f"""
        <div class="k1">{LINKS_HTML}</div><div class="k2"><div class="k3">{ARTICLE_HTML}</div>
        <div><h3>Replies</h3><div>{COMMENT_HTML}</div><div>{COMMENT_HTML}</div></div></div>
        <div><h3>More</h3>{LINKS_HTML}</div><div>&copy; The Site. All rights reserved.</div>""",
}


def create_pages_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return train_labeller(queries.read_table(spark, sample_dir, "pages"))


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<title>t</title><script>a='</p><p>x'</script><!-- <p>y --><P>one<p>two",
            ["one", "two"],
        ),
        (
            "<p> a\n\t<b>b</b>c<br>d&nbsp;&lt;i&gt; &amp;amp; &#233;</p>",
            ["a bc d <i> &amp; é"],
        ),
        (
            "<div title='a > b'>1 < 2<hr>3</span></div></div>tail",
            ["1 < 2", "3", "tail"],
        ),
        ("a<br>b<br/> <br>c", ["a b", "c"]),
        ("<p>a<svg/>b<style>p{}", ["ab"]),
        ("<div>" * 20_000 + "deep<a b='" + "<" * 50_000, ["deep"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=lambda value: str(value)[:12],
)
def test_parses_markup_into_text_blocks(markup, blocks):
    assert [block.text for block in parse_page(markup).blocks] == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float)
        for name, values in BiLstm.initial(5, 3, rng).weights.items()
    }
    model = BiLstm(weights)
    lengths = np.array([3, 1, 5])
    inputs = rng.standard_normal((9, 5))
    labels = rng.random(9) < 0.5

    def compute_loss():
        probabilities = model.probabilities(inputs, lengths)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in model.gradients(inputs, lengths, labels).items():
        loss_before = compute_loss()
        step = 1e-7 * rng.standard_normal(gradient.shape)
        weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-2, abs=1e-14
        )


def test_lstm_context_is_bidirectional_and_isolated_per_sequence():
    rng = np.random.default_rng(1)
    model = BiLstm.initial(4, 8, rng)
    lengths = np.array([2, 0, 3])
    inputs = rng.standard_normal((5, 4))
    perturbed = inputs + np.eye(5)[3][:, None]
    output_changed = model.probabilities(inputs, lengths) != model.probabilities(
        perturbed, lengths
    )
    assert output_changed.tolist() == [False, False, True, True, True]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_labeller_generalizes_to_unseen_layouts(labeller, layout):
    page = parse_page(LAYOUTS[layout])
    content_texts = [
        block.text
        for block, is_content in zip(page.blocks, label_blocks(labeller, [page])[0])
        if is_content
    ]
    assert content_texts == ARTICLE


def test_held_out_accuracy_on_synthetic_pages(labeller):
    pages, labels = zip(
        *(
            generate_page(generate_text(seed, 500, "de").split(), seed)
            for seed in range(200)
        )
    )
    predicted = label_blocks(labeller, pages)
    assert (np.concatenate(predicted) == np.concatenate(labels)).mean() > 0.97


def test_extracts_exact_article_text_from_sample_crawl(spark, data_root, labeller):
    pages_df = queries.read_table(spark, str(data_root / "sf0.1"), "pages")
    for row in (
        extract_main_text(pages_df, labeller).join(pages_df, "page_id").collect()
    ):
        article = row.html.split("<article>")[1].split("</article>")[0]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", part)) for part in article.split("<p>")
        )
        assert row.text == "\n".join(
            " ".join(block.split()) for block in blocks if block.strip()
        )


def test_labeller_trained_on_empty_crawl_handles_edge_cases(spark):
    labeller = train_labeller(create_pages_df(spark, []))
    long_html = f"<nav>{LINKS_HTML}</nav><article>" + "<p>One more line." * 5000
    rows = [
        (1, None, None),
        (1, "u", ""),
        (None, "u", f"<nav>{LINKS_HTML}</nav>"),
        (2, "u", long_html),
    ]
    results = extract_main_text(
        create_pages_df(spark, rows + rows[:1]), labeller
    ).collect()
    assert [(row.page_id, row.url) for row in results] == [
        row[:2] for row in rows + rows[:1]
    ]
    assert [row.text for row in results] == [
        "",
        "",
        "",
        "\n".join(["One more line."] * 5000),
        "",
    ]
    assert extract_main_text(create_pages_df(spark, []), labeller).collect() == []
