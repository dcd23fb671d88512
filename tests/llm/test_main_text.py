from itertools import product

import numpy as np
import pytest

from macropanel.llm import crf, jobs, main_text
from macropanel.llm.html_blocks import Block, leaf_blocks
from macropanel.sources.inputs import read_table
from tests.llm.corpus import random_text, make_df, with_clashing_columns
from tests.support import append_parquet_file, tuples

# The article, comments and all other page content are synthetic test data.
LINES = ["Rain & shine", f"{random_text(1, 60)}.", "Yes.", f"{random_text(2, 40)}."]
ARTICLE = f"<h1>Rain &amp; shine</h1><p>{LINES[1]}<p><i>Y</i>es.</p>\n<p>{LINES[3]}</p>"
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/a">About</a></ul>'
COMMENT_HTML = f"<p>{random_text(3, 50)}.</p>"
LAYOUTS = [
    f"<header>Weather{MENU}</header><main><article>{ARTICLE}<aside>{COMMENT_HTML}</aside></article>"
    f'<section id="comments"><article>{COMMENT_HTML * 4}</article></section></main><footer>Bye</footer>',
    f'<body class="has-sidebar"><form id="page"><div id="cookieBar">We use cookies.</div>{MENU}'
    f'<div class="postBody">{ARTICLE}<div class="ad-slot">Buy our fine umbrellas now.</div></div>'
    f'<div class="comment">{COMMENT_HTML}</div><div id="foot">&copy; Weather</div></form>',
    f"<table><tr><td>Weather<tr><td>{MENU}<td>{ARTICLE}<tr><td>&copy; Weather</table>",
    f'<div><header><h1>Weather</h1></header></div><article>{ARTICLE}<span class="ad">Buy.</span>'
    f'</article><section><article><h2><a href="/b">Snow</a></h2>{COMMENT_HTML}</article></section>',
    f'<div class="k1">{MENU}</div><div class="k2">{ARTICLE}</div><div class="z">&copy; 2026</div>',
]


@pytest.fixture(scope="module")
def model(spark):
    return main_text.train(main_text.generate_synthetic_pages(spark))


def test_leaf_blocks_handles_malformed_html():
    html = (
        "<title>t</title><script>var p='</p><p>x';</script><style>p{}</style><!-- <p>c</p> -->"
        "</div><p>a \n\t <b>b<br>c&nbsp;&#x41;&lt;p&gt;<![bad]><li>d<li><svg><text>x</text></svg>e"
    )
    assert [block.text for block in leaf_blocks(html)] == ["a b", "c A<p>", "d", "e"]
    assert [block.text for block in leaf_blocks(f"&#{'9' * 5000};")] == ["�"]
    for truncated in ('<a href="/x', "<!-- <p>c</p>", "</"):
        assert [block.text for block in leaf_blocks(f"<p>a < b {truncated}")] == [
            "a < b"
        ]
    assert len(leaf_blocks("<div>x" * 20_000)) == 20_000


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    for size in [0, 1, *[7] * 30]:
        weights, transitions = rng.normal(size=size), rng.normal(size=(2, 2, 2))
        edge_types = rng.integers(2, size=size)
        blocks = [
            Block("", [str(i)], bool(edge_type))
            for i, edge_type in enumerate(edge_types)
        ]
        scores = {
            labels: weights @ labels
            + sum(map(transitions.item, zip(edge_types, (0, *labels), labels)))
            for labels in product((0, 1), repeat=size)
        }
        crf_model = crf.LinearChainCRF(
            dict(zip("0123456", weights.tolist())), transitions.tolist()
        )
        assert tuple(crf_model.decode(blocks)) == max(scores, key=scores.get)


def test_fit_learns_label_continuity_within_container():
    def make_blocks(marker: str) -> list[Block]:
        return [Block("", [marker], False), *[Block("", ["plain"], True)] * 3]

    fitted = crf.fit(
        [make_blocks("good"), make_blocks("bad")] * 20, [[True] * 4, [False] * 4] * 20
    )
    assert (
        fitted.decode(make_blocks("bad") + make_blocks("good"))
        == [False] * 4 + [True] * 4
    )


def test_exact_match_rate_on_held_out_pages(spark, model):
    held_out = main_text.generate_synthetic_pages(spark, 300, first_seed=10_000)
    assert (
        held_out.filter(
            main_text.main_text("html", model) == held_out["main_text"]
        ).count()
        >= 270
    )


def test_extracts_main_text_from_handwritten_layouts(spark, model):
    pages = with_clashing_columns(
        make_df(spark, "page_id long, html string", enumerate(LAYOUTS))
    )
    texts = tuples(pages.select("page_id", main_text.main_text("html", model)))
    assert texts == [(page_id, "\n".join(LINES)) for page_id in range(len(LAYOUTS))]


def test_job_extracts_articles_from_generated_pages(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = []
    for page_id, url, html in tuples(read_table(spark, data_dir, jobs.PAGES)):
        article = html[html.index("<article>") : html.index("</article>")]
        text = "\n".join(block.text for block in leaf_blocks(article))
        expected.append((page_id, url, text, len(text)))
    assert tuples(jobs.page_texts(spark, data_dir)) == expected


def test_handles_edge_case_rows_and_empty_table(spark, tmp_path):
    append_parquet_file(tmp_path, jobs.PAGES, [])
    assert jobs.page_texts(spark, str(tmp_path)).count() == 0
    long_html = f"<nav>{MENU}</nav><article>{'<p>😀 and so on.' * 30_000}</article>"
    pages = [
        (None, LAYOUTS[0]),
        (1, None),
        (2, ""),
        (2, ""),
        (3, f"<nav>{MENU}</nav>"),
        (4, long_html),
    ]
    append_parquet_file(
        tmp_path, jobs.PAGES, [(page_id, None, html) for page_id, html in pages]
    )
    lengths = [row[3] for row in tuples(jobs.page_texts(spark, str(tmp_path)))]
    assert lengths == [len("\n".join(LINES)), 0, 0, 0, 0, 13 * 30_000 - 1]
