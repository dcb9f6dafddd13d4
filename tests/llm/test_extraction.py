import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors

from halfstar.llm import extraction
from halfstar.llm.corpus import SCHEMAS, read_table
from halfstar.llm.dom import Forest, Kind
from halfstar.llm.extraction import decode, extract_text, fit_extractor
from halfstar.llm.layouts import ARTICLE_LETTER, SyntheticPage
from tests.llm.support import sort_rows, random_text, with_clashing_columns
from tests.support import data_dir

# Synthetic test data: the same article rendered in several site layouts.
TITLE = "A headline"
PARAGRAPHS = [random_text(n, n) for n in (70, 45, 90, 60)]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{random_text(2, n)}</a>' for n in range(5))
    + "</ul>"
)
COMMENTS = "".join(
    f"<div><b>{random_text(1, n)}</b><p>{random_text(30, n)}</p></div>"
    for n in range(3)
)
HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <a> <b </ <! <![ &# x > ' <svg>".split()
PAGE_LAYOUTS = [
    f"<header><a href=/>Site</a><nav>{LINKS}</nav></header><main><article><header><h1>{TITLE}</h1>"
    f"</header>{BODY}<aside>{random_text(20, 1)}</aside><footer>Filed under news</footer></article>"
    f"<section id=comments><h2>Comments</h2>{COMMENTS}</section></main><footer>(c) Site</footer>",
    f"<body class='page has-sidebar'><div class=cookieBanner><p>{random_text(25, 2)}</p></div>"
    f"<div id=menu>{LINKS}</div><div class=post><h1>{TITLE}</h1><div class=entry-content>{BODY}"
    f"<div class=ad-slot>{random_text(12, 3)}</div></div><div class=comment-list>{COMMENTS}</div></div>"
    f"<div id=sidebar><p>{random_text(40, 4)}</p></div><form><p>{random_text(9, 5)}</p><input></form>",
    f"<div class=a1>{LINKS}</div><div class=b2><div class=c3><h1>{TITLE}</h1>{BODY}</div>"
    f"<div class=d4>{COMMENTS}</div><div class=e5><h3>More</h3>{LINKS}</div></div>"
    f"<div class=f6>{random_text(8, 6)}</div>",
    f"<table><tr><td colspan=2>{random_text(3, 7)}<tr><td>{LINKS}<td><h1>{TITLE}</h1>{BODY}"
    f"<tr><td colspan=2>{random_text(8, 6)}</table>",
]


def pages(spark, html_rows):
    return spark.createDataFrame(
        [(page_id, None, page) for page_id, page in html_rows], SCHEMAS["pages"]
    )


def extract_text_blocks(page):
    return list(Forest([page]).texts.values())


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(
        with_clashing_columns(read_table(spark, data_dir("sf0.001"), "pages"))
    )


def test_extracts_unseen_sample_pages_exactly(spark, model):
    for row in extract_text(
        read_table(spark, data_dir("sf0.1"), "pages"), model
    ).collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        parts = [
            re.sub("<br?>", " ", part) for part in re.split("</?(?:p|h1)>", article)
        ]
        expected = [" ".join(html.unescape(part).split()) for part in parts]
        assert row.text == "\n\n".join(filter(None, expected))


def test_extracts_article_from_other_layouts(spark, model):
    result = (
        extract_text(pages(spark, enumerate(PAGE_LAYOUTS)), model)
        .orderBy("page_id")
        .collect()
    )
    assert [row.text.split("\n\n") for row in result] == [[TITLE, *PARAGRAPHS]] * len(
        PAGE_LAYOUTS
    )


def test_keeps_article_links_and_sections_and_removes_boilerplate(spark, model):
    heading = f"<h1>{TITLE}</h1>"
    make_link = "<a href=/x>{}</a>".format
    extra_text = random_text(50, 8)
    boilerplate = (
        f"<section id=comments><h2>Comments</h2>{COMMENTS}</section><nav>{LINKS}</nav>"
    )
    boilerplate += f"<section id=related-posts><h2>Related posts</h2>{LINKS}</section>"
    articles = [
        f"<h1>{make_link(TITLE)}</h1>{BODY}",
        f"<header><h1>{make_link(TITLE)}</h1></header>{BODY}",
        f"{heading}{BODY}<h2>{make_link('A linked heading')}</h2><p>{extra_text}</p>",
        f"{heading}<p>{extra_text}</p><p>{make_link(random_text(9, 9))}</p>{BODY}",
        f"{heading}{BODY}<section id=related-work><h2>Related work</h2><p>{extra_text}</p></section>",
        f"{heading}<section id=legal-history><h2>History</h2><p>{extra_text}</p></section>{BODY}",
    ]
    templates = [
        "<article>{}</article>",
        f"<header><h1>{make_link('Site')}</h1><nav>{LINKS}</nav></header><article>{{}}{boilerplate}",
        f"<body style='visibility:hidden'><nav>{LINKS}</nav><main><article>{{}}</article>{boilerplate}",
    ]
    html_pages = [
        template.format(article) for template in templates for article in articles
    ]
    result = (
        extract_text(pages(spark, enumerate(html_pages)), model)
        .orderBy("page_id")
        .collect()
    )
    for row, article in zip(result, articles * len(templates), strict=True):
        assert row.text.split("\n\n") == extract_text_blocks(article), row.page_id


def test_keeps_article_content_inside_styling_wrappers(spark, model):
    heading = f"<h1>{TITLE}</h1>"
    paragraph = f"<p>{random_text(50, 8)}</p>"
    table_rows = "".join(f"<tr><td>{n}<td>{7 * n}" for n in range(20))
    articles = [
        f"{heading}{BODY}<div class=scroll><table><caption>Results</caption>{table_rows}</table></div>",
        f"{heading}{BODY}<div class=highlight><div><pre><code>x = 1</code></pre></div></div>{paragraph}",
        f"{heading}{BODY}<div><figure><img><figcaption>{random_text(8, 1)}</figcaption></figure></div>",
        f"{heading}{BODY}<div class=note><p>Note</p><p>{random_text(20, 3)}</p></div>{paragraph}",
        f"{heading}{BODY}<details><summary>Why?</summary>{paragraph}</details>",
        heading
        + "".join(
            f"<div class=block><div><p>{text}</p></div></div>" for text in PARAGRAPHS
        ),
        heading
        + "".join(
            f"<section><h2>Part {n}</h2><p>{random_text(20, n)}</section>"
            for n in range(8)
        ),
        BODY,
    ]
    boilerplate = (
        f"<div class=ad><div>{paragraph}</div></div><div id=comments>{COMMENTS}</div>"
    )
    boilerplate += f"<aside><div><table>{table_rows}</table></div></aside>"
    templates = [
        "<article>{}</article>",
        f"<nav>{LINKS}</nav><main><article>{{}}{boilerplate}</article></main><aside><div>{paragraph}",
        f"<nav>{LINKS}</nav><article class='post category-social tag-ads'>{{}}</article>{boilerplate}",
    ]
    html_pages = [
        template.format(article) for template in templates for article in articles
    ]
    result = (
        extract_text(pages(spark, enumerate(html_pages)), model)
        .orderBy("page_id")
        .collect()
    )
    for row, article in zip(result, articles * len(templates), strict=True):
        assert row.text.split("\n\n") == extract_text_blocks(article), row.page_id


def test_exported_trees_match_spark_margins(spark):
    points = np.random.default_rng(0).integers(6, size=(200, 4)).astype(np.float32)
    rows = [
        (Vectors.dense(point), float(point @ [1, -2, 1, 3] % 5 < 2)) for point in points
    ]
    classifier = GBTClassifier(maxIter=3, maxDepth=4, stepSize=0.4)
    gbt_model = classifier.fit(spark.createDataFrame(rows, ["features", "label"]))
    expected = [gbt_model.predictRaw(vector)[1] for vector, _ in rows]
    np.testing.assert_allclose(
        extraction._export_extractor(spark, gbt_model, 4).margins(points), expected
    )


def test_precision_and_recall_on_held_out_layouts(model):
    forest = Forest([SyntheticPage(seed).html() for seed in range(100_000, 100_300)])
    predicted = decode(forest, model.margins(forest.features()))[list(forest.texts)]
    is_article = np.array([ARTICLE_LETTER in text for text in forest.texts.values()])
    assert is_article[predicted].mean() > 0.96 and predicted[is_article].mean() > 0.96


def test_handles_edge_case_pages(spark, model):
    long_body = [random_text(40, n) for n in range(3000)]
    long_page = "<article><h1>T</h1>" + "".join(f"<p>{text}" for text in long_body)
    html_rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, f"<nav>{LINKS}</nav>"),
        (3, long_page),
    ]
    html_rows.append((4, "<div>" * 3000))
    result = extract_text(with_clashing_columns(pages(spark, html_rows)), model)
    expected = [
        (1, ""),
        (2, ""),
        (2, ""),
        (None, ""),
        (3, "\n\n".join(["T", *long_body])),
        (4, ""),
    ]
    assert sort_rows(result.select("page_id", "text").collect()) == sort_rows(expected)


def test_empty_table(spark):
    empty_df = pages(spark, [])
    assert (
        extract_text(
            empty_df, fit_extractor(empty_df, n_layouts=20, n_trees=2)
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a&amp;b&nbsp;&#x41;\n c<br>d<i>e</i> </p>", ["a&b A c de"]),
        ("<p><b>one<p>two</b></i><ul><li>x<li>y</ul>z", ["one", "two", "x", "y", "z"]),
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- c -->seen",
            ["seen"],
        ),
        (
            "<p>a<span hidden>b</span>c<button>d</button><p style='display: none'>e<p>f",
            ["ac", "f"],
        ),
        ("<p>a<div>b</div>c</p>d", ["a", "b", "c", "d"]),
        ("<![if x]>a<![bad[ ]]> b", ["a b"]),
    ],
)
def test_parses_html_into_text_blocks(page, expected):
    assert extract_text_blocks(page) == expected


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_features_are_finite_for_arbitrary_html(fragments):
    assert np.isfinite(Forest(["".join(fragments)]).features()).all()


@pytest.mark.parametrize("seed", range(10))
def test_decode_finds_optimal_consistent_selection(seed):
    forest = Forest(["<div><p>a</p>b<ul><li>c<li></ul></div><p>d</p>"])
    margins = np.random.default_rng(seed).normal(size=len(forest.index))
    parent = forest.node.parent

    def is_consistent(mask):
        has_child = np.bincount(parent[1:], mask[1:], len(mask)) > 0
        return (mask[parent] & (has_child | (forest.node.kind == Kind.TEXT)))[
            mask
        ].all()

    valid_masks = filter(
        is_consistent, map(np.array, product([False, True], repeat=len(margins)))
    )
    assert (
        decode(forest, margins)
        == max(valid_masks, key=lambda mask: margins[mask].sum())
    ).all()
