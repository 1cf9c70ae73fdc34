import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorpulse.llm import queries
from doorpulse.llm.dom import match_trees, parse_page, compute_slot_paths
from doorpulse.llm.wrappers import extract_main_text
from tests.comparing import index_by_key, collect_rows
from tests.llm import made_up


def extract_block_texts(markup):
    return [block.text for block in parse_page(markup)[1]]


@pytest.mark.parametrize(
    "markup, expected",
    [
        (
            "<p>a &amp;amp; &#233;<b>b\n </b> c&nbsp;d<p>e<br>f",
            ["a &amp; éb c d", "e", "f"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->text<p hidden>h</p>",
            ["text"],
        ),
        (
            "<div>before<p>in</p>after</span></div></p>end < 3",
            ["before", "in", "after", "end < 3"],
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>",
            ["a", "b", "c", "d", "e"],
        ),
        (
            "<p>x</p><main>y<article><header><h1>T</h1></header>z<div id=comments>c</div></article></main>",
            ["T", "z"],
        ),
        (
            "<aside><article>teaser</article></aside><div class='has-sidebar'>kept</div><form>f</form>",
            ["kept"],
        ),
        (
            "<form><nav>n</nav><h1>T</h1><div class='top-ad'>ad</div><div role=dialog>d</div>body</form>",
            ["T", "body"],
        ),
        ("<div>notice</div><article></article>", []),
        ("<![odd[ x ]]>text", ["text"]),
    ],
)
def test_extracts_text_blocks(markup, expected):
    assert extract_block_texts(markup) == expected


def test_deep_and_wide_pages_preserve_text_with_bounded_layout_size():
    deep = "<div>a" * 5000
    wide = "".join(
        f"<div class='{word}'>a</div>"
        for word in made_up.generate_words(random.Random(0), 5000)
    )
    for markup in (deep, wide):
        layout, blocks = parse_page(markup)
        assert [block.text for block in blocks] == ["a"] * 5000 and len(
            compute_slot_paths(layout, layout)
        ) < 100


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <b> </b> <li> <td> </table> <h1> </h1> <br> <p/> x".split()
        )
    )
)
def test_preserves_text_in_malformed_html(parts):
    assert "".join(extract_block_texts("".join(parts))) == "x" * parts.count("x")


def test_tree_matching_preserves_labels_parents_and_order():
    def node(label, *children):
        return label, list(children)

    seed = node(
        "", node("a", node("x")), node("a", node("y"), node("z")), node("b"), node("c")
    )
    page = node("", node("c"), node("a", node("y"), node("z")), node("b", node("x")))
    assert match_trees(page, seed)[0] == 5
    assert compute_slot_paths(page, seed) == [
        "",
        "/c[1]",
        "/1",
        "/1/0",
        "/1/1",
        "/2",
        "/2/x[1]",
    ]


def make_non_semantic_page(page_id, paragraphs):
    """Build a page without semantic markup. Every third page has an extra banner at the top."""
    banner = "<div><h4>Closed on Monday</h4></div>" * (page_id % 3 == 0)
    story = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"{banner}<div><h2>The Daily Door</h2></div><div><ul><li><a href='/'>Story {page_id}</a></ul></div>"
        f"<div><h1>Title {page_id}</h1>{story}</div>"
        f"<div><blockquote>Offer {page_id % 2}</blockquote></div><div>Imprint</div>"
    )


@pytest.mark.parametrize("limits", [{}, {"broadcast_bytes": 512}])
def test_removes_template_nodes_and_keeps_variable_content(spark, limit, limits):
    limit(**limits)
    rng = random.Random(0)
    stories = [
        [made_up.generate_prose(rng, 20) for _ in range(rng.randint(1, 12))]
        + ["Imprint"]
        for _ in range(9)
    ]
    rows = [
        (i, f"https://News.example/{i}", make_non_semantic_page(i, story))
        for i, story in enumerate(stories)
    ]
    rows += [(i, "https://news.example/copy", rows[0][2]) for i in range(10, 40)]
    rows += [(50, "https://other.example/", "<div>Imprint</div>")]
    texts = {
        row["page_id"]: row["text"]
        for row in collect_rows(extract_main_text(made_up.pages(spark, rows)))
    }

    expected = {i: "\n".join([f"Title {i}", *story]) for i, story in enumerate(stories)}
    assert texts == expected | dict.fromkeys(range(10, 40), expected[0]) | {
        50: "Imprint"
    }


def test_detects_boilerplate_at_any_depth():
    assert extract_block_texts(
        "<div>" * 60 + "<nav><p>menu</p></nav><p>story</p><footer>imprint</footer>"
    ) == ["story"]
    assert extract_block_texts(
        "<div>" * 60 + "<p>teaser</p><article><p>story</p></article>"
    ) == ["story"]


@pytest.mark.parametrize("limits", [{}, {"broadcast_bytes": 64}])
def test_removes_template_containers_from_wide_and_deep_pages(spark, limit, limits):
    # Synthetic pages. Two stories per host share a paragraph, which must be preserved.
    limit(**limits)
    rng = random.Random(0)
    stories = [
        [made_up.generate_prose(rng, 12) for _ in range(9 + i)]
        + ["A shared quotation"] * (i < 2)
        for i in range(6)
    ]
    markups = [
        "".join(f"<div>{text}</div>" for text in ["The Daily Door", *story, "Imprint"])
        for story in stories
    ]
    prefix_by_url = {
        "http://wide.example/": "",
        "http://deep.example/": "<section>" * 60,
    }
    rows = [
        (i, url, prefix + markup)
        for url, prefix in prefix_by_url.items()
        for i, markup in enumerate(markups)
    ]
    texts = index_by_key(
        extract_main_text(made_up.pages(spark, rows)), "page_id", "url", "text"
    )
    assert texts.keys() == {(i, url, "\n".join(stories[i])) for i, url, _ in rows}


def test_removes_article_text_only_when_repeated_across_many_pages(spark):
    article = "<article><h1>News</h1><p>Story {}</p><div>Print this</div></article>"
    rows = [
        (i, f"http://{'many' if i < 6 else 'few'}.example/", article.format(i))
        for i in range(8)
    ]
    texts = index_by_key(extract_main_text(made_up.pages(spark, rows)), "page_id")
    assert (texts[0]["text"], texts[7]["text"]) == (
        "News\nStory 0",
        "News\nStory 7\nPrint this",
    )


def test_preserves_article_body_reposted_under_different_titles(spark):
    rng = random.Random(0)
    bodies = [made_up.generate_prose(rng, 40)] * 30 + [
        made_up.generate_prose(rng, 40) for _ in range(4)
    ]
    article = "<article><h1>Title {0}</h1><p class='date'>Day {0}</p><p>{1}</p><div>Print this</div></article>"
    rows = [
        (i, f"http://news.example/{i}", article.format(i, body))
        for i, body in enumerate(bodies)
    ]
    texts = {
        row["page_id"]: row["text"]
        for row in collect_rows(extract_main_text(made_up.pages(spark, rows)))
    }
    assert texts == {i: f"Title {i}\nDay {i}\n{body}" for i, body in enumerate(bodies)}


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = made_up.generate_prose(random.Random(0), 200_000)
    rows = [
        (1, "x://a", None),
        (2, "x://a", ""),
        (3, "x://b", "same"),
        (3, "x://b", "same"),
        (4, "x://c", long_text),
    ]
    rows += [(None, None, "<h2>alike</h2>one"), (None, "no host", "<h2>alike</h2>two")]
    pages = made_up.pages(spark, rows)
    texts = sorted(row["text"] for row in collect_rows(extract_main_text(pages)))
    assert texts == sorted(
        ["", "", "same", "same", long_text, "alike\none", "alike\ntwo"]
    )
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_query_extracts_article_text_from_each_page(spark, tables):
    expected = []
    for page in made_up.run_sql(tables, "SELECT * FROM pages"):
        parts = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page["html"], re.S)[1].replace(
                "<b>", ""
            ),
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append(
            {
                "page_id": page["page_id"],
                "url": page["url"],
                "text": text,
                "n_chars": len(text),
            }
        )
    assert index_by_key(
        queries.page_main_texts(spark, tables), "page_id"
    ) == index_by_key(expected, "page_id")
