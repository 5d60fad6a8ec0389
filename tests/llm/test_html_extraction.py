import pytest

from innledger.llm.dom import parse
from innledger.llm.html_extraction import (
    select_content_nodes,
    extract_main_text,
    fit_extractor,
    extract_text_batch,
)
from innledger.llm.practice_pages import compose_page, generate_synthetic_pages
from tests.llm.corpus import generate_text, table

SCHEMA = "page_id BIGINT, html STRING, text STRING"
FIRST = generate_text(1, 45)
SECOND = generate_text(2, 25)
NOISE = generate_text(3, 70)
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in generate_text(4, 6).split()
)
BODY = f"<h1>A title</h1><p>{FIRST}<h2>Next</h2><ul><li>one<li>two words</ul><p>{SECOND}</p><p>End.</p>"
MAIN_TEXT = f"A title\n{FIRST}\nNext\none\ntwo words\n{SECOND}\nEnd."
# Handwritten layouts that are not in the training set.
LAYOUTS = {
    "bare": BODY,
    "tags": f"""<header><h1><a href="/">Site</a></h1><p>Its motto</p></header><nav><ul>{LINKS}</ul></nav>
        <main><article>{BODY}</article><section id="comments"><h3>Replies</h3><article><p>{NOISE}</p></article>
        </section></main><aside><p>{NOISE}</p></aside><footer><p>&copy; someone</p></footer>""",
    "classes": f"""<body class="has-sidebar"><div id="page"><div class="cookie-banner"><p>{NOISE}</p></div>
        <div class="topNav"><ul>{LINKS}</ul></div><div class="content"><div class="post">{BODY}</div>
        <div class="comments"><div class="comment"><p>{NOISE}</p><p>{NOISE}</p></div></div></div>
        <div class="sidebar"><h3>About</h3><p>{NOISE}</p></div><div id="footer">All rights reserved</div></div>""",
    "unmarked": f"""<div class="x1"><ul>{LINKS}</ul></div><div class="x2"><div class="x3">{BODY}</div>
        <div class="x4"><h3>More</h3><ul>{LINKS}</ul></div></div><div class="x5">&copy; someone, some year</div>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td colspan=2>&copy; someone</table>",
    "interrupted": "<article>"
    + BODY.replace("<h2>", f'<div class="ad">{SECOND}</div><aside>{NOISE}</aside><h2>')
    + f'<form><p>Get our letter</p><input></form><div class="comments"><p>{NOISE}</p></div></article>',
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(generate_synthetic_pages(spark))


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_only_main_text_from_handwritten_layouts(model, name):
    assert extract_text_batch([LAYOUTS[name]], model) == [MAIN_TEXT]


def test_block_precision_and_recall_on_held_out_pages(model):
    html_pages, expected_texts = zip(
        *map(compose_page, range(10_000, 10_400)), strict=True
    )
    expected, actual = (
        {
            (page_index, block)
            for page_index, text in enumerate(page_texts)
            for block in text.split("\n")
        }
        for page_texts in (expected_texts, extract_text_batch(html_pages, model))
    )
    assert len(expected & actual) >= 0.97 * max(len(expected), len(actual))


def test_parse_decodes_entities_and_strips_markup():
    html = """<title>t</title><script>a = "</p>"</script><style>p {}</style><!-- note -->
        <p> one &amp;\n t<b>w</b>o <span hidden>no</span>&#233;<br>three</i></div><p>four<![x]> <a href="cut"""
    assert [node.text for node in parse(html) if node.text] == [
        "one & two é",
        "three",
        "four",
    ]


def test_never_selects_node_without_its_ancestors():
    nodes = parse(
        "<aside><p>likely alone</p></aside><div><p>doubtful</p><p>sure</p></div>"
    )
    log_odds = {"aside": -9, "likely alone": 4, "div": -1, "doubtful": -1, "sure": 4}
    log_odds_by_index = {
        i: log_odds[node.text or node.tag]
        for i, node in enumerate(nodes)
        if (node.text or node.tag) in log_odds
    }
    assert [
        nodes[i].text or nodes[i].tag
        for i in select_content_nodes(nodes, log_odds_by_index)
    ] == ["div", "sure"]


def test_handles_edge_case_pages(spark, model):
    long_text = "\n".join(generate_text(seed, 30) for seed in range(3000))
    long_page = "<article><p>" + long_text.replace("\n", "<p>")
    cases = [
        (None, ""),
        ("", ""),
        ("<div></div>", ""),
        (BODY, MAIN_TEXT),
        (BODY, MAIN_TEXT),
        (long_page, long_text),
    ]
    cases.append(("<div>" * 5000 + BODY, MAIN_TEXT))
    rows = extract_main_text(
        table(spark, [(None, html, "mine") for html, _ in cases], SCHEMA), model
    ).collect()
    assert len(rows) == len(cases) and all(
        row.text == dict(cases)[row.html] for row in rows
    )
    assert extract_main_text(table(spark, [], SCHEMA), model).collect() == []
