"""Tests for HTML main text extraction. All sites, articles and comments are synthetic."""

import html
import re

import pytest

from tarry.llm import jobs
from tarry.llm.html_extraction import deduce_templates, extract_main_text
from tarry.llm.html_page import Page
from tarry.llm.html_template import Template
from tarry.operators.skew import BROADCAST_LIMIT_SETTING, ROWS_PER_SALT_SETTING
from tarry.session import overridden
from tests.compare import collect_sorted_rows
from tests.llm.rows import prose, table, with_conflicting_columns
from tests.llm.sql import run_sql

# These layouts have no semantic tags or class names, so only the template identifies boilerplate.
LAYOUTS = {
    "named.example": (
        '<body><div class="k1"><p>{about}</p></div><div class="k2">{article}<p>Tell a friend.</p>'
        '<div class="k3">We use biscuits.</div></div><div class="k4">{comments}</div></body>'
    ),
    "nameless.example": (
        "<table><tr><td><p>{about}<td>{article}<td>{comments}</table><div>Since 1999</div>"
    ),
}
LARGE_INPUT_CONF = {BROADCAST_LIMIT_SETTING: "0", ROWS_PER_SALT_SETTING: "3"}
QUOTED_LINE = "A line that several articles quote."


def run_extraction(spark, rows):
    pages_df = with_conflicting_columns(
        table(spark, "page_id long, url string, html string", rows)
    )
    return collect_sorted_rows(extract_main_text(pages_df))


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("bare  text", "bare text"),
        (
            "<p>a &amp;lt; b&#33;\n&nbsp;c < d<p>e<b>f</b> <i>g<br>h",
            "a &lt; b! c < d\nef g\nh",
        ),
        ('<script>x="</p>"</script><!-- <p>no --><p title="a>b">yes<style>p{}', "yes"),
        ("<nav>a</nav><header>b</header><p>c</p><form>d</form><footer>e</footer>", "c"),
        (
            "<article><header><h1>Title</h1><p>by someone</header><p>See <a href=x>this</a>."
            "<div class=adSlot>Buy</div><ul><li>one<li>two</ul><ul><li><a href=y>Share</a></ul>"
            "<p hidden>no</p><section id=comments><p>First!</section></article><div>Other</div>",
            "Title\nSee this.\none\ntwo",
        ),
        (
            "<form><div class=has-sidebar><h1>Title</h1><p>Body</div></form>",
            "Title\nBody",
        ),
        (
            "<div class=x><article><p>A teaser</article></div><article><h1>Title</h1><p>Body",
            "Title\nBody",
        ),
        ("</div></p><p>cut <a hre", "cut"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<p>&#{'9' * 5_000};", "�"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=lambda value: value[:12],
)
def test_falls_back_to_markup_heuristics_without_template(markup, text):
    assert (
        "\n".join(block.text for block in Template([]).main_blocks(Page(markup)))
        == text
    )


def test_equivalence_classes_must_be_ordered_and_nested():
    page = Page("".join(f"<p>{letter}</p>" for letter in "abcdefgh"))
    token_by_text = {block.text: block.token for block in page.blocks}
    members = [
        {"token": token_by_text[letter], "vector": letters, "is_tag": True, "prose": 0}
        for letters in ("ae", "bc", "df", "hg")
        for letter in letters
    ]
    assert Template(members).tokens_on(page) == {
        token_by_text[letter] for letter in "abce"
    }


@pytest.mark.parametrize("conf", [{}, LARGE_INPUT_CONF], ids=["small", "as if huge"])
def test_host_template_separates_article_from_boilerplate(spark, conf):
    rows, expected = [], []
    for host, layout in LAYOUTS.items():
        for page_num in range(12):
            blocks = [
                prose(page_num * 9 + n, 3 + 8 * page_num)
                for n in range(1 + page_num % 4)
            ]
            blocks += [QUOTED_LINE] * (page_num % 2)
            markup = layout.format(
                about=prose(999, 300),
                article="".join(f"<p>{block}</p>" for block in blocks),
                comments=f"<div class=k5><b>reader</b><p>{prose(500 + page_num, 60)}</p></div>"
                * 3,
            )
            rows.append((len(rows), f"https://{host}/{page_num}", markup))
            expected.append((*rows[-1][:2], "\n".join(blocks)))
    with overridden(spark, conf):
        assert run_extraction(spark, rows) == expected


def test_handles_edge_case_rows(spark):
    paragraphs = [prose(seed, 30) for seed in range(5_000)]
    rows = [
        (None, None, "<p>no id or url", "no id or url"),
        (1, "https://a.example/", None, ""),
        (2, "not a url", "", ""),
        (3, "https://a.example/long", "<p>".join(paragraphs), "\n".join(paragraphs)),
        *[(4, "https://copies.example/", "<article><p>Same</p></article>", "Same")] * 5,
        (5, "", "<div class=x><p>tie</div><div class=y><p>too</div>", "tie\ntoo"),
    ]
    assert run_extraction(spark, [row[:3] for row in rows]) == [
        (*row[:2], row[3]) for row in rows
    ]


def test_extracts_articles_from_sample_pages(spark, medium_dir):
    def extract_article(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = (
            html.unescape(block).split() for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(" ".join(words) for words in blocks if words)

    pages = collect_sorted_rows(
        run_sql("SELECT page_id, url, html FROM pages", medium_dir)
    )
    expected = [
        (*page, extract_article(markup), len(extract_article(markup)))
        for *page, markup in pages
    ]
    assert collect_sorted_rows(jobs.page_main_text(spark, medium_dir)) == expected


def test_empty_input_returns_no_rows(spark):
    assert run_extraction(spark, []) == []


def make_site_rows(layout, page_ids, about=0, words=20):
    """Yield (page ID, URL, HTML, expected text) rows for a single host."""
    for page_id in page_ids:
        blocks = [prose(page_id * 9 + n, words) for n in range(1 + page_id % 4)]
        markup = layout.format(
            about=prose(9_000 + about, 300),
            article="".join(f"<p>{block}</p>" for block in blocks),
            comments=f"<div class=k5><b>reader</b><p>{prose(5_000 + page_id, 6)}</p></div>"
            * 3,
        )
        yield page_id, f"https://large.example/{page_id}", markup, "\n".join(blocks)


def find_mismatched_pages(spark, rows):
    actual = run_extraction(spark, [row[:3] for row in rows])
    return [
        row[0]
        for row, page in zip(rows, actual, strict=True)
        if page != (*row[:2], row[3])
    ]


@pytest.mark.parametrize("conf", [{}, LARGE_INPUT_CONF], ids=["small", "as if huge"])
def test_rare_layouts_on_large_host_get_separate_templates(spark, conf):
    div_layout, table_layout = LAYOUTS.values()
    rows = [
        *make_site_rows(f"<html lang=en><body>{table_layout}", range(150), words=200),
        *make_site_rows(
            f"<html lang=fr><body>{table_layout}", range(150, 154), about=1
        ),
        *make_site_rows(f"<html lang=en>{div_layout}", range(154, 158), about=2),
        *make_site_rows(
            f"<html lang=en>{div_layout}<div id=once></div>", [158], about=2
        ),
        *make_site_rows(f"<html lang=en>{div_layout}<table></table>", [159], about=2),
    ]
    with overridden(spark, conf):
        assert find_mismatched_pages(spark, rows) == []


def test_templates_apply_to_unseen_pages(spark):
    div_layout, table_layout = LAYOUTS.values()
    schema = "page_id long, url string, html string, wanted string"
    *training_rows, unseen_row = [
        *make_site_rows(table_layout, range(60)),
        *make_site_rows(div_layout, range(60, 65)),
    ]
    templates = deduce_templates(table(spark, schema, training_rows))
    actual_df = extract_main_text(table(spark, schema, [unseen_row]), templates)
    assert collect_sorted_rows(actual_df) == [(*unseen_row[:2], unseen_row[3])]


@pytest.mark.parametrize("tag", ["main", "div"])
def test_extracts_full_article_across_sibling_containers(tag):
    long_text, short_text = prose(1, 90), prose(2, 40)
    page = Page(
        f"<{tag}><h1>T</h1><div><p>{long_text}</div><div><p>{short_text}</div></{tag}>"
    )
    assert [block.text for block in Template([]).main_blocks(page)] == [
        "T",
        long_text,
        short_text,
    ]


def test_keeps_varying_siblings_of_main_slot_and_drops_comments(spark):
    rows = []
    for page_id in range(9):
        lead, body, end = (
            prose(page_id * 9 + n, words) for n, words in enumerate((15, 90, 40))
        )
        comment = f"<div class=k6><b>reader</b><p>{prose(500 + page_id, 9)}</p></div>"
        markup = (
            f"<div class=k1><p>{prose(999, 300)}</div><div class=k2><p>{lead}</div>"
            f"<div class=k3><p>{body}</div><div class=k4><p>{end}</div>"
            f"<div class=k5><h3>{page_id} likes</h3>{comment * (1 + page_id % 3)}</div>"
        )
        rows.append(
            (
                page_id,
                f"https://split.example/{page_id}",
                markup,
                f"{lead}\n{body}\n{end}",
            )
        )
    assert find_mismatched_pages(spark, rows) == []


def test_ignores_body_text_outside_main_element():
    page = Page(
        "<div><h1>T</h1><p>no</div><main><article><p>a</article><p>"
        + "b" * 99
        + "</main>"
    )
    assert [block.text for block in Template([]).main_blocks(page)] == [
        "T",
        "a",
        "b" * 99,
    ]
