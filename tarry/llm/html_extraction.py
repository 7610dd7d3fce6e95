"""Extract the main text of web pages by template inference (Arasu and Garcia-Molina, 2003).

Tokens generated by the same part of a template occur equally often on each page, so a host's tokens
are grouped by *occurrence vector*, their count per page. Frequent groups that are consistently
ordered and nested form the template, and the gaps between their tokens are its slots. The main text
is the slot with the most varying text across the host, excluding content marked as boilerplate.

A host may have many *layouts*, each processed independently. Pages share a layout if they match on
all *markers* that are frequent on their host (see `Page.marks`). A page that matches too few others
falls back to the template of all pages that contain its rarest frequent marker.

An occurrence vector has one element per page in the layout, so it is stored as a sum of hashes that
is partially aggregated before the shuffle. No task needs more than one page and its template.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    lower,
    regexp_extract,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tarry.llm.frames import map_text_chunks, null_to_empty
from tarry.llm.html_page import Page
from tarry.llm.html_template import Template
from tarry.operators.skew import join_lookup
from tarry.workspace import materialize

_HOST = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_OCCURRENCE_COLUMNS = (
    "host page token count position is_tag prose is_mark in_record".split()
)
_PAGE = ["host", "page"]
_LAYOUT = ["host", "layout"]
# The root token, a marker present on every page.
_HOST_WIDE_LAYOUT = 0
_MIN_PAGES, _MIN_SHARE = 4, 0.1
_MAX_PARSED_TEMPLATES = 1000


def _host_hash() -> Column:
    """Return a hash of the page's hostname, or null if the URL has none."""
    hostname = regexp_extract(lower("url"), _HOST, 1)
    return when(hostname != "", xxhash64(hostname)).alias("host")


def _page_hash() -> Column:
    """Return a hash of the page's HTML, used to deduplicate identical pages."""
    return xxhash64("html").alias("page")


def _iter_token_occurrences(
    host: int, page_key: int, html: str
) -> Iterator[tuple[int, ...]]:
    """Yield a row of `_OCCURRENCE_COLUMNS` for each distinct token and marker on a page."""
    page = Page(html)
    prose_totals = {
        role.token: total for role, total in page.totals(page.content()).items()
    }
    record_tokens = {role.token for role in page.roles if role.in_record}
    counts = Counter(page.tokens)
    markers = page.marks()
    for position, token in enumerate([*counts, *(markers - counts.keys())]):
        features = (
            int(token in prose_totals),
            prose_totals.get(token, 0),
            int(token in markers),
        )
        yield host, page_key, token, counts[token], position, *features, int(
            token in record_tokens
        )


def _tokenize_pages(pages: DataFrame) -> DataFrame:
    """Return the token occurrences of all distinct pages that have a host."""

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = zip(*batch.to_pydict().values(), strict=True)
        columns = zip(
            *(
                occurrence
                for row in rows
                for occurrence in _iter_token_occurrences(*row)
            ),
            strict=True,
        )
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in columns], _OCCURRENCE_COLUMNS
        )

    keyed_pages = pages.select(_host_hash(), _page_hash(), "html").where(
        "host IS NOT NULL AND html != ''"
    )
    schema = ", ".join(f"{name} long" for name in _OCCURRENCE_COLUMNS)
    return materialize(
        map_text_chunks(keyed_pages, "html", tokenize_batch, schema).distinct()
    )


def _select_layout_markers(occurrences: DataFrame) -> DataFrame:
    return occurrences.where("is_mark = 1").select(*_PAGE, col("token").alias("layout"))


def _find_frequent_layouts(page_layouts: DataFrame, min_pages: int) -> DataFrame:
    page_counts = page_layouts.groupBy(*_LAYOUT).agg(count("*").alias("layout_pages"))
    return materialize(page_counts.where(col("layout_pages") >= min_pages))


def _filter_by_layouts(page_layouts: DataFrame, layouts: DataFrame) -> DataFrame:
    """Keep rows whose layout is in `layouts` and add its `layout_pages` count."""
    page_counts = layouts.select(*_LAYOUT, "layout_pages")
    return join_lookup(page_layouts, page_counts, _LAYOUT, "page").where(
        "layout_pages IS NOT NULL"
    )


def _build_candidate_layouts(
    occurrences: DataFrame, frequent_markers: DataFrame
) -> DataFrame:
    """Return a candidate `layout` per page and frequent marker, plus one for their combination."""
    return (
        _filter_by_layouts(_select_layout_markers(occurrences), frequent_markers)
        .groupBy(*_PAGE)
        .agg(sort_array(collect_list("layout")).alias("marks"))
        .select(
            *_PAGE, explode(array_append("marks", xxhash64("marks"))).alias("layout")
        )
    )


def _select_most_specific_layout(
    candidates: DataFrame, layouts: DataFrame
) -> DataFrame:
    """For each page, select the candidate in `layouts` with the fewest pages."""
    smallest = F.min(struct("layout_pages", "layout")).alias("least")
    return (
        _filter_by_layouts(candidates, layouts)
        .groupBy(*_PAGE)
        .agg(smallest)
        .select(*_PAGE, "least.*")
    )


def _infer_layout_templates(
    occurrences: DataFrame, min_pages: int = _MIN_PAGES, min_share: float = _MIN_SHARE
) -> DataFrame:
    candidates = materialize(
        _build_candidate_layouts(
            occurrences,
            _find_frequent_layouts(_select_layout_markers(occurrences), min_pages),
        )
    )
    layouts = _find_frequent_layouts(candidates, min_pages)
    selected_layouts = _select_most_specific_layout(candidates, layouts).drop("page")
    used_layouts = materialize(
        selected_layouts.unionByName(
            layouts.where(col("layout") == _HOST_WIDE_LAYOUT)
        ).distinct()
    )
    rarity = (-col("pages")).alias("rarity")
    token_stats = struct(
        rarity, "vector", "position", "token", "is_tag", "prose", "in_record"
    )
    templates = (
        occurrences.where("count > 0")
        .join(_filter_by_layouts(candidates, used_layouts).hint("merge"), _PAGE)
        .groupBy(
            *_LAYOUT,
            "layout_pages",
            "token",
            col("is_tag").cast("boolean").alias("is_tag"),
        )
        .agg(
            count("*").alias("pages"),
            F.sum(F.hash("page", "count")).alias("vector"),
            F.sum("position").alias("position"),
            (F.sum("prose") / count("*")).alias("prose"),
            (F.max("in_record") == 1).alias("in_record"),
        )
        .where(
            col("pages") >= greatest(lit(min_pages), min_share * col("layout_pages"))
        )
        .groupBy(*_LAYOUT)
        .agg(sort_array(collect_list(token_stats)).alias("template"))
    )
    return layouts.join(templates.hint("merge"), _LAYOUT, "left")


def deduce_templates(
    pages: DataFrame, min_pages: int = _MIN_PAGES, min_share: float = _MIN_SHARE
) -> DataFrame:
    """Infer a template for each host and layout with at least `min_pages` pages.

    A token belongs to the template if it appears on at least `min_pages` pages and at least
    `min_share` of the layout's pages. A template therefore has at most `1 / min_share` times as
    many tokens as the layout's average page.

    Returns:
        `host`, `layout`, `layout_pages` and `template`. The template is null for a single-marker
        layout whose pages all have a more specific layout.
    """
    return _infer_layout_templates(_tokenize_pages(pages), min_pages, min_share)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` extracted from each page's full `html`.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. Null or empty HTML produces empty text. If a page has no URL
    or its host has too few pages, only its own markup is used. Slots with tied scores are both
    kept. Duplicate rows and null ids are processed like any other row. Other columns are ignored,
    and empty input returns no rows.

    Args:
        templates: Output of `deduce_templates`. Inferred from `pages` by default.
    """
    occurrences = _tokenize_pages(pages)
    templates = materialize(
        _infer_layout_templates(occurrences) if templates is None else templates
    )
    non_null_templates = templates.where("template IS NOT NULL")
    page_layouts = _select_most_specific_layout(
        _build_candidate_layouts(occurrences, templates), non_null_templates
    ).drop("layout_pages")

    template_cache: dict[tuple, Template] = {}

    def extract_page_text(
        layout_key: tuple, token_stats: pa.ListScalar, html: str
    ) -> str:
        if layout_key not in template_cache:
            if len(template_cache) == _MAX_PARSED_TEMPLATES:
                template_cache.clear()
            template_cache[layout_key] = Template(token_stats.as_py() or ())
        return "\n".join(
            block.text for block in template_cache[layout_key].main_blocks(Page(html))
        )

    def extract_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        layout_keys = zip(batch["host"].tolist(), batch["layout"].tolist(), strict=True)
        texts = map(
            extract_page_text, layout_keys, batch["template"], batch["html"].tolist()
        )
        yield batch.select(["page_id", "url"]).append_column("text", pa.array(texts))

    keyed_pages = pages.select(
        "page_id",
        "url",
        null_to_empty("html").alias("html"),
        _host_hash(),
        _page_hash(),
    )
    schema = keyed_pages.select("page_id", "url", col("url").alias("text")).schema
    keyed_pages = join_lookup(keyed_pages, materialize(page_layouts), _PAGE, "page_id")
    keyed_pages = join_lookup(
        keyed_pages, non_null_templates.drop("layout_pages"), _LAYOUT, "page_id"
    )
    return map_text_chunks(keyed_pages, "html", extract_batch, schema)
