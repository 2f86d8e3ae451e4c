"""Extract the main text of web pages by removing template subtrees that recur across a host's pages."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.duplex import read_ahead_udf
from tallyhouse.llm.frames import (
    join_lookup,
    salt_hot_keys,
    store,
    sanitize_text,
    use_small_batches,
    workspace,
)
from tallyhouse.llm.markup import HEADING_TAGS, PROSE_TAGS, Page, Subtree, parse_page
from tallyhouse.operators.joins import sketch_hot_keys

MIN_PAGES = 3
MIN_SHARE = 0.01
SITE_WIDE_SHARE = 0.8

BROADCAST_BYTES = 32 << 20
"""Broadcast threshold for the templates table. Larger tables use a shuffle join."""

_WHOLE_PAGE = -1
_WRAPPER_TAGS = ("div", "form", "section")


def extract_host(url: str = "url") -> Column:
    """Return the lowercase host of a URL without user info or port, or null if it has no host."""
    host = F.regexp_extract(
        url,
        r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^]]*]|[^/?#:\s]*)",
        1,
    )
    return F.nullif(F.lower(host), F.lit(""))


def find_templates(
    pages: DataFrame,
    min_pages: int = MIN_PAGES,
    min_share: float = MIN_SHARE,
    site_wide_share: float = SITE_WIDE_SHARE,
) -> DataFrame:
    """Return the ``recurring`` subtree hashes for each ``host``, and the subset that is ``site_wide``.

    A subtree is recurring if it appears on at least ``min_pages`` pages and ``min_share`` of the host's pages. This
    bounds a host's recurring subtrees at ``1 / min_share`` times its average subtree count per page. A subtree is
    site-wide if its page count exceeds ``site_wide_share`` of the host's pages by at least one. Map-side partial
    aggregation keeps very large hosts from becoming hot keys.
    """
    use_small_batches(pages.sparkSession)

    @F.arrow_udf("array<bigint>")
    def hash_subtrees(htmls: pa.Array) -> pa.Array:
        hashes = (
            [_WHOLE_PAGE, *{node.hash for node in parse_page(html).subtrees}]
            for html in htmls.to_pylist()
        )
        return pa.array(hashes, pa.list_(pa.int64()))

    host_pages = pages.select(extract_host().alias("host"), "html").dropna(
        subset="host"
    )
    counts = host_pages.select(
        "host", F.explode_outer(hash_subtrees(sanitize_text("html"))).alias("subtree")
    )
    with workspace() as persist:
        counts = persist(
            counts.groupBy("host", "subtree")
            .count()
            .filter(F.col("count") >= min_pages)
        )
        is_total = F.col("subtree") == _WHOLE_PAGE
        with_totals = counts.filter(~is_total).join(
            counts.filter(is_total).select("host", F.col("count").alias("of")), "host"
        )
        recurring = with_totals.filter(F.col("count") >= min_share * F.col("of"))
        site_wide = F.when(
            F.col("count") >= site_wide_share * F.col("of") + 1, F.col("subtree")
        )
        per_host = persist(recurring).groupBy("host")
        return store(
            per_host.agg(
                F.collect_list("subtree").alias("recurring"),
                F.collect_list(site_wide).alias("site_wide"),
            )
        )


def _subtree_block_mask(page: Page, predicate: Callable[[Subtree], bool]) -> np.ndarray:
    """Return a mask of the blocks inside any subtree that matches ``predicate``."""
    depth_deltas = [0] * (len(page.blocks) + 1)
    for node in filter(predicate, page.subtrees):
        depth_deltas[node.first] += 1
        depth_deltas[node.stop] -= 1
    return np.cumsum(depth_deltas[:-1]) > 0


def _contains_any_predicate(mask: np.ndarray) -> Callable[[Subtree], bool]:
    prefix_sums = [0, *mask.cumsum().tolist()]
    return lambda node: prefix_sums[node.stop] > prefix_sums[node.first]


def _boilerplate_mask(
    page: Page, body: np.ndarray, has_most_text: Callable[[Subtree], bool]
) -> np.ndarray:
    """Return a mask of the blocks that the markup identifies as boilerplate.

    Containers with the title and most of the text are treated as layout wrappers and exempted. If no body text
    remains, containers with most of the text and their own heading, body and nested boilerplate are exempted too.
    """
    layout, last_title_start = set(), -1
    for node in page.subtrees:
        if node.tag == "h1" or node.role == "main":
            last_title_start = max(last_title_start, node.first)
        elif node.first <= last_title_start and has_most_text(node):
            layout.add(node)
    containers = {node for node in page.subtrees if node.role == "frame"} - layout
    boilerplate = _subtree_block_mask(page, containers.__contains__)
    non_link_body = body & ~np.array(page.is_links, bool)
    if (non_link_body & ~boilerplate).any():
        return boilerplate
    wrappers = {
        node for node in containers if node.tag in _WRAPPER_TAGS and has_most_text(node)
    }
    in_non_wrapper = _subtree_block_mask(page, (containers - wrappers).__contains__)
    layout_checks = [
        _contains_any_predicate(mask)
        for mask in (
            in_non_wrapper,
            ~body & ~in_non_wrapper,
            non_link_body & ~in_non_wrapper,
        )
    ]
    layout = {node for node in wrappers if all(check(node) for check in layout_checks)}
    return _subtree_block_mask(page, (containers - layout).__contains__)


def _secondary_article_mask(
    page: Page, body: np.ndarray, boilerplate: np.ndarray
) -> np.ndarray:
    """Which blocks are teasers or readers' posts: articles beside or within one that has the title and its own body.

    A heading goes with them if it shares a box with nothing else.
    """
    articles = [node for node in page.subtrees if node.role == "article"]
    if len(articles) < 2:
        return np.zeros_like(body)
    has_title = _contains_any_predicate(
        _subtree_block_mask(page, lambda node: node.tag == "h1") & ~boilerplate
    )
    secondary = _subtree_block_mask(
        page, set(filterfalse(has_title, articles)).__contains__
    )
    has_body = _contains_any_predicate(
        body
        & ~boilerplate
        & ~secondary
        & ~_subtree_block_mask(page, lambda node: node.role == "header")
    )
    if not any(map(has_body, articles)):
        return np.zeros_like(body)
    has_secondary = _contains_any_predicate(secondary)
    return _subtree_block_mask(
        page,
        lambda node: has_secondary(node) and not has_body(node) and not has_title(node),
    )


def _contains_majority_predicate(sizes: np.ndarray) -> Callable[[Subtree], bool]:
    prefix_sums = [0, *sizes.cumsum().tolist()]
    return (
        lambda node: 2 * (prefix_sums[node.stop] - prefix_sums[node.first])
        > prefix_sums[-1]
    )


def _template_container_mask(
    page: Page, is_site_wide: np.ndarray, has_most_text: Callable[[Subtree], bool]
) -> np.ndarray:
    """Return a mask of containers with site-wide text outside the title's section, e.g. comments under a fixed heading."""
    title = next(
        (
            node
            for node in page.subtrees
            if node.tag == "h1" and not is_site_wide[node.first]
        ),
        None,
    )
    title_section = title and next(
        (
            node
            for node in page.subtrees
            if node.first <= title.first < title.stop < node.stop
        ),
        None,
    )
    if not title_section or not is_site_wide.any():
        return np.zeros_like(is_site_wide)
    has_site_wide_text = _contains_any_predicate(is_site_wide)

    def is_template_container(node: Subtree) -> bool:
        is_outside = (
            node.stop <= title_section.first or node.first >= title_section.stop
        )
        return is_outside and has_site_wide_text(node) and not has_most_text(node)

    return _subtree_block_mask(page, is_template_container)


def _select_article_blocks(
    page: Page, sizes: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Narrow ``candidates`` to the article or main region, falling back to all except headers and link lists."""
    article, main, header = (
        _subtree_block_mask(page, lambda node: node.role == role)
        for role in ("article", "main", "header")
    )
    title = _subtree_block_mask(page, lambda node: node.tag == "h1")
    heading = _subtree_block_mask(page, lambda node: node.tag in HEADING_TAGS)
    menus = np.array(page.is_links, bool) & ~article & ~title
    candidates = candidates & ~menus & ~(header & ~(heading & (article | main)))
    for region in (candidates & article, candidates & main):
        if (region & title).any() or 4 * sizes[region].sum() >= sizes[candidates].sum():
            return region
    return candidates


def main_text(html: str, recurring: set[int], site_wide: set[int]) -> tuple[str, int]:
    """Return a page's main text and the number of blocks removed as part of its host's template.

    Articles quote and copy each other, so recurring prose is removed only if it is site-wide. A page that would be
    left with only headings is treated as a duplicate, and fewer of its subtrees are removed.
    """
    page = parse_page(html)
    article = _subtree_block_mask(page, lambda node: node.role == "article")
    body = ~_subtree_block_mask(page, lambda node: node.tag in HEADING_TAGS)
    is_site_wide = _subtree_block_mask(page, lambda node: node.hash in site_wide)
    sizes = np.array([len(block) for block in page.blocks], np.int64)
    boilerplate = _boilerplate_mask(
        page, body, _contains_majority_predicate(sizes * ~is_site_wide)
    )
    boilerplate |= _secondary_article_mask(page, body, boilerplate)

    has_most_text = _contains_majority_predicate(sizes * ~is_site_wide * ~boilerplate)
    containers = {
        node
        for node in page.subtrees
        if node.hash in recurring and node.tag not in PROSE_TAGS
    }
    in_template_container = _template_container_mask(page, is_site_wide, has_most_text)
    in_container, in_minor_container = (
        (_subtree_block_mask(page, selected.__contains__) | in_template_container)
        & ~article
        for selected in (containers, set(filterfalse(has_most_text, containers)))
    )
    for template in (
        is_site_wide | in_container,
        is_site_wide | in_minor_container,
        is_site_wide,
        is_site_wide & ~article,
    ):
        content_mask = _select_article_blocks(page, sizes, ~template & ~boilerplate)
        if (content_mask & body).any():
            break
    return "\n".join(
        block for block, keep in zip(page.blocks, content_mask) if keep
    ), int(template.sum())


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add the main ``text`` (one block per line) and ``n_template_blocks`` to a DataFrame with ``url`` and ``html``.

    Template detection misses containers that differ entirely between pages, and finds nothing on hosts with few pages.
    Elements that the markup identifies as menus, ads, comments and similar boilerplate are therefore removed as well.

    Null or empty HTML yields empty text, and a page without a host has no template. Duplicate rows each count as a
    page and are all returned. Runtime is linear in page length, and empty input yields empty output. Other columns
    pass through unless an output column has the same name.

    Args:
        templates: Output of :func:`find_templates`. Computed from ``pages`` by default.
    """
    use_small_batches(pages.sparkSession)
    templates = find_templates(pages) if templates is None else templates
    row_bytes = (
        64 + F.octet_length("host") + 8 * (F.size("recurring") + F.size("site_wide"))
    )
    can_broadcast = (templates.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_bytes

    def as_set(hashes: pa.ListScalar) -> set[int]:
        return set(hashes.values.to_numpy().tolist()) if hashes.is_valid else set()

    @read_ahead_udf("text string, n_template_blocks bigint")
    def extract(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for htmls, recurring, site_wide in batches:
            texts = map(
                main_text,
                htmls.to_pylist(),
                map(as_set, recurring),
                map(as_set, site_wide),
            )
            yield pa.array(
                texts, pa.struct({"text": pa.string(), "n_template_blocks": pa.int64()})
            )

    def extract_with_template(template: Column) -> Column:
        return extract(
            sanitize_text("html"), template["recurring"], template["site_wide"]
        )

    # Pages without a host use an empty join key, which is salted like any other hot key.
    host = F.coalesce(extract_host(), F.lit(""))
    if can_broadcast:
        return join_lookup(
            pages, templates, {"host": host}, extract_with_template, broadcast=True
        )
    hot_hosts = sketch_hot_keys(pages.select(host.alias("host")), "host")
    return join_lookup(
        pages,
        *salt_hot_keys(pages, templates, "host", host, hot_hosts),
        extract_with_template,
    )
