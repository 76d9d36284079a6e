"""Extract article text from web pages by removing each site's template.

The first pass hashes every element subtree of every page and counts the hashes per host. The second removes subtrees
that recur on many of a host's pages. Markup and position heuristics handle boilerplate that varies between pages, such
as ads and reader comments, as well as templates of hosts with too few pages. Template detection shuffles only hashes.
A single join then attaches to each page just the template hashes it contains, so the pages themselves are shuffled at
most once, and never by host alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from reeltally.llm.expressions import extract_host
from reeltally.llm.html_blocks import (
    ARTICLE_WORDS,
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    Page,
)
from reeltally.llm.lookups import (
    join_lookup,
    broadcast_if_small,
    key_from_names,
    materialize_lookup,
    alias_columns,
)
from reeltally.llm.workers import map_rows
from reeltally.sources.scratch import materialize


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum number and fraction of a host's distinct pages that must contain a subtree."""

    pages: int
    share: float


# Articles quote each other, so the template threshold is much higher inside the body text.
AROUND_TEXT_THRESHOLD = RecurrenceThreshold(pages=3, share=0.1)
INSIDE_TEXT_THRESHOLD = RecurrenceThreshold(pages=5, share=0.6)
# Outside the body text, a subtree on this many pages counts as template regardless of the host's size.
SECTION_PAGES = 20

_CONTENT_WORDS = ARTICLE_WORDS | {"content", "main"}


def extract_main_text(
    pages: DataFrame,
    around_text: RecurrenceThreshold = AROUND_TEXT_THRESHOLD,
    inside_text: RecurrenceThreshold = INSIDE_TEXT_THRESHOLD,
    section_pages: int = SECTION_PAGES,
) -> DataFrame:
    """Extract the article from each row's `html` and return `page_id`, `url` and `text`.

    Character references are decoded and whitespace within a block is collapsed to a single space. Blocks, which also
    end at line breaks, are joined with newlines. Null pages and pages without an article produce an empty string.
    Pages without a host have no template. Duplicate pages count once, so their article is not mistaken for template,
    and duplicate rows get identical results. There is no limit on page length or nesting depth. Empty input produces
    an empty DataFrame.
    """
    with_host_df = pages.select(
        "page_id", "url", "html", extract_host(F.col("url")).alias("host")
    )
    templates_df = detect_page_templates(
        with_host_df, around_text, inside_text, section_pages
    )
    lookup_df = materialize_lookup(
        templates_df,
        F.octet_length("host") + 8 * (F.size("recurring") + F.size("pervasive")),
    )
    joined_df = join_lookup(with_host_df, lookup_df, _page_key()).drop("host")
    return map_rows(
        joined_df,
        lambda *row: (extract_article_text(*row),),
        ["html", "recurring", "pervasive"],
        "text string",
    )


def detect_page_templates(
    pages: DataFrame,
    around_text: RecurrenceThreshold,
    inside_text: RecurrenceThreshold,
    section_pages: int = SECTION_PAGES,
) -> DataFrame:
    """Return `recurring` and `pervasive` subtree digests for each `page` that has any, given `host` and `html` rows."""
    keyed_df = pages.filter(F.col("host").isNotNull()).select(
        *alias_columns(_page_key()), "html"
    )
    digests_df = materialize(
        map_rows(
            keyed_df,
            _compute_digests,
            ["html"],
            "content bigint, subtrees array<bigint>",
        )
    )
    deduplicated_df = materialize(
        digests_df.groupBy("host", "content").agg(F.min("subtrees").alias("subtrees"))
    )
    counts_df = (
        deduplicated_df.select("host", F.explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .count()
    )
    candidates_df = counts_df.filter(
        F.col("count") >= min(around_text.pages, inside_text.pages, section_pages)
    )
    stats_df = materialize(
        join_lookup(
            candidates_df,
            deduplicated_df.groupBy("host").agg(F.count("*").alias("pages")),
            key_from_names("host"),
        )
    )
    meets_around_threshold, meets_inside_threshold = (
        (F.col("count") >= threshold.pages)
        & (F.col("count") / F.col("pages") >= threshold.share)
        for threshold in (around_text, inside_text)
    )
    flags = {
        "recurring": meets_around_threshold | (F.col("count") >= section_pages),
        "pervasive": meets_inside_threshold,
    }
    templates_df = stats_df.select("host", "subtree", *alias_columns(flags)).filter(
        "recurring OR pervasive"
    )

    page_subtrees_df = digests_df.select(
        "host", "page", F.explode("subtrees").alias("subtree")
    )
    page_subtrees_df = join_lookup(
        page_subtrees_df,
        broadcast_if_small(templates_df, F.octet_length("host")),
        key_from_names("host", "subtree"),
        "inner",
    )
    agg_exprs = (
        F.collect_set(F.when(F.col(flag), F.col("subtree"))).alias(flag)
        for flag in flags
    )
    return page_subtrees_df.groupBy("host", "page").agg(*agg_exprs)


def extract_article_text(
    html: str | None,
    recurring: Iterable[int] | None = None,
    pervasive: Iterable[int] | None = None,
) -> str:
    """Extract the article text from one page, given its host's template digests."""
    page = Page(html or "")
    content_indices = _exclude_subtrees(
        page, _find_content_blocks(page), set(pervasive or ())
    )
    article_indices = _find_article_blocks(page, content_indices)
    recurring_digests = set(recurring or ())
    if article_indices is None:
        selected_indices = _find_body_text_blocks(
            page, content_indices, recurring_digests
        )
    else:
        selected_indices = _find_preceding_title(
            page, content_indices, article_indices[0], recurring_digests
        ) + _remove_recurring_blocks(page, article_indices, recurring_digests)
    return "\n".join(page.blocks[i].text for i in selected_indices)


def _page_key() -> dict[str, Column]:
    return {"host": F.col("host"), "page": F.xxhash64("html")}


def _compute_digests(html: str | None) -> tuple[int, list[int]]:
    page = Page(html or "")
    content = "\n".join(page.blocks[i].text for i in _find_content_blocks(page))
    return xxh3_64_intdigest(content.encode()) >> 1, sorted(
        {digest for digest, _, _ in page.subtrees()}
    )


def _exclude_ranges(
    page: Page, block_indices: Iterable[int], ranges: Iterable[tuple[int, int]]
) -> list[int]:
    deltas = [0] * (len(page.blocks) + 1)
    for start, stop in ranges:
        deltas[start] += 1
        deltas[stop] -= 1
    overlap_counts = list(accumulate(deltas))
    return [i for i in block_indices if not overlap_counts[i]]


def _exclude_subtrees(
    page: Page, block_indices: list[int], digests: Collection[int]
) -> list[int]:
    if not digests:
        return block_indices
    return _exclude_ranges(
        page,
        block_indices,
        ((start, stop) for digest, start, stop in page.subtrees() if digest in digests),
    )


def _cumulative_lengths(page: Page, block_indices: Iterable[int]) -> list[int]:
    """Return prefix sums of text length over the page's blocks, counting only those in `block_indices`."""
    included = set(block_indices)
    return list(
        accumulate(
            (len(block.text) * (i in included) for i, block in enumerate(page.blocks)),
            initial=0,
        )
    )


def _find_elements_with_ancestors(
    page: Page, predicate: Callable[[Element], object]
) -> set[Element]:
    """Return the elements that contain text and match `predicate`, along with their ancestors."""
    matches = set()
    for element in reversed(page.elements):
        if element in matches or (element.stop > element.start and predicate(element)):
            matches |= {element, element.parent}
    return matches


def _is_title(element: Element) -> bool:
    return element.tag == "h1"


def _has_content_label(element: Element) -> bool:
    return bool(element.label) and not _CONTENT_WORDS.isdisjoint(element.label.split())


def _find_text_list_entries(page: Page) -> set[int]:
    """Return block indices of flat lists and table rows with low link density, whose links are not navigation."""
    text_entry_indices = set()
    for element in page.elements:
        if element.tag in ("ul", "ol", "dl", "tr"):
            entry_indices = range(element.start, element.stop)
            owners = (page.blocks[i].owner for i in entry_indices)
            is_flat = all(
                owner.parent is element and owner.stop - owner.start == 1
                for owner in owners
            )
            if (
                is_flat
                and sum(
                    len(page.blocks[i].text) - 2 * page.blocks[i].link_length
                    for i in entry_indices
                )
                > 0
            ):
                text_entry_indices.update(entry_indices)
    return text_entry_indices


def _find_content_blocks(page: Page) -> list[int]:
    """Return the indices of blocks that are neither navigation links nor inside a boilerplate element."""
    offsets = _cumulative_lengths(page, range(len(page.blocks)))
    main_ancestors = _find_elements_with_ancestors(page, lambda element: element.main)
    article_ancestors = _find_elements_with_ancestors(
        page, lambda element: element.tag == "article"
    )
    content_ancestors = _find_elements_with_ancestors(
        page, lambda element: not element.framing and _has_content_label(element)
    )
    title_ancestors = _find_elements_with_ancestors(page, _is_title)
    list_entry_indices = _find_text_list_entries(page)

    def is_page_wrapper(element: Element) -> bool:
        # Some sites wrap the whole page in a form or in an element with a class such as "sidebar-left".
        has_most_text = (
            2 * (offsets[element.stop] - offsets[element.start]) > offsets[-1]
        )
        has_titled_content = (
            element in title_ancestors
            and (has_most_text or element in article_ancestors)
            and element.tag not in BOILERPLATE_TAGS
        )
        is_layout = element.tag == "form" or (
            "sidebar" in element.label and _has_content_label(element)
        )
        has_content = (has_most_text and element in content_ancestors) or (
            element.tag == "form" and element in article_ancestors
        )
        return (
            has_titled_content
            or element in main_ancestors
            or (is_layout and has_content and element.tag not in BOILERPLATE_TAGS)
        )

    boilerplate = {
        element
        for element in page.elements
        if element.framing and not is_page_wrapper(element)
    }
    candidate_indices = [
        i
        for i, block in enumerate(page.blocks)
        if not block.mostly_links
        or i in list_entry_indices
        or block.owner.tag == "p"
        or block.owner.tag in HEADING_TAGS
    ]
    content_indices = _exclude_ranges(
        page,
        candidate_indices,
        ((element.start, element.stop) for element in boilerplate),
    )
    if (
        false_positives := boilerplate & article_ancestors
        and _find_suppressed_article_path(page, content_indices, offsets)
    ):
        return _exclude_ranges(
            page,
            candidate_indices,
            (
                (element.start, element.stop)
                for element in boilerplate - false_positives
            ),
        )
    return content_indices


def _find_suppressed_article_path(
    page: Page, content_indices: list[int], offsets: list[int]
) -> set[Element]:
    """Return the longest article and its ancestors if it was misclassified as boilerplate by name alone.

    Applies only if the article is longer than all retained content and no article text was retained.
    """
    excluded = set()
    for element in page.elements:
        if (
            element.tag in BOILERPLATE_TAGS
            or element.in_discussion
            or element.parent in excluded
        ):
            excluded.add(element)
    articles = [candidate for candidate in page.elements if candidate.tag == "article"]
    content_offsets = _cumulative_lengths(page, content_indices)
    lengths = {
        article: offsets[article.stop] - offsets[article.start]
        for article in articles
        if article not in excluded
    }
    if max(lengths.values(), default=0) <= content_offsets[-1] or any(
        content_offsets[article.stop] > content_offsets[article.start]
        for article in articles
    ):
        return set()
    longest = max(lengths, key=lengths.get)
    return _find_elements_with_ancestors(page, lambda candidate: candidate is longest)


def _find_article_blocks(page: Page, block_indices: list[int]) -> list[int] | None:
    """Return the block indices of the page's article element, or None if it has no articles or only teasers."""
    offsets = _cumulative_lengths(page, block_indices)
    title_ancestors = _find_elements_with_ancestors(page, _is_title)
    candidates = [
        (
            element in title_ancestors,
            offsets[element.stop] - offsets[element.start],
            -element.start,
            element.stop,
        )
        for element in page.elements
        if element.tag == "article" and offsets[element.stop] > offsets[element.start]
    ]
    if not candidates:
        return None
    has_title, length, negative_start, stop = max(candidates)
    return (
        [i for i in block_indices if -negative_start <= i < stop]
        if has_title or 3 * length >= offsets[-1]
        else None
    )


def _find_preceding_title(
    page: Page, block_indices: list[int], article_start: int, recurring: Collection[int]
) -> list[int]:
    """Find the page-specific title block directly before an article element that does not start with a heading."""
    position = block_indices.index(article_start)
    if position == 0 or page.blocks[article_start].owner.tag in HEADING_TAGS:
        return []
    block = page.blocks[block_indices[position - 1]]
    is_page_title = (
        _is_title(block.owner)
        and not block.mostly_links
        and block.digest not in recurring
    )
    return [block_indices[position - 1]] if is_page_title else []


def _find_nearest_containers(page: Page) -> dict[Element, Element]:
    """Map each prose element to its nearest non-prose ancestor, and every other element to itself."""
    containers: dict[Element, Element] = {}
    for element in page.elements:
        containers[element] = (
            containers[element.parent] if element.tag in PROSE_TAGS else element
        )
    return containers


def _remove_recurring_blocks(
    page: Page, block_indices: list[int], recurring: Collection[int]
) -> list[int]:
    """Filter out article blocks that recur across the host's pages.

    A recurring block is kept if it is the title, or if its container has the same path and label as one holding
    page-specific body text, as with a quotation.
    """
    unique_indices = set(_exclude_subtrees(page, block_indices, recurring))
    if len(unique_indices) == len(block_indices):
        return block_indices
    containers = _find_nearest_containers(page)
    owners = {i: page.blocks[i].owner for i in block_indices}
    container_keys = {
        i: (containers[owner].path, containers[owner].label)
        for i, owner in owners.items()
    }
    body_keys = {
        container_keys[i] for i in unique_indices if owners[i].tag not in HEADING_TAGS
    }
    retained_indices = [
        i
        for i in block_indices
        if i in unique_indices
        or container_keys[i] in body_keys
        or owners[i].tag == "h1"
    ]
    # If most of the text would be removed, the page is a near-duplicate and the recurring text is the article itself.
    return (
        retained_indices
        if 2 * _cumulative_lengths(page, retained_indices)[-1]
        >= _cumulative_lengths(page, block_indices)[-1]
        else block_indices
    )


def _find_body_text_blocks(
    page: Page, block_indices: list[int], recurring: Collection[int]
) -> list[int]:
    """Return block indices from the title through the last container with the main container's path and label.

    The main container is the first one after the title with substantial page-specific text. Without a title, it is
    the one with the most such text.
    """
    main_ranges = [
        (element.start, element.stop) for element in page.elements if element.main
    ]
    block_indices = (
        sorted(
            set(block_indices).difference(
                _exclude_ranges(page, block_indices, main_ranges)
            )
        )
        or block_indices
    )
    unique_indices = _exclude_subtrees(page, block_indices, recurring)
    if not unique_indices:
        return []
    containers = _find_nearest_containers(page)
    text_lengths = Counter()
    for block in (page.blocks[i] for i in unique_indices):
        text_lengths[containers[block.owner]] += (
            0 if block.owner.tag in HEADING_TAGS else len(block.text)
        )

    main_container = max(text_lengths, key=text_lengths.get)
    title_indices = (
        i
        for i in unique_indices
        if i < main_container.stop and _is_title(page.blocks[i].owner)
    )
    if page.blocks[main_container.start].owner.tag in HEADING_TAGS:
        # If the body starts with its own heading, treat a linked title above it as the site name.
        title_indices = (
            i
            for i in title_indices
            if i >= main_container.start or not page.blocks[i].mostly_links
        )
    title_index = max(title_indices, default=None)
    if title_index is not None:
        main_container = next(
            container
            for container, length in text_lengths.items()
            if container.stop > title_index
            and 3 * length >= text_lengths[main_container]
        )
    body_containers = {
        container
        for container in text_lengths
        if (container.path, container.label)
        == (main_container.path, main_container.label)
    }
    start, stop = min(container.start for container in body_containers), max(
        container.stop for container in body_containers
    )
    preceding_index = max((i for i in unique_indices if i < start), default=None)
    if title_index is not None:
        start, title_container = (
            min(start, title_index),
            containers[page.blocks[title_index].owner],
        )
        while (
            title_container.tag not in ("", "body")
            and stop < title_container.stop
            and containers[page.blocks[stop].owner] is title_container
        ):
            stop += 1
    elif (
        preceding_index is not None
        and page.blocks[preceding_index].owner.tag in HEADING_TAGS
    ):
        start = preceding_index
    unique_index_set = set(unique_indices)
    return [
        i
        for i in block_indices
        if start <= i < stop
        and (
            i in unique_index_set or containers[page.blocks[i].owner] in body_containers
        )
    ]
