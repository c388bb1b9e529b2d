"""Main text extraction from web pages using a site style tree.

Pages from the same host are merged into one tree, where elements with the same presentation path share
a node. Template boilerplate repeats across pages and has low entropy, while authored content has high
entropy (Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining", KDD 2003). The
tree is a DataFrame keyed by path hash and built by aggregation, so it scales to hosts of any size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    greatest,
    inline,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from formulary.llm.blocks import flat_map_blocks
from formulary.llm.columns import url_host
from formulary.llm.page_tree import LAYOUT_TAGS, TEXT_TAGS, Element, Page, PageParser
from formulary.llm.rows import row_key
from formulary.scaling.skew import lookup_join
from formulary.scaling.staging import stage, stage_lookup, staged_result

# Presentation entropy is weighted by 1 - ATTENUATION ** n_styles, so it counts more for nodes with more styles.
ATTENUATION = 0.9
# Elements whose fraction of link text exceeds this threshold are treated as menus.
MAX_LINK_DENSITY = 0.7

_OBSERVATIONS_SCHEMA = """row_key struct<high: long, low: int>, site long, styles array<struct<node: long, feature: long>>,
    contents array<struct<node: long, feature: long, length: long>>"""


@dataclass(frozen=True)
class PruningRules:
    """Settings for pruning low-importance parts of a page."""

    min_importance: float = 0.35
    """Minimum node importance, as a fraction of the site's character-weighted mean importance."""
    min_pages: int = 3
    """Nodes on fewer pages give too little evidence of boilerplate and are assigned full importance."""
    main_share: float = 0.6
    """If a layout branch holds at least this fraction of its parent's important text, its siblings are pruned."""
    use_markup: bool = True
    """Whether to also use semantic markup, the only signal that distinguishes reader comments from an article."""


def extract_main_text(
    pages: DataFrame, rules: PruningRules = PruningRules()
) -> DataFrame:
    """Extract the main text of each page ``(page_id, url, html)`` and return ``(page_id, url, text)``.

    Character references are decoded, whitespace within each block is collapsed, and blocks are joined
    in document order with a blank line. Pages are parsed in full, handling malformed HTML like a browser.

    Null HTML or a page with no article produces an empty string. A page with no host is treated as its
    own site. IDs may be null or duplicated, and each input row produces one output row. If all pages of
    a site are duplicates, their article is still retained.
    """
    parser = PageParser()

    def extract_batch_text(batch: pa.RecordBatch) -> Iterator[list]:
        pairs = zip(_decode_html(batch), batch["weights"].to_pylist())
        yield [
            batch["page_id"],
            batch["url"],
            [
                _extract_page_text(parser.parse(html), weights, rules)
                for html, weights in pairs
            ],
        ]

    pages = pages.select(
        "page_id", "url", "html", row_key("page_id", "url", "html").alias("row_key")
    )
    weighted_pages = pages.join(
        stage_lookup(_element_weights(pages, rules)), "row_key"
    ).drop("row_key")
    return flat_map_blocks(
        weighted_pages,
        extract_batch_text,
        "page_id long, url string, text string",
        text="html",
    )


def _decode_html(batch: pa.RecordBatch) -> Iterator[str]:
    return (
        (html or b"").decode(errors="replace")
        for html in batch["html"].cast(pa.large_binary()).to_pylist()
    )


def _hash_text(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def _hash_element_paths(page: Page) -> dict[Element, int]:
    """Map each element to a hash of its path from the root."""
    paths: dict[Element, int] = {}
    for element in page.elements:
        paths[element] = _hash_text(element.step, paths.get(element.parent, 0))
    return paths


@staged_result
def _element_weights(pages: DataFrame, rules: PruningRules) -> DataFrame:
    """Compute the ``weights`` of each page's distinct paths, keyed by ``row_key`` and ordered by first occurrence."""
    parser = PageParser()

    def extract_features(batch: pa.RecordBatch) -> Iterator[list]:
        styles, contents = [], []
        for page in map(parser.parse, _decode_html(batch)):
            paths = _hash_element_paths(page)
            layouts = {path: element.style for element, path in paths.items()}
            styles.append(
                [
                    (path, _hash_text("/".join(layout)))
                    for path, layout in layouts.items()
                ]
            )
            contents.append(
                list(
                    {
                        (paths[element], _hash_text(text), len(text))
                        for element, text in page.blocks
                    }
                )
            )
        yield [batch["row_key"], batch["site"], styles, contents]

    site = when(url_host("url") != "", xxhash64(url_host("url"))).otherwise(
        col("row_key.high")
    )
    observations = stage(
        flat_map_blocks(
            pages.select("row_key", "html", site.alias("site")),
            extract_features,
            _OBSERVATIONS_SCHEMA,
            "html",
        )
    )
    page_nodes = observations.select(
        "row_key", "site", posexplode("styles.node").alias("place", "path")
    )
    page_nodes = page_nodes.select(
        "row_key", "place", xxhash64("site", "path").alias("node")
    )
    weighted_nodes = lookup_join(
        page_nodes,
        _build_style_tree(observations, rules),
        "node",
        "n_pages",
        spread_by="row_key",
    )
    ordered_weights = sort_array(collect_set(struct("place", "weight")))["weight"]
    return weighted_nodes.groupBy("row_key").agg(ordered_weights.alias("weights"))


def _build_style_tree(observations: DataFrame, rules: PruningRules) -> DataFrame:
    """Build the tree nodes for all sites. ``weight`` is importance times characters per page, or 0 for boilerplate."""
    styles = observations.select("site", inline("styles"), lit(0).alias("length"))
    features = styles.union(observations.select("site", inline("contents")))
    feature_counts = features.groupBy("site", "node", "feature", "length").agg(
        count("*").alias("n")
    )
    style_count = when(col("length") == 0, col("n"))
    char_count = col("n") * col("length")
    nodes = feature_counts.groupBy("site", "node").agg(
        F.sum(style_count).alias("n_pages"),
        F.sum(char_count).alias("n_characters"),
        _mean_log_count(style_count).alias("style_repetition"),
        _mean_log_count(char_count).alias("content_repetition"),
    )

    # Entropies use the page count as the log base: 0 if all pages are identical, 1 if all differ.
    content_entropy, style_entropy = (
        1 - try_divide(name, log("n_pages"))
        for name in ("content_repetition", "style_repetition")
    )
    n_styles = F.pow("n_pages", style_entropy)
    composite_importance = content_entropy + (1 - content_entropy) * style_entropy * (
        1 - F.pow(lit(ATTENUATION), n_styles)
    )
    # Apply a lower bound so that a site consisting only of duplicate pages still has important text.
    clamped_importance = greatest(composite_importance, lit(1e-6))
    importance = when(
        col("n_pages") >= max(rules.min_pages, 2), clamped_importance
    ).otherwise(1.0)
    nodes = stage(
        nodes.select(
            "site", "node", "n_pages", "n_characters", importance.alias("importance")
        )
    )

    weighted_chars = col("importance") * col("n_characters")
    mean_importance = try_divide(F.sum(weighted_chars), F.sum("n_characters"))
    site_stats = nodes.groupBy("site").agg(
        mean_importance.alias("typical"), count("*").alias("n_nodes")
    )
    is_important = col("importance") >= rules.min_importance * col("typical")
    weight = (
        when(is_important, weighted_chars / col("n_pages")).otherwise(0).cast("float")
    )
    nodes = lookup_join(nodes, site_stats, "site", "n_nodes", spread_by="node")
    return nodes.select(
        xxhash64("site", "node").alias("node"), "n_pages", weight.alias("weight")
    )


def _mean_log_count(weight: Column) -> Column:
    return try_divide(F.sum(weight * log("n")), F.sum(weight))


def _extract_page_text(
    page: Page, path_weights: list[float], rules: PruningRules
) -> str:
    paths = _hash_element_paths(page)
    weight_by_path = dict(zip(dict.fromkeys(paths.values()), path_weights))
    weights = {
        element: weight_by_path[path] if element.n_characters else 0.0
        for element, path in paths.items()
    }
    has_article_markup = (
        _apply_semantic_markup(page, weights) if rules.use_markup else False
    )
    if not has_article_markup:
        _prune_minor_branches(page, paths, weights, rules.main_share)
    return "\n\n".join(text for element, text in page.blocks if weights[element])


def _with_ancestors(elements: Iterator[Element]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    visited: set[Element] = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _headline_ancestors(page: Page, weights: dict[Element, float]) -> set[Element]:
    return _with_ancestors(
        element
        for element in page.elements
        if element.tag.name == "h1" and weights[element]
    )


def _find_semantic_regions(
    page: Page, weights: dict[Element, float]
) -> tuple[set[Element], set[Element], set[Element]]:
    """Return the elements in regions marked up as boilerplate, content and articles, respectively."""
    main_ancestors = _with_ancestors(
        element for element in page.elements if element.tag.is_main
    )
    headline_ancestors = _headline_ancestors(page, weights)
    subtree_chars = page.branch_characters()
    boilerplate = set()
    content = set()
    articles = set()
    for element in page.elements[1:]:
        tag, parent = element.tag, element.parent
        # A form or a class such as "sidebar-layout" may wrap the whole page, and an article may have its own header.
        has_most_text = 2 * subtree_chars[element] > subtree_chars[page.elements[0]]
        is_wrapper = element in main_ancestors or (
            element in headline_ancestors and has_most_text
        )
        is_header = tag.name == "header" or "header" in tag.words
        is_article_header = (
            is_header
            and parent in content
            and (parent in articles or element in headline_ancestors)
        )
        is_boilerplate = tag.is_furniture or (
            (tag.suggests_furniture or is_header) and not is_wrapper
        )
        if parent in boilerplate or (is_boilerplate and not is_article_header):
            boilerplate.add(element)
        elif tag.is_content or parent in content:
            content.add(element)
            if parent in articles or (tag.is_content and not tag.is_main):
                articles.add(element)
    return boilerplate, content, articles


def _apply_semantic_markup(page: Page, weights: dict[Element, float]) -> bool:
    """Adjust ``weights`` in place using semantic markup, and return whether the markup identifies an article."""
    boilerplate, content, articles = _find_semantic_regions(page, weights)
    # Keep an article's own paragraphs even if they recur across the site. Also keep fully duplicated articles.
    is_duplicate = not any(
        weights[element] for element in articles if element.tag.name != "h1"
    )
    for element in articles:
        is_article_text = (
            element.tag.name in TEXT_TAGS
            and not element.tag.words
            and element.parent.tag.is_content
        )
        if is_article_text or is_duplicate:
            weights[element] = weights[element] or element.n_characters

    main_region = next(
        (
            region
            for region in (articles, content)
            if any(weights[element] for element in region)
        ),
        None,
    )
    for element in page.elements:
        is_outside = main_region is not None and element not in main_region
        is_menu = (
            element not in articles
            and element.n_linked > MAX_LINK_DENSITY * element.n_characters
        )
        if element in boilerplate or (
            (is_outside or is_menu) and element.tag.name != "h1"
        ):
            weights[element] = 0.0
    return main_region is articles


def _prune_minor_branches(
    page: Page,
    paths: dict[Element, int],
    weights: dict[Element, float],
    main_share: float,
) -> None:
    """Follow the branch with most of the important text and zero the weights of its sibling subtrees."""
    # Siblings with the same path share a node in the site style tree, so count each path's weight once.
    parents = {path: paths.get(element.parent) for element, path in paths.items()}
    subtree_weights = dict.fromkeys(parents, 0.0) | {
        paths[element]: weight for element, weight in weights.items() if weight
    }
    for path in reversed(parents):
        if parents[path] is not None:
            subtree_weights[parents[path]] += subtree_weights[path]

    main_paths = {paths[page.elements[0]]}
    main_parent_paths = set()
    for element in page.elements[1:]:
        path, parent = paths[element], paths[element.parent]
        is_layout = element.tag.name in LAYOUT_TAGS and element.style
        if (
            parent in main_paths
            and is_layout
            and subtree_weights[path] >= main_share * subtree_weights[parent]
        ):
            main_paths.add(path)
            main_parent_paths.add(parent)

    headline_ancestors = _headline_ancestors(page, weights)
    pruned = set()
    for element in page.elements[1:]:
        is_minor_branch = (
            paths[element.parent] in main_parent_paths
            and paths[element] not in main_paths
        )
        is_exempt = element.tag.name in TEXT_TAGS or element in headline_ancestors
        if element.parent in pruned or (is_minor_branch and not is_exempt):
            pruned.add(element)
            weights[element] = 0.0
