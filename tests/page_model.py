"""Reference extractors that compute the expected output per page using the standard library's HTML parser."""

import re
from html.parser import HTMLParser

from formulary.functions.markup import VOID_TAGS


class Node:
    def __init__(self, tag="", attributes=()):
        self.tag = tag
        self.attributes = {name: value or "" for name, value in attributes}
        self.children = []

    def below(self):
        for child in self.children:
            yield child
            if isinstance(child, Node):
                yield from child.below()

    def all(self, tag=None, **attrs):
        attrs = {name.replace("_", "-"): value for name, value in attrs.items()}
        nodes = (node for node in self.below() if isinstance(node, Node))
        return [
            node
            for node in nodes
            if tag in (None, node.tag) and attrs.items() <= node.attributes.items()
        ]

    def first(self, tag=None, **attrs):
        return first_of(self.all(tag, **attrs))

    def raw_text(self):
        return "".join(node for node in self.below() if isinstance(node, str))

    def text(self, separator=""):
        return separator.join(
            node.strip()
            for node in self.below()
            if isinstance(node, str) and node.strip()
        )

    def __getitem__(self, name):
        return self.attributes.get(name, "")

    def __bool__(self):
        return bool(self.tag)


def first_of(nodes) -> Node:
    """Return the first node, or an empty, falsy node if there are none."""
    return next(iter(nodes), Node())


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.path = [Node("page")]
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        self.path[-1].children.append(node := Node(tag, attrs))
        if tag not in VOID_TAGS:
            self.path.append(node)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.path) if node.tag == tag]
        del self.path[max(depths, default=len(self.path)) :]

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            self.path[-1].children.append(data)


def _parse_pages(pages, source, kind):
    unique_pages = {
        page["page_id"]: page
        for page in pages
        if (page["source"], page["kind"]) == (source, kind)
    }
    return [(page, TreeBuilder(page["html"]).path[0]) for page in unique_pages.values()]


def _first_match(pattern, text):
    return next(iter(re.findall(pattern, text)), "")


def _extract_rating(node):
    rating_text = node["aria-label"] or node.raw_text()
    return {
        "rating": _first_match(r"(\d[.,]\d)\s*von\s*5", rating_text).replace(",", "."),
        "review_count": _first_match(r"bei\s*(\d+)\s*Bewertung", rating_text),
    }


def _empty_to_null(fields):
    return {name: value or None for name, value in fields.items()}


def _normalize_fields(fields):
    return _empty_to_null(
        {
            name: (value or "").replace("\n", " ").strip()
            for name, value in fields.items()
        }
    )


def premium_listings(pages):
    markers = {
        "brand": "brand",
        "series": "series",
        "product_type": "type",
        "price": "price",
    }
    markers |= {"uvp_price": "rrpprice", "base_price": "baseprice"}
    return [
        {"page_id": page["page_id"], "card_no": card_no}
        | _empty_to_null(
            {
                name: card.first(data_qa_block=f"product_{marker}").text()
                for name, marker in markers.items()
            }
        )
        | {"url": "https://premium.example" + card["href"]}
        for page, tree in _parse_pages(pages, "premium", "listing")
        for card_no, card in enumerate(
            tree.first("div", data_qa_block="product-section").all("a", data_nc="card"),
            1,
        )
    ]


def premium_details(pages):
    def extract_fields(tree):
        heading = tree.first("h1", data_nc="typography-next") or tree.first("h1")
        spans = tree.first("div", id="764163da-b008-4e51-ae78-632f8fd81dbf").all("span")
        return {
            "brand": heading.first("a", data_qa_block="product_brand_name").text(),
            "product_name": heading.first("span", data_qa_block="product_name").text(),
            "ingredients": first_of(
                s for s in spans if "pdp-product-info-details" in s["class"].split()
            ).text(", "),
        }

    return [
        {"page_id": page["page_id"], "url": page["url"]}
        | _empty_to_null(extract_fields(tree))
        for page, tree in _parse_pages(pages, "premium", "detail")
    ]


def extract_product_tiles(pages):
    def extract_fields(tile):
        def get_text(dmid):
            return tile.first(data_dmid=dmid).text("\n")

        link = first_of(
            a
            for a in tile.all("a")
            if not re.search("^$|cart|wishlist|shoppinglist", a["href"])
        )
        product_images = [
            image
            for container in tile.all(data_dmid="product-image-container")
            for image in container.all("img")
        ]
        image = first_of(product_images + tile.all("img"))
        name = (
            get_text("product-description")
            .removeprefix(get_text("product-brand"))
            .strip()
        )
        return {
            "brand": get_text("product-brand"),
            "name": re.sub(r"\s*\n\s*\(\d+[^)]*\)\s*$", "", name),
            "price": get_text("price-localized"),
            "base_price": get_text("price-infos"),
            **_extract_rating(tile.first(data_dmid="product-tile-rating")),
            "availability": get_text("overview-availability-container"),
            "gtin": tile["data-gtin"],
            "dan": tile["data-dan"],
            "product_url": re.sub(
                "^(?!http|$)", "https://budget.example", link["href"]
            ),
            "image_url": image["src"] or image["data-src"],
        }

    return [
        {"page_id": page["page_id"], "tile_no": tile_no}
        | _normalize_fields({"subcategory": page["subcategory"]} | extract_fields(tile))
        for page, tree in _parse_pages(pages, "budget", "listing")
        for tile_no, tile in enumerate(tree.all(data_dmid="product-tile"), 1)
    ]


def budget_listings(pages):
    return [
        tile
        for tile in extract_product_tiles(pages)
        if tile["gtin"] or tile["product_url"]
    ]


def budget_details(pages):
    def extract_fields(tree):
        def find_by_dmid(dmid, tag=None):
            return tree.first(tag, data_dmid=dmid)

        title = find_by_dmid("detail-page-headline-product-title", "h1")
        price = find_by_dmid("price-localized")
        ingredients_section = find_by_dmid("Inhaltsstoffe-content")
        preformatted_div = first_of(
            div
            for div in ingredients_section.all("div")
            if "whitespace-pre-line" in div["class"]
        )
        return {
            "brand": find_by_dmid("product-brand").text(),
            "product_name": (title.first("span") or title).text(),
            "price": (
                price.text()
                if price
                else _first_match(r"\d+[.,]\d+\s*€", find_by_dmid("buybox").raw_text())
            ),
            "base_price": find_by_dmid("price-infos").text(),
            **_extract_rating(
                find_by_dmid("product-tile-rating") or find_by_dmid("product-rating")
            ),
            "ingredients": (
                preformatted_div.text()
                if preformatted_div
                else ingredients_section.text(" ")
            ),
        }

    return [
        {"page_id": page["page_id"]}
        | _normalize_fields({"url": page["url"]} | extract_fields(tree))
        for page, tree in _parse_pages(pages, "budget", "detail")
    ]
