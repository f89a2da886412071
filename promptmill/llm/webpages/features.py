"""Block features for the extractor, based on DOM ancestors, text and position relative to the main container."""

import re
from collections import Counter

from promptmill.llm.webpages.blocks import CONTAINER_TAGS, Block, Element, Page
from promptmill.llm.webpages.crf import Step

# Keywords in class, id and role attributes, grouped by the page section they usually indicate.
NAME_KEYWORDS = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar skip",
    "header": "header masthead banner logo",
    "footer": "footer foot contentinfo copyright legal colophon",
    "sidebar": "sidebar side aside widget complementary rail related recommended popular trending teaser",
    "notice": "cookie cookies consent notice alert disclaimer popup modal dialog gdpr paywall",
    "advert": "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion",
    "form": "form search login signup subscribe newsletter",
    "comments": "comment comments reply replies respond responses discussion",
    "extras": "share sharing social tags byline meta",
    "content": "content article post entry story main text body",
}
_KEYWORD_TO_MARKER = {
    word: f"named:{kind}"
    for kind, keywords in NAME_KEYWORDS.items()
    for word in keywords.split()
}
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_KEYWORD_SUBSTRING_PATTERN = re.compile(
    "comment|sidebar|footer|cookie|advert|sponsor|breadcrumb|newsletter|menu|nav$|^nav"
)
_BOILERPLATE_TEXT_PATTERN = re.compile(
    r"\b(cookies?|privacy|advertisement|sponsored|subscribe|newsletter|(sign|log) (in|up)|comments?|reply|posted by"
    r"|share|related|read more|rights reserved)\b"
)
_MAX_NOTICE_CHARS = 300
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_ARTICLE_MARKERS = frozenset({"under:article", "under:main", "named:content"})
_BOILERPLATE_MARKERS = frozenset(
    {
        "hidden",
        *(
            f"under:{tag}"
            for tag in ("nav", "menu", "aside", "header", "footer", "form", "dialog")
        ),
    }
    | set(_KEYWORD_TO_MARKER.values()) - _ARTICLE_MARKERS
)


def extract_block_features(page: Page) -> list[Step]:
    """Return each block's features and whether it shares a container with the previous block."""
    markers, containers = _resolve_ancestor_context(page)
    block_counts = Counter(containers[block.element] for block in page.blocks)
    main = _find_main_container(page, markers, containers)
    main_subtree = _find_descendants(page, main)
    parent_subtree = _find_descendants(
        page,
        main.parent if main and main.parent and main.parent.tag != "body" else None,
    )
    main_markers = markers[main] & _ARTICLE_MARKERS if main else frozenset()

    steps, side, prev_container = [], "before", None
    for block in page.blocks:
        element = block.element
        block_markers, container = markers[element], containers[element]
        if element in main_subtree:
            position = "core" if container is main else "nested"
            side = "after"
        else:
            position = f"near_{side}" if element in parent_subtree else side
        region = "plain" if block_markers.isdisjoint(_BOILERPLATE_MARKERS) else "fringe"
        features = [
            region,
            f"{region}:{position}",
            f"tag:{element.tag}",
            f"{region}:{position}:{element.tag}",
        ]
        features += [f"{region}:{m}" for m in block_markers & _ARTICLE_MARKERS] + [
            f"not:{m}" for m in main_markers - block_markers
        ]
        container_kind = "named" if container.attributes else "unnamed"
        features += [
            f"{position}:{container_kind}",
            f"{container_kind}:{min(block_counts[container].bit_length(), 4)}",
        ]
        steps.append(
            Step(
                sorted([*block_markers, *features, *_extract_text_features(block)]),
                container is prev_container,
            )
        )
        prev_container = container
    return steps


def _find_main_container(
    page: Page,
    markers: dict[Element, frozenset[str]],
    containers: dict[Element, Element],
) -> Element | None:
    """Return the container with the most non-link, non-boilerplate text, boosted for headlines and article markers.

    Text in a div or section without attributes also counts towards its parent container, since articles are
    often split into sections.
    """
    text_weights = Counter()
    headline_containers = set()
    for block in page.blocks:
        if markers[block.element].isdisjoint(_BOILERPLATE_MARKERS):
            container, n_chars = containers[block.element], len(block.text) * (
                1 - block.link_share
            )
            text_weights[container] += n_chars
            if container.tag in ("div", "section") and not container.attributes:
                text_weights[containers[container.parent]] += 0.6 * n_chars
            if block.element.tag == "h1":
                headline_containers.add(container)

    def score_container(container: Element) -> float:
        near_headline = (
            container in headline_containers or container.parent in headline_containers
        )
        return (
            text_weights[container]
            * 3**near_headline
            * 3 ** bool(markers[container] & _ARTICLE_MARKERS)
        )

    return max(text_weights, key=score_container, default=None)


def _extract_text_features(block: Block) -> list[str]:
    matches_boilerplate = len(
        block.text
    ) <= _MAX_NOTICE_CHARS and _BOILERPLATE_TEXT_PATTERN.search(block.text.lower())
    return [
        f"length:{min(len(block.text).bit_length(), 10)}",
        f"links:{round(3 * block.link_share)}",
        "ending:stop" if block.text[-1] in '.!?"”。' else "ending:open",
        *(["copyright"] if "©" in block.text else []),
        *(["fringe_wording"] if matches_boilerplate else []),
    ]


def _resolve_ancestor_context(
    page: Page,
) -> tuple[dict[Element, frozenset[str]], dict[Element, Element]]:
    """Map each element to its markers, including those inherited from ancestors, and to its nearest container."""
    wrappers = _find_page_wrappers(page)
    markers = {None: frozenset()}
    containers = {None: page.elements[0]}
    for element in page.elements:
        own_markers = _get_element_markers(element)
        markers[element] = markers[element.parent] | (
            own_markers - _BOILERPLATE_MARKERS if element in wrappers else own_markers
        )
        containers[element] = (
            element if element.tag in CONTAINER_TAGS else containers[element.parent]
        )
    return markers, containers


def _get_element_markers(element: Element) -> set[str]:
    markers = {f"under:{element.tag}"}
    attributes = element.attributes
    if attributes and element.tag != "body":
        names = " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
        for word in map(str.lower, _NAME_WORD_PATTERN.findall(names)):
            markers.update(
                filter(
                    None,
                    map(
                        _KEYWORD_TO_MARKER.get,
                        [word, *_KEYWORD_SUBSTRING_PATTERN.findall(word)],
                    ),
                )
            )
        if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        ):
            markers.add("hidden")
    return markers


def _find_page_wrappers(page: Page) -> set[Element]:
    """Return elements that wrap a headline and most of the remaining text, such as a page-wide form.

    Their tags and attributes do not indicate whether a block inside them is boilerplate.
    """
    char_counts, with_headline = Counter(), set()
    for block in page.blocks:
        if block.element.tag == "h1":
            with_headline.add(block.element)
        else:
            char_counts[block.element] += len(block.text) * (1 - block.link_share)
    for element in reversed(page.elements):
        char_counts[element.parent] += char_counts[element]
        if element in with_headline:
            with_headline.add(element.parent)
    threshold = char_counts[None] / 2
    return {
        element
        for element in with_headline - {None}
        if char_counts[element] > threshold and element.tag != "header"
    }


def _find_descendants(page: Page, root: Element | None) -> set[Element]:
    subtree = {root} - {None}
    for element in page.elements:
        if element.parent in subtree:
            subtree.add(element)
    return subtree
