"""Extract candidate article text blocks from raw HTML, using the markup to filter out boilerplate."""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, takewhile

import pyarrow as pa

from matinee.llm.kernels.texts import slice_batches

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:(?<=--)>|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|iframe|noframes)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)"
    r"""|<(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{9,})")
_ROLE_HINT_ATTRIBUTE_PATTERN = re.compile("class|id|role|style|hidden", re.IGNORECASE)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML tags grouped by layout and purpose.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)

# Class and id tokens that commonly mark reader comments and other boilerplate.
_COMMENT_NAMES = set("comment comments disqus replies reply".split())
_BOILERPLATE_NAMES = _COMMENT_NAMES | set(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs consent cookie cookies footer gdpr masthead menu modal "
    "nav navbar navigation newsletter pager pagination popup promo share sidebar sponsor sponsored subscribe toolbar "
    "topbar".split()
)
# Tokens that can mark either boilerplate or article content.
_AMBIGUOUS_NAMES = set(
    "alert banner complementary dialog discussion notice related social widget".split()
)
# Tokens that introduce an element's state or topic rather than its role, as in "has-sidebar".
_CLASS_MODIFIERS = set(
    "cat category format has is no show tag topic type with without".split()
)
_ARTICLE_NAMES = set("article content entry post story".split())
# ARIA roles that mark boilerplate.
_BOILERPLATE_ARIA_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search toolbar".split()
)

_PLAIN, _CHROME, _NAMED, _DOUBTFUL, _HEADER, _TITLE, _ARTICLE, _MAIN = range(8)
_EXCLUDED_ROLES = _CHROME, _NAMED, _DOUBTFUL
_DOMINANT_TEXT_FRACTION = 0.9

RoleCache = dict[tuple[str, str], int]
"""Cache of element roles keyed by tag name and attributes. Pages from one site reuse a small set of start tags."""


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: _Element | None
    role: int = _PLAIN
    is_dropped: bool = False
    in_label: bool = False
    in_link: bool = False
    in_main: bool = False
    in_title: bool = False
    heading: _Element | None = None
    article: _Element | None = None
    ring: int = 0
    body_size: int = 0
    link_size: int = 0

    def lineage(self) -> list[_Element]:
        """Return the path from the root to this element, inclusive."""
        path = [self]
        while path[-1].parent:
            path.append(path[-1].parent)
        return path[::-1]


TextBlock = list[tuple[str, _Element]]


def _tokenize_class_names(labels: str) -> set[str]:
    """Split class names into lowercase tokens, truncating each name at its first modifier."""
    tokenized = (
        map(str.lower, _NAME_TOKEN_PATTERN.findall(class_name))
        for class_name in labels.split()
    )
    return {
        name
        for tokens in tokenized
        for name in takewhile(lambda token: token not in _CLASS_MODIFIERS, tokens)
    }


def _classify_element(tag: str, attributes: str) -> int:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # Heading ids repeat the heading text, and page-level classes describe layout, so neither indicates a role.
    ignore_names = tag in _HEADING_TAGS or tag in ("html", "body")
    classes, ids = (
        _tokenize_class_names("" if ignore_names else attrs.get(name, ""))
        for name in ("class", "id")
    )
    names = classes | ids
    if tag == "main" or attrs.get("role") == "main":
        return _MAIN
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
        attrs.get("style", "")
    )
    if (
        tag in _BOILERPLATE_TAGS
        or attrs.get("role") in _BOILERPLATE_ARIA_ROLES
        or is_hidden
    ):
        return _CHROME
    if tag in _BLOCK_TAGS and names & _COMMENT_NAMES:
        return _CHROME
    # Section ids are often generated from the heading text, so check only a section's classes here.
    if (classes if tag == "section" else names) & _BOILERPLATE_NAMES:
        return _NAMED
    if tag == "article" or attrs.get("role") == "article":
        return _ARTICLE
    if names & (_BOILERPLATE_NAMES | _AMBIGUOUS_NAMES):
        return _DOUBTFUL
    if tag == "header" or "header" in names:
        return _TITLE if names & _ARTICLE_NAMES else _HEADER
    return _PLAIN


def _decode_char_refs(text: str) -> str:
    """Decode character references, truncating long numeric ones first to stay within Python's integer digit limit."""
    if "&" not in text:
        return text
    return html.unescape(
        _LONG_CHAR_REF_PATTERN.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


def _parse_html(
    page: str, role_cache: RoleCache
) -> tuple[list[_Element], list[TextBlock]]:
    """Parse a page into elements (parents first) and text blocks, tolerating missing and unmatched end tags."""
    elements = [current := _Element("", None)]
    blocks: list[TextBlock] = [[]]
    open_counts: dict[str, int] = defaultdict(int)

    def close_tag(tag: str) -> None:
        nonlocal current
        closed_tag = None
        while open_counts[tag] and closed_tag != tag:
            closed_tag, current = current.tag, current.parent
            open_counts[closed_tag] -= 1

    position = 0
    for match in _MARKUP_PATTERN.finditer(page):
        if (start := match.start()) > position:
            blocks[-1].append((_decode_char_refs(page[position:start]), current))
        position = match.end()
        _, is_end_tag, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in _BLOCK_TAGS and blocks[-1]:
            blocks.append([])
        if tag == "br":
            blocks[-1].append((" ", current))
        elif is_end_tag:
            close_tag(tag)
        else:
            if tag in _BLOCK_TAGS and open_counts["p"]:
                close_tag("p")
            while tag in _IMPLICITLY_CLOSED_BY.get(current.tag, ()):
                close_tag(current.tag)
            if tag not in _VOID_TAGS and not (
                tag == "svg" and attributes.endswith("/")
            ):
                cache_key = tag, (
                    attributes
                    if attributes and _ROLE_HINT_ATTRIBUTE_PATTERN.search(attributes)
                    else ""
                )
                if cache_key not in role_cache:
                    role_cache[cache_key] = _classify_element(*cache_key)
                elements.append(
                    current := _Element(tag, current, role_cache[cache_key])
                )
                open_counts[tag] += 1
    blocks[-1].append((_decode_char_refs(page[position:]), current))
    return elements, blocks


def _unmark_content_wrappers(elements: list[_Element], blocks: list[TextBlock]) -> None:
    """Reclassify elements that wrap the main content as layout rather than boilerplate, regardless of their names.

    A wrapper contains the main landmark, an article with a headline, or a headline and most of the non-link text.
    """
    text_lengths: dict[_Element | None, int] = defaultdict(int)
    for text, node in chain.from_iterable(blocks):
        text_lengths[node] += len(text.strip()) * (node.tag != "a" and node.tag != "h1")
    total_length = sum(text_lengths.values())
    has_headline = set()
    has_content = set()
    for element in reversed(elements):
        text_lengths[element.parent] += text_lengths[element]
        if element.tag == "h1" or element in has_headline:
            has_headline.add(element.parent)
        is_headline_article = element in has_headline and element.tag == "article"
        is_wrapper = (
            element in has_headline
            and element.role in _EXCLUDED_ROLES
            and 2 * text_lengths[element] > total_length
        )
        if is_headline_article or is_wrapper:
            element.role = _ARTICLE if is_headline_article else _PLAIN
        if element in has_content and element.role != _MAIN:
            element.role = _PLAIN
        if is_headline_article or element in has_content or element.role == _MAIN:
            has_content.add(element.parent)


def _compute_text_lengths(elements: list[_Element], blocks: list[TextBlock]) -> None:
    """Set each element's non-link and link text lengths, excluding nested headings and boilerplate."""
    for text, node in chain.from_iterable(blocks):
        node.body_size += len(text.strip())
    for element in reversed(elements[1:]):
        if element.tag == "a":
            element.body_size, element.link_size = (
                0,
                element.body_size + element.link_size,
            )
        if element.tag not in _HEADING_TAGS and element.role != _CHROME:
            element.parent.body_size += element.body_size
            element.parent.link_size += element.link_size


def _is_excluded_by_name(element: _Element, root: _Element) -> bool:
    """Return whether an element should be excluded based on its class or id.

    A name alone never excludes the bulk of the text, and within an article an ambiguous name excludes only link-heavy
    elements. Text retained by these rules is still removed later if other pages from the same host share it.
    """
    article = element.parent.article
    if element.role == _DOUBTFUL:
        return (
            element.link_size > element.body_size
            if article
            else 2 * element.body_size <= root.body_size
        )
    if element.tag == "article" and not article:
        return 2 * element.body_size <= root.body_size
    return (
        not article or element.body_size <= _DOMINANT_TEXT_FRACTION * article.body_size
    )


def _propagate_ancestor_context(elements: list[_Element]) -> None:
    """Propagate context from ancestors to descendants. Nested articles are treated as reader comments and dropped.

    A *label* is an inline element with a boilerplate name. It is dropped only if its block has no other text.
    """
    for element in elements[1:]:
        parent, role = element.parent, element.role
        element.in_label = parent.in_label
        if role in (_NAMED, _DOUBTFUL):
            if not _is_excluded_by_name(element, elements[0]):
                role = _ARTICLE if element.tag == "article" else _PLAIN
            elif element.tag in _BLOCK_TAGS:
                role = _CHROME
            else:
                element.in_label = True
        if role == _HEADER:
            role = _TITLE if parent.article or parent.in_main else _CHROME
        element.is_dropped = (
            parent.is_dropped
            or role == _CHROME
            or (role == _ARTICLE and bool(parent.article))
        )
        element.in_link = parent.in_link or element.tag == "a"
        element.in_main = parent.in_main or role == _MAIN
        element.in_title = parent.in_title or role == _TITLE
        element.heading = element if element.tag in _HEADING_TAGS else parent.heading
        element.article = parent.article or (element if role == _ARTICLE else None)


def _block_text_length(block: TextBlock) -> int:
    return sum(len(text.strip()) for text, _ in block)


def _find_declared_articles(
    blocks: list[TextBlock], headlines: list[TextBlock]
) -> set[_Element]:
    """Return the largest article with a headline, or else all articles if they hold at least 25% of the text."""
    text_lengths: Counter[_Element | None] = Counter()
    for block in blocks:
        text_lengths[block[0][1].article] += _block_text_length(block)
    if headline_articles := [
        block[0][1].article for block in headlines if block[0][1].article
    ]:
        return {max(headline_articles, key=text_lengths.get)}
    return (
        set(text_lengths) - {None}
        if 4 * text_lengths[None] <= 3 * text_lengths.total()
        else set()
    )


def extract_candidate_blocks(
    page: str, role_cache: RoleCache | None = None
) -> tuple[list[str], list[int] | None]:
    """Return the candidate article blocks in page order, and their rings (``None`` if the markup declares the article).

    A block's ring is the depth of its lowest common ancestor with the headline.
    """
    elements, parsed_blocks = _parse_html(
        page, {} if role_cache is None else role_cache
    )
    _unmark_content_wrappers(elements, parsed_blocks)
    _compute_text_lengths(elements, parsed_blocks)
    _propagate_ancestor_context(elements)
    visible_blocks = (
        [
            (text, node)
            for text, node in block
            if not node.is_dropped and (node.heading or not node.in_title)
        ]
        for block in parsed_blocks
    )
    blocks = [
        block
        for block in visible_blocks
        if any(text.strip() and not node.in_label for text, node in block)
    ]
    headlines = [
        block
        for block in blocks
        if block[0][1].heading and block[0][1].heading.tag == "h1"
    ]
    if articles := _find_declared_articles(blocks, headlines):
        blocks, rings = [
            block for block in blocks if block[0][1].article in articles
        ], None
    else:
        blocks = [block for block in blocks if block[0][1].in_main] or blocks
        blocks = [
            block
            for block in blocks
            if block[0][1].heading or _has_low_link_density(block)
        ]
        for depth, element in enumerate(
            max(headlines, key=_block_text_length)[0][1].lineage() if headlines else ()
        ):
            element.ring = depth
        for element in elements[1:]:
            element.ring = element.ring or element.parent.ring
        rings = [block[0][1].ring for block in blocks]
    return [
        " ".join("".join(text for text, _ in block).split()) for block in blocks
    ], rings


def _has_low_link_density(block: TextBlock) -> bool:
    return 4 * _block_text_length(
        [run for run in block if run[1].in_link]
    ) < 3 * _block_text_length(block)


def replace_html_by_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace the ``html`` column with newline-separated candidate ``blocks`` and their ``rings``."""
    for batch in slice_batches(batches, "html"):
        role_cache: RoleCache = {}
        blocks, rings = zip(
            *(
                extract_candidate_blocks(page, role_cache)
                for page in batch["html"].to_pylist()
            )
        )
        parsed_batch = batch.drop_columns("html").append_column(
            "blocks", pa.array(map("\n".join, blocks), pa.string())
        )
        yield parsed_batch.append_column("rings", pa.array(rings, pa.list_(pa.int32())))
