"""Extract one text line per HTML block, dropping blocks the markup clearly marks as boilerplate."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

_TOKEN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*+>(.*?)(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Numeric character references that may exceed Python's digit limit for int conversion.
_OVERLONG = re.compile(r"&#[0-9]{100,};?")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# HTML elements grouped by how they affect text extraction.
_PROSE_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 pre blockquote li dt dd td th caption figcaption".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    """address article aside body br center details dialog div dl fieldset figure footer form header
    hgroup hr html main menu nav ol section summary table tbody tfoot thead tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSED_BY_SIBLING = {
    "li": "li",
    "dt": "dd dt",
    "dd": "dd dt",
    "td": "td th",
    "th": "td th",
}
# Elements and ARIA roles that never contain article content.
_BOILERPLATE_TAGS_AND_ROLES = set(
    """alert alertdialog aside button complementary contentinfo dialog footer label menu nav
    navigation search select svg template""".split()
)
# Ignore class and id on these elements, since a heading's id is often just its text.
_NON_BOILERPLATE_TAGS = set("main h1 h2 h3 h4 h5 h6".split())
# A class or id indicates boilerplate if it has one of these words and otherwise only layout words.
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus foot footer gdpr menu modal nav navbar navigation newsletter notice pager
    pagination popup promo recommended related replies reply respond share sharing sidebar signup
    social sponsor sponsored subscribe topbar widget""".split()
)
_HEADER_WORDS = set("banner header masthead".split())
_LAYOUT_WORDS = set(
    """area articles bar block bottom box buttons container form item left links list main page
    panel posts primary reader right section site slot top unit user wrap wrapper""".split()
)


@dataclass(eq=False)
class _Region:
    """The page root or an element classified by ``kind``, with totals for its whole subtree."""

    kind: str
    outer: "_Region | None"
    chars: int = 0
    lines: int = 0
    headlines: int = 0
    declares_content: bool = False


class _Element(NamedTuple):
    name: str
    region: _Region
    is_hidden: bool
    in_prose: bool
    in_link: bool


class _Block(NamedTuple):
    text: str
    region: _Region
    is_headline: bool
    in_prose: bool
    is_menu_item: bool


class Line(NamedTuple):
    """A block of text. ``declared`` is true if the markup identifies it as article prose."""

    text: str
    is_headline: bool
    declared: bool


class Page(NamedTuple):
    title: str
    lines: list[Line]


def read_page(html: str) -> Page:
    """Parse HTML into a title and content lines in linear time, tolerating malformed markup."""
    parser = _BlockParser()
    tokens = _TOKEN.split(html)
    parser.text(tokens[0])
    for i in range(1, len(tokens), 6):
        raw_name, raw_text, closing_slash, name, attributes, text = tokens[i : i + 6]
        if name:
            parser.tag(name.lower(), bool(closing_slash), attributes)
        elif raw_name and raw_name.lower() == "title":
            parser.title += raw_text
        if text:
            parser.text(text)
    parser.end_block()
    return Page(parser.title, _extract_content_lines(parser.blocks, parser.regions))


class _BlockParser:
    def __init__(self) -> None:
        self.title = ""
        self.regions = [_Region("page", None)]
        self.blocks: list[_Block] = []
        self._stack = [_Element("", self.regions[0], False, False, False)]
        self._open: Counter[str] = Counter()
        self._pieces: list[tuple[str, _Element]] = []

    def text(self, text: str) -> None:
        if not self._stack[-1].is_hidden:
            self._pieces.append((unescape(_OVERLONG.sub("�", text)), self._stack[-1]))

    def tag(self, name: str, is_closing: bool, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_block()
            if name != "br":
                self._close("p")
        if is_closing:
            self._close(name)
        elif name not in _VOID_TAGS and not (
            attributes[-1:] == "/" and attributes[-2:-1] in " \"'"
        ):
            if self._stack[-1].name in _CLOSED_BY_SIBLING.get(name, "").split():
                self._close(self._stack[-1].name)
            _, region, is_hidden, in_prose, in_link = self._stack[-1]
            kind = "hidden" if is_hidden else _classify_element(name, attributes)
            if kind not in (None, "hidden"):
                self.regions.append(region := _Region(kind, region))
            in_link = in_link or (name == "a" and "href" in attributes.lower())
            flags = (kind == "hidden", in_prose or name in _PROSE_TAGS, in_link)
            self._stack.append(_Element(name, region, *flags))
            self._open[name] += 1

    def end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if visible_elements := [
            element for text, element in fragments if text and not text.isspace()
        ]:
            line = " ".join("".join([text for text, _ in fragments]).split())
            is_headline = self._open["h1"] > 0
            is_link = all(element.in_link for element in visible_elements)
            is_menu_item = is_link and not (is_headline or self._open["p"])
            region = visible_elements[0].region
            in_prose = visible_elements[0].in_prose
            self.blocks.append(
                _Block(line, region, is_headline, in_prose, is_menu_item)
            )

    def _close(self, name: str) -> None:
        while self._open[name]:
            closed_tag = self._stack.pop().name
            self._open[closed_tag] -= 1
            if closed_tag == name:
                break


def _classify_element(name: str, attributes: str) -> str | None:
    """Classify an element as hidden, article, main, form, header or named, or return None.

    "named" means that its class, id or role indicates boilerplate.
    """
    attrs = {}
    if attributes and name not in ("html", "body"):
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
    tag_and_role = (name, attrs.get("role"))
    is_invisible = "hidden" in attrs or "display:none" in attrs.get(
        "style", ""
    ).replace(" ", "")
    if is_invisible or not _BOILERPLATE_TAGS_AND_ROLES.isdisjoint(tag_and_role):
        return "hidden"
    if attrs and name in _BLOCK_TAGS and name not in _NON_BOILERPLATE_TAGS:
        for label in " ".join(
            attrs.get(key, "") for key in ("class", "id", "role")
        ).split():
            words = {word.lower() for word in _NAME_PART.findall(label)} - _LAYOUT_WORDS
            if words and words <= _BOILERPLATE_WORDS | _HEADER_WORDS:
                return "header" if words <= _HEADER_WORDS else "named"
    return next(
        (
            kind
            for kind in ("article", "main", "form", "header")
            if kind in tag_and_role
        ),
        None,
    )


def _extract_content_lines(blocks: list[_Block], regions: list[_Region]) -> list[Line]:
    """Drop boilerplate, then narrow to the main element and articles that hold the main content."""
    content_regions = _find_content_regions(blocks, regions)
    declared_regions = {
        region
        for region, ancestors in content_regions.items()
        if ancestors.keys() - {"header"}
    }
    body_regions = declared_regions | {
        region for region, ancestors in content_regions.items() if not ancestors
    }
    blocks = [
        block
        for block in blocks
        if block.region in (declared_regions if block.is_menu_item else content_regions)
    ]
    # The site header may contain the only headline, but no other article content.
    blocks = _ensure_headline(
        [block for block in blocks if block.region in body_regions], blocks
    )

    selected = [block for block in blocks if "main" in content_regions[block.region]]
    if any(block.is_headline for block in selected) or 2 * _count_chars(
        selected
    ) > _count_chars(blocks):
        blocks = _ensure_headline(selected, blocks)
    main_articles = _find_main_articles(
        [(content_regions[block.region].get("article"), block) for block in blocks]
    )
    selected = [
        block
        for block in blocks
        if content_regions[block.region].get("article") in main_articles
    ]
    return [
        Line(text, is_headline, in_prose and region in declared_regions)
        for text, region, is_headline, in_prose, _ in _ensure_headline(selected, blocks)
    ]


def _find_content_regions(
    blocks: list[_Block], regions: list[_Region]
) -> dict[_Region, dict[str, _Region]]:
    """Map each candidate content region to its outermost enclosing main, article and header."""
    for block in blocks:
        block.region.chars += len(block.text)
        block.region.lines += 1
        block.region.headlines += block.is_headline
    page, *descendants = regions
    for region in reversed(descendants):
        region.outer.chars += region.chars
        region.outer.lines += region.lines
        region.outer.headlines += region.headlines
        is_content = region.kind == "main" or (
            region.kind == "article" and region.headlines > 0
        )
        region.outer.declares_content |= is_content or region.declares_content

    content_regions = {page: {}}
    for region in descendants:
        if (ancestors := content_regions.get(region.outer)) is None:
            continue
        if region.kind in ("form", "named"):
            if _is_page_wrapper(region, page):
                content_regions[region] = ancestors
        elif not _is_comment(region, ancestors.get("article")):
            content_regions[region] = {region.kind: region} | ancestors
    return content_regions


def _is_comment(region: _Region, outer_article: _Region | None) -> bool:
    """Treat a nested article as a comment unless it has a headline or all of the outer one's text."""
    is_nested = region.kind == "article" and outer_article is not None
    return is_nested and not region.headlines and region.chars < outer_article.chars


def _is_page_wrapper(region: _Region, page: _Region) -> bool:
    """Check whether an apparent boilerplate region actually wraps the page content.

    Some sites wrap the whole page in a form or in an element named after their layout.
    """
    has_most_text = 2 * region.chars > page.chars
    min_lines = page.lines // 2 + 1 if region.kind == "form" else max(page.lines, 2)
    has_main_content = region.headlines > 0 or region.lines >= min_lines
    return region.declares_content or (has_most_text and has_main_content)


def _find_main_articles(
    article_blocks: list[tuple[_Region | None, _Block]],
) -> set[_Region | None]:
    """Return the articles that hold the main content. None represents text outside any article."""
    char_counts = Counter()
    for article, block in article_blocks:
        char_counts[article] += len(block.text)
    with_headline = {article for article, block in article_blocks if block.is_headline}
    outside_chars = char_counts.pop(None, 0)
    # When the main content may be outside any article, drop much shorter articles as teasers.
    if None in with_headline or not with_headline:
        char_counts = Counter(
            {
                article: size
                for article, size in char_counts.items()
                if 2 * size > outside_chars
            }
        )
    if candidates := with_headline & char_counts.keys():
        return candidates
    return (
        {*char_counts, None}
        if None in with_headline or outside_chars > char_counts.total()
        else set(char_counts)
    )


def _ensure_headline(selected: list[_Block], blocks: list[_Block]) -> list[_Block]:
    """Prepend the nearest preceding headline, if any, when the selected blocks have none."""
    if not selected or any(block.is_headline for block in selected):
        return selected
    preceding_headlines = [
        block for block in blocks[: blocks.index(selected[0])] if block.is_headline
    ]
    return preceding_headlines[-1:] + selected


def _count_chars(blocks: list[_Block]) -> int:
    return sum([len(block.text) for block in blocks])
