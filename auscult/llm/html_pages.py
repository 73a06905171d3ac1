"""Parse an HTML page into a balanced stream of block tags and text, collapsing repeats.

Tags are matched at any depth, but expressions are aligned recursively and must stay shallow. An
element with at least ``MAX_NESTING_DEPTH`` ancestors is therefore flattened into its parent if it
contains ``INNER_NESTING_DEPTH`` or more levels, or ends in an unclosed element with the same key.
It is never flattened if it has a boilerplate or content marker that its deeply nested ancestors
lack.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

from auscult.llm.wrappers import TEXT, Term, collapse_repeats

MAX_NESTING_DEPTH = 64
INNER_NESTING_DEPTH = 32

# Tags, and words in an id, class or role, that indicate boilerplate around an article.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
BOILERPLATE_WORDS = set(
    """ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer header hidden masthead
    menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply
    share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# These also match as a prefix or suffix, as in "topnav" or "commentlist".
BOILERPLATE_STEMS = (
    "advert",
    "banner",
    "comment",
    "cookie",
    "footer",
    "menu",
    "nav",
    "sidebar",
    "sponsor",
)
# Words that indicate the article itself; CONTENT_WORDS adds those for its containers.
ARTICLE_WORDS = {"article", "commentary", "entry", "post", "story"}
CONTENT_WORDS = ARTICLE_WORDS | {"content", "main"}
_SEMANTIC_TAGS = BOILERPLATE_TAGS | {"article", "main"}
_SEMANTIC_WORDS = BOILERPLATE_WORDS | CONTENT_WORDS

# HTML elements, grouped by how they affect text flow.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = HEADING_TAGS | set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table td th tr ul""".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas noscript object select svg template video".split()
)
_RAW_TEXT_TAGS = ("iframe", "script", "style", "textarea", "title")
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_TRUNCATED_MARKUP_PATTERN = re.compile(r"<[A-Za-z/!?]")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Short numbers in a class identify a layout column or container; long ones are page or record ids.
_SHORT_NUMBER_PATTERN = re.compile(r"(?<![0-9])[0-9]{1,2}(?![0-9])")


def read_page(html: str) -> tuple[Term, list[dict]]:
    """Return a page's expression and ordered blocks (``slot``, ``text``, ``linked`` length)."""
    parser = _PageParser()
    # Browsers tolerate marked sections and overlong character references, but HTMLParser raises.
    parser.feed(
        _OVERLONG_CHARREF_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", html.replace("<![", "<!_[")
        )
    )
    page = parser.finish()
    for index, slot in enumerate(page.slots()):
        for block in slot.fillers:
            block["slot"] = index
    return page, parser.blocks


@dataclass(slots=True)
class _OpenElement:
    """An open element whose children are the parser's terms from index ``start`` onward."""

    tag: str
    key: str
    start: int
    marks: frozenset[str] = frozenset()
    height: int = 0


class _PageParser(HTMLParser):
    CDATA_CONTENT_ELEMENTS = _RAW_TEXT_TAGS

    def __init__(self):
        super().__init__()
        self.blocks = []
        self._open = [_OpenElement("page", "page", 0)]
        self._terms = []
        self._depths = defaultdict(list)
        self._parts, self._linked = [], 0
        self._in_link = self._after_break = False
        self._skipped = []

    def finish(self) -> Term:
        if not _TRUNCATED_MARKUP_PATTERN.match(self.rawdata):
            self.close()
        self._close_from(1)
        return Term("page", collapse_repeats(self._terms))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._skipped:
            if tag == self._skipped[0] or tag in _BLOCK_TAGS:
                self._skipped.append(tag)
        elif tag in _BLOCK_TAGS:
            self._open_block(tag, dict(attrs))
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_text()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif (
            tag in _SKIPPED_TAGS
            or tag in _RAW_TEXT_TAGS
            or _is_hidden_inline(tag, dict(attrs))
        ):
            self._skipped.append(tag)
        elif tag == "a":
            self._in_link = "href" in dict(attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in self._skipped:
            while self._skipped.pop() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            # Closing a block also closes any skipped element left open inside it.
            self._skipped.clear()
            self._end_text()
            self._close_nearest(HEADING_TAGS if tag in HEADING_TAGS else {tag}, set())
        elif tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if not self._skipped:
            self._parts.append(data)
            self._linked += len(data.strip()) if self._in_link else 0
            self._after_break &= data.isspace()

    def _open_block(self, tag: str, attributes: dict) -> None:
        self._end_text()
        if self._open[-1].tag == "p":
            self._close_from(len(self._open) - 1)
        if tag in _IMPLIED_END_TAGS:
            self._close_nearest(*_IMPLIED_END_TAGS[tag])
        element = _OpenElement(
            tag, _element_key(tag, attributes) if attributes else tag, len(self._terms)
        )
        if len(self._open) >= MAX_NESTING_DEPTH:
            element.marks = self._open[-1].marks | _marks(element.key)
        self._depths[tag].append(len(self._open))
        self._open.append(element)

    def _close_nearest(self, tags: set[str], boundary_tags: set[str]) -> None:
        if (depth := self._nearest(tags)) > self._nearest(boundary_tags):
            self._close_from(depth)

    def _nearest(self, tags: set[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths[tag])], default=0
        )

    def _close_from(self, depth: int) -> None:
        self._end_text()
        unclosed_key = None
        while len(self._open) > depth:
            element, parent = self._open.pop(), self._open[-1]
            self._depths[element.tag].pop()
            can_flatten = (
                element.height >= INNER_NESTING_DEPTH or element.key == unclosed_key
            )
            unclosed_key = element.key
            if (
                can_flatten
                and len(self._open) >= MAX_NESTING_DEPTH
                and element.marks == parent.marks
            ):
                parent.height = max(parent.height, element.height)
            elif children := self._terms[element.start :]:
                self._terms[element.start :] = [
                    Term(element.key, collapse_repeats(children))
                ]
                parent.height = max(parent.height, element.height + 1)

    def _end_text(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append({"text": text, "linked": min(self._linked, len(text))})
            self._terms.append(Term(TEXT, fillers=[self.blocks[-1]]))
            self._in_link = False
        self._parts, self._linked = [], 0


def _element_key(tag: str, attributes: dict) -> str:
    """Build a key from the tag and the words in its id, class and role.

    Heading ids are ignored because they only repeat the heading text.
    """
    key_attributes = (
        ("class", "role") if tag in HEADING_TAGS else ("id", "class", "role")
    )
    attribute_text = " ".join(attributes.get(name) or "" for name in key_attributes)
    words = {word.lower() for word in _NAME_TOKEN_PATTERN.findall(attribute_text)}
    words.update(_SHORT_NUMBER_PATTERN.findall(attributes.get("class") or ""))
    words |= {"hidden"} if _is_hidden(attributes) else set()
    return " ".join([tag, *sorted(words)])


def _marks(key: str) -> set[str]:
    """Return the tag, words and stems in ``key`` that indicate boilerplate or content."""
    tag, *words = key.split()
    markers = {f"<{tag}>"} if tag in _SEMANTIC_TAGS else set()
    for word in set(words) - _SEMANTIC_WORDS:
        markers.update(
            stem
            for stem in BOILERPLATE_STEMS
            if word.startswith(stem) or word.endswith(stem)
        )
    return markers | _SEMANTIC_WORDS.intersection(words)


def _is_hidden(attributes: dict) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


def _is_hidden_inline(tag: str, attributes: dict) -> bool:
    return (
        tag not in _VOID_TAGS and tag not in ("html", "body") and _is_hidden(attributes)
    )
