"""Identify which text slots of a site's wrapper contain the article.

Slots are classified by their content across all aligned pages: constant text is template text,
text that is nearly all links is a menu, and the container with the most remaining text is the
*main container*. The article spans its headline, the main container and containers with the same
structure.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, takewhile

from auscult.llm.html_pages import (
    ARTICLE_WORDS,
    CONTENT_WORDS,
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    HEADING_TAGS,
    BOILERPLATE_STEMS,
)
from auscult.llm.wrappers import TEXT, Term

_CONTAINER_TAGS = {"article", "center", "div", "form", "main", "page", "section", "td"}

MENU_LINK_DENSITY = 0.8
MIN_TEMPLATE_PAGES = 3
# Text weight for containers that repeat within a page, such as comments and teasers.
REPEATED_CONTAINER_SHARE = 0.1
# Text weight for the container directly after a headline. Applies even if the container repeats.
LEADING_CONTAINER_WEIGHT = 3

_Path = tuple[Term, ...]


@dataclass(frozen=True, eq=False)
class _Slot:
    term: Term
    path: _Path
    pages: int
    prose: int
    is_menu: bool
    varies: bool

    @cached_property
    def element(self) -> Term:
        return next(term for term in reversed(self.path) if not term.is_group)

    @cached_property
    def box(self) -> _Path:
        """The path to the enclosing ``article`` element, falling back to the nearest container."""
        tags = [term.tag for term in self.path]
        if "article" in tags:
            return self.path[: tags.index("article") + 1]
        if self.path[-1].repeated and len(self.path[-1].children) == 1:
            tags.pop()
        return self.path[
            : max(i for i, tag in enumerate(tags) if tag in _CONTAINER_TAGS) + 1
        ]

    @cached_property
    def shapes(self) -> set[str]:
        return {filler["shape_id"] for filler in self.term.fillers}


def find_article_slots(wrapper: Term) -> list[Term]:
    """Return the article slots for every layout that the wrapper covers.

    Fillers provide ``shape_id``, ``pages``, ``length``, ``linked``, ``versions`` and hashes. Pages
    without the first article's main container are searched again, excluding the slots that appear
    alongside that article.
    """
    slots = _drop_boilerplate(list(_iter_slots(wrapper, ())))
    headlines, selected = _find_headlines(slots), {}
    while any(not slot.is_menu and slot not in selected for slot in slots):
        prose_slots = [slot for slot in slots if not slot.is_menu]
        main_path = _find_main_container(prose_slots, headlines)
        covered_shapes = set().union(
            *(slot.shapes for slot in prose_slots if main_path[-1] in slot.path)
        )
        article = _expand_to_article(
            main_path,
            [slot for slot in prose_slots if slot.shapes & covered_shapes],
            headlines,
        )
        selected |= dict.fromkeys(
            _drop_template_blocks(_add_linked_blocks(article, slots))
        )
        slots = [
            slot
            for slot in slots
            if slot.shapes.isdisjoint(covered_shapes)
            or (slot in headlines and slot.shapes - covered_shapes)
        ]
    return [slot.term for slot in selected]


def _iter_slots(term: Term, path: _Path) -> Iterator[_Slot]:
    for child in term.children:
        yield from _iter_slots(child, (*path, term))
    if term.key == TEXT:
        pages, length, link_length = (
            sum(filler[name] for filler in term.fillers)
            for name in ("pages", "length", "linked")
        )
        is_menu = link_length > MENU_LINK_DENSITY * length and path[-1].tag != "h1"
        yield _Slot(
            term,
            path,
            pages,
            length - link_length,
            is_menu,
            _estimate_distinct_texts(term.fillers) > 1,
        )


def _estimate_distinct_texts(fillers: list[dict]) -> int:
    """Estimate the fillers' distinct text count: exact up to three, a lower bound beyond that."""
    hashes = {filler[name] for filler in fillers for name in ("lowest", "highest")}
    return max([len(hashes), *(filler["versions"] for filler in fillers)])


def _get_name_tokens(term: Term) -> set[str]:
    return set() if term.is_group else set(term.key.split()[1:])


def _is_boilerplate(term: Term) -> bool:
    return term.tag in BOILERPLATE_TAGS or any(
        token in BOILERPLATE_WORDS
        or token.startswith(BOILERPLATE_STEMS)
        or token.endswith(BOILERPLATE_STEMS)
        for token in _get_name_tokens(term) - CONTENT_WORDS
    )


def _is_in_boilerplate(slot: _Slot, layout_containers: set[Term]) -> bool:
    return any(
        term not in layout_containers and _is_boilerplate(term) for term in slot.path
    )


def _drop_boilerplate(slots: list[_Slot]) -> list[_Slot]:
    layout_containers = _find_layout_containers(
        [slot for slot in slots if not slot.is_menu]
    )
    return [
        slot
        for slot in slots
        if _is_content_heading(slot) or not _is_in_boilerplate(slot, layout_containers)
    ]


def _is_content_heading(slot: _Slot) -> bool:
    """Check for an ``h1`` with no boilerplate other than headers between it and its article."""
    if slot.element.tag != "h1":
        return False
    ancestors = list(
        takewhile(lambda term: not _is_content(term), reversed(slot.path[:-1]))
    )
    boilerplate = [term for term in ancestors if _is_boilerplate(term)]
    only_headers = all("header" in term.key.split() for term in boilerplate)
    return only_headers and slot.path[0] not in ancestors


def _is_content(term: Term) -> bool:
    has_article_name = bool(
        _get_name_tokens(term) & ARTICLE_WORDS
    ) and not _is_boilerplate(term)
    return has_article_name or term.tag in ("article", "main")


def _find_layout_containers(slots: list[_Slot]) -> set[Term]:
    """Find ancestors of the article that only look like boilerplate, such as a page-wide form."""

    def find_containers(predicate: Callable[[Term], bool]) -> set[Term]:
        paths = (
            s.path[: i + 1]
            for s in slots
            for i, term in enumerate(s.path)
            if predicate(term)
        )
        return {
            ancestor
            for path in paths
            for ancestor in path
            if ancestor.tag in _CONTAINER_TAGS
        }

    body_containers = find_containers(
        lambda term: term.tag == "article" or (term.tag == "p" and term.repeated)
    )
    containers = (
        find_containers(lambda term: term.tag == "main")
        | find_containers(lambda t: t.tag == "h1") & body_containers
    )
    if all(_is_in_boilerplate(slot, containers) for slot in slots):
        containers |= find_containers(
            lambda term: bool(_get_name_tokens(term) & CONTENT_WORDS)
            and not _is_boilerplate(term)
        )
    return containers


def _drop_trailing_comments(slots: list[_Slot], region: Term) -> list[_Slot]:
    """Drop a region's trailing comments: repeated containers with several fields and no heading."""

    def find_record(slot: _Slot) -> Term | None:
        subpath = slot.path[slot.path.index(region) + 1 :]
        return next(
            (
                term
                for term in subpath
                if term.repeated and term.tag in ("article", "div")
            ),
            None,
        )

    last_record = find_record(slots[-1])
    fields = [
        slot for slot in slots if last_record and find_record(slot) is last_record
    ]
    body = slots[: len(slots) - len(fields)]
    are_comments = len(fields) > 1 and not any(
        slot.element.tag in HEADING_TAGS for slot in fields
    )
    has_paragraphs = any(
        slot.element.tag == "p" and slot.element.repeated for slot in body
    )
    return body if are_comments and has_paragraphs else slots


def _find_headlines(slots: list[_Slot]) -> set[_Slot]:
    """Return the ``h1`` slots, excluding site names, which are constant while other text varies."""
    pages_differ = any(slot.varies for slot in slots)
    titles = (slot for slot in slots if slot.element.tag == "h1")
    return {
        slot for slot in titles if slot.varies or slot.pages == 1 or not pages_differ
    }


def _find_main_container(slots: list[_Slot], headlines: set[_Slot]) -> _Path:
    """Find the page's single ``article``, or else the container with the most direct prose."""
    for tag in ("main", "article"):
        unrepeated_prefixes = (
            (slot, takewhile(lambda term: not term.repeated, slot.path))
            for slot in slots
        )
        slots = [
            slot
            for slot, path in unrepeated_prefixes
            if any(term.tag == tag for term in path)
        ] or slots

    def find_record(slot: _Slot) -> Term:
        return next((term for term in slot.box if term.repeated), slot.box[-1])

    leading_records = {
        find_record(slot) for previous, slot in pairwise(slots) if previous in headlines
    }
    body = [slot for slot in slots if slot not in headlines] or slots
    scores = Counter()
    for slot in [slot for slot in body if slot.varies or slot.pages == 1] or body:
        weight = REPEATED_CONTAINER_SHARE if find_record(slot).repeated else 1
        scores[slot.box] += slot.prose * (
            LEADING_CONTAINER_WEIGHT if find_record(slot) in leading_records else weight
        )
    [(path, _)] = scores.most_common(1)
    # Walk up to the parent container so that all sections of the article are included.
    while len(path) > 1 and path[-1].tag != "article" and _is_section(path):
        path = path[:-1]
    return path


def _is_section(path: _Path) -> bool:
    return path[-1].repeated or path[-1].tag == "section" or path[-2].is_group


def _expand_to_article(
    main_path: _Path, slots: list[_Slot], headlines: set[_Slot]
) -> list[_Slot]:
    """Expand the main container to the slots of the full article.

    A main container with its own headline is already the full article. Otherwise the article
    starts at the headline, includes text directly inside the main container's ancestors, and ends
    with the last container that has the same structure as the main container.
    """
    main_slots = [slot for slot in slots if main_path[-1] in slot.path]
    if len(main_path) == 1 or any(slot.element.tag == "h1" for slot in main_slots):
        return _drop_trailing_comments(main_slots, main_path[-1])
    headline = [
        slot for slot in slots[: slots.index(main_slots[0])] if slot in headlines
    ][-1:]
    depth = (
        sum(term in headline[0].path for term in main_path)
        if headline
        else len(main_path) - 1
    )
    following = slots[slots.index(headline[0]) + 1 :] if headline else slots
    candidates = [slot for slot in following if main_path[depth - 1] in slot.path]

    def format_path(path: _Path) -> str:
        return "".join(f"{term.opening}/" for term in path[depth:] if not term.is_group)

    match_indices = [
        i
        for i, slot in enumerate(candidates)
        if format_path(slot.path).startswith(format_path(main_path))
    ]
    lead = [
        slot
        for slot in candidates[: match_indices[0]]
        if format_path(main_path).startswith(format_path(slot.box))
    ]
    if not headline:
        lead = [slot for slot in lead[-1:] if slot.element.tag in HEADING_TAGS - {"h1"}]
    lead_containers = {
        slot.box for slot in lead if slot.element.tag == "p" and slot.element.repeated
    }
    last_index = max(
        match_indices
        + [i for i, slot in enumerate(candidates) if slot.box in lead_containers]
    )
    body = _drop_trailing_comments(
        candidates[match_indices[0] : last_index + 1], main_path[depth - 1]
    )
    return headline + lead + body


def _add_linked_blocks(article: list[_Slot], slots: list[_Slot]) -> list[_Slot]:
    """Add headings and paragraphs with high link density that lie within the article."""
    containers = {slot.box for slot in article}
    article_span = slots[slots.index(article[0]) : slots.index(article[-1])]
    link_slots = (
        slot for slot in article_span if slot.is_menu and slot.box in containers
    )
    return article + [
        slot for slot in link_slots if slot.element.tag in HEADING_TAGS | {"p"}
    ]


def _drop_template_blocks(article: list[_Slot]) -> list[_Slot]:
    """Drop blocks that are constant across at least ``MIN_TEMPLATE_PAGES`` distinct articles."""
    varying_keys = {slot.element.key for slot in article if slot.varies}

    def is_template(slot: _Slot) -> bool:
        resembles_content = (
            slot.element.key in varying_keys or slot.element.tag in HEADING_TAGS
        )
        cooccurring_fillers = (
            [
                filler
                for filler in other.term.fillers
                if filler["shape_id"] in slot.shapes
            ]
            for other in article
            if other.varies
        )
        return not resembles_content and any(
            _estimate_distinct_texts(fillers) >= MIN_TEMPLATE_PAGES
            for fillers in cooccurring_fillers
        )

    return [slot for slot in article if not is_template(slot)]
