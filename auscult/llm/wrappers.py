"""Union-free regular expressions over HTML token streams, and their alignment.

An expression is a sequence of terms. A term is a text slot, an element (its start tag, an
expression and its end tag) or a group of terms, and may be optional or repeated. There is no
alternation, so two expressions are unified by aligning them and resolving each mismatch.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher

TEXT = "#text"
MAX_GROUP_WIDTH = 4

# When unnamed, these elements are too generic to identify their content.
_GENERIC_CONTAINER_TAGS = {"div", "table", "td", "tr"}


@dataclass(eq=False, slots=True)
class Term:
    """An expression node, matched by ``key``. ``fillers`` tracks the text matched by a slot."""

    key: str
    children: list["Term"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    fillers: list = field(default_factory=list)

    @classmethod
    def group(cls, terms: list["Term"]) -> "Term":
        return cls(f"({'|'.join(_get_keys(terms))})", terms)

    @classmethod
    def from_json(cls, text: str) -> "Term":
        def deserialize(
            key: str, optional: int, repeated: int, *children: list
        ) -> "Term":
            return cls(
                key,
                [deserialize(*child) for child in children],
                bool(optional),
                bool(repeated),
            )

        return deserialize(*json.loads(text))

    @property
    def is_group(self) -> bool:
        return self.key.startswith("(")

    @property
    def tag(self) -> str:
        return self.key.partition(" ")[0]

    @property
    def opening(self) -> str:
        """The start-tag path to the first non-generic term, to disambiguate unnamed containers."""
        if self.key in _GENERIC_CONTAINER_TAGS and self.children:
            return f"{self.key}>{self.children[0].opening}"
        return self.key

    def walk(self) -> Iterator["Term"]:
        """Yield this term and its descendants in document order."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack.extend(reversed(term.children))

    def slots(self) -> list["Term"]:
        return [term for term in self.walk() if term.key == TEXT]

    def to_json(self) -> str:
        def serialize(term: Term) -> list:
            return [
                term.key,
                int(term.optional),
                int(term.repeated),
                *map(serialize, term.children),
            ]

        return json.dumps(serialize(self), separators=(",", ":"))

    def __str__(self) -> str:
        inner = "".join(map(str, self.children))
        if self.key == TEXT:
            inner = TEXT
        elif not self.is_group:
            inner = f"<{self.key}>{inner}</{self.tag}>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({inner}){quantifier}" if quantifier else inner


def unify(wrapper: Term, sample: Term) -> Term:
    """Generalise ``wrapper`` in place to also match ``sample``, which must have the same key."""
    wrapper.optional |= sample.optional
    wrapper.repeated |= sample.repeated
    wrapper.fillers += sample.fillers
    if wrapper.children or sample.children:
        wrapper.children = _align_terms(wrapper.children, sample.children)
    return wrapper


def collapse_repeats(terms: list[Term]) -> list[Term]:
    """Collapse consecutive repeats of a term sequence into a single repeated term."""
    for width in range(1, min(MAX_GROUP_WIDTH, len(terms) // 2) + 1):
        keys, collapsed, pos = _get_openings(terms), [], 0
        while pos < len(terms):
            end = pos + width
            while (
                end <= len(terms) and keys[end : end + width] == keys[pos : pos + width]
            ):
                end += width
            if end == pos + width:
                collapsed.append(terms[pos])
                pos += 1
                continue
            runs = [terms[start : start + width] for start in range(pos, end, width)]
            first, *others = (Term.group(run) if width > 1 else run[0] for run in runs)
            for other in others:
                unify(first, other).repeated = True
            collapsed.append(first)
            pos = end
        terms = collapsed
    return terms


def _align_terms(left: list[Term], right: list[Term]) -> list[Term]:
    """Align two sequences. A mismatch is one occurrence of a repeated group, or else optional."""
    if _get_openings(left) == _get_openings(right):
        return list(map(unify, left, right))
    return _match_terms(
        _group_to_match(left, right),
        _group_to_match(right, left),
        [_get_openings, _get_keys],
    )


def _match_terms(
    left: list[Term],
    right: list[Term],
    key_fns: list[Callable[[list[Term]], list[str]]],
) -> list[Term]:
    """Unify terms that match under the first key function, and retry the rest with the next."""
    if not (left and right and key_fns):
        for unmatched in left + right:
            unmatched.optional = True
        return left + right
    (key_fn, *fallback_fns), terms = key_fns, []
    for opcode, a, a_end, b, b_end in SequenceMatcher(
        None, key_fn(left), key_fn(right)
    ).get_opcodes():
        pair = left[a:a_end], right[b:b_end]
        terms += (
            map(unify, *pair)
            if opcode == "equal"
            else _match_terms(*pair, fallback_fns)
        )
    return terms


def _group_to_match(terms: list[Term], others: list[Term]) -> list[Term]:
    for pattern in sorted(
        {tuple(_get_openings(other.children)) for other in others if other.is_group}
    ):
        keys, grouped, pos = _get_openings(terms), [], 0
        while pos < len(terms):
            matches = tuple(keys[pos : pos + len(pattern)]) == pattern
            grouped.append(
                Term.group(terms[pos : pos + len(pattern)]) if matches else terms[pos]
            )
            pos += len(pattern) if matches else 1
        terms = grouped
    return terms


def _get_keys(terms: list[Term]) -> list[str]:
    return [term.key for term in terms]


def _get_openings(terms: list[Term]) -> list[str]:
    return [term.opening for term in terms]
