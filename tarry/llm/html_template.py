"""Model a host's template as token equivalence classes and extract the text in its main slot."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

from tarry.llm.html_page import CONTAINERS, HEADINGS, TextBlock, ElementKind, Page, Role

# Multiplier applied to a container's score for each landmark it contains.
_LANDMARK_WEIGHTS = {"h1": 3, "main": 10, "article": 10, "first article": 1}
_MIN_RATIO_TO_RUNNER_UP = 1.25
# Sibling paragraphs suggest that a container holds only part of the article.
_MIN_RATIO_TO_LOOSE_TEXT = 4
_PROSE_TAGS = HEADINGS | {"p", "pre", "blockquote"}
_MIN_PROSE_SHARE = 0.25


class Template:
    """The frequent token equivalence classes of a single host.

    Args:
        members: One row per token, with `token`, occurrence `vector`, `is_tag`, mean `prose` and
            whether it is `in_record` on any page.
            Rows must be grouped by class, most frequent first, with tokens in their usual order.
    """

    def __init__(self, members: Iterable[Mapping]) -> None:
        self._classes: list[list[int]] = []
        self._prose: dict[int, float] = {}
        self._records: set[int] = set()
        for _, group in groupby(members, itemgetter("vector")):
            tokens = list(group)
            self._records |= {
                member["token"] for member in tokens if member.get("in_record")
            }
            # Skip text-only classes: text that recurs without its own markup is a quotation.
            if any(member["is_tag"] for member in tokens):
                self._classes.append([member["token"] for member in tokens])
                self._prose |= {member["token"]: member["prose"] for member in tokens}
        self._places = {
            token: (class_id, position)
            for class_id, tokens in enumerate(self._classes)
            for position, token in enumerate(tokens)
        }

    def tokens_on(self, page: Page) -> set[int]:
        """Return the tokens of the equivalence classes that are valid on `page`."""
        sequence = [
            self._places[token] for token in page.tokens if token in self._places
        ]
        while (invalid_class_id := self._first_invalid(sequence)) is not None:
            sequence = [entry for entry in sequence if entry[0] != invalid_class_id]
        return {self._classes[class_id][position] for class_id, position in sequence}

    def _first_invalid(self, sequence: Sequence[tuple[int, int]]) -> int | None:
        """Return the id of the first class that violates ordering or nesting, or None.

        An occurrence must contain its class's tokens in order and fall between two consecutive
        tokens of the enclosing occurrence. If two interleave, the less frequent class is invalid.
        """
        expected: list[tuple[int, int]] = []
        for class_id, position in sequence:
            if position:
                if (class_id, position) not in reversed(expected):
                    return class_id
                if (inner_class_id := expected.pop()[0]) != class_id:
                    return max(class_id, inner_class_id)
            if position + 1 < len(self._classes[class_id]):
                expected.append((class_id, position + 1))
        return expected[-1][0] if expected else None

    def main_blocks(self, page: Page) -> list[TextBlock]:
        """Return the blocks in the template's main slot on `page`.

        If the template matches all of the page's content, the host's pages are duplicates and the
        template is uninformative, so fall back to extraction without a template.
        """
        return self._fill(page, self.tokens_on(page)) or self._fill(page, set())

    def _fill(self, page: Page, template_tokens: set[int]) -> list[TextBlock]:
        """Select main blocks by each role's non-template text length (the host mean, if known)."""
        content = page.content()
        template_lengths = page.totals(
            block for block in content if block.token in template_tokens
        )
        variable_lengths = {
            role: max(
                (self._prose[role.token] if role.token in template_tokens else length)
                - template_lengths[role],
                0,
            )
            for role, length in page.totals(content).items()
        }
        variable_blocks = [
            block for block in page.blocks if block.token not in template_tokens
        ]
        slot = _find_main_slot(page.root, variable_lengths)
        candidates = [block for block in content if block.token not in template_tokens]
        total_lengths = page.totals(candidates)
        record_lengths = page.totals(filter(self._is_in_record, candidates))
        body_roles = {
            role
            for role in page.roles
            if total_lengths[role] > 2 * record_lengths[role]
        }
        return _filter_blocks_in_slots(
            page,
            {slot, *_find_sibling_slots(slot, body_roles, bool(template_tokens))},
            variable_blocks,
        )

    def _is_in_record(self, block: TextBlock) -> bool:
        return block.role.in_record or block.role.token in self._records


def _get_content_containers(role: Role) -> list[Role]:
    return [
        child
        for child in role.children
        if child.kind == ElementKind.CONTENT and child.tag in CONTAINERS
        if child.children or child.is_named or child.landmarks
    ]


def _is_whole_article(role: Role) -> bool:
    contains_article = role.landmarks & {"article", "first article"}
    return role.tag == "article" or (role.tag == "main" and not contains_article)


def _find_main_slot(role: Role, variable_lengths: Mapping[Role, float]) -> Role:
    """Descend from `role` while one child container clearly outscores the others."""

    def score(container: Role) -> float:
        return (variable_lengths[container] + 1) * math.prod(
            map(_LANDMARK_WEIGHTS.get, container.landmarks)
        ) - 1

    while not _is_whole_article(role):
        containers = _get_content_containers(role)
        best = max(containers, key=score, default=None)
        runner_up_score = max(
            (score(child) for child in containers if child is not best), default=0
        )
        residual_length = max(
            variable_lengths[role]
            - sum(variable_lengths[child] for child in containers),
            0,
        )
        if (
            best is None
            or score(best)
            <= _MIN_RATIO_TO_RUNNER_UP * runner_up_score
            + _MIN_RATIO_TO_LOOSE_TEXT * residual_length
        ):
            break
        role = best
    return role


def _find_sibling_slots(
    slot: Role, body_roles: set[Role], has_template: bool
) -> Iterator[Role]:
    """Walk up from `slot` to the article boundary, yielding sibling containers in `body_roles`.

    Body text excludes template text, boilerplate and roles that are mostly records. Without a
    template, variable text can't be identified, so the containers must share a headline.
    """
    while (
        slot.parent and slot.tag not in ("main", "article") and slot.landmarks <= {"h1"}
    ):
        containers = _get_content_containers(slot.parent)
        siblings = (child for child in slot.parent.children if child is not slot)
        if has_template or any(
            "h1" in child.landmarks and child in body_roles for child in siblings
        ):
            yield from (
                role for role in containers if role is not slot and role in body_roles
            )
        slot = slot.parent


def _filter_blocks_in_slots(
    page: Page, slots: set[Role], blocks: Sequence[TextBlock]
) -> list[TextBlock]:
    """Return the content in `slots`, plus the headline even if it is in a header or above them."""
    slot_roles = set(slots)
    for role in page.roles:
        if role.parent in slot_roles:
            slot_roles.add(role)
    is_whole_page = any(slot.tag in ("", "html", "body") for slot in slots)
    headline_kind = ElementKind.CONTENT if is_whole_page else ElementKind.HEADER
    selected, preceding_headline = [], []
    for block in blocks:
        role = block.role
        is_menu = role.tag not in _PROSE_TAGS and block.prose < _MIN_PROSE_SHARE * len(
            block.text
        )
        if role in slot_roles:
            if (
                role.kind
                <= (headline_kind if role.tag == "h1" else ElementKind.CONTENT)
                and not is_menu
            ):
                selected.append(block)
        elif (
            role.tag == "h1"
            and role.kind == ElementKind.CONTENT
            and block.prose
            and not selected
        ):
            preceding_headline = [block]
    return (
        selected
        if any(block.role.tag == "h1" for block in selected)
        else preceding_headline + selected
    )
