"""Validates a host's token equivalence classes on a page and extracts text from template slots."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from scoped_retrieval.llm.page_tokens import (
    CLOSE,
    CONTAINER,
    HEADLINE,
    TEXT,
    TokenizedPage,
    token_kind,
)

# Fraction of a page's prose that a main container must exceed, without and with the headline.
MAIN_SHARE, HEADED_SHARE = 2 / 3, 1 / 4


class TokenClass(NamedTuple):
    """A token equivalence class, ranked by page count and then by token count."""

    pages: int
    size: int
    vector: int


class ClassOccurrence(NamedTuple):
    """The ordering and nesting of a token class within one page.

    ``order`` is null if the tokens don't repeat in a consistent order, or if the class overlaps a
    higher-ranked class without nesting. ``main`` lists the class's containers that hold most of the
    page's non-template prose.
    """

    vector: int
    order: list[int] | None
    parent: int | None
    main: list[int]


def find_class_occurrences(
    tokens: Sequence[int],
    prose_lengths: Sequence[int],
    classes: Mapping[int, TokenClass],
) -> list[ClassOccurrence]:
    """Check whether each class that occurs in a page is consistently ordered and properly nested."""
    classified_tokens = [token for token in tokens if token in classes]
    occurrences = defaultdict(list)
    for token in classified_tokens:
        occurrences[classes[token]].append(token)
    orders = {
        token_class: class_tokens[: token_class.size]
        for token_class, class_tokens in occurrences.items()
        if class_tokens
        == class_tokens[: token_class.size] * (len(class_tokens) // token_class.size)
    }

    parents, misnested, stack = {}, set(), []
    for token in classified_tokens:
        if (token_class := classes[token]) not in orders:
            continue
        if token == orders[token_class][0]:
            parents.setdefault(token_class, stack[-1].vector if stack else None)
            stack.append(token_class)
        elif stack[-1] != token_class:
            misnested.update(
                min(token_class, inner)
                for inner in stack[stack.index(token_class) + 1 :]
            )
        if token == orders[token_class][-1]:
            stack.remove(token_class)

    main_containers = find_main_containers(
        tokens, [0 if t in classes else n for t, n in zip(tokens, prose_lengths)]
    )
    return [
        ClassOccurrence(
            token_class.vector,
            None if token_class in misnested else orders.get(token_class),
            parents.get(token_class),
            sorted(main_containers.intersection(class_tokens)),
        )
        for token_class, class_tokens in occurrences.items()
    ]


def find_main_containers(
    tokens: Sequence[int], prose_lengths: Sequence[int]
) -> set[int]:
    """Return the container roles that hold most of the given prose.

    A comment section can be longer than the article. If a smaller container has the headline,
    several other blocks and more than ``HEADED_SHARE`` of the prose, it and its ancestors are
    returned instead.
    """
    prefix_sums = [
        list(accumulate(counts))
        for counts in (
            prose_lengths,
            map(bool, prose_lengths),
            (token_kind(token) == HEADLINE for token in tokens),
        )
    ]
    char_counts, block_counts, headline_counts = counters = (
        Counter(),
        Counter(),
        Counter(),
    )
    for start, end in _iter_element_spans(tokens):
        if token_kind(tokens[start]) == CONTAINER:
            for counter, prefix_sum in zip(counters, prefix_sums):
                counter[tokens[start]] += prefix_sum[end] - prefix_sum[start]
    total_chars = sum(prose_lengths)
    dominant = {
        role for role in char_counts if char_counts[role] > MAIN_SHARE * total_chars
    }
    candidates = (
        role for role in char_counts if char_counts[role] > HEADED_SHARE * total_chars
    )
    with_headline = {
        role for role in candidates if headline_counts[role] and block_counts[role] > 2
    }
    return with_headline if with_headline - dominant else dominant


def extract_main_text(
    page: TokenizedPage,
    template_tokens: Collection[int],
    main_containers: Collection[int],
) -> str:
    """Return the prose in the template slots under the innermost of ``main_containers``.

    If there is no prose there, or no template, fall back to detecting the main containers from the
    page itself. Template text is dropped unless it makes up most of the article, which indicates
    that the article is duplicated across pages.
    """
    tokens, labels, prose_lengths = page
    slot_lengths = [
        0 if token in template_tokens else length
        for token, length in zip(tokens, prose_lengths)
    ]
    blocks = _find_article_blocks(page, main_containers)
    if not any(slot_lengths[block] for block in blocks):
        page_containers = find_main_containers(
            tokens,
            (
                slot_lengths
                if 2 * sum(slot_lengths) > sum(prose_lengths)
                else prose_lengths
            ),
        )
        blocks = _find_article_blocks(page, page_containers) or [
            i for i, length in enumerate(prose_lengths) if length
        ]
    slots = [block for block in blocks if slot_lengths[block]]
    is_duplicate = 2 * sum(prose_lengths[slot] for slot in slots) < sum(
        prose_lengths[block] for block in blocks
    )
    return "\n".join(labels[block] for block in (blocks if is_duplicate else slots))


def _find_article_blocks(
    page: TokenizedPage, main_containers: Collection[int]
) -> list[int]:
    """Return the prose block indices of the innermost main container, expanded to its headline."""
    tokens, labels, prose_lengths = page
    span_ends = dict(_iter_element_spans(tokens))
    innermost = next(
        (start for start in span_ends if tokens[start] in main_containers), None
    )
    if innermost is None:
        return []
    headlines = [
        i
        for i in range(1, span_ends[innermost])
        if prose_lengths[i] and labels[i - 1] == "h1"
    ]
    enclosing = [
        start
        for start in span_ends
        if start <= innermost < span_ends[start]
        and labels[start] not in ("html", "body")
    ]
    article_roots = [start for start in enclosing if labels[start] == "article"]
    article_roots += [
        start for start in enclosing if headlines and start < headlines[-1]
    ]
    role = tokens[article_roots[0] if article_roots else innermost]
    indices = {
        i
        for start in span_ends
        if tokens[start] == role
        for i in range(start, span_ends[start])
    }
    return [
        i
        for i in sorted(indices.union([] if article_roots else headlines[-1:]))
        if prose_lengths[i]
    ]


def _iter_element_spans(tokens: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Yield the start and end token index of each element, children before parents."""
    stack = []
    for i, token in enumerate(tokens):
        if (kind := token_kind(token)) == CLOSE:
            yield stack.pop(), i
        elif kind != TEXT:
            stack.append(i)
