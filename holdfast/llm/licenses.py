"""License detection by matching texts against templates with optional and replaceable regions.

Each template compiles to a word-level automaton. Matching ignores case, punctuation and line breaks,
but required words must all appear, in order and with no extra words between them. Tasks locate each
template's longest required phrase (its anchor) by hash and run the automaton only at those positions.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.corpus import map_texts
from holdfast.llm.license_texts import LICENSE_NAMES, TEMPLATES
from holdfast.llm.words import ALPHANUMERIC, WordBatch

MAX_REPLACED_WORDS = 30

_TAG = re.compile(r"<<(.*?)>>", re.DOTALL)
_MATCHES_TYPE = "array<struct<label: string, first_word: long, n_words: long>>"


class Match(NamedTuple):
    """A span that matches a template. Word offsets are zero-based and relative to the text."""

    label: str
    first_word: int
    n_words: int


class Automaton:
    """A nondeterministic finite automaton (NFA) over words, compiled from template markup.

    State ``i`` transitions to ``i + 1`` by consuming step ``i``: a literal word or a replaceable
    region. An optional region adds an epsilon transition that skips its steps.

    Markup:
        ``<<beginOptional>>`` and ``<<endOptional>>`` enclose optional words and can be nested.
        ``<<var;name="..";original="..";match="..">>`` matches up to ``MAX_REPLACED_WORDS``
        words that, joined by single spaces, satisfy the regular expression ``match``.
    """

    def __init__(self, label: str, markup: str):
        self.label = label
        self._steps: list[bytes | re.Pattern] = []
        self._skips: dict[int, list[int]] = defaultdict(list)
        self.anchor: list[bytes] = []
        optional_stack = []
        for index, part in enumerate(_TAG.split(markup)):
            state = len(self._steps)
            if index % 2 == 0:
                phrase = list(WordBatch([part.encode()], ALPHANUMERIC))
                self._steps += phrase
                if not optional_stack and len(phrase) > len(self.anchor):
                    self.anchor, self._anchor_state = phrase, state
            elif part.startswith("beginOptional"):
                optional_stack.append(state)
            elif part == "endOptional" and optional_stack:
                self._skips[state].append(optional_stack[-1])
                self._skips[optional_stack.pop()].append(state)
            elif var_match := re.fullmatch(r'var;.*\bmatch="(.*)"', part, re.DOTALL):
                self._steps.append(re.compile(var_match[1].encode(), re.IGNORECASE))
            else:
                raise ValueError(
                    f"template {label} has a misplaced or unknown tag <<{part}>>"
                )
        if optional_stack or len(self.anchor) < 2:
            raise ValueError(
                f"template {label} must close its regions and fix two words in a row"
            )

    def match(self, words: WordBatch, anchor_pos: int) -> Match | None:
        """Return the longest match whose anchor starts at batch word offset ``anchor_pos``, if any."""
        text_index = words.owners[anchor_pos]
        text_start = int(words.bounds[text_index])
        text_end = int(words.bounds[text_index + 1])
        ends = self._run(words, anchor_pos, text_end, 1)
        starts = self._run(words, anchor_pos, text_start, -1) if ends else None
        return (
            Match(self.label, min(starts) - text_start, max(ends) - min(starts))
            if starts
            else None
        )

    def _run(
        self, words: WordBatch, anchor_pos: int, limit: int, direction: int
    ) -> list[int]:
        """Run the NFA forward (1) or backward (-1) from the anchor and return accepting positions."""
        accept_state, lookback = (len(self._steps), 0) if direction > 0 else (0, 1)
        pending = [(self._anchor_state, anchor_pos)]
        seen = set(pending)
        while pending:
            state, pos = pending.pop()
            if state == accept_state:
                continue
            step = self._steps[state - lookback]
            remaining = abs(limit - pos)
            transitions = {
                (target, pos)
                for target in self._skips.get(state, ())
                if (target - state) * direction > 0
            }
            if isinstance(step, bytes):
                if remaining and words[pos - lookback] == step:
                    transitions.add((state + direction, pos + direction))
            else:
                for size in range(min(remaining, MAX_REPLACED_WORDS) + 1):
                    word_indices = range(*sorted((pos, pos + direction * size)))
                    if step.fullmatch(b" ".join(words[i] for i in word_indices)):
                        transitions.add((state + direction, pos + direction * size))
            pending += transitions - seen
            seen |= transitions
        return [pos for state, pos in seen if state == accept_state]


class TemplateSet:
    """Compiled templates, indexed by the hash of the first two words of their anchor phrases."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        self._by_anchor: dict[int, list[Automaton]] = defaultdict(list)
        for label, markup in templates:
            automaton = Automaton(label, markup)
            key = WordBatch(automaton.anchor[:2], ALPHANUMERIC).gram_hashes(2)[0]
            self._by_anchor[int(key)].append(automaton)
        self._maybe_anchor = np.zeros(2**16, bool)
        self._maybe_anchor[[key % 2**16 for key in self._by_anchor]] = True

    def matches(self, words: WordBatch, bigrams: np.ndarray) -> list[list[Match]]:
        """Return the distinct matches for each text in a batch, sorted by position."""
        matches_by_text: list[set[Match]] = [set() for _ in words.counts]
        for pos, automaton in self._candidates(bigrams):
            if match := automaton.match(words, pos):
                matches_by_text[words.owners[pos]].add(match)
        return [
            sorted(matches, key=lambda match: (match.first_word, match))
            for matches in matches_by_text
        ]

    def _candidates(self, bigrams: np.ndarray) -> Iterator[tuple[int, Automaton]]:
        positions = np.flatnonzero(self._maybe_anchor[bigrams.astype(np.uint16)])
        for pos, key in zip(positions.tolist(), bigrams[positions].tolist()):
            for automaton in self._by_anchor.get(key, ()):
                yield pos, automaton


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    names: Sequence[tuple[str, str]] = LICENSE_NAMES,
) -> DataFrame:
    """Scan each full text for license texts, notices and names in a single pass with no shuffle.

    Words are runs of letters, digits and non-ASCII characters. Returns one row per input row,
    so duplicate rows and null ids are preserved. A null or empty text has no matches.

    Args:
        templates: (label, markup) pairs for license texts and notices; see ``Automaton``.
        names: (label, markup) pairs for bare license names, which are weaker evidence.

    Columns:
        n_words: Word count of the text.
        notices, mentions: All template matches and name matches, respectively; see ``Match``.
        labels: Sorted distinct labels from notices and mentions.
        score: 1 if there is a notice, 0.5 if there are only mentions, otherwise 0.
    """
    matchers = TemplateSet(templates), TemplateSet(names)

    def scan_batch(texts: list[bytes]) -> list:
        words = WordBatch(texts, ALPHANUMERIC)
        bigrams = words.gram_hashes(2)
        return [
            words.counts,
            *(matcher.matches(words, bigrams) for matcher in matchers),
        ]

    matches = map_texts(
        docs,
        scan_batch,
        f"n_words long, notices {_MATCHES_TYPE}, mentions {_MATCHES_TYPE}",
    )
    score = (
        F.when(F.size("notices") > 0, 1.0)
        .when(F.size("mentions") > 0, 0.5)
        .otherwise(0.0)
    )
    return matches.withColumns(
        {"labels": distinct_labels(F.concat("notices", "mentions")), "score": score}
    )


def distinct_labels(matches: Column) -> Column:
    """Return the sorted distinct labels from an array of matches."""
    return F.sort_array(F.array_distinct(matches["label"]))
