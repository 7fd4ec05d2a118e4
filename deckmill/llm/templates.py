"""Compile text templates with optional and replaceable regions into word-level automata.

Templates use SPDX licence template markup:

    <<beginOptional>>may be left out<<endOptional>>
    <<var;name="holder";original="the authors";match=".+">>

All other text is mandatory. Matching ignores ASCII case, punctuation and whitespace. A replaceable
region captures words that, lowercased and joined by spaces, fully match its `match` regex. There is
no other limit on its length. Regions are non-greedy: each ends at the first position where the rest
of the template matches, so it does not extend into a second copy of the text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

_TAG_PATTERN = re.compile(r'<<(beginOptional|endOptional|var)((?:;\s*\w+="[^"]*")*)>>')
_ATTRIBUTE_PATTERN = re.compile(r'(\w+)="([^"]*)"')
# Translation table that lowercases A-Z and maps non-alphanumeric ASCII to spaces.
_WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def split_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text on non-alphanumeric ASCII characters, lowercasing A-Z."""
    return text.translate(_WORD_BYTES).split()


@dataclass(frozen=True)
class Skip:
    """The start of an optional region: either enter the region or jump past it to state `to`."""

    to: int


@dataclass(frozen=True)
class Replaceable:
    name: str
    pattern: re.Pattern


@dataclass(frozen=True)
class Match:
    """A matched word range `[start, stop)` and the values captured by its replaceable regions."""

    start: int
    stop: int
    values: tuple[tuple[str, str], ...]


@dataclass(frozen=True)
class TemplateAutomaton:
    """A nondeterministic automaton with a linear state sequence that accepts after the last state.

    Each state is a literal word, a `Skip` or a `Replaceable`.
    """

    states: tuple[bytes | Skip | Replaceable, ...]
    mandatory: tuple[bytes, ...]
    openers: frozenset[bytes]

    @classmethod
    def compile(cls, markup: str) -> TemplateAutomaton:
        """Compile template markup. Raise ValueError for unbalanced regions or no mandatory word."""
        states = []
        mandatory = []
        start_words = set()
        open_regions = []
        parts = [*_TAG_PATTERN.split(markup), None, None]
        for literal, tag, raw_attributes in zip(parts[::3], parts[1::3], parts[2::3]):
            for word in split_words(literal.encode()):
                states.append(word)
                if not mandatory:
                    start_words.add(word)
                if not open_regions:
                    mandatory.append(word)
            if tag == "var":
                attributes = dict(_ATTRIBUTE_PATTERN.findall(raw_attributes))
                pattern = re.compile(attributes.get("match", ".+"), re.IGNORECASE)
                states.append(Replaceable(attributes.get("name", ""), pattern))
            elif tag == "beginOptional":
                open_regions.append(len(states))
                states.append(None)
            elif tag == "endOptional":
                if not open_regions:
                    raise ValueError("an optional region ends that never began")
                states[open_regions.pop()] = Skip(len(states))
        if open_regions or not mandatory:
            raise ValueError(
                "a template must close its optional regions and have a mandatory word"
            )
        return cls(tuple(states), tuple(mandatory), frozenset(start_words))

    def search(self, words: Sequence[bytes]) -> Iterator[Match]:
        """Yield every match in `words` that is not contained in a longer match.

        A match starts and ends with a literal template word, and its replaceable regions never
        overlap the previous match.
        """
        matcher, prev_stop = _Matcher(self, words), 0
        for start in [pos for pos, word in enumerate(words) if word in self.openers]:
            match = _longest(
                *(matcher.rest(state_idx, start) for state_idx in self._first_words)
            )
            if not match or match.stop <= prev_stop:
                continue
            if all(
                begin >= prev_stop or begin == end for _, begin, end in match.regions
            ):
                prev_stop = match.stop
                values = (
                    (name, matcher.text(begin, end))
                    for name, begin, end in match.regions
                )
                yield Match(start, match.stop, tuple(values))

    @cached_property
    def _first_words(self) -> list[int]:
        """Indices of the states that can consume the first word of a match."""
        reachable, start_states = {0}, []
        for idx, state in enumerate(self.states):
            if idx in reachable and isinstance(state, bytes):
                start_states.append(idx)
            elif idx in reachable:
                reachable |= (
                    {idx + 1, state.to} if isinstance(state, Skip) else {idx + 1}
                )
        return start_states

    def needs_a_word(self, state_idx: int) -> bool:
        """Return whether a mandatory word remains at or after the given state."""
        while state_idx < len(self.states) and not isinstance(
            state := self.states[state_idx], bytes
        ):
            state_idx = state.to if isinstance(state, Skip) else state_idx + 1
        return state_idx < len(self.states)


@dataclass(frozen=True)
class _Match:
    """The end position of a match and the (name, begin, end) of each captured region."""

    stop: int
    regions: tuple[tuple[str, int, int], ...] = ()


def _longest(*matches: _Match | None) -> _Match | None:
    return max(filter(None, matches), key=lambda match: match.stop, default=None)


class _Matcher:
    """Runs an automaton over one text, caching the candidate end positions of each region."""

    def __init__(self, automaton: TemplateAutomaton, words: Sequence[bytes]):
        self._automaton, self._words = automaton, words
        self._ends: dict[int, list[tuple[int, _Match]]] = {}

    def rest(self, state_idx: int, pos: int) -> _Match | None:
        """Match the rest of the template from the given state and word position, or return None."""
        states = self._automaton.states
        words = self._words
        while state_idx < len(states) and isinstance(states[state_idx], bytes):
            if pos == len(words) or words[pos] != states[state_idx]:
                return None
            state_idx, pos = state_idx + 1, pos + 1
        if state_idx == len(states):
            return _Match(pos)
        if isinstance(state := states[state_idx], Skip):
            return _longest(self.rest(state_idx + 1, pos), self.rest(state.to, pos))
        without_region = (
            None
            if self._automaton.needs_a_word(state_idx)
            else self.rest(state_idx + 1, pos)
        )
        return _longest(self._through_region(state_idx, pos), without_region)

    def text(self, begin: int, end: int) -> str:
        joined, offsets = self._joined
        return joined[offsets[begin] : offsets[end] - 1] if begin < end else ""

    @cached_property
    def _joined(self) -> tuple[str, list[int]]:
        words = [word.decode() for word in self._words]
        return " ".join(words), list(
            accumulate((len(word) + 1 for word in words), initial=0)
        )

    def _through_region(self, state_idx: int, pos: int) -> _Match | None:
        if state_idx not in self._ends:
            suffixes = (
                (end, self.rest(state_idx + 1, end)) for end in range(len(self._words))
            )
            self._ends[state_idx] = [
                (end, match) for end, match in suffixes if match and match.stop > end
            ]
        region = self._automaton.states[state_idx]
        ends = self._ends[state_idx]
        for i in range(bisect_left(ends, (pos,)), len(ends)):
            end, match = ends[i]
            if region.pattern.fullmatch(self.text(pos, end)):
                return _Match(match.stop, ((region.name, pos, end), *match.regions))
        return None
