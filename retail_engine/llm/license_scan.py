"""Find licence texts and statements by the longest matches of a text's words with all known wordings.

A suffix automaton over the words of all templates reads a text word by word and knows at each how long the longest
passage is that ends there and stands in some template.  Long matches that follow each other in a text and in a
template are chained to one span, so changed names, dates and single words don't hide a licence.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_engine.llm.executors import share

#: Words are runs of ASCII letters and digits and of everything beyond ASCII; letters are compared in lower case.
WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
#: Shortest match in words that counts towards a span, and most words skipped between two matches of one span.
MATCH_WORDS, GAP_WORDS = 4, 12
#: Least share of a template's words that a span covers.
COVERED = 0.7
FOUND = "n_words long, phrases array<struct<label:string,word:long>>, spans array<struct<license:string,first:long,last:long,covered:double>>"


def words_of(text: bytes) -> list[bytes]:
    """Words of a text in UTF-8."""
    return text.translate(WORD_BYTES).split()


@dataclass
class State:
    """All passages that end at the same places of the templates."""

    length: int = 0  # of the longest one
    link: int = -1  # state of the longest suffix that ends at more places
    step: dict[bytes, int] = field(default_factory=dict)
    places: list[tuple[int, int]] = field(default_factory=list)  # (template, words up to the end)
    phrases: list[tuple[str, int]] = field(default_factory=list)  # (label, words) of phrases that end here


class Wordings:
    """Suffix automaton of all templates and phrases, each a list of words with a label."""

    def __init__(self, templates: list[tuple[str, list[bytes]]], phrases: list[tuple[str, list[bytes]]]) -> None:
        self.states, self.templates = [State()], templates
        for number, (_, words) in enumerate(templates):
            at = 0
            for end, word in enumerate(words, 1):
                at = self._extend(at, word)
                self.states[at].places.append((number, end))
        for _, words in phrases:
            at = 0
            for word in words:
                at = self._extend(at, word)
        for label, words in phrases:
            at = 0
            for word in words:
                at = self.states[at].step[word]
            self.states[at].phrases.append((label, len(words)))
        by_length = sorted(self.states[1:], key=lambda s: s.length)
        for state in by_length:
            state.phrases = state.phrases + self.states[state.link].phrases
        for state in reversed(by_length):
            if self.states[state.link].length >= MATCH_WORDS:
                self.states[state.link].places.extend(state.places)
        self.known = frozenset(self.states[0].step)

    def _extend(self, last: int, word: bytes) -> int:
        """The state of what ``last`` stands for with ``word`` after it."""
        states = self.states
        if (after := states[last].step.get(word)) is not None and states[after].length == states[last].length + 1:
            return after
        if after is not None:
            return self._split(last, word, after)
        states.append(State(states[last].length + 1, 0))
        new, at = len(states) - 1, last
        while at >= 0 and word not in states[at].step:
            states[at].step[word] = new
            at = states[at].link
        if at >= 0:
            after = states[at].step[word]
            states[new].link = after if states[after].length == states[at].length + 1 else self._split(at, word, after)
        return new

    def _split(self, at: int, word: bytes, after: int) -> int:
        """Give the passages of ``after`` that are no longer than ``at`` and ``word`` a state of their own."""
        states = self.states
        states.append(State(states[at].length + 1, states[after].link, dict(states[after].step)))
        states[after].link = new = len(states) - 1
        while at >= 0 and states[at].step.get(word) == after:
            states[at].step[word] = new
            at = states[at].link
        return new

    def scan(self, words: list[bytes]) -> tuple[list[tuple[str, int]], list[tuple[int, int, State]]]:
        """(label, first word) of all phrases, and (words up to its end, length, state) of each longest match."""
        states, known = self.states, self.known
        phrases, matches = [], []
        state, size, before = states[0], 0, -1
        for i in [i for i, word in enumerate(words) if word in known]:
            word = words[i]
            after = state.step.get(word) if i == before + 1 else None
            if after is None:
                if size >= MATCH_WORDS:
                    matches.append((before + 1, size, state))
                if i > before + 1:
                    state, size = states[0], 0
                while (after := state.step.get(word)) is None:
                    state = states[state.link]
                    size = state.length
            state, size, before = states[after], size + 1, i
            for label, length in state.phrases:
                if length <= size:
                    phrases.append((label, i + 1 - length))
        if size >= MATCH_WORDS:
            matches.append((before + 1, size, state))
        return phrases, matches

    def spans(self, matches: list[tuple[int, int, State]]) -> list[tuple[str, int, int, float]]:
        """(label, first word, last word, share of the template) of each licence that chained matches cover."""
        chains: dict[int, list[tuple[int, int, int, int]]] = {}  # by template: end in text, end in template, words covered, first word
        best: dict[str, tuple[str, int, int, float]] = {}
        found = []
        for end, size, state in matches:
            for number, place in state.places:
                label, template = self.templates[number]
                near = [c for c in chains.get(number, ()) if c[0] >= end - size - GAP_WORDS]
                links = [(c[2] + min(size, end - c[0], place - c[1]), -c[3]) for c in near if c[1] < place <= c[1] + size + GAP_WORDS and c[0] < end]
                covered, first = max([*links, (size, size - end)])
                chains[number] = [*near, (end, place, covered, -first)]
                if covered < COVERED * len(template):
                    continue
                span = (label, -first, end - 1, covered / len(template))
                held = best.get(label)
                if held and held[2] < span[1]:
                    found.append(held)
                    held = None
                if not held or (span[3], span[2] - span[1]) > (held[3], held[2] - held[1]):
                    best[label] = span
        return sorted([*found, *best.values()], key=lambda s: (s[1], s[2], s[0]))


@lru_cache(maxsize=2)
def wordings(templates: tuple[tuple[str, str], ...], phrases: tuple[tuple[str, str], ...]) -> Wordings:
    """The automaton of (label, text) templates and phrases."""
    return Wordings(*([(label, words_of(text.encode())) for label, text in texts] for texts in (templates, phrases)))


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]], phrases: list[tuple[str, str]]) -> DataFrame:
    """Add ``licenses`` to ``docs``, replacing a column of that name: what licences each ``text`` states.

    It holds ``n_words``; ``phrases``, each place where a phrase's words stand one after the other, by its first word; and
    ``spans`` from a ``first`` to a ``last`` word that cover most of a template.  Both arguments are (label, text) pairs
    whose number does not depend on the data.  Null and empty texts have no words.
    """
    shared = share(docs, (tuple(templates), tuple(phrases)))

    @F.pandas_udf(f"struct<{', '.join(part.strip().replace(' ', ':', 1) for part in FOUND.split(', '))}>")
    def of_text(texts: pd.Series) -> pd.DataFrame:
        known, rows = wordings(*shared.value), []
        for text in texts:
            words = words_of(text or b"")
            places, matches = known.scan(words)
            spans = [dict(zip(("license", "first", "last", "covered"), span)) for span in known.spans(matches)]
            rows.append((len(words), [{"label": label, "word": word} for label, word in places], spans))
        return pd.DataFrame(rows, columns=["n_words", "phrases", "spans"])

    return docs.withColumn("licenses", of_text.asNondeterministic()(F.col("text").cast("binary")))
