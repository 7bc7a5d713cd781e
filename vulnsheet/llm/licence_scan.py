"""Search for licence wording in texts with a suffix automaton."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from vulnsheet.llm.licences import PHRASES, TEMPLATES
from vulnsheet.llm.words import folded_words

FOUND = """struct<n_words: long, n_phrases: long, first_word: long, last_word: long, phrase_labels: array<string>,
labels: array<string>, score: double, spans: array<struct<label: string, first_word: long, last_word: long, coverage: double>>>"""
SPAN = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("coverage", pa.float64())])
FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()), ("n_phrases", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("phrase_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64()), ("spans", pa.list_(SPAN)),
])


class Template:
    """Words of a notice, where each of them stands, and the runs of words that must be unbroken.

    These runs are written in double brackets: ``"under the [[GNU General Public License]]"``.
    """

    def __init__(self, label: str, text: str):
        self.label = label
        self.words: list[bytes] = []
        self.keys: list[tuple[int, int]] = []
        for number, part in enumerate(re.split(r"\[\[(.*?)\]\]", text, flags=re.DOTALL)):
            first = len(self.words)
            self.words += folded_words(part.encode())
            if number % 2 and len(self.words) > first:
                self.keys.append((first, len(self.words) - 1))
        self.places: dict[bytes, list[int]] = {}
        for place, word in enumerate(self.words):
            self.places.setdefault(word, []).append(place)

    def matches(self, words: list[bytes], first: int, last: int) -> Iterator[tuple[int, int, list[int]]]:
        """Longest runs that the words from ``first`` to ``last`` of a text share with the template:
        end in the text, length, and ends in the template."""
        before: dict[int, int] = {}
        longest = 0
        for at in range(first, last + 2):
            places = self.places.get(words[at], ()) if at <= last else ()
            here = {p: before.get(p - 1, 0) + 1 for p in places}
            length = max(here.values(), default=0)
            if longest and length <= longest:
                yield at - 1, longest, [p for p, n in before.items() if n == longest]
            before, longest = here, length


class LicenceAutomaton:
    """Generalised suffix automaton of the words of all templates and phrases.

    A state stands for the runs of template words that end at the same places. Streaming a text
    through it gives, at every word, the longest run ending there that some template contains (the
    matching statistics). Stretches of a text with long matches and small gaps are compared with
    each template that could cover enough of them: matches that follow each other in the template
    are chained into one span. A span counts if it covers a large enough share of the template and
    has the words that tell the licence from its siblings. Where spans of different labels overlap,
    the one that covers most words wins.
    """

    def __init__(self, templates: dict[str, list[str]], phrases: dict[str, str], min_match: int = 3, max_gap: int = 8, min_coverage: float = 0.75):
        self.min_match, self.max_gap, self.min_coverage = min_match, max_gap, min_coverage
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.templates = [t for label, texts in templates.items() for text in texts if (t := Template(label, text)).words]
        self.phrases = [(label, folded_words(p.encode())) for p, label in phrases.items()]
        for words in [t.words for t in self.templates] + [words for _, words in self.phrases]:
            last = 0
            for word in words:
                last = self._extend(last, word)
        ends = {}
        for number, (_, words) in enumerate(self.phrases):
            state = 0
            for word in words:
                state = self.next[state][word]
            ends.setdefault(state, []).append((len(words), number))
        self.phrase_ends: dict[int, list[tuple[int, int]]] = {}
        for state in range(len(self.next)):
            up, found = state, []
            while up > 0:
                found += ends.get(up, [])
                up = self.link[up]
            if found:
                self.phrase_ends[state] = found

    def _extend(self, last: int, word: bytes) -> int:
        """Add a word after the state ``last`` and return the state of the longer run."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _state(self, arcs: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(arcs)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, last: int, word: bytes, known: int) -> int:
        """Give the shorter runs of ``known``, those reached through ``last``, a state of their own."""
        twin = self._state(dict(self.next[known]), self.link[known], self.length[last] + 1)
        self.link[known] = twin
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = twin
            last = self.link[last]
        return twin

    def scan(self, text: bytes) -> dict:
        """Phrases and template spans of one text."""
        words = folded_words(text)
        found: list[tuple[int, int, str]] = []
        matches: list[tuple[int, int]] = []
        arcs, link, length, phrase_ends = self.next, self.link, self.length, self.phrase_ends
        state = size = 0
        for at, word in enumerate(words):
            target = arcs[state].get(word)
            if target is None:
                if size >= self.min_match:
                    matches.append((at - 1, size))
                while target is None and state:
                    state = link[state]
                    size = length[state]
                    target = arcs[state].get(word)
                if target is None:
                    size = 0
                    continue
            state, size = target, size + 1
            if state in phrase_ends:
                for n, number in phrase_ends[state]:
                    if n <= size:
                        found.append((at - n + 1, at, self.phrases[number][0]))
        if size >= self.min_match:
            matches.append((len(words) - 1, size))
        spans, best = self._spans(words, matches)
        starts = [first for first, _, _ in found]
        named = {label for _, _, label in found}
        return {
            "n_words": len(words), "n_phrases": len(starts), "first_word": min(starts, default=None), "last_word": max(starts, default=None),
            "phrase_labels": sorted(named), "labels": sorted(named | {s["label"] for s in spans}),
            "score": 1.0 if starts else best, "spans": spans,
        }

    def _stretches(self, matches: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
        """First and last word of each stretch of matches (end, length) with small gaps, and its number of matched words."""
        first = last = covered = None
        for end, size in matches:
            if last is not None and end - size - last <= self.max_gap:
                covered += min(size, end - last)
            else:
                if last is not None:
                    yield first, last, covered
                first, covered = end - size + 1, size
            last = end
        if last is not None:
            yield first, last, covered

    def _spans(self, words: list[bytes], matches: list[tuple[int, int]]) -> tuple[list[dict], float]:
        """Spans of the licences in a text, in text order; also the best coverage of any template."""
        found: list[tuple[int, float, int, int, str]] = []
        best = 0.0
        for first, last, matched in self._stretches(matches):
            for template in self.templates:
                most = min(1.0, matched / len(template.words))
                if most < self.min_coverage and most <= best:
                    continue
                for start, end, covered, complete in self._chains(template, words, first, last):
                    share = covered / len(template.words)
                    best = max(best, share)
                    if complete and share >= self.min_coverage:
                        found.append((covered, share, start, end, template.label))
        spans: list[dict] = []
        for _, share, start, end, label in sorted(found, key=lambda x: (-x[0], -x[1], x[2:])):
            if all(s["label"] == label or end < s["first_word"] or s["last_word"] < start for s in spans):
                spans.append({"label": label, "first_word": start, "last_word": end, "coverage": share})
        return sorted(spans, key=lambda s: (s["first_word"], s["last_word"], s["label"])), best

    def _chains(self, template: Template, words: list[bytes], first: int, last: int) -> Iterator[tuple[int, int, int, bool]]:
        """Chains of matches with one template: first and last word in the text, number of words
        covered, and whether all runs that must be unbroken are among them."""
        start = stop = place = covered = None
        keys: set[tuple[int, int]] = set()
        for end, size, places in template.matches(words, first, last):
            if size < self.min_match:
                continue
            after = [p for p in places if place is not None and p > place]
            if after and end - size - stop <= self.max_gap:
                covered += min(size, min(after) - place, end - stop)
                place = min(after)
            else:
                if place is not None:
                    yield start, stop, covered, len(keys) == len(template.keys)
                start, place, covered, keys = end - size + 1, min(places), size, set()
            stop = end
            keys |= {k for k in template.keys if place - size < k[0] and k[1] <= place}
        if place is not None:
            yield start, stop, covered, len(keys) == len(template.keys)


def licence_scan(text: Column, templates: dict[str, list[str]] | None = None, phrases: dict[str, str] | None = None, **options) -> Column:
    """Licence wording in a text: a struct of ``n_words``; ``n_phrases``, ``first_word`` and
    ``last_word`` (places where the words of a phrase stand, from 0; null without any);
    ``phrase_labels``; ``labels`` (of all phrases and template spans, so a notice of CC BY-NC-SA also has the
    label of the phrase "CC BY-NC" in it); ``score`` (1 with a phrase, else
    the largest share of a template found in one place) and ``spans``.

    Null texts have no words. Options are those of ``LicenceAutomaton``.
    """
    built: list[LicenceAutomaton] = []

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        if not built:
            built.append(LicenceAutomaton(TEMPLATES if templates is None else templates, PHRASES if phrases is None else phrases, **options))
        return pa.array([built[0].scan(t.as_py()) for t in texts], FOUND_ARROW)

    return scan(F.coalesce(text.cast("binary"), F.lit(b"")))
