"""Licence scan: where texts quote known licence texts, in whole or in part.

All licence texts are put into one generalised suffix automaton of words. A
document's words run through it once; after each word the automaton knows the
longest passage, ending there, that any licence text contains (the matching
statistics). Passages of some length are lined up with the places in the
licence texts that they come from, and passages that follow each other in both
are chained. A chain that covers enough of a licence text is a find, with small
changes and insertions between its passages.

Only words that occur in licence texts, next to a neighbour they have there,
reach the automaton; they are found for whole batches of texts at once.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuflow.llm.licence_texts import LICENCE_PHRASES, LICENCE_TEXTS
from skuflow.llm.words import BASE, FIRST_BYTES

PHRASE, TEXT = "phrase", "text"
#: Passages of fewer words are too common to count towards a licence text.
LEAST_WORDS = 5
#: Words that may stand between two passages of a chain.
GAP_WORDS = 20
#: Share of a licence text that a find covers.
COVERED = 0.9
SLICE_BYTES = 1 << 22
RESULT = (
    "n_words bigint, score double, "
    "spans array<struct<kind: string, label: string, first_word: bigint, last_word: bigint, covered: double>>"
)

# Words are runs of digits, letters and all characters beyond ASCII, whose
# UTF-8 bytes are all above 127; upper-case ASCII letters count as lower-case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
IN_WORD = np.zeros(256, bool)
IN_WORD[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(0x80, 0x100)]] = True
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def split_words(text: str) -> list[bytes]:
    """Words of one text."""
    return WORD.findall(text.encode().lower())


class Vocabulary:
    """Numbers of known words, looked up for many texts at once by comparing all their bytes."""

    def __init__(self, words: Sequence[bytes]):
        self.longest = max(map(len, words))
        self.columns = -(-self.longest // 8)
        padded = b"".join(w.ljust(8 * self.columns, b"\0") for w in words)
        keys = np.frombuffer(padded, "<u8").reshape(len(words), -1)
        mixed = self._mixed(keys.T)
        self.order = np.argsort(mixed)
        self.mixed, self.keys = mixed[self.order], keys[self.order]

    @staticmethod
    def _mixed(columns: Sequence[np.ndarray]) -> np.ndarray:
        out = np.zeros(len(columns[0]), np.uint64)
        for column in columns:
            out = (out ^ column) * BASE
        return out

    def numbers(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Number of each word of ``data``, -1 for unknown ones."""
        out = np.full(len(starts), -1, np.int32)
        short = np.flatnonzero(lengths <= self.longest)
        padded = np.concatenate([data, np.zeros(8 * self.columns, np.uint8)])
        eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
        start, length = starts[short], lengths[short]
        columns = [
            eight[np.minimum(start + 8 * i, len(data))] & FIRST_BYTES[np.clip(length - 8 * i, 0, 8)]
            for i in range(self.columns)
        ]
        mixed = self._mixed(columns)
        at = np.minimum(np.searchsorted(self.mixed, mixed), len(self.mixed) - 1)
        near = np.flatnonzero(self.mixed[at] == mixed)
        same = np.all([column[near] == self.keys[at[near], i] for i, column in enumerate(columns)], axis=0)
        out[short[near[same]]] = self.order[at[near[same]]]
        return out


def _slices(data: np.ndarray) -> Iterator[slice]:
    """Parts of about ``SLICE_BYTES`` that end between words."""
    first = 0
    while first < len(data):
        end = first + SLICE_BYTES
        while end < len(data) and IN_WORD[data[end]]:
            other = np.flatnonzero(~IN_WORD[data[end : end + SLICE_BYTES]])
            end += int(other[0]) if len(other) else SLICE_BYTES
        yield slice(first, min(end, len(data)))
        first = end


def number_words(data: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all words of the texts in ``data``, and the count of words before each text's start and after the last."""
    numbers, before = [np.zeros(0, np.int32)], np.zeros(len(bounds), np.int64)
    for part in _slices(data):
        own = LOWER[data[part]]
        inside = np.concatenate(([False], IN_WORD[own], [False]))
        new_text = np.zeros(len(own) + 1, bool)
        new_text[bounds[(bounds >= part.start) & (bounds <= part.stop)] - part.start] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | new_text))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | new_text))
        before += np.searchsorted(starts, bounds - part.start)
        numbers.append(vocabulary.numbers(own, starts, ends - starts))
    return np.concatenate(numbers), before


class SuffixAutomaton:
    """All passages of several word sequences, with the places they come from."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        places: dict[int, set[tuple[int, int]]] = defaultdict(set)
        for number, words in enumerate(sequences):
            state = 0
            for i, word in enumerate(words):
                state = self._extended(state, word)
                places[state].add((number, i))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            places[self.link[state]] |= places[state]
        #: For every state, where its passages end: sequence and position of the last word.
        self.places = [places[state] for state in range(len(self.link))]

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _extended(self, last: int, word: int) -> int:
        """State of the sequence that ended in ``last`` with one more word."""
        if word in self.next[last]:
            return self._exact(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._exact(last, word)
        return new

    def _exact(self, state: int, word: int) -> int:
        """State after ``word`` whose longest passage is that of ``state`` and ``word``, split off if need be."""
        after, length = self.next[state][word], self.length[state] + 1
        if self.length[after] == length:
            return after
        split = self._state(length, self.link[after], dict(self.next[after]))
        self.link[after] = split
        while state >= 0 and self.next[state].get(word) == after:
            self.next[state][word] = split
            state = self.link[state]
        return split

    def walk(self, words: Sequence[int]) -> Iterator[tuple[int, int]]:
        """After each word: the state and length of the longest passage that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            after = self.next[state].get(word)
            state, length = (after, length + 1) if after is not None else (0, 0)
            yield state, length


Passage = tuple[int, int, int]  # first word in the document, first word in the licence text, number of words


def best_chains(passages: Sequence[Passage]) -> list[tuple[int, int, int]]:
    """Chains of passages in the same order in both texts: first word, last word, words covered.

    Each passage joins the chain before it that then covers most; chains that
    another passage continues are left out.
    """
    passages = sorted(passages)
    longest = max(words for _, _, words in passages)
    covered, first, continued = [], [], set()
    for i, (at, place, words) in enumerate(passages):
        best, chosen = words, None
        for j in range(i - 1, -1, -1):
            other, other_place, other_words = passages[j]
            if other + longest + GAP_WORDS < at:
                break
            near = other + other_words + GAP_WORDS >= at and other < at and other_place < place
            shared = max(other + other_words - at, other_place + other_words - place, 0)
            if near and shared < words and covered[j] + words - shared > best:
                best, chosen = covered[j] + words - shared, j
        covered.append(best)
        first.append(at if chosen is None else first[chosen])
        continued.add(chosen)
    return [
        (first[i], at + words - 1, covered[i]) for i, (at, _, words) in enumerate(passages) if i not in continued
    ]


class LicenceScanner:
    """Finds licence phrases and licence texts in batches of texts."""

    def __init__(self, texts: Mapping[str, Sequence[str]], phrases: Mapping[str, str]):
        self.labels = [label for label, own in texts.items() for _ in own] + list(phrases.values())
        sequences = [split_words(text) for own in texts.values() for text in own]
        if any(len(words) < LEAST_WORDS for words in sequences):
            raise ValueError(f"a licence text needs at least {LEAST_WORDS} words")
        self.texts = len(sequences)
        sequences += [split_words(phrase) for phrase in phrases]
        if any(len(words) < 2 for words in sequences):
            raise ValueError("a licence phrase needs at least two words")
        self.sizes = [len(words) for words in sequences]
        words = sorted({word for own in sequences for word in own})
        number = {word: i for i, word in enumerate(words)}
        self.vocabulary = Vocabulary(words)
        coded = [[number[word] for word in own] for own in sequences]
        self.automaton = SuffixAutomaton(coded)
        self.pairs = np.unique([a * len(words) + b for own in coded for a, b in zip(own, own[1:])])
        self.phrase_pairs = np.unique([own[0] * len(words) + own[1] for own in coded[self.texts :]] or [-1])
        # Phrases that each state's longest passage ends with.
        self.phrase_ends: list[list[int]] = [[] for _ in self.automaton.link]
        for state in sorted(range(1, len(self.phrase_ends)), key=self.automaton.length.__getitem__):
            length = self.automaton.length[state]
            own = [n for n, i in self.automaton.places[state] if n >= self.texts and i + 1 == self.sizes[n] == length]
            self.phrase_ends[state] = self.phrase_ends[self.automaton.link[state]] + own
        self.text_places = [[p for p in places if p[0] < self.texts] for places in self.automaton.places]

    def _stretches(self, numbers: np.ndarray, before: np.ndarray) -> Iterator[tuple[int, int]]:
        """Runs of words that follow each other in a licence text too and may hold a find: first and last."""
        known = np.flatnonzero((numbers[:-1] >= 0) & (numbers[1:] >= 0))
        pair = numbers[known].astype(np.int64) * len(self.vocabulary.order) + numbers[known + 1]
        last_of_text = before[1:] - 1
        apart = last_of_text[np.minimum(np.searchsorted(last_of_text, known), len(last_of_text) - 1)] == known
        follows = np.isin(pair, self.pairs) & ~apart
        known, named = known[follows], np.isin(pair[follows], self.phrase_pairs)
        if not len(known):
            return
        first = np.flatnonzero(np.diff(known, prepend=-2) != 1)
        size = np.diff(first, append=len(known))
        for i in np.flatnonzero((size + 1 >= LEAST_WORDS) | np.logical_or.reduceat(named, first)):
            yield int(known[first[i]]), int(known[first[i]] + size[i])

    def _passages(self, words: Sequence[int], offset: int) -> Iterator[tuple[int, Passage]]:
        """Longest passages that a stretch shares with each licence text, and the phrases in it, by sequence."""
        automaton = self.automaton
        running: dict[tuple[int, int], list[int]] = {}
        for i, (state, length) in enumerate(automaton.walk(words)):
            named = state if length == automaton.length[state] else automaton.link[state]
            for number in self.phrase_ends[named] if named > 0 else ():
                yield number, (offset + i + 1 - self.sizes[number], 0, self.sizes[number])
            while state > 0 and length >= LEAST_WORDS:
                for number, place in self.text_places[state]:
                    run = running.get((number, i - place))
                    if run and run[1] >= i - 1:
                        run[:] = min(run[0], i - length + 1), i
                    else:
                        if run:
                            yield number, (offset + run[0], run[0] - i + place, run[1] - run[0] + 1)
                        running[number, i - place] = [i - length + 1, i]
                state = automaton.link[state]
                length = automaton.length[state]
        for (number, shift), (start, end) in running.items():
            yield number, (offset + start, start - shift, end - start + 1)

    def scan(self, texts: pa.Array) -> pa.Array:
        """One struct per text, with the fields of ``RESULT``."""
        texts = texts.cast(pa.large_string()).fill_null("")
        _, bounds, data = texts.buffers()
        bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        numbers, before = number_words(data, bounds - bounds[0], self.vocabulary)
        shared: dict[tuple[int, int], list[Passage]] = defaultdict(list)
        for first, last in self._stretches(numbers, before):
            doc = int(np.searchsorted(before, first, "right")) - 1
            for number, passage in self._passages(numbers[first : last + 1].tolist(), first - int(before[doc])):
                shared[doc, number].append(passage)
        score, spans = np.zeros(len(texts)), []
        for (doc, number), passages in shared.items():
            if number >= self.texts:
                found = [(at, at + words - 1, words) for at, _, words in passages]
            else:
                found = best_chains(passages)
            for first, last, words in found:
                share = words / self.sizes[number]
                score[doc] = max(score[doc], share)
                if share >= COVERED:
                    spans.append((doc, first, last, number, share))
        spans.sort()
        doc, first, last, number, share = (np.array(x) for x in zip(*spans)) if spans else np.zeros((5, 0), np.int64)
        fields = [
            pa.array([PHRASE if n >= self.texts else TEXT for n in number], pa.string()),
            pa.array([self.labels[n] for n in number], pa.string()),
            pa.array(first, pa.int64()),
            pa.array(last, pa.int64()),
            pa.array(share, pa.float64()),
        ]
        each = pa.StructArray.from_arrays(fields, ["kind", "label", "first_word", "last_word", "covered"])
        ends = pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)), pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(before)), pa.array(score), pa.ListArray.from_arrays(ends, each)],
            ["n_words", "score", "spans"],
        )


def scan_licences(
    docs: DataFrame,
    texts: Mapping[str, Sequence[str]] = LICENCE_TEXTS,
    phrases: Mapping[str, str] = LICENCE_PHRASES,
) -> DataFrame:
    """Licence texts and phrases in every document of a table with ``doc_id`` and ``text``.

    ``texts`` has the known texts of each licence label, ``phrases`` the label of
    each phrase. Returns ``doc_id``, ``n_words``, ``score`` and ``spans``: the
    places of phrases (``kind`` 'phrase') and of licence texts covered by at least
    ``COVERED`` ('text'), by first word, words counted from 0. ``score`` is the
    largest share of any licence text or phrase found in one place. A missing or
    empty text has no words, no spans and the score 0; repeated rows each get a
    row, and other columns are left out.
    """
    scanner = LicenceScanner(texts, phrases)
    found = F.arrow_udf(scanner.scan, RESULT)
    scanned = docs.select("doc_id", found("text").alias("found"))
    return scanned.select("doc_id", "found.n_words", "found.score", "found.spans")
