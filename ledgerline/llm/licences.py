"""Find licence notices with a suffix automaton over the words of licence templates.

The automaton gives, at each word of a file, the longest run of words ending
there that some template contains. Runs long enough to mean something are
chained in the order of a template; a template mostly covered names its licence,
if the words that tell it from similar licences are there.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark.sql import DataFrame

from ledgerline.llm.tables import with_text_columns
from ledgerline.llm.text import ALNUM_WORD, Block, HashIndex, hash_spans, hash_words

#: Phrases that name a licence by themselves.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Short notices and headers of common licences, and the phrases without which a notice is another licence's.
TEMPLATES = [
    ("mit", "released under the mit license", ["mit"]),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
            "to deal in the software without restriction", []),
    ("apache-2", "licensed under the apache license version 2 0", ["apache", "version 2"]),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at", []),
    ("gpl-3", "licensed under the gnu general public license version 3", ["gnu general", "version 3"]),
    ("gpl-3", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software "
              "foundation either version 3 of the license or at your option any later version", ["gnu general", "version 3"]),
    ("gpl-2", "licensed under the gnu general public license version 2", ["gnu general", "version 2"]),
    ("gpl-2", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software "
              "foundation either version 2 of the license or at your option any later version", ["gnu general", "version 2"]),
    ("lgpl", "under the terms of the gnu lesser general public license", ["lesser"]),
    ("lgpl", "licensed under the gnu lesser general public license", ["lesser"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
            "conditions are met", []),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", ["mozilla", "v 2"]),
    ("cc-by-nc", "licensed under cc by nc 4 0", ["nc"]),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license", ["noncommercial"]),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", ["attribution 4"]),
]
#: Shortest run that counts towards a template, words between two chained runs at most, and the share that names a licence.
LEAST_RUN, LONGEST_GAP, NAMED_FROM = 3, 8, 0.8


class Automaton:
    """Suffix automaton of several word sequences, with the places where each state's words end."""

    def __init__(self, sequences: list[list[int]]):
        self.next, self.link, self.length, self.ends = [{}], [-1], [0], [set()]
        for k, sequence in enumerate(sequences):
            last = 0
            for i, word in enumerate(sequence):
                last = self._extend(last, word)
                self.ends[last].add((k, i + 1))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]

    def _state(self, length: int, moves: dict, link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.next) - 1

    def _part(self, at: int, word: int, target: int) -> int:
        """The state for the shorter of the target's words, apart from the longer ones."""
        if self.length[target] == self.length[at] + 1:
            return target
        twin = self._state(self.length[at] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = twin
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = twin
            at = self.link[at]
        return twin

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._part(last, word, self.next[last][word])
        new, at = self._state(self.length[last] + 1, {}, 0), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._part(at, word, self.next[at][word])
        return new

    def matches(self, words: list[int]) -> list[tuple[int, int]]:
        """At each word: the state and the length of the longest run that ends there."""
        out, state, length = [], 0, 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            out.append((state, length))
        return out


class _Scanner:
    """The automaton of all phrases and templates, and which of their words follow one another."""

    def __init__(self):
        texts = [*PHRASES, *(t for _, t, _ in TEMPLATES)]
        vocabulary = sorted({w for t in texts for w in t.split()})
        keys = hash_words([w.encode() for w in vocabulary])
        order = np.argsort(keys)
        self.index = HashIndex(keys[order])
        number = {vocabulary[i]: k for k, i in enumerate(order)}
        sequences = [[number[w] for w in t.split()] for t in texts]
        self.automaton, self.sizes = Automaton(sequences), [len(s) for s in sequences]
        self.needed = [[] for _ in PHRASES]
        for _, text, phrases in TEMPLATES:
            before = [f" {text} ".index(f" {p} ") for p in phrases]
            self.needed.append([(n := text[:at].count(" "), n + len(p.split())) for at, p in zip(before, phrases, strict=True)])
        self.follows = np.zeros((len(vocabulary) + 1,) * 2, bool)  # the last row and column: any other word
        for s in sequences:
            self.follows[s[:-1], s[1:]] = True

    def whole(self, state: int, length: int) -> set[int]:
        """Phrases that end a run: those whole in the run, or in one of its suffixes."""
        found = set()
        while state > 0:
            found |= {k for k, end in self.automaton.ends[state] if k < len(PHRASES) and end == self.sizes[k] <= length}
            state = self.automaton.link[state]
            length = self.automaton.length[state]
        return found

    def runs(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word numbers, words before each text, and stretches in which every pair of words occurs in a template."""
        start, end, bounds = block.words(ALNUM_WORD)
        word = self.index.find(hash_spans(block.data, start, end))
        pair = np.zeros(len(word) + 1, bool)
        pair[1:-1] = self.follows[word[:-1], word[1:]]
        pair[bounds] = False
        edge = np.diff(np.concatenate([pair, [False]]).astype(np.int8))
        first, stop = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) + 1
        long = stop - first >= LEAST_RUN
        return word, bounds, first[long], stop[long]


@cache
def _scanner() -> _Scanner:
    return _Scanner()


def _chain(runs: list[tuple[int, int, int]], needed: list[tuple[int, int]], least: float) -> tuple[int, list[tuple[int, int, int]]]:
    """Most template words that runs (place in the text, in the template, length) cover in order, and all chains that name a licence.

    Such a chain covers ``least`` words and has each needed stretch of the
    template within one run. It is given as its first and last word in the text
    and the words covered; of chains that overlap, the one that covers most.
    """
    best: list[tuple[int, int, int]] = []  # words covered, needed stretches found (as bits), first word
    chains: list[tuple[int, int, int]] = []
    runs.sort()
    for i, (text, template, length) in enumerate(runs):
        own = sum(1 << k for k, (a, b) in enumerate(needed) if template <= a and b <= template + length)
        before = [
            (length + best[j][0] - max(0, runs[j][1] + runs[j][2] - template), own | best[j][1], best[j][2])
            for j in range(max(0, i - 50), i)
            if runs[j][1] < template and runs[j][0] < text and text - runs[j][0] - runs[j][2] <= LONGEST_GAP
        ]
        best.append(max([(length, own, text), *before]))
        covered, found, first = best[-1]
        if covered >= least and found == (1 << len(needed)) - 1:
            if not chains or first > chains[-1][1]:
                chains.append((first, text + length - 1, covered))
            elif covered > chains[-1][2]:
                chains[-1] = (first, text + length - 1, covered)
    return max((c for c, _, _ in best), default=0), chains


def _scan(block: Block) -> dict:
    scanner, n = _scanner(), len(block)
    automaton, phrases = scanner.automaton, list(PHRASES.values())
    word, bounds, first, stop = scanner.runs(block.lowered())
    places: list[list[int]] = [[] for _ in range(n)]
    named: list[set] = [set() for _ in range(n)]
    runs: list[dict] = [{} for _ in range(n)]
    for a, b, doc in zip(first, stop, np.searchsorted(bounds, first, "right") - 1, strict=True):
        found = automaton.matches(word[a:b].tolist())
        for i, (state, length) in enumerate(found):
            at = int(a - bounds[doc]) + i + 1  # words of the text up to here
            for k in scanner.whole(state, length):
                places[doc].append(at - scanner.sizes[k])
                named[doc].add(phrases[k])
            if length >= LEAST_RUN and (i + 1 == len(found) or found[i + 1][1] <= length):
                for k, end in automaton.ends[state]:
                    if k >= len(phrases):
                        runs[doc].setdefault(k, []).append((at - length, end - length, length))
    share, spans = np.zeros(n), [[] for _ in range(n)]
    for i, own in enumerate(runs):
        for k, r in own.items():
            most, chains = _chain(r, scanner.needed[k], NAMED_FROM * scanner.sizes[k])
            share[i] = max(share[i], most / scanner.sizes[k])
            spans[i] += [(a, b, TEMPLATES[k - len(phrases)][0], covered / scanner.sizes[k]) for a, b, covered in chains]
    labels = [named[i] | {licence for _, _, licence, _ in spans[i]} for i in range(n)]
    return {
        "n_words": np.diff(bounds),
        "n_base": [len(p) for p in places],
        "first_word": [min(p, default=None) for p in places],
        "last_word": [max(p, default=None) for p in places],
        "base_labels": [",".join(sorted(x)) for x in named],
        "labels": [",".join(sorted(x)) for x in labels],
        "score": [min(1.0, max(s, float(bool(named[i])))) for i, s in enumerate(share)],
        "spans": [[dict(zip(("first_word", "last_word", "licence", "share"), s, strict=True)) for s in sorted(own)] for own in spans],
    }


def scan_licences(docs: DataFrame, carry: list[str], text: str = "text") -> DataFrame:
    """Licence phrases and templates in every whole text, in any case and punctuation.

    ``n_base``, ``first_word`` and ``last_word`` tell how often and where (words
    from 0) the phrases stand; ``labels`` adds the licences of covered
    templates, and ``spans`` tells where in the text each of those stands and what
    share of it; ``score`` is the largest covered share. No licence: empty labels.
    """
    fields = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    fields += "spans array<struct<first_word: long, last_word: long, licence: string, share: double>>"
    return with_text_columns(docs, _scan, fields, carry, text)
