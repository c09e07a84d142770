"""Licence scan: an index of rare licence words by position, with key phrases to confirm."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from suara.llm.frames import with_text_columns
from suara.llm.words import plain_words

#: Phrases that name a licence outright, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Label: passages by which the licence is known, each with a key phrase that must stand in it.
#: The passages are the licences' own published wording, or that of their usual notices.
TEMPLATES = {
    "mit": [
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the Software), to deal in the Software without restriction",
            "deal in the software without restriction",
        ),
        (
            "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, "
            "WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE",
            "shall the authors or copyright holders be liable for any claim",
        ),
    ],
    "apache-2": [
        (
            "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
            "http://www.apache.org/licenses/LICENSE-2.0",
            "apache org licenses license 2 0",
        ),
        (
            "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, "
            "irrevocable copyright license to reproduce, prepare Derivative Works of, publicly display",
            "irrevocable copyright license to reproduce prepare derivative works of",
        ),
    ],
    "bsd": [
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",
            "redistribution and use in source and binary forms",
        ),
    ],
    "isc": [
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
            "for any purpose with or without fee",
        ),
    ],
    "gpl": [
        ("licensed under the GNU General Public License", "licensed under the gnu general public license"),
        (
            "you can redistribute it and/or modify it under the terms of the GNU General Public License",
            "under the terms of the gnu general public license",
        ),
        (
            "The GNU General Public License is a free, copyleft license for software and other kinds of works",
            "the gnu general public license is a free copyleft license",
        ),
        (
            "the GNU General Public License is intended to guarantee your freedom to share and change",
            "the gnu general public license is intended to guarantee your freedom",
        ),
    ],
    "lgpl": [
        ("licensed under the GNU Lesser General Public License", "licensed under the gnu lesser general public license"),
        (
            "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
            "under the terms of the gnu lesser general public license",
        ),
        (
            "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3",
            "this version of the gnu lesser general public license incorporates",
        ),
        (
            "you can redistribute it and/or modify it under the terms of the GNU Library General Public License",
            "under the terms of the gnu library general public license",
        ),
    ],
    "agpl": [
        ("licensed under the GNU Affero General Public License", "licensed under the gnu affero general public license"),
        (
            "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
            "under the terms of the gnu affero general public license",
        ),
        (
            "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works",
            "the gnu affero general public license is a free copyleft license",
        ),
    ],
    "gfdl": [
        (
            "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
            "Documentation License",
            "under the terms of the gnu free documentation license",
        ),
    ],
    "mpl-2": [
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
            "subject to the terms of the mozilla public license",
        ),
    ],
    "mpl-1.1": [
        (
            "The contents of this file are subject to the Mozilla Public License Version 1.1",
            "subject to the mozilla public license version 1 1",
        ),
    ],
    "artistic": [
        (
            "The intent of this document is to state the conditions under which a Package may be copied, such that the "
            "Copyright Holder maintains some semblance of artistic control over the development of the package",
            "some semblance of artistic control",
        ),
    ],
    "unlicense": [
        (
            "This is free and unencumbered software released into the public domain",
            "free and unencumbered software",
        ),
    ],
    "cc0": [
        (
            "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and "
            "surrenders all of Affirmer's Copyright and Related Rights",
            "irrevocably and unconditionally waives abandons and surrenders",
        ),
        ("has waived all copyright and related rights under CC0 1.0 Universal", "cc0 1 0 universal"),
    ],
    "cc-by": [
        (
            "licensed under a Creative Commons Attribution 4.0 International License",
            "under a creative commons attribution 4 0 international license",
        ),
        ("licensed under the Creative Commons Attribution 4.0 License", "creative commons attribution 4 0 license"),
    ],
    "cc-by-sa": [
        (
            "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
            "creative commons attribution sharealike",
        ),
    ],
    "cc-by-nc": [
        (
            "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
            "creative commons attribution noncommercial 4",
        ),
        (
            "licensed under a Creative Commons Attribution-NonCommercial License",
            "creative commons attribution noncommercial license",
        ),
    ],
    "all-rights-reserved": [("All rights reserved", "all rights reserved")],
}

#: Short names after "SPDX-License-Identifier:", without their version where every version counts.
SPDX = {
    "MIT": "mit", "Apache-2.0": "apache-2", "BSD": "bsd", "ISC": "isc", "GPL": "gpl", "LGPL": "lgpl", "AGPL": "agpl",
    "GFDL": "gfdl", "MPL-2.0": "mpl-2", "Artistic": "artistic", "Unlicense": "unlicense", "CC0": "cc0",
    "CC-BY-4.0": "cc-by", "CC-BY-SA": "cc-by-sa", "CC-BY-NC": "cc-by-nc",
}
for name, label in SPDX.items():
    TEMPLATES[label].append((f"SPDX-License-Identifier: {name}",) * 2)

#: Says that no licence is granted, so it counts only where none is found.
RESERVED = "all-rights-reserved"
#: Rare words by which a passage is looked up; short ones have half as many as words.
RARE_WORDS = 8
#: Share of a passage's rare words that must line up.
MIN_MATCH = 0.6
#: Words by which a notice may be stretched or shortened and still line up.
SLACK = 3
ADDED = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
)


class LicenseIndex:
    """Postings of each passage's rare words by their place in it.

    A word's inverse document frequency counts the passages that hold it. The highest ones of
    each passage are its rare words; among equals those are taken that have more letters, as
    they are rarer in other texts too.
    """

    def __init__(self, templates: Mapping[str, Sequence[tuple[str, str]]], phrases: Mapping[str, str]):
        passages = [(label, plain_words(text), plain_words(key)) for label, own in templates.items() for text, key in own]
        holding = Counter(w for _, words, _ in passages for w in set(words))
        self.labels = [label for label, _, _ in passages]
        self.keys = [key for _, _, key in passages]
        self.length = [len(words) for _, words, _ in passages]
        self.rare: list[int] = []
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, words, _) in enumerate(passages):
            idf = [math.log(len(passages) / holding[w]) for w in words]
            places = sorted(range(len(words)), key=lambda i: (-idf[i], -len(words[i]), i))
            places = places[: min(RARE_WORDS, max(2, len(words) // 2))]
            self.rare.append(len(places))
            for i in places:
                self.postings[words[i]].append((number, i))
        self.phrases = [(plain_words(p), label) for p, label in phrases.items()]
        self.known = set(self.postings).union(p[0] for p, _ in self.phrases)

    def base_places(self, words: list[bytes], places: list[int]) -> list[tuple[int, str]]:
        """Each start of a phrase among ``places``, with the phrase's label."""
        return [(i, label) for i in places for p, label in self.phrases if words[i] == p[0] and words[i : i + len(p)] == p]

    def aligned(self, words: list[bytes], places: list[int]) -> dict[str, float]:
        """Labels of passages whose rare words line up around their key phrase, with the share that do."""
        starts: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for i in places:
            for number, offset in self.postings.get(words[i], ()):
                starts[number].append((i - offset, offset))
        found: dict[str, float] = {}
        for number, votes in starts.items():
            label = self.labels[number]
            if len({offset for _, offset in votes}) < MIN_MATCH * self.rare[number]:
                continue
            votes.sort()
            low, inside = 0, Counter()
            for start, offset in votes:
                inside[offset] += 1
                while votes[low][0] < start - SLACK:
                    inside[votes[low][1]] -= 1
                    low += 1
                share = sum(n > 0 for n in inside.values()) / self.rare[number]
                if share >= MIN_MATCH and share > found.get(label, 0) and self._confirmed(number, words, start):
                    found[label] = share
        return found

    def _confirmed(self, number: int, words: list[bytes], start: int) -> bool:
        key = self.keys[number]
        region = range(max(0, start - 2 * SLACK), start + self.length[number] + SLACK)
        return any(words[i : i + len(key)] == key for i in region)


def scan_licenses(
    docs: DataFrame,
    text_col: str = "text",
    keep: list[str] | None = None,
    templates: Mapping[str, Sequence[tuple[str, str]]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Add the licences that each whole text names or quotes.

    ``n_base`` counts the places where a phrase's words stand in a row, ``first_word`` and
    ``last_word`` are the smallest and largest of them (words from 0; null if none).
    ``base_labels`` are those phrases' labels; ``labels`` adds the licences of which a passage is
    found by its rare words. A licence that another one's text merely names does not count,
    and reserved rights do only where no licence is found. Both are distinct, sorted and
    joined by commas, and empty for a text without licences, an empty or a null one.
    ``score`` is 1 for a phrase, else the greatest share of a passage's rare words found. An
    input column named like an added one is replaced; repeated rows get the same result each.
    """
    index = LicenseIndex(templates, phrases)

    def make():
        known = index.known

        def scan(text: str | None) -> tuple:
            words = plain_words(text)
            places = [] if known.isdisjoint(words) else [i for i, w in enumerate(words) if w in known]
            base = index.base_places(words, places)
            more = index.aligned(words, places) if places else {}
            named = {label for _, label in base}
            if len(named.union(more)) > 1:
                more.pop(RESERVED, None)
            return (
                len(words),
                len(base),
                base[0][0] if base else None,
                base[-1][0] if base else None,
                ",".join(sorted(named)),
                ",".join(sorted(named | set(more))),
                1.0 if base else max(more.values(), default=0.0),
            )

        names = [part.split()[0] for part in ADDED.split(", ")]
        return lambda texts: dict(zip(names, zip(*map(scan, texts))))

    return with_text_columns(docs, text_col, ADDED, make, keep)
