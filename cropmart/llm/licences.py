"""Finding licence notices in texts.

A run of words matches a licence template when the Dice coefficient of their word pairs,
``2 * shared / (pairs of one + pairs of the other)``, reaches ``LEAST``.  Runs may go over
line breaks and begin or end within a sentence, so wrapped notices and those inside longer
sentences count too.  A match holds at least some of any third of a template's pairs, so texts
without one of those are passed over by a single search.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from cropmart.llm.tables import read, with_own_ids, with_text_ids

LEAST = 0.8

#: Usual wording of licence notices, and how the full texts of licences without one begin.
TEMPLATES = (
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "This project is licensed under the terms of the MIT license"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the Software "
            "without restriction, including without limitation the rights to use, copy, modify, "
            "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use "
                   "this file except in compliance with the License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "Licensed under the GNU General Public License v3.0"),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under "
                         "the terms of the GNU General Public License as published by the Free Software "
                         "Foundation, either version 3 of the License, or (at your option) any later "
                         "version"),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under "
                         "the terms of the GNU General Public License as published by the Free Software "
                         "Foundation; either version 2 of the License, or (at your option) any later "
                         "version"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
                     "International License"),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0"),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under "
                          "the terms of the GNU Affero General Public License as published by the Free "
                          "Software Foundation, either version 3 of the License, or (at your option) any "
                          "later version"),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under "
                          "the terms of the GNU Lesser General Public License as published by the Free "
                          "Software Foundation; either version 2.1 of the License, or (at your option) "
                          "any later version"),
    ("LGPL-3.0-or-later", "This library is free software: you can redistribute it and/or modify it under "
                          "the terms of the GNU Lesser General Public License as published by the Free "
                          "Software Foundation, either version 3 of the License, or (at your option) any "
                          "later version"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                     "International License"),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
                     "International License"),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-"
                        "ShareAlike 4.0 International License"),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-"
                        "NoDerivatives 4.0 International License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    *((name, f"SPDX-License-Identifier: {name}") for name in (
        "MIT", "ISC", "Unlicense", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "CC0-1.0",
        "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "LGPL-2.1-only",
        "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "AGPL-3.0-only", "AGPL-3.0-or-later")),
)

_SENTENCE_END = re.compile(r"[.!?]\s+|\s*\n\s*")
_NO_WORD = re.compile(r"[^\w\n]+")


def normalised(text: str) -> str:
    """Lower-case words with single spaces, one sentence or line in each line."""
    return _NO_WORD.sub(" ", _SENTENCE_END.sub("\n", text.lower()))


def pairs(words: list[str]) -> frozenset[tuple[str, str]]:
    return frozenset(zip(words, words[1:]))


class LicenceFinder:
    """Templates by their word pairs, and the search that texts must pass."""

    def __init__(self, templates: Iterable[tuple[str, str]], least: float):
        self.least, self.ratio = least, least / (2 - least)
        self.templates, self.holders = [], defaultdict(list)
        self.search = ahocorasick.Automaton()
        for licence, text in templates:
            own = pairs(normalised(text).split())
            for pair in own:
                self.holders[pair].append(len(self.templates))
            self.templates.append((licence, own))
            # A match holds ``ratio`` of these pairs, so one of any this many.
            for pair in sorted(own)[:int(len(own) * (1 - self.ratio) + 1e-9) + 1]:
                self.search.add_word(" ".join(pair), None)
        self.search.make_automaton()

    def runs(self, text: list[tuple[str, str]], places: list[int],
             template: frozenset[tuple[str, str]]) -> Iterator[tuple[float, int, int]]:
        """Similarity, start and end of the best run from each of ``places``, if similar enough.

        ``places`` are those of the template's pairs in ``text``: the best runs begin and end there.
        """
        needed, longest = math.ceil(self.ratio * len(template) - 1e-9), int(len(template) / self.ratio + 1e-9)
        for start, reached in zip(places, places[max(needed, 1) - 1:]):
            if reached - start >= longest:
                continue
            own, shared, best = set(), 0, (0.0, 0)
            for end, pair in enumerate(text[start:start + longest], start + 1):
                if pair not in own:
                    own.add(pair)
                    if pair in template:
                        shared += 1
                        best = max(best, (2 * shared / (len(own) + len(template)), end))
            if best[0] >= self.least:
                yield best[0], start, best[1]

    def find(self, text: str | None) -> list[tuple[str, float, int]]:
        """Licence, similarity and number of the first sentence or line of every notice in ``text``.

        Of notices that overlap, the most similar and then the longest one counts.
        """
        lines = [line.split() for line in normalised(text or "").split("\n")]
        words = [word for line in lines for word in line]
        if next(self.search.iter(" ".join(words)), None) is None:
            return []
        own, places = list(zip(words, words[1:])), defaultdict(list)
        for at, pair in enumerate(own):
            for number in self.holders.get(pair, ()):
                places[number].append(at)
        found = [(score, end - start, self.templates[number][0], start, end)
                 for number, at in places.items()
                 for score, start, end in self.runs(own, at, self.templates[number][1])]
        taken, ends = [], list(accumulate(map(len, lines)))
        for score, _, licence, start, end in sorted(found, key=lambda f: (*f[:3], -f[3]), reverse=True):
            after = bisect_right(taken, (start,))
            if (after == 0 or taken[after - 1][1] < start) and (after == len(taken) or end < taken[after][0]):
                taken.insert(after, (start, end, licence, score))
        return [(licence, score, bisect_right(ends, start)) for start, _, licence, score in taken]


def find_licences(docs: DataFrame, templates: Iterable[tuple[str, str]] = TEMPLATES,
                  least: float = LEAST) -> DataFrame:
    """The licence notices of every whole text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``licence`` and ``similarity`` of the closest notice (NULL without one,
    as for NULL and empty texts) and all ``notices`` with the number of the sentence or line where they begin.
    """
    templates = tuple(templates)

    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = LicenceFinder(templates, least)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                notices = finder.find(text)
                licence, similarity, _ = max(notices, key=lambda n: n[1], default=(None, None, 0))
                rows.append((doc_id, licence, similarity, notices))
            if rows:
                yield pd.DataFrame(rows, columns=["doc_id", "licence", "similarity", "notices"])

    return with_own_ids(with_text_ids(docs).mapInPandas(
        scan, "doc_id string, licence string, similarity double, "
              "notices array<struct<licence: string, similarity: double, sentence: int>>"), docs)


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`find_licences` over the whole ``documents`` table."""
    return find_licences(read(spark, source_dir, "documents"))
