"""Licence notices in texts, also when worded a little differently.

Templates are cut into three-word grams; winnowing keeps the least hash of every few neighbours, and an
inverted index leads from it to its places in the templates.  A text's own winnowed grams pick candidates
there.  Each candidate is aligned with the text in a band around the place, which gives the share of the
template that was matched and where the notice starts and stops.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.llm.batches import with_text_columns

GRAM, NEIGHBOURS = 3, 3
#: How far, in words, a notice may drift from its template; farther places are candidates of their own.
BAND = 8
COVERAGE = 0.8
#: Short public notices and opening sentences of licences: name and text.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
            "the Free Software Foundation"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("LGPL", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
             "published by the Free Software Foundation"),
    ("LGPL", "you can redistribute it and/or modify it under the terms of the GNU Library General Public License as "
             "published by the Free Software Foundation"),
    ("AGPL", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
             "published by the Free Software Foundation"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License v1.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("CC0-1.0", "Released under CC0 1.0 Universal"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work"),
]
for _code, _name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                     ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    for _version, _scope in [("4.0", "International"), ("3.0", "Unported")]:
        TEMPLATES += [(f"CC-{_code}-{_version}", f"Licensed under CC {_code} {_version}"),
                      (f"CC-{_code}-{_version}", f"licensed under a Creative Commons {_name} {_version} {_scope} License")]
#: A line that names its licence, or several, by their short identifiers.
SPDX_MARK = "SPDX-License-Identifier:"
SPDX = re.compile(SPDX_MARK + r"[ \t]*(\(*[\w.+-]*\w\+?\)*(?:[ \t]+(?:OR|AND|WITH)[ \t]+\(*[\w.+-]*\w\+?\)*)*)")
#: Small letters and digits stay, capitals become small, other ASCII characters part words.
WORD_BYTES = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
FIELDS = "licenses array<struct<license: string, coverage: double, start: int, stop: int>>"


def template_words(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


def winnowed(grams: np.ndarray) -> np.ndarray:
    """The places of the least hash among every NEIGHBOURS grams; 0 marks a gram that no template has."""
    hashes = np.where(grams > 0, grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), np.uint64(2**64 - 1))
    if len(hashes) <= NEIGHBOURS:
        return np.array([hashes.argmin()]) if len(hashes) else np.zeros(0, int)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, NEIGHBOURS)
    return np.unique(windows.argmin(1) + np.arange(len(windows)))


def align(template: list[bytes], words: list[bytes], shift: int) -> tuple[int, int, int]:
    """(matched words, start, stop) of the best local alignment near ``words[i + shift]`` for template word i.

    A match scores 2, a word that is missing, added or different costs 1.
    """
    nothing, width = (0, 0, 0, 0), 2 * BAND + 1
    best, above = nothing, [nothing] * (width + 1)
    for i, wanted in enumerate(template):
        row = []
        for d in range(width):
            j = i + shift + d - BAND
            if not 0 <= j < len(words):
                row.append(nothing)
                continue
            score, matched, start, stop = above[d]
            if words[j] == wanted:
                cell = score + 2, matched + 1, start if score else j, j + 1
            else:
                score, matched, start, stop = max(above[d], above[d + 1], row[-1] if row else nothing)
                cell = (score - 1, matched, start, stop) if score > 1 else nothing
            row.append(cell)
            best = max(best, cell)
        above = [*row, nothing]
    return best[1:]


class LicenseIndex:
    def __init__(self, templates: list[tuple[str, str]]):
        self.templates = [(name, words) for name, text in templates if (words := template_words(text))]
        vocabulary = sorted({w for _, words in self.templates for w in words})
        self.ids = {w: i for i, w in enumerate(vocabulary, 1)}
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for t, (_, words) in enumerate(self.templates):
            grams = self.grams(words)
            for i in winnowed(grams):
                self.places[int(grams[i])].append((t, int(i)))
        self.known = np.array(sorted(self.places))

    def grams(self, words: list[bytes]) -> np.ndarray:
        """A number for each gram, 0 if one of its words is in no template."""
        ids = np.fromiter((self.ids.get(w, 0) for w in words), np.int64, len(words))
        grams, all_known = np.zeros(max(0, len(ids) - GRAM + 1), np.int64), True
        for i in range(GRAM):
            part = ids[i:i + len(grams)]
            grams, all_known = grams * (len(self.ids) + 1) + part, all_known & (part > 0)
        return np.where(all_known, grams, 0)

    def scan(self, text: str) -> list[dict]:
        """Notices and identifier lines in ``text``, in order."""
        named = [{"license": m[1], "coverage": 1.0, "start": m.start(), "stop": m.end()}
                 for m in (SPDX.finditer(text) if self.templates and SPDX_MARK in text else ())]
        worded = [n for n in self.notices(text) if not any(n["start"] < m["stop"] and m["start"] < n["stop"] for m in named)]
        return sorted(named + worded, key=lambda r: r["start"])

    def notices(self, text: str) -> list[dict]:
        """Worded notices in ``text``, in order; of those that overlap, the one with the highest coverage."""
        words = template_words(text)
        grams = self.grams(words)
        if not np.isin(grams[grams > 0], self.known).any():
            return []
        shifts = defaultdict(set)
        for i in winnowed(grams):
            for t, place in self.places.get(int(grams[i]), ()):
                shifts[t].add(int(i) - place)
        found = []
        for t, places in shifts.items():
            name, template = self.templates[t]
            last = None
            for shift in sorted(places):
                if last is not None and shift - last <= BAND // 2:
                    continue
                last = shift
                matched, start, stop = align(template, words, shift)
                coverage = matched / max(len(template), stop - start, 1)
                if coverage >= COVERAGE:
                    found.append((coverage, matched, start, stop, name))
        taken, result, spans = np.zeros(len(words), bool), [], None
        for coverage, _, start, stop, name in sorted(found, reverse=True):
            if not taken[start:stop].any():
                taken[start:stop] = True
                raw = text.encode()
                spans = spans or [m.span() for m in WORD.finditer(raw)]
                result.append({"license": name, "coverage": coverage, "start": len(raw[:spans[start][0]].decode()),
                               "stop": len(raw[:spans[stop - 1][1]].decode())})
        return sorted(result, key=lambda r: r["start"])


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``licenses``: name, matched share and place of each notice in ``text``.

    Notices of which at least COVERAGE of the words match are listed, repeated ones each; words that are
    missing or added count against them.  A
    null or empty text, or an empty list of templates, gives no notice.
    """

    def make():
        index = LicenseIndex(templates)
        return lambda texts: [[index.scan(t) for t in texts]]

    return with_text_columns(docs, make, FIELDS, keep)


def licenses_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents, one row each."""
    found = find_licenses(spark.read.parquet(f"{root}/documents.parquet"), keep=["doc_id"])
    return found.select("doc_id", F.explode("licenses").alias("notice")).select("doc_id", "notice.*")
