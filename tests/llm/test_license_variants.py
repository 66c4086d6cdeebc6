"""Licences whose notices differ by a word, and identifier lines."""

from netlens.llm.license_scan import TEMPLATES, LicenseIndex


def test_variants_are_told_apart():
    index = LicenseIndex(TEMPLATES)
    gpl = "you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation"
    texts = {
        "// SPDX-License-Identifier: MIT": "MIT", "SPDX-License-Identifier: (GPL-2.0+ OR BSD-4-Clause) */": "(GPL-2.0+ OR BSD-4-Clause)",
        gpl.format(""): "GPL", gpl.format("Lesser "): "LGPL", gpl.format("Affero "): "AGPL",
        "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0", "Licensed under CC BY-ND 4.0": "CC-BY-ND-4.0",
        "Licensed under CC BY 4.0": "CC-BY-4.0", "Licensed under CC0 1.0": "CC0-1.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "are made available under the terms of the Eclipse Public License 2.0": None}
    for text, name in texts.items():
        assert [n["license"] for n in index.scan(text)] == [name] * (name is not None), text
    added = index.scan(gpl.format("Very "))
    assert [n["license"] for n in added] and added[0]["coverage"] < 1
