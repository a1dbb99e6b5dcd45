"""License statements against comparing every window of words with every template."""

from __future__ import annotations

import random
import time

from cohortlab.llm.license_notices import full_texts
from cohortlab.llm.license_scan import LONG, TEMPLATES, THRESHOLD, Scanner, bigrams, license_matches, telling, words_of


def test_size_bounds_lose_no_match():
    templates = [t for t in TEMPLATES[:12] + TEMPLATES[12::15] if len(bigrams(t[1])) <= LONG]
    scanner = Scanner(tuple(templates), THRESHOLD)
    pieces = [t for _, t in templates if len(t) < 200]
    pieces += [" ".join(t.split()[i:j]) for _, t in templates for i in range(3) for j in (4, 7, 20)] + ["", "a", "x " * 90]
    pieces += [f"We say: {a} And {b}" for (_, a), (_, b) in zip(templates, templates[3:], strict=False) if len(a + b) < 200]
    known = [(bigrams(t), telling(words_of(t), len(bigrams(t)))) for _, t in templates]
    for piece in dict.fromkeys(pieces):
        words, best = words_of(piece), 0
        for start in range(len(words)):
            for end in range(start + 2, len(words) + 1):
                window = words[start:end]
                own, told = frozenset(zip(window, window[1:], strict=False)), telling(window, 1)
                best = max(best, *(2 * len(own & t) / (len(own) + len(t)) if told == u else 0 for t, u in known))
        found = max((m.score for m in scanner.matches(piece)), default=None)
        assert found == (best if best >= THRESHOLD else None), piece


def test_license_matches(spark):
    wrapped = TEMPLATES[2][1].replace(" to ", " to\n")
    rows = [(1, "Some text.\nReleased under the  MIT license\nAll rights reserved."), (2, f"intro\n\n{wrapped}\n\nmore"),
            (3, "no statement at all"), (4, ""), (None, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, licenses string")
    found = {r.doc_id: (r.licenses, r.n_licenses) for r in license_matches(docs).collect()}
    assert found == {1: (["MIT", "all-rights-reserved"], 2), 2: (["MIT"], 1), 3: ([], 0), 4: ([], 0), None: ([], 0)}


def test_close_licenses_are_told_apart():
    scanner = Scanner(TEMPLATES + full_texts(), THRESHOLD)
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public "
           "License as published by the Free Software Foundation; either version {} of the License, or (at your option) any "
           "later version.")
    for text, name in {
        "GNU General Public License, version 2": "GPL-2.0-only",
        "Licensed under the GNU GPLv3": "GPL-3.0-only",
        gnu.format("General", 2): "GPL-2.0-or-later", gnu.format("General", 3): "GPL-3.0-or-later",
        gnu.format("Lesser General", 2.1): "LGPL-2.1-or-later", gnu.format("Affero General", 3): "AGPL-3.0-or-later",
        "Released under the BSD 3-Clause License": "BSD-3-Clause", "Licensed under the Mozilla Public License 2.0": "MPL-2.0",
        "CC0 1.0 Universal": "CC0-1.0", "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 3.0.": "CC-BY-NC-SA-3.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
    }.items():
        assert list(scanner.scan(text)) == [name], text
    for name, text in full_texts():
        assert name in scanner.scan(text) and len(scanner.scan(text).keys() - {"all-rights-reserved"}) == 1, name


def test_notices_between_other_words():
    scanner = Scanner(TEMPLATES + full_texts(), THRESHOLD)
    texts = dict(full_texts())
    for text, names in {
        "Copyright (c) 2024 Example Ltd. All rights reserved.": ["all-rights-reserved"],
        "This project is licensed under the MIT License.": ["MIT"],
        "We wrote this in spring. Released under the MIT License. Have fun with it and tell us.": ["MIT"],
        "The code is available under the Apache License, Version 2.0, the pictures under CC BY-SA 4.0.":
            ["Apache-2.0", "CC-BY-SA-4.0"],
        "Start " * 50 + " ".join(texts["MIT"].split()) + " middle " * 50 + " ".join(texts["GPL-2.0-only"].split()) + " end" * 50:
            ["GPL-2.0-only", "MIT"],
        texts["BSD-3-Clause"] + texts["BSD-2-Clause"]: ["BSD-2-Clause", "BSD-3-Clause"],
        "The rights of the public and the license to use the land were discussed under the old law.": [],
    }.items():
        assert sorted(scanner.scan(text)) == names, text[:200]


def test_choices_and_denials():
    scanner = Scanner(TEMPLATES + full_texts(), THRESHOLD)
    for text, names in {
        "MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "Dual-licensed under MIT and GPL-2.0": ["GPL-2.0-only", "MIT"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
        "SPDX-License-Identifier: BSD-3-Clause OR GPL-2.0-or-later": ["BSD-3-Clause", "GPL-2.0-or-later"],
        "Triple license: MPL 1.1/GPL 2.0/LGPL 2.1": ["GPL-2.0-only", "LGPL-2.1-only", "MPL-1.1"],
        "Licensed under the EUPL": ["EUPL"],
        "This software is NOT released under the MIT License.": [],
        "It isn't licensed under the GPL.": [],
        "Comanche and Apache lived here. Ein Haus mit Garten oder mit Hof.": [],
    }.items():
        assert sorted(scanner.scan(text)) == names, text


def test_long_texts_equal_all_windows():
    """Full license texts with words left out, changed, repeated and moved."""
    rng = random.Random(1)
    texts = {n: t for n, t in full_texts() if n in ("MIT", "BSD-3-Clause", "ISC", "Zlib")}
    for name, text in texts.items():
        scanner, template = Scanner(((name, text),), THRESHOLD), bigrams(text)
        assert len(template) > LONG
        for changed in (0.0, 0.04, 0.09, 0.13):
            words = [w if rng.random() >= changed else rng.choice(["", "other", w + " " + w]) for w in words_of(text)]
            cut = rng.randint(0, len(words) // 3)
            piece = words_of(" ".join([*["word"] * 5, *words[:-cut or None], "some more words", *words[-20:]]))
            best = 0.0
            for start in range(len(piece) - 1):
                own, shared = set(), 0
                for pair in zip(piece[start:], piece[start + 1 :], strict=False):
                    shared += pair in template and pair not in own
                    own.add(pair)
                    best = max(best, 2 * shared / (len(own) + len(template)))
            found = max((m.score for m in scanner.matches(" ".join(piece))), default=None)
            assert found == (best if best >= THRESHOLD else None), (name, changed)


def test_time_grows_with_the_text():
    scanner = Scanner(TEMPLATES + full_texts(), THRESHOLD)
    seconds = []
    for times in (1500, 6000):
        started = time.process_time()
        assert sorted(scanner.scan("Released under the MIT License. All rights reserved. " * times)) == ["MIT", "all-rights-reserved"]
        seconds.append(time.process_time() - started)
    assert seconds[1] < 10 * seconds[0]
