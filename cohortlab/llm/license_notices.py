"""Notices and full texts of common licenses, by SPDX identifier.

A license without a stated version has a name without one (``Apache``, ``BSD``,
``CC-BY``), except where the license itself says what a missing version means.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_TEXTS = Path(__file__).with_name("license_texts")

_GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the "
_MADE = "as published by the Free Software Foundation"

#: Titles of licenses outside the GNU and Creative Commons families.
TITLES = {
    "MIT": ("MIT License", "MIT Open Source License", "Expat License"),
    "MIT-0": ("MIT No Attribution License",),
    "BSD": ("BSD License", "BSD-style License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Revised BSD License", "BSD-3-Clause"),
    "BSD-4-Clause": ("BSD 4-Clause License", "4-Clause BSD License", "Original BSD License"),
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD License", "0BSD License"),
    "ISC": ("ISC License",),
    "Apache": ("Apache License", "Apache Software License"),
    "Apache-1.1": ("Apache License, Version 1.1", "Apache Software License, Version 1.1"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License", "Apache Software License, Version 2.0"),
    "MPL": ("Mozilla Public License", "MPL"),
    "MPL-1.1": ("Mozilla Public License, Version 1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "MPL 2.0"),
    "EPL": ("Eclipse Public License", "EPL"),
    "EPL-1.0": ("Eclipse Public License, Version 1.0", "EPL 1.0"),
    "EPL-2.0": ("Eclipse Public License, Version 2.0", "EPL 2.0"),
    "EUPL": ("European Union Public Licence", "EUPL"),
    "EUPL-1.1": ("European Union Public Licence, Version 1.1", "EUPL 1.1"),
    "EUPL-1.2": ("European Union Public Licence, Version 1.2", "EUPL 1.2"),
    "CDDL": ("Common Development and Distribution License", "CDDL"),
    "CDDL-1.0": ("Common Development and Distribution License, Version 1.0", "CDDL 1.0"),
    "CDDL-1.1": ("Common Development and Distribution License, Version 1.1", "CDDL 1.1"),
    "GFDL-1.2-only": ("GNU Free Documentation License, Version 1.2",),
    "GFDL-1.3-only": ("GNU Free Documentation License, Version 1.3",),
    "GFDL-1.2-or-later": ("GNU Free Documentation License, Version 1.2 or any later version",),
    "GFDL-1.3-or-later": ("GNU Free Documentation License, Version 1.3 or any later version",),
    "Artistic-1.0-Perl": ("Artistic License 1.0",),
    "Artistic-2.0": ("Artistic License 2.0",),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License"),
    "Zlib": ("zlib License", "zlib/libpng License"),
    "NCSA": ("University of Illinois/NCSA Open Source License",),
    "OFL-1.1": ("SIL Open Font License, Version 1.1",),
    "Unlicense": ("Unlicense",),
    "WTFPL": ("WTFPL", "Do What The Fuck You Want To Public License"),
    "PSF-2.0": ("Python Software Foundation License, Version 2", "PSF License, Version 2"),
    "PostgreSQL": ("PostgreSQL License",),
    "CC0-1.0": ("CC0 1.0 Universal", "CC0 1.0", "CC0 License", "Creative Commons Zero v1.0 Universal"),
    "ODbL-1.0": ("Open Database License v1.0", "Open Database License"),
}


def _titled() -> list[tuple[str, str]]:
    found = []
    for name, titles in TITLES.items():
        found += [(name, f"Licensed under the {title}.") for title in titles]
        # A longer title states the license on its own.
        found += [(name, title) for title in titles if len(title.split()) > 3]
        found.append((name, f"SPDX-License-Identifier: {name}"))
    return found


def _chosen() -> list[tuple[str, str]]:
    """Short names as they stand in a choice of licenses, such as "MIT OR Apache-2.0"."""
    found = [(name, name) for name in TITLES if re.search(r"\d\.\d$", name)]
    for name in ("MIT", "ISC", "BSD", "Unlicense", "MPL", "EUPL"):
        found += [(name, text) for text in (
            f"{name} or", f"or {name}", f"{name} and", f"under {name}", f"License: {name}", f"or {name} License", f"or the {name} License",
            f"and {name} License", f"and the {name} License",
        )]
    return found


def _gnu() -> list[tuple[str, str]]:
    found = []
    for short, kind, versions in (
        ("GPL", "General", ("1.0", "2.0", "3.0")), ("LGPL", "Library General", ("2.0",)),
        ("LGPL", "Lesser General", ("2.1", "3.0")), ("AGPL", "Affero General", ("3.0",)),
    ):
        title = f"GNU {kind} Public License"
        for version in versions:
            only, later = f"{short}-{version}-only", f"{short}-{version}-or-later"
            for name in (title, f"GNU {short}", short):
                found += [
                    (only, f"Licensed under the {name} version {version}."),
                    (later, f"Licensed under the {name} version {version} or later."),
                    (later, f"Licensed under the {name} version {version} or any later version."),
                ]
            found += [
                (only, f"{title}, version {version}"), (later, f"{title}, version {version} or later"),
                (later, f"{title}, version {version} or (at your option) any later version"),
                (only, f"{_GNU}{title} {_MADE}, version {version} of the License."),
                (only, f"{_GNU}{title} version {version} {_MADE}."),
                (later, f"{_GNU}{title} {_MADE}, either version {version} of the License, or (at your option) any later version."),
                (only, f"{short}-{version}"), (later, later),
                (only, f"SPDX-License-Identifier: {only}"), (later, f"SPDX-License-Identifier: {later}"),
                (only, f"SPDX-License-Identifier: {short}-{version}"), (later, f"SPDX-License-Identifier: {short}-{version}+"),
            ]
    # Without a version, any published one may be chosen.
    for name, kind, short in (
        ("GPL-1.0-or-later", "General", "GPL"), ("LGPL-2.0-or-later", "Library General", "LGPL"),
        ("LGPL-2.1-or-later", "Lesser General", "LGPL"), ("AGPL-3.0-or-later", "Affero General", "AGPL"),
    ):
        found += [(name, f"Licensed under the GNU {kind} Public License."), (name, f"Licensed under the GNU {short}.")]
    return [*found, ("GPL-1.0-or-later", "Licensed under the GPL."), ("AGPL-3.0-or-later", "Licensed under the AGPL.")]


def _creative_commons() -> list[tuple[str, str]]:
    words = {"by": "Attribution", "nc": "NonCommercial", "nd": "NoDerivatives", "sa": "ShareAlike"}
    found = []
    for kind in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"):
        short, long = f"CC {kind.upper()}", "Creative Commons " + "-".join(words[k] for k in kind.split("-"))
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            place = {"4.0": "International", "3.0": "Unported"}.get(version, "Generic")
            found += [(f"CC-{kind.upper()}-{version}", text) for text in (
                f"Licensed under {short} {version}.", f"{short} {version}", f"{long} {version}",
                f"Licensed under a {long} {version} {place} License.", f"{long} {version} {place} Public License",
                f"https://creativecommons.org/licenses/{kind}/{version}/",
            )]
        found += [(f"CC-{kind.upper()}", f"Licensed under {short}."), (f"CC-{kind.upper()}", f"Licensed under a {long} License.")]
    return found


#: Notices; several wordings of one license are several entries.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
             "be held liable for any damages arising from the use of this software."),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("all-rights-reserved", "All rights reserved."),
    *_gnu(), *_creative_commons(), *_titled(), *_chosen(),
)


@lru_cache(maxsize=1)
def full_texts() -> tuple[tuple[str, str], ...]:
    """Whole license texts that come with the library."""
    return tuple((path.stem, path.read_text(encoding="utf-8")) for path in sorted(_TEXTS.glob("*.txt")))
