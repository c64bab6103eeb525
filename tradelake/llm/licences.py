"""Licence texts that the licence scan knows, as canonical sources of its digests."""

from __future__ import annotations

from importlib.resources import files

# SPDX identifier -> names under which notices refer to the licence.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "BSD-3-Clause"],
    "ISC": ["ISC License", "ISC"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3", "GPL-3.0"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPLv2.1", "LGPL-2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3", "LGPL-3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3", "AGPL-3.0"],
    "Unlicense": ["Unlicense", "The Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "CC0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
}

# Whole sentences that put a work under a licence.
NOTICES = [
    f"{subject}{verb} under {article}{{}}"
    for subject, verbs in {
        "": ["Licensed", "Released", "Distributed", "Available"],
        "This work is ": ["licensed", "released", "distributed"],
        "This project is ": ["licensed", "released", "distributed"],
        "This software is ": ["licensed", "released", "distributed"],
    }.items()
    for verb in verbs
    for article in ("", "the ", "the terms of the ", "a ")
] + ["SPDX-License-Identifier: {}"]

_PERMISSION = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:"""

_BSD_CONDITIONS = [
    """Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.""",
    """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.""",
    """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.""",
]

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def _bsd(conditions: int) -> list[str]:
    """The text with numbers or bullets, and with or without blank lines around its conditions."""
    found = []
    for marks in ("123", "***"):
        listed = [f"{mark} {text}" for mark, text in zip(marks, _BSD_CONDITIONS[:conditions], strict=False)]
        for before, between in (("\n\n", "\n\n"), ("\n\n", "\n"), ("\n", "\n")):
            found.append(f"{_BSD}{before}{between.join(listed)}\n\n{_BSD_DISCLAIMER}")
    return found


_APACHE = """the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at"""
_GNU = {"GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.1": ("Lesser ", "2.1"), "LGPL-3.0": ("Lesser ", "3"), "AGPL-3.0": ("Affero ", "3")}

# Standard headers of source files, as far as their first paragraph goes.
HEADERS = [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("Apache-2.0", f"Licensed under {_APACHE}"),
    ("Apache-2.0", f"""Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE
file distributed with this work for additional information regarding copyright ownership. The ASF licenses this file to You
under {_APACHE}"""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
] + [
    (spdx, f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind}General Public "
           f"License {terms}")
    for spdx, (kind, version) in _GNU.items()
    for work in ("program", "library", "file", "software")
    for terms in (
        f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        f"as published by the Free Software Foundation, version {version} of the License.",
        f"version {version} as published by the Free Software Foundation.",
    )
]

TEXTS = [
    ("MIT", _PERMISSION), ("MIT", f"MIT License\n\n{_PERMISSION}"), ("MIT", f"The MIT License (MIT)\n\n{_PERMISSION}"),
    ("ISC", _ISC), ("ISC", f"ISC License\n\n{_ISC}"),
    *(("BSD-2-Clause", text) for text in _bsd(2)), *(("BSD-2-Clause", f"BSD 2-Clause License\n\n{text}") for text in _bsd(2)),
    *(("BSD-3-Clause", text) for text in _bsd(3)), *(("BSD-3-Clause", f"BSD 3-Clause License\n\n{text}") for text in _bsd(3)),
]


def stored_texts() -> list[tuple[str, str]]:
    """Full texts from the folder ``licence_texts``; file names begin with the licence."""
    found = sorted(files("tradelake.llm").joinpath("licence_texts").iterdir(), key=lambda file: file.name)
    return [(max((x for x in NAMES if file.name.startswith(x)), key=len), file.read_text("utf-8")) for file in found]


def known_texts() -> list[tuple[str, str]]:
    """``(licence, text)`` of every text the scan recognises, before normalisation."""
    notices = [(spdx, notice.format(name)) for spdx, names in NAMES.items() for name in names for notice in NOTICES]
    return TEXTS + stored_texts() + HEADERS + notices
