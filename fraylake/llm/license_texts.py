"""Passages by which works name or quote their license.

``License-version`` is the usual notice, ``-or-later`` and ``-only`` are headers
of source files, ``-short`` and ``-long`` other ways to say it. ``-text`` is the
license itself: whole if it is short, else its title and opening.
"""

from __future__ import annotations

_GNU_HEADER = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License{only}"
    " as published by the Free Software Foundation"
)
_LATER = ", either version {version} of the License, or (at your option) any later version"
_GNU_TITLE = (
    "GNU {kind}GENERAL PUBLIC LICENSE Version {version}, {date} Copyright (C) {year} Free Software Foundation, Inc."
    " Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed"
)
_GNU = [
    ("GPL", "", "program", "1", "February 1989"),
    ("GPL", "", "program", "2", "June 1991"),
    ("GPL", "", "program", "3", "29 June 2007"),
    ("LGPL", "Library ", "library", "2", "June 1991"),
    ("LGPL", "Lesser ", "library", "2.1", "February 1999"),
    ("LGPL", "Lesser ", "library", "3", "29 June 2007"),
    ("AGPL", "Affero ", "program", "3", "19 November 2007"),
]


def _gnu() -> dict[str, str]:
    found = {}
    for short, kind, work, version, date in _GNU:
        name = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
        found[name] = f"This work is licensed under the GNU {kind}General Public License, version {version}"
        found[f"{name}-short"] = f"Licensed under the {short} v{version}"
        found[f"{name}-only"] = _GNU_HEADER.format(work=work, kind=kind, only=f" version {version}")
        found[f"{name}-or-later"] = _GNU_HEADER.format(work=work, kind=kind, only="") + _LATER.format(version=version)
        found[f"{name}-text"] = _GNU_TITLE.format(kind=kind.upper(), version=version, date=date, year=date[-4:])
    return found


def _creative_commons() -> dict[str, str]:
    found = {}
    terms = {"BY": "", "BY-SA": "-ShareAlike", "BY-ND": "-NoDerivatives", "BY-NC": "-NonCommercial"}
    terms |= {"BY-NC-SA": "-NonCommercial-ShareAlike", "BY-NC-ND": "-NonCommercial-NoDerivatives"}
    for version, reach in {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}.items():
        for short, long in terms.items():
            name = f"CC-{short}-{version}"
            sentence = f"This work is licensed under a Creative Commons Attribution{long} {version} {reach} License"
            # The plain attribution license is mostly named in full, the others by their letters.
            found |= {name: sentence, f"{name}-short": f"Licensed under CC {short} {version}"} if short == "BY" else {
                name: f"Licensed under CC {short} {version}",
                f"{name}-long": sentence,
            }
    return found


_MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
_MIT_RIGHTS = (
    ' (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,'
    " publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"
)
_MIT_CONDITION = (
    ", subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or"
    " substantial portions of the Software"
)
_MIT_WARRANTY = (
    '. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF'
    " MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR"
    " ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH"
    " THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE"
)

_BSD_START = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_COPIES = (
    ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    " 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the"
    " documentation and/or other materials provided with the distribution."
)
_BSD_ADVERTISING = (
    " 3. All advertising materials mentioning features or use of this software must display the following acknowledgement: This product"
    " includes software developed by the organization."
)
_BSD_NAMES = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this"
    " software without specific prior written permission."
)
_BSD_WARRANTY = (
    ' THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT'
    " LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE"
    " COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING,"
    " BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED"
    " AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT"
    " OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE"
)

_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_WARRANTY = (
    '. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES'
    " OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY"
    " DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,"
    " ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE"
)

TEMPLATES = {
    "0BSD-text": _ISC_GRANT + _ISC_WARRANTY,
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0-long": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the'
    " License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "Apache-2.0-text": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    "BSD-2-Clause-short": "Licensed under the BSD 2-Clause License",
    "BSD-2-Clause-text": _BSD_START + _BSD_COPIES + _BSD_WARRANTY,
    "BSD-3-Clause": _BSD_START,
    "BSD-3-Clause-short": "Licensed under the BSD 3-Clause License",
    "BSD-3-Clause-text": _BSD_START + _BSD_COPIES + " 3." + _BSD_NAMES + _BSD_WARRANTY,
    "BSD-4-Clause-text": _BSD_START + _BSD_COPIES + _BSD_ADVERTISING + " 4." + _BSD_NAMES + _BSD_WARRANTY,
    "CC0-1.0": "Licensed under CC0 1.0 Universal",
    "EPL-1.0": "made available under the terms of the Eclipse Public License v1.0",
    "EPL-2.0": "made available under the terms of the Eclipse Public License 2.0",
    "ISC": "Released under the ISC License",
    "ISC-named": "ISC licensed",
    "ISC-short": "Licensed under ISC",
    "ISC-text": _ISC_GRANT + _ISC_CONDITION + _ISC_WARRANTY,
    "MIT": "Released under the MIT License",
    "MIT-named": "MIT licensed",
    "MIT-short": "Licensed under MIT",
    "MIT-0-text": _MIT_GRANT + _MIT_RIGHTS + _MIT_WARRANTY,
    "MIT-full-text": _MIT_GRANT + _MIT_RIGHTS + _MIT_CONDITION + _MIT_WARRANTY,
    "MIT-text": _MIT_GRANT,
    "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "MPL-2.0-text": "Mozilla Public License Version 2.0 1. Definitions 1.1. Contributor means each individual or legal entity that creates,"
    " contributes to the creation of, or owns Covered Software",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    **_gnu(),
    **_creative_commons(),
}
