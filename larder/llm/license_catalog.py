"""Built-in catalog of licence texts and notices that the licence scan uses by default."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
RESERVED = "reserved"

ALL_RIGHTS_RESERVED = "All rights reserved."

# Published texts of the short licences, and standard notices of the long ones.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, {either} distribute this software for any purpose with or
without fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.

{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_NAMES = [
    "Neither the name of the copyright holder nor the names of its contributors may",
    "The name of the author may not",
    "The names of the contributors may not",
]

_BSD_THIRD_CLAUSE = """be used to endorse or promote products derived from this software without
specific prior written permission."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

_GPL_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version."""

_MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v.
2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_UNLICENSE_NOTICE = (
    "This is free and unencumbered software released into the public domain."
)

_LICENSE_TEXTS = {
    "MIT": [_MIT],
    "ISC": [
        _ISC.format(either=conj, condition=_ISC_CONDITION) for conj in ("and/or", "and")
    ],
    "0BSD": [_ISC.format(either="and/or", condition="")],
    "BSD-2-Clause": [_BSD.format(third_clause="")],
    "BSD-3-Clause": [
        _BSD.format(third_clause=f"3. {prefix} {_BSD_THIRD_CLAUSE}")
        for prefix in _BSD_NAMES
    ],
    "Apache-2.0": [
        _APACHE_NOTICE,
        f"{_APACHE_NOTICE} https://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL-2.0": [_GPL_NOTICE.format(version=2)],
    "GPL-3.0": [_GPL_NOTICE.format(version=3)],
    "MPL-2.0": [_MPL_NOTICE],
    "Unlicense": [_UNLICENSE_NOTICE],
}

# Precomputed ``licenses.license_digests`` of the published long licences. Those with an appendix
# have two digests. Recompute these whenever the canonical form changes.
_FULL_TEXT_DIGESTS = """
Apache-2.0        68cfcc17433d27d85ac7efabf56bbdb4cdff25507ecf5d121d514673e79c87e4
Apache-2.0        fc170ae99ccca607a490a9655c2818fb2f8839ed4656a02c11fa2b398f1b00c8
Artistic-1.0-Perl e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c
CC0-1.0           dccfd5e20f87444d557eea9eeb8559b283e4be2487b1ee64debd02eaaf7b8d85
GFDL-1.2          fd97bae6a962d392f6be5589761e3e15593191c499fb09169c350a0a0346cd41
GFDL-1.3          714e80f9cb38486f347cce7687ff8a688703ac28df00d526b743fe95bdea8614
GPL-1.0           3b07d0105c100da61e6001cc4787c543990e7a5df3c2b8c67c5a00ddbc24812a
GPL-1.0           994b6a52dcc1821c2def81a1490164645de81d4ba77538e658b168282dd74b59
GPL-2.0           a09d3507f64f0441c0e181856397c5dcc48fbbdf17e367361ab16683d4f9c125
GPL-2.0           db032439dc6f6947ee18b0fbb622acb4b662a4e5071c3ec2929b42dad593ac92
GPL-3.0           7c820fc942f46cddcc937802d277c64b6d286ceeded935f4f630e33e909a978d
GPL-3.0           9005a148ad220dd2d6f3b5771019dcde181dd1fcdade72bc3f3557f1243b8c5b
LGPL-2.0          43ae7b317d50b78b584bb385aad41c9971e2a2553793c355f119b9cc9ed86d53
LGPL-2.0          c9aaab2d3fc79265de94deef3c2ccdf178f2a93d4dba666ca23cda76b65c820c
LGPL-2.1          0568d0d1ab614e7930ce18050a34366f933c6e8c4cc7e356f09fe8193c7515a5
LGPL-2.1          36b9557529db79710002096e553c739f9fd5f4c8242c56a92f4ca8899a8bc585
LGPL-3.0          01edc15c390137403b4e9f0aa19a23d3f4a875caffd210b12a4847671f19713e
MPL-1.1           287521db912f77747ef1d83cbe82a27aabd0a4539012d4244b6f4894ab1b8cc9
MPL-2.0           84102345f69f492766637f085be3f612bd80680d15524a9f0540a53c8aeeb882
"""

# Licence id, terms, and common aliases.
_LICENSE_NAMES = [
    ("MIT", PERMISSIVE, ["MIT License"]),
    ("ISC", PERMISSIVE, ["ISC License"]),
    ("0BSD", PERMISSIVE, ["Zero-Clause BSD License"]),
    ("BSD-2-Clause", PERMISSIVE, ["2-Clause BSD License", "Simplified BSD License"]),
    ("BSD-3-Clause", PERMISSIVE, ["3-Clause BSD License", "New BSD License"]),
    ("Apache-2.0", PERMISSIVE, ["Apache License, Version 2.0"]),
    ("Unlicense", PERMISSIVE, []),
    ("CC0-1.0", PERMISSIVE, ["CC0", "CC0 1.0 Universal"]),
    ("Artistic-1.0-Perl", PERMISSIVE, ["Perl Artistic License"]),
    ("MPL-1.1", COPYLEFT, ["Mozilla Public License, Version 1.1"]),
    ("MPL-2.0", COPYLEFT, ["Mozilla Public License, Version 2.0"]),
    ("GPL-1.0", COPYLEFT, ["GNU General Public License, version 1"]),
    ("GPL-2.0", COPYLEFT, ["GNU General Public License, version 2", "GNU GPL v2"]),
    ("GPL-3.0", COPYLEFT, ["GNU General Public License, version 3", "GNU GPL v3"]),
    ("LGPL-2.0", COPYLEFT, ["GNU Library General Public License, version 2"]),
    (
        "LGPL-2.1",
        COPYLEFT,
        ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1"],
    ),
    (
        "LGPL-3.0",
        COPYLEFT,
        ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    ),
    (
        "AGPL-3.0",
        COPYLEFT,
        ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    ),
    ("GFDL-1.2", COPYLEFT, ["GNU Free Documentation License, version 1.2"]),
    ("GFDL-1.3", COPYLEFT, ["GNU Free Documentation License, version 1.3"]),
]

_CREATIVE_COMMONS = [
    ("BY", PERMISSIVE, "Attribution"),
    ("BY-SA", COPYLEFT, "Attribution-ShareAlike"),
    ("BY-NC", RESTRICTED, "Attribution-NonCommercial"),
    ("BY-ND", RESTRICTED, "Attribution-NoDerivatives"),
    ("BY-NC-SA", RESTRICTED, "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", RESTRICTED, "Attribution-NonCommercial-NoDerivatives"),
]


def known_texts() -> Iterator[tuple[str, str, str]]:
    """Yield (licence id, terms, text) for every title variant of each text, and for each name."""
    yield "LicenseRef-All-Rights-Reserved", RESERVED, ALL_RIGHTS_RESERVED
    for license_id, terms, names in _iter_licenses():
        names = [license_id, f"{license_id} License", *names]
        titles = [
            "",
            *names,
            *(f"The {name}" for name in names),
            f"The {names[-1]} ({license_id})",
        ]
        for title, text in product(titles, _LICENSE_TEXTS.get(license_id, [])):
            yield license_id, terms, f"{title}\n{text}"
        for name in names:
            yield license_id, terms, f"License: {name}"


def known_digests() -> Iterator[tuple[str, str, str]]:
    """Yield (licence id, terms, digest) for the long licences."""
    terms_by_id = {license_id: terms for license_id, terms, _ in _LICENSE_NAMES}
    for license_id, digest in map(str.split, _FULL_TEXT_DIGESTS.strip().splitlines()):
        yield license_id, terms_by_id[license_id], digest


def _iter_licenses() -> Iterator[tuple[str, str, list[str]]]:
    yield from _LICENSE_NAMES
    for (code, terms, name), version in product(_CREATIVE_COMMONS, ["3.0", "4.0"]):
        jurisdiction = "International" if version == "4.0" else "Unported"
        yield f"CC-{code}-{version}", terms, [
            f"Creative Commons {name} {version} {jurisdiction} License"
        ]
