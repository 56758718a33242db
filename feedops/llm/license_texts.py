"""Well-known licence texts, standard file headers and one-line notices, by SPDX identifier."""

from collections.abc import Iterator
from itertools import product

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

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
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version.
"""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

# Full texts as (identifier, text, known titles).
_LICENSE_TEXTS = (
    ("MIT", _MIT, ("MIT License", "The MIT License (MIT)")),
    ("ISC", _ISC, ("ISC License",)),
    ("BSD-2-Clause", _BSD.format(third_clause=""), ("BSD 2-Clause License",)),
    (
        "BSD-3-Clause",
        _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
        ("BSD 3-Clause License",),
    ),
    ("Apache-2.0", _APACHE_HEADER, ()),
    ("GPL-2.0", _GPL_HEADER.format(version=2), ()),
    ("GPL-3.0", _GPL_HEADER.format(version=3), ()),
    ("MPL-2.0", _MPL_HEADER, ()),
    # Opening paragraphs that identify a licence even inside a longer file.
    ("MIT", _MIT.split("\n\n")[0], ()),
    ("Apache-2.0", _APACHE_HEADER.split("\n\n")[0], ()),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        (),
    ),
    (RIGHTS_RESERVED, "All rights reserved.", ()),
)

# Versioned licence families as (identifier, versions, names).
_LICENSE_FAMILIES = (
    ("Apache", ("1.1", "2.0"), ("Apache", "Apache License")),
    ("GPL", ("2.0", "3.0"), ("GPL", "GNU GPL", "GNU General Public License")),
    ("LGPL", ("2.1", "3.0"), ("LGPL", "GNU LGPL", "GNU Lesser General Public License")),
    ("AGPL", ("3.0",), ("AGPL", "GNU AGPL", "GNU Affero General Public License")),
    ("GFDL", ("1.2", "1.3"), ("GFDL", "GNU Free Documentation License")),
    ("MPL", ("1.1", "2.0"), ("MPL", "Mozilla Public License")),
    ("EPL", ("1.0", "2.0"), ("EPL", "Eclipse Public License")),
    ("CC0", ("1.0",), ("CC0", "Creative Commons Zero")),
)
_UNVERSIONED_LICENSES = (
    "MIT",
    "ISC",
    "BSD-2-Clause",
    "BSD-3-Clause",
    "Zlib",
    "Unlicense",
)

# Creative Commons licence codes, versions and full term names.
_CC_LICENSE_CODES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "3.0", "4.0")
_CC_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}

# Variants with other verbs and subjects, e.g. "This file is released under", normalize to these.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Licensed under the terms of",
    "This work is licensed under",
    "This work is licensed under the terms of",
    "License:",
    "SPDX-License-Identifier:",
)
_NOTICE_SUFFIXES = ("", "License", "International License")


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield (SPDX identifier, text) for every built-in licence text, header and notice."""
    for identifier, text, titles in _LICENSE_TEXTS:
        yield from ((identifier, f"{title}{text}") for title in ("", *titles))
    for (identifier, name), prefix, suffix in product(
        _iter_license_names(), _NOTICE_PREFIXES, _NOTICE_SUFFIXES
    ):
        yield identifier, f"{prefix} {name} {suffix}"


def _iter_license_names() -> Iterator[tuple[str, str]]:
    yield from ((identifier, identifier) for identifier in _UNVERSIONED_LICENSES)
    for family, versions, names in (
        *_LICENSE_FAMILIES,
        *map(_build_cc_family, _CC_LICENSE_CODES),
    ):
        for version, name in product(versions, names):
            yield f"{family}-{version}", f"{name} {version}"
            yield f"{family}-{version}", f"{name} {version.removesuffix('.0')}"


def _build_cc_family(code: str) -> tuple[str, tuple[str, ...], tuple[str, ...]]:
    terms = "-".join(_CC_TERMS[term] for term in code.split("-"))
    return f"CC-{code}", _CC_VERSIONS, (f"CC {code}", f"Creative Commons {terms}")
