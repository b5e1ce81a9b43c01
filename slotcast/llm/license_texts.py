"""Published texts of short licenses and standard notices, keyed by SPDX identifier."""

from collections.abc import Iterator
from itertools import product

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_TEMPLATE = """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

_BSD_TEMPLATE = """Redistribution and use in source and binary forms, with or without modification, are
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

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission.
"""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""

# License ID -> (text, optional titles that may precede it).
_LICENSE_TEXTS = {
    "MIT": (MIT, ["MIT License", "The MIT License", "The MIT License (MIT)"]),
    "ISC": (
        _ISC_TEMPLATE.format(condition=_ISC_CONDITION),
        ["ISC License", "The ISC License"],
    ),
    "0BSD": (_ISC_TEMPLATE.format(condition=""), ["BSD Zero Clause License"]),
    "BSD-2-Clause": (_BSD_TEMPLATE.format(third_clause=""), ["BSD 2-Clause License"]),
    "BSD-3-Clause": (
        _BSD_TEMPLATE.format(third_clause=_BSD_THIRD_CLAUSE),
        ["BSD 3-Clause License"],
    ),
    "Apache-2.0": (_APACHE_HEADER, []),
    "MPL-2.0": (_MOZILLA_HEADER, []),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved.", []),
}

# License family -> (full name used in notices, versions).
_LICENSE_FAMILIES = {
    "Apache": ("Apache License", ["2.0"]),
    "MPL": ("Mozilla Public License", ["1.1", "2.0"]),
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
    "GFDL": ("GNU Free Documentation License", ["1.2", "1.3"]),
    "CC0": ("Creative Commons Zero", ["1.0"]),
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "Text is",
)
_NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` pairs for full license texts and one-line notices."""
    for license_id, (text, titles) in _LICENSE_TEXTS.items():
        for title in ["", *titles]:
            yield license_id, f"{title}\n\n{text}"
    for license_id, aliases in _iter_license_aliases():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for name in [license_id, f"the {license_id} license", *aliases]:
            for subject, verb in product(_NOTICE_SUBJECTS, _NOTICE_VERBS):
                yield license_id, f"{subject} {verb} {name}."


def _iter_license_aliases() -> Iterator[tuple[str, list[str]]]:
    for license_id in (
        "MIT",
        "ISC",
        "0BSD",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "Zlib",
        "Unlicense",
    ):
        yield license_id, []
    for family, (name, versions) in _LICENSE_FAMILIES.items():
        for version in versions:
            numbers = dict.fromkeys([version, version.removesuffix(".0")])
            variants = product(("", "v", "version "), numbers)
            yield f"{family}-{version}", [
                f"the {name} {prefix}{number}" for prefix, number in variants
            ]
    for terms, version in product(_CC_LICENSES, ("3.0", "4.0")):
        name = f"Creative Commons {'-'.join(map(_CC_TERMS.get, terms.split('-')))} {version}"
        jurisdiction = "International" if version == "4.0" else "Unported"
        yield f"CC-{terms}-{version}", [
            f"a {name} {jurisdiction} License",
            f"the {name} License",
        ]
