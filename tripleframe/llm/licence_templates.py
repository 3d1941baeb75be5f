"""Text and notice templates for common public licences, keyed by SPDX identifier.

Double square brackets mark a required phrase (a name and version) that must match exactly.
"""

import re
from importlib.resources import files

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Full texts of the long licences, verbatim as published by their stewards.
_LICENCE_TEXTS_DIR = files(__package__) / "licence_texts"

# Match a title up to its version number, or a name without its article, and mark it as required.
_TITLE_PATTERN = re.compile(r"\A.*?\b\d+(?:\.\d+)?", re.DOTALL)
_NAME_PATTERN = re.compile("[A-Z].*")
_REQUIRED_PHRASE_MARKUP = r"[[\g<0>]]"

# Prefixes and licence names that are combined into one-line notices.
_NOTICE_PREFIXES = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
_LICENCE_NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "Apache 2.0",
    ],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "ISC": ["the ISC License"],
    "MPL-1.1": [
        "the Mozilla Public License, version 1.1",
        "the Mozilla Public License 1.1",
    ],
    "MPL-2.0": [
        "the Mozilla Public License, version 2.0",
        "the Mozilla Public License 2.0",
    ],
    "GPL-1.0-or-later": ["the GNU General Public License"],
    "LicenseRef-GPL-Unknown-Version": ["the GNU General Public License, version"],
    "CC0-1.0": ["CC0 1.0"],
}
_GNU_LICENCES = {
    "GPL-1.0": ("General", "1"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Original licence wording, without copyright lines.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE_HEADER = """
Licensed under the [[Apache License, Version 2.0]] (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_GNU_HEADER = """
is free software: you can redistribute it and/or modify it under the terms of the [[GNU {} Public
License]] as published by the Free Software Foundation, either [[version {}]] of the License, or (at
your option) any later version.
"""
_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the [[Mozilla Public License, v. 2.0]].
"""
_UNLICENSE = "This is free and unencumbered software released into the public domain."


def default_templates() -> list[tuple[str, str]]:
    """Return the built-in templates as ``(licence identifier, template text)`` pairs."""
    names = dict(_LICENCE_NAMES)
    for licence, (variant, version) in _GNU_LICENCES.items():
        title = f"the GNU {variant} Public License"
        names[licence] = [f"{title}, version {version}"]
    for code, title in _CREATIVE_COMMONS.items():
        for version in ("2.0", "2.5", "3.0", "4.0"):
            full_name = f"a Creative Commons {title} {version}"
            names[f"CC-{code}-{version}"] = [
                f"CC {code} {version}",
                full_name,
                f"the{full_name[1:]}",
            ]
    return [
        ("MIT", _MIT),
        ("ISC", _ISC),
        ("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
        ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
        ("Apache-2.0", _APACHE_HEADER),
        ("MPL-2.0", _MOZILLA_HEADER),
        ("Unlicense", _UNLICENSE),
        (ALL_RIGHTS_RESERVED, "All rights reserved."),
        *(
            (licence, _GNU_HEADER.format(*parts))
            for licence, parts in _GNU_LICENCES.items()
        ),
        *((licence, f"SPDX-License-[[Identifier: {licence}]]") for licence in names),
        *(
            (licence, f"{prefix} {_NAME_PATTERN.sub(_REQUIRED_PHRASE_MARKUP, name)}")
            for licence in names
            for name in names[licence]
            for prefix in _NOTICE_PREFIXES
        ),
        *(
            (
                path.stem,
                _TITLE_PATTERN.sub(
                    _REQUIRED_PHRASE_MARKUP, path.read_text(encoding="utf-8")
                ),
            )
            for path in sorted(_LICENCE_TEXTS_DIR.iterdir(), key=str)
        ),
    ]
