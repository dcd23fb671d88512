"""Default licence texts and notices used for licence detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence text to match. A match must contain `key_phrase`, regardless of its similarity."""

    license_id: str
    text: str
    key_phrase: str = ""


# Standard full texts of the short public licences, without their copyright lines.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

# Standard file headers of the long public licences.
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name}
for more details.

You should have received a copy of the {name} along with this program."""

# Full name and versions of each licence family, keyed by SPDX identifier.
_GNU = {
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CREATIVE_COMMONS_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_LICENSE_ALIASES = {
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC0-1.0": ("CC0 1.0",),
    "ISC": ("ISC License",),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
}
_NOTICE_PREFIXES = ("under", "under the", "under a", "under the terms of the")


def default_templates() -> list[Template]:
    """Return templates for the built-in licence texts, file headers and one-line notices."""
    templates = [
        Template("MIT", _MIT),
        Template("BSD-2-Clause", _BSD.format("")),
        Template("BSD-3-Clause", _BSD.format(_NO_ENDORSEMENT), "endorse or promote"),
        Template("ISC", _ISC),
        Template("Apache-2.0", _APACHE_HEADER),
        Template("MPL-2.0", _MOZILLA_HEADER),
        Template(
            "LicenseRef-All-Rights-Reserved",
            "All rights reserved",
            "All rights reserved",
        ),
    ]
    aliases_by_id = dict(_LICENSE_ALIASES)
    for family, (name, versions) in _GNU.items():
        for version in versions:
            license_id = f"{family}-{float(version)}"
            aliases_by_id[license_id] = (
                f"{name}, version {version}",
                f"{name} v{version}",
                f"GNU {family} v{version}",
            )
            header = _GNU_HEADER.format(name=name, version=version)
            key_phrase = header[header.index(name) : header.index(" of the\nLicense")]
            templates.append(Template(license_id, header, key_phrase))
    for variant in _CREATIVE_COMMONS_VARIANTS:
        variant_name = "-".join(
            _CREATIVE_COMMONS_TERMS[term] for term in variant.split("-")
        )
        for version in ("3.0", "4.0"):
            aliases_by_id[f"CC-{variant}-{version}"] = (
                f"CC {variant} {version}",
                f"Creative Commons {variant_name} {version}",
            )
    for license_id, aliases in aliases_by_id.items():
        spdx_tag = f"SPDX-License-Identifier: {license_id}"
        templates.append(Template(license_id, spdx_tag, spdx_tag))
        templates += [
            Template(license_id, f"{verb}{prefix} {name}", name)
            for name in aliases
            for prefix in _NOTICE_PREFIXES
            for verb in ("", "licensed ")
        ]
    return templates
