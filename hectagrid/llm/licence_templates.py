"""Reference templates for detecting common licences: short notices, headers and full texts."""

from typing import NamedTuple


class Template(NamedTuple):
    """A reference text for a licence, labelled with its SPDX identifier where one exists."""

    licence: str
    text: str


# Maps spelling variants and synonyms used in notices to their canonical form.
EQUIVALENT_WORDS = {
    "licence": "license",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
    "published": "licensed",
    "available": "licensed",
    "v": "version",
    "https": "http",
}

# Licence names as they appear in notices such as "Licensed under ...".
_LICENCE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Zlib": ["the zlib License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "Apache": ["the Apache License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "MPL": ["the Mozilla Public License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL": ["the GNU General Public License"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL": ["the GNU Lesser General Public License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "GFDL": ["the GNU Free Documentation License"],
    "CC0-1.0": ["CC0 1.0"],
}

# Maps Creative Commons abbreviations to their full names.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_NAMES = {
    f"CC-{abbr}-{version}": [
        f"CC {abbr} {version}",
        f"a Creative Commons {full_name} {version}",
    ]
    for abbr, full_name in _CREATIVE_COMMONS_TERMS.items()
    for version in ("2.0", "3.0", "4.0")
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. The
software is provided "as is", without warranty of any kind, express or implied, including but not
limited to the warranties of merchantability, fitness for a particular purpose and noninfringement.
In no event shall the authors or copyright holders be liable for any claim, damages or other
liability, whether in an action of contract, tort or otherwise, arising from, out of or in
connection with the software or the use or other dealings in the software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies. The software is provided "as is" and the author disclaims all warranties with
regard to this software including all implied warranties of merchantability and fitness. In no event
shall the author be liable for any special, direct, indirect, or consequential damages or any
damages whatsoever resulting from loss of use, data or profits, whether in an action of contract,
negligence or other tortious action, arising out of or in connection with the use or performance of
this software."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. {third_clause} This software is provided by the copyright holders and contributors "as
is" and any express or implied warranties, including, but not limited to, the implied warranties of
merchantability and fitness for a particular purpose are disclaimed. In no event shall the copyright
holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or
consequential damages (including, but not limited to, procurement of substitute goods or services;
loss of use, data, or profits; or business interruption) however caused and on any theory of
liability, whether in contract, strict liability, or tort (including negligence or otherwise)
arising in any way out of the use of this software, even if advised of the possibility of such
damage."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "as is" basis, without
warranties or conditions of any kind, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {kind} Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""

_UNLICENSE_HEADER = (
    "This is free and unencumbered software released into the public domain."
)

TEMPLATES = (
    *(
        Template(licence, f"Licensed under {name}")
        for licence, names in (_LICENCE_NAMES | _CREATIVE_COMMONS_NAMES).items()
        for name in names
    ),
    Template("All-Rights-Reserved", "All rights reserved"),
    Template("MIT", _MIT),
    Template("ISC", _ISC),
    Template("BSD-2-Clause", _BSD.format(third_clause="")),
    Template("BSD-3-Clause", _BSD.format(third_clause=_BSD_THIRD_CLAUSE)),
    Template("Apache-2.0", _APACHE_HEADER),
    Template("MPL-2.0", _MOZILLA_HEADER),
    Template("GPL-2.0", _GNU_HEADER.format(kind="General", version="2")),
    Template("GPL-3.0", _GNU_HEADER.format(kind="General", version="3")),
    Template("LGPL-2.1", _GNU_HEADER.format(kind="Lesser General", version="2.1")),
    Template("LGPL-3.0", _GNU_HEADER.format(kind="Lesser General", version="3")),
    Template("AGPL-3.0", _GNU_HEADER.format(kind="Affero General", version="3")),
    Template("Unlicense", _UNLICENSE_HEADER),
)
