"""Built-in catalog of licence texts and notices, keyed by SPDX identifier."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Full texts of common short licences, and the standard headers of longer ones.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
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

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

ISC = f"""{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear
in all copies.

{_ISC_DISCLAIMER}"""

BSD_0 = f"{_ISC_GRANT}.\n\n{_ISC_DISCLAIMER}"

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

BSD_2 = f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}"

BSD_3 = f"""{_BSD_CONDITIONS}

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.

{_BSD_DISCLAIMER}"""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event
will the authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.
3. This notice may not be removed or altered from any source distribution."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {kind} Public License as published by the Free Software Foundation, either
version {version} of the License, or (at your option) any later version."""

# Entries are (SPDX identifier, text, optional titles that may precede the text).
_LICENSE_TEXTS = [
    ("0BSD", BSD_0, ["BSD Zero Clause License", "Zero-Clause BSD"]),
    ("AGPL-3.0-or-later", _GNU_HEADER.format(kind="Affero General", version=3), []),
    ("Apache-2.0", APACHE_HEADER, []),
    ("Apache-2.0", APACHE_HEADER.partition("\n\n")[0], []),
    ("BSD-2-Clause", BSD_2, ["BSD 2-Clause License"]),
    ("BSD-3-Clause", BSD_3, ["BSD 3-Clause License"]),
    ("GPL-2.0-or-later", _GNU_HEADER.format(kind="General", version=2), []),
    ("GPL-3.0-or-later", _GNU_HEADER.format(kind="General", version=3), []),
    ("ISC", ISC, ["ISC License"]),
    ("LGPL-3.0-or-later", _GNU_HEADER.format(kind="Lesser General", version=3), []),
    ("MIT", MIT, ["MIT License", "The MIT License", "The MIT License (MIT)"]),
    ("MPL-2.0", MPL_HEADER, []),
    ("Zlib", ZLIB, ["zlib License"]),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved.", []),
]

# One-line notices are generated from every combination of subject, verb and licence alias.
_NOTICE_SUBJECTS = [
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
]
_NOTICE_VERBS = [
    "licensed under",
    "released under",
    "distributed under",
    "available under",
]
_LICENSE_ALIASES = {
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
    "Unlicense": ["Unlicense"],
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}


def build_license_catalog(spark: SparkSession) -> DataFrame:
    """Return ``license`` and ``text`` for every variant of each licence (under 2,000 rows)."""
    aliases = _LICENSE_ALIASES | {
        f"CC-{code}-4.0": [
            f"CC {code} 4.0",
            f"Creative Commons {terms} 4.0 International License",
        ]
        for code, terms in _CREATIVE_COMMONS.items()
    }
    license_ids = sorted(
        {*aliases, *(license_id for license_id, _, _ in _LICENSE_TEXTS)}
    )
    text_entries = [
        (license_id, text, ["", *titles]) for license_id, text, titles in _LICENSE_TEXTS
    ]
    spdx_entries = [
        (license_id, license_id, ["SPDX-License-Identifier:"])
        for license_id in license_ids
    ]
    alias_entries = [
        (license_id, alias, ["", "the"])
        for license_id in aliases
        for alias in aliases[license_id]
    ]
    prefixes = [
        f"{subject} {verb}" for subject in _NOTICE_SUBJECTS for verb in _NOTICE_VERBS
    ]
    notices = _with_notice_prefixes(
        _build_literal_table(spark, alias_entries)
    ).withColumn("openings", F.lit(prefixes))
    return _with_notice_prefixes(
        _build_literal_table(spark, text_entries + spdx_entries).unionByName(notices)
    )


def _build_literal_table(
    spark: SparkSession, entries: list[tuple[str, str, list[str]]]
) -> DataFrame:
    """Build a DataFrame from a JSON literal, since a list of rows would require Python workers."""
    rows_json = json.dumps(
        [dict(zip(("license", "text", "openings"), entry)) for entry in entries]
    )
    schema = "array<struct<license: string, text: string, openings: array<string>>>"
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), schema))
    )


def _with_notice_prefixes(entries: DataFrame) -> DataFrame:
    exploded = entries.withColumn("opening", F.explode("openings"))
    return exploded.select("license", F.concat_ws(" ", "opening", "text").alias("text"))
