"""Text templates for common public licences and their notices, labelled by SPDX identifier."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    license: str
    text: str


ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Opening phrases of one-sentence licence notices.
_NOTICE_PREFIXES = [
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
]

# Licence names as they appear in those notices.
_LICENSE_NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "ISC": ["the ISC License"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
}

# Creative Commons licence terms, mapped from abbreviation to full name.
_CC_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_LICENSE_NAMES = {
    f"CC-{abbrev}-{version}": [
        f"CC {abbrev} {version}",
        f"a Creative Commons {full_name} {version}",
    ]
    for abbrev, full_name in _CC_TERMS.items()
    for version in ("3.0", "4.0")
}

# The standard GNU licence header, and the name and version to substitute for each licence.
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{} Public License as published by the Free Software Foundation, either version {} of the License, or
(at your option) any later version.
"""
_GNU_LICENSES = {
    "AGPL-3.0": ("Affero General", "3"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
}

# Standard headers and short licence texts, as published by the licence stewards.
APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
"""
ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
"""
BSD_GRANT = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
UNLICENSE_GRANT = """
This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means.
"""

TEMPLATES = (
    Template(ALL_RIGHTS_RESERVED, "All rights reserved."),
    Template("Apache-2.0", APACHE_HEADER),
    Template("MPL-2.0", MOZILLA_HEADER),
    Template("MIT", MIT_GRANT),
    Template("ISC", ISC_GRANT),
    Template("BSD-2-Clause", BSD_GRANT),
    Template("BSD-3-Clause", BSD_GRANT + BSD_THIRD_CLAUSE),
    Template("Unlicense", UNLICENSE_GRANT),
    *(
        Template(spdx, _GNU_HEADER.format(*header_args))
        for spdx, header_args in _GNU_LICENSES.items()
    ),
    *(
        Template(spdx, f"SPDX-License-Identifier: {spdx}")
        for spdx in _LICENSE_NAMES | _CC_LICENSE_NAMES
    ),
    *(
        Template(spdx, f"{prefix} {name}.")
        for spdx, names in (_LICENSE_NAMES | _CC_LICENSE_NAMES).items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
)
