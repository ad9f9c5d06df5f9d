"""Templates for detecting common licenses: one-line notices and opening passages of their texts."""

from __future__ import annotations

# Common names for each license, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the AGPLv3"),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC-BY-4.0": ("CC BY 4.0", "a Creative Commons Attribution 4.0 License"),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 License",
    ),
    "CC0-1.0": ("CC0 1.0", "the CC0 1.0 Universal Public Domain Dedication"),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GPLv3"),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1", "the LGPLv2.1"),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the LGPLv3"),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "Unlicense": ("the Unlicense",),
}
_NOTICE_PREFIXES = ("Licensed under", "Released under", "This work is licensed under")

# The standard GNU license header, followed by the name, version and date of each GNU license.
_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {0} License as published by the Free Software Foundation, either version {1} of the License,
    or (at your option) any later version. This program is distributed in the hope that it will be
    useful, but without any warranty; without even the implied warranty of merchantability or
    fitness for a particular purpose. See the GNU {0} License for more details."""
_GNU_LICENSES = {
    "AGPL-3.0": ("Affero General Public", "3", "19 November 2007"),
    "GPL-2.0": ("General Public", "2", "June 1991"),
    "GPL-3.0": ("General Public", "3", "29 June 2007"),
    "LGPL-2.1": ("Lesser General Public", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public", "3", "29 June 2007"),
}

# Key clauses of the other licenses.
_BSD_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution."""
_LICENSE_TEXTS = {
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "as is" basis, without
        warranties or conditions of any kind, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    "BSD-2-Clause": _BSD_CLAUSES,
    "BSD-3-Clause": f"""{_BSD_CLAUSES}
        Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written
        permission.""",
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# (SPDX identifier, text) pairs. A license can have several templates.
TEMPLATES = (
    *[
        (spdx, f"{prefix} {name}")
        for spdx in _LICENSE_NAMES
        for name in _LICENSE_NAMES[spdx]
        for prefix in _NOTICE_PREFIXES
    ],
    *[(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _LICENSE_NAMES],
    *[(spdx, _GNU_HEADER.format(*fields)) for spdx, fields in _GNU_LICENSES.items()],
    *[
        (spdx, "GNU {} License Version {}, {}".format(*fields))
        for spdx, fields in _GNU_LICENSES.items()
    ],
    (
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    *_LICENSE_TEXTS.items(),
)

# Every template contains one of these keywords, so passages without any can be filtered out.
LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "permission",
    "redistribut",
    "released",
    "rights reserved",
)
