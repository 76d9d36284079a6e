"""Templates for licence detection: short notices, standard headers and the opening passages of full licence texts."""

ALL_RIGHTS_RESERVED = "All-Rights-Reserved"

# Creative Commons licence types, and the jurisdiction label used by each version.
_CC_KINDS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}

# The names that notices use for each licence, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "ISC": ["the ISC License"],
    "MPL-1.1": ["the Mozilla Public License, version 1.1"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL-1.0": ["the GNU General Public License, version 1"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3"],
    "LGPL-2.0": ["the GNU Library General Public License, version 2"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    **{
        f"CC-{kind}-{version}": [
            f"CC {kind} {version}",
            f"a Creative Commons {name} {version} {jurisdiction} License",
        ]
        for kind, name in _CC_KINDS.items()
        for version, jurisdiction in _CC_VERSIONS.items()
    },
    "Unlicense": ["the Unlicense"],
}
_NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "This work is licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
)

# The standard header recommended by the GNU licences, and the name and version to substitute for each.
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
    "later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
    "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."
)
_GNU_LICENSES = {
    "GPL-1.0": ("GNU General Public License", "1", "February 1989"),
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
}

# Grant clauses of the remaining licences.
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)
_LICENSE_PASSAGES = (
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. Unless required by applicable law or agreed to in writing, software distributed "
        'under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either '
        "express or implied. See the License for the specific language governing permissions and limitations under "
        "the License.",
    ),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-2-Clause", _BSD_TERMS),
    (
        "BSD-3-Clause",
        f"{_BSD_TERMS} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    (
        "MPL-1.1",
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not '
        "use this file except in compliance with the License. Software distributed under the License is distributed on "
        'an "AS IS" basis, WITHOUT WARRANTY OF ANY KIND, either express or implied. See the License for the specific '
        "language governing rights and limitations under the License.",
    ),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
)

TEMPLATES: tuple[tuple[str, str], ...] = (
    *(
        (spdx, notice.format(name))
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        for notice in _NOTICE_TEMPLATES
    ),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _LICENSE_NAMES),
    *(
        (spdx, _GNU_HEADER.format(name=name, version=version))
        for spdx, (name, version, _) in _GNU_LICENSES.items()
    ),
    *(
        (spdx, f"{name} Version {version}, {date}")
        for spdx, (name, version, date) in _GNU_LICENSES.items()
    ),
    *_LICENSE_PASSAGES,
)

# Names and conditions that distinguish licences. A passage containing one cannot match a licence that never uses it.
DISTINGUISHING_TERMS = (
    *"nc nd sa noncommercial noderivatives noderivs sharealike".split(),
    *"affero apache artistic eclipse gnu lesser mozilla".split(),
    *(
        "commons clause",
        "free documentation",
        "library general",
        "non commercial",
        "share alike",
    ),
)
