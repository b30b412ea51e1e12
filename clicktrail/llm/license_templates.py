"""Templates for common licenses: short references, titles and standard notices."""

from pyspark.sql import DataFrame, SparkSession

from clicktrail.sources.tables import literal_table

RIGHTS_RESERVED = "LicenseRef-Proprietary"
# Labels boilerplate shared by many licenses. A passage whose best match has this label declares no license.
NO_ASSERTION = "NOASSERTION"

# Maps each SPDX identifier to the names commonly used to cite the license.
NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the AGPLv3"),
    "Apache-2.0": ("the Apache License, Version 2.0",),
    "Artistic-1.0": ("the Artistic License",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0", "the CC0 1.0 Universal Public Domain Dedication"),
    "GFDL-1.2": ("the GNU Free Documentation License, version 1.2",),
    "GFDL-1.3": ("the GNU Free Documentation License, version 1.3",),
    "GPL-1.0": ("the GNU General Public License, version 1",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GPLv3"),
    "ISC": ("the ISC License",),
    "LGPL-2.0": ("the GNU Library General Public License, version 2",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the LGPLv3"),
    "MIT": ("the MIT License",),
    "MPL-1.1": ("the Mozilla Public License, version 1.1",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "Unlicense": ("the Unlicense",),
}

CITATIONS = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Distributed under {}.",
)

# Opening headings from the full texts of the longer licenses.
TITLES = {
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "CC0-1.0": "CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "GPL-1.0": "GNU General Public License Version 1, February 1989",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}

_GNU_DISCLAIMER = (
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
    "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details."
)
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as "
    "published by the Free Software Foundation, either version {1} of the License, or (at your option) any later "
    "version. " + _GNU_DISCLAIMER
)
_GNU_LIBRARY_NOTICE = _GNU_NOTICE.replace("This program", "This library")
_BSD_TEXT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution. {} This software is provided by the copyright holders and contributors as is and "
    "any express or implied warranties, including, but not limited to, the implied warranties of merchantability and "
    "fitness for a particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable "
    "for any direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited "
    "to, procurement of substitute goods or services; loss of use, data, or profits; or business interruption) however "
    "caused and on any theory of liability, whether in contract, strict liability, or tort (including negligence or "
    "otherwise) arising in any way out of the use of this software, even if advised of the possibility of such damage."
)

# Standard notices for the longer licenses, and full texts for the short ones.
NOTICES = {
    "AGPL-3.0": _GNU_NOTICE.format("Affero General Public License", 3),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on "
        "an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for "
        "the specific language governing permissions and limitations under the License."
    ),
    "BSD-2-Clause": _BSD_TEXT.format(""),
    "BSD-3-Clause": _BSD_TEXT.format(
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."
    ),
    "GPL-1.0": _GNU_NOTICE.format("General Public License", 1).replace(
        "1 of the License", "1"
    ),
    "GPL-2.0": _GNU_NOTICE.format("General Public License", 2),
    "GPL-3.0": _GNU_NOTICE.format("General Public License", 3),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies. The "
        "software is provided as is and the author disclaims all warranties with regard to this software including all "
        "implied warranties of merchantability and fitness. In no event shall the author be liable for any special, "
        "direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or "
        "profits, whether in an action of contract, negligence or other tortious action, arising out of or in "
        "connection with the use or performance of this software."
    ),
    "LGPL-2.0": _GNU_LIBRARY_NOTICE.format("Library General Public License", 2),
    "LGPL-2.1": _GNU_LIBRARY_NOTICE.format("Lesser General Public License", 2.1),
    "LGPL-3.0": _GNU_NOTICE.format("Lesser General Public License", 3),
    RIGHTS_RESERVED: "All rights reserved.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
        "and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The "
        "above copyright notice and this permission notice shall be included in all copies or substantial portions of "
        "the Software. The Software is provided as is, without warranty of any kind, express or implied, including but "
        "not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no "
        "event shall the authors or copyright holders be liable for any claim, damages or other liability, whether in "
        "an action of contract, tort or otherwise, arising from, out of or in connection with the Software or the use "
        "or other dealings in the Software."
    ),
    "MPL-1.1": (
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License); you may not "
        "use this file except in compliance with the License. You may obtain a copy of the License at "
        "https://www.mozilla.org/MPL/"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def common_templates(spark: SparkSession) -> DataFrame:
    """Return the templates as a DataFrame of ``license`` and ``text``, with several rows per license."""
    rows = [
        (spdx_id, fmt.format(name))
        for spdx_id, names in NAMES.items()
        for name in names
        for fmt in CITATIONS
    ]
    rows += [(spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in NAMES]
    rows.append((NO_ASSERTION, _GNU_DISCLAIMER.format("General Public License")))
    return literal_table(
        spark, [*rows, *TITLES.items(), *NOTICES.items()], "license string, text string"
    )
