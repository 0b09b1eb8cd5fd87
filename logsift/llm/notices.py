"""Licence notices and texts by SPDX identifier, with the words that tell versions and variants apart."""

_GNU = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
_GNU_FORMS = (
    "This work is licensed under the GNU {} Public License, version {}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version {} of the License",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation; version {} of the License",
)
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_FORMS = (
    "Licensed under CC {0} {2}.",
    "This work is licensed under a Creative Commons {1} {2} {3} License.",
)
_BSD_2 = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)

NOTICES = (
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
        "Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT "
        "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT "
        "SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION "
        "OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
        "DEALINGS IN THE SOFTWARE.",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("BSD-2-Clause", _BSD_2),
    (
        "BSD-3-Clause",
        f"{_BSD_2} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    *((name, form.format(kind, version)) for name, kind, version in _GNU for form in _GNU_FORMS),
    *(
        (f"CC-{code}-{version}", form.format(code, kind, version, scope))
        for code, kind in _CREATIVE_COMMONS.items()
        for version, scope in (("4.0", "International"), ("3.0", "Unported"))
        for form in _CREATIVE_COMMONS_FORMS
    ),
)

# A notice counts only if the matched stretch has the same of these words as the notice itself.
TELLING = {
    "MIT": "MIT",
    "Apache": "Apache 1.0 1.1 2.0",
    "BSD": "endorse",
    "ISC": "appear",
    "MPL": "Mozilla 1.0 1.1 2.0",
    "GPL": "Lesser Library Affero 1 2 2.0 2.1 3 3.0",
    "CC": " ".join([*_CREATIVE_COMMONS, *_CREATIVE_COMMONS.values(), "1.0 2.0 2.5 3.0 4.0"]),
}
TELLING["LGPL"] = TELLING["AGPL"] = TELLING["GPL"]
