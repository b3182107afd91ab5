"""Known licences: full texts, and the short notices that name a licence."""

from pathlib import Path

# Long full texts, one file for each SPDX id.
LONG_TEXTS = Path(__file__).parent / "licenses"

# What may follow, on how to apply the licence, is often left out or filled in.
END = "END OF TERMS AND CONDITIONS"

# SPDX id -> names by which notices call the licence.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU GPL version 2", "GPL-2.0-only"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU GPL version 3", "GPL-3.0-only"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "LGPL-3.0-only"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "AGPL-3.0-only"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD-3-Clause"],
    "ISC": ["ISC License", "ISC"],
    "CC0-1.0": ["CC0 1.0", "CC0-1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "CC-BY-4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}

# Wordings of a notice; {} stands for a name.
NOTICES = [
    "Licensed under {}",
    "Licensed under the {}",
    "Released under {}",
    "Released under the {}",
    "Distributed under the {}",
    "This work is licensed under {}",
    "This work is licensed under the {}",
    "This work is licensed under a {}",
    "SPDX-License-Identifier: {}",
]

# Notices that name no licence.
OTHER_NOTICES = {"LicenseRef-all-rights-reserved": ["All rights reserved"]}

_PERMISSION = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted"""

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE
LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING
OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""

_BSD_AS_IS = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

# SPDX id -> full text, without title and copyright line.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions
of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE.""",
    "ISC": f"{_PERMISSION}, provided that the above copyright notice and this permission notice appear in all copies.\n\n{_AS_IS}",
    "0BSD": f"{_PERMISSION}.\n\n{_AS_IS}",
    "BSD-2-Clause": _BSD_TERMS + _BSD_AS_IS,
    "BSD-3-Clause": _BSD_TERMS + _BSD_NAMES + _BSD_AS_IS,
}

# Full texts often start with the licence's name.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License"],
    "0BSD": ["BSD Zero Clause License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
}


def long_texts() -> list[tuple[str, str]]:
    """``(licence, text)`` of the texts in ``LONG_TEXTS``, whole and cut off after ``END``."""
    texts = [(file.stem, file.read_text(encoding="utf-8")) for file in sorted(LONG_TEXTS.glob("*.txt"))]
    return texts + [(spdx, text[: text.index(END) + len(END)]) for spdx, text in texts if END in text]


def known_texts() -> list[tuple[str, str]]:
    """``(licence, text)`` of every known full text, with and without title, and every notice."""
    full = [(spdx, title + body) for spdx, body in TEXTS.items() for title in ["", *(f"{t}\n\n" for t in TITLES[spdx])]]
    notices = [(spdx, form.format(name)) for spdx, names in NAMES.items() for name in names for form in NOTICES]
    return full + long_texts() + notices + [(spdx, text) for spdx, texts in OTHER_NOTICES.items() for text in texts]
