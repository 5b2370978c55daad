"""Templates for common license texts and their standard notices, written in ``token_automata`` markup."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text pattern for the license ``label``, with the ``confidence`` (0 to 1) that a match means it applies."""

    label: str
    confidence: float
    markup: str


MENTION, NOTICE, FULL_TEXT = 0.5, 0.8, 1.0

LICENSE_NAMES = (
    LicenseTemplate("mit", MENTION, "MIT License"),
    LicenseTemplate("apache", MENTION, "Apache License"),
    LicenseTemplate("gpl", MENTION, "General Public License"),
)

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of <<var;name="work">>, to deal in the
<<var;name="work";words=1>> without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the <<var;name="work";words=1>>, and to permit persons to whom
the <<var;name="work is";words=2>> furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>>
shall be included in all copies or substantial portions of the <<var;name="work";words=1>>.
THE <<var;name="work is";words=2>> PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL <<var;name="holders">> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE <<var;name="work";words=1>> OR THE USE OR OTHER
DEALINGS IN THE <<var;name="work";words=1>>.
"""

_ISC = """
Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies. THE SOFTWARE IS PROVIDED "AS IS" AND <<var;name="holder">> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
<<beginOptional>>1.<<endOptional>> Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.
<<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_NO_ENDORSEMENT = """
<<beginOptional>>3.<<endOptional>> Neither the name of <<var;name="holder">> nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY <<var;name="holders">> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES'

_APACHE_NOTICE = """
under the Apache License, Version 2.0 <<beginOptional>>(the "License"); you may not use this
<<var;name="work";words=1>> except in compliance with the License.<<endOptional>>
"""

_UNDER_THE = "under <<beginOptional>>the terms of<<endOptional>> the"
_LICENSED_UNDER = (
    'licensed under <<beginOptional>><<var;name="article";words=1>><<endOptional>>'
)

_GNU_LICENSES = {"gpl": "GNU", "lgpl": "GNU Lesser", "agpl": "GNU Affero"}

_CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

STANDARD_TEMPLATES = (
    *LICENSE_NAMES,
    LicenseTemplate("mit", FULL_TEXT, _MIT),
    LicenseTemplate("isc", FULL_TEXT, _ISC),
    LicenseTemplate("bsd-2-clause", FULL_TEXT, _BSD_CONDITIONS + _BSD_DISCLAIMER),
    LicenseTemplate(
        "bsd-3-clause",
        FULL_TEXT,
        _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    ),
    LicenseTemplate("mit", NOTICE, f"{_UNDER_THE} MIT License"),
    LicenseTemplate("apache", NOTICE, _APACHE_NOTICE),
    LicenseTemplate(
        "mpl", NOTICE, "subject to the terms of the Mozilla Public License"
    ),
    LicenseTemplate(
        "unlicense",
        NOTICE,
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("all-rights-reserved", NOTICE, "All rights reserved"),
    *(
        LicenseTemplate(label, NOTICE, f"{_UNDER_THE} {name} General Public License")
        for label, name in _GNU_LICENSES.items()
    ),
    *(
        LicenseTemplate(f"cc-{code}", NOTICE, f"{_LICENSED_UNDER} {name} {version}")
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
        for name in (f"CC {code}", f"Creative Commons {terms}")
        for version in ("3.0", "4.0")
    ),
)
