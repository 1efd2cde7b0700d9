"""Common license texts and notices, in SPDX template markup."""

# (label, name) pairs. A name counts as a license mention wherever its words appear consecutively.
LICENSE_NAMES = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

_HOLDER = '<<var;name="holder";original="THE AUTHORS";match=".{1,120}">>'
_WORK = '<<var;name="work";original="This program";match=".{1,60}">>'
_ARTICLE = "<<beginOptional>>a<<endOptional>>"
_LICENSED_UNDER = (
    '<<var;name="grant";original="Licensed";match="licensed|released|distributed|available">>'
    " under <<beginOptional>>the<<beginOptional>>terms of the<<endOptional>><<endOptional>>"
)

_MIT = f"""
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice
    <<beginOptional>>(including the next paragraph)<<endOptional>>
    shall be included in all copies or substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
    LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
    CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = f"""
    Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this
    software for any purpose with or without fee is hereby granted, provided that the above
    copyright notice and this permission notice appear in all copies.
    THE SOFTWARE IS PROVIDED "AS IS" AND {_HOLDER} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
    SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.
"""

_BULLET = '<<var;name="bullet";original="1.";match=".{0,3}">>'
_BSD_CLAUSES = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    {_BULLET} Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    {_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""
_BSD_ENDORSEMENT = f"""
    {_BULLET} Neither the name of {_HOLDER} nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_BSD_WARRANTY = f"""
    THIS SOFTWARE IS PROVIDED BY {_HOLDER} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
    PARTICULAR PURPOSE ARE DISCLAIMED.
"""


def _gnu_notice(name: str, version: str) -> str:
    return f"""
        is free software: you can redistribute it and/or modify it under the terms of the {name}
        as published by the Free Software Foundation, <<beginOptional>>either<<endOptional>>
        version {version} <<beginOptional>>of the License<<endOptional>>
        <<beginOptional>>, or (at your option) any later version<<endOptional>>.
        <<beginOptional>>{_WORK} is distributed in the hope that it will be useful<<endOptional>>
    """


def _short_notice(name: str, version: str) -> str:
    return (
        f"{_LICENSED_UNDER} {name}, <<beginOptional>>version<<endOptional>> {version}"
    )


_GNU_LICENSES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)

_CREATIVE_COMMONS = (
    ("by", "Attribution"),
    ("by-sa", "Attribution-ShareAlike"),
    ("by-nd", "Attribution-NoDerivatives"),
    ("by-nc", "Attribution-NonCommercial"),
    ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)

# (label, template) pairs for full texts and notices. A label may have several templates.
TEMPLATES = (
    ("mit", _MIT),
    ("mit", f"{_LICENSED_UNDER} MIT License"),
    ("isc", _ISC),
    ("bsd-2-clause", _BSD_CLAUSES + _BSD_WARRANTY),
    ("bsd-3-clause", _BSD_CLAUSES + _BSD_ENDORSEMENT + _BSD_WARRANTY),
    ("apache-2.0", _short_notice("Apache License", "2.0")),
    (
        "mpl-2.0",
        "Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("cc0-1.0", _short_notice("CC0", "1.0")),
    ("all-rights-reserved", "All rights reserved"),
    *(
        (label, build_notice(name, version))
        for label, name, version in _GNU_LICENSES
        for build_notice in (_gnu_notice, _short_notice)
    ),
    *(
        (f"cc-{code}-{version}", _short_notice(f"{_ARTICLE} {name}", version))
        for code, title in _CREATIVE_COMMONS
        for name in (f"CC {code}", f"Creative Commons {title}")
        for version in ("3.0", "4.0")
    ),
)
