"""Common licence texts and notices in SPDX template markup, keyed by label."""

from __future__ import annotations


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _replaceable(name: str, pattern: str = ".+") -> str:
    return f'<<var;name="{name}";match="{pattern}">>'


_HOLDER = _replaceable("holder")
_THE = _optional("the")
_VERSION = _optional("version")
_UNDER_THE = f"under {_optional('the terms of')} {_THE}"

# The shortest phrases that identify a licence, as plain text without markup.
KEY_PHRASES = {
    "mit": "under the MIT License",
    "apache-2": "Apache License, Version 2",
    "cc-by-nc": "CC BY-NC",
}

_MIT = f"""{_optional(f"{_THE} MIT License {_optional('(MIT)')}")}
{_optional(f"Copyright {_replaceable('copyright')}")}
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice {_optional("(including the next paragraph)")}
shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = f"""{_optional("ISC License")} {_optional(f"Copyright {_replaceable('copyright')}")}
Permission to use, copy, modify, and {_optional("or")} distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND {_HOLDER} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {_HOLDER} BE
LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER
RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BULLET = _replaceable("bullet", ".{0,3}")
_NO_ENDORSEMENT = f"""{_BULLET} Neither the name of {_HOLDER} nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""


def _bsd_template(third_clause: str = "") -> str:
    return f"""{_optional(f"Copyright {_replaceable('copyright')}")}
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
{_BULLET} Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.
{_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. {third_clause}
THIS SOFTWARE IS PROVIDED BY {_HOLDER} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT
NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
SUCH DAMAGE."""


_APACHE_NOTICE = f"""Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this {_replaceable("work")} except in compliance with the License.
{_optional("You may obtain a copy of the License at")}"""

_MOZILLA_NOTICE = f"""This Source Code Form is subject to the terms of the Mozilla Public License,
{_replaceable("version", "v|version")} 2.0."""

_UNLICENSE = "This is free and unencumbered software released into the public domain."


def _gnu_templates(variant: str, version: str) -> list[str]:
    name = f"GNU {variant} General Public License"
    publisher = f"as published by the Free Software Foundation, {_optional('either')}"
    or_later_clause = _optional("of the License, or (at your option) any later version")
    return [
        f"{_UNDER_THE} {name} {_optional(publisher)} version {version} {or_later_clause}",
        f"{_UNDER_THE} {name} v{version}",
    ]


def _creative_commons_templates(code: str, terms: str) -> list[str]:
    version = f"{_replaceable('version', '[1-4]')}.0"
    return [f"CC {code} {version}", f"Creative Commons Attribution {terms} {version}"]


LICENSE_TEXTS = {
    "agpl-3": _gnu_templates("Affero", "3"),
    "all-rights-reserved": ["All rights reserved"],
    "apache-2": [_APACHE_NOTICE, f"{_UNDER_THE} Apache {_optional('License')} 2.0"],
    "bsd-2-clause": [_bsd_template()],
    "bsd-3-clause": [_bsd_template(_NO_ENDORSEMENT)],
    "cc-by": _creative_commons_templates("BY", ""),
    "cc-by-nc": ["Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": _creative_commons_templates("BY-ND", "NoDerivatives"),
    "cc-by-sa": _creative_commons_templates("BY-SA", "ShareAlike"),
    "cc0": ["CC0 1.0"],
    "gpl-2": _gnu_templates("", "2"),
    "gpl-3": _gnu_templates("", "3"),
    "isc": [_ISC],
    "lgpl-2.1": _gnu_templates("Lesser", "2.1"),
    "lgpl-3": _gnu_templates("Lesser", "3"),
    "mit": [_MIT, "under the terms of the MIT License"],
    "mpl-2": [_MOZILLA_NOTICE, f"{_UNDER_THE} Mozilla Public License {_VERSION} 2.0"],
    "unlicense": [_UNLICENSE],
}
