"""Texts of short public licences, and how texts name the licence they are under."""

#: Licence names as they appear in notices.
NAMES = {
    "MIT": ["the MIT License", "the MIT license (MIT)", "MIT"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache-2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2", "GPL-2.0"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3", "GPL-3.0"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the GNU LGPL v3", "LGPL-3.0"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the GNU AGPL v3", "AGPL-3.0"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0", "the Mozilla Public License 2.0", "MPL-2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License", "BSD-3-Clause"],
    "CC0-1.0": ["CC0 1.0", "the Creative Commons CC0 1.0 Universal License", "CC0-1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License", "CC-BY-4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0 International License"],
}

#: Sentences that put a text under a licence.
NOTICES = [
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "Published under {}.",
    "Available under {}.",
    "This work is licensed under {}.",
    "This text is licensed under {}.",
    "This document is licensed under {}.",
    "This project is licensed under {}.",
    "This software is released under {}.",
    "SPDX-License-Identifier: {}",
    "License: {}",
]

_AS_IS = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

#: Whole licences, without title and copyright line.
TEXTS = {
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE.
""",
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
""" + _AS_IS,
    "0BSD": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted.
""" + _AS_IS,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER,
}

#: Digests of the canonical form of whole longer licences, with and without the appendix on how to apply them.
DIGESTS = {
    "2f973fce6821968caa77d834b80cee7c": "Apache-2.0",
    "4225605d4c3647ef2075217a0d52c9ca": "Apache-2.0",
    "a90697331248535821cbca3716b02146": "Apache-2.0",
    "01297679267ad921516667ccd889865e": "Artistic-1.0-Perl",
    "93a180096f6cfcf2c0dd24f75c2eec48": "CC0-1.0",
    "49ffacd2fea52c0c124f0d16bc990c74": "GFDL-1.2",
    "2d7ce083c264cf7f093acc742260e501": "GFDL-1.3",
    "21fa8693acc5194a648fe02e11f65a72": "GPL-1.0",
    "738cc3b112640d95d4cd79a58967ecea": "GPL-1.0",
    "dbf3c47f5a8f127e58d08cabc1ebb916": "GPL-1.0",
    "5e39ace6e62f5a7fe9c17b4da986ad8c": "GPL-2.0",
    "68380dbeadb093b94ecf563db7312db7": "GPL-2.0",
    "f2c06efe640b4a281cbe5337cdde80ab": "GPL-2.0",
    "17e434cc6db7003444b088cb4cc81e91": "GPL-3.0",
    "444f95dc767ede978b60cfb20fbd0bca": "GPL-3.0",
    "b79359b5e391fd47146ff34ae3db7ec0": "GPL-3.0",
    "74cf7fcef3b29a39165a795b2cad3a3a": "LGPL-2.0",
    "97832943be1e344d51af5aee1b658e4f": "LGPL-2.0",
    "c396ba2f94537628797123bc12cd2d6e": "LGPL-2.0",
    "3054b3781b1af43f906dc753acad15ee": "LGPL-2.1",
    "eaf6afb73fc860a002bfbccbe6f07ce7": "LGPL-2.1",
    "f998bc436710cfece156aaa84fd26dd4": "LGPL-2.1",
    "b31b7335bc37919e8cdd79154e04d88d": "LGPL-3.0",
    "4ed6600fcf5321eb9dcd2181cde18632": "MPL-1.1",
    "7d4b8b0889da3c01eff3fe431102e6d6": "MPL-2.0",
}
