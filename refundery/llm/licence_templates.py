"""Built-in templates: the public texts and notices of common licences, labelled by SPDX id.

Short licences are included in full. Long licences are represented by their title and standard
notice, which is enough to match their full text too.
"""

# "All rights reserved" is not a licence, so any licence in the same file takes precedence.
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

SPDX_TAG = "SPDX-License-Identifier:"

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
the following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_NO_ENDORSEMENT = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR
ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR
THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE
FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS
OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING
OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""

_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors
be held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications,
and to alter it and redistribute it freely, subject to the following restrictions:
The origin of this software must not be misrepresented; you must not claim that you wrote the original
software. If you use this software in a product, an acknowledgment in the product documentation would be
appreciated but is not required.
Altered source versions must be plainly marked as such, and must not be misrepresented as being the
original software.
This notice may not be removed or altered from any source distribution.
"""

APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License.
"""

_MOZILLA_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_GNU_NOTICE = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option)
any later version.
"""

# SPDX id, name, version and date of the GNU licences.
_GNU_LICENCES = (
    ("GPL-1.0", "GNU General Public License", "1", "February 1989"),
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
)

# The same fields for the GNU documentation licences, which do not use the software notice.
_GNU_DOCUMENTATION_LICENCES = (
    ("GFDL-1.2", "GNU Free Documentation License", "1.2", "November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License", "1.3", "3 November 2008"),
)

# Short and long names of the Creative Commons licences.
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

# Creative Commons versions, mapped to the labels used in licence titles.
_CREATIVE_COMMONS_VERSIONS = {
    "2.0": "2.0 Generic",
    "2.5": "2.5 Generic",
    "3.0": "3.0 Unported",
    "4.0": "4.0 International",
}

# Licence names as they appear in titles and sentences.
_LICENCE_NAMES = (
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Zlib", "the zlib License"),
    ("BSL-1.0", "the Boost Software License, Version 1.0"),
    ("PSF-2.0", "the Python Software Foundation License Version 2"),
    ("Artistic-1.0", "the Artistic License"),
    ("Artistic-2.0", "the Artistic License 2.0"),
    ("EPL-1.0", "the Eclipse Public License v 1.0"),
    ("EPL-2.0", "the Eclipse Public License v 2.0"),
    ("CDDL-1.0", "the Common Development and Distribution License (CDDL) Version 1.0"),
    ("EUPL-1.2", "the European Union Public Licence v. 1.2"),
    ("OFL-1.1", "the SIL Open Font License, Version 1.1"),
    ("MPL-1.1", "the Mozilla Public License, Version 1.1"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *(
        (spdx_id, f"the {name}, version {version}")
        for spdx_id, name, version, _ in _GNU_LICENCES + _GNU_DOCUMENTATION_LICENCES
    ),
    *(
        (f"CC-{short_name}-{version}", alias)
        for short_name, long_name in _CREATIVE_COMMONS
        for version, version_label in _CREATIVE_COMMONS_VERSIONS.items()
        for alias in (
            f"CC {short_name} {version}",
            f"a Creative Commons {long_name} {version_label} License",
        )
    ),
)

_NOTICE_PREFIXES = ("This work is licensed under", "Released under", "")

# (SPDX id, template text) pairs. A licence can have several templates.
TEMPLATES = (
    ("MIT", MIT),
    ("ISC", _ISC),
    ("Zlib", _ZLIB),
    ("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER),
    ("Apache-2.0", APACHE_NOTICE),
    (
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    ("MPL-2.0", _MOZILLA_NOTICE),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (RIGHTS_RESERVED, "All rights reserved."),
    *(
        (spdx_id, _GNU_NOTICE.format(name=name, version=version))
        for spdx_id, name, version, _ in _GNU_LICENCES
    ),
    *(
        (spdx_id, f"{name} Version {version}, {date}")
        for spdx_id, name, version, date in _GNU_LICENCES + _GNU_DOCUMENTATION_LICENCES
    ),
    *(
        (spdx_id, f"{prefix} {name}.")
        for spdx_id, name in _LICENCE_NAMES
        for prefix in _NOTICE_PREFIXES
    ),
    *(
        (spdx_id, f"{SPDX_TAG} {spdx_id}")
        for spdx_id in (*dict(_LICENCE_NAMES), "Unlicense")
    ),
)
