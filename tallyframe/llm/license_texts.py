"""Licence notices, short licences and passages of long ones to look for, by SPDX identifier.

The wording is that of the licences themselves or of the notices by which works
usually name them.  Passages of long licences are ones that set them apart from their kin."""

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General "
    "Public License as published by the Free Software Foundation, either version {version} of the License, or (at "
    "your option) any later version."
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
    "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
    "following conditions: The above copyright notice and this permission notice shall be included in all "
    "copies or substantial portions of the Software."
)
_MIT_WARRANTY = (
    " THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO "
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, "
    "TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_BSD_NAMES = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written permission."
)
_BSD_WARRANTY = (
    " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_GPL_INTERACTIVE = (
    "If the modified program normally reads commands interactively when run, you must cause it, when started running for "
    "such interactive use in the {way} way, to print or display an announcement including an appropriate copyright notice"
)
_CC = (
    "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this "
    "Creative Commons {kind} 4.0 International Public License (\"Public License\"). To the extent this Public License may be "
    "interpreted as a contract, You are granted the Licensed Rights in consideration of Your acceptance of these terms and conditions"
)

#: (identifier, text) pairs; an identifier may have several texts.
TEMPLATES: list[tuple[str, str]] = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", _MIT),
    ("MIT", _MIT + _MIT_WARRANTY),
    ("BSD-2-Clause", _BSD),
    ("BSD-2-Clause", _BSD + _BSD_WARRANTY),
    ("BSD-3-Clause", _BSD + _BSD_NAMES),
    ("BSD-3-Clause", _BSD + _BSD_NAMES + _BSD_WARRANTY),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("GPL-2.0", _GNU.format(kind="", version="2")),
    ("GPL-3.0", _GNU.format(kind="", version="3")),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", _GNU.format(kind="Lesser ", version="3")),
    ("AGPL-3.0", _GNU.format(kind="Affero ", version="3")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
                "to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Apache-2.0", "Grant of Copyright License. Subject to the terms and conditions of this License, each Contributor hereby "
                   "grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license "
                   "to reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and distribute "
                   "the Work and such Derivative Works in Source or Object form."),
    ("GPL-1.0", _GPL_INTERACTIVE.format(way="simplest and most usual")),
    ("GPL-2.0", _GPL_INTERACTIVE.format(way="most ordinary")),
    ("GPL-3.0", "but the special requirements of the GNU Affero General Public License, section 13, concerning interaction "
                "through a network will apply to the combination as such."),
    ("AGPL-3.0", "if you modify the Program, your modified version must prominently offer all users interacting with it "
                 "remotely through a computer network (if your version supports such interaction) an opportunity to receive "
                 "the Corresponding Source of your version"),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
                 "(at your option) any later version."),
    ("LGPL-2.1", "we suggest you first think carefully about whether this license or the ordinary General Public License "
                 "is the better strategy to use in any particular case, based on the explanations below."),
    ("LGPL-2.0", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library "
                 "General Public License as published by the Free Software Foundation; either version 2 of the License, or "
                 "(at your option) any later version."),
    ("LGPL-2.0", "This license is quite different from the ordinary one; be sure to read it in full, and don't assume that "
                 "anything in it is the same as in the ordinary license."),
    ("LGPL-3.0", "You may convey a Combined Work under terms of your choice that, taken together, effectively do not restrict "
                 "modification of the portions of the Library contained in the Combined Work and reverse engineering for "
                 "debugging such modifications"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not "
                "use this file except in compliance with the License. You may obtain a copy of the License at "
                "http://www.mozilla.org/MPL/"),
    ("MPL-1.1", "under intellectual property rights (other than patent or trademark) Licensable by Initial Developer to use, "
                "reproduce, modify, display, perform, sublicense and distribute the Original Code (or portions thereof) with "
                "or without Modifications, and/or as part of a Larger Work"),
    ("MPL-1.1", "under intellectual property rights (other than patent or trademark) Licensable by Contributor, to use, "
                "reproduce, modify, display, perform, sublicense and distribute the Modifications created by such Contributor "
                "(or portions thereof) either on an unmodified basis, with other Modifications, as Covered Code and/or as part "
                "of a Larger Work"),
    ("MPL-2.0", "under intellectual property rights (other than patent or trademark) Licensable by such Contributor to use, "
                "reproduce, make available, modify, display, perform, distribute, and otherwise exploit its Contributions, "
                "either on an unmodified basis, with Modifications, or as part of a Larger Work"),
    ("CC-BY-4.0", _CC.format(kind="Attribution")),
    ("CC-BY-SA-4.0", _CC.format(kind="Attribution-ShareAlike")),
    ("CC-BY-NC-4.0", _CC.format(kind="Attribution-NonCommercial")),
    ("CC-BY-ND-4.0", _CC.format(kind="Attribution-NoDerivatives")),
    ("CC-BY-NC-SA-4.0", _CC.format(kind="Attribution-NonCommercial-ShareAlike")),
    ("CC-BY-NC-ND-4.0", _CC.format(kind="Attribution-NonCommercial-NoDerivatives")),
    ("CC0-1.0", "To the greatest extent permitted by, but not in contravention of, applicable law, Affirmer hereby overtly, "
                "fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of Affirmer's "
                "Copyright and Related Rights"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software. Permission is granted to anyone to use this "
             "software for any purpose, including commercial applications, and to alter it and redistribute it freely, "
             "subject to the following restrictions"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
                "and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, "
                "distribute, execute, and transmit the Software, and to prepare derivative works of the Software"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "\"Secondary License\" means either the GNU General Public License, Version 2.0, or any later versions of that "
                "license, including any exceptions or additional permissions as identified by the initial Contributor."),
]
