"""Licence notices and texts that the licence scan looks for.

Each entry has a label, the phrases that a text must contain, and the wording. A blank line stands
where names, dates or other words of the licensor may come in between.
"""

LICENSES = (
    ("apache", ("apache license",), "Licensed under the Apache License, Version 2.0"),
    ("apache", ("licensed under the apache license", "except in compliance with the license"), """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License.
"""),
    ("bsd", ("redistribution and use in source and binary forms",), """
Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.

Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.

"AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.

BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING,
BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
THE POSSIBILITY OF SUCH DAMAGE.
"""),
    ("bsd-3", ("redistribution and use in source and binary forms",
               "may be used to endorse or promote products derived from this software"), """
Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

may be used to endorse or promote products derived from this software without specific prior written
permission.
"""),
    ("boost", ("boost software license",), "Distributed under the Boost Software License, Version 1.0."),
    ("cc-by", ("cc by",), "Licensed under CC BY 4.0"),
    ("cc-by-nc", ("cc by nc",), "Licensed under CC BY-NC 4.0"),
    ("cc-by-nd", ("cc by nd",), "Licensed under CC BY-ND 4.0"),
    ("cc-by-sa", ("cc by sa",), "Licensed under CC BY-SA 4.0"),
    ("gpl", ("general public license",),
     "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", ("terms of the gnu general public license",), """
is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
any later version.

is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more
details.
"""),
    ("agpl", ("gnu affero general public license",), """
is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public
License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
any later version.
"""),
    ("lgpl", ("lesser general public license",),
     "Licensed under the GNU Lesser General Public License, version 3"),
    ("isc", ("permission to use copy modify and or distribute this software for any purpose",), """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS.
"""),
    ("mit", ("mit license",), "Released under the MIT License"),
    ("mit", ("permission is hereby granted free of charge to any person obtaining a copy",), """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions
of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.

BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""),
    ("mpl", ("mozilla public license",), """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""),
    ("reserved", ("all rights reserved",), "All rights reserved"),
    ("unlicense", ("released into the public domain",), """
This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""),
    ("zlib", ("this software is provided as is without any express or implied warranty",
              "the origin of this software must not be misrepresented"), """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and
to alter it and redistribute it freely, subject to the following restrictions:

The origin of this software must not be misrepresented; you must not claim that you wrote the original
software.

Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.

This notice may not be removed or altered from any source distribution.
"""),
)
