import time

import pytest

from linkrank.llm.licenses import find_licences, recognise

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files, to deal in the Software without restriction.

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."""

GPL = """This program is free software{0} you can redistribute it and/or modify
it under the terms of the GNU {1}General Public License as published by
the Free Software Foundation{2} either version {3} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU {1}General Public License for more details.

You should have received a copy of the GNU {1}General Public License
along with this program.  If not, see <https://www.gnu.org/licenses/>."""

MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""

APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""


ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications,
and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote it.
2. Altered source versions must be plainly marked as such.
3. This notice may not be removed or altered from any source distribution."""

UNLICENSE = """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""

BSD = """Copyright (c) 2020, A. Body
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

* Redistributions of source code must retain the above copyright notice.
* Redistributions in binary form must reproduce the above copyright notice.
* Neither the name of the copyright holder nor the names of its
  contributors may be used to endorse or promote products derived from
  this software without specific prior written permission."""


def hashed(text):
    return "#!/bin/sh\n" + "\n".join(f"# {line}".rstrip() for line in text.splitlines()) + "\n\nexit 0"


def comment(text):
    return "/*\n" + "\n".join(f" * {line}".rstrip() for line in text.splitlines()) + "\n */\nint x;"


@pytest.mark.parametrize("form", [str, comment, hashed, lambda text: " ".join(text.split())])
@pytest.mark.parametrize(
    ("text", "licence"),
    [
        (GPL.format(";", "", ";", 2), "GPL-2.0-or-later"),
        (GPL.format(":", "", ",", 3), "GPL-3.0-or-later"),
        (GPL.format(";", "Lesser ", ";", "2.1"), "LGPL-2.1-or-later"),
        (MPL, "MPL-2.0"),
        (APACHE, "Apache-2.0"),
        (MIT, "MIT"),
        (ZLIB, "Zlib"),
        (UNLICENSE, "Unlicense"),
        (BSD, "BSD-3-Clause"),
    ],
)
def test_standard_notices(text, licence, form):
    assert recognise(form(text))[0] == [licence]


@pytest.mark.parametrize(
    ("text", "licences"),
    [
        (None, []),
        ("", []),
        ("A driver's licence costs money.", []),
        ("It does.\nReleased under the MIT License.", ["MIT"]),
        ("Some text. Licensed under the Apache License, Version 2.0.\nMore", ["Apache-2.0"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0-only"]),
        ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        ("// SPDX-License-Identifier: BSD-3-Clause\nint x;", ["BSD-3-Clause"]),
        ("# SPDX-License-Identifier: Apache-2.0\nimport os", ["Apache-2.0"]),
        ("/* SPDX-License-Identifier: GPL-2.0-only */", ["GPL-2.0-only"]),
        ("SPDX-License-Identifier: GPL-2.0+", ["GPL-2.0-or-later"]),
        ("Licensed under the MIT License; see the file.", ["MIT"]),
        ("This project is licensed under the MIT License - see the LICENSE file.", ["MIT"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
        ("Licensed under Creative Commons Attribution-NonCommercial-NoDerivs 3.0.", ["CC-BY-NC-ND-3.0"]),
        ("Distributed under the Boost Software License, Version 1.0. (See a copy at the site)", ["BSL-1.0"]),
        ("This program is made available under the terms of the Eclipse Public License v2.0 which comes with it.", ["EPL-2.0"]),
        ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
        ("// SPDX-License-Identifier: (MIT OR Apache-2.0)\nint x;", ["MIT", "Apache-2.0"]),
        ("/* SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note */", ["GPL-2.0-only"]),
        ("SPDX-License-Identifier: Beerware", ["Beerware"]),
        ("# Tool\n\n## License\n\nMIT\n\n## Thanks", ["MIT"]),
        ('{"name": "x", "license": "GPLv3+"}', ["GPL-3.0-or-later"]),
        ("You need a permission to drive under the bridge. A license is required.", []),
        ("All rights reserved.\nText", []),
        (f"Copyright (c) 2020 A. Body\n\n{MIT}", ["MIT"]),
        ("Licensed under the Odd Licence of our town.", ["unknown"]),
        ("Released under the MIT License. Licensed under CC BY 4.0. Released under the MIT License.", ["MIT", "CC-BY-4.0"]),
    ],
)
def test_licences(text, licences):
    assert recognise(text)[0] == licences


def test_long_comments_take_no_longer_than_their_length():
    lines = "\n".join(" * This software may be used under the license of line; it is free software:" for _ in range(30_000))
    start = time.perf_counter()
    recognise(lines)
    assert time.perf_counter() - start < 5


def test_every_row_has_an_answer(spark):
    rows = [(1, "Released under the MIT License.", 1), (1, "Released under the MIT License.", 2), (None, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licences int")
    found = find_licences(docs).collect()
    assert sorted(map(str, (r.licences for r in found))) == ["['MIT']", "['MIT']", "[]"]
    assert find_licences(docs.limit(0)).collect() == []
