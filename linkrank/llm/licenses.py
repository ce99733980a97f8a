"""Recognises licences by their sentences.

A text is cut into sentences, each is normalised, and every licence phrase in it
becomes that phrase's identifier. Ordered rules then match runs of identifiers
against licences: the longest, most specific rule first, each identifier used once. A
sentence that grants a licence which no phrase or rule explains is reported as
``unknown``.

A licence has one name however it is stated: its SPDX name, such as ``Apache-2.0`` or
``GPL-2.0-or-later``. Names in SPDX lines that aren't listed here stay as written.

Null and empty texts have no licence. Repeated documents get equal answers. The time
for a text grows in proportion to its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.words import slices
from linkrank.sources.tables import read_table

#: Every sentence below holds one of these, so other texts needn't be cut up.
MARKERS = ("licen", "copyright", "permission", "redistribut", "warrant", "all rights reserved", "public domain", "spdx", "under the terms", "advertising materials", "this software", "this notice")

#: How licences are called in normalised text, without the word "license" and the version.
LICENCES = {
    "MIT": r"mit|expat|mit expat",
    "ISC": r"isc",
    "Zlib": r"zlib(?: libpng)?",
    "Unlicense": r"unlicense",
    "WTFPL": r"wtfpl",
    "0BSD": r"0bsd|zero clause bsd|bsd zero clause",
    "BSD-2-Clause": r"simplified bsd|freebsd|(?:2|two) clause bsd|bsd (?:2|two) clause",
    "BSD-3-Clause": r"(?:new|modified|revised) bsd|(?:3|three) clause bsd|bsd (?:3|three) clause",
    "BSD-4-Clause": r"original bsd|(?:4|four) clause bsd|bsd (?:4|four) clause",
    "BSD": r"bsd(?: style)?",
    "BSL-1.0": r"boost(?: software)?|bsl",
    "CC0-1.0": r"(?:creative commons )?(?:cc0|cc zero|zero)(?: 1.0)?(?: universal)?",
    "PSF-2.0": r"python software foundation|psf",
    "Apache": r"apache(?: software)?",
    "Artistic": r"artistic",
    "CDDL": r"common development and distribution|cddl",
    "EPL": r"eclipse public|epl",
    "EUPL": r"european union public|eupl",
    "MPL": r"mozilla public|mpl",
    "OFL": r"(?:sil )?open font|ofl",
    "AGPL": r"(?:gnu )?(?:affero general public|agpl)",
    "LGPL": r"(?:gnu )?(?:(?:lesser|library) general public|lgpl)",
    "GPL": r"(?:gnu )?(?:general public|gpl)",
    "GFDL": r"(?:gnu )?(?:free documentation|gfdl)",
    "CC": r"(?:cc|creative commons)(?: (?:by|nc|sa|nd|attribution|non ?commercial|share ?alike|no ?deriv(?:ative)?s?))+",
}
#: Licences whose name ends with the version that a text states.
VERSIONED = {"Apache", "Artistic", "CDDL", "EPL", "EUPL", "MPL", "OFL", "AGPL", "LGPL", "GPL", "GFDL", "CC"}
#: Of these, those whose name also says whether later versions may be chosen.
GNU = {"AGPL", "LGPL", "GPL", "GFDL"}
#: Terms of Creative Commons licences by the first letters of their words.
TERMS = {"by": "BY", "at": "BY", "nc": "NC", "non": "NC", "sa": "SA", "sh": "SA", "nd": "ND", "nod": "ND", "no ": "ND"}

#: Identifiers of phrases that licence texts are made of.
SENTENCES = {
    "apache-comply": r"you may not use this file except in compliance with the license",
    "apache-obtain": r"you may obtain a copy of the license at",
    "apache-as-is": r"software distributed under the license is distributed on an as is basis",
    "apache-see": r"see the license for the specific language governing permissions and limitations under the license",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": r"the above copyright notice and this permission notice(?: including the next paragraph)? shall be included in all copies or substantial portions of the software",
    "as-is": r"the software is provided as is",
    "isc-grant": r"permission to use copy modify and(?: or)? distribute this software(?: and its documentation)? for any purpose with or without fee is hereby granted",
    "isc-notice": r"provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd-endorse": r"neither the names? of (?:\S+ ){1,40}?may be used to endorse or promote products derived from this software",
    "bsd-as-is": r"this software is provided by (?:\S+ ){1,20}?as is",
    "zlib-as-is": r"this software is provided as is without any express or implied warranty",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose including commercial applications",
    "zlib-origin": r"the origin of this software must not be misrepresented",
    "zlib-altered": r"altered source versions must be plainly marked as such",
    "zlib-notice": r"this notice may not be removed or altered from any source distribution",
    "boost-grant": r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation",
    "boost-notice": r"the copyright notices in the software and this entire statement",
    "unlicense-free": r"this is free and unencumbered software released into the public domain",
    "unlicense-anyone": r"anyone is free to copy modify publish use compile sell or distribute this software",
    "gpl-warranty": r"this (?:program|library|software) is distributed in the hope that it will be useful",
    "public-domain": r"(?:this|the) (?:work|software|file|code|program) (?:is|has been|was)(?: hereby)? (?:in|(?:released|placed|put) (?:in|into|to)|dedicated to) the public domain",
    "rights": r"all rights reserved",
    "copyright": r"copyright (?:c|\d{4})",
}
#: Licences in the order in which they are tried, as runs of identifiers; those in brackets may be missing.
#: A licence called by its name is ``named``, and keeps that name.
RULES = (
    ("MIT", ("mit-grant", "mit-notice", "[as-is]")),
    ("ISC", ("isc-grant", "isc-notice", "[as-is]")),
    ("0BSD", ("isc-grant", "[as-is]")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "[bsd-endorse]", "[bsd-as-is]")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse", "[bsd-as-is]")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "[bsd-as-is]")),
    ("Zlib", ("[zlib-as-is]", "zlib-grant", "[zlib-origin]", "[zlib-altered]", "[zlib-notice]")),
    ("BSL-1.0", ("boost-grant", "[boost-notice]", "[as-is]")),
    ("Unlicense", ("unlicense-free", "[unlicense-anyone]", "[as-is]")),
    ("public-domain", ("public-domain",)),
    ("named", ("named", "[apache-comply]", "[apache-obtain]", "[apache-as-is]", "[apache-see]", "[gpl-warranty]")),
)
#: Phrases that state rights but grant none.
NOTICES = {"rights", "copyright"}

_VERSION = r"(?: ?(?:version |v ?)?(?P<version>\d{1,2}(?:\.\d+)*))?"
_LATER = r"(?: of the license)?(?: only|(?P<later> or (?:at your option )?(?:any )?(?:later|newer)(?: version)?))?"
_FORMS = {
    name: re.compile(rf"(?:{form})(?: licen[sc]e)?(?: as published by the free software foundation)?(?: either)?{_VERSION}{_LATER}(?!\S)")
    for name, form in LICENCES.items()
}
_ANY = "|".join(f"(?:{form})" for form in LICENCES.values())
_NAMED = rf"(?:under|subject to|governed by|licen[sc]e)(?: (?:the|an?|is|are|terms|conditions|of|and|either|both|osi approved))* (?=(?:{_ANY})(?:v?\d|(?!\S)))"
_PHRASES = re.compile(rf"(?<!\S)(?:(?P<named>{_NAMED})|" + "|".join(f"(?P<{name.replace('-', '_')}>{p})(?!\\S)" for name, p in SENTENCES.items()) + ")")
_ALSO = re.compile(r"(?: at your option)?(?: (?:and|or|under|the|an?))+ ")
_UNKNOWN = re.compile(r"\blicen[sc]ed under (?!(?:this|these|it|the same|the license)\b)|\bpermission is (?:hereby )?granted\b")

_SPDX_ID = r"\(*[ \t]*[\w.+-]*\w\+?(?:[ \t]*\))*"
_SPDX = re.compile(rf"SPDX-License-Identifier:[ \t]*({_SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_ID})*)", re.I)
#: What comments start their lines with.
_COMMENT = re.compile(r"^[ \t]*(?:/?\*+|//+|#+|;+|%+|--+|<!--|rem\b|dnl\b)[ \t]*", re.I | re.M)
_HEADING = re.compile(r"^[ \t]*licen[sc]e[ \t]*:?[ \t]*\n\s*", re.I | re.M)
_END = re.compile(r"(?<=[.!?])(?<!\bv\.)\s+|\n\s*\n", re.I)


def normalised(sentence: str) -> str:
    """Lower case, punctuation gone, single spaces; points stay inside numbers, and a plus after one means later versions."""
    text = re.sub(r"(?<=\d)\+", " or later ", sentence.lower())
    text = re.sub(r"(?<!\d)\.|\.(?!\d)", " ", text)
    return " ".join(re.sub(r"[^\w.]+", " ", text).split())


def _name_at(plain: str, at: int) -> tuple[str, int] | None:
    """The licence called by its name at a place of a normalised sentence, and where that ends."""
    for name, form in _FORMS.items():
        if not (m := form.match(plain, at)):
            continue
        if name == "CC":
            words = m.group().split(m["version"] or "\0")[0]
            found = re.findall(r"(?<= )(by|at|nc|non|sa|sh|nd|nod|no )", words)
            name += "".join(f"-{TERMS[w]}" for w in found)
            return name + (f"-{m['version']}" if m["version"] else ""), m.end()
        if name in VERSIONED and m["version"]:
            version = m["version"] if "." in m["version"] else m["version"] + ".0"
            choice = ("-or-later" if m["later"] else "-only") if name in GNU else ""
            name += f"-{version}{choice}"
        return name, m.end()
    return None


def _spdx_names(expression: str) -> Iterator[str]:
    """The licences of an SPDX expression; exceptions to them are left out."""
    for name in re.findall(r"[\w.+-]+", re.sub(r"(?i)\bWITH\s+\S+", "", expression)):
        if name.upper() not in ("AND", "OR"):
            plain = normalised(name)
            known = _name_at(plain, 0)
            yield known[0] if known and known[1] == len(plain) else name


def _phrases(text: str) -> Iterator[tuple[str, str | None]]:
    for sentence in _END.split(_HEADING.sub("license ", _COMMENT.sub("", text))):
        low = sentence.lower()
        if not any(m in low for m in MARKERS) and "software" not in low and "under" not in low:
            continue
        plain, at, found = normalised(sentence), 0, False
        while m := _PHRASES.search(plain, at):
            at, found = m.end(), True
            if m.lastgroup != "named":
                yield m.lastgroup.replace("_", "-"), None
                continue
            named = _name_at(plain, at)
            while named:
                yield "named", named[0]
                at = named[1]
                also = _ALSO.match(plain, at)
                named = _name_at(plain, also.end()) if also else None
        if not found and _UNKNOWN.search(plain):
            yield "?", None


def sentences(text: str) -> Iterator[tuple[str, str | None]]:
    """The licence phrases of a text in order: identifier, and the licence if it is called by its name; ``?`` where none is known."""
    lower = text.lower()
    if not any(m in lower for m in MARKERS):
        return
    at = 0
    for m in _SPDX.finditer(text):
        yield from _phrases(text[at : m.start()])
        yield from (("named", name) for name in _spdx_names(m[1]))
        at = m.end()
    yield from _phrases(text[at:])


def recognise(text: str | None) -> tuple[list[str], list[str]]:
    """The licences of a text in order, and the identifiers of its licence phrases."""
    names = list(sentences(text or ""))
    found, licences, at = [f for f in names if f[0] not in NOTICES], [], 0
    while at < len(found):
        for licence, rule in RULES:
            to = at
            for part in rule:
                if to < len(found) and found[to][0] == part.strip("[]"):
                    to += 1
                elif not part.startswith("["):
                    break
            else:
                licences.append(found[at][1] if licence == "named" else licence)
                break
        else:
            to = at + 1
            licences.append("unknown")
        at = to
    return list(dict.fromkeys(licences)), [name for name, _ in names]


def find_licences(docs: DataFrame) -> DataFrame:
    """``doc_id, licences, sentence_ids`` for each row of ``docs`` (``doc_id, text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.string())
        for part in slices(batches):
            found = [recognise(t) for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array([f[k] for f in found], kind) for k in (0, 1))], names=["doc_id", "licences", "sentence_ids"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {ids}, licences array<string>, sentence_ids array<string>")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licences each document states, to leave out what may not be trained on."""
    found = find_licences(read_table(spark, tables_dir, "documents"))
    return found.withColumn("n_licences", F.size("licences"))
