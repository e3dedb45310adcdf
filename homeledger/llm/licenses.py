"""License scan: ordered signature rules over the words of a text.

Every rule is a regular expression that begins with a plain word.  Only places
where a text has such a word are looked at, and there only the rules that begin
with it.  Of several matches at one place the longest counts, the earlier rule
at equal length; a match inside another one is marked as contained.  All of it
is one projection of built-in functions, so no row moves between executors.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words that a rule may span.
SPAN = 40

#: How sure each kind of statement makes it that the license applies.
CONFIDENCE = {"text": 1.0, "tag": 0.95, "notice": 0.9, "link": 0.8, "name": 0.6}

#: Plain names: every place counts, also inside a longer match.
PLAIN_NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Words right before a name that turn it into a notice or a tag.
_NOTICE = r" (?:licen[sc]ed|released|distributed|available|published|provided|covered) (?:under|by)(?: the)?(?: terms)?(?: of)?(?: the| an?)? $"
_TAG = r" spdx license identifier $"

# Phrases from the licenses' own wording: label, then the words as a regular expression.
_TEXTS = """
mit            permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
isc            permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted
hpnd           permission to use copy modify and distribute this software and its documentation for any purpose
postgresql     permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement
bsl            permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
gfdl           permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
bsd            redistribution and use in source and binary forms with or without modification are permitted
bsd-2-clause   redistributions in binary form must reproduce the above copyright notice this list of conditions
bsd-3-clause   contributors may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4-clause   advertising materials mentioning features or use of this software must display the following acknowledge?ment
apache-2.0     unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
apache-1.1     products derived from this software may not be called apache
gpl            free software you can redistribute it and or modify it under the terms of the gnu general public license
lgpl           free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license
agpl           free software you can redistribute it and or modify it under the terms of the gnu affero general public license
gpl            verbatim copies of this license document but changing it is not allowed
wtfpl          verbatim or modified copies of this license document and changing it is allowed
mpl            source code form is subject to the terms of the mozilla public license
epl            accompanying materials are made available under the terms of the eclipse public license
cddl           subject to the terms of the common development and distribution license
unlicense      unencumbered software released into the public domain
zlib           altered source versions must be plainly marked as such and must not be misrepresented
artistic       redistribute it and or modify it under the same terms as perl itself
proprietary    unauthorized (?:copying|reproduction|distribution|use) of (?:this|any)
proprietary    unauthorised (?:copying|reproduction|distribution|use) of (?:this|any)
public-domain  dedicated to the public domain
public-domain  placed in the public domain
"""

# Names without a version: label, then the name's forms.
_NAMES = """
mit            mit licen[sc]e
mit            mit licensed
mit            mit x11 licen[sc]e
mit            expat licen[sc]e
x11            x11 licen[sc]e
isc            isc licen[sc]e
apache         apache licen[sc]e
apache         apache software licen[sc]e
bsd            bsd(?: style)? licen[sc]e
bsd-2-clause   simplified bsd licen[sc]e
bsd-2-clause   freebsd licen[sc]e
bsd-2-clause   bsd 2 clause(?: licen[sc]e)?
bsd-3-clause   revised bsd licen[sc]e
bsd-3-clause   modified bsd licen[sc]e
bsd-3-clause   bsd 3 clause(?: licen[sc]e)?
bsd-4-clause   original bsd licen[sc]e
bsd-4-clause   bsd 4 clause(?: licen[sc]e)?
0bsd           zero clause bsd(?: licen[sc]e)?
gpl            gnu general public licen[sc]e
gpl            general public licen[sc]e
gpl            gnu gpl
lgpl           gnu (?:lesser|library) general public licen[sc]e
lgpl           lesser general public licen[sc]e
lgpl           gnu lgpl
agpl           gnu affero general public licen[sc]e
agpl           affero general public licen[sc]e
agpl           gnu agpl
gfdl           gnu free documentation licen[sc]e
mpl            mozilla public licen[sc]e
epl            eclipse public licen[sc]e
eupl           european union public licen[sc]e
cddl           common development and distribution licen[sc]e
cpl            common public licen[sc]e
ms-pl          microsoft public licen[sc]e
ms-rl          microsoft reciprocal licen[sc]e
artistic       artistic licen[sc]e
bsl            boost software licen[sc]e
busl           business source licen[sc]e
sspl           server side public licen[sc]e
elastic        elastic licen[sc]e
psf            python software foundation licen[sc]e
php            php licen[sc]e
ruby           ruby licen[sc]e
zlib           zlib licen[sc]e
zlib           zlib libpng licen[sc]e
libpng         libpng licen[sc]e
openssl        openssl licen[sc]e
postgresql     postgresql licen[sc]e
unlicense      unlicense
wtfpl          wtfpl
ofl            sil open font licen[sc]e
ofl            open font licen[sc]e
odbl           open database licen[sc]e
odc-by         open data commons attribution licen[sc]e
pddl           public domain dedication and licen[sc]e
ogl-uk         open government licen[sc]e
cc0            cc0(?: 1 0)?(?: universal)?
cc0            cc zero
cc             creative commons licen[sc]e
cc             creative commons attribution
proprietary    proprietary licen[sc]e
proprietary    end user licen[sc]e agreement
proprietary    commercial licen[sc]e
"""

# Licenses with versions: label, versions, names a version may follow.  Every pair is one rule, and
# one more for "or later" where the label ends in a plus sign.
_VERSIONED = """
gpl+       1.0 2.0 3.0          gnu general public licen[sc]e | general public licen[sc]e | gnu gpl | gpl
lgpl+      2.0 2.1 3.0          gnu (?:lesser|library) general public licen[sc]e | lesser general public licen[sc]e | gnu lgpl | lgpl
agpl+      1.0 3.0              gnu affero general public licen[sc]e | affero general public licen[sc]e | gnu agpl | agpl
gfdl+      1.1 1.2 1.3          gnu free documentation licen[sc]e | gfdl
apache     1.0 1.1 2.0          apache licen[sc]e | apache software licen[sc]e | apache
mpl        1.0 1.1 2.0          mozilla public licen[sc]e | mpl
epl        1.0 2.0              eclipse public licen[sc]e | epl
eupl       1.0 1.1 1.2          european union public licen[sc]e | eupl
cddl       1.0 1.1              common development and distribution licen[sc]e | cddl
artistic   1.0 2.0              artistic licen[sc]e | perl artistic licen[sc]e
bsl        1.0                  boost software licen[sc]e | bsl
busl       1.1                  business source licen[sc]e | busl
ofl        1.0 1.1              sil open font licen[sc]e | ofl
odbl       1.0                  open database licen[sc]e | odbl
afl        1.1 1.2 2.0 2.1 3.0  academic free licen[sc]e | afl
osl        1.0 1.1 2.0 2.1 3.0  open software licen[sc]e | osl
ogl-uk     1.0 2.0 3.0          open government licen[sc]e
elastic    1.0 2.0              elastic licen[sc]e
"""

# Creative Commons: the parts that a license name joins, short and in words.
_CC_PARTS = {
    "by": "attribution",
    "by-sa": "attribution share ?alike",
    "by-nd": "attribution no ?deriv(?:ative)?s?",
    "by-nc": "attribution non ?commercial",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s?",
}
_CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]

def _version(number: str) -> str:
    major, minor = number.split(".")
    return f"(?:v ?|version |ver )?{major}" + (f"(?: {minor})?" if minor == "0" else f" {minor}")


def _rows(block: str) -> list[tuple[str, str]]:
    return [tuple(line.split(None, 1)) for line in block.strip().splitlines()]


def signature_rules() -> list[tuple[str, str, str]]:
    """All rules in order of priority: label, kind and regular expression over words joined by single spaces."""
    names, links = [], []
    for label, rest in _rows(_VERSIONED):
        versions, forms = re.fullmatch(r"((?:\d\.\d )+) *(.*)", rest).groups()
        for number in versions.split():
            plain = f"{label.rstrip('+')}-{number}"
            for form in forms.split(" | "):
                if label.endswith("+"):
                    names.append((f"{plain}-or-later", f"{form} {_version(number)} (?:or (?:at your option )?(?:any )?(?:later|newer)(?: version)?|plus)"))
                names.append((plain, f"{form} {_version(number)}(?: only)?"))
    for parts, words in _CC_PARTS.items():
        short = parts.replace("-", " ")
        for number in _CC_VERSIONS:
            names.append((f"cc-{parts}-{number}", f"cc {short} {_version(number)}(?: international| unported)?"))
            names.append((f"cc-{parts}-{number}", f"creative commons {words} {_version(number)}(?: international| unported)?"))
            links.append((f"cc-{parts}-{number}", f"creativecommons org licenses {short} {number.replace('.', ' ')}"))
        names += [(f"cc-{parts}", f"cc {short}"), (f"cc-{parts}", f"creative commons {words}")]
    names += _rows(_NAMES)
    links += [("gpl", "gnu org licenses gpl"), ("lgpl", "gnu org licenses lgpl"), ("agpl", "gnu org licenses agpl"), ("mpl-2.0", "mozilla org mpl 2 0"),
              ("apache-2.0", "apache org licenses license 2 0"), ("mit", "opensource org licenses mit")]
    return [(label, kind, words) for kind, rules in (("text", _rows(_TEXTS)), ("link", links), ("name", names)) for label, words in rules]


def _words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _table(value, schema: str) -> Column:
    """A constant that Spark reads once while it plans."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def scan_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statements about licenses in every text, one row per document.

    Columns: the document's id, ``n_words`` and ``hits`` in the order of the
    text.  A hit has ``start`` (its first word, from 0), ``n_words``,
    ``label``, ``kind``, ``confidence`` (see ``CONFIDENCE``), ``plain_name``
    (see ``PLAIN_NAMES``; null for other hits) and ``contained`` (it lies
    inside another hit).

    Null and empty texts have no words and no hits.  Repeated rows, repeated
    ids and null ids are scanned like any other row.  Other columns are not
    read, and an empty table gives an empty result.
    """
    by_word: dict[str, list[dict]] = {}
    for at, (label, kind, pattern) in enumerate(signature_rules()):
        rule = {"priority": -at, "label": label, "kind": kind, "pattern": f"^{pattern}(?= )"}
        by_word.setdefault(re.match("[a-z0-9]+", pattern)[0], []).append(rule)
    rules = _table(by_word, "map<string, array<struct<priority int, label string, kind string, pattern string>>>")
    plain = _table([{"name": f"{name} ", "label": label} for name, label in PLAIN_NAMES.items()], "array<struct<name string, label string>>")
    confidence = _table(CONFIDENCE, "map<string, double>")

    def hit(words: Column, at: Column) -> Column:
        """The longest match at a word, or null."""
        match = lambda after: lambda rule: F.struct(
            F.length(F.regexp_substr(after, rule["pattern"])).alias("chars"), rule["priority"].alias("priority"), rule["label"].alias("label"), rule["kind"].alias("kind")
        )
        def described(around: Column) -> Column:
            best, after, before = around["best"], around["after"], around["before"]
            kind = F.when((best["kind"] == "name") & F.rlike(before, F.lit(_TAG)), "tag").when((best["kind"] == "name") & F.rlike(before, F.lit(_NOTICE)), "notice").otherwise(best["kind"])
            return F.when(best["chars"] > 0, F.struct(
                at.alias("start"), F.size(F.split(F.substring(after, F.lit(1), best["chars"]), " ")).alias("n_words"), best["label"].alias("label"),
                kind.alias("kind"), F.element_at(confidence, kind).alias("confidence"),
                F.get(F.filter(plain, lambda p: F.startswith(after, p["name"])), F.lit(0))["label"].alias("plain_name"),
            ))
        after = F.concat(F.array_join(F.slice(words, at + 1, SPAN), " "), F.lit(" "))
        before = F.concat(F.lit(" "), F.array_join(F.slice(words, F.greatest(at - 7, F.lit(1)), F.least(at, F.lit(8))), " "), F.lit(" "))
        best = lambda text: F.struct(text.alias("after"), before.alias("before"), F.array_max(F.transform(F.element_at(rules, words[at]), match(text))).alias("best"))
        return F.transform(F.transform(F.array(after), best), described)[0]

    places = lambda words: F.array_compact(F.transform(words, lambda word, at: F.when(word.isin(*by_word), at)))
    hits = lambda words: F.array_compact(F.transform(places(words), lambda at: hit(words, at)))
    scanned = F.transform(F.array(_words(F.col(text_col))), lambda w: F.struct(F.size(w).alias("n_words"), hits(w).alias("hits")))[0]
    found = documents.select(F.col(id_col), scanned.alias("scanned")).select(id_col, "scanned.*")

    # At most one hit begins at a word, so a containing hit is among the SPAN before it.
    around = lambda i: F.slice("hits", F.greatest(i - SPAN + 1, F.lit(1)), F.least(i, F.lit(SPAN)))
    contained = lambda h, i: F.exists(around(i), lambda o: (o["start"] < h["start"]) & (o["start"] + o["n_words"] >= h["start"] + h["n_words"]))
    return found.withColumn("hits", F.transform("hits", lambda h, i: h.withField("contained", contained(h, i))))
