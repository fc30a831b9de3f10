"""Licence notices found by their sentences.

A text is normalised (lower case, runs of other characters than letters and
digits to one space), with its sentence ends and line breaks kept.  A known
licence sentence is found where it starts with a sentence or a line and ends
with one; it may run over line breaks, not over sentence ends.  A licence is
recognised where its rule's sentences follow one another, other text left
aside.  From each sentence on, the longest rule that fits goes first, and a
sentence serves one rule only.

NULL and empty texts hold no notice and give no row; repeated rows give
repeated results.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# "This work is licensed under the", "released under a" and the like all stand for "licensed under".
_LEAD = (r"(?:(?:this|the) [a-z]+ (?:is|are) )?(?:licensed|released|distributed|published|provided|(?:made )?available) under "
         r"(?:the terms of )?(?:the |an? )?")

_MIT_GRANT = ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
              "files the software to deal in the software without restriction including without limitation the rights to use copy modify "
              "merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is "
              "furnished to do so")
_GNU_TERMS = "you can redistribute it and or modify it under the terms of the gnu {} as published by the free software foundation"

# Sentences of public licence notices and texts, normalised, by identifier; "|" stands between wordings.
SENTENCES = {
    "apache-short": "licensed under apache license version 2 0|licensed under apache license 2 0|licensed under apache 2 0 license|licensed under apache 2 0",
    "apache-header": "licensed under apache license version 2 0 the license"
                     "|the asf licenses this file to you under the apache license version 2 0 the license",
    "apache-comply": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-title": "apache license version 2 0 january 2004",
    "mit-short": "licensed under mit license|licensed under mit",
    "mit-name": "the mit license mit|the mit license|mit license",
    "mit-grant": f"{_MIT_GRANT} subject to the following conditions",
    "mit-0-grant": _MIT_GRANT,
    "isc-name": "isc license|the isc license|licensed under isc license",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
                 "provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-terms": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "gnu-free": "this program is free software|this library is free software|this file is free software",
    "mpl2-header": "this source code form is subject to the terms of the mozilla public license v"
                   "|licensed under mozilla public license version 2 0|licensed under mozilla public license 2 0|licensed under mpl 2 0",
    "mpl2-title": "mozilla public license version 2 0",
    "mpl1.1-header": "the contents of this file are subject to the mozilla public license version 1 1 the license",
    "epl2-header": "licensed under eclipse public license 2 0|licensed under eclipse public license v 2 0|licensed under eclipse public license version 2 0"
                   "|this program and the accompanying materials are made available under the terms of the eclipse public license 2 0 which is available at",
    "epl2-title": "eclipse public license v 2 0",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "cc0": "licensed under cc0 1 0|licensed under cc0 1 0 universal|licensed under creative commons zero v1 0 universal license|cc0 1 0 universal",
    "spdx": "spdx license identifier",
}

# A licence and the sentences that state it, in order; those with "?" may be missing.
RULES = [
    ("Apache-2.0", ["apache-title", "apache-header?", "apache-comply?", "apache-copy?"]),
    ("Apache-2.0", ["apache-header", "apache-comply?", "apache-copy?"]),
    ("Apache-2.0", ["apache-short"]),
    ("MIT", ["mit-name?", "mit-grant"]),
    ("MIT-0", ["mit-0-grant"]),
    ("MIT", ["mit-name"]),
    ("MIT", ["mit-short"]),
    ("ISC", ["isc-name?", "isc-grant"]),
    ("ISC", ["isc-name"]),
    ("BSD", ["bsd-terms"]),
    ("MPL-2.0", ["mpl2-title", "mpl2-header?"]),
    ("MPL-2.0", ["mpl2-header"]),
    ("MPL-1.1", ["mpl1.1-header"]),
    ("EPL-2.0", ["epl2-title"]),
    ("EPL-2.0", ["epl2-header"]),
    ("Unlicense", ["unlicense"]),
    ("CC0-1.0", ["cc0"]),
]

for _licence, _name, _version, _date in [
        ("GPL", "general public license", "2", "june 1991"), ("GPL", "general public license", "3", "29 june 2007"),
        ("LGPL", "library general public license", "2", "june 1991"), ("LGPL", "lesser general public license", "2.1", "february 1999"),
        ("LGPL", "lesser general public license", "3", "29 june 2007"), ("AGPL", "affero general public license", "3", "19 november 2007")]:
    _id, _number, _terms = f"{_licence.lower()}{_version}", _version.replace(".", " "), _GNU_TERMS.format(_name)
    _spdx = f"{_licence}-{_version if '.' in _version else _version + '.0'}"
    _later, _either = f"version {_number} of the license or at your option any later version", f"either version {_number} of the license"
    _names = [f"licensed under {x} {v}{_number}{zero}" for x in (f"gnu {_name}", _licence.lower(), f"gnu {_licence.lower()}")
              for v in ("", "v", "v ", "version ") for zero in ("", " 0")]
    _names += [f"licensed under {_licence.lower()}v{_number}"]
    SENTENCES |= {
        f"{_id}-title": f"gnu {_name} version {_number} {_date}",
        f"{_id}-short": "|".join(_names),
        f"{_id}-short-later": "|".join(f"{x} or {y}" for x in _names for y in ("later", "any later version", "later version")),
        f"{_id}-terms": f"{_terms} either {_later}",
        f"{_id}-only": f"{_terms.replace(' as published', f' version {_number} as published')}|{_terms} version {_number} of the license",
        f"{_licence.lower()}-{_name.split()[0]}-terms": _terms,
        f"gnu{_version}-later": f"either {_later}",
        f"gnu{_version}-this": f"version {_number} of the license",
    }
    _cut = f"{_licence.lower()}-{_name.split()[0]}-terms"  # the same terms, cut in two by a semicolon
    RULES += [
        (f"{_spdx}-only", [f"{_id}-title", "gnu-free?", f"{_id}-terms?", f"{_cut}?", f"gnu{_version}-later?"]),
        (f"{_spdx}-or-later", ["gnu-free?", _cut, f"gnu{_version}-later"]),
        (f"{_spdx}-only", ["gnu-free?", _cut, f"gnu{_version}-this"]),
        (f"{_spdx}-or-later", ["gnu-free?", f"{_id}-terms"]),
        (f"{_spdx}-only", ["gnu-free?", f"{_id}-only"]),
        (f"{_spdx}-only", [f"{_id}-short"]),
        (f"{_spdx}-or-later", [f"{_id}-short-later"]),
    ]

for _marks, _name in [("by", "attribution"), ("by sa", "attribution sharealike"), ("by nc", "attribution noncommercial"),
                      ("by nd", "attribution noderivatives"), ("by nc sa", "attribution noncommercial sharealike"),
                      ("by nc nd", "attribution noncommercial noderivatives")]:
    for _version, _kind in [("4", "international"), ("3", "unported")]:
        _id, _short, _long = f"{_marks.replace(' ', '-')}-{_version}", f"cc {_marks} {_version} 0", f"creative commons {_name} {_version} 0"
        SENTENCES[_id] = "|".join(f"licensed under {x}" for x in (
            _short, f"{_short} license", _long, f"{_long} license", f"{_long} {_kind}", f"{_long} {_kind} license",
            f"{_long} {_kind} license {_short}", f"{_long} {_kind} {_short}", f"{_long} license {_short}")) + f"|{_long} {_kind} public license"
        RULES.append((f"CC-{_marks.upper().replace(' ', '-')}-{_version}.0", [_id]))

# "SPDX-License-Identifier: MIT"
for _licence in sorted({licence for licence, _ in RULES if licence != "BSD"} | {"BSD-2-Clause", "BSD-3-Clause"}):
    _id = f"spdx-{_licence.lower()}"
    SENTENCES[_id] = _licence.lower().replace("-", " ").replace(".", " ")
    RULES.append((_licence if _licence[:3] != "BSD" else "BSD", ["spdx", _id]))

# In lower-cased text a capital S can mark the sentence ends.
# Comment marks go with the line break before them.
_LINE_BREAK = r"\R[^a-z0-9\r\n]*(?:(?:rem|dnl)(?![^\s])[^a-z0-9\r\n]*)?"
_SENTENCE_END = r"(?:[.!?;:]+(?=\s|$)|\n(?=\n))[^a-z0-9]*"


def _known_sentences(text: Column, sentences: dict[str, str]) -> Column:
    """The text's known sentences as '<id><id>', in order."""
    names_of = {wording: name for name, wordings in sentences.items() for wording in wordings.split("|")}
    table = F.create_map(*[F.lit(x) for pair in names_of.items() for x in pair])
    longest_first = sorted(names_of, key=len, reverse=True)
    led = "|".join(w.removeprefix("licensed under ") for w in longest_first if w.startswith("licensed under "))
    others = "|".join(w for w in longest_first if not w.startswith("licensed under "))
    words = "|".join(x for x in (led and f"{_LEAD}(?:{led})", others) if x).replace(" ", r"[ \n]+")
    known = rf"(?<![^\nS])(?:{words})(?= ?(?:[\nS]|$))"
    plain = F.regexp_replace(F.concat(F.lit("\n"), F.lower(text)), _LINE_BREAK, "\n")
    plain = F.regexp_replace(plain, r"(?<=[0-9])\+", " or later")
    plain = F.regexp_replace(F.regexp_replace(plain, _SENTENCE_END, "S"), r"[^a-z0-9S\n]+", " ")
    names = F.transform(F.regexp_extract_all(plain, F.lit(known), F.lit(0)), lambda s: table[
        F.regexp_replace(F.regexp_replace(s, r"[ \n]+", " "), "^" + _LEAD, "licensed under ")])
    return F.array_join(F.transform(names, lambda x: F.concat(F.lit("<"), x, F.lit(">"))), "")


def _sequences(names: list[str]) -> list[str]:
    """A rule's sentences as '<id><id>', with and without those that may be missing."""
    kept = [[f"<{n.removesuffix('?')}>"] + [""] * n.endswith("?") for n in names]
    return ["".join(x) for x in product(*kept)]


def scan_licences(df: DataFrame, text: str = "text", sentences: dict[str, str] = SENTENCES,
                  rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """One row per text and licence found: ``df``'s columns, ``licence`` and ``n_notices``."""
    licence_of = {}
    for licence, names in rules:
        for sequence in _sequences(names):
            licence_of.setdefault(sequence, licence)
    table = F.create_map(*[F.lit(x) for pair in licence_of.items() for x in pair])
    any_rule = "|".join(rf"\Q{x}\E" for x in sorted(licence_of, key=lambda x: -x.count("<")))
    known = df.withColumn("__known", _known_sentences(F.col(text), sentences)).where(F.col("__known") != "")
    found = known.withColumn("__found", F.transform(F.regexp_extract_all("__known", F.lit(any_rule), F.lit(0)), lambda x: table[x]))
    return (found.withColumn("__one", F.explode(F.array_distinct("__found")))
            .select(*[F.col(f"`{c}`") for c in df.columns], F.col("__one").alias("licence"),
                    F.size(F.filter("__found", lambda x: x == F.col("__one"))).cast("long").alias("n_notices")))


def run_licence_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that each document states, with the number of notices."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return scan_licences(docs).select("doc_id", "licence", "n_notices")
