"""Licence scans by recognised sentences.

A text is cut into sentences, those that speak of licences are normalised and
mapped to identifiers of the known licence phrases in them, as lists and
headers often join several in one sentence, and the document's sequence
of identifiers is matched against ordered rules: the first rule whose sequence
occurs takes its sentences away, so that a longer notice is not also counted as
the shorter one inside it; what stood around them does not become a sequence.  Sentences that no pattern knows get the identifier
``unknown``; what no rule takes is returned as left over.

NULL and empty texts have no sentences.  Rows are judged one by one and keep
all their columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.words import set_apart

#: Texts and sentences without any of these words are not looked at further; each pattern of SENTENCES holds one.
HINT = (
    r"(?i)licen[cs]e|copyright|permission (is|to)|redistribut|warrant|public domain|spdx"
    r"|all rights reserved|in the hope that|required by applicable law|endorse or promote|plainly marked"
)
#: A full stop before a small letter or a digit ends an abbreviation, as in "Example Inc. nor" or "v. 2.0", and no sentence.
SENTENCE_END = r"(?<=[.!?]) (?![a-z0-9])"

#: Licences that SPDX tags name.
TAGGED = (
    "0BSD", "AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-NC-SA-4.0",
    "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0", "Unlicense", "Zlib",
)
#: GNU licences: name, how a notice calls them, and their versions, longer numbers first.
GNU = (
    ("AGPL", "affero general", ("3",)),
    ("LGPL", "(?:lesser|library) general", ("2.1", "2", "3")),
    ("GPL", "general", ("2", "3")),
)
#: Creative Commons licences: name and how a notice spells it out, the most restricted first.
COMMONS = (
    ("BY-NC-SA", "attribution-noncommercial-sharealike"),
    ("BY-NC-ND", "attribution-noncommercial-noderivatives"),
    ("BY-NC", "attribution-noncommercial"),
    ("BY-SA", "attribution-sharealike"),
    ("BY-ND", "attribution-noderivatives"),
    ("BY", "attribution"),
)


def _full(version: str) -> str:
    return version if "." in version else f"{version}.0"


def _families() -> tuple[dict[str, str], list[tuple[str, tuple[str, ...]]]]:
    """Sentences and rules of the licences that come in versions or have tags."""
    patterns, rules = {}, []

    def add(key: str, licence: str, pattern: str) -> None:
        patterns[key] = pattern
        rules.append((licence, (key,)))

    for name in TAGGED:
        tag = name.lower().replace(".", r"\.")
        add(f"spdx-{name.lower()}", name, rf"spdx-license-identifier: ?\(?{tag}(?:-only|-or-later|\+)?(?![\w.-])")
    free = r"is free software[:;,]? you can redistribute it and/or modify it under the terms of the gnu"
    for name, called, versions in GNU:
        for v in versions:
            number = v.replace(".", r"\.")
            add(f"{name.lower()}-free-{v}", f"{name}-{_full(v)}",
                rf"{free} {called} public license as published by the free software foundation[;,:]? (?:either )?version {number}(?:\.0)?(?![.\d]\d)")
            add(f"{name.lower()}-{v}", f"{name}-{_full(v)}",
                rf"under the (?:terms of the )?gnu {called} public license,? (?:version|v\.?) ?{number}(?:\.0)?(?![.\d]\d)")
        add(f"{name.lower()}-free", name, rf"{free} {called} public license")
    for name, spelt in COMMONS:
        for v in ("4.0", "3.0"):
            add(f"cc-{name.lower()}-{v}", f"CC-{name}-{v}",
                rf"under (?:a |an |the )?(?:cc[ -]{name.lower()}|creative commons {spelt})(?: international)? ?{v[0]}(?:\.0)?\b")
    return patterns, rules


_PATTERNS, _RULES = _families()

#: Identifier: pattern in a normalised sentence (lower case, single spaces, no comment marks).
SENTENCES: dict[str, str] = _PATTERNS | {
    "gnu-hope": r"is distributed in the hope that it will be useful",
    "apache-2": r"licensed under the apache license,? version 2(\.0)?\b",
    "apache-compliance": r"you may not use this file except in compliance with the license",
    "apache-copy": r"you may obtain a copy of the license at",
    "as-is-unless": r"unless required by applicable law or agreed to in writing",
    "mpl-2": r"subject to the terms of the mozilla public license,? (version|v\.?) ?2\.0",
    "epl-2": r"under the terms of the eclipse public license (version |v\.? ?)?2\.0",
    "mit-named": r"(released|licensed|distributed) under the (terms of the )?mit licen[cs]e",
    "mit-grant": r"permission is hereby granted, free of charge, to any person obtaining a copy",
    "mit-notice": r"the above copyright notice and this permission notice shall be included",
    "boost-grant": r"permission is hereby granted, free of charge, to any person or organization obtaining a copy",
    "isc-grant": r"permission to use, copy, modify, and(/or)? distribute this software for any purpose with or without fee is hereby granted",
    "isc-notice": r"provided that the above copyright notice and this permission notice appear in all copies",
    "zlib-marked": r"altered source versions must be plainly marked as such",
    "bsd-use": r"redistribution and use in source and binary forms, with or without modification, are permitted",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-name": r"neither the name of .*? may be used to endorse or promote products",
    "cc0-waived": r"has waived all copyright and related or neighboring rights",
    "cc0-named": r"under (the )?(cc0|creative commons zero)( 1\.0| v1\.0)?\b.*? ?licen[cs]e|licen[cs]ed under cc0\b",
    "unencumbered": r"this is free and unencumbered software released into the public domain",
    "public-domain": r"(released|dedicated|placed) (in|to|into) the public domain",
    "all-rights": r"all rights reserved",
}

#: Licence and the sentences, in order, that declare it; earlier rules go first.
LICENCE_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Apache-2.0", ("apache-2", "apache-compliance", "apache-copy", "as-is-unless")),
    ("BSD-3-Clause", ("bsd-use", "bsd-source", "bsd-binary", "bsd-name")),
    ("BSD-2-Clause", ("bsd-use", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("ISC", ("isc-grant", "isc-notice")),
    *[(licence, (*ids, "gnu-hope")) for licence, ids in _RULES if "-free" in ids[0]],
    *_RULES,
    ("Apache-2.0", ("apache-2",)),
    ("MPL-2.0", ("mpl-2",)),
    ("EPL-2.0", ("epl-2",)),
    ("MIT", ("mit-named",)),
    ("MIT", ("mit-grant",)),
    ("BSL-1.0", ("boost-grant",)),
    ("ISC", ("isc-grant",)),
    ("Zlib", ("zlib-marked",)),
    ("CC0-1.0", ("cc0-waived",)),
    ("CC0-1.0", ("cc0-named",)),
    ("Unlicense", ("unencumbered",)),
    ("Public domain", ("public-domain",)),
)


def licence_sentences(text: Column) -> Column:
    """The normalised sentences that hold a hint, in order."""
    plain = F.regexp_replace(F.regexp_replace(text, r"(?m)^[ \t]*(//+|#+|\*+|/\*+|--+)", " "), r"\s+", " ")
    sentences = F.filter(F.split(plain, SENTENCE_END), lambda s: s.rlike(HINT))
    return F.when(plain.rlike(HINT), F.transform(sentences, lambda s: F.lower(F.trim(s)))).otherwise(
        F.array().cast("array<string>")
    )


def _identifiers(sentence: Column) -> Column:
    """What the sentence holds, in order, or ``unknown``."""

    def name_of(phrase: Column) -> Column:
        known = F.lit(None).cast("string")
        for name, pattern in reversed(SENTENCES.items()):
            known = F.when(phrase.rlike(pattern), name).otherwise(known)
        return known

    phrases = F.regexp_extract_all(sentence, F.lit("|".join(f"(?:{p})" for p in SENTENCES.values())), F.lit(0))
    return F.transform(F.when(F.size(phrases) > 0, phrases).otherwise(F.array(F.lit(""))), lambda p: F.coalesce(name_of(p), F.lit("unknown")))


def _keyed(names: tuple[str, ...]) -> str:
    return "".join(f"<{n}>" for n in names)


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add sentence_ids (in order), licences (distinct, by rule) and left_over, the sentences no rule took.

    A column that already has one of these names stays, with ``given_`` before it.
    """
    docs = set_apart(docs, ("sentence_ids", "licences", "left_over"))
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(_keyed(ids)).alias("key")) for name, ids in LICENCE_RULES])
    found = docs.withColumn(
        "sentence_ids", F.flatten(F.transform(licence_sentences(F.coalesce(F.col(text), F.lit(""))), _identifiers))
    )
    sequence = F.array_join(F.transform("sentence_ids", lambda s: F.concat(F.lit("<"), s, F.lit(">"))), "")
    matched = F.aggregate(
        rules,
        F.struct(F.array().cast("array<string>").alias("names"), sequence.alias("rest")),
        lambda a, r: F.when(
            F.contains(a["rest"], r["key"]),
            F.struct(F.concat(a["names"], F.array(r["name"])).alias("names"),
                     F.replace(a["rest"], r["key"], F.lit("|")).alias("rest")),
        ).otherwise(a),
    )
    return found.withColumn("_m", matched).select(
        *docs.columns, "sentence_ids", F.array_distinct("_m.names").alias("licences"),
        F.regexp_extract_all("_m.rest", F.lit("<([^>]+)>"), F.lit(1)).alias("left_over"),
    )
