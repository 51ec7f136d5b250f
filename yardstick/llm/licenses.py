"""Licence recognition by known wordings, with Spark's own functions only.

A text is reduced to its words, so that comment marks, line breaks and
punctuation don't matter.  The sentences that licences consist of are looked up
in it, and so are notices that put something under a licence by its name.  The
identifiers found, in order, are then matched against rules that say which
sequences make which licence.  SPDX lines name their licences themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known sentences by identifier, as licences word them.  Of two that start
#: alike the longer stands first.
SENTENCES = {
    "apache-file": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance'
        " with the License"
    ),
    "apache-2": "Licensed under the Apache License, Version 2.0",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-as-is": (
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed"
        ' on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied'
    ),
    "mit-released": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without limitation'
        " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and"
        " to permit persons to whom the Software is furnished to do so, subject to the following conditions"
    ),
    "mit-keep": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions"
        " of the Software"
    ),
    "gpl-3-work": "This work is licensed under the GNU General Public License, version 3",
    "gpl-3": "Licensed under the GNU General Public License, version 3",
    "gpl-2": "Licensed under the GNU General Public License, version 2",
    "gpl-3-later": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public"
        " License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any"
        " later version"
    ),
    "gpl-2-later": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public"
        " License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any"
        " later version"
    ),
    "bsd-redistribute": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met"
    ),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following"
        " disclaimer"
    ),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the"
        " following disclaimer in the documentation and/or other materials provided with the distribution"
    ),
    "bsd-endorse": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
        " products derived from this software without specific prior written permission"
    ),
    "bsd-advertise": "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "isc-and-grant": (
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "0bsd-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    ),
    "unlicense": "This is free and unencumbered software released into the public domain",
    "boost-grant": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and"
        " accompanying documentation covered by this license"
    ),
    "zlib-grant": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to"
        " alter it and redistribute it freely"
    ),
    "cc-by": "Licensed under CC BY 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-0": "Licensed under CC0 1.0",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "reserved": "All rights reserved",
}

#: Sequences of identifiers and the licence each makes.  The first rule that
#: matches takes its sentences, so longer sequences stand before their parts.
RULES = (
    ("Apache-2.0", ("apache-file", "apache-copy", "apache-as-is")),
    ("Apache-2.0", ("apache-file",)),
    ("Apache-2.0", ("apache-2",)),
    ("MIT", ("mit-grant", "mit-keep")),
    ("MIT", ("mit-grant",)),
    ("MIT", ("mit-released",)),
    ("MIT", ("mit-licensed",)),
    ("GPL-3.0-or-later", ("gpl-3-later",)),
    ("GPL-2.0-or-later", ("gpl-2-later",)),
    ("GPL-3.0-only", ("gpl-3-work",)),
    ("GPL-3.0-only", ("gpl-3",)),
    ("GPL-2.0-only", ("gpl-2",)),
    ("BSD-4-Clause", ("bsd-redistribute", "bsd-source", "bsd-binary", "bsd-advertise", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd-redistribute", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-redistribute", "bsd-source", "bsd-binary")),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC-BY-4.0", ("cc-by-work",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("CC0-1.0", ("cc-0",)),
    ("MPL-2.0", ("mpl-2",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-and-grant",)),
    ("0BSD", ("0bsd-grant",)),
    ("Unlicense", ("unlicense",)),
    ("BSL-1.0", ("boost-grant",)),
    ("Zlib", ("zlib-grant",)),
)

#: Sentences that name the holder, as patterns over normalised text.
VARYING = {
    "bsd-endorse": (
        r"neither the names? of (?:\S+ ){1,20}?nor the names of (?:\S+ ){1,5}?may be used to endorse or promote products"
        r" derived from this software(?: without specific prior written permission)?"
    ),
}
_LATER = " (?:or|and) (?:at your option )?(?:any )?(?:later|newer|greater)(?: versions?)?"


def _version(number: str) -> str:
    return rf"(?: version| v)? ?v?{number.removesuffix('.0').replace('.', '[.]')}" + r"(?:\.0)?" * number.endswith(".0")


def _gnu(name: str, number: str) -> str:
    """A GNU licence of one version, named before or after it."""
    given = rf"(?: as published by the free software foundation)?(?: either)?{_version(number)}(?: of the license)?"
    return rf"(?:(?:gnu )?{name}{given}|version {number.removesuffix('.0')}(?:[.]0)? of the (?:gnu )?{name})"


def _notices() -> dict[str, str]:
    """Licence names in notices, as patterns over normalised text; names that end like another stand first."""
    gnu = {
        "AGPL": ("(?:affero general public license|agpl)(?: agpl)?", ("3.0",)),
        "LGPL": ("(?:(?:lesser|library) general public license|lgpl)(?: lgpl)?", ("2.0", "2.1", "3.0")),
        "GPL": ("(?:general public license|gpl)(?: gpl)?", ("1.0", "2.0", "3.0")),
    }
    found = {}
    for short, (name, numbers) in gnu.items():
        for number in numbers:
            found[f"{short}-{number}-or-later"] = _gnu(name, number) + _LATER
            found[f"{short}-{number}-only"] = _gnu(name, number) + "(?: only)?"
    parts = {"by": "attribution", "nc": "non ?commercial", "nd": "no ?deriv(?:ative)?s(?: works)?", "sa": "share ?alike"}
    for kind in ("by-nc-sa", "by-nc-nd", "by-nc", "by-nd", "by-sa", "by"):
        words = " ".join(parts[part] for part in kind.split("-"))
        for number in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            found[f"CC-{kind.upper()}-{number}"] = (
                rf"(?:(?:cc|creative commons) {kind.replace('-', ' ')}|creative commons {words})(?: license)?"
                rf"(?: cc {kind.replace('-', ' ')})?{_version(number)}(?: international| unported| generic)?"
            )
    return found | {
        "CC0-1.0": r"(?:creative commons )?(?:cc0|cc zero|zero)(?: v?1\.0)?(?: universal)?",
        "Apache-2.0": rf"(?:apache|asl)(?: software)?(?: license)?{_version('2.0')}",
        "MIT": "(?:mit|expat)(?: x11)?",
        "BSD-4-Clause": "(?:(?:4|four) clause bsd|bsd (?:4|four) clause|original bsd)",
        "BSD-3-Clause": "(?:(?:3|three) clause bsd|bsd (?:3|three) clause|(?:new|modified|revised) bsd)",
        "BSD-2-Clause": "(?:(?:2|two) clause bsd|bsd (?:2|two) clause|simplified bsd)",
        "0BSD": "(?:0bsd|(?:0|zero) clause bsd|bsd (?:0|zero) clause)",
        "ISC": "isc",
        "MPL-1.1": f"(?:mozilla public license|mpl)(?: mpl)?{_version('1.1')}",
        "MPL-2.0": f"(?:mozilla public license|mpl)(?: mpl)?{_version('2.0')}",
        "EPL-1.0": f"(?:eclipse public license|epl)(?: epl)?{_version('1.0')}",
        "EPL-2.0": f"(?:eclipse public license|epl)(?: epl)?{_version('2.0')}",
        "Unlicense": "unlicense",
        "BSL-1.0": rf"boost software license(?:{_version('1.0')})?",
        "Zlib": "zlib",
    }


#: Licences that a notice can name, by SPDX name.
NOTICES = {name: f"{pattern}(?: licenses?)?" for name, pattern in _notices().items()}
#: Any of them, as a notice goes on after "under".
_NAMED = (
    "(?:the )?(?:terms (?:and conditions )?of )?(?:either |both )?(?:of )?(?:the |an? )?(?:open source |permissive )?"
    f"(?:{'|'.join(NOTICES.values())})"
)
_UNDER = "(?:(?:licensed|released|distributed|available|published|provided|covered|shared|sourced|modify it|to you) under|subject to) "
#: A further licence after one just found: "or the", with file names and addresses between.
_FURTHER = r"(?!^)\G(?: (?:licenses?|apache|mit|https?|www|org|opensource|txt|md|file|see|2\.0|or)){0,20}? (?:or|and|and or) "
#: Texts without any of these state no licence.
_LIKELY = (
    r"(?i)licen[sc]|permission|redistribut|copyright|free software|rights reserved|unencumbered|gpl"
    r"|under\s+(?:the\s+|an?\s+)?(?:cc|creative|mit|expat|isc|[0-9]-clause|bsd|0bsd|apache|mpl|mozilla|epl|eclipse|zlib)\b|\bcc0"
)
#: Licence expressions of SPDX lines.
_TERM = r"\(*+[A-Za-z0-9.+:-]*[A-Za-z0-9+]\)*+"
_SPDX = rf"(?i)SPDX-License-Identifier:[ \t]*+({_TERM}(?:[ \t]++(?:and|or|with)[ \t]++{_TERM})*+)"


def normalised(text: Column) -> Column:
    """Lower-cased words and numbers, one space apart.

    Only points within numbers stay.  Worded comment marks go, licence fields
    such as "License: MIT" read as notices, and "GPLv2+" as "GPLv2 or later".
    """
    text = F.lower(text)
    for pattern, replacement in (
        (r"(?m)^[ \t]*+@?(?:rem|dnl)(?=\s)", " "),
        ("licence", "license"),
        (r"""(?<![\w-])license["']?[ \t]*+[:=]""", " licensed under "),
        (r"(gpl[ -]?(?:version |v)?[0-9](?:\.[0-9])?)\+", "$1 or later"),
        (r"\.(?![0-9])|(?<![0-9])\.", " "),
        (r"[^\p{L}\p{N}.]+", " "),
    ):
        text = F.regexp_replace(text, pattern, replacement)
    return F.trim(text)


def _tagged(text: Column) -> Column:
    """Licences named in SPDX lines, under their present names."""
    terms = F.flatten(
        F.transform(
            F.regexp_extract_all(text, F.lit(_SPDX), F.lit(1)),
            lambda line: F.regexp_extract_all(
                F.regexp_replace(line, r"(?i)\swith\s+[^\s()]+", ""), F.lit(r"[A-Za-z0-9.+:-]+"), F.lit(0)
            ),
        )
    )
    known = {name.lower(): name for name in [*NOTICES, *(name for name, _ in RULES)]}
    names = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])

    def present(term: Column) -> Column:
        term = F.regexp_replace(term, r"(?i)^([AL]?GPL-[0-9.]+)\+$", "$1-or-later")
        term = F.regexp_replace(term, r"(?i)^([AL]?GPL-[0-9.]+)$", "$1-only")
        return F.coalesce(F.element_at(names, F.lower(term)), term)

    return F.transform(F.filter(terms, lambda t: ~F.lower(t).isin("and", "or", "none", "noassertion")), present)


def _listed(names) -> Column:
    return F.array(*[F.lit(name) for name in names])


def scan_licenses(
    documents: DataFrame, text_column: str = "text", output: str = "licenses", sentences=None, rules=None
) -> DataFrame:
    """``documents`` with a struct column ``output``: ``names`` of the licences
    that the whole text states, in rule order and once each, ``sentences``
    (identifiers found, in text order) and ``unmatched`` (those no rule took).

    A known sentence or notice is found in any case and punctuation, wrapped
    over several lines, in comments and within a longer sentence, unless "not"
    stands before it.  A notice's identifier is the name of its licence.  The
    licences of SPDX lines follow the others, known or not.  ``sentences`` and
    ``rules`` replace the tables of these names.  Null and empty texts have no
    sentences.
    """
    known = sentences or SENTENCES
    ordered = [*(rules or RULES), *((name, (name,)) for name in NOTICES)]
    spark = documents.sparkSession
    plain = spark.range(1).select(*[normalised(F.lit(text)).alias(name) for name, text in known.items()]).first().asDict()
    patterns = {name: words.replace(".", "[.]") for name, words in plain.items()}
    if known is SENTENCES:
        patterns |= VARYING
    text = F.coalesce(F.col(text_column), F.lit(""))
    # A sentence that goes on with "or later" is left to the notices, which tell such licences apart.
    wording = (
        rf"(?:(?<! not)(?<! never)(?<!n t) (?:(?:{'|'.join(patterns.values())})(?!{_LATER})|{_UNDER}{_NAMED})|{_FURTHER}{_NAMED})(?= )"
    )

    def identified(match: Column) -> Column:
        whole = [F.when(match.rlike(f"^ (?:{pattern})$"), F.lit(name)) for name, pattern in patterns.items()]
        return F.coalesce(*whole, *[F.when(match.rlike(f" (?:{pattern})$"), F.lit(name)) for name, pattern in NOTICES.items()])

    matches = F.regexp_extract_all(F.concat(F.lit(" "), normalised(text), F.lit(" ")), F.lit(wording), F.lit(0))
    none = F.array().cast("array<string>")
    likely = text.rlike(_LIKELY)
    found = F.when(likely, F.transform(matches, identified)).otherwise(none)
    tagged = F.when(text.rlike("(?i)SPDX-License-Identifier"), _tagged(text)).otherwise(none)
    sequences = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(f"|{'||'.join(ids)}|").alias("ids")) for name, ids in ordered])

    def applied(state: Column, rule: Column) -> Column:
        hit = F.contains(state["left"], rule["ids"])
        return F.struct(
            F.when(hit, F.replace(state["left"], rule["ids"], F.lit("/"))).otherwise(state["left"]).alias("left"),
            F.when(hit, F.array_append(state["names"], rule["name"])).otherwise(state["names"]).alias("names"),
        )

    def result(state: Column) -> Column:
        return F.struct(
            F.array_distinct(state["names"]).alias("names"),
            F.filter(F.split(state["left"], r"[|/]+"), lambda s: s != "").alias("unmatched"),
        )

    joined = F.array_join(F.transform(F.col("_found"), lambda s: F.concat(F.lit("|"), s, F.lit("|"))), "")
    start = F.struct(joined.alias("left"), F.array().cast("array<string>").alias("names"))
    matched = F.when(F.size("_found") > 0, F.aggregate(sequences, start, applied, result)).otherwise(
        F.struct(none.alias("names"), none.alias("unmatched"))
    )
    return (
        documents.withColumn("_found", found)
        .withColumn("_tagged", tagged)
        .withColumn("_matched", matched)
        .withColumn(
            output,
            F.struct(
                F.array_distinct(F.concat("_matched.names", "_tagged")).alias("names"),
                F.concat("_found", "_tagged").alias("sentences"),
                F.col("_matched.unmatched").alias("unmatched"),
            ),
        )
        .drop("_found", "_tagged", "_matched")
    )
