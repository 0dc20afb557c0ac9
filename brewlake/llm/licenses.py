"""Software and content licences named or quoted in documents.

Sentences are normalised and looked up among known licence sentences. The sequence of
identifiers that a text gives is then matched with ordered rules: a licence is found
where the sentences of one of its rules follow each other. A sentence that puts something
under a licence, whatever else it says, is normalised to the licence it names. All of it happens within
the row, in built-in functions, so the scan needs no shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known sentences by identifier, as the licences and common notices word them.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-project": "This project is licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-warranty": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "apache-2-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-2-grant": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-2-use": "you may not use this file except in compliance with the License.",
    "apache-2-copy": "You may obtain a copy of the License at",
    "apache-2-released": "Released under the Apache License, Version 2.0.",
    "gpl-3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-2-notice": "This work is licensed under the GNU General Public License, version 2.",
    "lgpl-3-notice": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "agpl-3-notice": "This work is licensed under the GNU Affero General Public License, version 3.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-free-2": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "mpl-2-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense-domain": "This is free and unencumbered software released into the public domain.",
    "cc-by-nc-4-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-4-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-4-notice": "Licensed under CC BY-SA 4.0.",
    "cc-by-4-work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-4-work": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nc-4-work": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
}
#: Licence (by its SPDX identifier) and the sentences that tell it, in order.
RULES = [
    ("MIT", ["mit-notice"]), ("MIT", ["mit-licensed"]), ("MIT", ["mit-project"]),
    ("MIT", ["mit-grant"]), ("MIT", ["mit-grant", "mit-condition"]), ("MIT", ["mit-grant", "mit-condition", "mit-warranty"]),
    ("Apache-2.0", ["apache-2-notice"]), ("Apache-2.0", ["apache-2-released"]), ("Apache-2.0", ["apache-2-grant"]),
    ("Apache-2.0", ["apache-2-grant", "apache-2-use"]), ("Apache-2.0", ["apache-2-grant", "apache-2-use", "apache-2-copy"]),
    ("GPL-3.0-only", ["gpl-3-notice"]), ("GPL-2.0-only", ["gpl-2-notice"]), ("LGPL-3.0-only", ["lgpl-3-notice"]),
    ("AGPL-3.0-only", ["agpl-3-notice"]),
    ("GPL-3.0-or-later", ["gpl-free"]), ("GPL-3.0-or-later", ["gpl-free", "gpl-warranty"]),
    ("GPL-2.0-or-later", ["gpl-free-2"]), ("GPL-2.0-or-later", ["gpl-free-2", "gpl-warranty"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("ISC", ["isc-grant"]), ("MPL-2.0", ["mpl-2-terms"]), ("Unlicense", ["unlicense-domain"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-notice"]), ("CC-BY-4.0", ["cc-by-4-notice"]), ("CC-BY-SA-4.0", ["cc-by-sa-4-notice"]),
    ("CC-BY-4.0", ["cc-by-4-work"]), ("CC-BY-SA-4.0", ["cc-by-sa-4-work"]), ("CC-BY-NC-4.0", ["cc-by-nc-4-work"]),
]
_LICENSE, _VERSION = "(?: public)?(?: licen[sc]e)?", "(?: licen[sc]e)?(?: version)? ?v?"
_LATER = " or(?: at your option)?(?: any)? later"
_CC = "(?:cc|creative commons) "
#: Licence (by its SPDX identifier) and the names that notices give it, as patterns over small letters, digits and single spaces.
NAMES = {
    "MIT": "(?:mit|expat)(?: x11)?",
    "Apache-1.1": f"apache(?: software)?{_VERSION}1 1",
    "Apache-2.0": f"(?:apache(?: software)?|asl){_VERSION}2(?: 0)?",
    "GPL-2.0-only": f"(?:gnu )?(?:general public|gpl){_VERSION}2(?: 0)?+(?: only)?+(?!{_LATER})",
    "GPL-2.0-or-later": f"(?:gnu )?(?:general public|gpl){_VERSION}2(?: 0)?{_LATER}",
    "GPL-3.0-only": f"(?:gnu )?(?:general public|gpl){_VERSION}3(?: 0)?+(?: only)?+(?!{_LATER})",
    "GPL-3.0-or-later": f"(?:gnu )?(?:general public|gpl){_VERSION}3(?: 0)?{_LATER}",
    "LGPL-2.1-only": f"(?:gnu )?(?:(?:lesser|library) general public|lgpl){_VERSION}2 1(?: only)?+(?!{_LATER})",
    "LGPL-2.1-or-later": f"(?:gnu )?(?:(?:lesser|library) general public|lgpl){_VERSION}2 1{_LATER}",
    "LGPL-3.0-only": f"(?:gnu )?(?:lesser general public|lgpl){_VERSION}3(?: 0)?+(?: only)?+(?!{_LATER})",
    "LGPL-3.0-or-later": f"(?:gnu )?(?:lesser general public|lgpl){_VERSION}3(?: 0)?{_LATER}",
    "AGPL-3.0-only": f"(?:gnu )?(?:affero general public|agpl){_VERSION}3(?: 0)?+(?: only)?+(?!{_LATER})",
    "AGPL-3.0-or-later": f"(?:gnu )?(?:affero general public|agpl){_VERSION}3(?: 0)?{_LATER}",
    "0BSD": "(?:0bsd|(?:bsd )?zero clause(?: bsd)?)",
    "BSD-2-Clause": "(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd|freebsd)",
    "BSD-3-Clause": "(?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd)",
    "ISC": "isc",
    "MPL-1.1": f"(?:mozilla public|mpl){_VERSION} ?1 1",
    "MPL-2.0": f"(?:mozilla public|mpl){_VERSION} ?2(?: 0)?",
    "EPL-1.0": f"(?:eclipse public|epl){_VERSION}1(?: 0)?",
    "EPL-2.0": f"(?:eclipse public|epl){_VERSION}2(?: 0)?",
    "CDDL-1.0": f"(?:common development and distribution|cddl){_VERSION}1(?: 0)?",
    "EUPL-1.2": f"(?:european union public|eupl){_VERSION}1 2",
    "BSL-1.0": f"(?:boost software|bsl){_VERSION}1(?: 0)?",
    "OFL-1.1": f"(?:sil )?(?:open font|ofl){_VERSION}1 1",
    "Artistic-2.0": f"artistic{_VERSION}2(?: 0)?",
    "MS-PL": f"(?:microsoft{_LICENSE}|ms pl)",
    "PostgreSQL": "postgresql",
    "Python-2.0": f"(?:python(?: software foundation)?|psf){_VERSION}2(?: 0)?",
    "Zlib": "zlib",
    "WTFPL": "(?:wtfpl|do what the fuck you want to public)",
    "Unlicense": "unlicense",
    "CC0-1.0": f"(?:{_CC})?(?:cc0|zero)(?: v?1 0)?",
    "CC-BY-3.0": f"{_CC}(?:by|attribution) (?:licen[sc]e )?3 0",
    "CC-BY-4.0": f"{_CC}(?:by|attribution) (?:licen[sc]e )?4 0",
    "CC-BY-SA-3.0": f"{_CC}(?:by sa|attribution share ?alike) (?:licen[sc]e )?3 0",
    "CC-BY-SA-4.0": f"{_CC}(?:by sa|attribution share ?alike) (?:licen[sc]e )?4 0",
    "CC-BY-ND-4.0": f"{_CC}(?:by nd|attribution no ?deriv(?:ative)?s) (?:licen[sc]e )?4 0",
    "CC-BY-NC-4.0": f"{_CC}(?:by nc|attribution non ?commercial) (?:licen[sc]e )?4 0",
    "CC-BY-NC-SA-4.0": f"{_CC}(?:by nc sa|attribution non ?commercial share ?alike) (?:licen[sc]e )?4 0",
    "CC-BY-NC-ND-4.0": f"{_CC}(?:by nc nd|attribution non ?commercial no ?deriv(?:ative)?s) (?:licen[sc]e )?4 0",
}
#: Words that put something under a licence. More licences may follow within twenty words, each after "or" or "and".
UNDER = r"\b(?:licen[sc]ed|relicen[sc]ed|released|distributed|published|available|provided|covered) under(?: either)?(?: of)?(?: the)?(?: terms(?: and conditions)? of)?(?: the| an?)? "
#: Licence tags for machines; their identifiers are names as well.
TAG = r"spdx-license-identifier:\s*"
#: Every known sentence holds one of these, so a text or sentence without them needs no closer look.
SIGNS = ("licen", "redistribut", "permission", "warrant", "public domain", "released", "distributed", "published under", "available under")
#: The sentence of the BSD licences on endorsement, which names the holder in many ways, and its known wording.
HOLDER_CLAUSE = re.sub(" ", "[^a-z0-9]+", (
    r"\b(?:neither (?:the names? of|my name)(?: [a-z0-9]+){0,60}? may be|(?:the names? of(?: (?!names?\b)[a-z0-9]+){1,40}?|my name) may not be)"
    r" used to endorse or promote products derived from this software without(?: specific)?(?: prior)?(?: written)? permission\b"))
#: Where a sentence ends: closing punctuation before white space, or an empty line.
SENTENCE_END = r"(?<=[.!?;:])\s+|\n\s*\n"


def _plain(text: str) -> str:
    return re.sub(r"[^a-z0-9]+", " ", text.lower()).strip()


def known_sentences() -> dict[str, str]:
    """Identifier of each normalised sentence; punctuation inside an entry may cut it into several."""
    found = {}
    for name, text in SENTENCES.items():
        parts = [p for p in map(_plain, re.split(SENTENCE_END, text)) if any(s in p for s in SIGNS)]
        found[max(parts, key=len) if parts else _plain(text)] = name
    return found


def _signed(text: Column) -> Column:
    found = F.lit(False)
    for sign in SIGNS:
        found = found | F.contains(text, F.lit(sign))
    return found


def _named_licenses(text: Column) -> Column:
    """Identifiers of the licences under which a normalised sentence puts something."""
    found = [F.when(text.rlike(f"(?:{UNDER}|{UNDER}(?:[a-z0-9]+ ){{0,20}}?(?:or|and) (?:the )?){name}(?: |$)"), _notice(license)) for license, name in NAMES.items()]
    return F.when(text.rlike(UNDER), F.array_compact(F.array(*found))).otherwise(F.array().cast("array<string>"))


def _notice(license: str) -> str:
    return f"under {license}"


def license_matches(documents: DataFrame) -> DataFrame:
    """Licences in every whole text: ``doc_id, license, first_sentence, sentences``.

    One row per match, in no order: ``first_sentence`` counts from 0, ``sentences`` tells
    how many known ones the rule took. Where several rules start at one sentence, the
    longest holds. Case, punctuation, line breaks and the name of a BSD licence's holder don't matter, and a sentence may also
    stand on a line of its own among others. A notice may name several licences; each gives a row. Null and empty texts give no rows; repeated
    rows and rows without an id each give their own.
    """
    names = F.create_map(*(F.lit(x) for pair in known_sentences().items() for x in pair))
    rules = F.array(*(F.struct(F.lit(len(ids)).alias("size"), F.lit(name).alias("license"), F.array(*map(F.lit, ids)).alias("ids"))
                      for name, ids in sorted(RULES + [(x, [_notice(x)]) for x in NAMES], key=lambda r: -len(r[1]))))
    plain = lambda text: F.trim(F.regexp_replace(text, "[^a-z0-9]+", " "))
    small = documents.select("doc_id", F.regexp_replace(F.lower("text"), TAG, "licensed under ").alias("_text")).where(_signed(F.col("_text"))).select(
        "doc_id", F.when(F.contains("_text", F.lit("endorse")), F.regexp_replace("_text", HOLDER_CLAUSE, _plain(SENTENCES["bsd-names"])))
        .otherwise(F.col("_text")).alias("_text"))
    numbered = F.transform(F.split("_text", SENTENCE_END), lambda s, i: F.struct(i.alias("at"), s.alias("text")))
    signed = small.select("doc_id", F.filter(numbered, lambda s: _signed(s["text"])).alias("_signed"))
    # A sentence as a whole, or else each of its lines, or else a notice that runs over several.
    once = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))  # a value used often is computed once
    known = lambda text: F.when(names[text].isNotNull(), F.array(names[text])).otherwise(_named_licenses(text))
    by_line = lambda s: F.flatten(F.transform(F.transform(F.split(s, "\n"), plain), known))
    found = lambda s: once(plain(s), lambda whole: F.when(names[whole].isNotNull(), F.array(names[whole])).otherwise(
        once(by_line(s), lambda lines: F.when(F.size(lines) > 0, lines).otherwise(_named_licenses(whole)))))
    looked_up = F.flatten(F.transform("_signed", lambda s: F.transform(
        found(s["text"]), lambda name: F.struct(s["at"].alias("at"), name.alias("name")))))
    sequence = signed.select("doc_id", looked_up.alias("_known")).where(F.size("_known") > 0)
    at_each = F.transform("_known", lambda x, i: F.struct(x["at"].alias("at"), F.get(F.filter(
        rules, lambda r: F.transform(F.slice("_known", i + 1, r["size"]), lambda y: y["name"]) == r["ids"]), F.lit(0)).alias("rule")))
    return sequence.select("doc_id", F.explode(at_each).alias("_match")).where("_match.rule is not null").select(
        "doc_id", F.col("_match.rule.license").alias("license"), F.col("_match.at").alias("first_sentence"),
        F.col("_match.rule.size").alias("sentences"))
