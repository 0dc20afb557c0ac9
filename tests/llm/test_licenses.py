from __future__ import annotations

import os
import re
from collections import Counter

from brewlake.llm.licenses import NAMES, RULES, SENTENCES, SIGNS, known_sentences, license_matches


def test_tables_are_consistent():
    assert len(known_sentences()) == len(SENTENCES)
    assert {i for _, ids in RULES for i in ids} == set(SENTENCES)
    assert all(any(s in text for s in SIGNS) for text in known_sentences())


def test_notices_and_full_texts(documents):
    full = "\n".join(re.sub(r"(.{50}\S*) ", r"\1\n", SENTENCES[i]) for i in ("mit-grant", "mit-condition", "mit-warranty"))
    texts = [None, "", "licence to print money", "no stop here\nReleased under the MIT License.\nmore text",
             "Intro.\n\n" + full, SENTENCES["bsd-grant"] + " 1. " + SENTENCES["bsd-source"], "LICENSED under cc-by nc 4.0!",
             SENTENCES["mit-condition"], "x. " * 3000 + SENTENCES["gpl-3-notice"] + " " + SENTENCES["apache-2-notice"]]
    got = Counter(tuple(r) for r in license_matches(documents([*enumerate(texts), (3, texts[3]), (None, texts[6])])).collect())
    assert got == {(3, "MIT", 0, 1): 2, (4, "MIT", 1, 3): 1, (6, "CC-BY-NC-4.0", 0, 1): 1, (None, "CC-BY-NC-4.0", 0, 1): 1,
                   (8, "GPL-3.0-only", 3000, 1): 1, (8, "Apache-2.0", 3001, 1): 1}


def test_any_holder_in_the_third_bsd_clause(documents):
    start = " ".join(SENTENCES[i] for i in ("bsd-grant", "bsd-source", "bsd-binary"))
    end = " used to endorse or promote products\n * derived from this software without specific prior written permission."
    clauses = ["Neither the name of the copyright holder nor the names of its contributors may be", "Neither the name of the University nor the names of its\n * contributors may be",
               "Neither the name of Example Inc. nor the names of its contributors may be", "Neither the names of the authors nor of the Laboratory may be",
               "The name of the author may not be", "The names may be"]
    got = {r.doc_id: (r.license, r.sentences) for r in license_matches(documents([f"{start}\n * 3. {c}{end}" for c in clauses])).collect()}
    assert got == {**{i: ("BSD-3-Clause", 4) for i in range(5)}, 5: ("BSD-2-Clause", 3)}


def test_every_licence_line_of_a_corpus(spark, data_root):
    documents = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    lines = {SENTENCES[i]: name for name, ids in RULES if len(ids) == 1 for i in ids}
    want = Counter((r.doc_id, lines[x]) for r in documents.collect() for x in (r.text or "").split("\n") if x in lines)
    assert want and Counter((r.doc_id, r.license) for r in license_matches(documents).collect()) == want


NOTICES = {
    "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
    "# SPDX-License-Identifier: Apache-2.0\n# more": ["Apache-2.0"],
    "SPDX-License-Identifier: GPL-2.0-or-later OR BSD-2-Clause": ["BSD-2-Clause", "GPL-2.0-or-later"],
    "Released under the BSD 3-Clause License.": ["BSD-3-Clause"],
    "Distributed under the terms of the MIT license.": ["MIT"],
    "Code released under the MIT License.": ["MIT"],
    "This program is licensed under the GNU General Public License v3.0.": ["GPL-3.0-only"],
    "It is distributed under the GNU Lesser General Public License, version 2.1 or (at your option) any later version.": ["LGPL-2.1-or-later"],
    "Released under CC0 1.0 Universal.": ["CC0-1.0"],
    "This work is licensed under the Eclipse Public License 2.0.": ["EPL-2.0"],
    "Dual-licensed under either of the Apache License,\nVersion 2.0 or the MIT license at your option.": ["Apache-2.0", "MIT"],
    "The photos are available under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": ["CC-BY-NC-SA-4.0"],
    "The album was released under the Mitchell label, and distributed under protest.": [],
    "Drivers are licensed under state law.": [],
}


def test_notices_in_other_words(documents):
    assert len(NAMES) >= 30
    got = {i: [] for i in range(len(NOTICES))}
    for r in license_matches(documents(list(NOTICES))).collect():
        got[r.doc_id].append(r.license)
    assert dict(zip(NOTICES, map(sorted, got.values()))) == NOTICES


def test_every_identifier_is_known_by_its_tag(documents):
    got = {(r.doc_id, r.license) for r in license_matches(documents([f"x\n// SPDX-License-Identifier: {x}\ny" for x in NAMES])).collect()}
    assert got == set(enumerate(NAMES))
    assert license_matches(documents([])).count() == 0
