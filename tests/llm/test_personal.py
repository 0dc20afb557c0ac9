from __future__ import annotations

import os
import re

import pytest

from brewlake.llm.personal import personal_data, redact

# All identifiers below are made up for the test.
FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    d = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        total = sum(int(x) if i % 2 == 0 else sum(divmod(2 * int(x), 10)) for i, x in enumerate(reversed(d)))
        return 13 <= len(d) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(d) <= 15


def base(text):
    return [(k, m.start(), m.end()) for k, f in FORMS.items() for m in re.finditer(f, text or "") if valid(k, m[0])]


ODD = [
    None, "", "a@b.co@c.de", "x a@b.com_y@c.org.", "@a.b", "é😀 me@x.io, 1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4 1.2.3.999999999999",
    "4111 1111 1111 1111 and 4111-1111-1111-1112", "4111111111111111 4111111111111111", "+1 (555) 010-9999.", "+12 ... +49 30 1234567 8 -",
    "5" * 30000, "a" * 30000 + " b@c.d", "+" * 500 + "1" + " " * 5000, "1.2.3", "a@b", "a@-.-", "\x85 7\xa08 +1-2-3-4-5-6-7-8-9\n0",
]


def test_base_spans_match_the_forms(documents):
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in personal_data(documents(ODD)).collect()}
    assert got == {i: base(t) for i, t in enumerate(ODD)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_base_spans_of_a_corpus(spark, data_root, folder):
    documents = spark.read.parquet(os.path.join(data_root, folder, "documents.parquet"))
    want = sorted((r.doc_id, base(r.text)) for r in documents.collect())
    assert sorted((r.doc_id, [(s.kind, s.start, s.end) for s in r.base]) for r in personal_data(documents).collect()) == want


def test_context_gives_away_other_identifiers(documents):
    texts = [f"please contact member no: me{i}@x.org soon" for i in range(12)] + [
        "write member no: AB-12345-X now", "the price was about: AB-99999-X now", "member no: \"77-4411-B\""]
    rows = personal_data(documents(texts)).collect()
    assert {(r.doc_id, s.value) for r in rows for s in r.found} == {(12, "AB-12345-X")} | {
        (r.doc_id, s.value) for r in rows if r.doc_id == 14 for s in r.found}
    table = documents([*texts, None, "x"])
    clean = redact(table)
    assert clean.columns == table.columns
    out = {r.doc_id: (r.text, r.n_chars) for r in clean.collect()}
    assert out[0] == ("please contact member no: [EMAIL] soon", 38) and out[12][0] == "write member no: [ID] now"
    assert out[13][0] == texts[13] and out[15][0] is None and out[16][0] == "x" and len(out) == 17


def test_a_label_of_one_word_is_enough(documents):
    starts = ["Seen yesterday. ", "Call the office. ", "Closed on Monday. ", "", "Ask Kim. ", "New here? "]
    texts = [f"{s}Phone: +49 30 555010{i} or later" for i, s in enumerate(starts)] + [
        "Write to us. Phone: 030 1234567, or come by", "Phone: (030)1234568", "Built in 1998 2004 and sold"]
    out = {r.doc_id: r.text for r in redact(documents(texts)).collect()}
    assert out[3] == "Phone: [PHONE] or later"
    assert out[6] == "Write to us. Phone: [ID], or come by" and out[7] == "Phone: [ID]" and out[8] == texts[8]


def test_repeated_rows_missing_ids_and_no_rows(documents):
    rows = [(None, "a@b.co"), (None, None), (3, "a@b.co"), (3, "a@b.co"), (3, "é a@b.co")]
    assert sorted((r.doc_id or 0, r.text or "") for r in redact(documents(rows)).collect()) == [
        (0, ""), (0, "[EMAIL]"), (3, "[EMAIL]"), (3, "[EMAIL]"), (3, "é [EMAIL]")]
    assert personal_data(documents([])).collect() == []


def test_common_words_vouch_for_nothing(documents):
    ordinary = ["We saw the 2019-2020 season end.", "Part of 1200-1450 sheets", "Made for 10000-20000 people", "It was 1998-1999 then"]
    texts = [*ordinary, "member no: 77-4411-B", "Phone: 030 1234567"]
    texts += [f"{word} user{i}@x.org, {word} tree and {word} river, {word} house" for word in ("the", "of", "for", "was") for i in range(8)]
    texts += [f"Call {label} +49 30 555010{i}" for label in ("Phone:", "member no:") for i in range(5)]
    out = {r.doc_id: r.text for r in redact(documents(texts)).collect()}
    assert [out[i] for i in range(6)] == [*ordinary, "member no: [ID]", "Phone: [ID]"]
