"""Personal data; all addresses and numbers are made up for this test."""

import re

from leadlens.llm.personal_data import DOMAIN, _candidates, base_spans, find_personal_data, votes


def test_spans(spark):
    text = "é a.b@x.example.com_c@d.org, 10.0.0.256 10.0.0.255 4111 1111 1111 1111 +1 (988) 555-2485 @ a@b"
    emails = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@" + DOMAIN.pattern, text)]
    found = base_spans(text)
    assert [s for s in found if s[0] == "email"] == emails and len(emails) == 2
    assert [(k, text[a:b]) for k, a, b in found if k in ("ip", "phone")] == [("ip", "10.0.0.255"), ("phone", "+1 (988) 555-2485")]
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (3, "")], "doc_id long, text string")
    assert sorted(len(r.base) for r in find_personal_data(spark, docs).collect()) == [0, 0, 0, len(found)]


def test_names_addresses_accounts_and_local_numbers(spark):
    texts = {
        "name": ("my name is ", "Dr. Anna Miller"),
        "address": ("she lives at ", "12 Long Hill Road, Leeds"),
        "account": ("pay to IBAN ", "GB82 WEST 1234 5698 7654 32"),
        "phone": ("call ", "030 1234 5678"),
    }
    docs = spark.createDataFrame([(i, cue + found + " today") for i, (cue, found) in enumerate(texts.values())], "doc_id long, text string")
    rows = find_personal_data(spark, docs).orderBy("doc_id").collect()
    assert [[(s.kind, s.start, s.end) for s in r.added] for r in rows] == [[(k, len(c), len(c + f))] for k, (c, f) in texts.items()]
    assert votes("x 4111 1111 1111 1111", "card", 2, 21) == 3


def test_long_texts_and_crowded_candidates():
    assert base_spans("7" * 1_000_000) == []
    text = "dotted 1.1.1.1.1.1 then 300.1.1.1 and 00010.1.1.1, " + "Anna Miller, " * 20_000
    assert [(k, text[a:b]) for k, a, b in base_spans(text)] == [("ip", "1.1.1.1"), ("ip", "00010.1.1.1")]
    assert len(_candidates(text, base_spans(text))) == 20_000
