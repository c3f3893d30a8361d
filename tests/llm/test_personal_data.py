"""All addresses, numbers and credentials in these tests are made up."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from mergelens.llm import personal_data

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
AUTOMATON = personal_data.anchors()


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == 1:
        return all(int(part) <= 255 for part in found.split("."))
    if kind == 2:
        total = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(digits[::-1]))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == 0 or 10 <= len(digits) <= 15


PARTS = ["@", "+", ".", "-", " ", "1", "12", "255", "a", "b.c", "(", ")", "é", "4111111111111111", "0", "\n"]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=25).map("".join))
def test_pattern_kinds_equal_a_plain_search(text):
    want = sorted((m.start(), kind, m.end()) for kind, pattern in enumerate(PATTERNS)
                  for m in re.finditer(pattern, text) if valid(kind, m[0]))
    assert [s for s in personal_data.find_spans(text, AUTOMATON) if s[1] < 4] == want


def test_announced_identifiers_and_logins():
    text = 'é token = "ab12cd34ef" see ftp://joe:pw@host.example/x, the token of love: nothing'
    spans = [(personal_data.KINDS[k], text[s:e]) for s, k, e in personal_data.find_spans(text, AUTOMATON)]
    assert spans == [("account", "ab12cd34ef"), ("login_url", "ftp://joe:pw@host.example"),
                     ("email", "pw@host.example")]


def test_announced_values_are_marked_to_their_end():
    jwt = "eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxMjM0In0.c2lnbmF0dXJl-X_9"
    cases = [
        ("IBAN: ", "DE89 3704 0044 0532 0130 00", " BIC X"), ("iban ", "GB82WEST12345698765432", "."),
        ("IBAN = ", "NO93 8601 1117 947", " 2024"), ("account number: ", "12345678", " 2024-01-05"),
        ("Account no. ", "1234 5678 9012", ", thanks"), ("account: ", "12-34-56 12345678", ""),
        ("account: ", "DE89370400440532013000", " or"), ("SSN: ", "123-45-6789", " 1980-01-01"),
        ("passport No.: ", "C01X00T47", ")"), ("password: ", "P@ssw0rd2024", ", then"), ("password=", "Hunter2!", ""),
        ('password = "', "my 2 words, really", '" x'), ("token: ", jwt, ". Next"), ("token=", "a1" * 500, "&x=1"),
        ("secret: Bearer ", jwt, "\n"), ("api_key = '", "ab+cd/12345==", "'"),
        ("token=token: ", "ab12cd34", ""), ("API key: ", "ab12cd34ef", ""), ("API Key: ", "ab12cd34ef", ""),
        ("apiKey: ", "ab12cd34ef", ""), ("İ api-key: ", "ab12cd34ef", ""), ("aws_secret_access_key = ", "ab12/cd34+ef", ""),
        ("accessTokenValue=", "ab12cd34ef", ""), ("account_number: ", "12345678", "")]
    for before, value, after in cases:
        text = before + value + after
        spans = [(s, e) for s, k, e in personal_data.find_spans(text, AUTOMATON) if k == 5]
        assert spans == [(len(before), len(before) + len(value))], text
    for text in ("an account of 12345678 people", "password: required", "IBAN DE88 3704 0044 0532 0130 00", "token:",
                 "account no more than 2 days", "the account: closed"):
        assert not [s for s in personal_data.find_spans(text, AUTOMATON) if s[1] == 5], text


def test_very_long_runs_are_read_once():
    zeros = "0" * 5000
    text = f"{zeros}1.{zeros}.{zeros}255.7 {zeros}.1.1.256 " + "9" * 200_000 + " " + "token_" * 50_000
    assert personal_data.find_spans(text, AUTOMATON) == [(0, 1, text.index(" "))]


def test_digests(spark):
    docs = spark.createDataFrame([(1, "é a@b.cd 10.0.0.1", "x"), (None, None, "y"), (1, "", "x")],
                                 "doc_id long, text string, spans string")
    rows = personal_data.span_digests(docs).collect()
    assert [(r.doc_id, r.n_email, r.n_ip, r.n_card, r.n_phone, r.spans) for r in rows] == [
        (1, 1, 1, 0, 0, "email:2:8,ip:9:17"), (None, 0, 0, 0, 0, ""), (1, 0, 0, 0, 0, "")]
    assert personal_data.span_digests(docs.limit(0)).collect() == []
