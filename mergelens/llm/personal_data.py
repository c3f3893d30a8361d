"""Find personal data by expanding anchors.

An Aho-Corasick automaton finds the places worth a look: at-signs, plus signs, digits, URL schemes and words that
announce an identifier. From each anchor a small parser expands to the boundaries of what it expects and validates
it: e-mail addresses, IPv4 addresses, payment cards, international phone numbers, URLs that carry a login, and account
identifiers or access tokens.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mergelens.llm.rows import add_columns, whole_text

#: Kinds in the order that breaks ties between spans with the same start.
KINDS = ["email", "ip", "card", "phone", "login_url", "account"]
PATTERN_KINDS = KINDS[:4]
#: Words that announce a value, and what kind of value follows.
CUES = {"token": "token", "secret": "token", "api_key": "token", "apikey": "token", "api key": "token",
        "api-key": "token", "password": "password", "passwd": "password", "iban": "number", "account": "number", "passport": "number",
        "ssn": "number"}
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")
#: A colon or an equals sign between a cue and its value.
GIVEN = r"""["']?\s{0,3}[:=]\s{0,3}"""
ANNOUNCED = re.compile(GIVEN)
#: What may follow a cue inside an identifier, as in secret_access_key or tokenValue.
IDENTIFIER = re.compile(r"(?:[_-][A-Za-z0-9]+|[A-Z][a-z0-9]+)*")
#: Numbers may be called so; then, or before an IBAN with right check digits, the colon may be missing.
NUMBERED = re.compile(rf"(?i:([\s_-]{{0,3}}(?:number\b|num\b|no\b|nr\b|#)\.?))?({GIVEN}|\s{{0,3}})")
BEARER = re.compile(r"(?i:bearer|basic) +")
TOKEN = re.compile(r"[A-Za-z0-9_.~+/=:%@$!*-]+")
WORD = re.compile(r"\S+")
#: A sort code with its account number, digits in groups, or one word.
NUMBER = re.compile(r"[0-9]{2}-[0-9]{2}-[0-9]{2} [0-9]{6,8}(?![A-Za-z0-9])|"
                    r"[0-9]{2,6}(?: [0-9]{2,}(?:-[0-9]+)?(?![A-Za-z0-9]))+|[A-Za-z0-9]+(?:[./_-]+[A-Za-z0-9]+)*")
#: Length of an IBAN by country.
IBAN_SIZES = {country: int(size) for size, countries in (part.split(":") for part in (
    "15:NO 16:BE 18:DK,FI,FK,FO,GL,NL,SD 19:MK,SI 20:AT,BA,EE,KZ,LT,LU,MN,XK 21:CH,HR,LI,LV "
    "22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA 23:AE,GI,IL,IQ,OM,SO,TL 24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG 25:LY,PT,ST "
    "26:IS,TR 27:BI,DJ,FR,GR,IT,MC,MR,SM 28:AL,AZ,BY,CY,DO,GT,HN,HU,LB,NI,PL,SV 29:BR,EG,PS,QA,UA 30:JO,KW,YE "
    "31:MT,SC 32:LC 33:RU").split()) for country in countries.split(",")}
IBANS = {size: re.compile(rf"[A-Za-z]{{2}}[0-9]{{2}}(?:[ -]?[A-Za-z0-9]){{{size - 4}}}(?![A-Za-z0-9])")
         for size in set(IBAN_SIZES.values())}
NOT_DIGIT = re.compile(r"[^0-9]")


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def has_check_digits(iban: str) -> bool:
    """Whether the check digits of an IBAN are right."""
    plain = iban.replace(" ", "").replace("-", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def number_after(text: str, at: int) -> tuple[int, int, bool]:
    """Start and end of the number that a cue ending at ``at`` announces, and whether it is one."""
    said = NUMBERED.match(text, at)
    start = said.end()
    start += text[start:start + 1] in ("'", '"')
    sure = bool(said[1] or said[2].strip())
    size = IBAN_SIZES.get(text[start:start + 2].upper())
    if size and (m := IBANS[size].match(text, start)) and (sure or has_check_digits(m[0])):
        return start, m.end(), True
    m = NUMBER.match(text, start) if sure else None
    return (start, m.end(), m.end() - start >= 6 and bool(DIGITS.search(m[0]))) if m else (start, start, False)


def secret_after(text: str, at: int, kind: str) -> tuple[int, int, bool]:
    """Start and end of the token or password that a cue ending at ``at`` announces, and whether it is one."""
    at = IDENTIFIER.match(text, at).end()
    said = ANNOUNCED.match(text, at)
    if not said:
        return at, at, False
    start = said.end()
    quote = text[start:start + 1]
    if quote in ("'", '"'):
        start += 1
        if kind == "password":
            line = text.find("\n", start)
            end = text.find(quote, start, line if line >= 0 else len(text))
            if end >= 0:
                return start, end, end - start >= 6 and bool(DIGITS.search(text, start, end))
    if kind == "token" and (m := BEARER.match(text, start)):
        start = m.end()
    m = (TOKEN if kind == "token" else WORD).match(text, start)
    if not m:
        return start, start, False
    # marks that end the sentence or the brackets around don't belong to the value
    value = m[0].rstrip(".:!*" if kind == "token" else ".,;:)]}>\"'")
    return start, start + len(value), len(value) >= (8 if kind == "token" else 6) and bool(DIGITS.search(value))


def anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for mark in ["@", "+", "://", *"0123456789"]:
        automaton.add_word(mark, (mark if not mark.isdigit() else "0", len(mark)))
    for cue, kind in CUES.items():
        automaton.add_word(cue, (kind, len(cue)))
    automaton.make_automaton()
    return automaton


def small_letters(text: str) -> str:
    """``text`` in lower case, with every character at its place."""
    lowered = text.lower()
    return lowered if len(lowered) == len(text) else "".join(c.lower() if c.isascii() else c for c in text)


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(start, kind's place in KINDS, end) of every span, in order; per kind the spans don't overlap."""
    found = []
    email_end = run_end = ip_end = card_end = login_end = account_end = 0
    passed = dict.fromkeys(CUES.values(), 0)  # up to where values of a kind have been read
    for last, (mark, length) in automaton.iter(small_letters(text)):
        at = last + 1 - length
        if mark == "0":
            if at < run_end:
                continue
            run_end = DIGITS.match(text, at).end()
            if at >= ip_end and (m := IP.match(text, at)):
                ip_end = m.end()
                parts = [part.lstrip("0") for part in m[0].split(".")]
                if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
                    found.append((at, 1, ip_end))
            if at >= card_end and (m := CARD.match(text, at)):
                card_end = m.end()
                digits = NOT_DIGIT.sub("", m[0])
                if 14 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append((at, 2, card_end))
        elif mark == "@":
            start = at
            while start > email_end and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                email_end = m.end()
                found.append((start, 0, email_end))
        elif mark == "+":
            if (m := PHONE.match(text, at)) and 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((at, 3, m.end()))
        elif mark == "://":
            if at >= login_end and (m := LOGIN.match(text, at)):
                start = at
                while start > login_end and text[start - 1].isalnum():
                    start -= 1
                login_end = m.end()
                found.append((start, 4, login_end))
        elif at >= account_end and last + 2 >= passed[mark]:
            start, end, valid = (number_after(text, last + 1) if mark == "number" else
                                 secret_after(text, last + 1, mark))
            passed[mark] = end
            if valid:
                account_end = end
                found.append((start, 5, end))
    return sorted(found)


def find_personal_data(docs: DataFrame, text_col: str = "text", spans_col: str = "spans",
                       keep: list[str] | None = None) -> DataFrame:
    """``docs`` with an array of (kind, start, end) per whole text; positions are code points, the end is exclusive.

    A null or empty text has no spans. Repeated rows and keys stay as they are; an input column called ``spans_col``
    is replaced. ``keep`` names the input columns to return (default: all).
    """
    def make():
        automaton = anchors()

        def compute(texts: list[str]) -> list[pa.Array]:
            rows = [find_spans(t, automaton) for t in texts]
            ends = [0]
            for row in rows:
                ends.append(ends[-1] + len(row))
            spans = [s for row in rows for s in row]
            parts = pa.StructArray.from_arrays(
                [pa.array([KINDS[k] for _, k, _ in spans], pa.string()), pa.array([s for s, _, _ in spans], pa.int32()),
                 pa.array([e for _, _, e in spans], pa.int32())], names=["kind", "start", "end"])
            return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts)]
        return compute

    return add_columns(docs, [whole_text(text_col)], [T.StructField(spans_col, SPANS)], make, keep)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_digests(documents: DataFrame) -> DataFrame:
    """Per document the number of spans of each pattern kind, their digest, and all spans as text."""
    found = find_personal_data(documents, keep=["doc_id"])
    spans = F.col("spans")

    def of(*kinds: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERN_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(of(*PATTERN_KINDS)), 256).alias("base_sha256"),
                        listed(spans).alias("spans"))
