"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words settle the rest.

Each kind starts from a base score.  A checksum that holds raises it, one that fails drops
the span, and a word such as "phone" or "iban" close by raises it again.  Email addresses,
IP addresses, card numbers and international phone numbers are clear enough to count
whatever stands around them; the other kinds need a score of ``ENOUGH``.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import with_column

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"
ENOUGH = 0.7
#: Characters before and after a span in which context words are looked for.
NEAR = 40

EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_NAME = string.ascii_letters + string.digits + "._%+-"
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Characters of an account number, spaces aside, by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
IBAN_COUNTRIES = "|".join(IBAN_LENGTHS.values()).replace(" ", "|")
#: Other countries may have 15 to 34 characters, up to where a number of these countries starts.
IBAN_FORMS = [
    *(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}" + (rf" ?[A-Z0-9]{{{length % 4}}}" if length % 4 else "")
      for length, countries in IBAN_LENGTHS.items()),
    rf"(?!{IBAN_COUNTRIES})[A-Z]{{2}}[0-9]{{2}}(?:(?! (?:{IBAN_COUNTRIES})[0-9]{{2}}) ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?"]
#: Looks ahead only, so that a number is also found right behind something that looks like the start of one.
IBAN = re.compile(rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?=((?:{'|'.join(IBAN_FORMS)})\b))")
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
DIGIT = re.compile("[0-9]")

#: Kinds that count whatever stands around them, in the order in which spans are listed.
CLEAR = ("email", "ip", "card", "phone")
KINDS = (*CLEAR, "iban", "national_id")
BASE_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8, "national_id": 0.5}
CONTEXT = {
    "email": re.compile(r"mail|contact|write to", re.I),
    "ip": re.compile(r"\bip\b|address|host|server", re.I),
    "card": re.compile(r"card|visa|credit|payment", re.I),
    "phone": re.compile(r"phone|\btel\b|call|mobile|fax", re.I),
    "iban": re.compile(r"iban|account|bank|konto|compte|cuenta", re.I),
    "national_id": re.compile(r"\bssn\b|social security|national id", re.I),
}


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number holds."""
    doubled = [sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def mod_97(iban: str) -> bool:
    """Whether the check digits of an international account number hold."""
    return int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97 == 1


def digits_of(text: str) -> str:
    return "".join(DIGIT.findall(text))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Find the host first and then the name before it, so that long texts without an @ cost nothing."""
    end = 0
    for host in EMAIL_HOST.finditer(text):
        at = host.start()
        low = max(end, text.rfind("@", end, at) + 1)
        start = low + len(text[low:at].rstrip(EMAIL_NAME))
        if start < at:
            end = host.end()
            yield start, end


def proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose form and checksum are right."""
    for start, end in emails(text):
        yield "email", start, end
    if not DIGIT.search(text):
        return
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            yield "ip", *match.span()
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 13 and 13 <= len(digits := digits_of(match[0])) <= 19 and luhn(digits):
            yield "card", *match.span()
    for match in PHONE.finditer(text):
        if 9 <= len(digits_of(match[0])) <= 15:
            yield "phone", *match.span()
    end = 0
    for match in IBAN.finditer(text):
        if match.start() >= end and 15 <= len(iban := match[1].replace(" ", "")) <= 34 and mod_97(iban):
            end = match.end(1)
            yield "iban", *match.span(1)
    for match in NATIONAL_ID.finditer(text):
        yield "national_id", *match.span()


def spans_in(text: str) -> list[dict]:
    """The personal data of a text, by kind and then by position."""
    spans = []
    for kind, start, end in proposed(text):
        near = text[max(0, start - NEAR):start] + " " + text[end:end + NEAR]
        score = min(1.0, BASE_SCORE[kind] + 0.25 * bool(CONTEXT[kind].search(near)))
        if kind in CLEAR or score >= ENOUGH:
            spans.append({"kind": kind, "start": start, "end": end, "score": score})
    return spans


def with_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with a column ``spans``: kind, start, end (exclusive, in code points) and score of each finding.

    A null or empty text has no spans.  All rows and other columns are returned as they
    are; a column named spans is replaced.
    """
    rest = documents.drop("spans")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            spans = [spans_in(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, kind)], [*batch.schema.names, "spans"])

    return rest.mapInArrow(find, with_column(rest, spans=SPANS))


def masked(text: str) -> str:
    """The text with each span replaced by its kind in brackets; spans that overlap become one."""
    parts, end = [], 0
    for span in sorted(spans_in(text), key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= end:
            parts += [text[end:span["start"]], f"[{span['kind'].upper()}]"]
        end = max(end, span["end"])
    return "".join([*parts, text[end:]])


def without_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with every finding replaced by its kind, as in ``[EMAIL]``; all else, null texts too, is unchanged."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([text and masked(text) for text in batch.column("text").to_pylist()], pa.string())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)

    return documents.mapInArrow(mask, documents.schema)


def listed(kinds: tuple[str, ...]):
    """The spans of these kinds as text, kind:start:end joined by commas."""
    chosen = F.filter("spans", lambda span: span["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def count_of(kind: str):
    return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("bigint")
