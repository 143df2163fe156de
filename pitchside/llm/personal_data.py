"""Find personal data in texts: patterns propose, checksums confirm, context adjusts the score.

E-mail addresses, IP addresses, payment cards (Luhn) and international phone numbers are
always reported once their check passes.  Bank account numbers (IBAN, mod 97) and phone
numbers without a country code are reported if their score, which nearby words raise or
lower, is high enough.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.tables import documents
from pitchside.llm.words import slices

#: Kinds that need no context, in the order in which spans are listed; then the others.
SURE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*SURE_KINDS, "iban", "local_phone")
#: Score from which a span of one of the other kinds is reported.
LEAST_SCORE = 0.5

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=((?:\x20?[A-Z0-9]){11,30}))")
_LOCAL_PHONE = re.compile(r"(?<![0-9+.-])(?<![0-9+.)][\x20-])(?:\([0-9]{2,5}\)[\x20-]?|0[0-9]{1,4}[\x20/-])[0-9]{3,4}[\x20-]?[0-9]{3,5}(?![0-9.-])")
_DIGIT = re.compile("[0-9]")
_LETTER_OR_DIGIT = re.compile("[A-Za-z0-9]")

_LETTER_VALUES = {ord(c): str(int(c, 36)) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}

#: Characters of an IBAN by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}

#: Words near a span that speak for its kind, and words that speak for another kind of number.
FOR = {"iban": re.compile(r"\b(iban|account|bank|konto|compte|cuenta|transfer)\b", re.I),
       "local_phone": re.compile(r"\b(phone|tel|telephone|call|mobile|fax|telefon|téléphone|teléfono)\b", re.I)}
AGAINST = re.compile(r"\b(order|invoice|version|serial|isbn|part|model|ticket)\b", re.I)
CONTEXT_CHARS = 40


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn check of payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod_97(iban: str) -> bool:
    """Whether an IBAN without spaces passes its check."""
    return int((iban[4:] + iban[:4]).translate(_LETTER_VALUES)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0  # no address can start before this
    for found in _DOMAIN.finditer(text):
        at = found.start()
        free = max(free, text.rfind("@", free, at) + 1)
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL_PART))
        if start < at:
            yield start, found.end()
            free = found.end()


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers that pass their check, without the capital words or numbers around them.

    The country gives the length.  For other countries, the longest run of whole words counts.
    """
    free = 0  # no number can start before this
    for found in _IBAN.finditer(text):
        start, length = found.start(), IBAN_LENGTHS.get(found.group()[:2])
        if start < free:
            continue
        for end in range(found.end(1), found.end(), -1):
            if text[end - 1] == " " or _LETTER_OR_DIGIT.match(text, end):
                continue
            number = text[start:end].replace(" ", "")
            if len(number) < (length or 15):
                break
            if length in (None, len(number)) and mod_97(number):
                yield start, end
                free = end
                break


def _score(text: str, kind: str, start: int, end: int, base: float) -> float:
    near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
    return base + 0.3 * bool(FOR[kind].search(near)) - 0.3 * bool(AGAINST.search(near))


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (in code points, end exclusive) of all personal data, by kind and then start."""
    spans = []
    if "@" in text:
        spans += [("email", *x) for x in _emails(text)]
    if not _DIGIT.search(text):
        return spans
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split("."))]
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    spans += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := digits(m)) <= 19 and luhn(d)]
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    spans += [("iban", *x) for x in _ibans(text) if _score(text, "iban", *x, 0.8) >= LEAST_SCORE]
    for m in _LOCAL_PHONE.finditer(text):
        if _score(text, "local_phone", *m.span(), 0.3) >= LEAST_SCORE:
            spans.append(("local_phone", *m.span()))
    return spans


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in slices(batches, "text"):
        found = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(x.as_py() or "")] for x in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, kind)], ["id", "spans"])


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (an array of kind, start, end) of every document.

    Null and empty texts have no spans.  Repeated rows and null ids are kept, row by row.
    Other columns are ignored.  No rows give no rows.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"))
    found = rows.mapInArrow(_find, f"id {rows.schema['id'].dataType.simpleString()}, spans array<struct<kind:string,start:bigint,end:bigint>>")
    return found.withColumnRenamed("id", doc_id)


def _listed(spans):
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a checksum of the sure spans, and all spans as text."""
    found = find_personal_data(documents(spark, tables_dir))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    sure = F.filter("spans", lambda s: s["kind"].isin(*SURE_KINDS))
    return found.select("doc_id", *map(count, SURE_KINDS), F.sha2(_listed(sure), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
