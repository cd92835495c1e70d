"""Personal data in free text: found, scored and redacted.

Regular expressions propose spans, validators confirm them (Luhn for payment
cards, mod-97 for IBANs, ranges for addresses and lengths for numbers), and
context words just before a span raise its score. Kinds that are certain by
their form are always reported; number formats that other things share, such
as local phone numbers, need their context.

Every scan takes time in proportion to the text, also on long runs of digits
or letters without a match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in their order of report. The first four are reported whatever their context.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "local_phone")
MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 48

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Countries by the length of their account numbers.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
#: Groups of four may be spaced; a number ends where its country's do, whatever follows a space.
#: Only looked ahead, so that a false start hides no number.
_IBAN = re.compile(r"(?<![A-Za-z0-9])(?=((?:" + "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (f" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
    for n, countries in _IBAN_LENGTHS.items()) + r")(?![A-Za-z0-9])))")
_NATIONAL = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_PHONE_WORDS = ("phone", "telephone", "call", "tel", "mobile", "fax")
_LOCAL_PHONE = re.compile(r"(?<![\w+.-])(?:\([0-9]{2,5}\)|[0-9]{2,5})[ /-][0-9]{3,4}[ -][0-9]{3,5}(?![\w-])")

#: Score without context, and whole words whose nearness adds to it.
_SCORES = {
    "email": (0.9, ("mail", "email", "contact", "write to")),
    "ip": (0.6, ("ip", "server", "host", "address")),
    "card": (0.7, ("card", "visa", "credit", "payment", "karte", "carte", "tarjeta")),
    "phone": (0.7, _PHONE_WORDS),
    "iban": (0.9, ("iban", "account", "konto", "compte", "cuenta")),
    "national_id": (0.3, ("ssn", "social security", "national id", "insurance number")),
    "local_phone": (0.2, _PHONE_WORDS),
}
_CONTEXT = {kind: re.compile(rf"(?<!\w)(?:{'|'.join(words)})(?!\w)", re.IGNORECASE) for kind, (_, words) in _SCORES.items()}
_CONTEXT_BONUS = 0.3


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """An address is the run of local characters before an ``@`` and the
    domain after it, which finds what a scan from the left would."""
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", at + 1)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that their validator confirms."""
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or "0") <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()
    for m in _IBAN.finditer(text):
        plain = m[1].replace(" ", "")
        if int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
            yield "iban", *m.span(1)
    for m in _NATIONAL.finditer(text):
        yield "national_id", *m.span()
    for m in _LOCAL_PHONE.finditer(text):
        yield "local_phone", *m.span()


def find_spans(text: str | None) -> list[dict]:
    """``kind``, ``start``, ``end`` (code points, end exclusive) and ``score`` of
    each span, by kind, then start. NULL text has none."""
    spans = []
    for kind, start, end in _candidates(text or ""):
        score = _SCORES[kind][0]
        score += _CONTEXT_BONUS * bool(_CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARACTERS), start))
        if score >= MIN_SCORE:
            spans.append({"kind": kind, "start": start, "end": end, "score": min(1.0, score)})
    return spans


def redact_text(text: str | None) -> str | None:
    """The text with each span, or group of overlapping spans, replaced by its kind in brackets."""
    parts, at = [], 0
    for span in sorted(find_spans(text), key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= at:
            parts += [text[at:span["start"]], f"[{span['kind'].upper()}]"]
        at = max(at, span["end"])
    return text if not parts else "".join(parts) + text[at:]


_SPANS = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def personal_spans(text: Column | str) -> Column:
    """The personal data in a text column, as an array of spans."""
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([find_spans(t.as_py()) for t in texts], _ARROW_SPANS)

    find.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(find, _SPANS)(text)


def redacted(text: Column | str) -> Column:
    """A text column without its personal data. NULL stays NULL."""
    def redact(texts: pa.Array) -> pa.Array:
        return pa.array([redact_text(t.as_py()) for t in texts], pa.string())

    redact.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(redact, "string")(text)


def span_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the base kinds, a digest of their places, and
    all spans as ``kind:start:end``. Empty and NULL texts have no spans."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), personal_spans("text").alias("found"))
    def of(*kinds):
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def corpus_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the ``documents`` table."""
    return span_report(spark.read.parquet(f"{folder}/documents.parquet"))
