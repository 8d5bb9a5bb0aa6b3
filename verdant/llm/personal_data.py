"""Finding personal data: patterns propose spans, checksums confirm them, and words nearby adjust their score.

Secrets, such as access tokens and keys, have no checksum; there the mix of letters and digits takes its place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which results list them. The first four are always reported once their own check passes.
PLAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PLAIN_KINDS, "iban", "ssn", "secret")

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED = re.compile(r"[0-9][0-9.]*+")
_ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ACCOUNT = re.compile(r"[A-Z]{2}[0-9]{2}")
_ACCOUNT_OF = {n: re.compile(rf"[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}(?![A-Za-z0-9])") for n in range(34, 14, -1)}
_SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_SECRET = re.compile(r"[A-Za-z0-9+/_=-]{16,}+")
_SWITCH = re.compile(r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])")
_NOT_DIGIT = re.compile(r"[^0-9]")

# Countries by the length of their international account numbers.
_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_LENGTH = {country: n for n, countries in _COUNTRIES.items() for country in countries.split()}

# Lower-case words that make a span of the kind likelier when they stand close before or after it.
CONTEXT = {
    "email": ("mail", "contact", "write to", "correo", "courriel"),
    "ip": ("ip", "address", "host", "server", "login"),
    "card": ("card", "visa", "mastercard", "payment", "karte", "carte", "tarjeta"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "ssn": ("ssn", "social security"),
    "secret": ("token", "secret", "passw", "key", "credential", "auth", "bearer"),
}
_NEARBY = 40
# Score of a span without a context word, how much such a word adds, and the score that a span needs.
_ALONE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "ssn": 0.3, "secret": 0.3}
_CONTEXT_ADDS = 0.3
_NEEDED = 0.5


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is right by the Luhn rule, as on payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def passes_mod_97(code: str) -> bool:
    """Whether the check digits of an international account number are right."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def looks_random(code: str) -> bool:
    """Whether letters and digits alternate as often as in random codes: at least once in eight characters.

    Names, paths and dates joined by hyphens seldom do.
    """
    return 8 * len(_SWITCH.findall(code)) >= len(code)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: the characters before each @ and the domain after it."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text[start - 1]):
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for run in _DOTTED.finditer(text):
        if run[0].count(".") >= 3:
            for m in _ADDRESS.finditer(run[0]):
                if all(len(part.lstrip("0")) <= 3 and int(part[-9:]) <= 255 for part in m[0].split(".")):
                    yield run.start() + m.start(), run.start() + m.end()


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """International account numbers, by their country's length: a code, an amount or a year may follow them.

    For other countries, the longest stretch of whole words whose check digits are right.
    """
    free = 0
    for start in _ACCOUNT.finditer(text):
        if start.start() >= free:
            length = _LENGTH.get(start[0][:2])
            for n in [length] if length else _ACCOUNT_OF:
                m = _ACCOUNT_OF[n].match(text, start.start())
                if m and passes_mod_97(m[0].replace(" ", "")):
                    yield m.span()
                    free = m.end()
                    break


def propose(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose own checks pass, by kind and from left to right."""
    yield from (("email", *x) for x in _emails(text))
    yield from (("ip", *x) for x in _addresses(text))
    for m in _CARD.finditer(text):
        if 13 <= m.end() - m.start() <= 37:
            digits = _NOT_DIGIT.sub("", m[0])
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                yield "phone", *m.span()
    yield from (("iban", *x) for x in _accounts(text))
    yield from (("ssn", *m.span()) for m in _SSN.finditer(text))
    yield from (("secret", *m.span()) for m in _SECRET.finditer(text) if looks_random(m[0]))


def personal_spans(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end (in characters, end exclusive) and score of the personal data in a text."""
    out = []
    for kind, start, end in propose(text):
        around = (text[max(0, start - _NEARBY) : start] + " " + text[end : end + _NEARBY]).lower()
        score = min(1.0, _ALONE[kind] + _CONTEXT_ADDS * any(w in around for w in CONTEXT[kind]))
        if kind in PLAIN_KINDS or score >= _NEEDED:
            out.append((kind, start, end, score))
    return out


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its ``found`` spans: structs of kind, start, end and score.

    Spans come by kind, in the order of ``KINDS``, then by start. Null and empty texts have none. Repeated rows each
    give a row; other columns are ignored; an empty table gives no rows.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "score"), x)) for x in personal_spans(t.as_py() or "")] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, spans)], names=[id_col, "found"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(find, f"`{id_col}` {id_type}, found array<struct<kind: string, start: long, end: long, score: double>>")


def personal_data_summary(docs: DataFrame) -> DataFrame:
    """Per document: counts by plain kind, a SHA-256 of those spans, and all spans as ``kind:start:end`` text."""
    found = find_personal_data(docs)
    text = "x -> concat_ws(':', x.kind, x.start, x.end)"
    plain = f"filter(found, x -> x.kind in {PLAIN_KINDS})"
    return found.select(
        "doc_id",
        *(F.expr(f"cast(size(filter(found, x -> x.kind = '{k}')) as long)").alias(f"n_{k}") for k in PLAIN_KINDS),
        F.expr(f"sha2(array_join(transform({plain}, {text}), ','), 256)").alias("base_sha256"),
        F.expr(f"array_join(transform(found, {text}), ',')").alias("spans"),
    )
