"""Format-preserving pseudonyms for personal data in texts.

Validated numbers, dates, addresses and secrets are found and replaced by others
of the same format. The replacement is a keyed permutation of all values of that
format (a Feistel network, walked until it lands inside the format), so equal
values get equal pseudonyms in every document, different ones stay different, and
only the holder of the key could turn them back. Nothing else in a text changes.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from postlens.llm.columns import free_name

ROUNDS = 8
_FIRST_DAY, _LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()
_CLASSES = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_HEX = string.digits + "abcdef"

#: What is looked for, in this order; a value must also pass its check below.
PATTERNS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": r"(?:(?i:password|passwd|secret|api[_-]?key|access[_-]?key|token)[\"']?\s*[=:]\s*[\"']?)([A-Za-z0-9+/_.-]*[0-9][A-Za-z0-9+/_.-]*)|\b((?:AKIA|ASIA)[A-Z0-9]{16})\b|\b((?:ghp|gho|sk|pk|xoxb)[_-][A-Za-z0-9_-]{16,})",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "date": r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4})(?![0-9/-])",
    "address": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "card": r"(?<![0-9-])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])",
    "phone": r"(?<![0-9A-Za-z])(?:\([0-9]{2,4}\)|[0-9]{3}(?=[.-]))[ .-]?[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])|(?<![0-9A-Za-z])\+[0-9](?:(?:[ .-]?\(|\)[ .-]?|[ .-])?[0-9]){7,14}(?![0-9])",
}
_ANY = re.compile("|".join(f"(?P<{k}>{p})" for k, p in PATTERNS.items()))
_EACH = {k: re.compile(p) for k, p in PATTERNS.items()}
_GROUP = re.compile("[0-9A-Z]+")
#: Every value holds a digit or an at sign; only their surroundings are searched.
_HINT = re.compile("[0-9@]+")
AROUND = 48
#: Digits of a phone number after its country code, where all numbers of a country have the same.
_PHONE_SIZES = {"1": 10, "7": 10, "30": 10, "31": 9, "33": 9, "34": 9, "41": 9, "45": 8, "47": 8, "48": 9, "351": 9, "420": 9}


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of the numbers below ``size``."""
    if size < 2:
        return value
    half = max(1, -(-(size - 1).bit_length() // 2))
    mask, width = (1 << half) - 1, half // 8 + 1
    while True:
        left, right = value >> half, value & mask
        for k in range(ROUNDS):
            digest = hashlib.blake2b(right.to_bytes(width, "big"), key=key, person=f"{kind[:8]}{size % 997:03}{k:02}".encode(), digest_size=min(64, width + 8)).digest()
            left, right = right, left ^ (int.from_bytes(digest, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def _spelled(text: str, key: bytes, kind: str) -> str:
    """``text`` with its letters and digits permuted, each within its own class."""
    known = (_HEX,) if kind == "secret" and set(text) <= set(_HEX) else _CLASSES
    classes = [next((c for c in known if x in c), x) for x in text]
    value, size = 0, 1
    for x, c in zip(text, classes):
        value, size = value * len(c) + c.index(x), size * len(c)
    value, out = permute(value, size, key, kind), []
    for c in reversed(classes):
        value, at = divmod(value, len(c))
        out.append(c[at])
    return "".join(reversed(out))


def _refill(text: str, digits: str) -> str:
    """``text`` with its digits replaced by ``digits``, in order."""
    new = iter(digits)
    return "".join(next(new) if x.isdigit() else x for x in text)


def luhn_digit(digits: str) -> str:
    """The check digit that makes ``digits`` and it a valid card number."""
    total = sum(sum(divmod(2 * int(x), 10)) if k % 2 == 0 else int(x) for k, x in enumerate(reversed(digits)))
    return str(-total % 10)


def _iban_digits(text: str) -> str:
    code = text.replace(" ", "")
    rest = int("".join(str(int(x, 36)) for x in code[4:] + code[:2] + "00"))
    return f"{98 - rest % 97:02}"


def _date(text: str, key: bytes) -> str | None:
    mark = next(x for x in text if not x.isdigit())
    parts = [int(x) for x in text.split(mark)]
    orders = ("%Y-%m-%d",) if mark == "-" else ("%m/%d/%Y", "%d/%m/%Y") if mark == "/" else ("%d.%m.%Y",)
    for order in orders:
        by = dict(zip(order.replace("%", "").split(mark), parts))
        try:
            day = datetime.date(by["Y"], by["m"], by["d"]).toordinal()
        except ValueError:
            continue
        if _FIRST_DAY <= day <= _LAST_DAY:
            new = datetime.date.fromordinal(_FIRST_DAY + permute(day - _FIRST_DAY, _LAST_DAY - _FIRST_DAY + 1, key, "date"))
            return new.strftime(order)
    return None


@lru_cache(maxsize=50_000)
def pseudonym(kind: str, text: str, key: bytes) -> str | None:
    """The pseudonym of a value found as ``kind``; None if it isn't a valid one."""
    digits = _digits(text)
    if kind == "email":
        name, _, host = text.rpartition("@")
        return f"{_spelled(name, key, kind)}@{host}"
    if kind == "secret":
        named = 4 if text.startswith(("AKIA", "ASIA")) else 0
        return text[:named] + _spelled(text[named:], key, kind)
    if kind == "iban":
        if _iban_digits(text) != text[2:4]:
            return None
        new = text[:4] + _spelled(text[4:], key, kind)
        return new[:2] + _iban_digits(new) + new[4:]
    if kind == "date":
        return _date(text, key)
    if kind == "address":
        parts = [int(x) for x in text.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 2**32, key, kind).to_bytes(4, "big")))
    if kind == "card":
        if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
            return None
        new = _spelled(digits[:-1], key, kind)
        return _refill(text, new + luhn_digit(new))
    if kind == "phone":
        country = text[: re.match(r"\+[0-9]{1,3}(?=[ .(-])|", text).end()]
        return country + _refill(text[len(country) :], _spelled("".join(x for x in text[len(country) :] if x.isdigit()), key, kind))
    return _refill(text, _spelled(digits, key, kind))


def _stretches(text: str) -> Iterator[tuple[int, int]]:
    """Parts of ``text`` around digits and at signs, bounded by white space."""
    start = end = 0
    for hint in _HINT.finditer(text):
        if hint.start() >= end:
            if end:
                yield start, end
            back = max(end, hint.start() - AROUND)
            start = max(end, text.rfind(" ", end, back) + 1, text.rfind("\n", end, back) + 1)
        if hint.end() + AROUND > end:
            end = text.find(" ", hint.end() + AROUND)
            end = len(text) if end < 0 else end
    if end:
        yield start, end


def _found(text: str) -> Iterator[re.Match]:
    for start, end in _stretches(text):
        while found := _ANY.search(text, start, end):
            start = yield found


def _digits(text: str) -> str:
    return "".join(x for x in text if x.isdigit())


def _card_size(digits: str) -> int:
    """How many digits cards with these first ones usually have."""
    return 15 if digits[:2] in ("34", "37") else 14 if digits[:2] in ("30", "36", "38") else 16


def _phone_end(found: re.Match) -> int:
    """Where the phone number in ``found`` ends: other numbers may follow it."""
    text, start, end = found.string, found.start(), found.end()
    if text[start] != "+":
        return end
    cuts = [m.end() for m in re.compile(r"[0-9]+").finditer(text, start, end)]
    digits = _digits(found[0])
    code = next((c for c in _PHONE_SIZES if digits.startswith(c)), None)
    if code:
        size = len(code) + _PHONE_SIZES[code] + ("(0)" in found[0])
        return next((c for c in cuts if len(_digits(text[start:c])) == size), end)
    for cut in cuts[:-1]:
        if len(_digits(text[start:cut])) >= 8 and any(_starts_value(kind, text, cut + 1, found.endpos) for kind in ("iban", "date", "address", "ssn", "card")):
            return cut
    return end


def _starts_value(kind: str, text: str, at: int, stop: int) -> bool:
    found = _EACH[kind].match(text, at, stop)
    return bool(found) and any(a == at and pseudonym(kind, text[a:b], b"") for a, b in _spans(kind, found))


def _spans(kind: str, found: re.Match) -> list[tuple[int, int]]:
    """Where in ``found`` the value may stand, likeliest first: a short number or word beside it can look like a part."""
    if kind == "secret":
        return [found.span(next((g for g in range(1, 4) if found[g]), 0))]
    start, text = found.start(), found.string
    if kind == "phone":
        return [(start, _phone_end(found))]
    if kind not in ("iban", "card"):
        return [found.span()]
    groups = [m.span() for m in _GROUP.finditer(text, start, found.end())]
    heads = [(start, end) for _, end in reversed(groups)]
    if kind == "iban":
        return [(a, b) for a, b in heads if len(text[a:b].replace(" ", "")) >= 15 or b == found.end()]
    parts = [(a, b) for k, (a, _) in enumerate(groups) for _, b in groups[k:]]
    usual = [(a, b) for a, b in parts if len(d := _digits(text[a:b])) == _card_size(d)]
    return usual + [(a, b) for a, b in heads if len(_digits(text[a:b])) >= 13]


def _value(found: re.Match, key: bytes) -> tuple[str, int, int, str] | None:
    """The kind, start, end and pseudonym of the valid value in ``found``, or of a later kind that begins there too."""
    kinds = list(PATTERNS)
    first = found.lastgroup if found.lastgroup in PATTERNS else next(k for k in kinds if found[k])
    for kind in kinds[kinds.index(first) :]:
        if match := _EACH[kind].match(found.string, found.start(), found.endpos):
            for start, end in _spans(kind, match):
                new = pseudonym(kind, found.string[start:end], key)
                if new is not None:
                    return kind, start, end, new
    return None


def replace_values(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int]]]:
    """``text`` with pseudonyms, and the kind, start and end of each value replaced."""
    out, spans, end = [], [], 0
    search = _found(text)
    found = next(search, None)
    while found:
        value = _value(found, key)
        if value is None:  # look again from the next word or number on
            at = found.start() + 1
            while at < found.end() and text[at - 1].isalnum() and text[at].isalnum():
                at += 1
        else:
            kind, start, at, new = value
            out += text[end:start], new
            end = at
            spans.append((kind, start, end))
        try:
            found = search.send(at)
        except StopIteration:
            break
    return "".join(out) + text[end:] if spans else text, spans


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and ``found``: the kind, start and end of each value.

    If ``docs`` has a column ``found``, the new one is called ``found_``. Null texts stay null with nothing found.
    Texts keep their length in characters except where a date or an address of
    the same format is written with another number of digits.
    """
    name = free_name("found", docs)
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            done = [replace_values(t, secret) if t and _HINT.search(t) else (t, []) for t in texts]
            found = pa.array([[dict(zip(("kind", "start", "end"), s)) for s in x[1]] for x in done], spans)
            columns = {n: batch[n] for n in batch.schema.names} | {"text": pa.array([x[0] for x in done], batch["text"].type), name: found}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    found = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
    return docs.mapInArrow(replace, T.StructType([*docs.schema.fields, T.StructField(name, found)]))
