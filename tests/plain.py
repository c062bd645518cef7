"""The tables read with plain Python, to compare jobs with results worked out row by row."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq
import regex

WORD = regex.compile(r"[\p{L}\p{Nd}_]+")


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def micros(ts) -> int:
    return round(ts.timestamp() * 1_000_000)


def message(value: str) -> dict | None:
    """The object that an accepted message starts with, else None."""
    try:
        found, _ = json.JSONDecoder().raw_decode(value.lstrip(" \t\r\n"))
    except ValueError:
        return None
    return found if isinstance(found, dict) and isinstance(found.get("user"), dict | None) else None


def accepted(data_dir: str) -> list[tuple[dict, dict]]:
    """Raw rows with their messages, malformed ones left out."""
    rows = ((r, message(r["value"])) for r in table(data_dir, "raw_messages"))
    return [(r, m) for r, m in rows if m is not None]


def within(value, *keys):
    """The value under nested keys, or None where one is missing."""
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def integer(value) -> int | None:
    return value if isinstance(value, int) and not isinstance(value, bool) else None


def event_ms(m: dict) -> int | None:
    at = m.get("timestamp_ms")
    return int(at) if isinstance(at, str) and re.fullmatch("[0-9]+", at) else None


def words(text: str) -> list[str]:
    return [w.lower() for w in WORD.findall(text)]
