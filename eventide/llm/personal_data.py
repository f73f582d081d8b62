"""Personal data and secrets in texts.

Generators propose spans with high recall. E-mail addresses, IP addresses,
payment cards and international phone numbers have formats that can be checked
and are always kept. Key-like words and other long numbers are scored by
boosted trees on format and context, and those above a calibrated threshold
are kept where they do not overlap a span that is already there.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.batches import slices, texts
from eventide.llm.boosting import BoostedTrees

CHECKED_KINDS = ("email", "ip", "card", "phone")
SCORED_KINDS = ("key", "number")
_RANK = {kind: k for k, kind in enumerate(CHECKED_KINDS + SCORED_KINDS)}

Span = tuple[str, int, int]

_NUMERIC = re.compile(r"[0-9][0-9 ().-]*")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_KEY = re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{16,}")
_NUMBER = re.compile(r"[0-9][0-9 ().-]{5,}[0-9]")


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = [2 * int(d) - 9 * (d > "4") for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def checked_spans(text: str, zones: list[tuple[int, int]]) -> Iterator[Span]:
    """Spans whose format proves them; ``zones`` are the runs of number characters."""
    yield from _emails(text)
    for start, end in zones:
        if end - start >= 7 and text.count(".", start, end) >= 3:
            for found in _IP.finditer(text, start, end):
                parts = [part.lstrip("0") or "0" for part in found[0].split(".")]
                if all(len(part) <= 3 and int(part) <= 255 for part in parts):
                    yield "ip", *found.span()
        if end - start >= 12:
            for found in _CARD.finditer(text, start, end):
                digits = found[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and luhn(digits):
                    yield "card", *found.span()
    if "+" in text:
        for found in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, found[0])) <= 15:
                yield "phone", *found.span()


def proposed_spans(text: str, zones: list[tuple[int, int]]) -> Iterator[Span]:
    """Spans that may be personal: key-like words and long numbers."""
    if not zones:
        return
    for found in _KEY.finditer(text):
        yield "key", *found.span()
    for start, end in zones:
        if end - start >= 7:
            for found in _NUMBER.finditer(text, start, end):
                yield "number", *found.span()


_SECRET_CUES = re.compile(r"token|key|secret|passw|auth|credential|login", re.I)
_CONTACT_CUES = re.compile(r"phone|tel\b|tel\.|call|mobile|fax|contact|ssn|passport|account|iban", re.I)


def describe(text: str, span: Span) -> list[float]:
    """Format and context of a proposed span."""
    kind, start, end = span
    value, before = text[start:end], text[max(0, start - 24):start]
    digits, letters = sum(map(str.isdigit, value)), sum(map(str.isalpha, value))
    turns = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:]))
    return [kind == "key", len(value), digits / len(value), letters / len(value), sum(map(str.isupper, value)) / len(value),
            len(set(value)), turns / len(value), len(re.findall(r"[ ().-]+", value)), value.count("."),
            bool(_SECRET_CUES.search(before)), bool(_CONTACT_CUES.search(before)), before[-1:] in tuple("=:\"'")]


def _examples(count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Made-up spans in context, with whether they are personal data or secrets."""
    rng = np.random.default_rng(seed)
    hexadecimal, capitals, small = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "abcdefghijklmnopqrstuvwxyz"

    def some(letters: str, size: int) -> str:
        return "".join(rng.choice(list(letters), size))

    def number(*groups: int, by: str = "-") -> str:
        return by.join(some("0123456789", size) for size in groups)

    secret = ["token = \"", "api_key: ", "secret=", "the key is ", "password ", "and then "]
    contact = ["phone ", "call me at ", "tel. ", "mobile: ", "fax ", "ssn "]
    secret += ["see ", "of ", "the "]
    neutral = ["in the year ", "version ", "see page ", "number ", "about ", "of the "]
    makers = [
        (1, "key", secret, lambda: some(hexadecimal, rng.integers(24, 65))),
        (1, "key", secret, lambda: "AKIA" + some(capitals, 16)),
        (1, "key", secret, lambda: some(small + capitals + "0123456789", rng.integers(20, 48))),
        (1, "number", contact, lambda: number(3, 3, 4, by=rng.choice(list("-. ")))),
        (1, "number", contact, lambda: number(3, 2, 4)),
        (0, "key", neutral, lambda: "-".join(some(small, rng.integers(3, 9)) for _ in range(4)) + some("0123456789", 1)),
        (0, "key", neutral, lambda: some(small, rng.integers(16, 30)) + some("0123456789", rng.integers(1, 3))),
        (0, "key", neutral, lambda: number(4, 2, 2, 2, 2, 2)),
        (0, "number", neutral, lambda: number(4, 2, 2)),
        (0, "number", neutral, lambda: number(3, 3, 3, by=" ")),
        (0, "number", neutral, lambda: number(rng.integers(7, 12))),
        (0, "number", neutral, lambda: number(1, 2, 4, by=".")),
    ]
    rows, personal = [], []
    for _ in range(count):
        label, kind, lead, make = makers[rng.integers(len(makers))]
        before, value = str(rng.choice(lead)), make()
        rows.append(describe(before + value + " and", (kind, len(before), len(before) + len(value))))
        personal.append(label)
    return np.array(rows, float), np.array(personal, float)


def learn(examples: int = 3000, precision: float = 0.99, seed: int = 7) -> BoostedTrees:
    """Trees fitted on made-up examples and calibrated on others."""
    return BoostedTrees().fit(*_examples(examples, seed)).calibrate(*_examples(examples, seed + 1), precision)


def find_spans(text: str, model: BoostedTrees) -> list[Span]:
    """All spans of a text by start, then kind."""
    zones = [found.span() for found in _NUMERIC.finditer(text)]
    spans = list(checked_spans(text, zones))
    if proposed := list(proposed_spans(text, zones)):
        scores = model.score(np.array([describe(text, span) for span in proposed], float))
        taken = sorted((start, end) for _, start, end in spans)
        starts = [start for start, _ in taken]
        chosen = [proposed[k] for k in np.argsort(-scores, kind="stable") if scores[k] >= model.threshold]
        spans += _free(chosen, starts, taken)
    return sorted(spans, key=lambda span: (span[1], _RANK[span[0]], span[2]))


def _free(chosen: list[Span], starts: list[int], taken: list[tuple[int, int]]) -> Iterator[Span]:
    """The chosen spans that overlap none taken before them, best first."""
    furthest = list(np.maximum.accumulate([end for _, end in taken])) if taken else []
    own: list[tuple[int, int]] = []
    for kind, start, end in chosen:
        k = bisect_left(starts, end)
        if k and furthest[k - 1] > start:
            continue
        at = bisect_left(own, (start, end))
        if (at and own[at - 1][1] > start) or (at < len(own) and own[at][0] < end):
            continue
        own.insert(at, (start, end))
        yield kind, start, end


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_personal_data(docs: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in characters, end exclusive).

    Spans come by start, then kind. Spans of different checked kinds may
    overlap. Null and empty texts have none.
    """
    model = model or learn()

    def run(batches):
        for batch in slices(batches):
            found = [[{"kind": kind, "start": start, "end": end} for kind, start, end in find_spans(text, model)]
                     for text in texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, _SPANS)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def of_kinds(*kinds: str) -> Column:
    """The entries of column ``spans`` that are of these kinds."""
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def as_text(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """The documents with each span replaced by its kind in brackets.

    Overlapping spans are replaced together, under the kind of the first. All
    other columns stay; a null text stays null.
    """
    model = model or learn()

    def cleaned(text: str | None) -> str | None:
        parts, done, until = [], 0, 0
        for kind, start, end in find_spans(text or "", model):
            if start >= until:
                parts += [text[done:start], f"[{kind.upper()}]"]
            until = done = max(until, end)
        return "".join(parts) + text[done:] if parts else text

    def run(batches):
        for batch in slices(batches):
            column = pa.array([cleaned(t) for t in batch.column("text").to_pylist()], pa.string())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", column)

    return docs.mapInArrow(run, docs.schema)
