"""Personal data in texts: emails, addresses, phones, cards, accounts, secrets.

One Aho-Corasick pass over a text finds anchors: at-signs, URL schemes,
plus signs and digits, and cue words such as ``token``.  Around each anchor a
small deterministic parser extends the match to its boundaries and checks it.
Work per text is linear: a parser never starts inside a span it already read.

Spans are code-point positions, end exclusive.  Kinds:

=========  ==================================================================
email      local part, ``@`` and a domain with at least one dot
ip         four dotted numbers of at most 255
card       16 to 19 digits, single blanks or hyphens between, passing Luhn
phone      ``+`` and 8 to 15 digits with blanks, dots, brackets, hyphens
iban       an IBAN after its cue word, passing its check digits
login      user name and password inside a URL
secret     the value assigned to a token, key or password of 12+ characters
=========  ==================================================================

A NULL or empty text has no spans.  Repeated rows are handled row by row.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "login", "secret")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]++")
_IBAN = re.compile(r"[\s:=#]{1,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
_LOGIN = re.compile(r"[^\s/?#@:]{1,128}:[^\s/?#@]{1,128}(?=@)")
_SECRET = re.compile(r"""["']?[ \t]{0,4}[:=][ \t]{0,4}["']?([A-Za-z0-9_+/=.~-]{12,}+)""")

_SECRET_CUES = ("token", "api_key", "apikey", "api-key", "secret", "password", "passwd", "access_key")


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for cue in ("iban", *_SECRET_CUES):
        for form in {cue, cue.upper(), cue.capitalize()}:
            found.add_word(form, "iban" if cue == "iban" else "secret")
    found.add_word("@", "email")
    found.add_word("://", "login")
    for digit in "0123456789":
        found.add_word(digit, "digit")
        found.add_word("+" + digit, "phone")
    found.make_automaton()
    return found


_ANCHORS = _automaton()


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _iban_valid(text: str) -> bool:
    code = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _iban_length(text: str) -> int:
    """How far the IBAN at the start of ``text`` reaches, 0 if there is none.
    Words in capitals may follow it, so each blank can be its end."""
    end = len(text)
    while len(text[:end].replace(" ", "")) >= 15:
        if _iban_valid(text[:end]):
            return end
        end = max(text.rfind(" ", 0, end), 0)
    return 0


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All spans of one text as (kind, start, end), by kind in the order of
    ``KINDS``, then by start; spans of one kind never overlap."""
    if not text:
        return []
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    read = dict.fromkeys(KINDS, 0)  # up to where each kind's parser has read
    run_end = 0
    for last, anchor in _ANCHORS.iter(text):
        if anchor == "digit":
            if last < run_end:
                continue
            run_end = _DIGITS.match(text, last).end()
            if last >= read["ip"] and (m := _IP.match(text, last)):
                read["ip"] = m.end()
                if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
                    spans["ip"].append(m.span())
            if last >= read["card"] and (m := _CARD.match(text, last)):
                read["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and _luhn(digits):
                    spans["card"].append(m.span())
        elif anchor == "email":
            start = last
            while start > read["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < last and (m := _DOMAIN.match(text, last + 1)):
                read["email"] = m.end()
                spans["email"].append((start, m.end()))
            else:
                read["email"] = max(read["email"], last)
        elif anchor == "phone":
            if last - 1 >= read["phone"] and (m := _PHONE.match(text, last - 1)):
                read["phone"] = m.end()
                if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                    spans["phone"].append(m.span())
        elif anchor == "login":
            if (m := _LOGIN.match(text, last + 1)) and last >= read["login"]:
                read["login"] = m.end()
                spans["login"].append(m.span())
        elif last >= read[anchor]:
            parser = _IBAN if anchor == "iban" else _SECRET
            if (m := parser.match(text, last + 1)) and (length := len(m[1]) if anchor == "secret" else _iban_length(m[1])):
                read[anchor] = m.start(1) + length
                spans[anchor].append((m.start(1), read[anchor]))
    return [(kind, *span) for kind in KINDS for span in spans[kind]]


def mask(text: str | None) -> str | None:
    """The text with every span replaced by its kind in angle brackets, such
    as ``<EMAIL>``; overlapping spans are replaced together."""
    found = sorted(find_spans(text), key=lambda s: (s[1], -s[2]))
    if not found:
        return text
    parts, done, end = [], 0, 0
    for kind, start, stop in found:
        if start >= end:
            parts += [text[done:start], f"<{kind.upper()}>"]
        end = done = max(end, stop)
    return "".join([*parts, text[done:]])


def span_text(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, the number of spans of each base
    kind, the SHA-256 of the base spans' text form and all spans' text form
    (``kind:start:end`` joined by commas).  Other columns are not carried."""
    columns = [f"n_{kind}" for kind in BASE_KINDS]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, texts = {c: [] for c in columns}, [], []
            for value in batch.column(1):
                spans = find_spans(value.as_py())
                base = [s for s in spans if s[0] in BASE_KINDS]
                for kind in BASE_KINDS:
                    counts[f"n_{kind}"].append(sum(s[0] == kind for s in base))
                digests.append(hashlib.sha256(span_text(base).encode()).hexdigest())
                texts.append(span_text(spans))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(counts[c], pa.int64()) for c in columns), pa.array(digests, pa.string()),
                 pa.array(texts, pa.string())], [key, *columns, "base_sha256", "spans"])

    kind = docs.select(key).schema[0].dataType.simpleString()
    schema = f"`{key}` {kind}, " + ", ".join(f"{c} long" for c in columns) + ", base_sha256 string, spans string"
    return docs.select(key, text).mapInArrow(scan, schema)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span in ``text`` masked; all columns and rows stay."""
    at = docs.columns.index(text)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masked = pa.array([mask(value.as_py()) for value in batch.column(at)], batch.schema.field(at).type)
            columns = [masked if i == at else column for i, column in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(replace, docs.schema)
