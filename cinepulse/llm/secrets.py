"""Credentials left in texts: known shapes, and strings that a compressor finds new.

Known shapes are assignments to password-like names, access key ids and long
hexadecimal strings.  Beyond them, a string that follows a sensitive word is a
candidate.  Its novelty is what it adds to the zstandard-compressed text around
it, with a dictionary of common code identifiers: names and prose cost few
bytes, random strings nearly all of theirs.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinepulse.llm.batches import map_texts, quoted
from cinepulse.sources.tables import load_table

#: The kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "novel")
#: What replaces a secret in cleaned texts.
MASK = "[SECRET]"

#: Words that make the strings after them candidates.
SENSITIVE_WORDS = ("password", "passwd", "passphrase", "secret", "token", "api_key", "apikey", "api-key",
                   "access_key", "private_key", "credential", "authorization", "bearer", "signature")
#: Common names and words around them in code and settings; they prime the compressor.
IDENTIFIERS = (
    "access account address admin api app application array assert async auth authorization await aws base bearer "
    "bool bucket cache callback class client cloud code command config connect const content context cookie "
    "count create credential data database date debug default delete development dict domain driver email enabled "
    "encoding endpoint env environment error event example export false field file float function get handler "
    "hash header headers host http https id import index input int integer item json key label length level "
    "list local localhost log login main message method model module name new none null number object option "
    "output package param parameters parse passphrase password path placeholder plugin port print private production "
    "profile project property protocol provider public query read refresh region registry remote replace request "
    "resource response result return root sample schema scope secret secure select self server service session "
    "set settings signature size source staging start state static status storage string table target temp test "
    "text time timeout token true type undefined update upload url user username utf-8 value var version void write")

#: Characters of text on each side that a candidate is measured against.
CONTEXT_CHARS = 256
#: Compressed bytes that each character of a secret adds at least; known words add fewer.
NOVEL_BYTES_PER_CHAR = 0.7

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile("(?:" + "|".join(SENSITIVE_WORDS) + r")[^A-Za-z0-9\n]{1,20}(?:[a-z]{1,10}[^A-Za-z0-9\n]{1,5})?"
                        r"([A-Za-z0-9+/_=-]{16,})", re.I | re.A)


class Span(NamedTuple):
    """Characters ``[start, end)`` of a text; the secret itself begins at ``value``."""

    start: int
    kind: int
    end: int
    value: int


@lru_cache(maxsize=1)
def _compressor() -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=19, dict_data=words, write_content_size=False)


def novelty(candidate: str, around: str) -> float:
    """Compressed bytes per character that ``candidate`` adds to the text ``around`` it."""
    known = around.replace(candidate, "").encode("utf-8", "replace")
    added = len(_compressor().compress(known + candidate.encode())) - len(_compressor().compress(known))
    return added / len(candidate)


def find_secrets(text: str) -> list[Span]:
    """All spans of ``text`` that hold secrets, by start, then by kind."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in ("passw", "secret", "token", "api")):
        found += [Span(m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [Span(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [Span(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]
    if any(word in lowered for word in SENSITIVE_WORDS):
        known, passed, reach = sorted(found), 0, 0
        for m in _CANDIDATE.finditer(text):
            start, end = m.span(1)
            while passed < len(known) and known[passed].start < end:
                reach, passed = max(reach, known[passed].end), passed + 1
            if reach > start:  # part of a known span
                continue
            around = text[max(0, start - CONTEXT_CHARS):start] + text[end:end + CONTEXT_CHARS]
            if novelty(m[1], around) >= NOVEL_BYTES_PER_CHAR:
                found.append(Span(start, 3, end, start))
    return sorted(found)


def describe(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, comma-joined."""
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def mask_secrets(text: str) -> str:
    """``text`` with every secret value replaced; overlapping ones as one."""
    out, at = [], 0
    for start, end in sorted((s.value, s.end) for s in find_secrets(text)):
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join(out) + text[at:] if out else text


def scan_documents(docs: DataFrame, keep: list) -> DataFrame:
    """``keep`` columns of ``docs`` with counts per known shape, their digest, and all spans.

    ``base_sha256`` digests the spans of the known shapes alone.  Positions
    count characters; NULL texts are empty.  Every row is returned once.
    """
    def work(texts: list[str]) -> dict[str, list]:
        rows = [find_secrets(t) for t in texts]
        return {**{f"n_{kind}": [sum(s.kind == k for s in row) for row in rows] for k, kind in enumerate(KINDS[:3])},
                "base_sha256": [hashlib.sha256(describe([s for s in row if s.kind < 3]).encode()).hexdigest() for row in rows],
                "spans": [describe(row) for row in rows]}

    return map_texts(docs, keep, work,
                     "n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document."""
    return scan_documents(load_table(spark, data_dir, "documents"), ["doc_id"])


def mask_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in column ``text`` masked; NULL texts stay NULL."""
    masked = map_texts(docs, docs.columns, lambda texts: {"__masked": [mask_secrets(t) for t in texts]}, "`__masked` string")
    return masked.select(*(F.when(F.col("text").isNotNull(), F.col("__masked")).alias("text") if c == "text"
                           else quoted(c) for c in docs.columns))
