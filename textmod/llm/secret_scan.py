"""Secrets in documents: fixed patterns, and strings near sensitive words that do not compress.

Three patterns find assigned passwords and tokens, access key ids and long hexadecimal strings.
Beside them, every longer string that follows a sensitive word is judged by its novelty: how many
bytes it adds when the text before it is compressed by Zstandard, whose dictionary is the code around
the string and a list of common identifiers.  Names, words and repeated strings are found in the
dictionary and add little; a random key adds almost its own length.  Secrets of several parts, such as
the lines of a private key or the parts of a signed token, are followed to their end.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from itertools import accumulate, pairwise

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.tables import read_table

_ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
KINDS = ["assign", "access", "hex", "novel"]

_SENSITIVE = re.compile(r"(?:passw|secret|token|api.?key|access.?key|private.?key|credential|bearer|auth)", re.I | re.A)
_SENSITIVE_WORDS = ("passw", "secret", "token", "key", "credential", "bearer", "auth")
#: Characters of the shortest string that is judged.
SHORTEST = 16
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
#: What joins the parts of one secret: a dot, or white space and escaped or quoted line ends.
_JOINT = r"""(?:\.|(?:\\[rn]|\+(?=\s)|[\s"'\\,>#*|])++)"""
#: A further part has no "=" but at its end, and is no name that a value follows.
_FURTHER = re.compile(_JOINT + r"([A-Za-z0-9+/_-]{16,}+={0,2}+)(?![A-Za-z0-9=:(])")
#: The last line of a wrapped key may be shorter; padding or the end mark tells it from other words.
_LAST_LINE = re.compile(_JOINT + rf"([A-Za-z0-9+/]{{1,15}}+(?:={{1,2}}+(?![A-Za-z0-9=])|(?={_JOINT}-----END)))")
#: Wrapped keys have lines of at least this length.
WRAPPED = 60
#: The first part of a secret begins at most this many characters after a sensitive word.
REACH = 48
#: The code on either side of a candidate that serves as its dictionary.
AROUND = 2048
#: Bytes added per byte of the string, from which it is reported.
NOVELTY = 0.8
#: Zstandard codes up to so many new characters as they are; more of them it shortens even when they are random.
PLAIN = 63
#: Changes of case per character from which a string without digits is judged.
CASE_CHANGES = 0.35
#: Common identifiers and words of configuration files.
IDENTIFIERS = (b"username password passwd secret token access_token refresh_token api_key apikey private_key public_key "
               b"client_id client_secret authorization authentication bearer credentials environment configuration "
               b"settings database connection string localhost example placeholder changeme undefined function return "
               b"import export default const public static class self request response headers Content-Type application/json "
               b"http:// https:// www. .com ABCDEFGHIJKLMNOPQRSTUVWXYZ abcdefghijklmnopqrstuvwxyz 0123456789 ")


def novelty(before: str, candidate: str, after: str = "") -> float:
    """Compressed bytes that ``candidate`` adds after ``before``, per byte of its own."""
    known = IDENTIFIERS + after.encode("utf-8", "surrogatepass") + before.encode("utf-8", "surrogatepass")
    lead, own = known[-32:], candidate.encode()
    packer = zstandard.ZstdCompressor(level=3, write_content_size=False, write_checksum=False, dict_data=zstandard.ZstdCompressionDict(
        known, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
    return (len(packer.compress(lead + own)) - len(packer.compress(lead))) / len(own)


def _is_novel(text: str, start: int, end: int) -> bool:
    """Whether the string, or one of the equal pieces that a longer one is cut into, is novel."""
    pieces = -(-(end - start) // PLAIN)
    cuts = [start + (end - start) * i // pieces for i in range(pieces + 1)]
    return any(novelty(text[max(0, a - AROUND):a], text[a:b], text[b:b + AROUND]) >= NOVELTY for a, b in pairwise(cuts))


def _may_be_random(candidate: str) -> bool:
    """Whether the string has digits, or changes between capitals and small letters far more often than joined words do."""
    changes = sum(a.islower() != b.islower() for a, b in pairwise(candidate))
    return bool(re.search("[0-9]", candidate)) or changes >= CASE_CHANGES * len(candidate)


def _next_part(text: str, start: int, end: int) -> tuple[int, int] | None:
    """The string that closely follows the one at ``start:end`` and may belong to the same secret."""
    wrapped = end - start >= WRAPPED
    if (match := _FURTHER.match(text, end)) and (wrapped or re.search("[0-9]", match[1])):
        return match.span(1)
    return match.span(1) if wrapped and (match := _LAST_LINE.match(text, end)) else None


def _novel(text: str, taken: list[tuple[int, int]]) -> list[tuple[int, int, str]]:
    taken = sorted(taken)
    starts, ends = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))

    def is_taken(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and ends[before - 1] > start

    found, end_of_last = [], 0
    for word in _SENSITIVE.finditer(text):
        while begin := _CANDIDATE.search(text, max(word.end(), end_of_last), word.end() + REACH + SHORTEST):
            match = _CANDIDATE.match(text, begin.start())
            start, end = match.span()
            end_of_last = end
            if not is_taken(start, end) and not (_may_be_random(match[0]) and _is_novel(text, start, end)):
                continue
            part = start, end
            while part:
                end_of_last = part[1]
                if not is_taken(*part):
                    found.append((*part, "novel"))
                part = _next_part(text, *part)
                if part and part[1] - part[0] >= SHORTEST and not is_taken(*part) and not _is_novel(text, *part):
                    break
    return found


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of every secret, in code points, by start and then in the order of KINDS."""
    text = text or ""
    lower, spans = text.lower(), []
    if any(w in lower for w in ("password", "passwd", "secret", "token", "apikey", "api_key")):
        spans += [(*m.span(), "assign") for m in _ASSIGNED.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    if max(map(len, text.split()), default=0) >= 32:  # a long string has no white space in it
        spans += [(*m.span(), "hex") for m in _HEX.finditer(text) if m.end() - m.start() >= 32]
    if any(w in lower for w in _SENSITIVE_WORDS):
        spans += _novel(text, [(a, b) for a, b, _ in spans])
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _written(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``.

    ``spans`` lists ``kind:start:end`` of all secrets, comma-joined; ``base_sha256`` is the hash of
    that list without the novel ones.  Null texts count as empty; repeated rows and rows without an
    id get their own row, and an empty table gives an empty result."""
    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            spans = find_secrets(t)
            kinds = [s[2] for s in spans]
            base = _written([s for s in spans if s[2] != "novel"])
            rows.append((*(kinds.count(k) for k in KINDS[:3]), hashlib.sha256(base.encode()).hexdigest(), _written(spans)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(F.col(doc_id).alias("doc_id"), scan(text).alias("found")).select("doc_id", "found.*")


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all else stays as it is."""
    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            parts, at = [], 0
            for start, end, _ in find_secrets(t):
                if start >= at:
                    parts += [t[at:start], mask]
                at = max(at, end)
            out.append("".join(parts) + t[at:] if parts else t)
        return pd.Series(out, dtype=object)

    return docs.withColumn(text, masked(text))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document."""
    return scan_secrets(read_table(spark, data_dir, "documents"))
