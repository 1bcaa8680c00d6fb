"""Secrets in texts: known formats, and strings near sensitive words that do not compress.

Keys and passwords that follow no known format still share one property: they are
random, so neither the text around them nor ordinary code helps to compress
them. The scan measures how many bytes each candidate adds to its surroundings
under zstandard, primed with a dictionary of common identifiers.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of spans, in the order in which those with the same start are listed; all but the last have a known format.
KINDS = ("assign", "access", "hex", "novel")
_NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_SENSITIVE = re.compile(r"passw|passphrase|secret|token|api.?key|credential|private.?key|bearer|authorization|"
                        r"access.?key|auth.?key|signing.?key|encryption.?key", re.IGNORECASE | re.ASCII)
#: An equals sign only ends a candidate, so a value counts without the name that it is assigned to.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{8,}+={0,2}")
#: What joins a sensitive word to a value in one string, as in a path or a name with a prefix.
_JOINT = re.compile(r"(?:[_-]?key)?s?[/_-]")
_SHORTEST = 8
_DIGIT = re.compile(r"[0-9]")
#: Where small letters, capitals and digits meet within a string, other than after the capital that begins a word.
_CHANGE = re.compile(r"(?<=[a-z])(?=[A-Z0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[A-Z])(?=[0-9]|[A-Z][a-z])")
#: Text that often surrounds settings in code; strings like it add little when compressed.
IDENTIFIERS = b"""
import from return class function const static public private final void string integer boolean true false null none
config settings environment production development staging localhost database username password passwd secret token
api_key apikey access_key secret_key private_key public_key client_id client_secret refresh_token access_token
authorization bearer basic digest session cookie header request response content-type application/json
https://www.example.com/index.html http://localhost:8080/api/v1/users /usr/local/bin /var/lib /etc/config
get_user_by_id create_session update_settings delete_account find_element_by_name max_connections timeout_seconds
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 01234567890123456789 1234567890123456
2020-01-01 2021-01-01 2022-01-01 2023-01-01 2024-01-01 2025-01-01 00000000-0000-0000-0000-000000000000
"""


def known_formats(text: str) -> list[tuple[int, str, int]]:
    """`(start, kind, end)` of assignments, access keys and long hexadecimal strings in `text`."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]
    return sorted(found, key=_order)


def _measurable(candidate: str) -> bool:
    """Whether added bytes can tell `candidate` from a word.

    They can for long strings with a digit. A short string, or one of letters only, adds about as
    many bytes per character as a rare word does; but random ones mix small letters, capitals and digits
    every few characters, which words and names do not.
    """
    return (len(candidate) >= 16 and _DIGIT.search(candidate) is not None
            or len(candidate) < 5 * len(_CHANGE.findall(candidate)))


def _order(span: tuple[int, str, int]) -> tuple[int, int]:
    return span[0], KINDS.index(span[1])


class NoveltyScan:
    """Finds strings near sensitive words that their surroundings do not help to compress."""

    def __init__(self, reach: int = 48, context: int = 256, novelty: float = 0.6):
        """`reach`: characters between a sensitive word and a candidate on either side at most; `context`: characters
        on either side that prime the compressor; `novelty`: added bytes per character from which a
        candidate is reported (random hexadecimal digits need 0.5, random letters and digits 0.74)."""
        self.reach, self.context, self.novelty = reach, context, novelty
        primer = zstandard.ZstdCompressionDict(IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._compress = zstandard.ZstdCompressor(level=19, dict_data=primer, write_content_size=False).compress

    def added(self, text: str, start: int, end: int) -> float:
        """Compressed bytes per character that text[start:end] adds to its surroundings."""
        before, after = text[max(0, start - self.context):start], text[end:end + self.context]
        near = (before + after).encode("utf-8", "replace")
        whole = near + text[start:end].encode("utf-8", "replace")
        return (len(self._compress(whole)) - len(self._compress(near))) / (end - start)

    def find(self, text: str, taken: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
        """`(start, "novel", end)` of reported candidates that overlap none of the spans in `taken`, ordered by start.

        Where a sensitive word is joined to a value, as in `token/...` or `secret_...`, the value alone is the candidate.
        """
        words = [word.span() for word in _SENSITIVE.finditer(text)]
        if not words:
            return []
        starts, ends = zip(*words)
        taken_starts = [start for start, _, _ in taken]
        taken_until = [0, *accumulate((end for _, _, end in taken), max)]
        found = []
        for candidate in _CANDIDATE.finditer(text):
            start, end = candidate.span()
            after, before = bisect_left(starts, end), bisect_right(ends, start)
            near = (after < len(starts) and starts[after] - end <= self.reach
                    or before > 0 and start - ends[before - 1] <= self.reach)
            joint = _JOINT.match(text, ends[after - 1], end) if after and starts[after - 1] >= start else None
            if joint and end - joint.end() >= _SHORTEST:
                start, near = joint.end(), True
            if (near and _measurable(text[start:end]) and taken_until[bisect_left(taken_starts, end)] <= start
                    and self.added(text, start, end) >= self.novelty):
                found.append((start, "novel", end))
        return found


def _joined(spans: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, novelty: float = 0.6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: counts per known format, all spans, and the text with secrets masked.

    Columns: `doc_id`, `n_assign`, `n_access`, `n_hex`, `n_novel`, `base_sha256` (of the spans with
    a known format), `spans` (`kind:start:end` in code points, end exclusive, comma-joined by start)
    and `masked`, the text with every span replaced by `[secret]`. A null text counts as empty
    and stays null in `masked`. Rows are judged one by one, so repeated rows give equal results.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novel = NoveltyScan(novelty=novelty)
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py()
                base = known_formats(text) if text else []
                every = sorted(base + novel.find(text, base), key=_order) if text else []
                kinds = [kind for _, kind, _ in every]
                rows.append((*(kinds.count(k) for k in KINDS),
                             hashlib.sha256(_joined(base).encode()).hexdigest(),
                             _joined(every), _mask(text, every)))
            names = ["n_assign", "n_access", "n_hex", "n_novel", "base_sha256", "spans", "masked"]
            kinds = [pa.int64()] * 4 + [pa.string()] * 3
            columns = list(zip(*rows)) or [()] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["doc_id", *names])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string")).mapInArrow(
        scan, f"doc_id {docs.schema[id_col].dataType.simpleString()}, n_assign bigint, n_access bigint, "
              "n_hex bigint, n_novel bigint, base_sha256 string, spans string, masked string")


def _mask(text: str | None, spans: list[tuple[int, str, int]]) -> str | None:
    if not spans:
        return text
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join(parts) + text[at:]
