"""Detect and redact credentials.

Three patterns are reported on a regex match: ``assign`` (a password, secret, token or API key assignment), ``access``
(a cloud access key id) and ``hex`` (a long hexadecimal string). Any other base64 or hex string is only a candidate. It
is decoded and parsed, and reported if it validates as a ``private_key``, a ``signed_token``, a ``basic_auth`` login,
or ``encoded`` text that itself contains a credential. Encoded strings may be wrapped over multiple lines.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moonledger.llm.key_formats import from_base64, is_private_key, is_signed_token
from moonledger.llm.texts import apply_to_text, named

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "private_key", "signed_token", "basic_auth", "encoded")


class Finding(NamedTuple):
    """A matched span in code points, end exclusive. The secret value begins at ``value_start``, after any key name."""

    kind: str
    start: int
    end: int
    value_start: int


class _Detector(NamedTuple):
    """A batch prefilter regex, the exact pattern, and a validator that maps its ``value`` group to a kind or None."""

    hint: str
    pattern: re.Pattern
    confirm: Callable[[str], str | None]


def with_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add a ``secrets`` column with every :class:`Finding` in the full text, sorted by start, then ``KINDS`` order.

    Matches of the same pattern are leftmost and non-overlapping; matches of different patterns may overlap. Null or
    empty texts have no findings. Duplicate rows are preserved, empty input gives empty output, and an existing
    ``secrets`` column is overwritten.
    """
    arrow_type = pa.list_(
        pa.struct(
            {
                "kind": pa.string(),
                "start": pa.int64(),
                "end": pa.int64(),
                "value_start": pa.int64(),
            }
        )
    )
    return_type = (
        "array<struct<kind: string, start: long, end: long, value_start: long>>"
    )
    findings = apply_to_text(
        docs,
        lambda texts: pa.array(scan_for_secrets(texts), arrow_type),
        text_column,
        return_type,
    )
    return docs.withColumn("secrets", findings)


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[REDACTED]",
    text_column: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret value with ``placeholder``, merging overlaps, and update ``length_column`` if given.

    No rows are dropped. Rows without findings, including those with null text, are unchanged.
    """

    def redact_batch(texts: pa.StringArray) -> pa.Array:
        pairs = zip(texts, scan_for_secrets(texts))
        return pa.array(
            [
                _redact(text.as_py(), findings, placeholder) if findings else None
                for text, findings in pairs
            ],
            "str",
        )

    redacted = apply_to_text(docs, redact_batch, text_column, "string")
    updates = {text_column: redacted} | (
        {length_column: F.length(redacted)} if length_column else {}
    )
    return docs.withColumns(
        {name: F.coalesce(value, named(name)) for name, value in updates.items()}
    )


def scan_for_secrets(texts: pa.StringArray) -> list[list[Finding]]:
    """Return the findings for each text. Only texts that pass Arrow's linear-time prefilter are scanned in Python."""
    is_candidate = np.array(
        [pc.match_substring_regex(texts, detector.hint) for detector in _DETECTORS]
    )
    findings: list[list[Finding]] = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(is_candidate.any(axis=0)):
        findings[row] = _scan_text(
            texts[row].as_py(),
            (_DETECTORS[i] for i in np.flatnonzero(is_candidate[:, row])),
        )
    return findings


def _scan_text(text: str, detectors: Iterable[_Detector]) -> list[Finding]:
    findings = {
        Finding(kind, *match.span(), match.start("value"))
        for detector in detectors
        for match in detector.pattern.finditer(text)
        if (kind := detector.confirm(match["value"]))
    }
    deduplicated = []
    max_end_by_kind = dict.fromkeys(KINDS, 0)
    for finding in sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), -finding.end),
    ):
        if finding.end > max_end_by_kind[finding.kind]:
            deduplicated.append(finding)
            max_end_by_kind[finding.kind] = finding.end
    return deduplicated


def _redact(text: str, findings: list[Finding], placeholder: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted(
        (finding.value_start, finding.end) for finding in findings
    ):
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _classify_bytes(data: bytes) -> str | None:
    """Return the kind of secret in decoded bytes, if any. Recursion terminates because each decode shrinks the data."""
    if is_private_key(data):
        return "private_key"
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None
    return (
        "encoded"
        if any(finding.kind != "hex" for finding in _scan_text(text, _DETECTORS))
        else None
    )


def _classify_encoded_string(run: str) -> str | None:
    run = "".join(run.split())
    digits = run.removeprefix("0x")
    is_hex = len(digits) % 2 == 0 and re.fullmatch("[0-9A-Fa-f]+", digits)
    return _classify_bytes(bytes.fromhex(digits) if is_hex else from_base64(run))


def _classify_pem_block(block: str) -> str | None:
    """Return ``private_key`` if the PEM block contains a key, ignoring headers and the OpenPGP checksum line.

    Newlines may be escaped, as in JSON. A key with a ``DEK-Info`` header is encrypted and must be block-aligned.
    """
    lines = re.split(r"[\r\n]|\\[rn]", block.split("-----")[2])
    data = from_base64(
        "".join(
            "".join(line.split())
            for line in lines
            if not re.search(r":|^\s*=[^=\s]", line)
        )
    )
    is_encrypted = "DEK-Info:" in block and len(data) >= 48 and len(data) % 8 == 0
    return "private_key" if is_encrypted or is_private_key(data) else None


def _classify_basic_auth(run: str) -> str | None:
    return (
        "basic_auth"
        if re.fullmatch(rb"[\w.@+-]{2,}:[ -~]{3,}", from_base64(run))
        else None
    )


_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)"""
_BASIC_AUTH_PATTERN = r"\bBasic (?P<value>[A-Za-z0-9+/]{8,}={0,2})"
# Encoder-wrapped base64: lines of at least 60 characters and an optional shorter last line. Any line may be indented.
_WRAPPED_BASE64_PATTERN = r"""(?<![\w+/-])(?P<value>[A-Za-z0-9+/]{60,}+(?:\r?\n[ \t]*+[A-Za-z0-9+/]{60,}+)*+
    (?:\r?\n[ \t]*+[A-Za-z0-9+/]++(?=[=\r\n"']|\Z))?={0,2})"""
_PEM_BLOCK_PATTERN = r"(?P<value>-----BEGIN ([A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?)-----(?:[^-]++|-(?!-))*+-----END \2-----)"
_DETECTORS = (
    _Detector(
        _ASSIGNMENT_PATTERN,
        re.compile(_ASSIGNMENT_PATTERN, re.ASCII),
        lambda value: "assign" if len(value) >= 12 else None,
    ),
    _Detector("AKIA", re.compile("(?P<value>AKIA[A-Z0-9]{14,})"), lambda _: "access"),
    _Detector("[0-9a-f]{16}", re.compile("(?P<value>[0-9a-f]{16,})"), lambda _: "hex"),
    _Detector(
        r"[\w+/-]{24}",
        re.compile(r"(?<![\w+/-])(?P<value>[\w+/-]{24,}={0,2})", re.ASCII),
        _classify_encoded_string,
    ),
    _Detector(
        r"\.[\w-]{43}",
        re.compile(r"(?<![\w-])(?P<value>e[wy][\w-]{8,}+\.[\w-]++\.[\w-]++)", re.ASCII),
        lambda token: "signed_token" if is_signed_token(token) else None,
    ),
    _Detector(
        r"[A-Za-z0-9+/]{60}\r?\n",
        re.compile(_WRAPPED_BASE64_PATTERN, re.ASCII | re.VERBOSE),
        _classify_encoded_string,
    ),
    _Detector(
        "PRIVATE KEY( BLOCK)?-----", re.compile(_PEM_BLOCK_PATTERN), _classify_pem_block
    ),
    _Detector(
        "Basic ", re.compile(_BASIC_AUTH_PATTERN, re.ASCII), _classify_basic_auth
    ),
)
