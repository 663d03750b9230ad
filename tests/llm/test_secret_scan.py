"""Tests for secret scanning. All credentials are fake: the keys are structurally valid but have arbitrary contents."""

import base64
import hashlib
import json
import re
import textwrap

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moonledger.llm.key_formats import is_private_key
from moonledger.llm.queries import secret_spans
from moonledger.llm.secret_scan import (
    PATTERN_KINDS,
    redact_secrets,
    scan_for_secrets,
    with_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)


def der(tag, *parts):
    body = b"".join(parts)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def prefixed(*fields):
    return b"".join(len(field).to_bytes(4) + field for field in fields)


def b64(data):
    return base64.b64encode(data).decode()


def pem(label, data, headers=""):
    return f"-----BEGIN {label}-----\n{headers}{textwrap.fill(b64(data), 64)}\n-----END {label}-----"


def make_jwt(header, signature_size):
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        bytes(range(signature_size)),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


FILLER = bytes(range(100, 164))
ALGORITHM = der(0x30, der(6, b"\x2a\x03"), der(5))
RSA = der(0x30, der(2, b"\0"), *[der(2, FILLER)] * 8)
PGP_BODY = b"\4" + bytes(4) + b"\x16" + FILLER * 4
KEYS = {
    "legacy_openpgp": b"\x95" + len(PGP_BODY).to_bytes(2) + PGP_BODY + b"\xb4\6nobody",
    "openpgp": b"\xc5\xc0"
    + bytes([len(PGP_BODY) - 192])
    + PGP_BODY
    + b"\xcd\6nobody"
    + b"\xc2\xff"
    + prefixed(FILLER),
    "rsa": RSA,
    "elliptic": der(
        0x30, der(2, b"\1"), der(4, FILLER[:32]), der(0xA0, der(6, b"\x2a\x03"))
    ),
    "pkcs8": der(0x30, der(2, b"\0"), ALGORITHM, der(4, RSA)),
    "encrypted": der(0x30, der(0x30, der(6, b"\x2a\x03"), der(0x30)), der(4, FILLER)),
    "openssh": b"openssh-key-v1\0"
    + prefixed(b"none", b"none", b"")
    + b"\0\0\0\1"
    + prefixed(FILLER, b"samesame-rest"),
}
PUBLIC_KEY = der(0x30, ALGORITHM, der(3, FILLER))
PASSWORD_ASSIGNMENT = "password = madeUpValue123"
ACCESS_KEY = "AKIA" + "MADEUP0000000000"


def scan_text(text):
    return scan_for_secrets(pa.array([text]))[0]


def confirmed_findings(text):
    return [
        (finding.kind, text[finding.start : finding.end])
        for finding in scan_text(text)
        if finding.kind not in PATTERN_KINDS
    ]


def reference_pattern_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


FUZZ_FRAGMENTS = [
    "token",
    "API_Key",
    "ſecret",
    "passwd",
    "=",
    ": ",
    '"',
    " ",
    "AKIA",
    "ABCDEFG",
    "0123abcd",
    "x",
    "🙂",
    "\n",
]


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from(FUZZ_FRAGMENTS + ["token=", "0123456789", "AKIAABCDEFG"]),
        max_size=25,
    ).map("".join)
)
def test_pattern_findings_match_reference_regexes(text):
    assert [
        finding[:3] for finding in scan_text(text) if finding.kind in PATTERN_KINDS
    ] == reference_pattern_spans(text)


@pytest.mark.parametrize("name", KEYS)
def test_detects_private_key_in_every_encoding_unless_length_is_invalid(name):
    key = KEYS[name]
    block = pem("PRIVATE KEY", KEYS[name])
    for encoded_key in (block, json.dumps(block)[1:-1], b64(key), key.hex().upper()):
        assert confirmed_findings(f"é 🙂 {encoded_key} and more") == [
            ("private_key", encoded_key)
        ]
    for malformed_key in (key[:-1], key + b"\0"):
        assert not confirmed_findings(
            f"{pem('PRIVATE KEY', malformed_key)} {b64(malformed_key)}"
        )


def test_no_false_positives_on_secret_like_text():
    wrong_inner_length = RSA[:8] + bytes([RSA[8] + 1]) + RSA[9:]
    for text in (
        pem("PUBLIC KEY", PUBLIC_KEY),
        b64(PUBLIC_KEY),
        b64(wrong_inner_length),
        b64(generate_text(0, 40).encode()),
    ):
        assert not confirmed_findings(text)
    assert not confirmed_findings(
        "-----BEGIN PRIVATE KEY-----\nyour key here\n-----END PRIVATE KEY----- Basic knowledge"
    )


def test_detects_legacy_encrypted_key_by_header_and_block_size():
    block = pem(
        "RSA PRIVATE KEY",
        FILLER,
        "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n",
    )
    assert confirmed_findings(block) == [("private_key", block)]


def test_pgp_armor_allows_headers_and_checksum():
    block = pem(
        "PGP PRIVATE KEY BLOCK", KEYS["openpgp"], "Comment: made-up\n\n"
    ).replace("\n-----", "\n=AbCd\n-----")
    assert confirmed_findings(f"Here it is:\n{block}\nBye") == [("private_key", block)]
    assert not confirmed_findings(
        pem("PGP PRIVATE KEY BLOCK", b"\xc6" + KEYS["openpgp"][1:])
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\n    "])
def test_decodes_line_wrapped_payload_as_single_value(line_end):
    for kind, payload, width in (
        ("private_key", b64(RSA), 76),
        ("private_key", RSA.hex().upper(), 60),
        ("encoded", b64(pem("RSA PRIVATE KEY", RSA).encode()), 64),
    ):
        wrapped = line_end.join(textwrap.wrap(payload, width))
        assert confirmed_findings(f"data:{line_end}{wrapped}{line_end}and more") == [
            (kind, wrapped)
        ]
    assert not confirmed_findings(
        line_end.join(textwrap.wrap(b64(generate_text(0, 200).encode()), 76))
    )


def test_jwt_signature_size_must_match_header_algorithm():
    for token in (
        make_jwt({"alg": "HS256"}, 32),
        make_jwt({"typ": "JWT", "alg": "RS256"}, 256),
    ):
        assert confirmed_findings(f"Bearer {token}.") == [("signed_token", token)]
    for header, size in (
        ({"alg": "HS256"}, 33),
        ({"alg": "none"}, 32),
        ({"alg": []}, 32),
        ({"type": "JWT"}, 32),
    ):
        assert not confirmed_findings(make_jwt(header, size))


def test_detects_credentials_in_nested_encodings():
    double_encoded = b64(PASSWORD_ASSIGNMENT.encode().hex().encode())
    basic_auth = f"Basic {b64(b'nobody:made-up')}"
    assert confirmed_findings(f"{double_encoded}, {basic_auth}") == [
        ("encoded", double_encoded),
        ("basic_auth", basic_auth),
    ]


@settings(deadline=None)
@given(st.sampled_from(list(KEYS.values())), st.integers(0, 40), st.binary(max_size=40))
def test_parsing_arbitrary_bytes_never_raises(key, prefix_length, suffix):
    assert is_private_key(key[:prefix_length] + suffix) in (True, False)


def test_scans_adversarial_input_in_linear_time():
    for text in (
        "ey" * 300_000 + "." + "a" * 50,
        "-----BEGIN PRIVATE KEY-----" * 30_000,
        "token" + " " * 500_000,
    ):
        assert not confirmed_findings(text)
    assert not confirmed_findings(("z" * 60 + "\n") * 10_000 + " " * 500_000)


def test_scans_and_redacts_edge_case_rows(spark):
    long_text = generate_text(1, 400_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, f"🙂 {PASSWORD_ASSIGNMENT}"),
        *[(9, f"{long_text} {ACCESS_KEY}")] * 2,
    ]
    docs = with_clashing_columns(documents(spark, rows))
    findings_df = (
        with_secrets(docs)
        .filter("size(secrets) > 0")
        .selectExpr("doc_id", "inline(secrets)")
    )
    offset = len(long_text) + 1
    assert collect_sorted_tuples(findings_df) == sort_rows(
        [(None, "assign", 2, 27, 13), *[(9, "access", offset, offset + 20, offset)] * 2]
    )
    expected = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "🙂 password = [REDACTED]"),
        *[(9, f"{long_text} [REDACTED]")] * 2,
    ]
    assert collect_sorted_tuples(redact_secrets(docs), "doc_id", "text") == sort_rows(
        expected
    )
    assert with_secrets(docs.limit(0)).isEmpty()


def test_overlapping_findings_are_redacted_once(spark):
    docs = documents(
        spark, [(1, f'token: "{"ab12" * 8}" and {ACCESS_KEY}')]
    ).selectExpr("text", "0L AS n")
    assert collect_sorted_tuples(redact_secrets(docs, "*", length_column="n")) == [
        ('token: "*" and *', 16)
    ]


def test_secret_spans_counts_and_digests_match_reference(spark, data_root):
    expected = []
    for doc in pq.read_table(data_root / "sf0.01/documents.parquet").to_pylist():
        spans = reference_pattern_spans(doc["text"] or "")
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS]
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    assert any(row[1] for row in expected)
    assert collect_sorted_tuples(
        secret_spans(spark, str(data_root / "sf0.01")).drop("spans")
    ) == sort_rows(expected)
