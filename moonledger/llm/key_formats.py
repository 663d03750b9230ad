"""Detect private keys and signed tokens by parsing their encodings. No cryptographic verification is performed."""

from __future__ import annotations

import base64
import json

# DER tags (X.690).
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# OpenPGP secret-key packet type and public-key algorithm IDs (RFC 9580).
_SECRET_KEY_PACKET = 5
_KEY_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)
# JSON Web Signature length in bytes, for algorithms with a fixed signature length (RFC 7518).
_SIGNATURE_BYTES = {
    "HS256": 32,
    "HS384": 48,
    "HS512": 64,
    "ES256": 64,
    "ES384": 96,
    "ES512": 132,
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid input."""
    text = text.rstrip("=")
    try:
        return base64.b64decode(
            text.replace("-", "+").replace("_", "/") + "=" * (-len(text) % 4),
            validate=True,
        )
    except ValueError:
        return b""


def is_signed_token(token: str) -> bool:
    """Return whether ``header.payload.signature`` has a JSON header with ``alg`` and a signature of matching length."""
    header, payload, signature = map(from_base64, token.split("."))
    try:
        algorithm = json.loads(header.decode())["alg"]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False
    if not payload or not isinstance(algorithm, str):
        return False
    if algorithm.startswith(("RS", "PS", "Ed")):
        return len(signature) >= 64
    return len(signature) == _SIGNATURE_BYTES.get(algorithm)


def is_private_key(data: bytes) -> bool:
    """Return whether the entire input is a private key.

    Supported formats are PKCS #1, DSA, SEC 1, PKCS #8 (plain or encrypted), OpenSSH and OpenPGP.
    """
    if data[:1] >= b"\x80":
        return _is_openpgp_key(data)
    if data.startswith(_OPENSSH_MAGIC):
        return _is_openssh_key(data.removeprefix(_OPENSSH_MAGIC))
    tags, values = (
        _parse_der_elements(data) if data[:1] == bytes([_SEQUENCE]) else ([], [])
    )
    if tags != [_SEQUENCE]:
        return False
    tags, values = _parse_der_elements(values[0])
    if tags == [_SEQUENCE, _OCTETS]:
        return _parse_der_elements(values[0])[0] == [_OBJECT_ID, _SEQUENCE]
    if tags[:1] != [_INTEGER] or values[0] not in (b"\0", b"\1"):
        return False
    if tags[1:3] == [_SEQUENCE, _OCTETS]:
        return (
            _parse_der_elements(values[1])[0][:1] == [_OBJECT_ID]
            and len(_parse_der_elements(values[2])[0]) == 1
        )
    if tags[1:2] == [_OCTETS]:
        return values[0] == b"\1" and len(values[1]) >= 20
    return tags[:9] in ([_INTEGER] * 9, [_INTEGER] * 6)


def _parse_der_elements(data: bytes) -> tuple[list[int], list[bytes]]:
    """Parse consecutive DER elements into tags and values. Return empty lists unless they span the input exactly."""
    tags, values, offset = [], [], 0
    while offset + 2 <= len(data):
        length, start = data[offset + 1], offset + 2
        if length & 0x80:
            start += length & 0x7F
            length = int.from_bytes(data[offset + 2 : start])
        tags.append(data[offset])
        values.append(data[start : start + length])
        offset = start + length
    return (tags, values) if offset == len(data) else ([], [])


def _is_openssh_key(data: bytes) -> bool:
    """Check the OpenSSH key layout: cipher, KDF, KDF options, key count, public key and private section."""
    fields, offset = [], 0
    for field_index in range(6):
        length = int.from_bytes(data[offset : offset + 4])
        if field_index == 3 and length != 1:
            return False
        end = offset + 4 + (0 if field_index == 3 else length)
        fields.append(data[offset + 4 : end])
        offset = end
    cipher, private_section = fields[0], fields[-1]
    if cipher != b"none":
        return bool(private_section) and len(data) - offset in (0, 16)
    return (
        offset == len(data)
        and len(private_section) > 8
        and private_section[:4] == private_section[4:8]
    )


def _is_openpgp_key(data: bytes) -> bool:
    """Check for a version 4 to 6 secret-key packet, followed by any packets that span the remaining input exactly."""
    packet_type, start, offset = _parse_openpgp_packet_header(data, 0)
    key = data[start:offset]
    if (
        packet_type != _SECRET_KEY_PACKET
        or len(key) < 64
        or key[0] not in (4, 5, 6)
        or key[5] not in _KEY_ALGORITHMS
    ):
        return False
    while offset < len(data) and data[offset] & 0x80:
        _, _, offset = _parse_openpgp_packet_header(data, offset)
    return offset == len(data)


def _parse_openpgp_packet_header(data: bytes, offset: int) -> tuple[int, int, int]:
    """Parse a legacy or current-format packet header at ``offset`` into (packet type, body start, body end)."""
    header = data[offset]
    first_length_byte = int.from_bytes(data[offset + 1 : offset + 2])
    if not header & 0x40:
        start = offset + 1 + (1 << (header & 3))
        return (
            header >> 2 & 0x0F,
            start,
            start + int.from_bytes(data[offset + 1 : start]),
        )
    if first_length_byte < 192:
        start, length = offset + 2, first_length_byte
    elif first_length_byte < 224:
        start = offset + 3
        length = int.from_bytes(data[offset + 1 : offset + 3]) - (192 << 8) + 192
    else:
        start = offset + 6
        length = int.from_bytes(data[offset + 2 : offset + 6])
    return header & 0x3F, start, start + max(length, 0)
