"""Structural validation of private keys and signed tokens."""

import base64
import binascii
import json
import re

_INTEGER = 0x02
_OCTET_STRING = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Tag and valid versions of an OpenPGP secret key packet (RFC 9580).
_OPENPGP_SECRET_KEY = 5
_OPENPGP_VERSIONS = (b"\3", b"\4", b"\5", b"\6")
# RFC 1421 header specifying the cipher and its initialization vector, which is one block long.
_CIPHER_HEADER = re.compile(r"DEK-Info: [A-Z0-9-]+-CBC,((?:[0-9A-Fa-f]{16}){1,2})\b")

# Valid signature sizes in bytes for each algorithm in RFC 7518 and RFC 8037.
_RSA_SIZES = range(128, 1025, 64)
_SIGNATURE_SIZES = {
    **{f"HS{bits}": [bits // 8] for bits in (256, 384, 512)},
    **{
        f"{padding}{bits}": _RSA_SIZES
        for padding in ("RS", "PS")
        for bits in (256, 384, 512)
    },
    **{
        "ES256": [64],
        "ES256K": [64],
        "ES384": [96],
        "ES512": [132],
        "EdDSA": [64, 114],
    },
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes if decoding fails."""
    try:
        return base64.urlsafe_b64decode(text.rstrip("=") + "==")
    except binascii.Error:
        return b""


def detect_private_key_format(data: bytes) -> str | None:
    """Return the key format if all of `data` is a private key, or None otherwise (e.g. certificates and public keys)."""
    if data.startswith(_OPENSSH_MAGIC):
        return "openssh_key" if _is_openssh_key(data[len(_OPENSSH_MAGIC) :]) else None
    if packets := _parse_openpgp_packets(data):
        tag, body = packets[0]
        return (
            "openpgp_key"
            if tag == _OPENPGP_SECRET_KEY and body.startswith(_OPENPGP_VERSIONS)
            else None
        )
    outer = _parse_der_elements(data)
    if _get_tags(outer) != [_SEQUENCE]:
        return None
    fields = _parse_der_elements(outer[0][1])
    tags = _get_tags(fields)
    values = [value for _, value in fields]
    if tags[:9] == [_INTEGER] * 9 and values[0] in (b"\0", b"\1"):
        return "rsa_key"
    if tags == [_INTEGER] * 6 and values[0] == b"\0":
        return "dsa_key"
    if (
        tags[:2] == [_INTEGER, _OCTET_STRING]
        and values[0] == b"\1"
        and len(values[1]) >= 20
    ):
        return "ec_key"
    if (
        tags[:3] == [_INTEGER, _SEQUENCE, _OCTET_STRING]
        and values[0] in (b"\0", b"\1")
        and _parse_algorithm_oid(values[1])
    ):
        return "pkcs8_key" if _parse_der_elements(values[2]) else None
    if tags == [_SEQUENCE, _OCTET_STRING] and _parse_algorithm_oid(
        values[0]
    ).startswith(_PBE_OID_PREFIXES):
        return "encrypted_key"
    return None


def is_encrypted_key(label: str, headers: str, data: bytes) -> bool:
    """Return whether a PEM private key declares a cipher and its data length is a multiple of the block size."""
    cipher_match = _CIPHER_HEADER.search(headers)
    return bool(
        label.endswith("PRIVATE KEY")
        and cipher_match
        and data
        and len(data) % (len(cipher_match[1]) // 2) == 0
    )


def is_signed_token(header: str, signature: str) -> bool:
    """Return whether the header decodes to a JSON object with a known `alg` and the signature size is valid for it."""
    try:
        fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return False
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    return isinstance(algorithm, str) and len(
        decode_base64(signature)
    ) in _SIGNATURE_SIZES.get(algorithm, ())


def _parse_der_elements(data: bytes) -> list[tuple[int, bytes]]:
    """Parse DER elements into (tag, contents) pairs. Return an empty list unless they span `data` exactly."""
    elements, offset = [], 0
    while offset + 2 <= len(data):
        tag = data[offset]
        length = data[offset + 1]
        offset = offset + 2
        if length >= 0x80:
            length_size = length - 0x80
            if not 1 <= length_size <= 4:
                return []
            length = int.from_bytes(data[offset : offset + length_size])
            offset = offset + length_size
        elements.append((tag, data[offset : offset + length]))
        offset += length
    return elements if offset == len(data) else []


def _parse_openpgp_packets(data: bytes) -> list[tuple[int, bytes]]:
    """Parse old- or new-format packets into (tag, body) pairs. Return an empty list unless they span `data` exactly."""
    packets, offset = [], 0
    while offset + 2 <= len(data) and data[offset] & 0x80:
        header = data[offset]
        first_length_byte = data[offset + 1]
        if not header & 0x40:
            tag = header >> 2 & 0x0F
            length_size = 1 << (header & 3)
            bias = 0
        elif first_length_byte < 192:
            tag, length_size, bias = header & 0x3F, 1, 0
        elif first_length_byte < 255:
            tag = header & 0x3F
            length_size = 2
            bias = (192 << 8) - 192
        else:
            tag = header & 0x3F
            length_size = 5
            bias = 255 << 32
        body_start = offset + 1 + length_size
        offset = (
            body_start
            + int.from_bytes(data[offset + 1 : body_start].ljust(length_size, b"\0"))
            - bias
        )
        packets.append((tag, data[body_start:offset]))
    return packets if offset == len(data) else []


def _get_tags(elements: list[tuple[int, bytes]]) -> list[int]:
    return [tag for tag, _ in elements]


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    """Return the leading OID of an AlgorithmIdentifier, or empty bytes if there is none."""
    elements = _parse_der_elements(identifier)
    return elements[0][1] if _get_tags(elements)[:1] == [_OBJECT_ID] else b""


def _is_openssh_key(body: bytes) -> bool:
    """Return whether `body` is exactly a cipher, KDF, KDF options, key count of one, public key and private key."""

    def skip_field(offset: int) -> int:
        return offset + 4 + int.from_bytes(body[offset : offset + 4])

    count_offset = skip_field(skip_field(skip_field(0)))
    private_offset = skip_field(count_offset + 4)
    return body[
        count_offset : count_offset + 4
    ] == b"\0\0\0\1" and private_offset + 4 < skip_field(private_offset) == len(body)
