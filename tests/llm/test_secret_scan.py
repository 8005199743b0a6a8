"""Test secret detection by pattern matching and structural validation. All keys, tokens and passwords are fake."""

import base64
import hashlib
import re
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.queries import secret_findings
from tallyhouse.llm.secret_scan import (
    PLAIN_KINDS,
    find_secrets,
    scan_text,
    mask_secrets,
)
from tests.llm.support import (
    make_documents_df,
    edge_case_texts,
    read_sample_rows,
    sort_rows,
)
from tests.support import data_folder


def encode_der(tag, *parts):
    body = b"".join(parts)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def encode_length_prefixed(*parts):
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def encoded(data):
    return base64.b64encode(data).decode()


def armored(data, line_break="\n", label="TEST KEY", before=(), after=()):
    lines = [*before, *textwrap.wrap(encoded(data), 64), *after]
    return line_break.join(
        [f"-----BEGIN {label}-----", *lines, f"-----END {label}-----"]
    )


def make_jwt(header, signature_length):
    parts = (header, b'{"sub":"nobody"}', bytes(range(signature_length)))
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


FILLER = bytes(range(100, 132))
ED25519 = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
KEYS = {
    "rsa_key": encode_der(0x30, encode_der(2, b"\0"), *[encode_der(2, FILLER)] * 8),
    "dsa_key": encode_der(0x30, encode_der(2, b"\0"), *[encode_der(2, FILLER)] * 5),
    "ec_key": encode_der(0x30, encode_der(2, b"\1"), encode_der(4, FILLER)),
    "pkcs8_key": encode_der(
        0x30, encode_der(2, b"\0"), ED25519, encode_der(4, encode_der(4, FILLER))
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, FILLER),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_length_prefixed(FILLER, FILLER),
    "openpgp_key": b"\x94\x21\4" + FILLER + b"\xcd\x20" + FILLER,
}
KEY_ENCODERS = [
    encoded,
    armored,
    lambda key: armored(key, "\\n"),
    lambda key: key.hex().upper(),
    lambda key: encoded(armored(key).encode()),
]
PLAIN_SECRETS_TEXT = f"""\U0001f600 PassWord: 'abc12' API_KEY="{"0f" * 12}" AKIA{"X" * 15} AKIA{"X" * 16} ſecret=abcdefg"""


def find_plain_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def confirmed_findings(text):
    return [
        finding[:3] for finding in scan_text(text) if finding.kind not in PLAIN_KINDS
    ]


@pytest.mark.parametrize("kind", KEYS)
def test_detects_keys_in_every_encoding_only_if_length_fields_are_valid(kind):
    bad_length_key = KEYS[kind].replace(b"\x20" + FILLER, b"\x21" + FILLER)
    for encode in KEY_ENCODERS:
        assert confirmed_findings(f"é {encode(KEYS[kind])} end") == [
            (kind, 2, 2 + len(encode(KEYS[kind])))
        ]
        assert (
            confirmed_findings(encode(KEYS[kind][:-1]))
            == confirmed_findings(encode(bad_length_key))
            == []
        )


def test_public_keys_and_other_encoded_bytes_are_not_reported():
    for data in (
        encode_der(0x30, ED25519, encode_der(3, b"\0" + FILLER)),
        FILLER * 3,
        b"just some words, encoded for the journey",
    ):
        assert [confirmed_findings(encode(data)) for encode in KEY_ENCODERS] == [
            []
        ] * len(KEY_ENCODERS)


@pytest.mark.parametrize(
    "length", [b"\xc5\xc0\x41", b"\xc5\xff\0\0\1\1", b"\x95\1\1", b"\x96\0\0\1\1"]
)
def test_openpgp_armor_may_have_headers_and_a_checksum(length):
    def armor_packet(packet, line_break):
        return armored(
            packet,
            line_break,
            before=["Version: 2", "Comment: a test - no key", ""],
            after=["=AbC1"],
        )

    body = b"\4" + FILLER * 8
    for line_break in ("\n", "\r\n", "\\n"):
        secret = armor_packet(length + body, line_break)
        assert confirmed_findings(secret) == [("openpgp_key", 0, len(secret))]
        assert confirmed_findings(armor_packet(b"\x99\1\1" + body, line_break)) == []


def test_encrypted_key_length_must_be_a_multiple_of_cipher_block_size():
    headers = ["Proc-Type: 4,ENCRYPTED", f"DEK-Info: AES-128-CBC,{'AB' * 16}", ""]
    key = armored(FILLER * 3, label="TEST PRIVATE KEY", before=headers)
    assert confirmed_findings(key) == [("encrypted_key", 0, len(key))]
    assert (
        confirmed_findings(
            armored(FILLER * 3 + b"8 bytes.", label="TEST PRIVATE KEY", before=headers)
        )
        == []
    )
    assert confirmed_findings(armored(FILLER * 3, label="TEST PRIVATE KEY")) == []
    assert (
        confirmed_findings(armored(FILLER * 3, label="MESSAGE", before=headers)) == []
    )


@settings(deadline=None, database=None)
@given(st.sampled_from(list(KEYS.values())), st.integers(0, 80), st.binary(max_size=6))
def test_corrupted_keys_do_not_crash_the_scan(key, offset, noise):
    for corrupted_key in (
        key[:offset] + noise,
        key[:offset] + noise + key[offset:],
        key + b"\xc5\xff" + noise,
    ):
        assert {span[0] for span in confirmed_findings(armored(corrupted_key))} <= set(
            KEYS
        )


def test_jwt_header_algorithm_must_match_signature_length():
    valid_token = make_jwt(b'{"alg":"HS256","typ":"JWT"}', 32)
    assert confirmed_findings(f"Bearer {valid_token}.") == [
        ("signed_token", 7, 7 + len(valid_token))
    ]
    for header in (
        b'{"alg":"HS512"}',
        b'{"alg":"none"}',
        b'{"alg":["HS256"]}',
        b'{"alg":"HS256"',
        b'{"typ":"JWT"}',
    ):
        assert confirmed_findings(make_jwt(header, 32)) == []


def test_sample_findings_match_regex_reference(spark):
    def summarize_findings(text):
        spans = find_plain_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PLAIN_KINDS)
        return (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    expected = [
        (doc_id, *summarize_findings(text))
        for doc_id, text in read_sample_rows(
            "documents", "doc_id", "text", size="sf0.01"
        )
    ]
    assert sort_rows(secret_findings(spark, data_folder("sf0.01"))) == sort_rows(
        expected
    )


def test_handles_edge_case_rows_and_pattern_length_thresholds(spark):
    assert [span[0] for span in find_plain_spans(PLAIN_SECRETS_TEXT)] == [
        "assign",
        "hex",
        "access",
    ]
    texts = [
        *edge_case_texts(),
        (1, PLAIN_SECRETS_TEXT),
        (2, "x " * 100_000 + "token=abcdef"),
        (3, "a" * 23),
        (4, "secret=token=abcdef"),
    ]
    rows = find_secrets(make_documents_df(spark, texts, clashing=True)).collect()
    spans = [(row.doc_id, [finding[:3] for finding in row.findings]) for row in rows]
    assert sort_rows(spans) == sort_rows(
        (doc_id, find_plain_spans(text)) for doc_id, text in texts
    )
    assert find_secrets(make_documents_df(spark, [])).isEmpty()


def test_masking_redacts_only_secret_values(spark):
    texts = [
        (1, f'a token = "{"ab" * 20}" b\n{armored(KEYS["rsa_key"])}\nc'),
        (2, "clean"),
        (3, make_jwt(b'{"alg":"ES256"}', 64)),
    ]
    expected = [
        (1, 'a token = "[REDACTED]" b\n[REDACTED]\nc'),
        (2, "clean"),
        (3, "[REDACTED]"),
    ]
    assert sort_rows(mask_secrets(make_documents_df(spark, texts))) == sort_rows(
        make_documents_df(spark, expected)
    )
