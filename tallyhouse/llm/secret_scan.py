"""Detect and mask credentials in text.

Three regex-only rules match assignments to names such as `password`, access key ids and long
hexadecimal strings. Any other base64 or hexadecimal candidate is reported only if it decodes and
parses as a private key or a signed token. The scan is a single pass with no shuffle.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.frames import select_id_and_text, pack_row, unpack_row_with_text
from tallyhouse.llm.key_formats import (
    decode_base64,
    is_encrypted_key,
    is_signed_token,
    detect_private_key_format,
)

MASK = "[REDACTED]"

# Regex-only rules: finding kind -> (pattern, minimum secret length in characters).
_PLAIN_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
PLAIN_KINDS = tuple(_PLAIN_RULES)

_ARMOR_PATTERN = re.compile(
    r"-----BEGIN (?P<label>[A-Z0-9 ]+)-----"
    r"(?P<headers>(?:(?:\s|\\[nr])++[A-Za-z-]++: (?:(?!-----)[^\r\n\\])*+)*+)"
    r"(?P<body>(?:[A-Za-z0-9+/=\s]|\\[nr])++)"
    r"-----END (?P=label)-----",
    re.ASCII,
)
_LINE_BREAK_PATTERN = re.compile(r"\s|\\[nr]")
_ARMOR_CHECKSUM_PATTERN = re.compile(r"=[A-Za-z0-9+/]{4}$")
_BASE64_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{44,}={0,2}")
_HEX_PATTERN = re.compile(r"[0-9A-Fa-f]{64,}")
_JWT_PATTERN = re.compile(
    r"(?<![\w-])(e[wy][\w-]{12,}+)\.[\w-]*+\.([\w-]{43,})", re.ASCII
)

# Prefilter that runs in linear time over a whole batch. Every finding contains a match.
_PREFILTER_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]|-----BEGIN|[A-Za-z0-9+/_-]{20}"""

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "secret_start": pa.int32(),
        }
    )
)
_SCAN_RESULT_TYPE = pa.struct({"findings": _FINDINGS_TYPE, "masked": pa.string()})


class Finding(NamedTuple):
    """A match as an end-exclusive span in code points. For assignments, `secret_start` is where the value begins."""

    kind: str
    start: int
    end: int
    secret_start: int


def find_secrets(documents: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and `findings`, sorted by start. On ties, `PLAIN_KINDS` come first, in order.

    Findings of different kinds may overlap. Null or empty texts have no findings, and long texts are
    never truncated. Rows are scanned independently, so ids may be null or duplicated. Other columns
    are ignored, and empty input yields empty output.
    """
    return select_id_and_text(documents).select(
        "doc_id", _scan(col("text")).findings.alias("findings")
    )


def mask_secrets(documents: DataFrame) -> DataFrame:
    """Replace each secret with `MASK`, keeping all rows and columns. Nulls and texts without secrets are unchanged."""
    scanned = documents.select(
        pack_row(documents), _scan(col("text").cast("string")).alias("scan")
    )
    return unpack_row_with_text(scanned, coalesce("scan.masked", "row.text"))


def _scan(text_col: Column) -> Column:
    def scan_batch(texts: pa.Array) -> pa.Array:
        results = [([], None)] * len(texts)
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(False)
        ):
            text = texts[row].as_py()
            if findings := scan_text(text):
                results[row] = (findings, _mask_findings(text, findings))
        return pa.array(results, _SCAN_RESULT_TYPE)

    return arrow_udf(scan_batch, from_arrow_type(_SCAN_RESULT_TYPE))(text_col)


def scan_text(text: str) -> list[Finding]:
    """Return the findings in a single text, sorted by start offset."""
    regex_findings = [
        Finding(kind, *match.span(), match.start(1))
        for kind, (pattern, min_length) in _PLAIN_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    validated_findings: list[Finding] = []
    for kind, match in sorted(
        _find_validated_matches(text), key=lambda item: item[1].start()
    ):
        if not validated_findings or validated_findings[-1].end < match.end():
            validated_findings.append(Finding(kind, *match.span(), match.start()))
    return sorted(
        regex_findings + validated_findings, key=lambda finding: finding.start
    )


def _find_validated_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    """Yield `(kind, match)` for each candidate that parses as a private key or a signed token."""
    armored = [
        (match, _decode_armor(match["body"])) for match in _ARMOR_PATTERN.finditer(text)
    ]
    for match, decoded in armored:
        if is_encrypted_key(match["label"], match["headers"], decoded):
            yield "encrypted_key", match
    candidates = [
        *armored,
        *((match, decode_base64(match[0])) for match in _BASE64_PATTERN.finditer(text)),
        *(
            (match, bytes.fromhex(match[0]))
            for match in _HEX_PATTERN.finditer(text)
            if len(match[0]) % 2 == 0
        ),
    ]
    for match, decoded in candidates:
        if kind := detect_private_key_format(decoded):
            yield kind, match
        elif decoded.isascii() and (
            nested := next(_find_validated_matches(decoded.decode()), None)
        ):
            # Double-encoded secret, such as a key file embedded in a deployment manifest.
            yield nested[0], match
    yield from (
        ("signed_token", match)
        for match in _JWT_PATTERN.finditer(text)
        if is_signed_token(*match.groups())
    )


def _decode_armor(body: str) -> bytes:
    return decode_base64(
        _ARMOR_CHECKSUM_PATTERN.sub("", _LINE_BREAK_PATTERN.sub("", body))
    )


def _mask_findings(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for start, end in sorted(
        (finding.secret_start, finding.end) for finding in findings
    ):
        if start >= cursor:
            parts += [text[cursor:start], MASK]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
