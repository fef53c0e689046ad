"""Detect and redact credentials, including those whose parts look harmless in isolation.

Strong patterns are specific enough to be reported wherever they match. Weak patterns (a user
name, short password, high-entropy token or server address) are reported only if an interval
join finds a complementary match in the same paragraph and within a maximum distance. Links
never cross documents, so the join runs as a sorted merge inside the scanning task.
"""

import math
import re
from collections import Counter
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from clicktide.llm.arrays import make_text_udf

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE = 200
MASK = "[REDACTED]"


class CredentialPattern(NamedTuple):
    """A pattern that matches one part of a credential.

    The ``value`` group must meet ``min_chars`` and ``min_entropy`` (bits per character), and the
    ``span`` group is the reported range. Both default to the whole match. A weak pattern requires
    a nearby match with any of the roles in ``needs``. Patterns must be valid in ``re`` and RE2.
    """

    name: str
    role: str
    pattern: str
    min_chars: int = 0
    min_entropy: float = 0.0
    needs: tuple[str, ...] = ()


_ASSIGNMENT_REGEX = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_REGEX = r"""(?P<value>[^\s"',;]+)"""

STRONG_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_REGEX}(?P<value>[A-Za-z0-9+/_.=-]+)",
        min_chars=8,
    ),
    CredentialPattern("access", IDENTIFIER, r"AKIA[A-Z0-9]{12,}"),
    CredentialPattern("hex", SECRET, r"[0-9a-f]{32,}"),
)

WEAK_PATTERNS = (
    CredentialPattern(
        "linked_password",
        SECRET,
        rf"(?i:password|passwd|passphrase|pwd|\bpass|secret|token|[_-]key|apikey){_ASSIGNMENT_REGEX}{_VALUE_REGEX}",
        min_chars=4,
        needs=(IDENTIFIER, ENDPOINT),
    ),
    CredentialPattern(
        "linked_login", SECRET, r"://(?P<span>[^\s:/@]*:[^\s/@]+)@", needs=(ENDPOINT,)
    ),
    CredentialPattern(
        "linked_token",
        SECRET,
        r"[A-Za-z0-9+/_-]{30,}",
        min_entropy=4.3,
        needs=(IDENTIFIER,),
    ),
    CredentialPattern(
        "linked_account",
        IDENTIFIER,
        rf"(?i:user(?:_?name|_?id)?|login|\buid|account|(?:client|app|key)_?id){_ASSIGNMENT_REGEX}{_VALUE_REGEX}"
        r"|ASIA[A-Z0-9]{16}",
        needs=(SECRET,),
    ),
    CredentialPattern(
        "linked_endpoint",
        ENDPOINT,
        rf"(?:://|(?i:host|server|endpoint){_ASSIGNMENT_REGEX}(?:[a-z]+://)?)(?:[^\s/@]{{1,256}}@)?"
        r"(?P<span>[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?)",
        needs=(SECRET,),
    ),
)

CREDENTIAL_PATTERNS = STRONG_PATTERNS + WEAK_PATTERNS

# Every finding requires a strong match or a secret; one fast RE2 pass skips texts with neither.
_PREFILTER_REGEX = "|".join(
    re.sub(r"\?P<\w+>", "?:", kind.pattern)
    for kind in CREDENTIAL_PATTERNS
    if not kind.needs or kind.role == SECRET
)


class CredentialMatch(NamedTuple):
    kind: CredentialPattern
    start: int
    stop: int


def scan_secrets(docs: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Add a ``secrets`` array with each finding's ``kind``, ``start`` and ``stop`` in code points.

    Findings are sorted by start, then in ``CREDENTIAL_PATTERNS`` order. Findings of the same kind
    never overlap, and weak matches contained in strong ones are dropped. Null text yields no
    findings. Rows are scanned independently. An existing ``secrets`` column is replaced, and all
    other columns are preserved.
    """
    return_type = "array<struct<kind: string, start: bigint, stop: bigint>>"
    scan_udf = make_text_udf(partial(_scan_batch, reach=reach), return_type)
    return docs.withColumn("secrets", scan_udf("text"))


def redact_secrets(
    text: Column | str, reach: int = MAX_LINK_DISTANCE, mask: str = MASK
) -> Column:
    """Replace each run of overlapping or adjacent findings with ``mask``, preserving nulls."""
    # Only modified texts are sent back from Python; the UDF returns null for the rest.
    redact_udf = make_text_udf(partial(_redact_batch, reach=reach, mask=mask), "string")
    return coalesce(redact_udf(text), text)


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Return the texts that may contain a finding, with None in place of the others."""
    is_candidate = pc.match_substring_regex(texts, _PREFILTER_REGEX).to_pylist()
    return [
        texts[i].as_py() if matched else None for i, matched in enumerate(is_candidate)
    ]


def _scan_batch(texts: pa.Array, reach: int) -> pa.Array:
    matches_per_text = (
        find_credential_matches(text, reach) if text else []
        for text in _prefilter_texts(texts)
    )
    rows = [
        [(match.kind.name, match.start, match.stop) for match in matches]
        for matches in matches_per_text
    ]
    finding_type = pa.struct(
        {"kind": pa.string(), "start": pa.int64(), "stop": pa.int64()}
    )
    return pa.array(rows, pa.list_(finding_type))


def _redact_batch(texts: pa.Array, reach: int, mask: str) -> pa.Array:
    def redact_text(text: str) -> str | None:
        segments, cursor = [], 0
        for match in find_credential_matches(text, reach):
            if match.start > cursor or not segments:
                segments.append(text[cursor : match.start])
            cursor = max(cursor, match.stop)
        return mask.join([*segments, text[cursor:]]) if segments else None

    return pa.array(
        [text and redact_text(text) for text in _prefilter_texts(texts)], pa.string()
    )


def find_credential_matches(
    text: str, reach: int = MAX_LINK_DISTANCE
) -> list[CredentialMatch]:
    """Return strong matches, linked weak secrets, and weak matches near a reported secret."""
    strong = [match for kind in STRONG_PATTERNS for match in _matches(text, kind)]
    weak = _exclude_contained(
        [match for kind in WEAK_PATTERNS for match in _matches(text, kind)], strong
    )
    findings = list(strong)
    if weak:
        breaks = np.array(
            [match.start() for match in re.finditer(r"\n[ \t\r]*\n", text)]
        )
        filter_linked = partial(_filter_linked, breaks=breaks, reach=reach)
        findings += filter_linked(
            [match for match in weak if match.kind.role == SECRET], strong + weak
        )
        findings += filter_linked(
            [match for match in weak if match.kind.role != SECRET], findings
        )
    return sorted(
        findings, key=lambda match: (match.start, CREDENTIAL_PATTERNS.index(match.kind))
    )


def _matches(text: str, kind: CredentialPattern) -> list[CredentialMatch]:
    pattern = re.compile(kind.pattern, re.ASCII)
    value_group, span_group = (
        pattern.groupindex.get(group, 0) for group in ("value", "span")
    )
    return [
        CredentialMatch(kind, *match.span(span_group))
        for match in pattern.finditer(text)
        if len(match[value_group]) >= kind.min_chars
        and _entropy(match[value_group]) >= kind.min_entropy
    ]


def _entropy(value: str) -> float:
    return sum(
        n / len(value) * math.log2(len(value) / n) for n in Counter(value).values()
    )


def _exclude_contained(
    candidates: list[CredentialMatch], others: list[CredentialMatch]
) -> list[CredentialMatch]:
    """Drop candidates that are fully contained in any match in ``others``."""
    starts, stops = np.transpose(
        sorted([(-1, -1), *((match.start, match.stop) for match in others)])
    )
    max_stops = np.maximum.accumulate(stops)
    preceding_indices = (
        np.searchsorted(starts, [match.start for match in candidates], "right") - 1
    )
    return [
        match
        for match, stop in zip(candidates, max_stops[preceding_indices])
        if stop < match.stop
    ]


def _filter_linked(
    candidates: list[CredentialMatch],
    partners: list[CredentialMatch],
    breaks: np.ndarray,
    reach: int,
) -> list[CredentialMatch]:
    """Keep candidates that have a nearby partner with a required role (an interval semi-join)."""
    starts, stops = np.array([match[1:] for match in candidates]).reshape(-1, 2).T
    boundaries = np.concatenate([[-np.inf], breaks, [np.inf]])
    paragraph_indices = np.searchsorted(breaks, starts)
    lower_bounds = np.maximum(starts - reach, boundaries[paragraph_indices] + 1)
    upper_bounds = np.minimum(stops + reach, boundaries[paragraph_indices + 1])

    def any_between(
        positions: list[int], low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        sorted_positions = np.sort(positions)
        return sorted_positions.searchsorted(low) < sorted_positions.searchsorted(
            high, "right"
        )

    has_partner = {}
    for role in (IDENTIFIER, SECRET, ENDPOINT):
        role_partners = [match for match in partners if match.kind.role == role]
        has_partner[role] = any_between(
            [match.stop for match in role_partners], lower_bounds, starts
        )
        has_partner[role] |= any_between(
            [match.start for match in role_partners], stops, upper_bounds
        )
    return [
        match
        for i, match in enumerate(candidates)
        if any(has_partner[r][i] for r in match.kind.needs)
    ]
