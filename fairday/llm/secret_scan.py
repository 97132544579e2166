"""Detect secrets in text using fixed regex patterns and constant propagation into sensitive variable names."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairday.llm.assignments import TARGET_PREFILTER, Value, iter_assignments
from fairday.llm.frames import text_or_empty

# Maps kind to (regex, minimum secret length). The span is the full match; the last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
KINDS = (*PATTERNS, "literal", "propagated")
_SCAN_PREFILTER = TARGET_PREFILTER + "|AKIA|[0-9a-f]{24}"

# Weights for how strongly the words in a name indicate a secret, in descending order.
SENSITIVE_NAMES = {
    r"pass ?(word|wd|phrase)s?\b|secrets?\b|credentials?\b": 1.0,
    r"(api|access|private|signing|encryption|master|account|license|auth) ?keys?\b": 1.0,
    r"token\b|\b(pwd|pass|pw)\b": 0.9,
    r"\b(auth|authorization|bearer|jwt|dsn|connection string)\b": 0.7,
    r"\b(key|salt)\b": 0.5,
}
# Names ending in these words hold metadata about a secret rather than the secret itself.
METADATA_WORDS = frozenset(
    """algorithm count dir endpoint env error expiry field file format header hint id label len length limit message
    mode name path pattern policy prefix prompt provider regex size timeout title ttl type uri url var""".split()
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(
    r"(?i)none|null|true|false|undefined|required|optional|string|todo|redacted|placeholder|example"
    r"|change[ _-]?(me|it)|your[ _-].*|.*[ _-]here|<.*>|[x*.#_-]+"
)
_MIN_LITERAL_LENGTH = 6
_LONG_LITERAL = 16


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    score: float
    target: str | None


def name_weight(name: str) -> float:
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in METADATA_WORDS:
        return 0.0
    return next(
        (
            weight
            for pattern, weight in SENSITIVE_NAMES.items()
            if re.search(pattern, " ".join(words))
        ),
        0.0,
    )


def _score_secret_value(value: Value) -> float:
    """Score a candidate secret. Quotes, mixed letters and digits, and length score higher; spaces suggest prose."""
    if value.length < _MIN_LITERAL_LENGTH:
        return 0.0
    is_quoted = "quoted" in value.traits
    has_letters_and_digits = {"letter", "digit"} <= value.traits
    if has_letters_and_digits:
        return (6 + 3 * is_quoted + (value.length >= _LONG_LITERAL)) / 10
    return (3 + 3 * is_quoted - ("space" in value.traits)) / 10


def _iter_pattern_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text):
            if len(match[match.lastindex]) >= min_length:
                yield kind, match


def _iter_assignment_spans(text: str, min_score: float) -> Iterator[Span]:
    visited: set[Value] = set()
    for name, value in iter_assignments(text):
        score = name_weight(name) * _score_secret_value(value)
        stack = [value] if score >= min_score else []
        while stack:
            if (source := stack.pop()) in visited:
                continue
            visited.add(source)
            stack += source.constants
            for start, end in source.literals:
                if not _PLACEHOLDER.fullmatch(text, start, end):
                    yield Span(
                        start,
                        end,
                        "literal" if source is value else "propagated",
                        score,
                        name,
                    )


def scan_text(text: str, min_score: float) -> list[Span]:
    """Return spans sorted by start, then kind, skipping literals whose span equals a pattern's captured secret."""
    matches = list(_iter_pattern_matches(text))
    spans = [
        Span(*match.span(), kind, 1.0, match[1] if kind == "assign" else None)
        for kind, match in matches
    ]
    captured = {match.span(match.lastindex) for _, match in matches}
    spans += (
        span
        for span in _iter_assignment_spans(text, min_score)
        if (span.start, span.end) not in captured
    )
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def find_secrets(
    documents: DataFrame, min_score: float = 0.5, text_column: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with each span's ``start``, ``end``, ``kind``, ``score`` and ``target`` name.

    Offsets are zero-based, end-exclusive and measured in code points. The kinds in ``PATTERNS`` are always
    reported with score 1.0 and may overlap; an ``assign`` span covers its keyword through the end of its
    value. A ``literal`` is assigned directly to a sensitive name, and a ``propagated`` literal is assigned via
    constants. Both are scored as name weight times value score and must score at least ``min_score``.

    Each text is scanned independently and in full, so duplicate rows get the same spans and no shuffle occurs.
    Null or empty text has no spans, and empty input returns no rows. An existing ``secrets`` column is
    overwritten; all other columns are preserved.
    """
    fields = {
        "start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
        "score": pa.float64(),
        "target": pa.string(),
    }

    @F.arrow_udf(
        "array<struct<start: long, end: long, kind: string, score: double, target: string>>"
    )
    def scan_udf(texts: pa.Array) -> pa.Array:
        prefilter_hits = pc.match_substring_regex(texts, _SCAN_PREFILTER).to_pylist()
        spans = [
            scan_text(text.as_py(), min_score) if hit else []
            for text, hit in zip(texts, prefilter_hits)
        ]
        return pa.array(spans, pa.list_(pa.struct(fields)))

    return documents.withColumn("secrets", scan_udf(text_or_empty(text_column)))
