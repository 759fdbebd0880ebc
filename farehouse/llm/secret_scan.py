"""Detect credentials in text using regex patterns and a conditional random field (CRF).

The patterns match three well-known formats. The CRF tagger assigns each token a BIO (begin, inside,
outside) tag, so it can also detect formats that no pattern covers. See ``secret_training`` for how
the tagger is trained.
"""

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, struct

from farehouse.llm import crf
from farehouse.llm.arrays import is_run_start
from farehouse.llm.columns import with_struct_fields
from farehouse.llm.secret_features import tokenize
from farehouse.llm.tasks import apply_text_kernel

# Maps each kind of secret to a regex that captures its value, and the value's minimum length.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
TAGGED = "tagged"

SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, value_start: bigint>>"
)

_MIN_TAGGED_LENGTH = 10
_SLICE_BYTES = 2**18


class Span(NamedTuple):
    """A secret's code point range ``[start, end)``. Its key name, if any, precedes ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int


def find_secrets(docs: DataFrame, tagger: crf.LinearChainCRF) -> DataFrame:
    """Add ``secrets``: the spans in each full text, sorted by start and then kind. Does not shuffle.

    Each pattern yields its leftmost non-overlapping matches, excluding those below its minimum
    length. Spans of different kinds may overlap. The tagger adds spans of kind ``tagged`` that are
    at least ten characters long and not contained in a pattern match.

    A null or empty text has no spans. Only ``text`` is read, so duplicate rows get the same result.
    Other columns pass through unchanged unless ``secrets`` overwrites one. Empty input produces
    empty output.
    """
    spans = _scan(
        docs, tagger, lambda _, spans_by_row: spans_to_arrow(spans_by_row), SPANS_TYPE
    )
    return with_struct_fields(docs, struct(spans.alias("secrets")))


def redact_secrets(
    docs: DataFrame, tagger: crf.LinearChainCRF, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret value detected by ``find_secrets`` with ``mask``, preserving its key name.

    Overlapping or adjacent secrets are merged into one mask. No rows are dropped, and a null text
    stays null. Other columns pass through unchanged.
    """

    def redact_batch(texts: pa.Array, spans_by_row: list[list[Span]]) -> pa.Array:
        pairs = zip(texts, spans_by_row)
        redacted = [
            _mask_spans(text.as_py(), spans, mask) if spans else None
            for text, spans in pairs
        ]
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        "text", coalesce(_scan(docs, tagger, redact_batch, "string"), "text")
    )


def find_pattern_spans(texts: pa.Array) -> list[list[Span]]:
    """Return the regex match spans for each text, grouped by kind."""
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in PATTERNS.items():
        # Prefilter rows with Arrow's regex engine, which is much faster but can't locate all matches.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
            spans_by_row[row] += [
                Span(kind, *m.span(), m.start(1))
                for m in matches
                if len(m[1]) >= min_length
            ]
    return spans_by_row


def find_tagged_spans(texts: pa.Array, tagger: crf.LinearChainCRF) -> list[list[Span]]:
    """Return the spans in each text that Viterbi decoding tags as secrets."""
    tokens = tokenize(texts.to_pylist())
    is_first = is_run_start(tokens.rows)
    tags = crf.viterbi(tagger.emissions(tokens.features), tagger.transitions, is_first)
    is_secret = tags != crf.OUTSIDE
    is_continuation = (tags == crf.INSIDE) & np.roll(is_secret, 1) & ~is_first
    is_start = is_secret & ~is_continuation
    is_end = is_secret & ~np.roll(is_continuation, -1)

    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    spans = np.column_stack(
        [tokens.rows[is_start], tokens.starts[is_start], tokens.ends[is_end]]
    )
    for row, start, end in spans.tolist():
        if end - start >= _MIN_TAGGED_LENGTH:
            spans_by_row[row].append(Span(TAGGED, start, end, start))
    return spans_by_row


def spans_to_arrow(spans_by_row: list[list[Span]]) -> pa.Array:
    """Convert per-row spans to an Arrow array matching ``SPANS_TYPE``."""
    fields = [
        (name, pa.string() if name == "kind" else pa.int64()) for name in Span._fields
    ]
    return pa.array(spans_by_row, pa.list_(pa.struct(fields)))


def _scan(
    docs: DataFrame,
    tagger: crf.LinearChainCRF,
    build_result: Callable[[pa.Array, list[list[Span]]], pa.Array],
    result_type: str,
) -> Column:
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = map(
            _combine_spans,
            find_pattern_spans(texts),
            find_tagged_spans(texts, broadcast_tagger.value),
        )
        return build_result(texts, list(spans_by_row))

    return apply_text_kernel(docs.sparkSession, scan_batch, result_type, _SLICE_BYTES)


def _combine_spans(matches: list[Span], tagged: list[Span]) -> list[Span]:
    spans, max_end = [], 0
    for span in sorted(matches + tagged, key=lambda span: span.start):
        if span.kind != TAGGED or span.end > max_end:
            spans.append(span)
        max_end = max(max_end, span.end)
    return spans


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start > cursor or not parts:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
