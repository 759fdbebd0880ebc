"""Train the secret tagger on labelled texts or on a weakly labelled corpus."""

import random
import re
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from farehouse.llm import crf
from farehouse.llm.arrays import to_binary_array, from_binary_array
from farehouse.llm.samples import bounded_sample
from farehouse.llm.secret_features import (
    ACTIVE_FEATURES,
    DIGIT,
    FEATURE_COUNT,
    tokenize,
)
from farehouse.llm.secret_scan import (
    SPANS_TYPE,
    TAGGED,
    Span,
    find_pattern_spans,
    spans_to_arrow,
)
from farehouse.llm.tasks import apply_text_kernel, sanitized_text, ship_package
from farehouse.session import checkpoint_dataframe

# Templates for synthetic credentials and hard negatives. "{hex 32}" expands to 32 random
# characters from that alphabet, and angle brackets delimit the secret.
_SECRET_TEMPLATES = (
    "Authorization: Bearer <{mixed 32}>",
    "Authorization: Basic <{base64 28}>",
    "auth: <{mixed 20}>",
    "credentials: <{base64 40}>",
    'private_key = "<{base64 44}>"',
    "access_key=<{mixed 24}>",
    '"session_key": "<{lower 26}>"',
    "pwd=<{mixed 12}>",
    "pass: <{lower 14}>",
    "password is <{mixed 14}>",
    "postgres://admin:<{mixed 16}>@db.example.com",
    "<ghp_{mixed 36}>",
    "<sk_live_{mixed 24}>",
    "<xoxb-{digits 11}-{mixed 24}>",
    "<eyJ{mixed 17}.eyJ{mixed 40}.{mixed 43}>",
    "<{mixed 40}>",
)
_NON_SECRET_TEMPLATES = (
    "{hex 8}-{hex 4}-{hex 4}-{hex 4}-{hex 12}",
    "commit {hex 7}",
    "version={digits 1}.{digits 2}.{digits 1}",
    "20{digits 2}-03-14T09:26:53Z",
    "order #{digits 10}",
    "timeout_seconds = {digits 3}",
    "https://example.com/articles/{digits 6}/index.html",
    "user{digits 3}@example.org",
    "IMG_{digits 8}.jpg",
    "XMLHttpRequest getElementById",
    "AbstractConnectionFactory toBase64String",
    "x86_64 sha256 utf8mb4",
    "the password is wrong",
    "key: value",
)
_ALPHABETS = {
    "digits": string.digits,
    "hex": string.digits + "abcdef",
    "lower": string.digits + string.ascii_lowercase,
    "mixed": string.digits + string.ascii_letters,
    "base64": string.digits + string.ascii_letters + "+/",
}

_TOKENS_PER_SEQUENCE = 12
_SEQUENCES_PER_KIND = 3


def build_weakly_labelled_examples(
    docs: DataFrame, max_texts: int = 3_000
) -> DataFrame:
    """Build labelled examples (``text``, ``secrets``) from up to ``max_texts`` distinct texts.

    Matches of the fixed patterns are labelled as secrets. To help the model generalize beyond
    them, each text also gets one labelled synthetic credential and one hard negative.
    """

    def label_texts(texts: pa.Array) -> pa.Array:
        augmented_texts, injected_spans = zip(
            *map(_inject_synthetic_secret, texts.to_pylist())
        )
        texts = pa.array(augmented_texts, pa.string())
        secrets = spans_to_arrow(
            [
                [*matches, span]
                for matches, span in zip(find_pattern_spans(texts), injected_spans)
            ]
        )
        return pa.record_batch({"text": texts, "secrets": secrets}).to_struct_array()

    schema = f"struct<text: string, secrets: {SPANS_TYPE}>"
    example_col = apply_text_kernel(docs.sparkSession, label_texts, schema).alias(
        "example"
    )
    sample_df = bounded_sample(docs.select("text"), max_texts)
    return checkpoint_dataframe(sample_df.select(example_col).select("example.*"))


def fit_tagger(examples: DataFrame, max_texts: int = 3_000) -> crf.LinearChainCRF:
    """Fit a CRF on up to ``max_texts`` rows of ``text`` and ``secrets`` (start/end spans).

    Executors extract at most eight short token sequences per text, around its secrets and around
    likely false positives. Only these sequences are collected to the driver. Null texts and null
    lists are treated as empty. A tagger fitted on no examples detects nothing.
    """
    ship_package(examples.sparkSession)

    @arrow_udf("binary")
    def extract_sequences(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        return to_binary_array(
            list(
                map(_extract_training_sequences, texts.to_pylist(), secrets.to_pylist())
            )
        )

    sample_df = bounded_sample(
        examples.select("text", "secrets"), max_texts
    ).repartition("text")
    sequence_table = sample_df.select(
        extract_sequences(sanitized_text(), "secrets").alias("chains")
    ).toArrow()
    sequences = from_binary_array(
        sequence_table.sort_by("chains")[0],
        "<u4",
        _TOKENS_PER_SEQUENCE,
        ACTIVE_FEATURES + 1,
    )
    return crf.fit_crf(
        sequences[..., 1:].transpose(2, 0, 1), sequences[..., 0], FEATURE_COUNT
    )


def _inject_synthetic_secret(text: str) -> tuple[str, Span]:
    """Deterministically insert a hard negative and then a credential at word boundaries."""
    rng = random.Random(text)

    def render_random_template(templates: tuple[str, ...]) -> str:
        return re.sub(
            r"\{(\w+) (\d+)\}",
            lambda match: "".join(rng.choices(_ALPHABETS[match[1]], k=int(match[2]))),
            rng.choice(templates),
        )

    def split_at_random_word(content: str) -> tuple[str, str]:
        offset = content.find(" ", rng.randint(0, len(content))) + 1
        return content[:offset], rng.choice(" \n") + content[offset:]

    head, tail = split_at_random_word(
        render_random_template(_NON_SECRET_TEMPLATES).join(split_at_random_word(text))
    )
    prefix, secret, suffix = re.split("[<>]", render_random_template(_SECRET_TEMPLATES))
    start = len(head + prefix)
    return head + prefix + secret + suffix + tail, Span(
        TAGGED, start, start + len(secret), start
    )


def _extract_training_sequences(text: str, secrets: list[dict] | None) -> np.ndarray:
    """Return fixed-length token sequences, encoding each token as its tag and then its features."""
    tokens = tokenize([text])
    tags = np.full(len(tokens.rows), crf.OUTSIDE, np.uint32)
    secret_ranges = [
        (span.get("value_start", span["start"]), span["end"]) for span in secrets or []
    ]
    for start, end in sorted(secret_ranges, reverse=True):
        token_start = tokens.ends.searchsorted(start, "right")
        token_stop = tokens.starts.searchsorted(end)
        tags[token_start:token_stop] = crf.INSIDE
        tags[token_start:token_stop][:1] = crf.BEGIN

    negatives = np.flatnonzero(tags == crf.OUTSIDE)
    negatives = np.random.default_rng(len(text)).permutation(negatives)
    anchors = np.concatenate(
        [
            np.flatnonzero(tags == crf.BEGIN)[:_SEQUENCES_PER_KIND],
            negatives[tokens.classes[negatives] & DIGIT > 0][:_SEQUENCES_PER_KIND],
            negatives[
                np.argsort((tokens.ends - tokens.starts)[negatives], kind="stable")[-1:]
            ],
            negatives[:1],
        ]
    )
    # Pad both ends with OUTSIDE tokens that have a dedicated padding feature.
    padded = np.pad(
        np.column_stack([tags, tokens.features.T]),
        [(_TOKENS_PER_SEQUENCE,) * 2, (0, 0)],
    )
    return padded[
        anchors[:, None]
        + np.arange(_TOKENS_PER_SEQUENCE)
        + 2 * _TOKENS_PER_SEQUENCE // 3
    ]
