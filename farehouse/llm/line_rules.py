"""Line-first cleaning: remove the lines that aren't prose, then judge what a document has lost.

Everything is a built-in expression on one row, so there is no shuffle and no Python in any task.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from farehouse.llm.columns import WORD_PATTERN, with_struct_fields, extract_words

RULES = ("navigation", "boilerplate", "punctuation")

_SYMBOL = r"[#*$%&|<>]"
_NOISE = r"[!#$%&*<=>^_{|}~]"
_MENU_SEPARATOR = r"[|»›•·]"
_SENTENCE_END = r"[.!?…:。！？](?<![.!?…:](?=[\p{L}\p{N}]))"
_WINDOW = 3


@dataclass(frozen=True)
class LineRules:
    """The limits for lines and for documents. Phrases are only looked for in short lines."""

    navigation_phrases: tuple[str, ...] = (
        "back to top",
        "click here",
        "log in",
        "next page",
        "previous page",
        "read more",
        "share this",
        "sign in",
        "sign up",
        "skip to content",
    )
    boilerplate_phrases: tuple[str, ...] = (
        "all rights reserved",
        "cookie policy",
        "enable javascript",
        "licensed under",
        "lorem ipsum",
        "our newsletter",
        "privacy policy",
        "released under",
        "terms of service",
        "terms of use",
        "use cookies",
        "uses cookies",
    )
    short_line_chars: int = 160
    max_menu_item_chars: int = 40
    max_noise_share: float = 0.1
    max_lost_share: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Remove each whole text's failing lines, and decide whether to keep the document.

    A line fails on the first of these that applies. Lines without a word always stay.

    - ``navigation``: it is a menu of short items, or begins with a navigation phrase.
    - ``boilerplate``: it has a boilerplate phrase.
    - ``punctuation``: no sentence ends in its second half, or it is strewn with symbols.

    Adds ``clean_text``, a count such as ``n_navigation_lines`` for each rule, and the share of
    characters lost, ``lost_share``. The original text gives ``n_words``, their ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words`` (words in a run of three that occurs more than once). ``base_failed`` says
    that it has too few words or too many repeated ones, and ``kept`` that it neither failed so nor
    lost too much.

    A null text counts as empty: all counts are 0, and it is not kept. Only ``text`` is read, so
    repeated rows agree. Other columns pass through, null or not, unless an added column replaces
    them. No rows give no rows.
    """
    text = coalesce("text", lit(""))
    judged = transform(
        split(text, "\n"),
        lambda line: struct(
            line.alias("line"), _first_failed_rule(line, rules).alias("rule")
        ),
    )
    cleaned = with_struct_fields(docs, _evaluate_once(judged, _summarise_lines))
    counted = with_struct_fields(
        cleaned, _evaluate_once(extract_words(text), _summarise_words)
    )
    words = col("n_words")
    repeats = col("n_repeat_words")
    failed = (words < rules.min_words) | (
        100 * repeats > rules.max_repeat_percent * words
    )
    return counted.withColumns(
        {
            "n_symbols": regexp_count(text, lit(_SYMBOL)).cast("long"),
            "base_failed": failed,
            "kept": ~failed & (col("lost_share") <= rules.max_lost_share),
        }
    )


def _first_failed_rule(line: Column, rules: LineRules) -> Column:
    """The name of the first rule that a line fails, or null."""
    length = F.length(line)

    def has_phrase(opening: str, phrases: tuple[str, ...]) -> Column:
        any_phrase = "|".join(rf"\Q{phrase}\E" for phrase in phrases) or "(?!)"
        return (length <= rules.short_line_chars) & line.rlike(
            rf"(?iU){opening}(?:{any_phrase})\b"
        )

    def is_dense(pattern: str, least: int, share: float) -> Column:
        return regexp_count(line, lit(pattern)) >= greatest(lit(least), length * share)

    is_menu = is_dense(_MENU_SEPARATOR, 2, 1 / rules.max_menu_item_chars)
    unfinished = ~substr(line, (length / 2).cast("int") + 1).rlike(_SENTENCE_END)
    return (
        when(~line.rlike(WORD_PATTERN), None)
        .when(is_menu | has_phrase(r"^\W*", rules.navigation_phrases), "navigation")
        .when(has_phrase(r"\b", rules.boilerplate_phrases), "boilerplate")
        .when(unfinished | is_dense(_NOISE, 3, rules.max_noise_share), "punctuation")
    )


def _summarise_lines(judged: Column) -> Column:
    def lines_failing(rule: str | None) -> Column:
        return F.filter(judged, lambda entry: entry["rule"].eqNullSafe(lit(rule)))[
            "line"
        ]

    worded = F.filter(judged["line"], lambda line: line.rlike(WORD_PATTERN))
    repeated = _evaluate_once(
        worded, lambda lines: size(lines) - size(array_distinct(lines))
    )
    failing = F.filter(judged, lambda entry: entry["rule"].isNotNull())["line"]
    lost, total = (
        F.length(concat_ws("", lines)) for lines in (failing, judged["line"])
    )
    return struct(
        concat_ws("\n", lines_failing(None)).alias("clean_text"),
        *[
            size(lines_failing(rule)).cast("long").alias(f"n_{rule}_lines")
            for rule in RULES
        ],
        (lost / greatest(total, lit(1))).alias("lost_share"),
        repeated.cast("long").alias("n_dup_lines"),
    )


def _summarise_words(words: Column) -> Column:
    return struct(
        size(words).cast("long").alias("n_words"),
        F.length(concat_ws("", words)).cast("long").alias("word_chars"),
        _count_repeated_words(words).cast("long").alias("n_repeat_words"),
    )


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice or more, in time that grows as n log n.

    Each window becomes one number, its hash and then its start, since numbers sort fastest. Only
    windows that share a hash are then compared by their words.
    """

    def window(start: Column) -> list[Column]:
        return [get(words, start + step) for step in range(_WINDOW)]

    def spelled(number: Column) -> Column:
        start = number.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    numbers = transform(
        sequence(lit(0), size(words) - _WINDOW),
        lambda start: shiftleft(xxhash64(*window(start)), 32).bitwiseOR(start),
    )
    suspects = _find_duplicate_entries(numbers, lambda number: shiftright(number, 32))
    starts = _find_duplicate_entries(
        transform(suspects, spelled), lambda entry: entry["words"]
    )["start"]
    covered = flatten(
        transform(starts, lambda start: sequence(start, start + _WINDOW - 1))
    )
    return when(size(words) > _WINDOW, size(array_distinct(covered))).otherwise(0)


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """The entries whose key another entry has too. The key must lead their sort order."""

    def beside_a_twin(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            before, after = (key(get(ordered, at + step)) for step in (-1, 1))
            return (key(entry) == before) | (key(entry) == after)

        return F.filter(ordered, has_twin)

    return _evaluate_once(sort_array(entries), beside_a_twin)


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once even if a loop over an array refers to it."""
    return transform(array(value), use)[0]
