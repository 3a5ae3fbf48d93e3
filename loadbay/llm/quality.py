"""Line-level quality filtering: check each line, remove failing lines, and reject documents that lose too much text.

All logic is expressed as per-document column expressions, so there is no shuffle and no skew.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    explode,
    get,
    least,
    lit,
    lower,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from loadbay.llm.columns import (
    WHITE_SPACE,
    let,
    total,
    unique_column_name,
    text_or_empty,
    with_text,
    split_words,
)

# Phrases typical of legal footers, consent banners and other page boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
    "we use cookies",
)

# Link labels that count as navigation when they make up a whole line.
NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "sign up",
    "skip to content",
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")

_SYMBOL = "[#*$%&|<>]"
_NOISE = "[#*$%&|<>!]"
_MENU_SEPARATOR = "[|»·•]"
# Sentence terminators: first those that need whitespace or end of line after them, then Asian and African ones.
_SENTENCE_END = (
    rf"[.!?…][\"'”’»)\]]*+(?![^{WHITE_SPACE}])|(?=[^\x00-\xFF])[。！？؟۔।॥։።។။།]"
)
# Thai and Lao have no sentence terminator, so a long run of their letters counts as a sentence.
_UNPUNCTUATED_SENTENCE = r"[\u0E00-\u0EFF]{20}"


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. Ratios are integer percentages so that every comparison is exact."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 40
    max_noise_percent: int = 12
    max_menu_item_chars: int = 30
    max_boilerplate_chars: int = 200
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality statistics, ``clean_text`` and a ``kept`` flag to each document.

    The base statistics describe the original text: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``. ``base_failed`` flags text that is too short or too repetitive.
    ``n_<rule>_lines`` counts the lines removed by each rule, and ``lost_chars`` counts their characters.
    A document is kept unless it fails the base checks or loses more than ``max_lost_percent`` of its text.

    Blank lines are preserved, so a document with no failing lines is unchanged. Null or empty text has
    no words and is rejected. Rows are evaluated independently, so ids and duplicate rows don't affect
    the result. Each document is processed by a single task, however long it is.
    """
    stats_col = unique_column_name(docs, "found")
    stats = let(text_or_empty(), lambda text: _compute_text_stats(text, rules))
    # Using a generator (explode) stops Catalyst from recomputing the struct for each of its fields.
    stats_df = docs.withColumn(stats_col, explode(array(stats)))
    field_names = stats_df.schema[stats_col].dataType.names
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    exceeds_max_loss = 100 * col("lost_chars") > rules.max_lost_percent * F.length(
        text_or_empty()
    ).cast("long")
    return (
        stats_df.withColumns({name: col(stats_col)[name] for name in field_names})
        .withColumns(
            {"base_failed": base_failed, "kept": ~base_failed & ~exceeds_max_loss}
        )
        .drop(stats_col)
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the documents that pass :func:`evaluate_quality`, with failing lines removed and the same columns."""
    passed_df = evaluate_quality(
        docs.select(struct("*").alias("document"), "text"), rules
    ).where("kept")
    clean_text_col = unique_column_name(docs, "cleaned")
    cleaned_df = passed_df.select("document.*", col("clean_text").alias(clean_text_col))
    return with_text(cleaned_df, col(clean_text_col)).drop(clean_text_col)


def first_failed_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first rule in ``LINE_RULES`` that the line fails, or null if it passes them all.

    * navigation: a standalone link label, or short items delimited by two or more menu separators
      (``>`` only counts as a separator in lines that contain no sentence);
    * boilerplate: a short line that contains a boilerplate phrase;
    * punctuation: the line has no sentence terminator, or its symbol ratio is too high.
    """
    length = F.length(line).cast("long")
    is_prose = line.rlike(_SENTENCE_END) | line.rlike(_UNPUNCTUATED_SENTENCE)
    arrow_count = when(
        line.contains(">") & ~is_prose, regexp_count(line, lit(">"))
    ).otherwise(0)
    is_menu = let(
        (regexp_count(line, lit(_MENU_SEPARATOR)) + arrow_count).cast("long"),
        lambda separator_count: (separator_count >= 2)
        & (length <= separator_count * rules.max_menu_item_chars),
    )
    is_label = line.rlike(
        rf"(?iU)^\W*+{_alternation_pattern(rules.navigation_labels)}\W*+$"
    )
    is_boilerplate = (length <= rules.max_boilerplate_chars) & lower(line).rlike(
        _alternation_pattern([phrase.lower() for phrase in rules.boilerplate_phrases])
    )
    is_noisy = (
        100 * regexp_count(line, lit(_NOISE)).cast("long")
        > rules.max_noise_percent * length
    )
    return (
        when(~_has_word(line), lit(None))
        .when(is_label | is_menu, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(~is_prose | is_noisy, "punctuation")
    )


def _compute_text_stats(text: Column, rules: QualityRules) -> Column:
    def build_stats(words: Column, lines: Column, failures: Column) -> Column:
        removed_lines = F.filter(lines, lambda _, i: failures[i].isNotNull())
        counts = {
            "n_words": size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_dup_lines": let(
                F.filter(lines, _has_word),
                lambda ls: size(ls) - size(array_distinct(ls)),
            ),
            "n_repeat_words": _count_repeated_words(words),
            **{
                f"n_{rule}_lines": _count_occurrences(failures, rule)
                for rule in LINE_RULES
            },
            "lost_chars": total(transform(removed_lines, lambda line: F.length(line))),
        }
        clean_text = concat_ws("\n", F.filter(lines, lambda _, i: failures[i].isNull()))
        return struct(
            *(n.cast("long").alias(name) for name, n in counts.items()),
            clean_text.alias("clean_text"),
        )

    def evaluate_lines(lines: Column) -> Column:
        failures = transform(lines, lambda line: first_failed_rule(line, rules))
        return let(
            failures,
            lambda failures: let(
                split_words(text), lambda words: build_stats(words, lines, failures)
            ),
        )

    return let(split(text, "\n"), evaluate_lines)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a word trigram that occurs more than once.

    Sorting integers is far cheaper than sorting strings, so each trigram is first packed into a long (hash in
    the high bits, position in the low bits). Only trigrams with matching hashes are then compared as strings.
    """
    position_bits = 30

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def pack_trigram(start: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(start)), position_bits).bitwiseOR(start)

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << position_bits) - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("window"), start.alias("start")
        )

    def find_duplicates(items: Column, key) -> Column:
        def is_duplicate(ordered: Column, item: Column, i: Column) -> Column:
            return (key(get(ordered, i - 1)) == key(item)) | (
                key(get(ordered, i + 1)) == key(item)
            )

        return let(
            sort_array(items),
            lambda ordered: F.filter(ordered, lambda x, i: is_duplicate(ordered, x, i)),
        )

    packed_trigrams = transform(sequence(lit(0), size(words) - 3), pack_trigram)
    candidates = find_duplicates(
        packed_trigrams, lambda packed: shiftright(packed, position_bits)
    )
    duplicates = find_duplicates(
        transform(candidates, unpack_trigram), lambda item: item["window"]
    )
    covered_word_count = let(
        sort_array(duplicates["start"]),
        lambda starts: total(
            transform(starts, lambda s, i: least(get(starts, i + 1) - s, lit(3)))
        ),
    )
    return when(size(words) > 3, covered_word_count).otherwise(0)


def _has_word(line: Column) -> Column:
    return line.rlike(f"[^{WHITE_SPACE}]")


def _count_occurrences(values: Column, target: str) -> Column:
    return size(F.filter(values, lambda value: value == target))


def _alternation_pattern(phrases) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"
