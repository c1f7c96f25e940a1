"""Classify document quality with fixed base rules and a learned decision list, in Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from zonecast.llm.batches import text_or_empty
from zonecast.llm.decision_lists import DecisionList, learn_decision_list

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Each ratio's numerator and denominator.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
}
STATISTIC_COLUMNS = ("n_words", *_RATIOS)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inlining would recompute it per array element."""
    return transform(array(value), body)[0]


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by repeated windows, given all windows sorted by their words."""

    def start_if_repeated(window: Column, i: Column) -> Column:
        prev_words, next_words = (
            get(windows, i + offset)["words"] for offset in (-1, 1)
        )
        return when(
            (window["words"] == prev_words) | (window["words"] == next_words),
            window["start"],
        )

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda total, count: total + count)

    return _let(
        sort_array(array_compact(transform(windows, start_if_repeated))),
        count_covered_words,
    )


def _count_repeat_words(words: Column) -> Column:
    """Count the words in repeated windows.

    Most texts have no repeats, so compare hashes first and run the exact comparison only when
    there are duplicate hashes.
    """
    n_windows = size(words) - REPEAT_WINDOW + 1
    starts = sequence(lit(1), n_windows)

    def hash_windows(word_hashes: Column) -> Column:
        return transform(
            starts, lambda start: xxhash64(F.slice(word_hashes, start, REPEAT_WINDOW))
        )

    def build_window(start: Column) -> Column:
        window_text = concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
        return struct(window_text.alias("words"), start.alias("start"))

    window_hashes = _let(transform(words, lambda word: xxhash64(word)), hash_windows)
    return (
        when(n_windows < 2, 0)
        .when(size(array_distinct(window_hashes)) == n_windows, 0)
        .otherwise(
            _let(
                sort_array(transform(starts, build_window)),
                _count_words_in_repeated_windows,
            )
        )
    )


def _counts(text: Column, words: Column, lines: Column) -> Column:
    def count_matching_chars(pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, f"{pattern}+", ""))

    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_matching_chars(_SYMBOL_PATTERN),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeat_words(words),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_capitals": count_matching_chars(r"\p{Lu}"),
        "n_non_letters": count_matching_chars(r"[^\p{L}\p{M}\s]"),
    }
    return struct(*(count.cast("bigint").alias(name) for name, count in counts.items()))


def _build_statistics_struct(counts: Column) -> Column:
    ratios = (
        (counts[numerator] / greatest(counts[denominator], lit(1))).alias(name)
        for name, (numerator, denominator) in _RATIOS.items()
    )
    return struct(*(counts[name].alias(name) for name in COUNT_COLUMNS), *ratios)


def compute_text_statistics(docs_df: DataFrame) -> DataFrame:
    """Return `doc_id`, `COUNT_COLUMNS` and `STATISTIC_COLUMNS` for each document's full text.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts
    words in any eight-word window that occurs more than once. All statistics are 0 for a null or
    empty text. Other input columns are ignored.
    """
    text = text_or_empty()
    all_words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    counts = _let(
        all_words,
        lambda words: _let(non_blank_lines, lambda lines: _counts(text, words, lines)),
    )
    return docs_df.select(
        "doc_id", inline(transform(array(counts), _build_statistics_struct))
    )


def fails_base_rules() -> Column:
    """Return a predicate for documents that are too short or repetitive, regardless of learned rules."""
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def learn_quality_rules(stats_df: DataFrame, labels_df: DataFrame) -> DecisionList:
    """Learn rules from all labels to reject documents with `quality` 0 that pass the base rules.

    Null labels and null ids are ignored. If an id has multiple labels, the minimum is used.
    """
    min_labels_df = labels_df.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    training_df = stats_df.filter(~fails_base_rules()).join(min_labels_df, "doc_id")
    return learn_decision_list(
        training_df, STATISTIC_COLUMNS, is_bad=col("quality") == 0
    )


def apply_quality_rules(stats_df: DataFrame, rules: DecisionList) -> DataFrame:
    """Add `base_failed`, `kept`, and the first learned `rule` that rejects the document, if any."""
    base_failed = fails_base_rules()
    rule = rules.first_match()
    result_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & rule.isNull(),
        "rule": rule,
    }
    return stats_df.withColumns(result_columns)
