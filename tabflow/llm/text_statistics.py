"""Per-document counts and ratios for text quality filtering, built as column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    zeroifnull,
)

from tabflow.llm.columns import WORD, let, null_to_empty, extract_words

# A word counts as repeated if it belongs to an n-gram of this length that occurs more than once.
REPEAT_WINDOW = 3

# Regex character class for each character count column.
_CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
    "n_punctuation": r"[.,;:!?]",
}
COUNTS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *_CHARACTER_CLASSES,
)

# Each ratio's numerator and denominator.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}


def with_statistics(df: DataFrame) -> DataFrame:
    """Add the ``COUNTS`` and ``RATIOS`` columns for ``text``. All are 0 for null or empty text."""
    text = null_to_empty("text")
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    counts = let(
        extract_words(text),
        lambda words: let(
            nonblank_lines, lambda lines: _compute_counts(text, words, lines)
        ),
    )
    # Use a generator so Spark does not recompute the counts for a downstream filter.
    with_counts = df.select("*", inline(array(counts)))
    ratios = {
        name: zeroifnull(try_divide(*operands)) for name, operands in RATIOS.items()
    }
    return with_counts.withColumns(ratios)


def _compute_counts(text: Column, words: Column, lines: Column) -> Column:
    counts = {
        "n_words": size(words),
        "word_chars": F.length(array_join(words, "")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(_repeated_window_starts(words), _count_covered_words),
        **{
            name: regexp_count(text, lit(chars))
            for name, chars in _CHARACTER_CLASSES.items()
        },
    }
    return struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def _repeated_window_starts(words: Column) -> Column:
    """Return the sorted start indices of repeated word windows.

    Each window is suffixed with its start index, then sorted so that duplicates are adjacent.
    """

    def encode_window(_: Column, start: Column) -> Column:
        window = [words[start + step] for step in range(REPEAT_WINDOW)]
        return concat_ws(" ", *window, start.cast("string"))

    def find_duplicates(entries: Column) -> Column:
        return let(
            transform(
                entries, lambda entry: substring_index(entry, " ", REPEAT_WINDOW)
            ),
            lambda windows: F.filter(
                entries,
                lambda _, i: windows[i].isin(get(windows, i - 1), get(windows, i + 1)),
            ),
        )

    first_words = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))
    repeated = let(sort_array(transform(first_words, encode_window)), find_duplicates)
    starts = transform(
        repeated, lambda entry: substring_index(entry, " ", -1).cast("int")
    )
    return sort_array(starts)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by windows at the sorted ``starts``, counting overlaps once."""
    lengths = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW))
    )
    return aggregate(lengths, lit(0), lambda acc, length: acc + length)
