"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    sha2,
    size,
    unhex,
)

# ASCII whitespace, for use in a regex character class. Any other character is part of a word.
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def extract_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in the text."""
    return size(extract_words(text)).cast("long")


def text_digest(text: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest for use as a join key. Null is hashed as an empty string."""
    return unhex(sha2(null_to_empty(text), 256))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def concat_bytes(chunks: Column) -> Column:
    """Concatenate an array of binary values in linear time. The string cast preserves the bytes."""
    return array_join(chunks.cast("array<string>"), "").cast("binary")


def alias_passthrough_columns(df: DataFrame, *input_cols: str) -> DataFrame:
    """Alias all columns except ``input_cols`` by position to avoid intermediate name collisions."""
    return df.toDF(
        *[
            n if n in input_cols else _passthrough_alias(i)
            for i, n in enumerate(df.columns)
        ]
    )


def restore_passthrough_columns(
    aliased_df: DataFrame, original_df: DataFrame, **new_cols: Column
) -> DataFrame:
    """Undo ``alias_passthrough_columns`` and add ``new_cols``, replacing same-named columns."""
    available_cols = set(aliased_df.columns)
    output_cols = {}
    for position, name in enumerate(original_df.columns):
        source_col = (
            _passthrough_alias(position)
            if _passthrough_alias(position) in available_cols
            else name
        )
        output_cols[name.lower() if name.lower() in new_cols else source_col] = (
            name,
            col(source_col),
        )
    output_cols |= {name: (name, value) for name, value in new_cols.items()}
    names, values = zip(*output_cols.values())
    # Rename last: inside a lambda, an alias from the same select shadows an input column.
    return aliased_df.select(
        *[v.alias(f"_out_{i}") for i, v in enumerate(values)]
    ).toDF(*names)


def _passthrough_alias(position: int) -> str:
    return f"_aside_{position}"
