"""Synthetic text corpora for the tests."""

from pyspark.sql.functions import lit

from tabflow.sources.tables import create_local_table

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = [
    *"digest spans pieces copies first_id identity leads known verdict draw block".split(),
    *"source_key visits whole quota tokens word_length _aside_0 _out_0 a.b".split(),
]


def make_documents(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame from the rows, with at most three partitions."""
    return create_local_table(spark, rows, schema).coalesce(3)


def with_colliding_columns(df, *extra_columns):
    """Add columns that collide with internal column names. Each holds its own name as its value."""
    return df.withColumns(
        {name: lit(name) for name in [*COLLIDING_COLUMNS, *extra_columns]}
    )


def assert_colliding_columns_unchanged(rows):
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def random_words(rng, length, vocabulary=5_000):
    """Generate a list of random words."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def mutate_words(rng, words, num_edits):
    """Return a copy of ``words`` with ``num_edits`` random substitutions."""
    mutated = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        mutated[index] = f"x{rng.randrange(10**6)}"
    return mutated


def make_overlapping_texts(rng, count):
    """Generate texts that combine slices of shared passages, random words and repeating sequences."""
    passages = [
        random_words(rng, 40),
        random_words(rng, 40, vocabulary=3),
        ["é😀", "ゼ"] * 20,
        ["a"] * 40,
    ]
    texts = []
    for _ in range(count):
        words = []
        for _ in range(rng.randint(1, 4)):
            start = rng.randrange(30)
            words += rng.choice(passages)[start : start + rng.randint(2, 25)]
            words += random_words(rng, rng.randint(0, 8))
        texts.append("".join(word + rng.choice("      \n\t") for word in words))
    return texts + rng.choices(texts, k=count // 10)
