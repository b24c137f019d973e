"""Schema definitions and required-column validation."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


@dataclass(frozen=True)
class Field:
    """A column's name, Spark SQL type and optional CSV header override."""

    name: str
    type: str
    header: str | None = None

    @property
    def heading(self) -> str:
        """The name used in CSV headers, defaulting to the column name."""
        return self.header or self.name


Layout = Sequence[Field]


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, missing: Sequence[str]):
        super().__init__(f"{source} lacks required columns: {', '.join(missing)}")
        self.missing = list(missing)


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the required columns missing from ``df`` (case-sensitive) without reading data."""
    existing_columns = set(df.columns)
    return [name for name in dict.fromkeys(required) if name not in existing_columns]


def require_columns(
    df: DataFrame, required: Iterable[str], source: str = "The input"
) -> None:
    """Raise ``MissingColumnsError`` if ``df`` is missing any required column."""
    if missing := missing_columns(df, required):
        raise MissingColumnsError(source, missing)


def to_ddl(schema: Layout) -> str:
    """Convert the schema to a DDL string."""
    return ", ".join(f"{quote_identifier(field.name)} {field.type}" for field in schema)


def verbatim(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col(quote_identifier(name))


def quote_identifier(name: str) -> str:
    """Quote a name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
