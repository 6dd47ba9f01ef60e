"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Regex character classes, without brackets: ASCII whitespace and non-alphanumeric ASCII.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

JOIN_KEY = ["key_id", "key_hash"]
_NULL_ID_SENTINEL = (1 << 63) - 1


class PassthroughFrame:
    """A DataFrame wrapper that passes input columns through an operator under internal aliases.

    ``df`` holds the aliased columns, plus a copy of the column named by each keyword argument.
    Operators can then add intermediate columns without colliding with the input's column names.
    """

    def __init__(self, input_df: DataFrame, **inputs: str):
        self._names = {f"_carried{i}": name for i, name in enumerate(input_df.columns)}
        input_cols = (
            F.col(self._slot(name)).alias(alias) for alias, name in inputs.items()
        )
        self.df = input_df.toDF(*self._names).select("*", *input_cols)

    def restore(self, df: DataFrame, *result_cols: str) -> DataFrame:
        """Select the original columns, then ``result_cols``, which replace any of the same name."""
        result_names = {name.lower() for name in result_cols}
        original_cols = (
            F.col(alias).alias(name)
            for alias, name in self._names.items()
            if name.lower() not in result_names
        )
        return df.select(*original_cols, *result_cols)

    def _slot(self, column_name: str) -> str:
        for alias, name in self._names.items():
            if name.lower() == column_name.lower():
                return alias
        raise ValueError(
            f"No column {column_name!r} among {list(self._names.values())}."
        )


def with_join_key(df: DataFrame, *content_cols: str) -> DataFrame:
    """Add ``JOIN_KEY`` for joining results back to rows whose ``id`` may be null or duplicated.

    The key is never null, sorts by id with nulls last, and is shared only by rows that match on
    both the id and ``content_cols``.
    """
    null_flags = (F.isnull(name) for name in ("id", *content_cols))
    key_id = F.coalesce(F.col("id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    return df.withColumns(
        {"key_id": key_id, "key_hash": F.xxhash64(*null_flags, *content_cols)}
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_into_words(text: Column | str, separators: str) -> Column:
    """Split text into non-empty words on the ``separators`` character class. Null has no words."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(f"[^{separators}]+"), 0)


def fold_case(text: Column) -> Column:
    """Lowercase A-Z only. ASCII text uses ``lower``, which is equivalent and much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    folded = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(folded)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row.

    Inlining ``value`` in the lambda of an array function would evaluate it once per element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def index_range(n: Column) -> Column:
    """Return the array 0 to ``n`` - 1, or an empty array if ``n`` is not positive."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(
        F.array().cast("array<int>")
    )
