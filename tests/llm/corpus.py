"""Small synthetic corpora, including edge-case rows that every operator must handle."""

from __future__ import annotations

from random import Random

from pyspark.sql import functions as F

from tests.helpers import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "the an Re in on ß é Ção qu 語 TH x".split()


def generate_prose(seed: int, n_words: int) -> str:
    rng = Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "Two WORDS",
    "a\u00a0b\u2003c\x85d\x1ce\x00f \u212a İ ΟΔΟΣ e\u0301 😀😀  \n\n  it's",
    "<|endoftext|> and  <|startoftext|>\n\n<|endoftext|>.",
    "a" * 5000,
    "la " * 3000,
    generate_prose(900, 30_000),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=-3),
    *[(70, generate_prose(901, 80))] * 3,
    (71, generate_prose(902, 60)),
    (71, generate_prose(903, 60)),
    (None, generate_prose(904, 60)),
    (None, None),
]


def with_edge_case_rows(texts) -> list[tuple]:
    return [*EDGE_CASE_ROWS, *enumerate(texts, start=100)]


def create_documents_df(spark, rows, schema: str = DOCUMENTS_SCHEMA):
    return create_df(spark, rows, schema).repartition(3)


CONFLICTING_COLUMNS = (
    *"id key_id key_hash _carried0 bytes start group node label n n_rows position".split(),
    *"size copies kept spans N_WORDS n_tokens found host verdict labels word origin".split(),
    "a.b `c`",
)


def with_conflicting_columns(df):
    """Add non-comparable map columns whose names collide with intermediate and output columns."""
    extra_cols = (
        F.create_map(F.lit(1), F.lit(name)).alias(name) for name in CONFLICTING_COLUMNS
    )
    return df.select("*", *extra_cols)


def assert_passthrough_columns(result_df, *replaced_cols: str):
    """Assert that column names are unique and conflicting columns are unchanged unless replaced."""
    column_names = [name.lower() for name in result_df.columns]
    assert len(column_names) == len(set(column_names))
    rows = result_df.collect()
    assert rows
    for name in set(CONFLICTING_COLUMNS) - set(replaced_cols):
        assert all(row[name] == {1: name} for row in rows), name
