"""Document quality filtering with threshold rules, compiled to one projection of Spark built-ins."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.llm.columns import (
    WHITESPACE_CHARS,
    PassthroughFrame,
    index_range,
    let,
    null_to_empty,
    split_into_words,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_stop_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by for from has have in is it not of on or that the this to was with
    als am auch auf das dem den der des die ein eine für im ist mit nicht sich sie und von wir zu
    au avec ce dans de du en est et il la le les ne nous par pas pour que qui sur un une
    al como con del el es las lo los más no para por se su una y
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a metric in ``COUNT_COLUMNS`` or ``RATIOS``; None means unbounded."""

    measure: str
    least: float | None = None
    most: float | None = None

    def __post_init__(self):
        if self.measure not in (*COUNT_COLUMNS, *RATIOS):
            raise ValueError(f"Unknown measure {self.measure!r}.")

    def is_broken(self, counts: Column) -> Column:
        """Return whether a ``COUNT_COLUMNS`` struct violates the rule. Zero denominators pass."""
        if self.measure in RATIOS:
            value = F.try_divide(*(counts[name] for name in RATIOS[self.measure]))
        else:
            value = counts[self.measure]
        return F.coalesce((value < self.least) | (value > self.most), F.lit(False))


PROSE_RULES = (
    QualityRule("n_words", least=50),
    QualityRule("mean_word_length", least=2, most=12),
    QualityRule("symbols_per_word", most=0.25),
    QualityRule("capital_share", most=0.4),
    QualityRule("stop_word_share", least=0.04),
    QualityRule("repeat_word_share", most=0.5),
    QualityRule("dup_line_share", most=0.5),
    QualityRule("bullet_line_share", most=0.9),
    QualityRule("ellipsis_line_share", most=0.5),
)


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    *,
    text: str = "text",
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, ``failed_rules`` (metric names, in rule order) and ``kept``.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Symbols are
    ``#*$%&|<>``. Blank lines are ignored, and a line is a duplicate if it equals an earlier one.
    ``n_repeat_words`` counts the words covered by any word trigram that occurs more than once.

    All counts are 0 for null and empty texts. Long texts are processed in full, in O(n log n). Rows
    are evaluated independently, including duplicates, so empty input gives empty output. Other
    columns pass through, including nulls, unless overwritten by a result column.
    """
    frame = PassthroughFrame(documents, text=text)
    return frame.restore(
        _apply_quality_rules(frame.df, rules, stop_words),
        *COUNT_COLUMNS,
        "failed_rules",
        "kept",
    )


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    *,
    text: str = "text",
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the input rows that ``evaluate_quality`` marks as ``kept``, unchanged."""
    frame = PassthroughFrame(documents, text=text)
    return frame.restore(
        _apply_quality_rules(frame.df, rules, stop_words).where("kept")
    )


def _apply_quality_rules(
    df: DataFrame, rules: Sequence[QualityRule], stop_words: Collection[str]
) -> DataFrame:
    def evaluate_rules(counts: Column) -> Column:
        violations = F.array(
            *(F.when(rule.is_broken(counts), rule.measure) for rule in rules)
        )
        failed = F.array_compact(violations.cast("array<string>"))
        return counts.withField("failed_rules", failed).withField(
            "kept", F.size(failed) == 0
        )

    text = null_to_empty("text")
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    parts = F.struct(
        split_into_words(text, WHITESPACE_CHARS).alias("words"), lines.alias("lines")
    )
    counts = let(parts, lambda p: _counts(text, p.words, p.lines, stop_words))
    # inline blocks predicate pushdown, so downstream filters do not recompute the metrics.
    return df.select("*", F.inline(F.array(let(counts, evaluate_rules))))


def _counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    def ends_with_ellipsis(line: Column) -> Column:
        return F.substring(F.rtrim(line, F.lit(" \t\r")), -3, 3).rlike(r"\.\.\.|…$")

    lower_stop_words = sorted(word.lower() for word in stop_words)
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stop_words": F.size(
            F.filter(words, lambda word: F.lower(word).isin(lower_stop_words))
        ),
        "n_lines": F.size(lines),
        "n_bullet_lines": count_matching_lines(rf"\A[{WHITESPACE_CHARS}]*[-*•‣◦▪] "),
        "n_ellipsis_lines": F.size(F.filter(lines, ends_with_ellipsis)),
    }
    return F.struct(*(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent."""

    def build_trigram(i: Column) -> Column:
        phrase = F.concat_ws(" ", words[i], words[i + 1], words[i + 2])
        return F.struct(phrase.alias("phrase"), i.alias("start"))

    def find_duplicate_starts(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            prev_phrase, next_phrase = (
                F.get(trigrams, i + offset).phrase for offset in (-1, 1)
            )
            return (trigram.phrase == prev_phrase) | (trigram.phrase == next_phrase)

        return F.filter(trigrams, is_duplicate).start

    starts = let(
        F.sort_array(F.transform(index_range(F.size(words) - 2), build_trigram)),
        find_duplicate_starts,
    )
    covered_indices = F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))
    return F.size(F.array_distinct(covered_indices))
