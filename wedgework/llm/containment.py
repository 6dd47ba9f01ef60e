"""Find all text windows that contain most of a template's words, using built-in functions.

A *window* is a run of consecutive words 25% longer than the template. It matches if it contains at
least ``needed`` of the template's distinct words. To avoid enumerating windows, texts are split
into *blocks* with 50% overlap at several scales, so each window lies within a block of its scale.

Blocks are matched to templates by an exact set-containment join, pruned with the filters of Xiao,
Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008. With template
words sorted by ascending corpus frequency:

- prefix: the block contains one of the template's first ``size - needed + 1`` words;
- length: the block contains at least ``needed`` words from the template vocabulary;
- position: both sides have at least ``needed`` words from the shared word onward.

Bloom filters apply the prefix filter before any shuffle. Their size is bounded regardless of the
number of templates.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.llm.columns import index_range, let
from wedgework.llm.sieve import build_membership_filter
from wedgework.plans.scratch import MaterializedTable, store
from wedgework.plans.skew import HotKeys, many_to_many_join, lookup_join
from wedgework.plans.tally import sum_by_key

# Templates shorter than this require an exact match, since their words can co-occur by chance.
PHRASE_WORDS = 8
_MIN_SCALE_BITS = 4


class TemplateIndex:
    """An index of templates (label, words), ordered by word frequency in the corpus's ``words``."""

    def __init__(self, templates: DataFrame, corpus: DataFrame, containment: Fraction):
        self._templates = _prepare_templates(templates, containment)
        words_df = self._templates.df.selectExpr(
            "template", "needed", "scale", "explode(set) AS word"
        )
        vocabulary = store(words_df.select("word").distinct())
        self._may_be_known = build_membership_filter(vocabulary)
        corpus_words_df = corpus.selectExpr("explode(words) AS word").where(
            self._may_be_known("word")
        )
        counts_df = sum_by_key(
            ["word"],
            corpus_words_df.selectExpr("word", "1 AS n"),
            vocabulary.df.selectExpr("*", "1 AS known"),
        )
        self._frequencies = store(counts_df.where("known > 0").drop("known"))
        self._common_words = HotKeys.counted(self._frequencies.df, ["word"], "n")
        self._prefixes = store(
            self._rarest_first(words_df, ["template", "needed", "scale"]).selectExpr(
                *("template", "needed", "scale"),
                "explode(slice(known.word, 1, size(known) - needed + 1)) AS word",
            )
        )
        self._may_lead = build_membership_filter(self._prefixes.select("word"))
        self._may_lead_at = build_membership_filter(
            self._prefixes.select("word", "scale")
        )

    @property
    def longest(self) -> int:
        """The word count of the longest template."""
        return self._templates.metrics["longest"]

    def blocks(self, words: Column) -> Column:
        """Return the blocks (scale, offset, words) of a text that may pass the prefix filter."""
        scale_mask = self._templates.metrics["scales"]
        scales = F.lit([1 << bit for bit in range(31) if scale_mask >> bit & 1]).cast(
            "array<int>"
        )

        def build_blocks(positions: Column) -> Column:
            def build_blocks_at_scale(scale: Column) -> Column:
                def build_block(offset: Column) -> Column:
                    block_words = F.slice(words, offset + 1, 2 * scale).alias("words")
                    return F.struct(
                        scale.alias("scale"), offset.alias("offset"), block_words
                    )

                def get_block_offsets(i: Column) -> Column:
                    return F.array(
                        i - i % scale, F.greatest(i - i % scale - scale, F.lit(0))
                    )

                scale_positions = F.filter(
                    positions, lambda i: self._may_lead_at(words[i], scale)
                )
                return F.transform(
                    F.array_distinct(
                        F.flatten(F.transform(scale_positions, get_block_offsets))
                    ),
                    build_block,
                )

            return F.flatten(F.transform(scales, build_blocks_at_scale))

        return let(
            F.filter(index_range(F.size(words)), lambda i: self._may_lead(words[i])),
            build_blocks,
        )

    def matches(self, blocks: DataFrame, key: list[str]) -> DataFrame:
        """Find matching windows that start with a template word, in texts identified by ``key``.

        Each row has the window's ``start``; the template's id, label, ``length`` and ``size``
        (distinct word count); the number of shared words, ``n_common``; and the number of words
        at identical positions, ``n_aligned``.
        """
        block_key = [*key, "scale", "offset"]
        words_df = blocks.selectExpr(*block_key, "posexplode(words) AS (at, word)")
        min_overlap = self._templates.metrics["least_needed"]
        word_sets = store(
            self._rarest_first(
                words_df.where(self._may_be_known("word")), block_key, "at"
            )
            .withColumn("own", F.array_distinct("known.word"))
            .where(F.size("own") >= min_overlap)
        )
        prefix_expr = (
            f"posexplode(slice(own, 1, size(own) - {min_overlap} + 1)) AS (i, word)"
        )
        probes_df = word_sets.df.selectExpr(*block_key, "size(own) AS n", prefix_expr)
        probes_df = probes_df.where(self._may_lead_at("word", "scale"))
        candidates_df = store(
            many_to_many_join(probes_df, self._prefixes, ["word", "scale"])
            .where("n - i >= needed")
            .select(*block_key, "template")
            .distinct()
        ).df
        template_key = ["template", "scale"]
        hot_keys = HotKeys.among(template_key, candidates_df)
        hits = F.filter("known", lambda entry: F.array_contains("set", entry.word))
        return (
            lookup_join(
                lookup_join(candidates_df, word_sets, block_key),
                self._templates,
                template_key,
                hot=hot_keys,
            )
            .where("size(array_intersect(own, set)) >= needed")
            .select(
                *key,
                "template",
                "label",
                "length",
                "size",
                F.inline(let(hits, _find_matching_windows)),
            )
        )

    def _rarest_first(
        self, words_df: DataFrame, group_cols: list[str], *extra_cols: str
    ) -> DataFrame:
        sorted_words = F.sort_array(F.collect_list(F.struct("n", "word", *extra_cols)))
        joined_df = lookup_join(
            words_df, self._frequencies, ["word"], hot=self._common_words
        )
        return joined_df.groupBy(*group_cols).agg(sorted_words.alias("known"))


def _prepare_templates(
    templates: DataFrame, containment: Fraction
) -> MaterializedTable:
    numerator, denominator = containment.as_integer_ratio()
    min_overlap_expr = (
        f"int((size * {numerator}BD + {denominator - 1}) DIV {denominator})"
    )
    return store(
        templates.where("label IS NOT NULL AND size(words) > 0")
        .selectExpr(
            "label", "words", "size(words) AS length", "array_distinct(words) AS set"
        )
        .selectExpr(
            "*", "size(set) AS size", "monotonically_increasing_id() AS template"
        )
        .selectExpr(
            "*", f"IF(length < {PHRASE_WORDS}, size, {min_overlap_expr}) AS needed"
        )
        .selectExpr(
            "*", f"IF(length < {PHRASE_WORDS}, length, int(length * 5 DIV 4)) AS span"
        )
        .selectExpr(
            "*", f"shiftleft(1, greatest(len(bin(span - 1)), {_MIN_SCALE_BITS})) scale"
        ),
        least_needed="coalesce(min(needed), 1)",
        longest="coalesce(max(length), 0)",
        scales="coalesce(bit_or(scale), 0)",
    )


def _find_matching_windows(hits: Column) -> Column:
    """Find the matching windows that start at a hit in the first half of the block.

    Hits are sorted by word, then position. Each hit is the first occurrence of its word for an
    interval of window starts that ends at the hit's position. A sweep over the sorted interval
    bounds gives each window's distinct word count: the number of intervals opened before its own
    bound, minus the number closed.
    """

    def encode_start_bound(hit: Column, i: Column) -> Column:
        prev_hit = F.get(hits, i - 1)
        prev_position = F.when(prev_hit.word == hit.word, prev_hit.at)
        return 2 * (F.greatest(hit.at - F.col("span"), prev_position) + 1)

    def add_rank(bound: Column, i: Column) -> Column:
        return F.struct(bound.alias("bound"), i.alias("n_before"))

    def count_overlap(end_bound: Column, n_closed: Column) -> Column:
        n_common = end_bound.n_before - 2 * n_closed
        return F.struct(
            F.shiftright(end_bound.bound, 1).alias("at"), n_common.alias("n_common")
        )

    def build_match(window: Column) -> Column:
        aligned_hits = F.filter(
            hits, lambda hit: F.get("words", hit.at - window.at) == hit.word
        )
        start = (F.col("offset") + window.at).alias("start")
        n_aligned = F.size(aligned_hits)
        return F.struct(
            start, window.n_common.alias("n_common"), n_aligned.alias("n_aligned")
        )

    bounds = F.concat(
        F.transform(hits, encode_start_bound),
        F.transform(hits, lambda hit: 2 * hit.at + 1),
    )
    end_bounds = F.filter(
        F.transform(F.sort_array(bounds), add_rank), lambda x: x.bound % 2 == 1
    )
    windows = F.transform(end_bounds, count_overlap)
    candidates = F.filter(
        windows, lambda w: (w.at < F.col("scale")) & (w.n_common >= F.col("needed"))
    )
    min_aligned = F.expr(f"IF(length < {PHRASE_WORDS}, length, 0)")
    return F.filter(
        F.transform(candidates, build_match), lambda w: w.n_aligned >= min_aligned
    )
