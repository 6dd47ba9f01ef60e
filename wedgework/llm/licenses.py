"""Detect license notices in documents using only built-in Spark functions.

Related licenses share most of their words, so one notice can match several templates in several
windows (see ``containment``). Only the best match is reported.

Texts are tokenized twice: once to count the words, and once for all remaining steps.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wedgework.llm.columns import (
    JOIN_KEY,
    PassthroughFrame,
    fold_case,
    index_range,
    with_join_key,
    split_into_words,
)
from wedgework.llm.containment import TemplateIndex
from wedgework.llm.notices import NOTICES
from wedgework.plans.scratch import scratch_scope, store
from wedgework.plans.skew import HotKeys, lookup_join

# Phrases that explicitly name a license, mapped to their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Non-alphanumeric ASCII characters. Listed individually because Java regexes use a lookup table
# for single characters but check ranges one at a time.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)


def create_templates_df(
    spark: SparkSession, notices: Iterable[tuple[str, str]] = NOTICES
) -> DataFrame:
    """Create the templates DataFrame for ``scan_licenses`` from (label, text) pairs."""
    rows = F.array(*(F.struct(F.lit(label), F.lit(text)) for label, text in notices))
    typed_rows = rows.cast("array<struct<label: string, text: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame | None = None,
    containment: float = 0.9,
    *,
    phrases: Mapping[str, str] = PHRASES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Label documents by the ``templates`` (label, text) and literal ``phrases`` they contain.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Line
    breaks are treated as ordinary word separators. Adds these columns:

    - ``notices``: each (start, label, containment) match that meets the ``containment`` threshold
      and is not suppressed by a better overlapping match;
    - ``score``: the highest containment in ``notices``, or 0 if there are none;
    - ``n_words``: the document's word count;
    - ``n_phrases`` and ``phrase_labels``: the number of exact phrase matches and their labels;
    - ``first_word`` and ``last_word``: the word offsets at which the first and last phrase matches
      start, or null if there are none;
    - ``labels``: the distinct, sorted labels from both template and phrase matches.

    Null and empty texts have no words or labels, and long texts are not truncated. Templates
    without a label or without words are ignored, and all tied templates are reported. Input rows
    are preserved, including duplicates and rows with a null ``doc_id``. Either DataFrame may be
    empty. Other columns pass through unless a result column replaces them.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1.")
    if templates is None:
        templates = create_templates_df(documents.sparkSession)
    passthrough = PassthroughFrame(documents, id=doc_id, text=text)
    texts = with_join_key(passthrough.df, "text")
    words = split_into_words(fold_case(F.col("text")), _SEPARATORS).alias("words")
    with scratch_scope() as store_result:
        threshold = Fraction(str(containment))
        index = TemplateIndex(
            templates.select("label", words), texts.select(words), threshold
        )
        scan_cols = {
            "n_words": F.size("words").cast("long"),
            "places": _find_phrase_positions(F.col("words"), phrases),
            "blocks": index.blocks(F.col("words")),
        }
        scanned = store(
            texts.select(*JOIN_KEY, words)
            .withColumns(scan_cols)
            .groupBy(*JOIN_KEY, *scan_cols)
            .agg(F.count("*").alias("n_rows"))
        ).df
        matches = index.matches(scanned.select(*JOIN_KEY, F.inline("blocks")), JOIN_KEY)
        notices = store(_select_best_matches(matches, index.longest))
        detections = store_result(
            lookup_join(scanned.drop("blocks"), notices, JOIN_KEY, "left")
        )
    notices = F.coalesce(
        "notices", F.array().cast(detections.df.schema["notices"].dataType)
    )
    result_cols = {
        "n_words": F.col("n_words"),
        "n_phrases": F.size("places").cast("long"),
        "first_word": F.array_min("places.start"),
        "last_word": F.array_max("places.start"),
        "phrase_labels": F.sort_array(F.array_distinct("places.label")),
        "labels": F.sort_array(F.array_union("places.label", notices.label)),
        "score": F.coalesce(F.array_max(notices.containment), F.lit(0.0)),
        "notices": notices,
    }
    labelled = lookup_join(
        texts,
        detections,
        JOIN_KEY,
        hot=HotKeys.counted(detections.df, JOIN_KEY, "n_rows"),
    )
    return passthrough.restore(labelled.withColumns(result_cols), *result_cols)


def _select_best_matches(matches: DataFrame, max_length: int) -> DataFrame:
    """Collect each text's matches, dropping those superseded by a better window or template.

    Windows of the same template that start less than one template length apart are ranked by most
    shared words, then most aligned words, then earliest start. The best match is assumed to span
    the template's length, and is dropped if more than half of it overlaps a match with higher
    ``evidence`` (matched words minus missing words).
    """
    template_window = Window.partitionBy(*JOIN_KEY, "template").orderBy(
        F.expr("start / (length - 0.5D)")
    )
    rank_key = F.struct("n_common", "n_aligned", (-F.col("start")).alias("earliness"))
    overlap_window = (
        Window.partitionBy(*JOIN_KEY)
        .orderBy("start")
        .rangeBetween(-max_length, max_length)
    )
    overlap = "least(r.start + r.length, start + length) - greatest(r.start, start)"
    notice = F.struct("start", "label", F.expr("n_common / size AS containment"))
    return (
        matches.repartition(*JOIN_KEY)
        .withColumn(
            "is_best",
            rank_key == F.max(rank_key).over(template_window.rangeBetween(-1, 1)),
        )
        .where("is_best")
        .withColumn("evidence", F.expr("2 * n_common - size"))
        .withColumn(
            "rivals",
            F.expr("collect_list((start, length, evidence))").over(overlap_window),
        )
        .where(
            f"NOT exists(rivals, r -> r.evidence > evidence AND 2 * ({overlap}) > length)"
        )
        .groupBy(*JOIN_KEY)
        .agg(F.sort_array(F.collect_set(notice)).alias("notices"))
    )


def _find_phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    """Return an array of (start, label) structs, one per phrase match.

    Only texts that contain all of a phrase's words are scanned position by position.
    """

    def find_matches(tokens: list[str], label: str) -> Column:
        def matches_at(i: Column) -> Column:
            return reduce(and_, (words[i + k] == word for k, word in enumerate(tokens)))

        has_all = reduce(and_, (F.array_contains(words, word) for word in tokens))
        starts = F.filter(
            index_range(F.when(has_all, F.size(words) - len(tokens) + 1)), matches_at
        )
        return F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(label)))

    phrase_matches = (
        find_matches(tokens, label)
        for phrase, label in phrases.items()
        if (
            tokens := re.findall(f"[^{_SEPARATORS}]+", phrase.encode().lower().decode())
        )
    )
    return F.flatten(
        F.array(*phrase_matches).cast(
            "array<array<struct<start: long, label: string>>>"
        )
    )
