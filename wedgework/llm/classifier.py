"""Train a quality classifier on labeled documents and use it to score a corpus.

Word vectors are learned unsupervised from the whole corpus (see ``word_vectors``). Each text is
represented by its pooled word vectors, and a small ``network`` is trained on a bounded sample of
these features. The model has a fixed size and is broadcast, so scoring requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wedgework.functions.randomness import random_unit
from wedgework.llm.arrays import to_binary_array, flatten_to_bytes
from wedgework.llm.columns import PassthroughFrame
from wedgework.llm.network import Network, TrainingConfig, fit_network
from wedgework.llm.tasks import make_arrow_udf
from wedgework.llm.word_vectors import RandomIndexing, WordVectors, learn_word_vectors
from wedgework.plans.scratch import MaterializedTable, scratch_scope, store
from wedgework.plans.skew import HotKeys, lookup_join
from wedgework.plans.tally import union_all


@dataclass(frozen=True)
class Classifier:
    """A self-contained text scoring model that can be pickled and used without Spark."""

    words: WordVectors
    network: Network

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        return self.network.probabilities(self.words.pool(texts))


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    indexing: RandomIndexing = RandomIndexing(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> Classifier:
    """Fit a classifier on documents with a ``label`` of 0 or 1, joined on the integer ``doc_id``.

    The network is trained on a random sample of at most ``training.max_examples`` documents. The
    model depends on the seeds, but not on row order or partitioning.

    Other label values, null ids and labels with no matching document are ignored. For duplicate
    ids, the labels are averaged and one of the texts is used. Null text is treated as empty. If no
    document is labeled or either input is empty, the model scores every text 0.5. Other columns
    are ignored.
    """
    id_col = F.col("id").cast("long")
    texts_df = PassthroughFrame(documents, id=doc_id, text=text).df.select(
        id_col, "text"
    )
    labels_df = PassthroughFrame(labels, id=doc_id, label=label).df.select(
        id_col, F.col("label").cast("double")
    )
    word_vectors = learn_word_vectors(texts_df, indexing)
    with scratch_scope():
        sample = _sample_labeled_ids(
            texts_df, labels_df.where("label IN (0, 1)"), training
        )
        return Classifier(
            word_vectors,
            fit_network(
                *_collect_training_examples(texts_df, sample, word_vectors), training
            ),
        )


def score_documents(
    documents: DataFrame, classifier: Classifier, *, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column between 0 and 1 that depends only on the row's text.

    Null, empty and blank texts are all scored as having no words. Long texts are not truncated.
    Identical texts get identical scores, duplicate rows are kept, and empty input produces empty
    output. Other columns pass through, except that an existing ``score`` is replaced.
    """
    spark = documents.sparkSession
    frame = PassthroughFrame(documents, text=text)
    broadcast_model = spark.sparkContext.broadcast(classifier)
    score_udf = make_arrow_udf(
        spark, lambda texts: pa.array(broadcast_model.value.scores(texts)), "double"
    )
    return frame.restore(frame.df.withColumn("score", score_udf("text")), "score")


def _sample_labeled_ids(
    texts_df: DataFrame, labels_df: DataFrame, training: TrainingConfig
) -> MaterializedTable:
    """Return (id, label, n_texts, lot) for the labeled ids with the lowest random key ``lot``."""
    labeled_ids = store(
        union_all(labels_df, texts_df.select("id"))
        .groupBy("id")
        .agg(
            F.avg("label").alias("label"),
            F.count_if(F.isnull("label")).alias("n_texts"),
        )
        .where("id IS NOT NULL AND label IS NOT NULL AND n_texts > 0")
        .withColumn("lot", random_unit(training.seed, "id"))
    )
    # Prefilter so that each partition does not send its full top-k to the final sampling task.
    is_candidate = F.col("lot") * labeled_ids.n_rows < 2 * training.max_examples + 100
    return store(
        labeled_ids.df.where(is_candidate)
        .orderBy("lot", "id")
        .limit(training.max_examples)
    )


def _collect_training_examples(
    texts_df: DataFrame, sample: MaterializedTable, word_vectors: WordVectors
) -> tuple[np.ndarray, ...]:
    """Collect the sample's pooled features and labels, ordered by the sampling key ``lot``."""
    broadcast_vectors = texts_df.sparkSession.sparkContext.broadcast(word_vectors)

    def pool_batch(batch: pa.Array) -> pa.Array:
        pooled = broadcast_vectors.value.pool(batch).view(np.uint8)
        return to_binary_array(
            pooled.ravel(), np.arange(len(batch) + 1) * pooled.shape[1]
        )

    examples = (
        lookup_join(texts_df, sample, ["id"], hot=HotKeys.sampled(["id"], texts_df))
        .withColumn(
            "pooled",
            make_arrow_udf(texts_df.sparkSession, pool_batch, "binary")("text"),
        )
        .groupBy("lot", "id", "label")
        .agg(F.min("pooled").alias("pooled"))
        .toArrow()
        .sort_by([("lot", "ascending"), ("id", "ascending")])
    )
    broadcast_vectors.unpersist()
    features = flatten_to_bytes(examples["pooled"].combine_chunks())[0].view(np.float32)
    return features.reshape(-1, word_vectors.n_features), examples["label"].to_numpy()
