"""Document quality classifier using attention-based multiple-instance learning.

Labels apply to whole documents, but a few passages can be enough to make one low quality. Each
document is therefore modelled as a bag of passages, and the model learns from document labels
which passages to attend to. It is trained on a bounded sample and then scores every document in a
single pass, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens import storage
from crashlens.functions.hashing import DEFAULT_SEED
from crashlens.llm import arrays
from crashlens.llm.attention import GatedAttention
from crashlens.llm.corpus import string_or_empty, row_key, checkpoint_to_storage
from crashlens.llm.passages import N_FEATURES, PASSAGE_BYTES, extract_passage_features
from crashlens.operators.partitioning import spread

MAX_LABELLED = 20_000
MAX_PASSAGES = 100_000
TRAINING_STEPS = 1200
BATCH_BYTES = 2**20


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    max_passages: int = MAX_PASSAGES,
    steps: int = TRAINING_STEPS,
    seed: int = DEFAULT_SEED,
) -> GatedAttention:
    """Train a classifier on ``labels`` (``doc_id``, ``label`` 0 or 1) using only document text.

    Samples the first ``max_labelled`` labels in seeded hash order, then keeps as many of those
    documents as fit, whole, within ``max_passages`` in total. This bounds the training data to
    about 400 bytes times ``max_passages`` and makes the fit deterministic under any partitioning.

    Null ids and labels other than 0 or 1 are ignored. Duplicate rows count once, and conflicting
    labels resolve to 0. If there are no labelled documents, the model scores every text 0.5.
    """
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
        .orderBy("draw")
        .limit(max_labelled)
    )
    texts = docs.select(
        "doc_id", row_key(), string_or_empty("text").cast("binary").alias("text")
    )
    candidates = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .withColumn(
            "count", F.expr(f"greatest(1, ceil(length(text) / {PASSAGE_BYTES}))")
        )
        .where(F.col("count") <= max_passages)
        .select("draw", "row_key", "label", "count")
        .distinct()
        .orderBy("draw", "row_key")
        .limit(max_labelled)
    )
    cumulative_passages = F.sum("count").over(Window.orderBy("draw", "row_key"))
    sample = candidates.withColumn("fits", cumulative_passages <= max_passages).where(
        "fits"
    )

    @F.arrow_udf("binary")
    def extract_features(contents: pa.Array) -> pa.Array:
        features, counts = extract_passage_features(contents)
        offsets = N_FEATURES * arrays.lengths_to_offsets(counts)
        return arrays.split_bytes(features.ravel(), offsets).cast(pa.binary())

    def fit(bags: pa.Table) -> pa.Table:
        bags = bags.sort_by([("draw", "ascending"), ("text_hash", "ascending")])
        features, offsets = arrays.flatten_bytes(bags["features"].combine_chunks())
        counts = np.diff(offsets) // N_FEATURES
        bag_labels = bags["label"].to_numpy()
        model = GatedAttention.fit(
            features.reshape(-1, N_FEATURES), counts, bag_labels, steps, seed
        )
        return pa.table({"model": [model.to_json()]})

    model_row = (
        texts.join(
            F.broadcast(checkpoint_to_storage(sample, "training-sample")), "row_key"
        )
        .select(
            "draw",
            "row_key.text_hash",
            "label",
            extract_features("text").alias("features"),
        )
        .distinct()
        .groupBy()
        .applyInArrow(fit, "model string")
        .first()
    )
    if model_row is None:
        return GatedAttention.untrained(np.zeros(N_FEATURES), seed)
    return GatedAttention.from_json(model_row.model)


def score_quality(docs: DataFrame, model: GatedAttention) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1, and its highest-attention passage.

    Texts are never truncated. Null or empty text is scored as a single empty passage. Duplicate
    rows are each scored, and attention ties resolve to the earlier passage. Other columns are
    ignored, and empty input returns an empty result.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrays.slice_by_size(
                pc.binary_length(batch["text"]), BATCH_BYTES
            ):
                features, counts = extract_passage_features(batch["text"][rows])
                result = model.run(features, counts)
                starts = arrays.lengths_to_offsets(counts)[:-1]
                top_indices = np.lexsort(
                    (-result.attention, arrays.lengths_to_segment_ids(counts))
                )[starts]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "score": result.score.round(12),
                        "n_passages": counts,
                        "top_passage": top_indices - starts,
                        "top_attention": result.attention[top_indices].round(12),
                    }
                )

    texts = docs.select(
        F.col("doc_id").cast("long"),
        string_or_empty("text").cast("binary").alias("text"),
    )
    return spread(texts).mapInArrow(
        score_partition,
        "doc_id long, score double, n_passages long, top_passage long, top_attention double",
    )


def save_quality_model(spark: SparkSession, model: GatedAttention, path: str) -> None:
    storage.write_bytes(spark, path, model.to_json().encode())


def load_quality_model(spark: SparkSession, path: str) -> GatedAttention:
    return GatedAttention.from_json(storage.read_bytes(spark, path).decode())
