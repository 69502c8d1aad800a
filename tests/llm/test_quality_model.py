from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from crashlens.llm import queries
from crashlens.llm.attention import GatedAttention
from crashlens.llm.quality_model import (
    fit_quality_model,
    load_quality_model,
    save_quality_model,
    score_quality,
)
from crashlens.sources.tables import create_local_table, table
from tests.llm.samples import documents, prose, with_conflicting_columns
from tests.support import to_sorted_pandas, pairwise_auc, sorted_rows

# Synthetic noise injected to make a document low quality.
NOISE = " ### $$$ %%% &&& *** " * 12


def labels(spark, rows):
    return with_conflicting_columns(
        create_local_table(spark, rows, "doc_id long, label int")
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = GatedAttention.untrained(np.full(6, 100.0), seed=0)
    model.weights["output"] += rng.normal(size=model.weights["output"].shape)
    features = rng.integers(256, size=(9, 6))
    counts = np.array([1, 5, 3])
    label = np.array([1, 0, 1])

    def compute_loss():
        return -np.log(abs(1 - label - model.run(features, counts).score)).mean()

    for name, gradient in model.gradients(features, counts, label).items():
        step = 1e-8 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        model.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_attention_locates_noisy_passage_in_held_out_documents(spark):
    rng = random.Random(0)
    rows = []
    noise_positions = []
    for doc_id in range(400):
        text = prose(doc_id, 600 if doc_id < 399 else 20_000)
        offset = rng.randrange(len(text))
        rows.append((doc_id, text[:offset] + NOISE * (doc_id % 2) + text[offset:]))
        noise_positions.append((offset + len(NOISE) / 2) / len(rows[-1][1]))
    docs = documents(spark, rows)
    model = fit_quality_model(
        docs, labels(spark, [(n, 1 - n % 2) for n in range(300)]), steps=400
    )
    held_out = to_sorted_pandas(score_quality(docs, model), "doc_id").assign(
        place=noise_positions
    )[300:]
    assert ((held_out.score >= 0.7) == (held_out.doc_id % 2 == 0)).all()
    noisy = held_out[held_out.doc_id % 2 == 1]
    assert (abs(noisy.top_passage + 0.5 - noisy.place * noisy.n_passages) <= 1).all()


def test_bounded_fit_ignores_edge_case_rows_and_survives_save_and_load(spark, tmp_path):
    rows = [(doc_id, prose(doc_id) + NOISE * (doc_id % 2)) for doc_id in range(40)]
    label_rows = [(doc_id, 1 - doc_id % 2) for doc_id in range(40)]
    unlabelled = [(None, None), (50, ""), (51, " "), (52, "é" * 10**6)]
    dirty_docs = documents(spark, rows[::-1] + rows + unlabelled)
    dirty_labels = labels(
        spark, [*label_rows, *label_rows, (None, 1), (50, None), (51, 7), (1, 1)]
    )
    limits = {"max_labelled": 30, "max_passages": 40, "steps": 30}
    model = fit_quality_model(
        documents(spark, rows), labels(spark, label_rows), **limits
    )
    assert (
        fit_quality_model(dirty_docs.repartition(5), dirty_labels, **limits).to_json()
        == model.to_json()
    )

    save_quality_model(spark, model, str(tmp_path / "model.json"))
    scores = sorted_rows(
        score_quality(
            dirty_docs, load_quality_model(spark, str(tmp_path / "model.json"))
        )
    )
    assert scores == sorted_rows(score_quality(dirty_docs, model))
    assert len(scores) == 84
    assert all(0 <= row[1] <= 1 for row in scores)


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, [(1, prose(1)), (2, None)])
    model = fit_quality_model(docs, labels(spark, []))
    assert [row[1] for row in sorted_rows(score_quality(docs, model))] == [0.5, 0.5]
    assert score_quality(documents(spark, []), model).isEmpty()


def test_query_is_accurate_on_held_out_documents(spark, small_dir):
    scored = queries.quality_scores(spark, small_dir)
    scored = to_sorted_pandas(
        scored.join(table(spark, small_dir, "labels"), "doc_id"), "doc_id"
    )
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in scored.doc_id
    ]
    held_out = scored[scored.held_out]
    assert pairwise_auc(held_out.quality, held_out.score) >= 0.98
    assert (held_out.predicted == held_out.quality).mean() >= 0.97
