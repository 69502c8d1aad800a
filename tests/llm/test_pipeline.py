from __future__ import annotations

import hashlib
from collections import Counter

import corpus_pipeline
from crashlens.llm.corpus import checkpoint_to_storage
from tests.llm.samples import documents, prose
from tests.support import sorted_rows


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    long_text = prose(0, 6000)
    rows = [
        (1, long_text, "en", "a"),
        (2, long_text + " again", "en", "a"),
        (3, None),
        (4, ""),
        (5, "short"),
    ]
    rows += [
        (6, prose(1), None, None),
        (7, prose(1) + "\n", None, None),
        (None, prose(2)),
    ]
    rows += [(doc_id, prose(doc_id), "en", "b") for doc_id in (8, 8, 9)]
    docs = source_df = documents(spark, rows)
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == source_df.columns
        docs = checkpoint_to_storage(stage(spark, docs, str(tmp_path)), name)
        ids_by_stage.append(
            Counter(doc_id for (doc_id,) in sorted_rows(docs.select("doc_id")))
        )

    assert ids_by_stage[0] == Counter([None, 1, 2, 6, 7, 8, 8, 9])
    assert ids_by_stage[1] == Counter([None, 1, 2, 7, 8, 9])
    assert ids_by_stage[2] == Counter([None, 1, 7, 8, 9])
    assert ids_by_stage[3] == ids_by_stage[4] == {None: 3, 7: 3, 8: 3, 9: 3}
    digests = {
        row[0]: hashlib.sha256((row[1] or "").encode()).hexdigest() for row in rows
    }
    assert all(row.decoded_sha256 == digests[row.doc_id] for row in docs.collect())


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
