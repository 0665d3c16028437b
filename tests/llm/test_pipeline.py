"""The whole corpus pipeline on a small corpus."""

from __future__ import annotations

import os

import corpus_pipeline
import pandas as pd


def test_stages_take_effect_on_a_small_corpus(spark, tmp_path):
    """Made-up additions: encoded data, a wrong language, a copy, a repeated line and a benchmark passage."""
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = pd.read_parquet(f"{tables}/documents.parquet")
    items = pd.read_parquet(f"{tables}/benchmark.parquet")
    item = next(t for t in items.text if len(t.split()) >= 12)
    long = docs[(docs.lang == "de") & (docs.n_chars > 2000)].iloc[0]
    new = {9001: "0f3a9c77e1b2d8" * 40, 9002: long.text, 9003: f"Beginning words here.\n{item}\nClosing words there.", 9004: None}
    added = pd.DataFrame({"doc_id": list(new), "text": list(new.values()), "lang": "en", "source": docs.source[0], "n_chars": 1})
    docs.loc[docs.doc_id == long.doc_id, "lang"] = "fr"
    pd.concat([docs, added]).astype({"n_chars": docs.n_chars.dtype}).to_parquet(tmp_path / "documents.parquet")
    items.to_parquet(tmp_path / "benchmark.parquet")
    made = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(docs.columns) < set(made.columns) and len(made) > 100
    left = made.drop_duplicates("doc_id").set_index("doc_id")
    assert not {9001, 9002, 9004} & set(left.index)
    assert left.lang[long.doc_id] == "de"
    assert item not in left.text[9003] and "Beginning words here." in left.text[9003] and "Closing words there." in left.text[9003]
