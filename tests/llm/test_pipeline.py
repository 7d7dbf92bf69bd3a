"""The pipeline keeps the documents' columns and applies every stage's decisions."""

from __future__ import annotations

from impactlog.sources.written import materialise


def test_stages_on_dirty_rows(spark, data_root):
    import corpus_pipeline

    folder = str(data_root / "odd")
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before = docs.count()
        docs = materialise(stage(spark, docs, folder), "stage")
        assert 0 < docs.count() <= before, name
        assert name == corpus_pipeline.STAGES[-1][0] or docs.columns == first.columns
    assert docs.count() < first.count()


def test_short_words_do_not_hide_repeated_passages(spark, tmp_path):
    import corpus_pipeline

    passage = " ".join(f"w{i}" for i in range(51))
    rows = [(i, f"start{i} {passage} end{i}") for i in range(2)] + [(2, f"start2 {passage[3:]} end2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path)).collect()}
    assert texts == {0: "start0  end0", 1: "start1  end1", 2: rows[2][1]}
