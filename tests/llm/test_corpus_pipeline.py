"""Near-duplicates as the corpus pipeline drops them, on made-up texts."""

import corpus_pipeline
from freightlake.llm import minhash


def test_similar_sets_meet_at_every_similarity():
    assert minhash.band_count(85) == 26
    for percent in (70, 80, 85, 95):
        assert (1 - (percent / 100) ** minhash.BAND_SIZE) ** minhash.band_count(percent) <= 1 / 4_000_000


def test_corpus_keeps_one_of_documents_that_share_four_fifths(spark):
    base = [f"word{i}" for i in range(204)]  # 200 runs of five words
    near, apart = list(base), list(base)
    for i in (20, 60, 100, 140):  # 20 runs differ: 180 of 220 are shared
        near[i] = "changed"
    for i in (20, 60, 100, 140, 180):  # 175 of 225
        apart[i] = "other"
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([base, near, apart])], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [0, 2]
