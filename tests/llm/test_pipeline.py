"""The whole corpus preparation on a small folder."""

from __future__ import annotations

import random

import corpus_pipeline


def test_odd_documents_pass_all_stages(spark, scratch):
    rng = random.Random(8)
    clean = lambda n: " ".join(f"word{rng.randrange(10**6)}" for _ in range(n))
    first = clean(120)
    words = first.split()
    words[60] = "other"
    # The address is made up for the test.
    texts = {1: first, 2: first, 3: " ".join(words), 4: None, 5: "", 6: clean(30_000), 7: "write to a@example.org " + clean(40), 8: "# " * 200}
    rows = [(i, t, "en", "own", len(t or "")) for i, t in texts.items()] + [(None, clean(50), None, None, None), (6, texts[6], "en", "own", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (None, None, None), (8, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert sorted({r.doc_id for r in packed}, key=str) == [1, 6, 7, None]
    long = sorted((r.piece, r.start, r.length) for r in packed if r.doc_id == 6)
    assert [start for _, start, _ in long] == [2048 * i for i in range(len(long))] and len(long) > 14
    room = {}
    for r in packed:
        room[r.sequence_id] = room.get(r.sequence_id, 0) + r.length
    assert max(room.values()) <= 2048
