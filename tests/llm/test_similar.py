"""Near copies share a group and never a sequence; all texts are made up."""

from __future__ import annotations

import random

from ordermill.llm import jobs, similar


def test_near_copies_are_kept_apart(spark, tmp_path):
    rng = random.Random(3)
    rows = []
    for i in range(60):
        words = [f"w{rng.randint(0, 10**6)}" for _ in range(100)]
        changed = [*words[:50], "other", *words[51:]]
        rows += [(2 * i, " ".join(words), f"a{i}"), (2 * i + 1, " ".join(changed), f"b{i}")]
    rows += [(200, None, "c"), (201, " ", "d"), (202, rows[0][1].upper(), "e"), (202, rows[0][1].upper(), "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = similar.with_similar_group(docs, "near").collect()
    group = {r.doc_id: r.near for r in found}
    assert len(found) == len(rows) and group[200] is None and group[201] is None and group[202] == group[0]
    assert all(group[2 * i] == group[2 * i + 1] for i in range(60)) and len({group[i] for i in range(120)}) == 60
    packed = jobs.packed_sequences(spark, str(tmp_path)).collect()
    assert sorted(i for b in packed for i in b.doc_ids) == sorted(i for i, _, _ in rows)
    for b in packed:
        near = [group[i] for i in b.doc_ids if group[i] is not None]
        assert len(set(near)) == len(near)
