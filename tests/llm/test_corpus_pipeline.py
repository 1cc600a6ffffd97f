"""The pipeline stage by stage on made-up documents with one fault each; the insult "zorg" is made up."""

from __future__ import annotations

import random

import corpus_pipeline

ITEM = "which of these seven rivers flows through the old town before it reaches the sea"


def write_tables(spark, folder: str) -> None:
    rng = random.Random(20)

    def say(n: int) -> str:
        return " ".join(f"w{rng.randint(0, 10**6)}" for _ in range(n)) + "."

    rows = [(i, say(60), "en", f"s{i % 3}", 1) for i in range(200)]
    rows += [(200 + i, f"{say(30)} what a zorg you are. {say(5)}", "en", "s1", 1) for i in range(40)]
    rows += [(300 + i, rows[5][1], "en", f"s{i}", 1) for i in range(10)]
    rows += [(400, f"{say(20)} {ITEM} {say(20)}", "en", "s1", 1), (401, f"{say(20)} token = {'9f8e7d6c' * 5} now", "en", "s2", 1),
             (402, None, None, None, None), (403, "", "en", "s2", 0), (None, say(30), "en", "s2", 0), (404, rows[7][1], None, "s9", 1), (404, rows[7][1], None, "s9", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(200 <= i < 240)) for i in range(240)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    folder = str(tmp_path)
    write_tables(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        seen.append(sorted(-1 if r.doc_id is None else r.doc_id for r in docs.collect()))
    clean, copies = set(range(200)), set(range(300, 310))
    assert set(seen[0]) == clean | copies | {-1, 400, 401, 402, 403, 404} and seen[0].count(404) == 2
    assert len(seen[1]) == len(set(seen[1]))
    assert clean - {5, 7} <= set(seen[1]) and len({5, *copies} & set(seen[1])) == len({7, 404} & set(seen[1])) == 1
    assert len({402, 403} & set(seen[1])) == 1 and {-1, 400, 401} <= set(seen[1])
    assert set(seen[2]) == set(seen[1]) - {400} and seen[3] == seen[2]
    text = {r.doc_id: (r.text, r.n_chars) for r in docs.collect()}
    assert text[401][0].endswith("token = [secret] now") and text[401][1] == len(text[401][0])
    packed = corpus_pipeline.run(spark, folder).collect()
    assert sorted(-1 if i is None else i for r in packed for i in r.doc_ids) == seen[3]
