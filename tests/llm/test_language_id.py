"""Languages told apart on made-up languages with their own syllables."""

from __future__ import annotations

import random

from ordermill.llm import language_id

SYLLABLES = {"aa": ["ka", "ti", "mo", "ru"], "bb": ["sch", "gen", "lich", "ver"], "cc": ["ção", "nho", "est", "qui"]}


def text(lang: str, words: int, rng: random.Random) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(i, text(lang, 60, rng), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 40)]
    docs = spark.createDataFrame(rows + [(None, "x", "aa"), (901, None, "aa"), (902, "y", None)], "doc_id long, text string, lang string")
    dictionaries = language_id.train(docs)
    assert sorted(dictionaries) == ["aa", "bb", "cc"]
    want = {i: lang for i, lang in enumerate(["aa", "bb", "cc"] * 30)}
    new = [(i, text(lang, rng.choice([8, 50, 4000]), rng).upper() + " 123!") for i, lang in want.items()]
    got = {r.doc_id: r for r in language_id.identify(spark.createDataFrame(new, "doc_id long, text string"), dictionaries).collect()}
    assert sum(got[i].lang_pred == lang for i, lang in want.items()) >= 88
    assert all(0 <= r.score <= 1 for r in got.values())


def test_unknown_texts(spark):
    rows = [(1, None), (2, ""), (3, "½ 5² ① _ !"), (None, "kati moru"), (3, "123 ... !")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    dictionaries = {"aa": b"kati moru tika " * 9, "bb": b"schgen lichver " * 9}
    got = sorted((r.doc_id or 0, r.lang_pred) for r in language_id.identify(docs, dictionaries).collect())
    assert got == [(0, "aa"), (1, "und"), (2, "und"), (3, "und"), (3, "und")]
    assert {r.lang_pred for r in language_id.identify(docs, {}).collect()} == {"und"}
    assert language_id.identify(docs.where("false"), dictionaries).count() == 0
