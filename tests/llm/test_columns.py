"""Operators that return the rows they were given keep columns named like their own helpers."""

from __future__ import annotations

import pytest

from ordermill.llm import decontaminate, secrets, similar, simhash

NAMES = ("_key", "_id", "_spans", "_own", "_node", "_root", "key", "row", "_KEY_")
# Made-up texts; the assigned value is no real credential.
TEXTS = ["a b c d e f g", "h i j k l m n password = x8Kd02mQz7", "one two three four five six seven"]


@pytest.mark.parametrize("operator", ["mask", "clean", "single", "similar"])
def test_columns_named_like_helpers_stay(spark, operator):
    rows = [(k, text, "s", *(f"{name}{k}" for name in NAMES)) for k, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"`{n}` string" for n in NAMES))
    benchmark = spark.createDataFrame([(1, "not in any of the given texts")], "item_id long, text string")
    found = {
        "mask": lambda: secrets.mask_live_secrets(docs), "clean": lambda: decontaminate.without_contaminated(docs, benchmark),
        "single": lambda: simhash.one_per_group(docs), "similar": lambda: similar.with_similar_group(docs, "group"),
    }[operator]()
    assert found.columns[:len(docs.columns)] == docs.columns
    got = {tuple(r)[2:len(docs.columns)] for r in found.collect()}
    assert got == {r[2:] for r in rows}
    assert operator != "mask" or found.where("text like '%password = [secret]'").count() == 1
