"""The filter audit against running all five filters in every order."""

from __future__ import annotations

import re
from itertools import permutations

from ordermill.llm.filter_audit import audit_filters

DOCS = "doc_id long, text string, source string, lang string, part string, mask int"
LABELS = "doc_id long, quality int, toxic int"


def _failures(doc_id, text, docs) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": doc_id is not None and any(d is not None and d < doc_id and (t or "") == text for d, t, *_ in docs),
    }
    return {name for name, failed in found.items() if failed}


def _brute_force(docs, labels) -> dict:
    good, toxic = {d for d, q, _ in labels if q == 1}, {d for d, _, t in labels if t == 1}
    out = {}
    for part in {d[2] or "" for d in docs}:
        rows = [(d[0], _failures(d[0], d[1] or "", docs)) for d in docs if (d[2] or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            alive, gone = list(rows), []
            for step, name in enumerate(order, 1):
                out_now = [r for r in alive if name in r[1]]
                redundant = sum(name in r[1] for r in gone)
                alive, gone = [r for r in alive if name not in r[1]], gone + out_now
                removed_by[name] += len(out_now)
                out[part, "".join(order), step] = [
                    len(alive), len(out_now), redundant, sum(r[1] == {name} for r in rows),
                    sum(r[0] in good for r in out_now), sum(r[0] in toxic for r in out_now), name,
                ]
        for key, row in out.items():
            if key[0] == part:
                row[-1] = removed_by[row[-1]]
    return {k: tuple(v) for k, v in out.items()}


def _texts() -> list[str | None]:
    """Made-up texts that fail the filters in many combinations."""
    long = " ".join(f"w{k}" for k in range(200))
    return [
        long, long, long + " #", "a b a", "a a a", "A a", "", None, "\x0b \t", long + " x", "x|y" * 3, long.upper(), long.upper(),
        " ".join(["same"] * 200), " ".join(["same"] * 199) + "\n$", " ".join(f"w{k % 100}" for k in range(200)), "é" * 49 + "A", "é" * 50 + "A" * 2,
    ]


def test_equals_running_the_filters_in_every_order(spark):
    texts = _texts()
    docs = [(k, texts[k * 7 % len(texts)], (None, "", "web", "book")[k * k % 4], "xx", "other", 9) for k in range(60)]
    docs += [(None, "", "web", None, None, None), docs[3], docs[3]]
    labels = [(k, k % 2, k % 3 // 2) for k in range(0, 80, 2)] + [(5, None, 1), (5, 1, None), (7, 1, 0), (7, 1, 0)]
    rows = audit_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    got = {(r[0], r[1], r[2]): tuple(r[3:]) for r in rows}
    assert len(got) == len(rows) and got == _brute_force(docs, labels)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], LABELS)
    assert audit_filters(docs, labels).collect() == []
    one = audit_filters(spark.createDataFrame([(1, "a", "s", "en", "p", 0)], DOCS), labels).collect()
    assert len(one) == 600 and {(r.good_lost, r.toxic_lost) for r in one} == {(0, 0)}
