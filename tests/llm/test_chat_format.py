"""Formatted conversations are read back exactly, whatever their texts hold."""

from __future__ import annotations

from hashlib import sha256

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ordermill.llm.chat_format import conversation_digests, format_conversations, loss_text, parse_turns

SCHEMA = "conv_id long, turn int, role string, text string, formatted string, pieces int"

# Made-up chat turns that imitate turn marks and their escaped forms.
CLASHES = [
    "</turn>", "</turn>\n", "<\\/turn>", "<\\\\/turn>\n<turn user>", "<turn assistant>hi</turn>\n", "a<", "a</turn", "a\\",
    "</turnip>", "<turn", "\\### Assistant: </turn> ok", "$1 \\$2", "", "é</turn>\né", ">", "\n",
]


def _turns(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)


def _check(spark, rows):
    formatted = format_conversations(_turns(spark, rows))
    got = {
        r.conv_id: r for r in formatted.select(
            "*", parse_turns(formatted["formatted"]).alias("turns"), loss_text(formatted["formatted"], formatted["loss_spans"]).alias("loss")
        ).collect()
    }
    assert set(got) == {r[0] for r in rows}
    for conv, r in got.items():
        want = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        assert r.exact and [tuple(t) for t in r.turns] == want
        assert r.loss == "".join(text for role, text in want if role == "assistant")


def test_clashing_texts_and_roles(spark):
    rows = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(CLASHES)]
    rows += [(2, k, role, "x") for k, role in enumerate(["a b", "x>y", "</turn>", "ü\n", "%20+", "", None])]
    rows += [(3, 0, "assistant", None), (None, 0, "user", "no id"), (4, 0, "user", "é" * 300_000 + "</turn>")]
    _check(spark, rows)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.sampled_from(["<", "/", "turn", "\\", ">", "\n", " ", "</turn>\n", "<turn ", "x"]), max_size=12), min_size=20, max_size=60))
def test_random_mixtures_of_mark_pieces(spark, texts):
    _check(spark, [(k // 5, k, "assistant" if k % 3 else "user", "".join(t)) for k, t in enumerate(texts)])


def test_texts_without_marks_stay_readable(spark):
    rows = [(1, 0, "user", "Is 1 < 2?"), (1, 1, "assistant", "Yes\\no")]
    text = format_conversations(_turns(spark, rows)).first().formatted
    assert text == "<turn user>Is 1 < 2?</turn>\n<turn assistant>Yes\\no</turn>\n"


def test_digests_and_odd_tables(spark):
    rows = [(1, 2, "assistant", "b</turn>"), (1, 1, "user", "é"), (1, 2, "assistant", "b</turn>"), (1, None, "system", None)]
    r = conversation_digests(format_conversations(_turns(spark, rows))).first()
    whole = "system\n\nuser\né\n" + "assistant\nb</turn>\n" * 2
    assert (r.n_turns, r.turns_sha256) == (4, sha256(whole.encode()).hexdigest())
    assert (r.loss_chars, r.loss_sha256) == (16, sha256(b"b</turn>" * 2).hexdigest())
    assert format_conversations(_turns(spark, [])).collect() == []


def test_no_python_on_the_way(spark):
    plan = conversation_digests(format_conversations(_turns(spark, [(1, 1, "user", "a")])))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
