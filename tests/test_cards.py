"""Mistyped card numbers against comparing every number with every member."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ordermill.plans import cards
from ordermill.plans.cards import mistyped_member_cards
from ordermill.sources import schemas


def _plain(card: str) -> str:
    return "".join(c.upper() if "a" <= c <= "z" else c for c in card if c not in " \t\n\r")


def _one_error_apart(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(long) == len(short) + 1:
        return any(long[:k] + long[k + 1:] == short for k in range(len(long)))
    differ = [k for k in range(len(a)) if a[k] != b[k]] if len(a) == len(b) else []
    return len(differ) == 1 or (len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]])


def test_equals_comparing_all_numbers(spark):
    rng = random.Random(8)
    made_up = ["".join(rng.choices("ab1é \n", weights=[5, 5, 5, 2, 1, 1], k=rng.randint(0, 7))) for _ in range(900)]
    members = sorted(set(made_up[:120]))
    bought = made_up[60:] + ["x" * 5_000, None, members[3], members[3].upper()]
    sales = spark.createDataFrame([(c, None, None) for c in bought], schemas.RESTAURANT_SALES)
    want = set()
    for card in {c for c in bought if c is not None and c not in members}:
        found, difference = [m for m in members if _plain(m) == _plain(card)], "spelling"
        if not found:
            found, difference = [m for m in members if _one_error_apart(_plain(m), _plain(card))], "typing"
        if len(found) == 1:
            want.add((card, found[0], difference, bought.count(card)))
    got = mistyped_member_cards(sales, spark.createDataFrame([(m, None) for m in members], schemas.LOYALTY_MEMBERS)).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert {r.difference for r in got} == {"spelling", "typing"}


def _cards(spark, name: str, numbers: list[str | None]):
    return spark.createDataFrame([(n,) for n in numbers], f"{name} string").withColumn("plain", cards.plain_card(name))


def test_numbers_beside_several_members_are_settled_early(spark):
    members = ["A10", "A11", "A12", "A11", "B10", "B10", "c10", "C11", "", None]
    numbers = ["A19", "a12", "A1 9", "B19", "C10", "C19", "A20", "A", None]
    left = cards._not_crowded(_cards(spark, "customer_id", numbers), _cards(spark, "member_id", members))
    assert {r.customer_id for r in left.collect()} == {*numbers} - {"A19"}


def test_numbers_are_looked_up_only_for_errors_that_their_length_allows(spark):
    known = _cards(spark, "member_id", ["A123", "B456"])
    unknown = _cards(spark, "customer_id", ["C789", "C78", "C7890", "C" * 5_000]).withColumn("sales", F.lit(1))
    looked_up = cards._looked_up(cards._of_similar_length(unknown, known)).groupBy("customer_id").count().collect()
    # Every number as a whole, then: swapped and replaced; one character missing; one too many.
    assert {tuple(r) for r in looked_up} == {("C789", 1 + 3 + 4), ("C78", 1 + 4), ("C7890", 1 + 5)}


def test_repeated_members_count_once_and_missing_numbers_never(spark):
    members = spark.createDataFrame([(m, None) for m in ["A10", "A11", "B10", "B10", None]], schemas.LOYALTY_MEMBERS)
    sales = spark.createDataFrame([(c, None, None) for c in ["A19", "a10", "B19", "B19", "B10", None]], schemas.RESTAURANT_SALES)
    got = mistyped_member_cards(sales, members).select("customer_id", "member_id", "difference", "sales").collect()
    assert {tuple(r) for r in got} == {("a10", "A10", "spelling", 1), ("B19", "B10", "typing", 2)}
