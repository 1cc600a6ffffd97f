"""Finding the member behind a card number that was mistyped at the till.

Comparing every unknown number with every member would not scale.  Two numbers
that are one typing error apart share a form instead: the shorter one is the
longer one without some character, or both are equal once the character at one
place is left out, or swapping two neighbours makes them equal.  So members are
listed under such forms, each unknown number is looked up under its own, and a
form that several members share is as good as a match with several: only its first
and last member are kept.  No pairs are ever formed within a group.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPELLING, TYPING = "spelling", "typing"


def plain_card(card: Column | str) -> Column:
    """A card number without spaces, tabs and line breaks, with a-z turned into A-Z."""
    return F.translate(card, ascii_lowercase + " \t\n\r", ascii_uppercase)


def _at_each_place(last: Column, form) -> Column:
    """``form`` of every place from 1 to ``last``."""
    return F.transform(F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>")), form)


def _without(plain: Column, place: Column) -> Column:
    return F.concat(F.substring(plain, F.lit(1), place - 1), F.substring(plain, place + 1, F.length(plain)))


def _swapped(plain: Column, place: Column) -> Column:
    return F.concat(
        F.substring(plain, F.lit(1), place - 1), F.substring(plain, place + 1, F.lit(1)), F.substring(plain, place, F.lit(1)),
        F.substring(plain, place + 2, F.length(plain)),
    )


def _forms(kind: str, texts: Column, exact: bool = False) -> Column:
    return F.transform(texts, lambda t: F.struct(F.concat(F.lit(f"{kind} "), t).alias("form"), F.lit(exact).alias("exact")))


def _replaceable(plain: Column, last: Column) -> Column:
    """Forms that numbers share when they differ in one character at the same place."""
    return _forms("place", _at_each_place(last, lambda k: F.concat_ws(" ", k, _without(plain, k))))


def _extendable(plain: Column, last: Column) -> Column:
    """Those forms of all numbers that have one character more."""
    return _forms("place", _at_each_place(last, lambda k: F.concat_ws(" ", k, plain)))


def _of_similar_length(cards: DataFrame, others: DataFrame) -> DataFrame:
    """``cards`` no more than one character longer or shorter than some other: a freak entry gets no forms.

    The lengths of the others come along as ``sizes``.
    """
    size = F.length("plain")
    sizes = others.select(size.alias("size")).distinct().agg(F.collect_set("size")).scalar()
    return cards.withColumn("sizes", sizes).where(F.arrays_overlap("sizes", F.array(size - 1, size, size + 1)))


def _not_crowded(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """``unknown`` without the numbers that have several members' one replaced last character away.

    Cards are mostly numbered in sequence, so this one look settles most numbers.
    Only numbers stored in plain form are dropped, and only where all those members' are
    too: then no member can differ from them in spelling alone.
    """
    plain = F.col("plain")
    crowds = (
        known.groupBy(_without(plain, F.length(plain)).alias("_start"))
        .agg(F.min("member_id").alias("first"), F.max("member_id").alias("last"), F.every(F.col("member_id") == plain).alias("as_stored"))
        .where("first < last and as_stored").select("_start")
    )
    beside = (_without(plain, F.length(plain)) == F.col("_start")) & (F.col("customer_id") == plain)
    return unknown.join(crowds, beside, "left_anti")


def _looked_up(unknown: DataFrame) -> DataFrame:
    """The forms under which a member may be listed for each number, given the lengths of members' numbers as ``sizes``."""
    plain = F.col("plain")
    size, whole = F.length(plain), F.array(plain)

    def if_members(longer: int, last: Column) -> Column:
        """``last``, or no place at all unless members' numbers are ``longer`` by so many characters."""
        return F.when(F.array_contains("sizes", size + longer), last).otherwise(0)

    shorter = F.array_distinct(_at_each_place(if_members(-1, size), lambda k: _without(plain, k)))
    swaps = F.array_distinct(_at_each_place(if_members(0, size - 1), lambda k: _swapped(plain, k)))
    return unknown.select("customer_id", "sales", F.inline(F.concat(
        _forms("whole", whole, exact=True), _forms("whole", shorter), _forms("whole", swaps),
        _replaceable(plain, if_members(0, size)), _extendable(plain, if_members(1, size + 1)),
    )))


def mistyped_member_cards(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Card numbers in sales that aren't members' but can only mean one, with that member and their sales.

    Numbers that differ from a member's only in case or white space are told by
    ``difference`` 'spelling'.  Only without such a member, those one typing error
    away count: one character missing, added or replaced, or two neighbours swapped.
    """
    plain = F.col("plain")
    known = members.select(F.col("customer_id").alias("member_id"), plain_card("customer_id").alias("plain"))
    unknown = (
        sales.where("customer_id is not null").groupBy("customer_id").agg(F.count(F.lit(1)).alias("sales"))
        .join(members.select("customer_id"), "customer_id", "left_anti").withColumn("plain", plain_card("customer_id"))
    )
    listed = (
        _of_similar_length(known, unknown)
        .select("member_id", F.inline(F.concat(_forms("whole", F.array(plain)), _replaceable(plain, F.length(plain)))))
        .groupBy("form").agg(F.min("member_id").alias("first"), F.max("member_id").alias("last"))
    )
    looked_up = _looked_up(_of_similar_length(_not_crowded(unknown, known), known))

    def only(exact: Column) -> tuple[Column, Column]:
        return F.min(F.when(exact, F.col("first"))), F.max(F.when(exact, F.col("last")))

    (spelled, last_spelled), (typed, last_typed) = only(F.col("exact")), only(~F.col("exact"))
    return (
        looked_up.join(listed, "form").groupBy("customer_id", "sales")
        .agg(F.coalesce(spelled, typed).alias("member_id"), F.coalesce(last_spelled, last_typed).alias("last"),
             F.when(spelled.isNotNull(), SPELLING).otherwise(TYPING).alias("difference"))
        .where("member_id = last")
        .select("customer_id", "member_id", "difference", "sales")
    )
