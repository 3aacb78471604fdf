"""Customers that landed under several numbers.

Only customers that share a last name and one of telephone, birth date, address
or e-mail are compared.  How much each agreement says is learned from the data:
how often different customers agree comes from random pairs, how often one
person's rows agree from the compared pairs themselves (expectation
maximisation over counted patterns of agreement).
"""

from __future__ import annotations

from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "business_partner_no"
#: A value shared by more customers than this identifies nobody and leads to no comparison.
MOST_SHARED = 100

_FIELDS = ["first", "last", "phone", "birth", "address", "email"]
_NAMES = {"first", "last"}
_MISSING, _DIFFERENT, _CLOSE, _EQUAL = range(4)


def _contacts(partner: DataFrame) -> DataFrame:
    """Contact data without case, outer blanks and telephone punctuation."""
    text = lambda c: F.nullif(F.lower(F.trim(f"business_partner_{c}")), F.lit(""))
    phone = F.nullif(F.regexp_replace("business_partner_telephone", "[^0-9]", ""), F.lit(""))
    return partner.select(F.col(KEY).alias("no"), text("name").alias("first"), text("lastname").alias("last"), phone.alias("phone"),
                          F.col("business_partner_birthdate").cast("string").alias("birth"), text("address").alias("address"),
                          text("email").alias("email")).distinct()


def _agreement(field: str) -> Column:
    a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
    close = F.levenshtein(a, b, 1) >= 0 if field in _NAMES else F.lit(False)
    return F.when(a.isNull() | b.isNull(), _MISSING).when(a == b, _EQUAL).when(close, _CLOSE).otherwise(_DIFFERENT)


def _compared(pairs: DataFrame) -> DataFrame:
    """The pattern of agreement of (a, b) as one digit per field."""
    return pairs.select(F.col("a.no").alias("a"), F.col("b.no").alias("b"),
                        F.concat(*(_agreement(f).cast("string") for f in _FIELDS)).alias("pattern"))


def _candidates(people: DataFrame) -> DataFrame:
    row = F.struct("no", *_FIELDS)
    keys = F.array(*(F.when(F.col(f).isNotNull(), F.concat_ws("\0", F.lit(f), f, F.coalesce("last", F.lit("")))) for f in _FIELDS[2:]))
    keyed = people.select(row.alias("person"), F.explode(F.array_compact(keys)).alias("key"))
    shared = keyed.groupBy("key").agg(F.count_distinct("person.no").alias("n")).where(F.col("n").between(2, MOST_SHARED)).select("key")
    keyed = keyed.join(shared, "key")
    return keyed.withColumnRenamed("person", "a").join(keyed.withColumnRenamed("person", "b"), "key").where("a.no < b.no").select("a", "b").distinct()


def _random_pairs(people: DataFrame, n: int) -> DataFrame:
    """About as many pairs of different customers as there are customers."""
    row, place = F.struct("no", *_FIELDS), lambda seed: F.pmod(F.xxhash64("no", F.lit(seed)), F.lit(max(n, 1)))
    return people.select(row.alias("a"), place("a").alias("place")).join(people.select(row.alias("b"), place("b").alias("place")), "place").where("a.no <> b.no")


def _shares(weights: dict[str, float]) -> list[dict[int, float]]:
    """Per field, how the weight of the patterns spreads over the levels of agreement; missing values say nothing."""
    shares = []
    for i, field in enumerate(_FIELDS):
        levels = [_DIFFERENT, _EQUAL, *([_CLOSE] if field in _NAMES else [])]
        totals = {level: 0.5 + sum(w for p, w in weights.items() if int(p[i]) == level) for level in levels}
        shares.append({level: t / sum(totals.values()) for level, t in totals.items()} | {_MISSING: 1.0})
    return shares


def _probabilities(compared: dict[str, int], apart: dict[str, int], customers: int, rounds: int = 50) -> dict[str, float]:
    """The chance that a pair with each pattern is one person."""
    by_chance = _shares(apart)
    likely = lambda pattern, shares: prod(s[int(level)] for s, level in zip(shares, pattern, strict=True))
    same, pairs = _shares({p: n for p, n in compared.items() if p.count(str(_EQUAL)) >= 2}), customers * (customers - 1) / 2
    prior, chance = min(0.5, sum(compared.values()) / pairs / 2), {}
    for _ in range(rounds):
        odds = {p: prior / (1 - prior) * likely(p, same) / likely(p, by_chance) for p in compared}
        chance = {p: o / (1 + o) for p, o in odds.items()}
        weights = {p: chance[p] * n for p, n in compared.items()}
        same, prior = _shares(weights), min(0.5, max(sum(weights.values()), 0.5) / pairs)
    return chance


def link_duplicates(partner: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs (a, b) of customer numbers, a < b, judged to be one person with a
    ``probability`` of ``least`` or more.  ``partner`` is conformed; all rows of
    a number are one customer, and its best agreeing rows count.

    Only counts of at most a few thousand patterns of agreement reach the driver."""
    from gridlake.plans.workspace import materialize

    people = _contacts(partner)
    compared = materialize(_compared(_candidates(people)))
    customers = people.select("no").distinct().count()
    count = lambda pairs: {r["pattern"]: r["count"] for r in pairs.groupBy("pattern").count().collect()}
    patterns = count(compared)
    if not patterns:
        return compared.select("a", "b", F.lit(0.0).alias("probability"))
    chance = _probabilities(patterns, count(_compared(_random_pairs(people, customers))), customers)
    judged = partner.sparkSession.createDataFrame(list(chance.items()), "pattern string, probability double")
    return compared.join(F.broadcast(judged), "pattern").groupBy("a", "b").agg(F.max("probability").alias("probability")).where(F.col("probability") >= least)
