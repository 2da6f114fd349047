"""Which inventor entries name the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parquetry.operators.graph import connected_groups
from parquetry.session import stored

PARTS = {"name_first": "inventor_name_first", "name_last": "inventor_name_last", "city": "inventor_city", "country": "inventor_country"}


def _plain(value: Column) -> Column:
    return F.lower(F.regexp_replace(F.coalesce(value, F.lit("")), r"(?U)^\s+|\s+$", ""))


def _id(*parts: Column | str) -> Column:
    return F.md5(F.to_json(F.array(*parts)))


def resolve_people(rows: DataFrame) -> DataFrame:
    """Per distinct inventor entry: its rows, and the city and country that stand for its person.

    Entries are compared by lower-cased name, city and country. Two entries of one name are the
    same person when some other name stands beside both, in any rows, and so on from there.
    Entries are therefore linked to pairs of names, never to each other: a name in a third of all
    rows costs one link for each name beside it. Entries without first or last name are left out.
    People are joined to their entries by merge joins, as both are as many as the entries.
    """
    entry = lambda e: F.struct(*(_plain(e[field]).alias(name) for name, field in PARTS.items()))
    listed = F.transform(F.filter("inventor_list", lambda e: e.isNotNull()), entry)
    named = F.array_distinct(F.filter(listed, lambda e: (e["name_first"] != "") & (e["name_last"] != "")))
    teams = stored(rows.select(F.explode(F.array(named)).alias("team")).where(F.size("team") > 0), "inventor-teams")

    mentions = teams.select(F.inline("team")).groupBy(*PARTS).agg(F.count("*").alias("n_rows")).withColumn("mention", _id(*PARTS))
    name = lambda e: F.struct(e["name_first"], e["name_last"])
    beside = teams.select("team", F.explode("team").alias("one")).select("one", F.explode(F.array_distinct(F.transform("team", name))).alias("other"))
    beside = beside.where(F.col("other") != name(F.col("one")))
    pairs = beside.select(
        _id(*(F.col("one")[p] for p in PARTS)).alias("mention"), F.lit("beside").alias("kind"),
        _id(F.col("one.name_first"), F.col("one.name_last"), F.col("other")["name_first"], F.col("other")["name_last"]).alias("value"),
    ).distinct()
    people = connected_groups(mentions.select("mention"), pairs, "mention").select("mention", "group_key")
    known = mentions.join(people.hint("merge"), "mention")
    homes = known.groupBy("group_key").agg(F.min(F.struct("city", "country")).alias("home"))
    return known.join(homes.hint("merge"), "group_key").select(*PARTS, "n_rows", F.col("home.city").alias("person_city"), F.col("home.country").alias("person_country"))
