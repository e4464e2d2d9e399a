"""Find registrations of one person under several ids and spellings, and give each person a single row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from wardflow.operators.components import connected_components
from wardflow.operators.staging import Stager
from wardflow.plans.loaders import ACCEPTED
from wardflow.schema import columns
from wardflow.sources.store import TableStore

TABLE = "persons"


def _name(column: str) -> Column:
    return F.lower(F.trim(F.coalesce(column, F.lit(""))))


def _shortened(name: Column) -> Column:
    """The name, and the name without each one of its characters."""
    places = F.sequence(F.lit(1), F.greatest(F.char_length(name), F.lit(1)))
    return F.array_distinct(F.array_append(F.transform(places, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.char_length(name)))), name))


def unify_registrations(registrations: DataFrame, stage: Stager, years: int = 1) -> DataFrame:
    """``registrations`` (columns of patients, and any others) with a ``person_id``, equal for all of one person.

    Two registrations are linked if gender, country and height agree, the ages lie
    at most ``years`` apart, and the names agree up to letter case, their order and
    one character in one name of each. Missing values agree with each other.
    Those without a first or last name belong together only if equal in all of this.

    Every spelling is listed under its names and under those with a character
    left out. Neighbours by age under an entry are linked, so a common entry costs
    no more than its length. Ids serve for nothing here.
    """
    first, last = _name("first_name"), _name("last_name")
    same = [F.coalesce(F.lower(F.trim(F.col(c).cast("string"))), F.lit("")) for c in ("gender", "country", "height_cm")]
    traits = F.struct(F.least(first, last).alias("a"), F.greatest(first, last).alias("b"), F.array(*same).alias("same"), F.coalesce("age", F.lit(-1)).alias("age"))
    named = registrations.withColumn("_traits", traits)
    spelling = F.xxhash64("_traits.a", "_traits.b", "_traits.same", "_traits.age")
    spellings = stage(named.select(spelling.alias("id"), "_traits.*").distinct().where("a != ''"), "spellings")

    variants = F.concat(F.transform(_shortened(F.col("a")), lambda a: F.struct(a.alias("x"), F.col("b").alias("y"))),
                        F.transform(_shortened(F.col("b")), lambda b: F.struct(F.col("a").alias("x"), b.alias("y"))))
    entries = spellings.select("id", "age", "same", F.explode(variants).alias("v")).select(
        "id", "age", F.xxhash64(F.least("v.x", "v.y"), F.greatest("v.x", "v.y"), "same").alias("entry")).distinct()
    order = Window.partitionBy("entry").orderBy("age", "id")
    links = entries.select(F.col("id").alias("a"), F.lag("id").over(order).alias("b"), (F.col("age") - F.lag("age").over(order)).alias("apart"))
    links = links.where(F.col("apart") <= years).select("a", "b").distinct()
    roots = connected_components(links, stage)
    return (named.withColumn("_id", spelling).join(roots, F.col("_id") == F.col("node"), "left")
            .withColumn("person_id", F.coalesce("root", "_id")).drop("_traits", "_id", "node", "root"))


def merge_registrations(unified: DataFrame) -> DataFrame:
    """One row for each ``person_id``: the values of its fullest registration, gaps filled from the others."""
    traits = [c for c in columns(TABLE) if c != "person_id"]
    missing = sum((F.col(c).isNull().cast("int") for c in traits), F.lit(0))
    order = F.struct(missing, F.xxhash64(*traits))
    return unified.groupBy("person_id").agg(*[F.min_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in traits])


def store_persons(store: TableStore, registrations: DataFrame) -> DataFrame:
    """``registrations`` with their person_id; the stored table of persons gets one row for each."""
    stage = Stager(store.spark)
    unified = stage(unify_registrations(registrations, stage), "unified")
    store.overwrite(TABLE, merge_registrations(unified).withColumns({
        "line_no": F.lit(None).cast("bigint"), "status": F.lit(ACCEPTED), "reason": F.lit(None).cast("string"), "_repairs": F.array().cast("array<string>")}))
    return unified
