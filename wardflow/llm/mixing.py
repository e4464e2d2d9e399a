"""Mix sources to target weights, spread evenly over output shards.

Sources are drawn by weight, but none more than a few times over. Each source
is cut into random blocks of documents; its quota is the number of blocks that
meet its target, counting repeats, the last one in part. A tree then hands the
quotas out: at each node they are split between two halves of the shards by a
multivariate hypergeometric draw, so that every shard gets a random sample of
the mix and the quotas still add up exactly. A shard's part of a quota is a
range of the source's permuted blocks, no two ranges overlap, and documents are
shuffled inside their shard. Only column expressions run, and all draws are
hashes, so a rerun gives the same mix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from wardflow.llm.text import own_columns, text_key, with_row
from wardflow.operators.staging import Stager

WORD = r"[^\x20\x09-\x0D]+"
MOST_REPEATS = 3
BLOCK_DOCUMENTS, SHARD_WORDS = 256, 4_000_000
#: Blocks of a source that a split draws one by one.
EXACT_BLOCKS = 64
#: Levels of the tree after which its nodes are dealt out to all tasks.
DEAL_EVERY = 8


def _targets(rows: DataFrame, weights: Sequence[int]) -> DataFrame:
    """Source sizes and targets. One row for each source, so windows over all rows stay small.

    With a common level L, a source's target is its weight times L, or its cap
    if that is less. Ordered by cap over weight, capped sources come first; the
    level that the others would share rises until the last capped one is set
    aside and falls from there, so it is the highest.
    """
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.pmod(number, F.lit(len(weights)))).cast("double"))
    cap = (MOST_REPEATS * F.col("source_size")).cast("double")
    order = [(cap / F.col("weight")).asc(), F.col("source").asc_nulls_last()]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    after, everything = Window.orderBy(*order).rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    sources = sources.withColumn("cap", cap).withColumn("level", left / F.sum("weight").over(after))
    return sources.select("source", "source_size", "documents",
                          F.least("cap", F.max("level").over(everything) * F.col("weight")).alias("target"))


def _split(seed: int) -> Column:
    """Each source's share of a node's quotas that goes left, half of all blocks in total.

    One multivariate hypergeometric draw, source by source: a source's share
    depends on how many blocks are still wanted of those still to come. Shares of
    up to EXACT_BLOCKS are drawn block by block. Larger ones, whose distribution
    hardly differs from it, come from a normal one of the same mean and variance,
    so a node costs the same whatever the size of the corpus.
    """
    total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, q: a + q)

    def uniform(s: Column, draw: int) -> Column:
        return (F.pmod(F.xxhash64(F.lit(seed + draw), F.col("shard"), F.col("level"), s["to_come"]), F.lit(2**31)) + draw) / 2.0**31

    def draw(s: Column, _: Column) -> Column:
        left = (uniform(s, 0) * s["to_come"] < s["wanted"]).cast("long")
        return F.struct((s["to_come"] - 1).alias("to_come"), (s["wanted"] - left).alias("wanted"), (s["got"] + left).alias("got"))

    def one_by_one(s: Column, quota: Column) -> Column:
        start = F.struct(s["to_come"].alias("to_come"), s["wanted"].alias("wanted"), F.lit(0).cast("long").alias("got"))
        return F.aggregate(F.sequence(F.lit(1).cast("long"), quota), start, draw, lambda end: end["got"])

    def at_once(s: Column, quota: Column) -> Column:
        share, others = quota / s["to_come"], s["to_come"] - quota
        variance = s["wanted"] * share * (1 - share) * (s["to_come"] - s["wanted"]) / (s["to_come"] - 1)
        normal = F.sqrt(-2 * F.ln(uniform(s, 1))) * F.cos(2 * math.pi * uniform(s, 2))
        got = F.round(s["wanted"] * share + F.sqrt(variance) * normal).cast("long")
        return F.greatest(F.lit(0).cast("long"), s["wanted"] - others, F.least(quota, s["wanted"], got))

    def source(s: Column, quota: Column) -> Column:
        got = F.when(quota == 0, F.lit(0).cast("long")).when(quota <= EXACT_BLOCKS, one_by_one(s, quota)).otherwise(at_once(s, quota))
        lefts = F.concat(s["left"], F.array(got))
        return F.struct((s["to_come"] - quota).alias("to_come"), (s["wanted"] - F.element_at(lefts, -1)).alias("wanted"), lefts.alias("left"))

    start = F.struct(total.alias("to_come"), F.floor(total / 2).alias("wanted"), F.array().cast("array<long>").alias("left"))
    return F.aggregate("quotas", start, source, lambda s: s["left"])


def plan_mix(documents: DataFrame, weights: Sequence[int] = (1, 2, 3), seed: int = 17) -> DataFrame:
    """What the mix takes of each row of ``documents`` (doc_id, text, source).

    Returns doc_id, size (words), source_size, target (words that its source
    should give), taken (words that the mix takes, repeats counted), copies:
    the shard of each time it is taken, and row_key, which names the row's
    content. ``weights`` are dealt to the sources in order of their code
    points, null last, and begin anew when used up. Null texts have size 0;
    repeated rows are taken alike; other columns are ignored.
    """
    stage = Stager(documents.sparkSession)
    key = row_key()
    rows = stage(documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), key.alias("row_key"),
        F.xxhash64(F.lit(seed), key).alias("draw")), "sizes")
    sources = stage(_targets(rows, weights).withColumn("blocks", F.ceil(F.col("documents") / BLOCK_DOCUMENTS)), "sources")
    same = lambda a, b: a["source"].eqNullSafe(b["source"])

    rows = (rows.join(sources, same(rows, sources)).drop(sources["source"])
            .withColumn("block", F.pmod("draw", "blocks")))
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    blocks = rows.groupBy("source", "block").agg(
        F.sum("size").alias("block_size"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
    permuted = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "block"), "block")
    rest = F.col("target") - F.col("rounds") * F.col("source_size") - F.coalesce(
        F.sum("block_size").over(permuted.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # rest: words that the last round still needs when it reaches the block.
    blocks = (blocks.withColumn("rounds", rounds.cast("long")).withColumn("rest", rest)
              .withColumn("place", F.row_number().over(permuted) - 1))
    blocks = stage(blocks.withColumn("in_last", F.col("rest") > 0), "blocks")

    quotas = blocks.groupBy("source").agg((F.sum("rounds") + F.sum(F.col("in_last").cast("long"))).alias("quota"), F.count(F.lit(1)).alias("blocks"))
    words = sources.agg(F.sum("source_size")).head()[0] or 0
    levels = max(0, (int(words) // SHARD_WORDS).bit_length())
    # One row for each node; a source keeps its place in the arrays.
    ordered = F.sort_array(F.collect_list(F.struct(F.col("source").isNull().alias("last"), "source", "quota", "blocks")))
    tree = quotas.agg(ordered.alias("sources")).select(
        F.transform("sources", lambda s: F.struct(s["source"].alias("source"), s["blocks"].alias("blocks"))).alias("sources"),
        F.col("sources.quota").alias("quotas"), F.lit(0).alias("shard"))
    for level in range(levels):
        if level and level % DEAL_EVERY == 0:
            tree = stage(tree.repartition("shard"), "nodes")
        halves = tree.withColumn("level", F.lit(level)).withColumn("left", _split(seed))
        right = F.zip_with("quotas", "left", lambda q, g: q - g)
        tree = halves.select("sources", F.explode(F.array(
            F.struct(F.col("left").alias("quotas"), (2 * F.col("shard")).alias("shard")),
            F.struct(right.alias("quotas"), (2 * F.col("shard") + 1).alias("shard")))).alias("half")).select("sources", "half.*")
    shares = stage(tree.select("shard", F.explode(F.arrays_zip("sources", "quotas")).alias("s")).select(
        "shard", F.col("s.sources.source").alias("source"), F.col("s.sources.blocks").alias("blocks"), F.col("s.quotas").alias("quota")), "shares")

    # A share is a range of the source's blocks in permuted order, round after round.
    end = F.sum("quota").over(Window.partitionBy("source").orderBy("shard"))
    drawn = (shares.withColumn("end", end).where(F.col("quota") > 0)
             .select("source", "shard", "blocks", F.explode(F.sequence(F.col("end") - F.col("quota"), F.col("end") - 1)).alias("n"))
             .select("source", "shard", F.pmod("n", "blocks").alias("place"), F.floor(F.col("n") / F.col("blocks")).alias("round")))
    to_shards = (blocks.join(drawn, same(blocks, drawn) & (blocks["place"] == drawn["place"])).drop(drawn["source"])
                 .groupBy("source", "block").agg(
                     F.sort_array(F.collect_list(F.struct("round", "shard"))).alias("drawn"), F.first("rounds").alias("rounds"),
                     F.first("rest").alias("rest"), F.first("block_size").alias("block_size")))
    to_shards = stage(to_shards, "blocks-to-shards")

    found = rows.join(to_shards, same(rows, to_shards) & (rows["block"] == to_shards["block"]), "left").drop(to_shards["source"], to_shards["block"])
    # The block in which the last round ends is taken as far as it is needed.
    is_cut = F.col("rest").between(0, F.col("block_size"))
    before = F.sum("size").over(Window.partitionBy("source", "block").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1))
    enough = is_cut & (F.coalesce(before, F.lit(0)) + F.col("size") / 2 > F.col("rest"))
    copies = F.coalesce(F.filter("drawn", lambda d: (d["round"] < F.col("rounds")) | ~F.col("enough")), F.array().cast("array<struct<round:long,shard:int>>"))
    return (found.withColumn("enough", enough).withColumn("copies", copies)
            .select("doc_id", "size", "source_size", "target", (F.size("copies") * F.col("size")).cast("long").alias("taken"),
                    F.col("copies.shard").alias("copies"), "row_key"))


def row_key() -> Column:
    return F.unhex(F.md5(F.concat(text_key(), F.to_json(F.struct("doc_id", "source")).cast("binary"))))


def mix_documents(documents: DataFrame, weights: Sequence[int] = (1, 2, 3), seed: int = 17) -> DataFrame:
    """``documents`` as the mix takes them, each row as often as :func:`plan_mix` says, in shuffled order within shards.

    Rows whose text is null or has no word are left out, as a mix counts words. All columns stay.
    """
    # Equal rows share a key and a plan, up to where the last round ends among them.
    taken = plan_mix(documents, weights, seed).groupBy("row_key").agg(F.array_sort(F.collect_list("copies")).alias("plans"))
    same_rows = Window.partitionBy("row_key").orderBy(F.lit(1))
    return (with_row(documents, row_key().alias("row_key")).join(taken, "row_key")
            .withColumn("copies", F.get("plans", F.row_number().over(same_rows) - 1))
            .withColumn("shard", F.explode("copies"))
            .repartition("shard").sortWithinPartitions("shard", F.xxhash64(F.lit(seed + 1), "row_key"))
            .select(*own_columns(documents.columns)))
