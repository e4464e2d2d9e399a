"""Opt-in repairs of bad keys and values.

Every repair is deterministic: values that stand in for random choices come
from ``draw`` over the row's own ``line_no``, so reruns, retries and other
partitionings give the same table. Each repaired value is recorded in an
``array<string>`` column (``_repairs`` by default) naming what changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from wardflow.functions.hashing import draw
from wardflow.operators.numbering import BUCKETS, dense_index, ordered_index

REPAIRS = "_repairs"


def with_repairs(df: DataFrame, col: str = REPAIRS) -> DataFrame:
    if col in df.columns:
        return df
    return df.withColumn(col, F.array().cast("array<string>"))


def note_repair(df: DataFrame, name: str, cond: Column, col: str = REPAIRS) -> DataFrame:
    df = with_repairs(df, col)
    return df.withColumn(col, F.when(F.coalesce(cond, F.lit(False)),
                                     F.array_append(F.col(col), F.lit(name))).otherwise(F.col(col)))


def _parent_pool(parents: DataFrame, pk: str, buckets: int) -> tuple[DataFrame, Column]:
    keys = parents.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    n = keys.select(F.count(F.lit(1))).scalar()
    return dense_index(keys, ["_pk"], "_pidx", buckets), n


def remap_orphans(df: DataFrame, fk: str, parents: DataFrame, pk: str | None = None,
                  seed: int = 42, tag: str | None = None, row_keys: Sequence[str] = ("line_no",),
                  include_null: bool = False, buckets: int = BUCKETS,
                  repairs_col: str = REPAIRS) -> DataFrame:
    """Replace a key with no parent by a parent key drawn uniformly."""
    return remap_many(df, [(fk, parents, pk or fk, tag or f"remap:{fk}", include_null)], seed=seed,
                      row_keys=row_keys, buckets=buckets, repairs_col=repairs_col)


def remap_many(df: DataFrame, specs: Sequence[tuple], seed: int = 42,
               row_keys: Sequence[str] = ("line_no",), buckets: int = BUCKETS,
               repairs_col: str = REPAIRS) -> DataFrame:
    """Replace keys with no parent, for several keys: see ``lost_keys`` for ``specs``.

    ``df`` is read once for each key, so it should be a scan rather than a long plan.
    """
    lost = lost_keys(df, specs, seed, row_keys, buckets)
    return replace_keys(df, lost, [spec[0] for spec in specs], row_keys, repairs_col=repairs_col)


def lost_keys(df: DataFrame, specs: Sequence[tuple], seed: int = 42, row_keys: Sequence[str] = ("line_no",),
              buckets: int = BUCKETS) -> DataFrame:
    """The rows of ``df`` with a key that has no parent, and what to put in its place.

    ``specs`` holds (fk, parents, pk, tag, include_null) per key; parents have one
    row per key. An orphan takes a parent key drawn uniformly: the parent keys
    are numbered 0..n-1 (``dense_index``) and it takes number ``pmod(draw, n)``.
    An empty parent table then raises. Where ``tag`` is None, it becomes NULL.

    Only the row's own key and one foreign key at a time cross a shuffle, and what
    is found is a small share of the rows. The numbered parents are merged with
    them, so that they don't pass through the driver. Result: ``row_keys`` and, for the i-th
    key, whether it is lost (``_lost<i>``) and its new value (``_new<i>``).
    """
    types = [df.schema[spec[0]].dataType for spec in specs]
    found = None
    for i, (fk, parents, pk, tag, include_null) in enumerate(specs):
        lines = df.select(*row_keys, F.col(fk).alias("_fk"))
        orphans = (lines.where(F.col("_fk").isNotNull())
                   .join(parents.select(F.col(pk).alias("_parent")), F.col("_fk") == F.col("_parent"), "left_anti"))
        if include_null:
            orphans = orphans.unionByName(lines.where(F.col("_fk").isNull()))
        if tag is None:
            orphans = orphans.withColumn("_pk", F.lit(None).cast(types[i]))
        else:
            pool, n = _parent_pool(parents, pk, buckets)
            pick = F.when(n > 0, F.pmod(draw(seed, tag, *row_keys), n)).otherwise(
                F.raise_error(F.lit(f"no parent rows to repair {fk}")).cast("bigint"))
            orphans = orphans.withColumn("_pick", pick).join(pool.hint("merge"), F.col("_pick") == F.col("_pidx"), "left")
        part = orphans.select(*row_keys, *[F.lit(j == i).alias(f"_lost{j}") for j in range(len(specs))],
                              *[(F.col("_pk") if j == i else F.lit(None)).cast(t).alias(f"_new{j}") for j, t in enumerate(types)])
        found = part if found is None else found.unionByName(part)
    return found.groupBy(*row_keys).agg(*[F.max(f"{c}{i}").alias(f"{c}{i}") for c in ("_lost", "_new") for i in range(len(specs))])


def replace_keys(df: DataFrame, lost: DataFrame, fks: Sequence[str], row_keys: Sequence[str] = ("line_no",),
                 among: Column | None = None, repairs_col: str = REPAIRS) -> DataFrame:
    """Put the new values of ``lost_keys`` into ``df``, or only into its rows that meet ``among``.

    The few rows of ``lost`` are hashed, so that a task sorts nothing but whole lines.
    """
    df = with_repairs(df, repairs_col)
    out = df.join(lost.hint("shuffle_hash"), list(row_keys), "left")
    for i, fk in enumerate(fks):
        hit = F.coalesce(F.col(f"_lost{i}"), F.lit(False))
        hit = hit if among is None else hit & among
        out = out.withColumns({repairs_col: F.when(hit, F.array_append(F.col(repairs_col), F.lit(fk))).otherwise(F.col(repairs_col)),
                               fk: F.when(hit, F.col(f"_new{i}")).otherwise(F.col(fk))})
    return out.select(*df.columns)


def nullify_orphans(df: DataFrame, fk: str, parents: DataFrame, pk: str | None = None,
                    row_key: str = "line_no", repairs_col: str = REPAIRS) -> DataFrame:
    """Set a non-NULL key with no parent to NULL; ``parents`` has one row per key."""
    return remap_many(df, [(fk, parents, pk or fk, None, False)], row_keys=(row_key,), repairs_col=repairs_col)


def impute_number(df: DataFrame, col: str, valid: Column, lo: int, hi: int, seed: int = 42,
                  tag: str | None = None, row_keys: Sequence[str] = ("line_no",), scale: int = 0,
                  repairs_col: str = REPAIRS) -> DataFrame:
    """Replace values failing ``valid`` with a drawn number in [lo, hi].

    ``scale`` > 0 draws in units of 10^-scale (cents for money), so every
    value in the range can come up and the result is exact decimal.
    """
    tag = tag or f"impute:{col}"
    unit = 10 ** scale
    span = (hi - lo) * unit + 1
    drawn = (F.lit(lo * unit) + F.pmod(draw(seed, tag, *row_keys), F.lit(span)))
    dtype = df.schema[col].dataType
    value = (drawn / F.lit(unit)).cast(dtype) if scale else drawn.cast(dtype)
    bad = ~F.coalesce(valid, F.lit(False))
    df = note_repair(df, col, bad, repairs_col)
    return df.withColumn(col, F.when(bad, value).otherwise(F.col(col)))


def impute_category(df: DataFrame, col: str, values: Sequence[str], seed: int = 42,
                    tag: str | None = None, row_keys: Sequence[str] = ("line_no",),
                    repairs_col: str = REPAIRS) -> DataFrame:
    """Replace a value outside ``values`` (NULL included) with a drawn one."""
    tag = tag or f"impute:{col}"
    choices = F.array(*[F.lit(v) for v in values])
    drawn = F.element_at(choices, (F.pmod(draw(seed, tag, *row_keys), F.lit(len(values))) + 1).cast("int"))
    bad = ~F.coalesce(F.col(col).isin(*values), F.lit(False))
    df = note_repair(df, col, bad, repairs_col)
    return df.withColumn(col, F.when(bad, drawn).otherwise(F.col(col)))


def rekey_collisions(df: DataFrame, key: str, existing: DataFrame | None, order: str = "line_no",
                     repairs_col: str = REPAIRS, buckets: int = BUCKETS, largest: int | None = None) -> DataFrame:
    """Give rows whose key is already stored fresh keys above every key in use.

    New keys start at max(stored maximum, batch maximum) + 1 and follow
    ``order``. Rows that do not collide keep their keys. ``largest`` is the
    stored maximum, for an ``existing`` that holds only part of the stored keys.
    """
    df = with_repairs(df, repairs_col)
    if existing is None:
        return df
    stored = existing.select(F.col(key).alias("_sk")).distinct().withColumn("_taken", F.lit(True))
    marked = df.join(stored, F.col(key) == F.col("_sk"), "left").drop("_sk")
    hit = F.coalesce(F.col("_taken"), F.lit(False))
    keep = marked.where(~hit).drop("_taken")
    stored_top = F.lit(largest) if largest is not None else existing.select(F.max(key)).scalar()
    top = F.greatest(stored_top, df.select(F.max(key)).scalar())
    moved = ordered_index(marked.where(hit).drop("_taken"), order, "_new", buckets)
    moved = (moved.withColumn(key, (top + F.col("_new") + F.lit(1)).cast(df.schema[key].dataType))
                  .withColumn(repairs_col, F.array_append(F.col(repairs_col), F.lit(key)))
                  .drop("_new"))
    return keep.unionByName(moved.select(*keep.columns))


_SUFFIXED = r"^(.*)_([1-9][0-9]{0,17})$"


def suffix_duplicates(df: DataFrame, parent: str, name: str, existing: DataFrame | None = None,
                      order: str = "line_no", repairs_col: str = REPAIRS) -> DataFrame:
    """Make (parent, lower(name)) unique by appending the first free '_k'.

    In ``order``, the first line of a (parent, lower(name)) group keeps its
    name unless that name is stored; each later line takes ``name_k`` with
    the smallest k >= 1 whose lower-cased result is not a literal name of
    the parent (incoming or stored) and not given to an earlier line. A
    literal incoming ``X_1`` therefore beats a generated ``X_1``.

    Work stays linear: a group of m lines needing suffixes only tries
    k = 1 .. m + t, where t counts literal names of the form
    ``lower(name)_<k>`` in that parent, because at most t of those k are
    taken.
    """
    df = with_repairs(df, repairs_col)
    low = F.lower(F.col(name))
    df = df.withColumn("_low", low)
    literal = df.select(parent, "_low")
    if existing is not None:
        stored = existing.select(parent, F.lower(F.col(name)).alias("_low"))
        literal = literal.unionByName(stored)
        stored_pairs = stored.distinct().withColumn("_in_store", F.lit(1))
        df = df.join(stored_pairs, [parent, "_low"], "left")
    else:
        df = df.withColumn("_in_store", F.lit(0))
    w = Window.partitionBy(parent, "_low").orderBy(order)
    df = df.withColumn("_pos", F.row_number().over(w) - 1 + F.coalesce(F.col("_in_store"), F.lit(0)))
    keep = df.where(F.col("_pos") == 0)
    todo = df.where(F.col("_pos") > 0)
    taken = (literal.distinct().where(F.col("_low").rlike(_SUFFIXED))
             .select(parent,
                     F.regexp_extract("_low", _SUFFIXED, 1).alias("_low"),
                     F.regexp_extract("_low", _SUFFIXED, 2).cast("bigint").alias("_k")))
    need = todo.groupBy(parent, "_low").agg(F.max("_pos").alias("_m"))
    bound = (need.join(taken.groupBy(parent, "_low").agg(F.count(F.lit(1)).alias("_t")),
                       [parent, "_low"], "left")
                 .select(parent, "_low", (F.col("_m") + F.coalesce(F.col("_t"), F.lit(0))).alias("_top")))
    cands = bound.select(parent, "_low", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_top"))).alias("_k"))
    free = cands.join(taken, [parent, "_low", "_k"], "left_anti")
    free = free.withColumn("_pos", F.row_number().over(Window.partitionBy(parent, "_low").orderBy("_k")))
    named = (todo.join(free, [parent, "_low", "_pos"], "inner")
             .withColumn(name, F.concat(F.col(name), F.lit("_"), F.col("_k").cast("string")))
             .withColumn(repairs_col, F.array_append(F.col(repairs_col), F.lit(name)))
             .drop("_k"))
    cols = [c for c in keep.columns]
    return keep.unionByName(named.select(*cols)).drop("_low", "_pos", "_in_store")


def fill_from_parent(df: DataFrame, col: str, parents: DataFrame, pk: str | None = None,
                     seed: int = 42, tag: str | None = None, row_keys: Sequence[str] = ("line_no",),
                     only_null: bool = False, buckets: int = BUCKETS) -> DataFrame:
    """Overwrite ``col`` (or only its NULLs) with parent keys drawn with replacement."""
    pk = pk or col
    tag = tag or f"fill:{col}"
    pool, n = _parent_pool(parents, pk, buckets)
    target = F.col(col).isNull() if only_null else F.lit(True)
    keep = df.where(~target) if only_null else None
    todo = df.where(target) if only_null else df
    pick = F.when(n > 0, F.pmod(draw(seed, tag, *row_keys), n)).otherwise(
        F.raise_error(F.lit(f"no parent rows to fill {col}")).cast("bigint"))
    filled = (todo.withColumn("_pick", pick).join(pool, F.col("_pick") == F.col("_pidx"), "inner")
              .withColumn(col, F.col("_pk").cast(df.schema[col].dataType)).drop("_pick", "_pidx", "_pk"))
    return filled if keep is None else keep.unionByName(filled.select(*keep.columns))


def _free_assignment(rows: DataFrame, left: str, right: str, taken: DataFrame, pool: Column,
                     seed: int, tag: str) -> tuple[DataFrame, DataFrame]:
    """Give the n-th row (in line order) of each ``left`` value its n-th free ``right``.

    Free values are the members of ``pool`` (an array of every parent
    value) not paired with that ``left`` value in ``taken``, visited in the
    order of a draw per pair, which stands in for repeated random tries.
    Returns (assigned rows, rows left without a free value).
    """
    owners = rows.select(left).distinct()
    cands = owners.select(left, F.explode(pool).alias("_cand"))
    free = cands.join(taken.select(F.col(left), F.col(right).alias("_cand")), [left, "_cand"], "left_anti")
    free = free.withColumn("_fpos", F.row_number().over(
        Window.partitionBy(left).orderBy(draw(seed, tag, F.col(left), F.col("_cand")), "_cand")))
    ranked = rows.withColumn("_fpos", F.row_number().over(Window.partitionBy(left).orderBy("line_no")))
    joined = ranked.join(free, [left, "_fpos"], "left")
    got = F.col("_cand").isNotNull()
    assigned = (joined.where(got).withColumn(right, F.col("_cand").cast(rows.schema[right].dataType))
                .withColumn(REPAIRS, F.array_append(F.col(REPAIRS), F.lit(right)))
                .drop("_cand", "_fpos"))
    return assigned, joined.where(~got).drop("_cand", "_fpos")


def reassign_pairs(df: DataFrame, left: str, right: str, left_parents: DataFrame,
                   right_parents: DataFrame, existing: DataFrame | None = None, seed: int = 42,
                   tag: str = "pairs", stage=None) -> DataFrame:
    """Resolve (left, right) pairs that are already taken.

    A pair is taken when it is stored or held by an earlier line. Such a
    line moves to a free ``right`` value for its ``left`` value; when none
    is left, its ``left`` value is redrawn once and it tries again. Lines
    that still find nothing get ``_unresolved`` = true. Lines whose pair is
    free keep their values.

    The candidate list for a colliding ``left`` value is every ``right``
    parent, so ``right_parents`` must be a small reference table (such as
    the department list); it is aggregated into one array.
    """
    df = with_repairs(df)
    ranked = df.withColumn("_n", F.row_number().over(Window.partitionBy(left, right).orderBy("line_no")))
    if existing is not None:
        stored = existing.select(left, right).distinct().withColumn("_stored", F.lit(True))
        ranked = ranked.join(stored, [left, right], "left")
    else:
        ranked = ranked.withColumn("_stored", F.lit(None).cast("boolean"))
    clash = (F.col("_n") > 1) | F.coalesce(F.col("_stored"), F.lit(False))
    stage = stage or (lambda frame, name: frame)
    ranked = stage(ranked.withColumn("_clash", clash).drop("_n", "_stored"), f"{tag}-clashes")
    kept = ranked.where(~F.col("_clash")).drop("_clash")
    todo = ranked.where(F.col("_clash")).drop("_clash")
    taken = kept.select(left, right)
    if existing is not None:
        taken = taken.unionByName(existing.select(left, right))
    pool = right_parents.select(F.array_sort(F.collect_set(right)).alias("_pool")).scalar()
    first, rest = _free_assignment(todo, left, right, taken, pool, seed, f"{tag}:1")
    first = stage(first, f"{tag}-first-pass")
    rest = fill_from_parent(rest, left, left_parents, seed=seed, tag=f"{tag}:{left}")
    rest = rest.withColumn(REPAIRS, F.array_append(F.col(REPAIRS), F.lit(left)))
    taken2 = taken.unionByName(first.select(left, right))
    second, left_over = _free_assignment(rest, left, right, taken2, pool, seed, f"{tag}:2")
    cols = kept.columns
    return (kept.withColumn("_unresolved", F.lit(False))
            .unionByName(first.select(*cols).withColumn("_unresolved", F.lit(False)))
            .unionByName(second.select(*cols).withColumn("_unresolved", F.lit(False)))
            .unionByName(left_over.select(*cols).withColumn("_unresolved", F.lit(True))))


def regenerate_phones(df: DataFrame, owner: str, phone: str, existing: DataFrame | None = None,
                      seed: int = 42, tag: str = "phones", prefix: str = "01", digits: int = 9,
                      stage=None) -> DataFrame:
    """Replace a NULL phone, or one the owner already holds, by a fresh number.

    A fresh number is ``prefix`` plus ``digits`` digits that the owner does not
    hold yet. An owner with m lines to fill and t numbers is offered m + t
    distinct candidates; at most t of them are taken, so the n-th line gets the
    n-th free one and none is left without. ``_unresolved`` is true only where
    the owner is NULL.
    """
    df = with_repairs(df)
    ranked = df.withColumn("_n", F.when(F.col(phone).isNotNull(), F.row_number().over(
        Window.partitionBy(owner, phone).orderBy("line_no"))))
    if existing is not None:
        stored = existing.select(owner, phone).distinct().withColumn("_stored", F.lit(True))
        ranked = ranked.join(stored, [owner, phone], "left")
    else:
        ranked = ranked.withColumn("_stored", F.lit(None).cast("boolean"))
    need = F.col(phone).isNull() | (F.col("_n") > 1) | F.coalesce(F.col("_stored"), F.lit(False))
    stage = stage or (lambda frame, name: frame)
    ranked = stage(ranked.withColumn("_need", need).drop("_n", "_stored"), f"{tag}-needs")
    kept = ranked.where(~F.col("_need")).drop("_need")
    todo = ranked.where(F.col("_need")).drop("_need").withColumn(
        "_place", F.row_number().over(Window.partitionBy(owner).orderBy("line_no")))
    taken = kept.select(owner, phone)
    if existing is not None:
        taken = taken.unionByName(existing.select(owner, phone))
    taken = taken.distinct()
    need = todo.where(F.col(owner).isNotNull()).groupBy(owner).agg(F.max("_place").alias("_m"))
    offered = need.join(taken.groupBy(owner).agg(F.count(F.lit(1)).alias("_t")), owner, "left")
    steps = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_m") + F.coalesce(F.col("_t"), F.lit(0))))
    # The step has no factor in common with a power of ten, so an owner's candidates all differ.
    number = F.pmod(F.pmod(draw(seed, tag, F.col(owner)), F.lit(10 ** digits)) + F.col("_k") * F.lit(618_033_989),
                    F.lit(10 ** digits))
    candidates = offered.select(owner, steps.alias("_k")).withColumn(
        "_fresh", F.concat(F.lit(prefix), F.lpad(number.cast("string"), digits, "0")))
    free = candidates.join(taken.withColumnRenamed(phone, "_fresh"), [owner, "_fresh"], "left_anti")
    free = free.select(owner, "_fresh", F.row_number().over(Window.partitionBy(owner).orderBy("_k")).alias("_place"))
    filled = (todo.join(free, [owner, "_place"], "left").withColumn(phone, F.coalesce("_fresh", phone))
              .withColumn(REPAIRS, F.when(F.col("_fresh").isNotNull(), F.array_append(F.col(REPAIRS), F.lit(phone)))
                          .otherwise(F.col(REPAIRS))))
    cols = kept.columns
    return kept.withColumn("_unresolved", F.lit(False)).unionByName(
        filled.select(*cols, F.col("_fresh").isNull().alias("_unresolved")))
