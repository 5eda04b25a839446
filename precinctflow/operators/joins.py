"""Equi-joins between fact tables, and their sizes.

Gold joins link facts to facts on keys with very few values (five boroughs,
one precinct holding a tenth of all stops).  A plain shuffle join sends every
row of one key to one task, so the biggest key decides the run time.
`skew_join` splits each key into several tasks sized by the number of output
pairs that key produces, which it learns from a cheap per-key count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from precinctflow.session import run_folder

# Output pairs one task should produce; a pair may have fifty columns, so these take some seconds.
DEFAULT_PAIRS_PER_TASK = 500_000
# Tasks of one join at most; beyond that, a task takes several cells.
MOST_TASKS = 20_000
# From this many columns on, copying a pair column by column costs more than finding it.
WIDE_COLUMNS = 30
# Wide rows are compared one by one, within groups of keys, if at least this share of all comparisons gives a pair.
LEAST_LOOP_SHARE = 0.05
# Groups of keys at most, and the tasks' worth of pairs that a group should bring on average, as each is a join of its own.
MOST_GROUPS = 256
LEAST_GROUP_TASKS = 2
# Rows that a task of such a loop holds in memory while the other side passes.
LOOP_ROWS = 4_000
# A loop makes pairs so many times faster than the other joins; its tasks get as many more.
LOOP_SPEED = 10
# Rows that a task writes when the sides are stored by group.
STORED_ROWS = 250_000
# Wide rows in one list, more or less.
LISTED_ROWS = 2_000


def join_using(left: DataFrame, right: DataFrame, key: str, split_hot_keys: bool = False) -> DataFrame:
    """Inner join keeping one copy of the key column; NULL keys never match.

    A parent-child join produces about as many rows as it reads, so by
    default it is a plain shuffle join and adaptive execution splits any
    oversized partition on either side at run time
    (`spark.sql.adaptive.skewJoin.enabled`, on in `RECOMMENDED_CONF`).  With
    `split_hot_keys` it runs through `skew_join` instead, which splits by
    output pairs and suits keys that repeat heavily on both sides.
    """
    if not split_hot_keys:
        return left.join(right, on=key, how="inner")
    renamed = right.withColumnRenamed(key, "_right_key")
    joined = skew_join(left, renamed, key, "_right_key")
    return joined.drop("_right_key")


def lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Left join a fact table to a dimension; unmatched facts survive once.

    No broadcast hint: Spark broadcasts the dimension when its measured size
    is under `spark.sql.autoBroadcastJoinThreshold` (adaptive execution
    re-checks at run time) and shuffles otherwise, so a dimension that grows
    never breaks the job.
    """
    out = fact.join(dim, fact[fact_key] == dim[dim_key], "left")
    if fact_key != dim_key:
        out = out.drop(dim[dim_key])
    return out


def key_counts(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per non-NULL key value (partial aggregation happens before the shuffle)."""
    return df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.count("*").alias(name))


def compare_counts(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_name: str = "left_count",
    right_name: str = "right_count",
    key_name: str = "key",
) -> DataFrame:
    """Per key value present on both sides, the row count of each side."""
    lc = key_counts(left, left_key, left_name)
    rc = key_counts(right, right_key, right_name)
    return lc.join(rc, "key", "inner").withColumnRenamed("key", key_name)


def split_plan(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    pairs_per_task: int = DEFAULT_PAIRS_PER_TASK,
    most_right_rows: int | None = None,
) -> DataFrame:
    """(_key, _n_left, _n_right, _left_splits, _right_splits, _cells): rows of each matching key, its grid of tasks and share of tasks.

    A grid has about one cell per `pairs_per_task` output pairs.  Its sides
    follow the row counts, so a cell reads about as many rows from the left as
    from the right, and neither side is read whole by one task.  No cell gets
    more than about `most_right_rows` rows from the right, if given.
    """
    stats = compare_counts(left, right, left_key, right_key, "_n_left", "_n_right", "_key")
    n_left, n_right = F.col("_n_left").cast("double"), F.col("_n_right").cast("double")
    share = n_left * n_right / F.lit(pairs_per_task)
    cells = F.greatest(F.lit(1.0), share)
    across = F.least(n_left, F.greatest(F.lit(1.0), F.ceil(F.sqrt(cells * n_left / n_right))))
    down = F.least(n_right, F.greatest(F.lit(1.0), F.ceil(cells / across)))
    if most_right_rows:
        down = F.greatest(down, F.ceil(n_right / most_right_rows))
    return stats.select(
        "_key", "_n_left", "_n_right",
        across.cast("int").alias("_left_splits"), down.cast("int").alias("_right_splits"), share.alias("_cells"),
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    pairs_per_task: int = DEFAULT_PAIRS_PER_TASK,
) -> DataFrame:
    """Exact many-to-many inner join `left[left_key] == right[right_key]`, all columns of both sides.

    The rows of each key are dealt over a grid (`split_plan`): a left row gets
    one line of it and is copied to that line's cells, a right row one column.
    Every matching pair meets in exactly one cell, so the result equals the
    plain join.

    Rows of a split side are first collapsed into (distinct row, copies) by a
    partial aggregation, and the copies of one row are dealt over as many
    chunks as the side has splits, so even a group of identical rows holding a
    third of the table spreads.  Places come from hashing the row with its
    chunk number, never from random numbers, so a recomputed task sends rows
    where they went before.  After the join each pair is repeated by its copy
    count.  Keys with few pairs are neither collapsed nor copied.  Columns must
    be groupable (no map columns).

    The keys are counted when the join is built.  If all pairs fit one task,
    a plain join reads each side once.  Otherwise the join has as many tasks as
    its pairs need, however few bytes it reads.  Whole rows travel as one
    column, which is unpacked last.

    Pairs of wide rows cost most where their columns are copied.  If there are
    many pairs for the number of keys, `loop_join` copies both rows whole.
    Otherwise the right rows of a cell form a list of about `LISTED_ROWS` at
    most, and a left row is unpacked once for the whole list.
    """
    wide = len(left.columns) + len(right.columns) >= WIDE_COLUMNS
    plan = split_plan(left, right, left_key, right_key, pairs_per_task, LISTED_ROWS if wide else None)
    tasks = plan.agg(F.ceil(F.sum("_cells"))).first()[0] or 0
    if tasks <= 1:
        ls, rs = left.alias("_l"), right.alias("_r")
        return ls.join(rs, F.col(f"_l.`{left_key}`") == F.col(f"_r.`{right_key}`")).select("_l.*", "_r.*")
    if wide:
        keys = plan.select("_key", "_n_left", "_n_right", F.pmod(F.hash("_key"), F.lit(MOST_GROUPS)).alias("_group"))
        pairs = F.sum(F.col("_n_left").cast("double") * F.col("_n_right"))
        groups = keys.groupBy("_group").agg(F.sum("_n_left").alias("n_left"), F.sum("_n_right").alias("n_right"), pairs.alias("pairs")).collect()
        n_pairs = sum(g.pairs for g in groups)
        enough = n_pairs >= LEAST_GROUP_TASKS * pairs_per_task * len(groups)
        if enough and n_pairs >= LEAST_LOOP_SHARE * sum(g.n_left * g.n_right for g in groups):
            return loop_join(left, right, left_key, right_key, keys.select("_key", "_group"), groups, LOOP_SPEED * pairs_per_task)

    def prepare(df: DataFrame, key: str, own: str, other: str, row: str) -> DataFrame:
        packed = df.select(F.col(f"`{key}`").alias("_own_key"), F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(row))
        with_plan = packed.join(plan, F.col("_own_key") == F.col("_key"), "inner").select(row, "_key", own, other)
        hot = F.col(own) > 1
        distinct_rows = with_plan.where(hot).groupBy(row, "_key", own, other).agg(F.count("*").alias("_m"))
        chunks = F.least(F.col("_m"), F.col(own).cast("long"))
        dealt = distinct_rows.select(
            row, "_key", own, other, "_m", chunks.alias("_k"),
            F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)).alias("_c"),
        )
        per_chunk = F.floor(F.col("_m") / F.col("_k")) + F.when(F.pmod(F.col("_m"), F.col("_k")) > F.col("_c"), 1).otherwise(0)
        split_rows = dealt.select(
            row, "_key", other,
            F.pmod(F.xxhash64(row, F.col("_c")), F.col(own)).cast("int").alias(own),
            per_chunk.cast("long").alias("_copies"),
        )
        whole_rows = with_plan.where(~hot).select(
            row, "_key", other, F.lit(0).alias(own), F.lit(1).cast("long").alias("_copies")
        )
        placed = split_rows.unionByName(whole_rows)
        cells = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        return placed.select(row, "_key", own, cells, "_copies").repartition(min(2 * tasks, MOST_TASKS), "_key", "_left_splits", "_right_splits")

    ls = prepare(left, left_key, "_left_splits", "_right_splits", "_left").alias("_l")
    rs = prepare(right, right_key, "_right_splits", "_left_splits", "_right").alias("_r")
    cell = ("_key", "_left_splits", "_right_splits")
    same_cell = [F.col(f"_l.{c}") == F.col(f"_r.{c}") for c in cell]
    if wide:
        repeated = F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))
        ls = ls.select(*cell, "_left", repeated).alias("_l")
        rs = rs.select(*cell, "_right", repeated).groupBy(*cell).agg(F.collect_list("_right").alias("_rights")).alias("_r")
        lists = ls.join(rs.hint("merge"), same_cell).select("_left.*", "_rights")
        return lists.select(*[F.col(f"`{c}`") for c in left.columns], F.inline("_rights"))
    joined = ls.join(rs.hint("merge"), same_cell)
    copies = F.sequence(F.lit(1).cast("long"), F.col("_l._copies") * F.col("_r._copies"))
    return joined.select("_left", "_right", F.explode(copies)).select("_left.*", "_right.*")


def loop_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, keys: DataFrame, groups: list[Row], pairs_per_task: float
) -> DataFrame:
    """Exact inner join that compares every left row with every right row of the same group of keys.

    `keys` (_key, _group) gives each key its group, `groups` (_group, n_left,
    n_right, pairs) their sizes.  Both rows of a pair are copied whole, which
    pays off if a good part of the comparisons gives pairs.  Both sides are
    stored by group once.  Rows of a group are dealt to tasks whatever their
    key, so no key and no group of copies is hot.
    """
    spark, folder = left.sparkSession, run_folder(left.sparkSession, "links")
    for side, df, key in (("left", left, left_key), ("right", right, right_key)):
        tasks = -(-sum(g[f"n_{side}"] for g in groups) // STORED_ROWS)
        placed = df.join(keys, F.col(f"`{key}`") == F.col("_key")).select(*[F.col(f"`{c}`") for c in df.columns], "_group")
        placed.repartition(min(tasks, MOST_TASKS)).write.partitionBy("_group").parquet(f"{folder}/{side}")
    work = {g["_group"]: g.pairs + LEAST_LOOP_SHARE * g.n_left * g.n_right for g in groups}
    per_task = max(pairs_per_task, sum(work.values()) / MOST_TASKS)

    def dealt(side: str, df: DataFrame, group: int, parts: int) -> DataFrame:
        rows = spark.read.schema(df.schema).parquet(f"{folder}/{side}/_group={group}")
        return rows.repartition(parts) if parts > 1 else rows.coalesce(1)

    joined = []
    for g in groups:
        down = min(MOST_TASKS, -(-g.n_right // LOOP_ROWS))
        across = min(g.n_left, int(work[g["_group"]] / per_task / down) + 1)
        ls, rs = dealt("left", left, g["_group"], across).alias("_l"), dealt("right", right, g["_group"], down).alias("_r")
        same_key = F.col(f"_l.`{left_key}`") == F.col(f"_r.`{right_key}`")
        joined.append(ls.join(rs.hint("shuffle_replicate_nl"), same_key).select("_l.*", "_r.*"))
    while len(joined) > 1:
        joined = [reduce(DataFrame.union, joined[i : i + 16]) for i in range(0, len(joined), 16)]
    return joined[0]


def join_cardinality(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """One row: input row counts and the row count of the inner join, without building pairs."""
    pairs = compare_counts(left, right, left_key, right_key, "l", "r").agg(
        F.coalesce(F.sum(F.col("l") * F.col("r")), F.lit(0)).cast("long").alias("output_rows")
    )
    lrows = left.agg(F.count("*").alias("left_rows"))
    rrows = right.agg(F.count("*").alias("right_rows"))
    return lrows.select(
        "left_rows", rrows.scalar().alias("right_rows"), pairs.scalar().alias("output_rows")
    )
