"""The most similar rows by the labels they share, exact at any size.

Rows with equal label sets are handled as one.  Sets of few labels are never
compared in pairs: among all sets that hold the same labels, the smallest ones
are most similar to each of them, so a set needs only the first few that hold
what it shares with them.  This is looked up for every choice of its labels,
however many sets have a label.

Larger sets have too many such choices.  They are searched in rounds of falling
similarity: two sets at least ``t`` alike share a label among the rarest few of
each, so a round compares only sets that meet there.  A set that has found
enough neighbours at ``t`` is done, since all others are less alike; later
rounds, which look at more frequent labels, serve the rest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.operators.ranks import global_position
from folio.session import scratch_path
from folio.sources.reports import write_result

#: Least similarity of each round (binary fractions, so that prefix lengths are exact).
ROUNDS = (0.5, 0.25, 0.125, 0.0)
#: Labels of the largest sets that are looked up by every choice of their labels (1,023 of them).
FEW_LABELS = 10


def _kept(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    write_result(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _rarest(labels: Column, least: float) -> Column:
    """The labels of which two sets at least ``least`` alike must share one."""
    n = F.size(labels)
    return F.slice(labels, F.lit(1), n - F.ceil(n * F.lit(least)).cast("int") + 1)


def label_sets(rows: DataFrame, key: str, labels: str, members: int) -> tuple[DataFrame, DataFrame]:
    """``(key, set_id)`` of every row with labels, and ``(set_id, labels, members)`` of every distinct set.

    Labels of a set stand from the rarest to the most frequent; ``members``
    holds the first keys that have the set.  Null and empty labels don't count.
    """
    tidy = F.array_sort(F.array_distinct(F.filter(labels, lambda x: x.isNotNull() & (x != ""))))
    own = _kept(rows.select(F.col(key).alias("key"), tidy.alias("labels")).where(F.size("labels") > 0)
                .withColumn("set_id", F.sha2(F.to_json("labels"), 256)), "labelled-rows")
    first = Window.partitionBy("set_id").orderBy("key")
    heads = own.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= members) \
        .groupBy("set_id").agg(F.first("labels").alias("labels"), F.array_sort(F.collect_list("key")).alias("members"))
    spelled = _kept(heads, "label-sets")
    each = spelled.select("set_id", F.explode("labels").alias("label"))
    frequency = each.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    ordered = each.join(frequency, "label").groupBy("set_id") \
        .agg(F.array_sort(F.collect_list(F.struct("n", "label"))).alias("_l")) \
        .select("set_id", F.col("_l.label").alias("labels"))
    return own.select("key", "set_id"), _kept(ordered.join(spelled.select("set_id", "members"), "set_id"), "ordered-sets")


def _choices(labels: Column) -> Column:
    """A hash of every choice of ``labels``; the bits of its place in the array tell which ones it takes."""
    return F.aggregate(labels, F.array(F.lit(0).cast("long")),
                       lambda found, label: F.concat(found, F.transform(found, lambda x: F.xxhash64(x, label))))


def _first(near: DataFrame, n: int, by: str, then: str) -> DataFrame:
    """The ``n`` most similar rows of every ``by``, numbered in ``_n``; ties go to the smaller ``then``."""
    order = Window.partitionBy(by).orderBy(F.desc("similarity"), then)
    return near.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= n)


def shared_choices(sets: DataFrame, n: int) -> DataFrame:
    """``(place, other, similarity)``: for every choice of a set's labels, the first ``n`` sets that hold it.

    ``sets`` has ``place`` and ``labels``.  Smaller sets come first, then those
    with a smaller ``place``.  ``similarity`` is what sharing just these labels
    gives, so the highest one of two sets is theirs, if no ``n`` sets come
    before.  The rows grow with the sets, not with how many share a label.
    """
    held = sets.select("place", F.size("labels").alias("size"), F.posexplode(_choices(F.col("labels"))).alias("taken", "choice")) \
        .where("taken > 0").withColumn("common", F.bit_count("taken"))
    order = Window.partitionBy("choice").orderBy("size", "place").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = [F.nth_value(F.struct("size", "place"), k + 1).over(order) for k in range(n)]
    return held.select("place", "size", "common", F.array(*first).alias("first")) \
        .where(F.col("first")[1].isNotNull() | (F.col("common") == F.col("size"))) \
        .select("place", "size", "common", F.explode(F.array_compact("first")).alias("other")) \
        .select("place", F.col("other.place").alias("other"), (F.col("common") / (F.col("size") + F.col("other.size") - F.col("common"))).alias("similarity"))


def _near_by_choices(sets: DataFrame, n: int) -> DataFrame:
    """``(set_id, similarity, similar_key, _n)``: the ``n`` keys of ``sets`` most similar to each set, its own included."""
    placed = _kept(global_position(sets.withColumn("_key", F.col("members")[0]), ["_key"], "place").drop("_key"), "placed-sets")
    # All rows of a set are brought together once, for both steps.
    pairs = shared_choices(placed, n).repartition("place").groupBy("place", "other").agg(F.max("similarity").alias("similarity"))
    best = _first(pairs, n, "place", "other").drop("_n")
    named = best.join(placed.select("place", "set_id"), "place") \
        .join(placed.select(F.col("place").alias("other"), "members"), "other") \
        .select("set_id", "similarity", F.explode("members").alias("similar_key"))
    return _kept(_first(named, n, "set_id", "similar_key"), "similar-sets")


def _near_by_rounds(asked: DataFrame, held: DataFrame, n: int, known: DataFrame | None = None) -> DataFrame:
    """The ``n`` keys of ``held`` and ``known`` that are most similar to each set in ``asked``, as ``_near_by_choices``."""
    left, found = asked, []
    for least in ROUNDS:
        looking = left.select("set_id", "labels", F.explode(_rarest(F.col("labels"), least)).alias("_met"))
        there = held.select(F.col("labels").alias("others"), "members", F.explode(_rarest(F.col("labels"), least)).alias("_met"))
        common, size, other = F.array_intersect("labels", "others"), F.size("labels"), F.size("others")
        # A pair that meets at several labels counts at the rarest only.
        near = looking.join(there, "_met").where((other >= size * least) & (size >= other * least)) \
            .withColumn("_common", common).where(F.col("_common")[0] == F.col("_met")) \
            .withColumn("similarity", F.size("_common") / (size + other - F.size("_common"))) \
            .where(F.col("similarity") >= least) \
            .select("set_id", "similarity", F.explode("members").alias("similar_key"))
        if known is not None:
            near = near.unionByName(known.where(F.col("similarity") >= least).join(left, "set_id", "left_semi").select(near.columns))
        best = _kept(_first(near, n, "set_id", "similar_key"), "similar-sets")
        done = best.where(F.col("_n") == n).select("set_id")
        if least == 0:
            found.append(best)
            break
        found.append(best.join(done, "set_id", "left_semi"))
        left = _kept(left.join(done, "set_id", "left_anti"), "open-sets")
        if left.isEmpty():
            break
    return reduce(DataFrame.unionByName, found)


def most_similar(rows: DataFrame, key: str, labels: str, n: int) -> DataFrame:
    """``(key, rank, similar_key, similarity)``: each row's ``n`` others with the most similar labels.

    ``key`` is unique.  Similarity is the share of common labels among all
    labels of the two rows; ties go to the smaller key.  Rows without labels,
    or sharing none, give no row.
    """
    own, sets = label_sets(rows, key, labels, n + 1)
    few, many = sets.where(F.size("labels") <= FEW_LABELS), sets.where(F.size("labels") > FEW_LABELS)
    lists = _near_by_choices(few, n + 1)
    if not many.isEmpty():
        lists = _near_by_rounds(few, many, n + 1, lists).unionByName(_near_by_rounds(many, sets, n + 1))
    # A row's own place in its set's list goes; the others move up.
    lists = lists.groupBy("set_id").agg(F.array_sort(F.collect_list(F.struct("_n", "similar_key", "similarity"))).alias("_list"))
    return own.join(lists, "set_id") \
        .select("key", F.posexplode(F.slice(F.filter("_list", lambda x: x["similar_key"] != F.col("key")), 1, n))) \
        .select("key", (F.col("pos") + 1).cast("int").alias("rank"), "col.similar_key", "col.similarity")
