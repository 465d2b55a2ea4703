"""Mixing documents of several sources to target weights.

Every source's documents, in a seeded random order, form one line of words,
which is cut into blocks of equal length.  Sainte-Laguë apportionment hands
out the mix's blocks: each goes to the source with the highest quotient of its
target by (2 * blocks so far + 1).  The method never takes back a block when
more are handed out, so the blocks of every output shard are the difference of
two apportionments: whole numbers that keep the targets over any run of shards.
A source gives its blocks from the start of its line, and starts again when
all are used, so a source is read as a whole number of passes and one part.
"""

from __future__ import annotations

from heapq import heapify, heapreplace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from folio.llm.tables import free_name, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Most sources whose table is sent to every task (some 5 MB).
FEW_SOURCES = 50_000


def targets(sizes: list[int], weights: list[float], share: float = 1.5, most: float = 2.0) -> list[float]:
    """Words wanted of each source: ``share`` of all words, dealt by weight.

    No source gives more than ``most`` times its size; what that leaves over is
    dealt again among the others by weight.
    """
    out = [0.0] * len(sizes)
    open_ = [i for i, (size, weight) in enumerate(zip(sizes, weights)) if size > 0 and weight > 0]
    left = share * sum(sizes)
    while open_:
        each = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if each * weights[i] > most * sizes[i]]
        for i in full or open_:
            out[i] = most * sizes[i] if full else each * weights[i]
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return out


def apportion(weights: list[float], seats: int) -> list[int]:
    """Sainte-Laguë: ``seats`` whole seats to ``weights`` by the highest quotients w / (2s + 1).

    Seats that any divisor of the whole range would give are dealt at once, so
    the work depends on the number of weights only.  Of equal quotients the
    first weight's is taken.
    """
    total, n = sum(weights), len(weights)
    if total <= 0:
        return [0] * n
    sure = seats - n / 2
    dealt = [int(w * sure / total + 0.5) if sure > 0 else 0 for w in weights]
    while sum(dealt) > seats:       # rounding of very large numbers
        dealt[max(range(n), key=dealt.__getitem__)] -= 1
    heap = [(-w / (2 * s + 1), i) for i, (w, s) in enumerate(zip(weights, dealt)) if w > 0]
    heapify(heap)
    for _ in range(seats - sum(dealt)):
        i = heap[0][1]
        dealt[i] += 1
        heapreplace(heap, (-weights[i] / (2 * dealt[i] + 1), i))
    return dealt


def cycled_weights(sources: list[str | None], cycle: tuple[float, ...] = (3, 1, 2)) -> list[float]:
    """Weights that repeat ``cycle`` over the sources in order of code points, null last."""
    order = sorted(range(len(sources)), key=lambda i: (sources[i] is None, sources[i] or ""))
    out = [0.0] * len(sources)
    for place, i in enumerate(order):
        out[i] = cycle[place % len(cycle)]
    return out


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", *,
        weigh=cycled_weights, share: float = 1.5, most: float = 2.0, blocks: int = 20_000,
        shards: int = 100, seed: int = 0, row_col: str | None = None) -> DataFrame:
    """What a mix takes of every document.

    Returns ``(id, source, size, source_size, target, taken, copies, lead, shard)``:
    words in the text, in its source and wanted of the source; words taken,
    as whole copies and, for one document of each source, some leading words
    more; and the output shard that the first copy goes to (null: not taken).
    ``weigh`` gives the sources' weights; ``blocks`` is the least number of
    blocks in a large mix, which has more if a source is small; ``shards`` is
    the number of shards they fill.  Reruns with a seed agree.

    Null texts and texts of white space have size 0 and are never taken.  A
    null source is a source of its own.  Rows that repeat an id are separate
    documents; ``row_col`` names a column to add to the result that tells them
    apart.  An empty table gives an empty result.
    """
    own = [row_col] if row_col else []
    spark = docs.sparkSession
    turn = F.xxhash64(F.col(id_col), F.lit(seed))
    sized = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        turn.alias("turn"), *own), "sized")
    sources = sized.groupBy("source").agg(F.sum("size").alias("size")).sort("source").collect()
    sizes = [r["size"] for r in sources]
    wanted = targets(sizes, weigh([r["source"] for r in sources]), share, most)
    # Rounding to whole blocks costs a source half a block, so a block is small beside the smallest target too.
    length = max(1.0, min([sum(wanted) / blocks, *(w / 100 for w in wanted if w > 0)]))
    total = round(sum(wanted) / length)
    quotas = list(zip(*[apportion(wanted, total * shard // shards) for shard in range(1, shards + 1)]))
    plan = spark.createDataFrame(
        [(n, r["source"], r["size"], target, int(min(quota[-1] * length, most * r["size"])), list(quota))
         for n, (r, target, quota) in enumerate(zip(sources, wanted, quotas))],
        "number int, _source string, source_size long, target double, give long, quotas array<long>")
    if len(sources) <= FEW_SOURCES:
        plan = F.broadcast(plan)
    # Where a document starts on its source's line: the parts before its own, and the documents before it there.
    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("_source"))) \
        .withColumn("part", F.shiftrightunsigned("turn", 52))
    earlier = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("number", "part").agg(F.sum("size").alias("words")) \
        .select("number", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("number", "part").orderBy("turn", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    full = F.when(F.col("source_size") > 0, F.floor(F.col("give") / F.col("source_size"))).otherwise(0)
    once_more = F.greatest(F.lit(0), F.least("size", F.col("give") - F.col("full") * F.col("source_size") - F.col("start")))
    block = F.col("start") / F.lit(length)
    return (placed.join(offsets, ["number", "part"]).withColumn("start", start).withColumn("full", full)
            .withColumn("more", once_more)
            .withColumn("taken", F.col("full") * F.col("size") + F.col("more"))
            .select("id", "source", "size", "source_size", "target", "taken",
                    (F.col("full") + F.when((F.col("more") == F.col("size")) & (F.col("size") > 0), 1).otherwise(0)).alias("copies"),
                    F.when(F.col("more") < F.col("size"), F.col("more")).otherwise(0).alias("lead"),
                    F.when(F.col("taken") > 0, F.size(F.filter("quotas", lambda q: q <= block))).alias("shard"), *own)
            .withColumnRenamed("id", id_col))


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The documents of a mix: each as often as the mix takes it, with unchanged columns.

    ``options`` are those of ``mix``.  A source's last document is taken only
    in part; here it comes whole if the mix takes at least half of it.  Rows
    without an id and rows that repeat one are documents like any other.
    """
    row, times, found = free_name(docs, "_row"), free_name(docs, "_times"), free_name(docs, "_found")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    taken = mix(numbered, id_col, text_col, source_col, row_col=row, **options)
    wanted = taken.select(F.col(row).alias(found),
                          (F.col("copies") + F.when(F.col("lead") * 2 >= F.col("size"), 1).otherwise(0)).cast("int").alias(times)) \
        .where(F.col(times) > 0)
    return numbered.join(wanted, F.col(row) == F.col(found)) \
        .withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times)))).select(*docs.columns)
