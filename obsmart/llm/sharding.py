"""Shards cut from a Hilbert curve through the documents' metadata.

Every dimension is quantised into equally filled steps, which places a
document in a small cube of the metadata space. The Hilbert curve visits all
cubes so that neighbours on it are neighbours in every dimension. Rows sorted
along it and cut into runs give shards that each cover a narrow range of every
dimension, so a filter on any of them skips most files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsmart.llm.storage import stored, with_base

# Each cube's rows are dealt into so many lots, so that a crowded cube can be spread over several tasks.
LOTS = 64
# What a task should get, in units of the rows' weight.
TASK_WEIGHT = 64 * 2**20


def hilbert_index(coordinates: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a point with ``bits``-bit integer coordinates.

    Level by level, from the coarsest: the bits of all coordinates name one of
    the cube's 2**n corners; turning the cube as the curve enters it gives the
    corner's place on the curve, and the next level's turn follows from that.
    """
    n = len(coordinates)
    corners = range(2**n)
    gray = [w ^ (w >> 1) for w in corners]
    turn = lambda v, k: ((v << (k % n)) | (v >> (n - k % n))) & (2**n - 1)
    trailing_ones = lambda w: ((w + 1) & -(w + 1)).bit_length() - 1
    enter = [0 if w == 0 else gray[2 * ((w - 1) // 2)] for w in corners]
    axis = [0 if w == 0 else trailing_ones(w if w % 2 else w - 1) % n for w in corners]
    # For each turn (entry corner e, axis d) and corner: the place w and the next turn.
    steps = []
    for e in corners:
        for d in range(n):
            for corner in corners:
                w = gray.index(turn(corner ^ e, n - (d + 1) % n))
                steps.append((w << 16) | ((e ^ turn(enter[w], d + 1)) * n + (d + axis[w] + 1) % n))
    table = F.array(*map(F.lit, steps))

    def descend(state: Column, level: Column) -> Column:
        corner = F.lit(0)
        for i, c in enumerate(coordinates):
            corner = corner + F.call_function("shiftleft", F.call_function("shiftright", c, level).bitwiseAND(F.lit(1)), F.lit(i))
        step = F.get(table, state["turn"] * 2**n + corner)
        return F.struct(
            (state["index"] * 2**n + F.shiftright(step, 16)).cast("long").alias("index"), step.bitwiseAND(F.lit(0xFFFF)).alias("turn")
        )

    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("turn"))
    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0)), start, descend)["index"]


def even_parts(keyed: DataFrame, parts: int) -> DataFrame:
    """Add ``part``, from 0: runs along ``curve`` and ``lot`` that each have about the same sum of ``weight``.

    The sums are one row for each lot of a cube, a number that the curve's
    resolution bounds, so one task can add them up.
    """
    sums = keyed.groupBy("curve", "lot").agg(F.sum("weight").alias("own"))
    along = Window.orderBy("curve", "lot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.sum("own").over(along) - F.col("own") / 2
    whole = F.sum("own").over(Window.partitionBy())
    part = F.least(F.floor(middle * parts / whole), F.lit(parts - 1)).cast("int")
    return keyed.join(F.broadcast(sums.select("curve", "lot", part.alias("part"))), ["curve", "lot"])


def even_steps(docs: DataFrame, dimensions: list[Column], rows: int, steps: int) -> list[list]:
    """For each dimension, the last values of all but one of ``steps`` runs that hold equally many of the ``rows``.

    Every row counts. The dimensions' distinct values are put in order together,
    one dimension after the other, in as many tasks as they need.
    """
    types = [t for _, t in docs.select(*(d.alias(f"_{i}") for i, d in enumerate(dimensions))).dtypes]
    number = lambda d, t: F.lit(None).cast("double") if t == "string" else d.cast("double")
    text = lambda d, t: d if t == "string" else F.lit(None).cast("string")
    values = F.array(*(
        F.struct(F.lit(i).alias("dimension"), number(d, t).alias("number"), text(d, t).alias("text"))
        for i, (d, t) in enumerate(zip(dimensions, types))
    ))
    order = ["dimension", "number", "text"]
    counts = docs.select(F.inline(values)).groupBy(*order).agg(F.count(F.lit(1)).alias("n")).repartitionByRange(*order)
    # Stored, so that the parts stay the same.
    counts = with_base(stored(counts.withColumn("part", F.spark_partition_id()), "curve-steps"), "part", F.col("n"))
    along = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.col("base") - F.col("dimension") * F.lit(rows).cast("long") + F.sum("n").over(along)
    lasts = F.array(*(F.lit(-(-i * rows // steps)).cast("long") for i in range(1, steps)))
    inside = F.filter(lasts, lambda last: (last > F.col("end") - F.col("n")) & (last <= F.col("end")))
    ended = counts.withColumn("end", end).withColumn("runs", F.size(inside))
    found = [[] for _ in dimensions]
    for row in ended.where("runs > 0").collect():
        # A frequent value may end several runs.
        found[row.dimension] += [row.number if row.text is None else row.text] * row.runs
    return found


def curve_order(docs: DataFrame, dimensions: list[Column], tie: str, bits: int = 4, weight: Column | None = None) -> DataFrame:
    """All rows and columns of ``docs``, stored in the order of the curve, with their ``position`` from 0.

    ``dimensions`` are numbers or strings, which count whole; a null counts as
    the smallest. Rows in the same cube are ordered by a hash of ``tie``, a column
    that tells rows apart, and then by ``tie``. Tasks get equal sums of ``weight``,
    such as the rows' bytes (by default, equal numbers of rows).
    """
    weight = F.lit(1) if weight is None else weight
    types = [t for _, t in docs.select(*(d.alias(f"_{i}") for i, d in enumerate(dimensions))).dtypes]
    dims = [
        F.coalesce(d, F.lit("")) if t == "string" else F.coalesce(d.cast("double"), F.lit(float("-inf"))) for d, t in zip(dimensions, types)
    ]
    known = docs.agg(F.count(F.lit(1)).alias("rows"), F.sum(weight).alias("weight")).first()
    below = lambda d, bounds: F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < d)) if bounds else F.lit(0)
    steps = [below(d, bounds) for d, bounds in zip(dims, even_steps(docs, dims, known["rows"], 2**bits))]
    columns = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    lot = F.pmod(F.xxhash64(tie), F.lit(LOTS))
    keyed = docs.select(columns, hilbert_index(steps, bits).alias("curve"), lot.alias("lot"), F.col(tie).alias("tie"), weight.alias("weight"))
    parts = max(docs.sparkSession.sparkContext.defaultParallelism, -(-int(known["weight"] or 0) // TASK_WEIGHT))
    ordered = even_parts(keyed, parts).repartitionById(parts, F.col("part")).sortWithinPartitions("curve", "lot", "tie")
    # The id holds the partition in its upper bits and the row's place in it in the lower 33.
    laid_out = stored(ordered.select("row", F.monotonically_increasing_id().alias("at")), "curve-order")
    placed = laid_out.select("row", F.shiftright("at", 33).alias("part"), F.col("at").bitwiseAND(F.lit(2**33 - 1)).alias("place"))
    return with_base(placed, "part", F.lit(1)).select("row", (F.col("base") + F.col("place")).alias("position"))


def cut_runs(ordered: DataFrame, shards: int) -> DataFrame:
    """Cut ordered rows into ``shards`` runs whose row counts differ by at most one.

    Returns ``row`` (the document's own columns), ``shard`` and ``slot`` (its
    place in the shard, from 0). With fewer rows than shards, some stay empty.
    """
    total = ordered.count()
    shard = F.expr(f"position * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return ordered.withColumn("shard", shard).select(
        "row", F.col("shard").cast("int"), (F.col("position") - first).cast("long").alias("slot")
    )
