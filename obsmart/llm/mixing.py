"""Mixing a corpus to target weights by iterative proportional fitting.

Documents fall into cells by source, language and topic. The tokens wanted
from each cell are scaled, one dimension after the other, until every source,
language and topic has its target share; no cell is asked for more than it
holds. A document then stays with its cell's probability, which depends on
nothing but the row itself, so a retried task makes the same choice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsmart.session import BROADCAST_MAX_ROWS, ensure_checkpoint_dir

# Sweeps between two looks at whether the fit still moves.
SWEEPS_AT_ONCE = 3


def kind_of_text(text: Column) -> Column:
    """What sort of writing a text is, for corpora that carry no topic labels."""
    n = F.length(text)
    lines = F.regexp_count(text, F.lit("\n")) + 1
    return (
        F.when(F.coalesce(n, F.lit(0)) == 0, "empty")
        .when(F.regexp_count(text, F.lit(r" \| ")) * 40 > n, "table")
        .when(n < 600, "note")
        .when(lines * 80 > n, "list")
        .when(n < 6000, "article")
        .otherwise("long read")
    )


def raked(cells: DataFrame, temper: dict[str, float], share: float, sweeps: int = 60, tolerance: float = 0.001) -> DataFrame:
    """Add ``wanted`` (tokens to keep of each cell) to a table of cells with their ``tokens``.

    A value's target is proportional to its tokens to the power
    ``temper[dimension]``: 1 keeps the natural mix, 0 makes all values equal.
    The targets add up to ``share`` of all tokens. Fitting ends when three
    sweeps move no cell by more than ``tolerance``, or after ``sweeps`` sweeps.
    Where cells can't supply what a target asks for, they give all they have.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    within = {d: Window.partitionBy(d) for d in temper}
    state = cells.select(*temper, "tokens", F.col("tokens").cast("double").alias("wanted")).checkpoint(eager=True)
    total = float(state.agg(F.sum("tokens")).first()[0] or 0)
    for d, power in temper.items():
        pull = F.pow(F.sum("tokens").cast("double"), F.lit(power))
        whole = float(state.groupBy(d).agg(pull.alias("pull")).agg(F.sum("pull")).first()[0] or 1)
        own = F.pow(F.sum("tokens").over(within[d]).cast("double"), F.lit(power))
        state = state.withColumn(f"target_{d}", own * (share * total / whole))
    for _ in range(0, sweeps, SWEEPS_AT_ONCE):
        state = state.withColumn("before", F.col("wanted"))
        for d in [*temper] * SWEEPS_AT_ONCE:
            scale = F.col(f"target_{d}") / F.sum("wanted").over(within[d])
            state = state.withColumn("wanted", F.least(F.col("tokens").cast("double"), F.col("wanted") * scale))
        state = state.checkpoint(eager=True)
        moved = state.agg(F.max(F.abs(F.col("wanted") / F.col("before") - 1))).first()[0]
        if (moved or 0.0) <= tolerance:
            break
    return state.select(*temper, "tokens", "wanted")


def mix(
    docs: DataFrame,
    topic: Column,
    temper: dict[str, float],
    share: float,
    seed: int = 7,
) -> DataFrame:
    """A sample of ``docs`` whose tokens are spread over sources, languages and topics as wanted.

    ``temper`` has the powers for ``source``, ``lang`` and ``topic`` (see
    ``raked``). Returns ``row`` (the document's own columns), ``topic``,
    ``tokens`` (estimated from the text's bytes; at least 1) and
    ``probability``. Null is a value like any other in each dimension.
    Repeated rows share their fate.
    """
    tokens = F.greatest(F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4), F.lit(1)).cast("long")
    kept = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    chance = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(2**40)) / F.lit(float(2**40))
    keyed = docs.select(kept, F.col("source"), F.col("lang"), topic.alias("topic"), tokens.alias("tokens"), chance.alias("chance"))
    cells = raked(keyed.groupBy("source", "lang", "topic").agg(F.sum("tokens").alias("tokens")), temper, share)
    rates = cells.select(
        *(F.col(d).alias(f"_{d}") for d in temper), (F.col("wanted") / F.col("tokens")).alias("probability")
    )
    same = [F.col(d).eqNullSafe(F.col(f"_{d}")) for d in temper]
    if cells.count() <= BROADCAST_MAX_ROWS:
        rates = F.broadcast(rates)
    return keyed.join(rates, same).where("chance < probability").select("row", "topic", "tokens", "probability")
