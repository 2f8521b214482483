"""Fingerprints of whole texts that show which passages differ between versions.

A fingerprint is an invertible Bloom lookup table over the digests of a text's
passages and of the text as a whole. A passage ends with its line, or where a
hash of the words says so: after an edit, the cuts soon are the same again. Each
row of the table has one cell for each digest: a count, an exclusive or of
digests, and one of their checksums. In a table of two texts, what both have
cancels. A cell left with a single digest gives it away; taking it out of the
other rows frees more, until all differing digests are recovered.

That fails when too many differ. So a comparison uses a table as wide as its
texts need, and makes its rows one after the other until nothing is left. All
of it is plain column expressions on the row at hand, in time about linear in
the texts' length; nothing is stored or shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words in a passage on average, if its line is long enough.
PASSAGE_WORDS = 6
# A fingerprint has three rows of 2**3 cells.
ROWS, WIDTH_BITS = 3, 3
# A comparison's rows have 2**2 cells or more for each digest: most differing ones are alone in the first row.
SPARE_BITS = 2
# Each row looks at other bits of the digests. After 64 rows, all bits have led: no two digests share all their cells.
DIGEST_BITS, TURN = 64, 17


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and use it several times."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def passage_digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's passages, and one of the whole text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def cut(words: Column) -> Column:
        # Two words decide, as a single one may be too frequent or too rare.
        ends = lambda w, i: F.pmod(F.xxhash64(w, F.get(words, i + 1)), F.lit(PASSAGE_WORDS)) == 0
        return F.split(F.array_join(F.transform(words, lambda w, i: F.when(ends(w, i), F.concat(w, F.lit("\n"))).otherwise(w)), ""), "\n+")

    pieces = F.filter(_let(F.regexp_extract_all(text, F.lit(r"\S++\s*+"), F.lit(0)), cut), lambda p: p != "")
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), F.transform(pieces, lambda p: F.xxhash64(p, F.lit(0)))))


def _turned(digest: Column, by: Column) -> Column:
    """The digest with its first ``by`` bits moved to its end."""
    return F.call_function("shiftleft", digest, by).bitwiseOR(F.call_function("shiftrightunsigned", digest, DIGEST_BITS - by))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest)


def _xor(values: Column, of: Callable[[Column], Column]) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda x, v: x.bitwiseXOR(of(v)))


def filled_cells(digests: Column, row: Column, bits: Column) -> Column:
    """The filled cells of a row of ``2**bits``: ``cell``, ``n``, ``digest`` and ``check``.

    A digest's cell is given by its first bits, after turning it by the row's
    share. It is kept as turned.
    """

    def cut(ordered: Column, unused: Column) -> Column:
        number = lambda digest: F.call_function("shiftrightunsigned", digest, unused)
        # Once sorted, the digests of a cell lie together.
        first = lambda i: F.coalesce(number(F.get(ordered, i).bitwiseXOR(F.get(ordered, i - 1))) != 0, F.lit(True))
        cell = lambda at, n, digest, check: F.struct(number(at).alias("cell"), n.alias("n"), digest.alias("digest"), check.alias("check"))
        several = lambda own: cell(F.get(own, F.lit(0)), F.size(own), _xor(own, lambda d: d), _xor(own, _check))

        def made(starts: Column) -> Column:
            def between(start: Column, k: Column) -> Column:
                n, digest = F.coalesce(F.get(starts, k + 1), F.size(ordered)) - start, F.get(ordered, start)
                # Most cells have a single digest, which needs no sums.
                return F.when(n == 1, cell(digest, F.lit(1), digest, _check(digest))).otherwise(_let(F.slice(ordered, start + 1, n), several))

            return F.transform(starts, between)

        places = F.when(F.size(ordered) > 0, F.sequence(F.lit(0), F.size(ordered) - 1)).otherwise(F.expr("cast(array() as array<int>)"))
        return _let(F.filter(places, first), made)

    turned = _let(F.pmod(row * TURN, F.lit(DIGEST_BITS)), lambda by: F.transform(digests, lambda d: _turned(d, by)))
    return _let(DIGEST_BITS - bits, lambda unused: _let(F.sort_array(turned), lambda ordered: cut(ordered, unused)))


def fingerprint(digests: Column) -> Column:
    """A text's table as a string: row, cell, count, digests and checksums of each filled cell, in base 64."""
    padded = lambda value, digits: F.lpad(F.hex(value), digits, "0")
    row = lambda r: F.transform(
        filled_cells(digests, F.lit(r), F.lit(WIDTH_BITS)),
        lambda c: F.concat(padded(F.lit(r), 2), padded(c["cell"], 2), padded(c["n"], 8), padded(c["digest"], 16), padded(c["check"], 16)),
    )
    return F.base64(F.unhex(F.array_join(F.concat(*(row(r) for r in range(ROWS))), "")))


def differences(old: Column, new: Column) -> Column:
    """All digests that only one of two arrays has, as ``old`` and ``new``. Neither array has a digest twice."""

    def next_row(state: Column, row: Column) -> Column:
        bits = F.ceil(F.log2(F.size(state["old"]) + F.size(state["new"]) + 1)).cast("int") + SPARE_BITS
        cells = filled_cells(F.concat(state["old"], state["new"]), row, bits)
        back = DIGEST_BITS - F.pmod(row * TURN, F.lit(DIGEST_BITS))

        def recover(left: Column) -> Column:
            alone = F.transform(F.filter(left, lambda c: c["check"] == _check(c["digest"])), lambda c: _turned(c["digest"], back))
            return _let(alone, lambda free: F.struct(
                F.array_except(state["old"], free).alias("old"), F.array_except(state["new"], free).alias("new"),
                F.concat(state["found"], free).alias("found"), (F.size(free) == F.size(left)).alias("done"),
            ))

        rest = F.filter(cells, lambda c: (c["digest"] != 0) | (c["check"] != 0))
        # Once all is found, the remaining rows cost next to nothing.
        return F.when(state["done"], state).otherwise(_let(rest, recover))

    start = F.struct(old.alias("old"), new.alias("new"), F.expr("cast(array() as array<bigint>)").alias("found"), F.lit(False).alias("done"))
    end = F.aggregate(F.sequence(F.lit(0), F.lit(DIGEST_BITS - 1)), start, next_row, lambda state: state["found"])
    return _let(end, lambda found: F.struct(F.array_intersect(old, found).alias("old"), F.array_intersect(new, found).alias("new")))


def compare_versions(texts: DataFrame, base: str, others: list[str]) -> DataFrame:
    """Fingerprint the text in column ``base`` and those in ``others``, and liken them.

    Returns ``row`` (all other columns of ``texts``), ``<column>_fingerprint``
    for each text and ``near_<other>``: the share of passages that ``base`` and
    the other text have in common, from 0 to 1, as their tables tell.
    Equal texts have equal fingerprints and a likeness of 1; a missing text
    counts as empty. Repeated rows stay apart, and no rows give no rows.
    """
    names = [base, *others]
    own = F.struct(*(F.col(f"`{c}`") for c in texts.columns if c not in names)).alias("row")
    digested = texts.select(own, *(passage_digests(F.col(f"`{n}`")).alias(f"text{i}") for i, n in enumerate(names)))

    def likeness(other: str) -> Column:
        both = F.size("text0") + F.size(other)
        apart = _let(differences(F.col("text0"), F.col(other)), lambda d: F.size(d["old"]) + F.size(d["new"]))
        return _let(apart, lambda n: (both - n) / (both + n))

    return digested.select(
        "row", *(fingerprint(F.col(f"text{i}")).alias(f"{n}_fingerprint") for i, n in enumerate(names)),
        *(likeness(f"text{i}").alias(f"near_{o}") for i, o in enumerate(others, 1)),
    )
