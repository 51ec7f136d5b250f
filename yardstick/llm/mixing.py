"""Mixing sources to target weights, with Spark's own functions only.

Temperature mixing gives each source the weight of its token share raised to
an exponent below 1, which lifts small sources.  The exponent is bisected
until the mixture has the wanted entropy or repeats no source too often.  The
weights are then realised exactly: each source is laid out in permutation
after permutation of its documents until its token budget is used up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardstick.llm.shared import kept

#: Documents of a source whose running token sum is taken together.
BLOCK_ROWS = 10_000
#: Plans of at most so many sources are sent to every executor, so that the
#: documents stay where they are; larger ones are joined as Spark sees fit.
SENT_SOURCES = 100_000
#: Exponents tried in one pass over the sources, and passes.
TRIED, PASSES = 17, 6
#: Exponents beyond this leave all but the largest sources out.
HIGHEST = 64


def estimated_tokens(text: Column) -> Column:
    """A quarter of the UTF-8 bytes, rounded up: near the count of common tokenizers, without running one."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4)


def _exponent(sources: DataFrame, total: int, budget: float | None, max_repeats: float, entropy: float | None) -> tuple[float, float]:
    """The least exponent whose mixture keeps to the limits, and its token budget."""
    share = F.log(F.col("tokens") / F.lit(float(total)))
    low, high, chosen = 0.0, 1.0, None
    for _ in range(PASSES + HIGHEST.bit_length()):
        tried = [low + (high - low) * i / (TRIED - 1) for i in range(TRIED)]
        sums = [F.sum(F.exp(share * a)).alias(f"z{i}") for i, a in enumerate(tried)]
        spread = [F.sum(F.exp(share * a) * share).alias(f"e{i}") for i, a in enumerate(tried)]
        found = sources.agg(F.min(share).alias("least"), F.max(share).alias("most"), *sums, *spread).first()
        for i, a in enumerate(tried):
            z = found[f"z{i}"]
            # A source is repeated budget / total * share ** (a - 1) / z times: below exponent 1 the
            # smallest source most and the largest least, above it the other way round.
            often = [math.exp((a - 1) * found[end]) for end in ("least", "most")]
            tokens = budget or total * z / min(often)
            repeats = tokens / total * max(often) / z
            own_entropy = math.log(z) - a * found[f"e{i}"] / z
            if (repeats <= max_repeats * (1 + 1e-9) and (entropy is None or own_entropy <= entropy + 1e-9)):
                chosen = a, tokens
                low, high = tried[max(0, i - 1)], a
                break
        else:
            if high >= HIGHEST:
                raise ValueError(f"no mixture of these sources keeps to max_repeats={max_repeats}, entropy={entropy}, budget={budget}")
            low, high = high, high * 2
    return chosen


def mixing_plan(
    documents: DataFrame,
    source: str,
    tokens: Column,
    order: Column,
    max_repeats: float,
    entropy: float | None,
    budget: float | None,
) -> DataFrame:
    """One row per source: ``source``, ``tokens``, ``weight``, ``repeats``,
    ``passes`` (whole permutations) and ``cut`` (the last ``order`` value of
    the part permutation after them, null for none).

    The part permutation ends with the last document that fits the budget.
    Token sums are taken by source and block first, so that only the block in
    which the budget ends is looked at row by row.
    """
    rows = documents.select(F.col(source).alias("source"), tokens.cast("long").alias("tokens"), order.alias("order"))
    sizes = kept(rows.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows")))
    found = sizes.where("tokens > 0").agg(F.sum("tokens").alias("tokens"), F.max("rows").alias("rows")).first()
    if not found.tokens:
        return sizes.select(
            "source", "tokens", F.lit(0.0).alias("weight"), F.lit(1.0).alias("repeats"), F.lit(1).cast("long").alias("passes"),
            F.lit(None).cast("long").alias("cut"),
        )
    exponent, total = _exponent(sizes.where("tokens > 0"), found.tokens, budget, max_repeats, entropy)
    raised = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / F.lit(float(found.tokens)), F.lit(exponent))).otherwise(0.0)
    norm = sizes.agg(F.sum(raised)).first()[0]
    repeats = F.when(F.col("tokens") > 0, F.round(raised / norm * total / F.col("tokens"), 9)).otherwise(1.0)
    plan = (
        sizes.select("source", "tokens", (raised / norm).alias("weight"), repeats.alias("repeats"))
        .withColumn("due", F.round(F.col("repeats") * F.col("tokens")).cast("long"))
        .withColumn("passes", F.when(F.col("tokens") > 0, F.expr("due div greatest(tokens, 1)")).otherwise(1))
        .withColumn("rest", F.col("due") - F.col("passes") * F.col("tokens"))
    )
    bits = min(40, max(0, math.ceil(math.log2(found.rows / BLOCK_ROWS))))
    block = F.shiftright("order", 63 - bits)
    so_far = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        rows.groupBy("source", block.alias("block"))
        .agg(F.sum("tokens").alias("in_block"))
        .withColumn("before", F.sum("in_block").over(so_far) - F.col("in_block"))
        .join(plan.select(F.col("source").alias("of"), "rest"), F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("rest") > 0) & (F.col("before") <= F.col("rest")) & (F.col("before") + F.col("in_block") > F.col("rest")))
        .select("of", F.col("block").alias("last_block"), "before", "rest")
    )
    in_order = Window.partitionBy("of", "last_block").orderBy("order").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = (
        rows.join(last, F.col("source").eqNullSafe(F.col("of")) & (block == F.col("last_block")))
        .withColumn("fits", F.col("before") + F.sum("tokens").over(in_order) <= F.col("rest"))
        .groupBy("of", "last_block")
        # Without a fitting document in this block, the cut is the end of the block before.
        .agg(F.coalesce(F.max(F.when(F.col("fits"), F.col("order"))), F.shiftleft(F.first("last_block"), 63 - bits) - 1).alias("cut"))
        .select("of", "cut")
    )
    return plan.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "tokens", "weight", "repeats", "passes", "cut"
    )


def mix_sources(
    documents: DataFrame,
    source: str = "source",
    key: str = "doc_id",
    tokens: Column | None = None,
    max_repeats: float = 2.0,
    entropy: float | None = None,
    budget: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """The mixture: ``documents`` repeated by source, with ``epoch`` (0 for the
    first permutation of the source) and ``place``.

    Sorting by ``place`` (0 to 1) gives the mixture in reading order: each
    epoch is a new permutation of its source, and the sources stand in their
    target weights from start to end.  The exponent is the least at which no
    source is repeated more than ``max_repeats`` times and the mixture's
    entropy (in nats) is at most ``entropy``, if that is given; targets that no
    exponent meets are an error.  ``budget`` is
    the mixture's tokens; by default just enough that every source appears
    whole at least once, so no document is lost.  ``tokens`` is each
    document's token count, by default estimated from the length of ``text``.

    Rows without a source form a source of their own.  Documents without
    tokens cost nothing and take part like others; sources without any tokens
    appear once.  Copies of a row are laid out together.  Columns of
    ``documents`` named ``epoch`` or ``place`` are replaced.
    """
    text = "text"
    tokens = F.coalesce(tokens, F.lit(0)) if tokens is not None else estimated_tokens(F.col(text))

    def order(epoch: Column) -> Column:
        unnamed = F.when(F.col(key).isNull(), F.col(text))  # rows without an id are told apart by their text
        return F.shiftrightunsigned(F.xxhash64(F.col(key), unnamed, epoch, F.lit(seed)), 1)

    # The part permutation has the same order for each source, whatever its number of passes.
    part = order(F.lit(-1))
    plan = kept(mixing_plan(documents, source, tokens, part, max_repeats, entropy, budget))
    few = plan.count() <= SENT_SOURCES
    plan = plan.select(F.struct("source", "repeats", "passes", "cut").alias("_plan"))
    in_part = F.coalesce(part <= F.col("_plan.cut"), F.lit(False))
    copies = F.col("_plan.passes") + F.when(in_part, 1).otherwise(0)
    laid = (
        documents.join(F.broadcast(plan) if few else plan, F.col(source).eqNullSafe(F.col("_plan.source")))
        .where(copies > 0)
        .withColumn("_epoch", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1)))
    )
    whole = F.col("_epoch") < F.col("_plan.passes")
    within = F.when(whole, order(F.col("_epoch")) / F.lit(float(1 << 63))).otherwise(
        part / F.greatest(F.col("_plan.cut").cast("double"), F.lit(1.0)) * (F.col("_plan.repeats") - F.col("_plan.passes"))
    )
    place = (F.col("_epoch") + within) / F.col("_plan.repeats")
    return laid.withColumn("place", place).withColumn("epoch", F.col("_epoch")).drop("_plan", "_epoch")
