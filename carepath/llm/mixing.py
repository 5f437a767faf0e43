"""Mixing sources to target weights.

Every source asks for a share of a word budget in proportion to its weight,
but may be repeated only ``max_epochs`` times.  Capped water-filling settles
the targets: sources that would pass their cap are clamped to it and what
they leave is shared again among the others by weight, until none is above
its cap.  A source whose target is 1.3 times its size is then taken once
whole, and a seeded sample of its documents that holds about 0.3 of its words
once more.

Only DataFrame operations are used.  The sums per source are ordinary
aggregates, so a source that holds a third of all rows is reduced in every
task before the shuffle, and the only table joined to the documents has one
row per source.

Defined cases: a null source is a source of its own; null and empty texts have
size 0 and are drawn like others, which adds no words; a source without any words
is not taken; equal rows are drawn one by one; an empty table gives an empty mix; other columns
pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carepath.llm.staging import staged

# Draws have DIGITS digits of DIGIT_BITS bits; the end of a source's sample is
# found digit by digit, and refined with shorter documents in further passes.
# The last digit only tells rows with equal values apart.
DIGIT_BITS = 10
DIGITS = 3
PASSES = 3
END = 1 << (DIGIT_BITS * DIGITS)
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: list[float]) -> DataFrame:
    """Add ``weight``: the values of ``cycle`` in turn over the sources in
    code-point order, null last.  ``sources`` has one row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.withColumn("weight", F.element_at(weights, (place % len(cycle) + 1).cast("int")))


def fill_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table with ``source_size`` and ``weight`` per source.

    ``level`` is the words per unit of weight.  Each round clamps the sources
    whose cap lies below it and raises the level for the rest; clamped sources
    stay clamped, so the rounds end.  Two sums per round reach the driver.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    clamped, level = -1, 0.0
    while True:
        above = cap <= F.col("weight") * F.lit(level)
        now, used, free = sources.agg(
            F.count(F.when(above, 1)), F.coalesce(F.sum(F.when(above, cap)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0))).first()
        if now == clamped or free == 0:
            break
        clamped, level = now, max(level, (budget - used) / free)
    wanted = F.col("weight") * F.lit(level)
    return sources.withColumn("target", cap if free == 0 else F.least(cap, wanted))


def _same(source: str = "source") -> Column:
    return F.col(source).eqNullSafe(F.col("__s"))


def _first_too_many(rows: DataFrame, state: DataFrame) -> DataFrame:
    """Per source the first draw at which the documents that still fit one by one
    are too many together, and the words of those before it.

    The words per leading digit of the draw show in which digit that happens, and
    only that digit's documents are looked at for the next one.
    """
    state = state.withColumns({"to": F.lit(0).cast("long"), "words": F.lit(0).cast("long")})
    for i in range(DIGITS):
        shift = DIGIT_BITS * (DIGITS - 1 - i)
        here = rows.join(state.withColumnRenamed("source", "__s"),
                         _same() & (F.col("draw") >= F.col("from")) & (F.col("size") <= F.col("need")) &
                         (F.shiftright("draw", shift + DIGIT_BITS) == F.shiftright("to", shift + DIGIT_BITS)))
        sums = here.groupBy("source", F.shiftright("draw", shift).alias("digit"), "need", "words").agg(
            F.sum("size").alias("size"))
        below = F.sum("size").over(Window.partitionBy("source").orderBy("digit")) - F.col("size") + F.col("words")
        at = (sums.withColumn("below", below).groupBy("source").agg(
            F.min_by(F.struct("digit", "below"), F.when(F.col("below") + F.col("size") > F.col("need"), F.col("digit")))
            .alias("at"), F.max(F.col("below") + F.col("size")).alias("every")))
        state = staged(state.join(at.withColumnRenamed("source", "__s"), _same(), "left").select(
            "source", "from", "need", "takes",
            F.coalesce(F.shiftleft("at.digit", shift), F.when(F.col("to") == 0, END).otherwise(F.col("to"))).alias("to"),
            F.coalesce("at.below", "every", "words").alias("words")), "mix_cuts")
    return state


def _once_more(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source, which documents to take once more for the fractional part of
    its target: ``takes`` lists ranges of draws with the largest size that counts.

    Documents are taken in the order of their draws until the next is too long for
    what is missing; the following pass goes on after it with documents that fit.
    """
    state = sources.select(
        "source", F.lit(0).cast("long").alias("from"),
        (F.col("target") - F.col("whole") * F.col("source_size")).alias("need"),
        F.array().cast("array<struct<from:bigint,to:bigint,room:double>>").alias("takes"))
    for _ in range(PASSES):
        cut = _first_too_many(rows, state)
        state = cut.select("source", (F.col("to") + 1).alias("from"), (F.col("need") - F.col("words")).alias("need"),
                           F.array_append("takes", F.struct("from", "to", F.col("need").alias("room"))).alias("takes"))
    return state.select("source", "takes")


def _draw(seed: int) -> Column:
    """A seeded draw from the values of a document, then from its place in the table.

    The place changes with the table's partitions, so it only decides among rows
    with equal values.  Draws must be staged before they are used twice.
    """
    values = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "source", "text"), F.lit(END >> DIGIT_BITS))
    place = F.pmod(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), F.lit(1 << DIGIT_BITS))
    return F.shiftleft(values, DIGIT_BITS) + place


def document_sizes(docs: DataFrame, seed: int = 17, keep: tuple[Column | str, ...] = ("doc_id",)) -> DataFrame:
    """``source``, ``size`` and ``draw`` of all documents besides the columns to ``keep``, read once."""
    return staged(docs.select(*keep, "source", word_count(F.col("text")).alias("size"), _draw(seed).alias("draw")),
                  "mix_sizes")


def plan_mix(sizes: DataFrame, cycle: list[float], share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """Per source its ``source_size``, ``target`` and which documents the mix takes.

    The sources together get ``share`` times the words of all documents, weighted
    by the values of ``cycle`` in turn.  Documents are taken as often as the target
    holds the source's size (``whole``), and some once more (``takes``).
    """
    sources = staged(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "mix_source_sizes")
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sources = fill_targets(staged(cyclic_weights(sources, cycle), "mix_weights"), budget, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = staged(sources.withColumn("whole", whole.cast("long")), "mix_sources")
    takes = _once_more(sizes, sources).withColumnRenamed("source", "__s")
    return staged(sources.join(takes, _same()).drop("__s"), "mix_plan")


def take(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``repeats``, how often the mix takes a row,
    to rows with ``source``, ``size`` and ``draw``."""
    plan = plan.select(F.col("source").alias("__s"), "source_size", "target", "whole", "takes")
    more = F.exists("takes", lambda t: (t["room"] >= 1) & (F.col("draw") >= t["from"]) & (F.col("draw") < t["to"])
                    & (F.col("size") <= t["room"]))
    return (sizes.join(plan, _same())
            .withColumn("repeats", (F.col("whole") + more.cast("int")).cast("int"))
            .drop("__s", "whole", "takes"))


def mix_documents(docs: DataFrame, cycle: list[float], share: float = 1.5, max_epochs: float = 2.0,
                  seed: int = 17) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its own columns."""
    rows = document_sizes(docs, seed, (F.struct("*").alias("document"),))
    plan = plan_mix(rows.select("source", "size", "draw"), cycle, share, max_epochs)
    return (take(rows, plan).withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("repeats"))))
            .select("document.*"))
