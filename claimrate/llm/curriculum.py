"""Mix sources to target weights over the course of training.

Every source has a word budget and a schedule that says how its weight runs from
the start of training to the end. A source's documents queue in a fixed random
order, again from the front where the budget exceeds the source. The integral of
the schedule says how many of the source's words training has asked for by any
time; its inverse is the time at which the words queued before a document run
out. Sorting all documents by that time gives the order of training.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType, StringType

from claimrate.llm.words import count_words
from claimrate.sources.storage import cut_lineage
from claimrate.workers import ship_package_code

SLICES = 1024


@dataclass(frozen=True)
class Mixture:
    """Weights and schedules repeat over the sources in code-point order, a null source last.

    ``share`` is the total budget as a share of all words; no source gives more
    than ``most`` times its words. A ramp (a, b) lets a source's weight run
    straight from a to b times its mean.
    """

    weights: tuple[float, ...] = (5, 2, 1)
    share: float = 1.5
    most: float = 2.0
    ramps: tuple[tuple[float, float], ...] = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))


@pandas_udf(LongType())
def _words(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series(count_words(pa.array(texts, pa.large_string(), from_pandas=True)))


@pandas_udf(StringType())
def _first_words(texts: pd.Series, counts: pd.Series) -> pd.Series:
    """Each text up to the end of its n-th word; null stays null."""
    cut = []
    for text, n in zip(texts, counts):
        word = None if text is None else next(islice(re.finditer(r"[^ \t-\r]+", text), int(n) - 1, None), None)
        cut.append(word and text[: word.end()])
    return pd.Series(cut, dtype=object)


def source_targets(sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Word budget of every source: source, source_size, target, start, end.

    ``sizes`` has source and source_size. Budgets are proportional to the
    weights up to each source's limit; what a limit leaves over goes to the
    others by weight. Sources in order of limit over weight reach their limits
    first, so running sums give the one proportion that spends the whole budget.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1

    def cycle(values: tuple) -> F.Column:
        return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (place % len(values) + 1).cast("int"))

    ranked = sizes.select(
        "source", "source_size", cycle(mixture.weights).alias("weight"),
        cycle(tuple(a for a, _ in mixture.ramps)).alias("start"), cycle(tuple(b for _, b in mixture.ramps)).alias("end"),
        (mixture.most * F.col("source_size")).alias("limit"),
    )
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = mixture.share * F.sum("source_size").over(everything)
    level = (budget - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levelled = ranked.withColumns({"level": level, "turn": F.row_number().over(filling)})
    spare = F.when(F.col("level") * F.col("weight") < F.col("limit"), F.struct("turn", "level"))
    levelled = levelled.withColumn("first", F.min(spare).over(everything))
    shared = F.col("first.level") * F.col("weight")
    target = F.when(F.col("turn") >= F.col("first.turn"), F.least("limit", shared)).otherwise(F.col("limit"))
    return levelled.select("source", "source_size", target.alias("target"), "start", "end")


def _time(asked: F.Column, start: F.Column, end: F.Column) -> F.Column:
    """Training time in [0, 1] by which a share of a source's budget has been asked for: the schedule's inverse integral."""
    mean, slope = (start + end) / 2, end - start
    share = F.least(F.greatest(asked, F.lit(0.0)), F.lit(1.0)) * mean
    # start * t + slope * t^2 / 2 = share, solved without cancellation for slopes near 0
    return F.least(F.lit(1.0), 2 * share / (start + F.sqrt(F.greatest(start * start + 2 * slope * share, F.lit(0.0)))))


def plan_mixture(documents: DataFrame, mixture: Mixture = Mixture(), doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """What the mix takes from every document, and when.

    Returns one row per input row: doc_id, source, size (words; null text: 0),
    source_size, target, taken, first_position and second_position (training
    times in [0, 1] of its passes, null where there is none). A source's budget
    ends within one document, of which the mix takes only the words still due.
    Repeated rows are documents of their own. Documents without words are never
    taken. Rows follow from ids and sizes alone, so that reruns agree. Other
    columns are ignored.
    """
    ship_package_code()
    sized = cut_lineage(
        documents.select(
            F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"),
            F.coalesce(_words(F.col(text).cast("string")), F.lit(0)).cast("long").alias("size"),
        )
    )
    sized = sized.withColumn("order", F.xxhash64(F.col("doc_id").cast("string"), F.lit("queue")))
    sized = sized.withColumn("slice", F.pmod("order", F.lit(SLICES)))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), mixture)
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("source", "slice", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_base"))
    facts = slices.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    facts = facts.withColumnsRenamed({"source": "_source", "slice": "_slice"})
    within = Window.partitionBy("source", "slice").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    queued = sized.withColumn("_inner", F.coalesce(F.sum("size").over(within), F.lit(0)))
    rows = queued.join(facts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice")))
    ahead = F.col("_base") + F.col("_inner")
    due = F.round("target").cast("long")

    def take(before: F.Column) -> F.Column:
        return F.greatest(F.lit(0), F.least(F.col("size"), due - before))

    def when(before: F.Column) -> F.Column:
        return F.when(take(before) > 0, _time(before / F.col("target"), F.col("start"), F.col("end")))

    again = ahead + F.col("source_size")
    return rows.select(
        "doc_id", "source", "size", "source_size", "target", (take(ahead) + take(again)).alias("taken"),
        when(ahead).alias("first_position"), when(again).alias("second_position"),
    )


def place_mixture(plan: DataFrame) -> DataFrame:
    """The planned mixture in training order: what it takes from every document, and where.

    ``plan`` is that of :func:`plan_mixture`. Every pass over a document is
    range-sorted by its position, and the words of the passes before it are its
    place in the training stream. Returns one row per row of the plan: doc_id,
    source, size, source_size, target, taken (words of its passes) and
    first_word and second_word (words of the stream before each pass, null
    where there is none).
    """
    rows = cut_lineage(plan.withColumn("_row", F.monotonically_increasing_id()))
    first = F.least("taken", "size")
    passes = rows.select(
        "_row", "doc_id", "size",
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("turn"), F.col("first_position").alias("at"), first.alias("words")),
                F.struct(F.lit(2).alias("turn"), F.col("second_position").alias("at"), (F.col("taken") - first).alias("words")),
            )
        ).alias("_pass"),
    ).select("_row", "doc_id", "size", "_pass.*").where("at is not null")
    order = ("at", "doc_id", "size", "turn")
    ranged = cut_lineage(passes.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    totals = ranged.groupBy("_range").agg(F.sum("words").alias("_words"))

    def before(window: Window, words: str) -> F.Column:
        return F.coalesce(F.sum(words).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    # one row per range of the sort
    offsets = totals.select("_range", before(Window.orderBy("_range"), "_words").alias("_base"))
    start = F.col("_base") + before(Window.partitionBy("_range").orderBy(*order), "words")
    placed = ranged.join(F.broadcast(offsets), "_range").withColumn("start", start).groupBy("_row").agg(
        F.sum("words").alias("_taken"),
        F.min(F.when(F.col("turn") == 1, F.col("start"))).alias("first_word"),
        F.min(F.when(F.col("turn") == 2, F.col("start"))).alias("second_word"),
    )
    return rows.join(placed, "_row", "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("_taken", F.lit(0)).cast("long").alias("taken"),
        "first_word", "second_word",
    )


def mixed_documents(documents: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """The documents in training order, with as many copies as the mix takes and the columns they came with.

    A copy that only part of is due ends after its last word due. Rows that
    repeat a doc_id, and those without one, are taken as their first plan says.
    """
    plan = plan_mixture(documents, mixture).where("taken > 0").select(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_key"), "size", "taken", "first_position", "second_position"
    )
    plan = plan.dropDuplicates(["_key", "size"])
    passes = plan.select(
        "_key", F.col("size").alias("_size"),
        F.explode(
            F.array(
                F.struct(F.col("first_position").alias("at"), F.least("taken", "size").alias("words")),
                F.struct(F.col("second_position").alias("at"), (F.col("taken") - F.col("size")).alias("words")),
            )
        ).alias("_pass"),
    ).where("_pass.at is not null and _pass.words > 0")
    keyed = documents.withColumns(
        {"_key": F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "_size": F.coalesce(_words(F.col("text")), F.lit(0))}
    )
    whole = F.col("_pass.words") == F.col("_size")
    cut = _first_words(F.when(~whole, F.col("text")), F.col("_pass.words"))
    placed = keyed.join(passes, ["_key", "_size"]).withColumn("text", F.when(whole, F.col("text")).otherwise(cut))
    return placed.repartitionByRange(F.col("_pass.at"), "_key").sortWithinPartitions("_pass.at", "_key").select(documents.columns)
