"""Mixing sources to target weights by entropy balancing (Hainmueller, 2012), in built-in functions only.

The mix takes each document at a *rate*. Of all rates that give every source its target number of
words, it uses those closest in relative entropy to taking each document once. They have the form

    rate = min(max_copies, exp(tilt * size))

with one tilt per source, the dual variable of its constraint. Newton's method finds the tilts; a
step is one aggregate over the counts of document sizes. Rates are then rounded to whole copies.
Sources, their tilts and their documents all stay in tables, so there may be any number of each.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.functions.chance import uniform
from skerry.llm.rows import WHITESPACE_CHARS
from skerry.operators.joins import Lookup
from skerry.operators.ordering import with_position, with_running_total
from skerry.runtime import ScratchSpace, materialize_as_parquet, compact

MAX_COPIES = 3
# Newton's method stops when every source is within half a word, or this share, of its target.
TOLERANCE = 1e-6
MAX_STEPS = 200


def word_count(text: Column | str) -> Column:
    """The number of runs of other characters than white space; 0 for null."""
    return F.coalesce(
        F.regexp_count(text, F.lit(f"[^{WHITESPACE_CHARS}]+")), F.lit(0)
    ).cast("long")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Give the sources of `docs`, by code point and with null last, the weights of `cycle` in turn."""
    sources = (
        docs.select("source").distinct().withColumn("unnamed", F.col("source").isNull())
    )
    turn = (F.col("position") % len(cycle)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in cycle]), turn)
    return with_position(sources, ["unnamed", "source"]).select(
        "source", weight.alias("weight")
    )


def _source_key() -> Column:
    """The source as a join key, under which null is a source like any other."""
    return F.struct("source").alias("origin")


def _sampling_columns(seed: int) -> list[Column]:
    return [
        _source_key(),
        word_count("text").alias("size"),
        uniform(seed, "mix", "doc_id", "text").alias("draw"),
    ]


def _exact_sum(value: Column) -> Column:
    """A sum that does not depend on the order of its terms, so that reruns agree to the last copy."""
    return F.sum(value.cast("decimal(38, 12)")).cast("double")


def _allocate_word_targets(
    sources: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Share out the words by weight. What a source cannot supply goes to the others, again by weight."""
    most = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        is_full = weight * level > most
        supplied, open_weight = sources.agg(
            F.sum(F.when(is_full, most)), _exact_sum(F.when(~is_full, weight))
        ).first()
        raised = (budget - (supplied or 0)) / open_weight if open_weight else level
        if raised <= level:
            return sources.select(
                "origin", "source_size", F.least(weight * level, most).alias("target")
            )
        level = raised


def _sampling_rate(max_copies: int) -> Column:
    """The expected copies of a document. Sources that give nothing, or all they can, need no tilt."""
    exponent = F.col("tilt") * F.col("size")
    is_capped = (F.col("target") >= F.col("source_size") * max_copies) | (
        exponent >= math.log(max_copies)
    )
    is_left_out = (F.col("size") == 0) | (F.col("target") == 0)
    return (
        F.when(is_left_out, 0.0)
        .when(is_capped, float(max_copies))
        .otherwise(F.exp(exponent))
    )


def _solve_tilts(sizes: DataFrame, targets: DataFrame, max_copies: int) -> Lookup:
    """Solve the dual: per source, the `tilt` at which its expected words equal its target.

    The dual's gradient is `expected - target` and its Hessian is diagonal. Steps are taken on
    the logarithm of `expected`, which is nearly linear in the tilt. The cap on rates puts kinks
    into it, so a step that leaves the bracket around the root is replaced by bisection.
    """
    tilt = F.col("tilt")
    target = F.col("target")
    expected = F.col("expected")
    words = F.col("size") * F.col("count")
    rate = _sampling_rate(max_copies)
    is_settled = F.abs(expected - target) <= F.greatest(F.lit(0.5), TOLERANCE * target)
    low = F.when(expected < target, tilt).otherwise(F.col("low"))
    high = F.when(expected > target, tilt).otherwise(F.col("high"))
    newton = tilt + F.try_divide(
        (F.log(target) - F.log(expected)) * expected, F.col("slope")
    )
    step = (
        F.when(is_settled, tilt)
        .when((newton > low) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )

    lowest = F.least(F.log(F.try_divide(target, F.col("source_size"))), F.lit(0.0)) - 1
    start = {
        "tilt": F.lit(0.0),
        "low": lowest,
        "high": F.lit(math.log(max_copies) + 1),
        "settled": F.lit(False),
    }
    state = Lookup(targets.withColumns(start), ["origin"])
    workload = sizes.count()
    for _ in range(MAX_STEPS):
        if state.facts.filter(~F.col("settled")).isEmpty():
            return Lookup(state.facts.select(*targets.columns, "tilt"), ["origin"])
        sums = (
            state.attach(sizes, reread=True)
            .groupBy(state.facts.columns)
            .agg(
                _exact_sum(words * rate).alias("expected"),
                _exact_sum(
                    F.when(rate < max_copies, words * rate * F.col("size"))
                ).alias("slope"),
            )
        )
        stepped = sums.withColumns(
            {"tilt": step, "low": low, "high": high, "settled": is_settled}
        )
        state = Lookup(compact(stepped.drop("expected", "slope"), workload), ["origin"])
    raise ArithmeticError(f"the tilts did not settle in {MAX_STEPS} Newton steps")


def _pareto_priority(rate: Column) -> Column:
    """The place of a document in the queue for one more copy (Pareto sampling); null for a whole rate."""
    fraction = rate - F.floor(rate)
    return (
        F.log("draw") - F.log1p(-F.col("draw")) - F.log(fraction) + F.log1p(-fraction)
    )


def _plan_rounding(
    measured: DataFrame, sizes: DataFrame, tilts: Lookup, max_copies: int
) -> DataFrame:
    """Per source, which documents round up: those up to the priority `cutoff`, and one `filler`.

    The queue is served for as long as the words missing from the target allow. The filler is
    the later document that best closes the remaining gap.
    """
    rate = _sampling_rate(max_copies)
    priority = F.col("priority")
    words = F.col("words")
    rounded_down = F.sum(F.floor(rate) * F.col("size") * F.col("count"))
    missing = tilts.attach(sizes, reread=True).groupBy(tilts.facts.columns)
    missing = Lookup(
        missing.agg((F.col("target") - rounded_down).alias("missing")), ["origin"]
    )

    waiting = (
        tilts.attach(measured, reread=True)
        .withColumn("priority", _pareto_priority(rate))
        .filter(priority.isNotNull())
    )
    waiting = waiting.groupBy("origin", "priority").agg(F.sum("size").alias("words"))
    queue = with_running_total(waiting, "words", ["priority"], ["origin"])

    fitting = missing.attach(queue).filter(F.col("running_total") <= F.col("missing"))
    served = fitting.groupBy("origin").agg(
        F.max(priority).alias("cutoff"), F.max("running_total").alias("served")
    )
    gap = F.col("missing") - F.coalesce("served", F.lit(0))
    cutoffs = Lookup(
        missing.facts.join(served, "origin", "left").withColumn("gap", gap), ["origin"]
    )

    miss = F.abs(words - F.col("gap"))
    helpful = cutoffs.attach(queue).filter(
        (F.col("running_total") > F.col("missing")) & (miss < F.col("gap"))
    )
    fillers = helpful.groupBy("origin").agg(
        F.min_by(priority, F.struct(miss, priority)).alias("filler")
    )
    return cutoffs.facts.join(fillers, "origin", "left").select(
        *tilts.facts.columns, "cutoff", "filler"
    )


def _build_mix_plan(
    measured: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> Lookup:
    """The few numbers per source from which each document can work out its own copies."""
    if share < 0 or max_copies < 1:
        raise ValueError("share must not be negative, and max_copies must be 1 or more")
    with ScratchSpace(measured.sparkSession) as scratch:
        sizes = scratch.table(measured.groupBy("origin", "size").count())
        totals = sizes.groupBy("origin").agg(
            F.sum(F.col("size") * F.col("count")).alias("source_size")
        )
        given = weights.groupBy(_source_key()).agg(F.max("weight").alias("weight"))
        sources = totals.join(given, "origin", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
        tilts = _solve_tilts(
            sizes,
            _allocate_word_targets(scratch.table(sources), share, max_copies),
            max_copies,
        )
        return Lookup(_plan_rounding(measured, sizes, tilts, max_copies), ["origin"])


def _copy_count(max_copies: int) -> Column:
    rate = _sampling_rate(max_copies)
    rounds_up = (_pareto_priority(rate) <= F.col("cutoff")) | (
        _pareto_priority(rate) == F.col("filler")
    )
    return (F.floor(rate) + F.when(rounds_up, 1).otherwise(0)).cast("int")


def mix_rates(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Say how often the mix takes each row of `docs` (`doc_id`, `source`, `text`).

    The sources divide `share` of all words by their `weights` (`source`, `weight`). No document
    is taken more than `max_copies` times, which also caps a source's target. Returns, per row:
    `doc_id`, `size` in words, its source's `source_size` and `target`, the words `taken`,
    `source`, `rate` and `copies`. A source misses its target by half a document at most.

    The null source is a source. A source whose weight is missing, null or negative gives nothing,
    nor does a null or empty text. Repeated rows each count, and get the same copies. Texts are
    counted whole, other columns are ignored, and no rows give no rows. Reruns agree.
    """
    measured = materialize_as_parquet(docs.select("doc_id", *_sampling_columns(seed)))
    copies = _copy_count(max_copies)
    return (
        _build_mix_plan(measured, weights, share, max_copies)
        .attach(measured, reread=True)
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).alias("taken"),
            "origin.source",
            _sampling_rate(max_copies).alias("rate"),
            copies.alias("copies"),
        )
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """The mix itself: each row of `docs`, with all its columns, as often as `mix_rates` says."""
    with ScratchSpace(docs.sparkSession) as scratch:
        plan = _build_mix_plan(
            scratch.table(docs.select(_sampling_columns(seed))),
            weights,
            share,
            max_copies,
        )
    planned = plan.attach(
        docs.select(F.struct("*").alias("row"), *_sampling_columns(seed))
    )
    return planned.select(
        "row", F.explode(F.array_repeat(F.lit(0), _copy_count(max_copies)))
    ).select("row.*")
