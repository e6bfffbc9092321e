"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Each document gets a sampling rate: its expected number of copies in the mix. The rates stay as close to 1 in relative
entropy as possible, subject to each source meeting its target word count and no rate exceeding a cap. The solution is
``min(cap, exp(tilt * size))`` with one exponential tilt per source, and Newton's method finds the tilts by minimizing
the convex dual. Sources and tilts are never collected to the driver, so any number of sources is supported.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    exp,
    explode,
    isnull,
    least,
    lit,
    log,
    nullif,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from replygate.functions.text import null_to_empty
from replygate.llm.staging import select_texts_with_id, save, materialize_result
from replygate.operators.ordered import with_running_aggregates
from replygate.operators.skew import lookup_join
from replygate.sources.sizing import repartition_if_small

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A source has converged once its expected word count is within this relative tolerance of the target.
_TOLERANCE = 1e-6
# Bisection alone would converge in fewer iterations, regardless of document sizes.
_MAX_STEPS = 200


def _join_sources(df: DataFrame, sources: DataFrame, id_col: str) -> DataFrame:
    # The join key is a struct, which makes the join null-safe.
    return lookup_join(df, sources, ["key"], "inner", id_col)


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning weights round-robin to sources in code point order, nulls last."""
    sources = save(
        documents.select("source", isnull("source").alias("unnamed")).distinct(),
        "sources",
    )
    ranked = with_running_aggregates(
        sources, [], ["unnamed", "source"], {"place": (F.sum, lit(1))}
    )
    return ranked.select(
        "source",
        lit([float(weight) for weight in weights])[col("place") % len(weights)].alias(
            "weight"
        ),
    )


def _with_targets(sources: DataFrame, budget: float, cap: int) -> DataFrame:
    """Add each source's ``target`` by allocating the budget by weight and redistributing capped sources' shortfall.

    The sources with the fewest words per unit of weight hit the cap first. Each possible number of capped sources
    implies an allocation per unit of weight for the rest, and the correct allocation is the maximum of these.
    """
    size = col("source_size")
    weight = col("weight")
    weighted = sources.filter(weight > 0).withColumn("supply", size / weight)
    cumulative = with_running_aggregates(
        weighted,
        [],
        ["supply", "key"],
        {"poorer": (F.sum, size)},
        {"richer": (F.sum, weight)},
    )
    word_budget = budget * (sources.select(F.sum(size)).first()[0] or 0)
    words_per_weight = (
        cumulative.select(
            F.max((word_budget - cap * col("poorer")) / (weight + col("richer")))
        ).first()[0]
        or 0.0
    )
    return sources.withColumn(
        "target", least(size * float(cap), weight * words_per_weight)
    )


def _sampling_rate(cap: int) -> Column:
    exponent = col("tilt") * col("size")
    return when(col("target") * col("size") == 0, 0.0).otherwise(
        least(exp(exponent), lit(float(cap)))
    )


def _newton_step(histogram: DataFrame, state: DataFrame, cap: int) -> DataFrame:
    """Aggregate the dual's gradient and curvature, then update each tilt within the bracket ``low`` to ``high``."""
    expected_words = col("count") * col("size") * _sampling_rate(cap)
    totals = (
        _join_sources(histogram, state, "size")
        .groupBy("key", "target", "tilt", "low", "high")
        .agg(
            F.sum(expected_words).alias("words"),
            F.sum(when(_sampling_rate(cap) < cap, expected_words * col("size"))).alias(
                "curvature"
            ),
        )
    )
    tilt = col("tilt")
    target = col("target")
    expected_words = col("words")
    low = when(expected_words < target, tilt).otherwise(col("low"))
    high = when(expected_words > target, tilt).otherwise(col("high"))
    # Solve the constraint in log space so that steps do not stall where the word count grows exponentially.
    newton_tilt = tilt - log(try_divide(expected_words, target)) * try_divide(
        expected_words, "curvature"
    )
    converged = F.abs(expected_words - target) <= _TOLERANCE * target
    next_tilt = (
        when(converged, tilt)
        .when((newton_tilt > low) & (newton_tilt < high), newton_tilt)
        .otherwise((low + high) / 2)
    )
    return totals.select(
        "key",
        "target",
        next_tilt.alias("tilt"),
        low.alias("low"),
        high.alias("high"),
        converged.alias("balanced"),
    )


def _solve_tilts(histogram: DataFrame, sources: DataFrame, cap: int) -> DataFrame:
    target_ratio = try_divide("target", "source_size")
    # At these tilts, even the shortest document's rate falls to the target ratio (low) or reaches the cap (high).
    low = least(log(target_ratio), lit(0.0)) / col("shortest")
    high = math.log(cap) / col("shortest")
    initial_tilt = when(target_ratio >= cap, 2 * high).otherwise(0.0)
    state = sources.select(
        "key",
        "target",
        initial_tilt.alias("tilt"),
        (2 * low).alias("low"),
        (2 * high).alias("high"),
    )
    for _ in range(_MAX_STEPS):
        state = save(_newton_step(histogram, state.drop("balanced"), cap), "tilts")
        if state.filter("NOT balanced").isEmpty():
            return sources.join(state.select("key", "tilt"), "key")
    raise ArithmeticError("The rates did not converge.")


def round_rates(sizes: np.ndarray, rates: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Stochastically round each rate using its uniform draw, keeping the total word count near its expected value.

    ``sizes`` must be in descending order. Each document's probability of rounding up is scaled by the remaining word
    deficit, so short documents compensate for the rounding error of long ones.
    """
    copies, fractions = np.divmod(rates, 1)
    fractional_indices = np.flatnonzero(fractions * sizes > 0)
    sizes, fractions = sizes[fractional_indices], fractions[fractional_indices]
    suffix_expected, suffix_total = (
        (sizes * factor)[::-1].cumsum()[::-1] for factor in (fractions, 1)
    )
    deficit = float(sizes @ fractions)
    for index, size, scale, remaining_words in zip(
        *[
            array.tolist()
            for array in (
                fractional_indices,
                sizes,
                fractions / suffix_expected,
                suffix_total - sizes,
            )
        ]
    ):
        if size > deficit or deficit > remaining_words:
            round_up = size - deficit < deficit - remaining_words
        else:
            round_up = draws[index] < scale * deficit
        copies[index] += round_up
        deficit -= round_up * size
    return copies.astype(np.int64)


def _round_batch_rates(lot: pa.Table) -> pa.Table:
    lot = lot.sort_by(
        [("size", "descending"), ("draw", "ascending"), ("doc_id", "ascending")]
    )
    copies = round_rates(*[lot[name].to_numpy() for name in ("size", "rate", "draw")])
    return lot.append_column("copies", pa.array(copies))


def _row_fingerprint() -> Column:
    """Hash the text and source to distinguish rows that share an id."""
    return xxhash64(null_to_empty("text"), isnull("source"), "source")


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    batch_size: int = 256,
) -> DataFrame:
    """Compute each document's copy count so that sources split ``budget`` times the total word count by weight.

    ``weights`` has one ``weight`` per ``source``. No source contributes more than ``max_copies`` times its word count;
    any shortfall is redistributed to the others. Returns ``doc_id``, ``version`` (a hash of text and source),
    ``source``, ``size`` (word count), ``source_size``, ``target`` (per source), ``rate`` and ``copies`` for each row.
    Rates are rounded in batches of about ``batch_size`` documents from one source, using hashes of the id and seed,
    so the result is deterministic.

    Null is treated as a regular source, and a source without a weight contributes nothing. Null or blank text has
    size 0 and no copies. Rows with a null id are dropped, and duplicate rows count as separate documents. Empty input
    returns no rows.
    """
    size = regexp_count("text", lit(_WORD_PATTERN)).cast("long").alias("size")
    texts = repartition_if_small(select_texts_with_id(documents, "source"))
    doc_sizes = save(
        texts.select(
            "doc_id",
            _row_fingerprint().alias("version"),
            struct("source").alias("key"),
            size,
        ),
        "sizes",
    )

    def balance_sources() -> DataFrame:
        histogram = save(doc_sizes.groupBy("key", "size").count(), "histogram")
        sources = histogram.groupBy("key").agg(
            F.sum(col("size") * col("count")).alias("source_size"),
            F.min(nullif("size", lit(0))).alias("shortest"),
            ceil(F.sum("count") / batch_size).alias("lots"),
        )
        source_weights = weights.select(
            struct("source").alias("key"), col("weight").cast("double")
        )
        sources = save(
            sources.join(source_weights, "key", "left").fillna({"weight": 0.0}),
            "sources",
        )
        return _solve_tilts(
            histogram, _with_targets(sources, budget, max_copies), max_copies
        )

    doc_hash = xxhash64("doc_id", lit(seed))
    doc_rates = _join_sources(
        doc_sizes,
        materialize_result(documents.sparkSession, "balance", balance_sources),
        "doc_id",
    ).select(
        "doc_id",
        "version",
        "key.source",
        "size",
        "source_size",
        "target",
        # A tilt's last digits depend on floating-point summation order and must not affect tie-breaking.
        F.round(_sampling_rate(max_copies), 9).alias("rate"),
        pmod(doc_hash, "lots").alias("lot"),
        (shiftrightunsigned(xxhash64(doc_hash), 11) / 2.0**53).alias("draw"),
    )
    schema = doc_rates.withColumn("copies", col("size")).schema
    return (
        doc_rates.groupBy("source", "lot")
        .applyInArrow(_round_batch_rates, schema)
        .drop("lot", "draw")
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document by its copy count in ``plan``, preserving all columns."""
    copy_counts = (
        plan.filter("copies > 0")
        .groupBy("doc_id", "version")
        .agg(F.sum("copies").alias("copies"))
    )
    keyed_docs = documents.select(
        col("doc_id").cast("long"),
        _row_fingerprint().alias("version"),
        struct("*").alias("row"),
    )
    return (
        keyed_docs.dropDuplicates(["doc_id", "version"])
        .join(copy_counts, ["doc_id", "version"])
        .select("row", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )
