"""Mix sources to target weights by entropy balancing, using only DataFrame operations.

See Hainmueller, "Entropy Balancing for Causal Effects" (2012). Each of a document's ``max_copies`` possible copies
has a prior sampling probability of 0.5. The rates that meet every source's target word count with minimum relative
entropy to that prior scale the odds by ``exp(tilt * size)``, with one tilt per source. The tilts are found by Newton's
method on the convex dual, whose gradient and curvature are sums over the documents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.execution import RollingMaterializer, materialize
from tickloom.llm.frames import join_documents, text_fingerprint
from tickloom.operators.frames import BROADCAST_ROWS, NUM_SALTS
from tickloom.operators.series import RunningAggregate, Series

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_NEWTON_STEPS = 100
# Each source's documents are bucketed into this many priority bands, so only the cutoff band needs sorting.
NUM_BANDS = 4096
ROUNDING_PASSES, OVERSHOOTING_PASSES = 5, 2


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("name")).alias("group")


def _join_sources(
    rows: DataFrame, sources: DataFrame, broadcast_sources: bool
) -> DataFrame:
    """Join to a table with one row per source, using a broadcast join if requested and a salted join otherwise."""
    if broadcast_sources:
        return rows.join(F.broadcast(sources), "group")
    sources = sources.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    rows = rows.withColumn("salt", F.pmod(F.hash(*rows.columns), F.lit(NUM_SALTS)))
    return rows.join(sources.hint("merge"), ["group", "salt"]).drop("salt")


def assign_round_robin_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign weights round-robin to the distinct values of ``source``, in code-point order with nulls last.

    Sources are numbered in slices, so no single task holds them all, even at high cardinality (e.g. one per web host).
    """
    sort_keys = {
        "unnamed": F.col("source").isNull(),
        "name": F.coalesce(F.col("source").cast("string"), F.lit("")),
    }
    sources = materialize(documents.select("source").distinct().withColumns(sort_keys))
    numbered = Series.of(sources, [], list(sort_keys)).with_running(
        place=RunningAggregate("sum", F.lit(1), inclusive=False)
    )
    weight = F.lit([float(weight) for weight in weight_cycle])[
        F.col("place") % len(weight_cycle)
    ]
    return numbered.to_frame().select("source", weight.alias("weight"))


def _compute_targets(sources: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Allocate ``volume`` times the total word count by weight, redistributing any excess over a source's cap."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= cap)
        remaining_words = F.sum("source_size") * volume - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        (next_estimate,) = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_estimate is None or next_estimate <= words_per_weight * (1 + 1e-12):
            return sources.select(
                "group",
                "source_size",
                F.least(weight * words_per_weight, cap).alias("target"),
            )
        words_per_weight = next_estimate


def _copy_probability() -> Column:
    """Return the sampling probability of each copy of a document, given its ``size`` and its source's ``tilt``."""
    return F.when(
        F.col("size") > 0, 1 / (1 + F.exp(-F.col("tilt") * F.col("size")))
    ).otherwise(0.0)


def _solve_tilts(
    sizes: DataFrame,
    targets: DataFrame,
    max_copies: int,
    tolerance: float,
    broadcast_sources: bool,
) -> DataFrame:
    """Add the ``tilt`` at which each source's expected word count meets its target.

    The dual's curvature peaks at 0, so Newton steps starting there never overshoot and need no line search. Sources
    that are fully sampled or excluded are initialised with an infinite tilt.
    """
    histogram = materialize(
        sizes.groupBy("group", "size").agg((F.sum("size") * max_copies).alias("words"))
    )
    target, infinity = F.col("target"), float("inf")
    initial_tilt = (
        F.when(target <= 0, -infinity)
        .when(target >= F.col("source_size") * max_copies, infinity)
        .otherwise(0.0)
    )
    sources = targets.withColumn("tilt", initial_tilt)
    materializer = RollingMaterializer()
    for _ in range(MAX_NEWTON_STEPS):
        derivatives = (
            _join_sources(histogram, sources, broadcast_sources)
            .groupBy("group", "source_size", "target", "tilt")
            .agg(
                (F.sum(_copy_probability() * F.col("words")) - target).alias(
                    "gradient"
                ),
                F.sum(
                    _copy_probability()
                    * (1 - _copy_probability())
                    * F.col("words")
                    * F.col("size")
                ).alias("curvature"),
            )
        )
        exceeds_tolerance = F.abs("gradient") > tolerance * F.col("source_size")
        tilt = F.col("tilt") - F.when(
            exceeds_tolerance, F.col("gradient") / F.col("curvature")
        ).otherwise(0)
        # Casting to single precision removes summation-order noise, which keeps reruns deterministic.
        sources = materializer(
            derivatives.withColumns(
                {"tilt": tilt.cast("float"), "moved": exceeds_tolerance}
            )
        )
        if sources.where("moved").isEmpty():
            return sources.select("group", "source_size", "target", "tilt")
    raise ArithmeticError(
        f"the rates did not reach their targets within {MAX_NEWTON_STEPS} steps"
    )


def _pareto_priority() -> Column:
    """Return a document's Pareto order sampling priority for rounding up (0 to 1), or null for an integer rate.

    Lower values go first. The probability of a priority below 0.5 equals the fractional part of the rate.
    """
    fraction = F.col("rate") - F.floor("rate")
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", "fingerprint"), 12) + 0.5
    ) / float(1 << 52)
    return F.when(
        fraction > 0,
        uniform
        * (1 - fraction)
        / (uniform * (1 - fraction) + fraction * (1 - uniform)),
    )


def _adjustment_priority() -> Column:
    """Return a document's priority if adjusting its copies reduces its source's ``gap`` to the target, else null."""
    gap = F.col("gap")
    reduces_gap = (gap * (F.col("rate") - F.col("copies")) > 0) & (
        F.col("size") < 2 * F.abs(gap)
    )
    return F.when(reduces_gap, F.col("priority"))


def _find_cutoff_bands(
    rows: DataFrame, tolerance: float, allow_overshoot: bool, broadcast_sources: bool
) -> DataFrame:
    """Return each source's ``gap``, cutoff priority band (``last_band``) and word budget for that band (``room``).

    The last two are null if the source is within tolerance or none of its documents can reduce the gap. With
    ``allow_overshoot``, the gap is widened to at least the size of the shortest document that could close it.
    """
    gap = F.max("target") - F.sum(F.col("copies") * F.col("size"))
    exceeds_tolerance = F.abs(gap) > tolerance * F.max("source_size")
    if allow_overshoot:
        min_up, min_down = (
            F.min(F.when(sign * (F.col("rate") - F.col("copies")) > 0, F.col("size")))
            for sign in (1, -1)
        )
        gap = F.when(gap > 0, F.greatest(gap, min_up)).otherwise(
            F.least(gap, -min_down)
        )
    gaps = rows.groupBy("group").agg(F.when(exceeds_tolerance, gap).alias("gap"))
    bands = _join_sources(rows, gaps, broadcast_sources).groupBy(
        "group", "gap", F.floor(_adjustment_priority() * NUM_BANDS).alias("band")
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("group").orderBy("band")
    ) - F.col("words")
    cutoff_bands = (
        bands.agg(F.sum("size").alias("words"))
        .dropna()
        .withColumn("room", F.abs("gap") - preceding_words)
        .where(F.col("room") > 0)
        .groupBy("group")
        .agg(F.max("band").alias("last_band"), F.min("room").alias("room"))
    )
    return materialize(gaps.join(cutoff_bands, "group", "left"))


def _round_copy_counts(
    rows: DataFrame, tolerance: float, broadcast_sources: bool
) -> DataFrame:
    """Add ``copies`` by flooring all rates, then rounding up in priority order while that reduces the source's gap.

    Later passes use shorter documents to correct any shortfall or overshoot left by a long one.
    """
    rows = rows.withColumns({"copies": F.floor("rate"), "priority": _pareto_priority()})
    band = F.floor(F.col("turn") * NUM_BANDS)
    in_cutoff_band = F.coalesce(band == F.col("last_band"), F.lit(False))
    priority_window = (
        Window.partitionBy("group")
        .orderBy("turn", "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    fits_budget = F.sum("size").over(priority_window) - F.col("size") / 2 < F.col(
        "room"
    )
    copies = F.col("copies") + F.when(
        F.col("moves"), F.signum("gap").cast("int")
    ).otherwise(0)
    materializer = RollingMaterializer()
    for pass_idx in range(ROUNDING_PASSES):
        cutoffs = _find_cutoff_bands(
            rows, tolerance, pass_idx < OVERSHOOTING_PASSES, broadcast_sources
        )
        if cutoffs.dropna().isEmpty():
            break
        candidates = _join_sources(rows, cutoffs, broadcast_sources).withColumn(
            "turn", _adjustment_priority()
        )
        flagged = candidates.where(~in_cutoff_band).withColumn(
            "moves", band < F.col("last_band")
        )
        flagged = flagged.union(
            candidates.where(in_cutoff_band).withColumn("moves", fits_budget)
        )
        rows = materializer(flagged.withColumn("copies", copies).select(rows.columns))
    return rows


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_copies: int = 2,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Compute each document's copy count for a mix of ``volume`` times the corpus word count.

    ``weights`` has a ``weight`` for each ``source``. A source's target is capped at ``max_copies`` times its word
    count. Returns one row per input row with ``doc_id``, ``size`` (word count), ``source_size``, ``target``, ``taken``
    (``size`` times ``copies``), ``source``, ``rate`` (expected copies), ``copies`` (the rate rounded down or up) and
    ``fingerprint``. A source's sampled word count deviates from its target by at most half its longest document, or
    by ``tolerance`` times its word count, and usually by far less.

    A null source is treated as a regular source, and sources without a positive weight are excluded from the mix.
    Null or blank text has size 0 and no copies. Rows with null or duplicate ids are each planned using a hash of id
    and text, so reruns are deterministic. Empty input yields empty output, and other columns are ignored.
    """
    word_count = (
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size")
    )
    sizes = materialize(
        documents.select(
            "doc_id",
            text_fingerprint().alias("fingerprint"),
            _source_join_key(),
            word_count,
        )
    )
    weights = (
        weights.where(F.col("weight") > 0)
        .groupBy(_source_join_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    source_sizes = sizes.groupBy("group").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        source_sizes.join(weights, "group", "left").fillna({"weight": 0.0})
    )
    broadcast_sources = sources.count() <= BROADCAST_ROWS
    tilts = _solve_tilts(
        sizes,
        _compute_targets(sources, volume, max_copies),
        max_copies,
        tolerance,
        broadcast_sources,
    )

    rows = (
        _join_sources(sizes, tilts, broadcast_sources)
        .withColumn("rate", _copy_probability() * max_copies)
        .drop("tilt")
    )
    rows = _round_copy_counts(rows, tolerance, broadcast_sources)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    source = F.col("group.name").alias("source")
    return rows.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        source,
        "rate",
        "copies",
        "fingerprint",
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document according to its planned copy count, preserving all columns.

    Rows with the same id and text count as one document; the row whose JSON sorts first is used for all their copies.
    """
    key_columns = ["doc_id", "fingerprint"]
    counts = materialize(
        plan.groupBy(key_columns).agg(
            F.sum("copies").alias("copies"), F.count("*").alias("rows")
        )
    )
    rows = join_documents(
        documents.select("doc_id", "text", F.struct("*").alias("row")),
        counts.where("copies > 0"),
    )
    selected = rows.where(F.col("rows") == 1).select("copies", "row")
    if not counts.where(F.col("rows") > 1).isEmpty():
        deduplicated = (
            rows.where(F.col("rows") > 1)
            .groupBy("doc_id", "text", "copies")
            .agg(F.min_by("row", F.to_json("row")))
        )
        selected = selected.union(deduplicated.drop("doc_id", "text"))
    return selected.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )
