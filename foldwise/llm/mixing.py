"""Mix sources to target weights by Pareto order sampling (Rosén 1997), using the DataFrame API.

If a source's target is ``r`` times its size, each document gets ``floor(r)`` guaranteed copies. For
the remainder, each document gets an inclusion probability ``p`` proportional to its importance and
a uniform random number ``u``. Documents are ranked by ``(u / (1 - u)) / (p / (1 - p))`` and selected
in order until the sample reaches its fixed size; those with ``p >= 1`` are certainty units and rank
first.

To avoid sorting a whole source, ranks are aggregated into about ``sqrt(n)`` bins and only the bin
containing the cutoff is sorted. This yields one threshold per source, so the documents themselves
are shuffled only if there are too many sources to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.rows import column, uniform, unpack_struct
from foldwise.operators.lookup import lookup_join
from foldwise.operators.ranking import with_running_total
from foldwise.runtime import materialize

SAMPLE_MEASURES = {"size": "size", "documents": "1L"}


def assign_cyclic_weights(
    documents: DataFrame, pattern: Sequence[float], source: str = "source"
) -> DataFrame:
    """Return ``source`` and ``weight``, cycling ``pattern`` over the sorted sources, nulls last."""
    sources = materialize(
        documents.select(column(source).alias("source")).distinct(), "sources"
    )
    with_sort_key = sources.select(
        "source", F.struct(F.isnull("source"), "source").alias("order")
    )
    pattern_index = ((F.col("place") - 1) % len(pattern)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in pattern]), pattern_index)
    numbered = with_running_total(with_sort_key, "order", "1", "place")
    return numbered.select("source", weight.alias("weight"))


class Mixture:
    """Sampling plan that sets each document's copy count to match the source weights.

    ``weights`` has the columns ``source`` and ``weight``. The total target, ``budget`` times the
    sum of ``size``, is split across sources by weight. Each target is capped at ``max_copies``
    times its source's size, and the excess is redistributed to the other sources by weight.
    ``importance`` is a document's sampling weight within its source, and is uniform by default.
    With ``fixed="size"``, each source ends up within half a document of its target. With
    ``fixed="documents"``, the sample has the expected number of documents instead.

    Null is treated as a regular source. Sources without a positive weight contribute nothing. Null
    and negative sizes and importances count as 0. Sampling depends on the seed, id and size, so it
    is reproducible regardless of data layout; rows with the same id and size tie, and are selected
    together or not at all. Empty input produces no rows.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: DataFrame,
        size: Column,
        budget: float = 1.0,
        max_copies: int = 1,
        importance: Column | None = None,
        fixed: str = "size",
        seed: int = 42,
        id_column: str = "doc_id",
        source: str = "source",
    ):
        if budget < 0 or max_copies < 1 or max_copies != int(max_copies):
            raise ValueError(
                "The budget cannot be negative, and copies are whole and at least 1"
            )
        if fixed not in SAMPLE_MEASURES:
            raise ValueError(
                f"A sample fixes one of {list(SAMPLE_MEASURES)}, not {fixed!r}"
            )
        df = documents.select(
            F.struct("*").alias("row"),
            _source_key(column(source)).alias("source"),
            F.greatest(size.cast("long"), F.lit(0)).alias("size"),
            _clip_non_negative(F.lit(1) if importance is None else importance).alias(
                "importance"
            ),
        ).withColumns(
            {
                "draw": uniform(seed, F.col("row")[id_column], F.col("size")),
                "measure": F.expr(SAMPLE_MEASURES[fixed]),
            }
        )
        metadata = materialize(df.drop("row"), "mix-rows")
        sources = materialize(
            _allocate_budget(metadata, weights, budget, max_copies), "mix-targets"
        )
        thresholds = _compute_rank_thresholds(_add_sampling_rank(metadata, sources))
        plan = materialize(sources.join(thresholds, "source", "left"), "mix-plan")
        is_sampled = F.coalesce(F.col("rank") <= F.col("threshold"), F.lit(False))
        self._rows = _add_sampling_rank(df, plan).withColumn(
            "copies", F.col("whole") + is_sampled.cast("int")
        )

    def allocation(self) -> DataFrame:
        """Return all rows with ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

        ``taken`` is ``size * copies``. These five columns replace input columns of the same name.
        """
        df = self._rows.withColumn("taken", F.col("size") * F.col("copies"))
        return unpack_struct(
            df, "row", "size", "source_size", "target", "copies", "taken"
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset: each input row, unchanged, repeated ``copies`` times."""
        copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        return unpack_struct(self._rows.select("row", copies), "row")


def _source_key(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("null"))


def _clip_non_negative(value: Column) -> Column:
    return F.greatest(F.nanvl(value.cast("double"), F.lit(0.0)), F.lit(0.0))


def _allocate_budget(
    df: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's target size, number of full copies and remaining sample quota."""
    weights = weights.groupBy(_source_key(F.col("source")).alias("source")).agg(
        F.sum(_clip_non_negative(F.col("weight"))).alias("weight")
    )
    totals = df.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sum("measure").alias("total"),
        F.sum(F.col("measure") * F.col("importance")).alias("mass"),
        F.ceil(F.sqrt(F.count("*"))).alias("n_bins"),
    )
    sources = materialize(
        totals.join(weights, "source", "left").fillna({"weight": 0}), "mix-sizes"
    )
    cap = F.col("source_size") * float(max_copies)
    unit_target = _target_per_unit_weight(sources, cap, budget)
    target = F.when(
        F.col("weight") > 0, F.least(cap, unit_target * F.col("weight"))
    ).otherwise(0.0)
    return (
        sources.withColumn("target", target)
        .selectExpr("*", "coalesce(try_divide(target, source_size), 0) AS rate")
        .selectExpr(
            "source",
            "source_size",
            "target",
            "n_bins",
            "int(floor(rate)) AS whole",
            "rate % 1 * total AS quota",
            "coalesce(try_divide(rate % 1 * total, mass), 0) AS chance",
        )
    )


def _target_per_unit_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Compute the target size per unit of weight for sources below their cap, by water-filling."""
    unit_target = 0.0
    while True:
        is_uncapped = unit_target * F.col("weight") < cap
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_uncapped, 0.0).otherwise(cap)),
            F.sum(F.when(is_uncapped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_target := (budget * total_size - capped_size) / uncapped_weight)
            <= unit_target
        ):
            return unit_target
        unit_target = next_target


def _add_sampling_rank(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Join the per-source columns and add ``rank``, the odds ratio ``q`` mapped to ``q / (1 + q)``.

    The odds ratio is undefined for probabilities of 0 and 1. Those rows rank last and first
    respectively, ordered by their random draw.
    """
    p = F.col("chance") * F.col("importance")
    u = F.col("draw")
    rank = F.when(p >= 1, u - 1).when(p <= 0, u + 1)
    rank = rank.otherwise(u * (1 - p) / (u * (1 - p) + (1 - u) * p))
    return lookup_join(df, sources, ["source"]).withColumn("rank", rank)


def _compute_rank_thresholds(ranked: DataFrame) -> DataFrame:
    """Find, for each sampled source, the largest rank that brings it closer to its quota."""
    binned = ranked.filter("quota > 0").selectExpr(
        "source", "quota", "rank", "measure", "floor(rank * n_bins) AS bin"
    )
    bin_window = Window.partitionBy("source").orderBy("bin")
    cutoff_bins = materialize(
        binned.groupBy("source", "quota", "bin")
        .agg(F.sum("measure").alias("held"), F.max("rank").alias("top"))
        .select(
            "source",
            "bin",
            (F.col("quota") - (F.sum("held").over(bin_window) - F.col("held"))).alias(
                "open"
            ),
            F.lag("top").over(bin_window).alias("taken_below"),
        )
        .filter("open > 0")
        .groupBy("source")
        .agg(F.max(F.struct("bin", "open", "taken_below")).alias("cut"))
        .selectExpr("source", "cut.bin AS cut_bin", "cut.open", "cut.taken_below"),
        "mix-cuts",
    )
    midpoint = (
        F.sum("held").over(Window.partitionBy("source").orderBy("rank"))
        - F.col("held") / 2
    )
    selected_rank = F.when(midpoint <= F.col("open"), F.col("rank")).otherwise(
        F.col("taken_below")
    )
    return (
        lookup_join(binned, cutoff_bins, ["source"])
        .filter("bin = cut_bin")
        .groupBy("source", "open", "taken_below", "rank")
        .agg(F.sum("measure").alias("held"))
        .select("source", selected_rank.alias("threshold"))
        .groupBy("source")
        .agg(F.max("threshold").alias("threshold"))
    )
