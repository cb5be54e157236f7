"""Cluster series by the correlation of their monthly changes.

Series that are correlated over a span of a few years tend to share a random-projection LSH
signature for that span (Charikar, 2002). Two series that share a signature are linked if their exact
correlation is high. Groups are the connected components of this graph, so their number is not fixed.
"""

import math
import random
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratesieve.models.levels import with_log_changes, with_winsorized_changes
from ratesieve.models.move_matrices import LinkRule, build_move_matrix
from ratesieve.operators.components import connected_components
from ratesieve.operators.correlation import pearson
from ratesieve.operators.duplicates import keep_first
from ratesieve.operators.skew import Lookup
from ratesieve.schema import SERIES
from ratesieve.sources.scratch import materialize

# A span's sketch has one sign bit per random hyperplane, packed into words of this count and width.
_SKETCH_WORDS, _WORD_BITS = 4, 63

# Leaders per series and LSH bands used in the first pass. These do not affect the resulting groups.
_FIRST_LEADERS, _FIRST_BANDS = 3, 4

# Approximate maximum number of series per block. Each second-pass task holds two blocks.
_BLOCK_SERIES = 16384


@dataclass(frozen=True)
class ClusteringSettings:
    """Clustering thresholds. A link requires a significant correlation of at least ``link_correlation``.

    ``false_link_chance`` is the significance level, given the pair's number of overlapping months.
    It is not corrected for multiple comparisons, so lower it for tables with very many pairs.

    An unlinked series joins its label's group if it reaches ``min_correlation`` with that group's
    mean. Both checks require ``min_months`` of overlap. A span of ``span_years`` starts every year.
    ``miss_chance`` is the approximate false negative rate per fully shared span for a pair exactly
    at ``link_correlation``, regardless of the number of series. Lowering it takes more signatures.
    """

    link_correlation: float = 0.7
    false_link_chance: float = 1e-7
    min_correlation: float = 0.5
    min_months: int = 12
    span_years: int = 4
    miss_chance: float = 0.05


def find_comovement_groups(
    levels: DataFrame, settings: ClusteringSettings | None = None
) -> DataFrame:
    """Assign each series in the monthly ``levels`` to a co-movement group.

    ``group_name`` is the currency and source of the group's series with the most observations, and
    ``correlation`` is computed against the group's mean change over ``shared_months``; all three are
    null for an ungrouped series. ``label_group`` is the group with the most months of the same
    currency label across all sources. ``is_suspect`` flags a series as possibly mislabelled if it
    belongs to another group and, despite enough overlap, is not correlated with its ``label_group``.
    """
    settings = settings or ClusteringSettings()
    residuals = materialize(_compute_residual_moves(levels))
    moves = residuals.dropna(subset="move")
    components = connected_components(_links(moves, settings))
    members = components.union(components.select("root", "root").distinct()).toDF(
        "series", "linked_group"
    )

    votes = members.groupBy(
        "series.currency", F.col("linked_group").alias("label_group")
    )
    votes = votes.agg(F.sum("series.rank").alias("rank"))
    label_groups = keep_first(votes, ["currency"], ["rank", "label_group"]).drop("rank")
    series = residuals.select(
        "series", *[f"series.{name}" for name in SERIES]
    ).distinct()
    series = series.join(members, "series", "left")
    series = materialize(Lookup(label_groups, ["currency"]).join(series, "left"))

    linked_fit = F.col("linked_group_fit")
    label_fit = F.col("label_group_fit")
    has_min_overlap = label_fit.shared_months >= settings.min_months
    matches_label = label_fit.correlation >= settings.min_correlation
    is_suspect = (
        (linked_fit.group_name != label_fit.group_name)
        & has_min_overlap
        & ~matches_label
    )
    fitted = series.join(_compute_group_correlations(moves, series), "series", "left")
    fit = F.coalesce(linked_fit, F.when(has_min_overlap & matches_label, label_fit))
    return fitted.withColumn("fit", fit).select(
        *SERIES,
        "fit.*",
        _format_series_name(F.col("label_group")).alias("label_group"),
        is_suspect.eqNullSafe(True).alias("is_suspect"),
    )


def _compute_residual_moves(levels: DataFrame) -> DataFrame:
    """Compute ``move`` per ``series`` and month: the change after regressing out the market factor.

    All rates share the home currency's fluctuations, which would otherwise put them in one group.
    Changes are standardized per series, and unchanged levels are treated as missing because they
    carry no signal. The ``series`` struct sorts series with more moves first.
    """
    changes = with_log_changes(levels).withColumn(
        "change", F.nullif("change", F.lit(0.0))
    )
    window = Window.partitionBy(*SERIES)
    centred = F.col("tamed") - F.avg("tamed").over(window)
    z_score = F.try_divide(centred, F.stddev_pop("tamed").over(window))
    scores = materialize(
        with_winsorized_changes(changes).select(
            *SERIES, "month", z_score.alias("score")
        )
    )

    market = scores.groupBy("month").agg(F.avg("score").alias("market"))
    beta = F.try_divide(
        F.regr_sxy("score", "market").over(window),
        F.regr_sxx("score", "market").over(window),
    )
    rank = -F.count("score").over(window)
    return (
        Lookup(market, ["month"])
        .join(scores)
        .select(
            F.struct(rank.alias("rank"), "currency", "source_id").alias("series"),
            "month",
            # Round because the last digits of floating-point sums depend on row order.
            F.round(
                F.col("score") - F.coalesce(beta, F.lit(0)) * F.col("market"), 6
            ).alias("move"),
        )
    )


def _links(moves: DataFrame, settings: ClusteringSettings) -> DataFrame:
    """Return edges connecting all series that share a signature and pass the correlation check.

    The first pass compares each series with the leaders of a few LSH buckets, which connects most of
    a cluster. The second pass only searches for links between separate components, avoiding an
    all-pairs comparison within large clusters.
    """
    moves = moves.where(-F.col("series.rank") >= settings.min_months)
    hyperplanes = _generate_hyperplanes(moves, settings)
    histories = materialize(
        _with_sketches(_build_histories(moves), hyperplanes, settings.min_months)
    )
    # At least 16 possible signatures per series keep random collisions rare.
    num_bits = histories.count().bit_length() + 4
    signatures = materialize(_signatures(histories, num_bits, settings))
    move_histories = histories.drop("sketches")
    components = connected_components(
        _verified(_build_leader_pairs(signatures), move_histories, settings)
    )
    masks = np.array(_build_band_masks(num_bits, settings), np.int64).reshape(
        -1, _SKETCH_WORDS
    )
    rule = LinkRule(
        masks, settings.min_months, settings.link_correlation, _min_z_score(settings)
    )
    edges = _find_connecting_edges(
        histories, components, np.unique(hyperplanes["month"]), rule
    )
    return _verified(edges, move_histories, settings).union(components)


def _build_leader_pairs(signatures: DataFrame) -> DataFrame:
    """Pair each series with the ``leader`` (the series with most moves) of a few of its buckets."""
    leaders = signatures.groupBy("signature").agg(F.min("series").alias("leader"))
    pairs = (
        Lookup(leaders, ["signature"])
        .join(signatures)
        .where(F.col("series") != F.col("leader"))
    )
    row_number = F.row_number().over(Window.partitionBy("series").orderBy("leader"))
    ranked = pairs.select("series", "leader").distinct().withColumn("place", row_number)
    return ranked.where(F.col("place") <= _FIRST_LEADERS).drop("place")


def _find_connecting_edges(
    histories: DataFrame, components: DataFrame, months: np.ndarray, rule: LinkRule
) -> DataFrame:
    """Find enough edges to give ``components`` and unlinked series the full graph's connectivity.

    At scale there are thousands of signatures per span, and a fixed fraction of all pairs collide by
    chance, so neither signatures nor candidate pairs are enumerated. Instead, one task per pair of
    blocks computes correlations by matrix multiplication and compares sketches only for the few
    pairs that pass.
    """
    min_blocks = math.isqrt(4 * histories.sparkSession.sparkContext.defaultParallelism)
    num_blocks = max(min_blocks, math.ceil(histories.count() / _BLOCK_SERIES))
    roots = Lookup(components.toDF("series", "root"), ["series"], is_stored=True)
    replicated = (
        roots.join(histories, "left")
        .select(
            *histories.columns,
            F.to_json(F.coalesce("root", "series")).alias("core"),
            F.pmod(F.xxhash64("series"), F.lit(num_blocks)).alias("block"),
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
    )
    tile_keys = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }

    def find_tile_edges(table: pa.Table) -> pa.Table:
        (batch,) = table.combine_chunks().to_batches()
        edges = rule.bridges(
            build_move_matrix(batch, months),
            batch["sketches"]
            .flatten()
            .to_numpy()
            .reshape(len(batch), -1, _SKETCH_WORDS),
            batch["core"].dictionary_encode().indices.to_numpy(),
            [
                batch["block"].to_numpy() == batch[side].to_numpy()
                for side in ("low", "high")
            ],
        )
        endpoints = np.array(list(edges), np.int64).reshape(-1, 2).T
        return pa.table(
            [batch["series"].take(indices) for indices in endpoints],
            ["series", "leader"],
        )

    tiles = (
        replicated.withColumns(tile_keys)
        .repartition(num_blocks**2, *tile_keys)
        .groupBy(*tile_keys)
    )
    schema = histories.select("series", F.col("series").alias("leader")).schema
    return materialize(tiles.applyInArrow(find_tile_edges, schema).hint("rebalance"))


def _build_histories(moves: DataFrame) -> DataFrame:
    """Collect each series' ``moves`` into a dense array from its ``first`` month, null for gaps."""
    by_month = F.map_from_entries(F.collect_list(F.struct("month", "move"))).alias(
        "by_month"
    )
    bounds = F.min("month").alias("first"), F.max("month").alias("last")
    dense = F.transform(
        F.sequence("first", "last"), lambda month: F.col("by_month")[month]
    )
    series = moves.groupBy("series").agg(by_month, *bounds)
    return series.select("series", "first", dense.alias("moves"))


def _verified(
    pairs: DataFrame, histories: DataFrame, settings: ClusteringSettings
) -> DataFrame:
    """Return the ``pairs`` that meet the overlap, correlation and significance thresholds."""
    leaders = histories.toDF("leader", "leader_first", "leader_moves")
    start = F.greatest("first", "leader_first")
    max_length = F.size("moves")
    series_moves = F.slice("moves", start - F.col("first") + 1, max_length).alias(
        "move"
    )
    leader_moves = F.slice(
        "leader_moves", start - F.col("leader_first") + 1, max_length
    ).alias("other")
    joined = pairs.join(histories, "series").join(leaders, "leader")
    months = joined.select(
        "series", "leader", F.inline(F.arrays_zip(series_moves, leader_moves))
    ).dropna()
    correlations = _correlate(months)
    # Fisher z-transformation: approximately standard normal for uncorrelated series.
    z_score = F.atanh("correlation") * F.sqrt(F.col("shared_months") - 3)
    return correlations.where(
        (F.col("shared_months") >= settings.min_months)
        & (F.col("correlation") >= settings.link_correlation)
        & (z_score > _min_z_score(settings))
    ).select("series", "leader")


def _min_z_score(settings: ClusteringSettings) -> float:
    return -NormalDist().inv_cdf(settings.false_link_chance)


def _required_band_count(num_bits: int, settings: ClusteringSettings) -> int:
    """Return how many LSH bands of ``num_bits`` bits a span needs to stay within ``miss_chance``."""
    bit_match_prob = 1 - math.acos(settings.link_correlation) / math.pi
    # With b bands that each match with probability p, P(no match) is below exp(-b * p).
    return math.ceil(-math.log(settings.miss_chance) / bit_match_prob**num_bits)


def _generate_hyperplanes(moves: DataFrame, settings: ClusteringSettings) -> pa.Table:
    """Generate hyperplane weights per ``span`` and ``month``. The date range bounds the result size."""
    year = F.floor(F.col("month") / 12)
    num_planes = _SKETCH_WORDS * _WORD_BITS
    span = F.explode(F.sequence(year - settings.span_years + 1, year))
    first_plane = F.col("span") * num_planes + _WORD_BITS
    weights = F.transform(
        F.sequence(first_plane, first_plane + num_planes - 1),
        lambda plane: F.xxhash64(plane, "month") * 1.0,
    )
    months = moves.select("month").distinct()
    return months.withColumn("span", span).withColumn("weights", weights).toArrow()


def _with_sketches(
    histories: DataFrame, hyperplanes: pa.Table, min_months: int
) -> DataFrame:
    """Add ``sketches``: the concatenated sketch words of all spans, -1 if a span has too few moves."""
    month = hyperplanes["month"].to_numpy()
    span = hyperplanes["span"].to_numpy()
    weights = np.array(hyperplanes["weights"].to_pylist())
    (months, month_indices), spans = np.unique(month, return_inverse=True), np.unique(
        span
    )
    bit_values = 1 << np.arange(_WORD_BITS, dtype=np.int64)[::-1]

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moves = build_move_matrix(batch, months)
            words = []
            for span_id in spans:
                span_moves = moves[:, month_indices[span == span_id]]
                sign_bits = np.nan_to_num(span_moves) @ weights[span == span_id] > 0
                packed = sign_bits.reshape(-1, _SKETCH_WORDS, _WORD_BITS) @ bit_values
                counts = (~np.isnan(span_moves)).sum(axis=1, keepdims=True)
                words.append(np.where(counts >= min_months, packed, -1))
            sketches = pa.array(list(np.hstack(words)), pa.list_(pa.int64()))
            yield batch.append_column("sketches", sketches)

    schema_template = histories.withColumn(
        "sketches", F.lit(None).cast("array<bigint>")
    )
    return histories.mapInArrow(compute_sketches, schema_template.schema)


def _signatures(
    histories: DataFrame, num_bits: int, settings: ClusteringSettings
) -> DataFrame:
    """Hash ``num_bits`` sketch bits for each series, span with enough moves, and first-pass band."""
    start = F.explode(
        F.sequence(F.lit(0), F.size("sketches") - 1, F.lit(_SKETCH_WORDS))
    )
    words = [F.col("sketches")[F.col("start") + i] for i in range(_SKETCH_WORDS)]
    signatures = [
        F.xxhash64(
            "start",
            F.lit(band),
            *[word.bitwiseAND(word_mask) for word, word_mask in zip(words, mask)],
        )
        for band, mask in enumerate(
            _build_band_masks(num_bits, settings)[:_FIRST_BANDS]
        )
    ]
    spans = histories.withColumn("start", start).where(words[0] >= 0)
    return spans.select("series", F.explode(F.array(*signatures)).alias("signature"))


def _build_band_masks(num_bits: int, settings: ClusteringSettings) -> list[list[int]]:
    """Build the per-word bitmasks that select each band's bits from a sketch."""
    masks = [
        [0] * _SKETCH_WORDS for _ in range(_required_band_count(num_bits, settings))
    ]
    for band, mask in enumerate(masks):
        for bit_index in random.Random(band).sample(
            range(_SKETCH_WORDS * _WORD_BITS), num_bits
        ):
            mask[bit_index // _WORD_BITS] |= 1 << bit_index % _WORD_BITS
    return masks


def _compute_group_correlations(moves: DataFrame, series: DataFrame) -> DataFrame:
    """Correlate each series with the mean moves of its linked group and of its label group."""
    roles = ("linked_group", "label_group")
    joined = moves.join(series, "series")
    by_group_month = joined.groupBy(F.col("linked_group").alias("leader"), "month")
    unpivoted = joined.unpivot(
        ["series", "month", "move"], list(roles), "role", "leader"
    )
    months = unpivoted.join(
        by_group_month.agg(F.avg("move").alias("other")), ["leader", "month"]
    )
    correlations = _correlate(months, "role")
    fit = F.struct(
        _format_series_name(F.col("leader")).alias("group_name"),
        "shared_months",
        "correlation",
    )
    by_role = [
        F.max(F.when(F.col("role") == role, fit)).alias(f"{role}_fit") for role in roles
    ]
    return correlations.groupBy("series").agg(*by_role)


def _correlate(months: DataFrame, *extra_keys: str) -> DataFrame:
    pairs = months.groupBy("series", "leader", *extra_keys)
    correlation = F.round(pearson("move", "other"), 6)
    return pairs.agg(
        F.count("*").alias("shared_months"), correlation.alias("correlation")
    )


def _format_series_name(series: Column) -> Column:
    return F.concat(series.currency, F.lit(" @ "), series.source_id)
