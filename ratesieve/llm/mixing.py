"""Mix overlapping sources to target weights while minimizing repetition.

Sources overlap when they contain the same text, and sampling that text for two sources repeats it
just as sampling it twice for one does. Texts are therefore grouped by membership pattern: the
sources that contain them and the order of magnitude of their copy count. A minimum-cost flow
allocates each pattern's words to the source quotas, with costs that increase over repeated passes.
The texts of a pattern are then placed on a ring in seeded random order, and its sources sample
consecutive segments, so no text is repeated until all have been sampled.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ratesieve.llm.columns import text_hash, uniform, text_or_empty, words
from ratesieve.llm.copies import assign_results_to_copies
from ratesieve.llm.flow import FlowNetwork
from ratesieve.llm.running_totals import with_preceding_weight
from ratesieve.operators.skew import Lookup
from ratesieve.sources.inputs import create_small_dataframe
from ratesieve.sources.scratch import materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

_TEXT_KEY_COLUMNS = ("text_hash", "size")
_PLAN_SCHEMA = (
    "pattern bigint, source string, source_size bigint, target double, passes bigint, "
    "ring bigint, offset double, stretch double, remainder bigint"
)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each row so its ``source`` reaches its target word count.

    ``weights`` maps sources to weights, or is a callable that builds that mapping from the observed
    sources, sorted by code point with null last. ``budget`` times the total word count is split
    among the sources by :func:`compute_source_targets`. Adds ``size`` in words, the ``source_size``
    and ``target`` of the row's source, and ``repeats``, capped at ``max_repeats``. Each source is
    within half a document of its target. The result depends on ``seed`` but not on partitioning.

    The flow network has one node per source and per pattern of duplicated texts, however small. It
    is solved on the driver, where memory grows with the number of (pattern, source) pairs.

    A null source is treated as its own source. Sources without a weight and null or wordless texts
    are never sampled. Texts are not truncated. Repeats are spread evenly over a source's copies of
    a text, and the order of copies with the same id (null or not) is unspecified. Empty input
    returns no rows.
    """
    keys = {
        "doc_id": F.col("doc_id"),
        "source": F.col("source"),
        "text_hash": text_hash(),
    }
    size = F.size(words(text_or_empty())).cast("bigint").alias("size")
    doc_sizes = docs.select(*[value.alias(name) for name, value in keys.items()], size)
    entries = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("rows"))
    )
    n_entries, max_copies = entries.agg(F.count("*"), F.max("rows")).first()

    source_texts = _count_source_copies(entries, seed, n_entries)
    cells = source_texts.groupBy("pattern", "source", "copies").agg(
        F.sum("size").alias("words")
    )
    plan = _plan_cells(cells.collect(), weights, budget, max_repeats)
    lookup = Lookup(
        create_small_dataframe(docs.sparkSession, plan, _PLAN_SCHEMA),
        ["pattern", "source"],
        True,
    )
    sampled = _with_sample_counts(lookup.join(source_texts), max_repeats, n_entries)
    output_columns = ("size", "source_size", "target")

    def build_copy_result(entry: Column, copy_index: Column) -> dict[str, Column]:
        remaining_copies = entry.copies - 1 - entry.before - copy_index
        repeats = F.call_function(
            "div", entry.takes + remaining_copies, entry.copies
        ).cast("int")
        return {name: entry[name] for name in output_columns} | {"repeats": repeats}

    sample_counts = sampled.select("holding", *output_columns, "copies", "takes")
    allocations = (
        _with_copy_index(entries, source_texts, seed, n_entries)
        .drop("size")
        .join(sample_counts, "holding")
    )
    return assign_results_to_copies(
        docs, allocations.drop("holding"), keys, max_copies or 0, build_copy_result
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated as many times as :func:`plan_mix` assigns."""
    input_columns = ("doc_id", "source", "text")
    aliases = [
        name if name in input_columns else f"other_{i}"
        for i, name in enumerate(docs.columns)
    ]
    planned = plan_mix(docs.toDF(*aliases), weights, budget, max_repeats, seed)
    repeated = planned.withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), "repeats"))
    )
    return repeated.select(*aliases).toDF(*docs.columns)


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_repeats: int,
) -> dict[Source, Fraction]:
    """Split ``total`` words by weight, redistributing any excess over ``max_repeats`` passes."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_words = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        share = remaining_words * positive_weights[source] / remaining_weight
        targets[source] = min(share, Fraction(max_repeats * sizes[source]))
        remaining_words -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def allocate_words(
    cells: list[tuple],
    pattern_sizes: Mapping[int, int],
    quotas: Mapping[Source, int],
    max_repeats: int,
) -> list[int]:
    """Return the words to sample from each (pattern, source, words) cell at minimum repetition cost.

    One pass over a pattern supplies its deduplicated word count, given in ``pattern_sizes``. Passes
    are grouped into tiers of doubling length, and a word costs the last pass number of its tier.
    """
    network = FlowNetwork()
    arcs, supply = [], defaultdict(int)
    for pattern, source, word_count in cells:
        node = ("pattern", pattern)
        arcs.append(network.add_arc(node, ("source", source), max_repeats * word_count))
        supply[node, pattern_sizes[pattern]] += max_repeats * word_count
    for (node, words_per_pass), required_capacity in supply.items():
        passes = 0
        while passes * words_per_pass < required_capacity:
            tier_size = max(passes, 1)
            passes += tier_size
            network.add_arc("corpus", node, tier_size * words_per_pass, cost=passes)
    for source, quota in quotas.items():
        network.add_arc(("source", source), "mix", quota)
    network.solve("corpus", "mix")
    return [network.flow(arc) for arc in arcs]


def _text_source_key() -> Column:
    return F.xxhash64(*_TEXT_KEY_COLUMNS, "source").alias("holding")


def _count_source_copies(entries: DataFrame, seed: int, n_entries: int) -> DataFrame:
    """Count ``copies`` per text and source, adding the text's ``pattern`` and ring ``point``.

    Each text occupies a ring interval as long as its word count, with a random point inside it.
    """
    copy_counts = entries.groupBy(*_TEXT_KEY_COLUMNS, "source").agg(
        F.sum("rows").alias("copies")
    )
    pattern = F.xxhash64(
        F.bit_xor(F.xxhash64("source")), F.floor(F.log2(F.sum("copies")))
    )
    texts = materialize(
        copy_counts.groupBy(*_TEXT_KEY_COLUMNS).agg(pattern.alias("pattern"))
    )
    randomized = texts.withColumns(
        {"draw": uniform(seed, "text_hash"), "weight": F.col("size")}
    )
    point = F.col("before") + F.col("size") * uniform(seed, "text_hash", "pattern")
    positions = with_preceding_weight(
        randomized, "pattern", list(_TEXT_KEY_COLUMNS), n_entries
    )
    positions = positions.select(*_TEXT_KEY_COLUMNS, "pattern", point.alias("point"))
    return materialize(copy_counts.join(positions, list(_TEXT_KEY_COLUMNS))).select(
        "*", _text_source_key()
    )


def _plan_cells(
    cells: list[Row], weights: Weights, budget: float, max_repeats: int
) -> list[tuple]:
    """Compute the full passes and the partial-pass ring segment for each pattern and source."""
    words_by_copies = defaultdict(dict)
    sizes = Counter()
    for cell in sorted(
        cells, key=lambda cell: (cell.source is None, cell.source, cell.pattern)
    ):
        words_by_copies[cell.pattern, cell.source][cell.copies] = cell.words
        sizes[cell.source] += cell.copies * cell.words
    ring_sizes = {
        pattern: sum(counts.values())
        for (pattern, _), counts in words_by_copies.items()
    }
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = compute_source_targets(
        sizes, weights, Fraction(budget) * sum(sizes.values()), max_repeats
    )
    quotas = {source: round(target) for source, target in targets.items()}
    supply = [
        (*key, sum(n * size for n, size in counts.items()))
        for key, counts in words_by_copies.items()
    ]

    plan = []
    offsets = defaultdict(float)
    remainders = Counter()
    for (pattern, source), allocated in zip(
        words_by_copies, allocate_words(supply, ring_sizes, quotas, max_repeats)
    ):
        passes, remainder, fraction = _compute_passes(
            words_by_copies[pattern, source], allocated, max_repeats
        )
        segment = (
            ring_sizes[pattern],
            offsets[pattern],
            float(fraction * ring_sizes[pattern]),
        )
        plan.append(
            (pattern, source, sizes[source], float(targets[source]), passes, *segment)
        )
        offsets[pattern] += segment[-1]
        remainders[source] += remainder
    return [(*row, remainders[row[1]]) for row in plan]


def _compute_passes(
    words_by_copies: dict[int, int], allocated: int, max_repeats: int
) -> tuple[int, int, Fraction]:
    """Split ``allocated`` words into full passes, a remainder, and its fraction of the next pass.

    Each pass excludes texts whose copies have all reached ``max_repeats``.
    """
    passes = 0
    eligible_words = sum(words_by_copies.values())
    for copies, size in sorted(words_by_copies.items()):
        capacity = (max_repeats * copies - passes) * eligible_words
        if allocated < capacity:
            extra_passes, remainder = divmod(allocated, eligible_words)
            return passes + extra_passes, remainder, Fraction(remainder, eligible_words)
        passes = max_repeats * copies
        allocated = allocated - capacity
        eligible_words = eligible_words - size
    return passes, 0, Fraction(0)


def _with_sample_counts(
    source_texts: DataFrame, max_repeats: int, n_entries: int
) -> DataFrame:
    """Add ``takes``, the number of times the source samples the text.

    A source advances through all its ring segments proportionally until its remainder is exhausted.
    This happens at the segment ends, except for documents that straddle a segment boundary.
    """
    capacity = F.when(F.col("size") > 0, F.col("copies") * max_repeats).otherwise(0)
    is_eligible = (F.col("stretch") > 0) & (capacity > F.col("passes"))
    progress = F.pmod(F.col("point") - F.col("offset"), "ring") / F.col("stretch")
    sampling_columns = {
        "draw": F.when(is_eligible, F.log1p(progress) / 2).otherwise(
            uniform(0, "holding")
        ),
        "weight": F.when(is_eligible, F.col("size")).otherwise(0),
    }
    ordered = with_preceding_weight(
        source_texts.withColumns(sampling_columns),
        "source",
        list(_TEXT_KEY_COLUMNS),
        n_entries,
    )
    has_extra_sample = is_eligible & (
        2 * F.col("before") + F.col("size") <= 2 * F.col("remainder")
    )
    return ordered.withColumn(
        "takes", F.least(capacity, "passes") + has_extra_sample.cast("int")
    )


def _with_copy_index(
    entries: DataFrame, source_texts: DataFrame, seed: int, n_entries: int
) -> DataFrame:
    """Add the (text, source) key ``holding``, and ``before``, the count of earlier rows with it."""
    keyed = entries.select("*", _text_source_key())
    duplicates = source_texts.where(F.col("copies") > 1)
    sampling_columns = {
        "draw": uniform(seed, "holding", "doc_id"),
        "weight": F.col("rows"),
    }
    duplicate_entries = materialize(
        keyed.join(duplicates, "holding", "semi")
    ).withColumns(sampling_columns)
    ordered = with_preceding_weight(
        duplicate_entries, "holding", ["doc_id"], n_entries
    ).drop(*sampling_columns)
    return ordered.unionByName(
        keyed.join(duplicates, "holding", "anti").withColumn("before", F.lit(0))
    )
