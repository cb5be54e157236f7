"""Fuzzy matching of misspelled labels, with or without a reference list."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratesieve.functions.labels import normalize_label
from ratesieve.operators.components import connected_components
from ratesieve.operators.skew import Lookup
from ratesieve.sources.scratch import materialize


def count_labels(df: DataFrame, column: str) -> DataFrame:
    """Count the ``observations`` of each normalized ``label``."""
    by_label = df.groupBy(normalize_label(column).alias("label"))
    return by_label.agg(F.count("*").alias("observations"))


def suggest_names(labels: DataFrame, names: DataFrame, max_distance: int) -> DataFrame:
    """Suggest the closest official ``name`` for each unknown label from :func:`count_labels`.

    ``suggestion`` and ``edit_distance`` are null beyond ``max_distance``, and ties go to the first
    name by code point. A label is compared only to names within ``max_distance`` of its length.
    """
    official_names = names.select(normalize_label("name").alias("name"))
    length = F.length("name")
    by_length = official_names.withColumn(
        "label_length",
        F.explode(F.sequence(length - max_distance, length + max_distance)),
    )
    distance = F.levenshtein("label", "name", max_distance)
    with_length = labels.withColumn("label_length", F.length("label"))
    candidates = Lookup(by_length, ["label_length"]).join(
        with_length, "left", where=distance >= 0
    )
    match = F.struct(distance.alias("edit_distance"), F.col("name").alias("suggestion"))
    best = candidates.groupBy("label", "observations").agg(F.min(match).alias("best"))
    suggestions = best.select(
        "label", "observations", "best.suggestion", "best.edit_distance"
    )
    return suggestions.where(~F.col("edit_distance").eqNullSafe(0))


def cluster_spelling_variants(labels: DataFrame) -> DataFrame:
    """Cluster non-empty labels from :func:`count_labels` connected by a chain of single edits.

    Adds ``family_size``, the cluster size, and ``family_label``, its most frequent label. Ties go
    to the first label by code point.
    """
    # A component's root is its minimum node, so negate the count to select the most frequent label.
    node = F.struct((-F.col("observations")).alias("rarity"), "label")
    nodes = materialize(labels.where(F.col("label") != "")).withColumn("node", node)
    roots = connected_components(_build_single_edit_edges(nodes)).select(
        F.col("node.label").alias("label"), F.col("root.label").alias("family_label")
    )
    cluster_sizes = roots.groupBy("family_label").agg(
        (F.count("*") + 1).alias("family_size")
    )
    return (
        nodes.join(roots, "label", "left")
        .withColumn("family_label", F.coalesce("family_label", "label"))
        .join(cluster_sizes, "family_label", "left")
        .fillna({"family_size": 1})
        .select("label", "observations", "family_label", "family_size")
    )


def _build_single_edit_edges(nodes: DataFrame) -> DataFrame:
    """Build edges connecting exactly the labels linked by single edits, without comparing pairs.

    Each label is expanded into patterns with a wildcard substituted or inserted at each position.
    Two labels are one edit apart if and only if they share a pattern, so it is enough to link each
    to the minimum node with that pattern. The alphabet size bounds the labels per pattern.
    """
    wildcard_pos = F.col("hole")
    patterns = nodes.withColumn(
        "width", F.explode(F.array(F.lit(0), F.lit(1)))
    ).withColumn(
        "hole", F.explode(F.sequence(F.lit(1), F.length("label") + 1 - F.col("width")))
    )
    # Hash the pattern to keep the shuffle size linear in the label length.
    pattern_hash = F.unhex(
        F.sha2(F.overlay("label", F.lit(""), wildcard_pos, "width"), 256)
    )
    patterns = patterns.select("node", wildcard_pos, pattern_hash.alias("rest"))
    min_node = F.min("node").over(Window.partitionBy("rest", wildcard_pos))
    return patterns.select("node", min_node.alias("least"))
