"""Exact Jaccard similarity self-join on word shingles, returning near-duplicate groups or pairs.

Identical shingle sets are deduplicated first. Sets are then bucketed by PartEnum signature, and each
member is compared only with the bucket's minimum node, so cost is linear in bucket size. For buckets
of three or more that remain unresolved, prefix filtering on the rarest shingles prunes nearly all
other pairs, and the rest are compared unless they are already connected. No edge between two groups
is missed, barring a 64-bit hash collision.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
)

from skyledger.llm.columns import document_key, pack_keyed_rows, select_keyed_texts
from skyledger.llm.signatures import PartEnum
from skyledger.operators.graphs import connected_components
from skyledger.operators.joins import salted_join, prune_singleton_keys
from skyledger.workspace import stored


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each input row.

    Text is split on whitespace and ASCII-lowercased. Each text is represented by its distinct shingles,
    or by a single shingle of all its words if it is too short. Documents with a Jaccard similarity of
    at least ``threshold`` are connected, and a component is identified by its minimum id (null if all
    its ids are null). Null texts and texts without words never match. Each row is treated as a separate
    document regardless of id, so duplicate rows that contain words match each other.
    """
    return _assign_components(documents, shingle_words, threshold).selectExpr(
        "document.doc_id",
        "size AS n_shingles",
        "leader.doc_id AS component_id",
        "component_size",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum id in each ``find_near_duplicate_groups`` group, with all its columns.

    Texts without words are retained. Rows with the same id and text are deduplicated to one row.
    """
    representatives = (
        _assign_components(documents, shingle_words, threshold)
        .filter("document = leader")
        .select("document")
    )
    retained = pack_keyed_rows(documents).join(
        representatives.hint("merge"), "document", "left_semi"
    )
    return retained.dropDuplicates(["document"]).select("row.*")


def find_similar_pairs(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets and the mapping from documents to sets.

    A set is represented by its minimum id. Pairs have ``doc_id``, a higher ``other_doc_id`` and ``similarity``.
    The mapping has each row's ``doc_id`` and ``representative_id``, which is null for texts without words.
    n near duplicates can produce O(n^2) pairs, so prefer ``find_near_duplicate_groups`` when groups suffice.
    """
    tables = _CandidateTables(documents, shingle_words, threshold)
    edges = tables.verified(tables.buckets)
    empty_edges = edges.limit(0).select("source", "target")
    edges = edges.union(
        tables.verified(
            _find_cross_component_pairs(
                empty_edges.toDF("node", "component"), tables.prefixes(empty_edges)
            )
        )
    ).distinct()
    for endpoint in ("source", "target"):
        edges = salted_join(
            edges,
            tables.sets.selectExpr(
                f"node AS {endpoint}", f"leader AS {endpoint}_leader"
            ),
            [endpoint],
        )
    members = salted_join(
        tables.sketches, tables.sets.select("digest", "leader"), ["digest"], "left"
    )
    return (
        edges.selectExpr(
            "least(source_leader, target_leader).doc_id AS doc_id",
            "greatest(source_leader, target_leader).doc_id AS other_doc_id",
            "similarity",
        ),
        members.selectExpr("document.doc_id", "leader.doc_id AS representative_id"),
    )


class _CandidateTables:
    """Intermediate join tables: per-row ``sketches``, distinct ``sets``, ``buckets`` and the bucketed sets' ``shingles``."""

    def __init__(self, documents: DataFrame, shingle_words: int, threshold: float):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1"
            )
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        scheme = PartEnum(shingle_words, self.threshold)
        sketches = documents.select(
            document_key(), scheme.sketch("text").alias("sketch")
        )
        node_id = monotonically_increasing_id().alias("node")
        self.sketches = stored(
            sketches.select("document", "sketch.*", node_id), "sketches"
        )

        # Each set is represented by its minimum document key (``leader``) and reuses that row's node id.
        representative = F.min(struct(col("document").alias("leader"), "node")).alias(
            "first"
        )
        sets = (
            self.sketches.filter("size > 0")
            .groupBy("digest")
            .agg(representative, count("*").alias("copies"))
        )
        self.sets = stored(sets.select("digest", "first.*", "copies"), "sets")
        self.buckets = _build_signature_buckets(self.sketches, self.sets)

        bucketed_sets = self.sets.join(
            self.buckets.select("node").distinct().hint("merge"), "node", "left_semi"
        )
        texts = select_keyed_texts(documents).join(
            bucketed_sets.selectExpr("leader document", "node").hint("merge"),
            "document",
        )
        shingles = texts.dropDuplicates(["document"]).select(
            "node", scheme.shingles("text").alias("shingles")
        )
        self.shingles = stored(shingles, "shingles")

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return ``source``, ``target`` and ``similarity`` for the ``node``/``partner`` pairs that meet the threshold."""
        pairs = stored(
            pairs.filter("node <> partner").select("node", "partner").distinct(),
            "pairs",
        )
        with_node_shingles = salted_join(pairs, self.shingles, ["node"])
        with_both_shingles = salted_join(
            with_node_shingles,
            self.shingles.toDF("partner", "others"),
            ["partner"],
            like_rows=pairs,
        )
        overlap = size(array_intersect("shingles", "others")).cast("long")
        total_size = size("shingles").cast("long") + size("others")
        numerator, denominator = self.threshold.as_integer_ratio()
        edges = with_both_shingles.filter(
            overlap * (denominator + numerator) >= total_size * numerator
        )
        edges = edges.select("node", "partner", overlap / (total_size - overlap))
        return stored(edges.toDF("source", "target", "similarity"), "links")

    def prefixes(self, edges: DataFrame) -> DataFrame:
        """Build the prefix index for sets in buckets that ``edges`` leave unresolved."""
        unresolved = _find_unresolved_nodes(self.buckets, edges)
        return _build_prefix_index(
            self.shingles.join(unresolved.hint("merge"), "node", "left_semi"),
            self.threshold,
        )

    def components(self) -> DataFrame:
        """Return ``node`` and ``component`` for each set connected to a lower node id."""
        edges = self.verified(self.buckets)
        prefixes = self.prefixes(edges)
        if prefixes.isEmpty():
            return connected_components(edges)
        components = connected_components(
            edges.union(self.verified(_pair_with_centres(prefixes)))
        )
        cross_edges = self.verified(
            _find_cross_component_pairs(components, prefixes)
        ).drop("similarity")
        return (
            components
            if cross_edges.isEmpty()
            else connected_components(cross_edges.union(components))
        )


def _assign_components(
    documents: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each row's ``document``, shingle set ``size``, component ``leader`` and ``component_size``."""
    tables = _CandidateTables(documents, shingle_words, threshold)
    labelled_sets = tables.sets.join(tables.components().hint("merge"), "node", "left")
    labelled_sets = stored(
        labelled_sets.withColumn("component", coalesce("component", "node")),
        "grouped-sets",
    )
    components = labelled_sets.groupBy("component").agg(
        F.min("leader").alias("leader"), F.sum("copies").alias("component_size")
    )
    duplicate_sets = salted_join(
        labelled_sets.select("digest", "component"),
        components.filter("component_size > 1"),
        ["component"],
    )
    rows = tables.sketches.select("document", "node", "size", "digest")
    return salted_join(rows, duplicate_sets, ["digest"], "left").selectExpr(
        "document",
        "size",
        "coalesce(leader, document) AS leader",
        "coalesce(component_size, 1) AS component_size",
    )


def _build_signature_buckets(sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """Return a row per shared ``signature`` and ``node``, with the bucket's minimum node (``partner``) and size (``members``)."""

    def explode_signatures(df: DataFrame) -> DataFrame:
        return df.select("node", "quorum", explode("signatures").alias("signature"))

    distinct_sketches = sketches.join(
        sets.select("node").hint("merge"), "node", "left_semi"
    )
    postings = stored(
        prune_singleton_keys(
            explode_signatures(distinct_sketches),
            "signature",
            like_rows=explode_signatures(sketches),
        )
        .withColumn("shared", count("*").over(Window.partitionBy("node")))
        .filter("shared >= quorum")
        .select("signature", "node"),
        "postings",
    )
    bucket_stats = postings.groupBy("signature").agg(
        F.min("node").alias("partner"), count("*").alias("members")
    )
    return stored(
        salted_join(postings, bucket_stats.filter("members > 1"), ["signature"]),
        "buckets",
    )


def _find_unresolved_nodes(buckets: DataFrame, edges: DataFrame) -> DataFrame:
    """Return all nodes of buckets where a member does not match the minimum node but could match another member."""
    large_buckets = buckets.filter("members > 2 AND node <> partner").select(
        "signature", "node", "partner"
    )
    matched_pairs = edges.selectExpr("source AS node", "target AS partner")
    unresolved_signatures = (
        large_buckets.join(
            matched_pairs.hint("merge"), ["node", "partner"], "left_anti"
        )
        .select("signature")
        .distinct()
    )
    members = salted_join(large_buckets, unresolved_signatures, ["signature"])
    return members.select(explode(array("node", "partner")).alias("node")).distinct()


def _build_prefix_index(shingles: DataFrame, threshold: Fraction) -> DataFrame:
    """Index each ``node`` and its ``size`` by every shingle that could be the ``rarest`` it shares with a similar set.

    If a shingle is the rarest shared one, no rarer shingle is shared, which bounds the overlap.
    ``reach`` is the maximum partner size for which the remaining shingles can meet the threshold.
    """
    numerator, denominator = threshold.as_integer_ratio()
    postings = stored(shingles, "unsettled").select(
        "node", size("shingles").alias("size"), explode("shingles")
    )
    postings = postings.withColumnRenamed("col", "shingle")
    shingle_counts = (
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    return stored(
        salted_join(postings, shingle_counts, ["shingle"])
        .withColumn("remaining", row_number().over(frequency_window))
        .selectExpr(
            "shingle AS rarest",
            "node",
            "size",
            f"remaining * {denominator + numerator}L DIV {numerator} - size AS reach",
        )
        .filter(f"reach * {denominator}L >= size * {numerator}L"),
        "prefixes",
    )


def _pair_with_centres(prefixes: DataFrame) -> DataFrame:
    """Pair nodes that share a shingle with the one that has the fewest rare shingles, to connect dense clusters."""
    centre_key = struct(expr("reach - size"), expr("node AS partner"), "size", "reach")
    centres = (
        prefixes.filter("reach >= size")
        .groupBy("rarest")
        .agg(F.max(centre_key).alias("centre"))
    )
    return (
        salted_join(prefixes, centres, ["rarest"])
        .filter("reach >= centre.size AND centre.reach >= size")
        .select("node", "centre.partner")
    )


def _find_cross_component_pairs(
    components: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """Return candidate pairs from different components where each set's size is within the other's ``reach``.

    Partners (the smaller set of each pair) are first grouped by size and reach, so a whole group can
    be pruned if it fails the size bounds or lies entirely in the probing node's component.
    """
    labelled = prefixes.join(components.hint("merge"), "node", "left")
    labelled = stored(
        labelled.withColumn("component", coalesce("component", "node")),
        "labelled-prefixes",
    )
    partners = labelled.filter("reach >= size").selectExpr(
        "rarest",
        "size AS its_size",
        "reach AS its_reach",
        "node AS partner",
        "component AS its_component",
    )
    group_keys = ["rarest", "its_size", "its_reach"]
    partner_groups = partners.groupBy(*group_keys).agg(
        F.min("its_component").alias("low"), F.max("its_component").alias("high")
    )
    probes = stored(
        salted_join(labelled, partner_groups, ["rarest"])
        .filter(
            "its_size <= least(size, reach) AND size <= its_reach AND (component <> low OR component <> high)"
        )
        .select(*group_keys, "node", "component"),
        "probes",
    )
    return (
        salted_join(probes, partners, group_keys)
        .filter("component <> its_component")
        .selectExpr(
            "greatest(node, partner) AS node", "least(node, partner) AS partner"
        )
    )
