"""Exact similarity self-join of documents, using Jaccard similarity over word shingles.

1. Build a compact profile for each text, including its count vector, and deduplicate identical
   shingle sets.
2. Block the sets by prefix filtering, since a single R-tree over the corpus would not parallelize.
   A set's prefix is its rarest shingles, each of which is a blocking key. Two matching sets always
   share a block.
3. Find each block's candidate pairs with an R-tree over the count vectors (see `count_tree`).
   Merge the resulting clusters into candidate groups, keyed by their minimum id (the anchor).
4. Only then join the texts, once per candidate group, and verify the pairs that pass the R-tree
   filter. A task emits just enough links to connect its components, never all pairs.
5. Run connected components to merge the results of all tasks.

Group size per task is bounded. An oversized block skips step 3 and uses its most representative
member as the anchor. In an oversized candidate group, members that match the anchor are resolved
with one comparison each, and the rest are compared with all members in tiles of bounded size.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rarefold.llm import jaccard_tasks as tasks
from rarefold.llm.count_tree import JaccardThreshold
from rarefold.llm.counts import collect_most_frequent
from rarefold.llm.expressions import index_range
from rarefold.llm.tables import select_id_and_text, exclude_ids, deduplicate_for_ids
from rarefold.operators.graph import connected_components
from rarefold.operators.joins import salted_join
from rarefold.runtime.scratch import materialize, release
from rarefold.runtime.shipping import ship_package
from rarefold.runtime.sizing import repartition_small_scan

# Maximum number of common shingles in the broadcast frequency table.
COMMON_SHINGLES = 1 << 20
# Number of shingles a task compares at once. A set's weight is its size plus `_SET_OVERHEAD`.
GROUP_WEIGHT = 1 << 21
_SET_OVERHEAD = 1024
_LINK_SCHEMA = "anchor BIGINT, doc_id BIGINT"


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: JaccardThreshold = JaccardThreshold(),
    id_col: str = "doc_id",
    text_col: str = "text",
    group_weight: int = GROUP_WEIGHT,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (the minimum id in its cluster).

    The full text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle
    length yields one shingle. Rows with a null id, a null text or no words never match. Rows that
    share an id are treated as one document, which can match through any of its texts. Empty input
    returns an empty result, and other columns are ignored. `group_weight` only controls how the
    work is partitioned and never affects the result.
    """
    ship_package(docs.sparkSession)
    texts = repartition_small_scan(select_id_and_text(docs, id_col, text_col))
    profiles = _build_profiles(texts, similarity)
    can_match = (F.col("size") > 0) & F.col("doc_id").isNotNull()
    sets = (
        profiles.where(can_match)
        .groupBy("fingerprint", "size", "n_rare")
        .agg(
            F.min("doc_id").alias("doc_id"),
            *(F.first(c).alias(c) for c in ("prefix", "points")),
        )
    )
    members = _build_candidate_groups(sets, similarity, group_weight)
    clusters = _assign_component_ids(
        _find_verified_links(members, texts, similarity, group_weight)
    )
    release(members)

    set_components = sets.join(clusters, "doc_id", "left").select(
        "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    rows = profiles.select("doc_id", "size", "fingerprint")
    rows = salted_join(rows, set_components, "fingerprint", "left")
    component = F.when(can_match, F.col("component_id")).otherwise(F.col("doc_id"))
    result = rows.select("doc_id", "size", component).toDF(
        "doc_id", "n_shingles", "component_id"
    )
    result = materialize(result, "classes")
    release(profiles)
    return result


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardThreshold = JaccardThreshold(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate cluster, with all its columns.

    If several rows share that id and text, an arbitrary one is kept. Rows with a null id or no
    words never match and are all kept.
    """
    clusters = cluster_near_duplicates(docs, similarity, id_col, text_col)
    is_canonical = F.col("doc_id") == F.col("component_id")
    deduplicated = exclude_ids(docs, clusters.where(~is_canonical), id_col)
    id_counts = (
        clusters.where(is_canonical & (F.col("n_shingles") > 0))
        .groupBy("doc_id")
        .count()
    )
    deduplicated = deduplicate_for_ids(
        deduplicated, id_counts.where(F.col("count") > 1), id_col, text_col
    )
    release(clusters)
    return deduplicated


def _build_profiles(texts: DataFrame, similarity: JaccardThreshold) -> DataFrame:
    partial_counts = texts.select("text").mapInArrow(
        partial(tasks.repeated_shingles, similarity), "shingle BIGINT, count BIGINT"
    )
    totals = partial_counts.groupBy("shingle").agg(F.sum("count").alias("count"))
    common = collect_most_frequent(totals, F.col("count"), COMMON_SHINGLES)
    frequencies = tasks.ShingleFrequencies(
        *(values.to_numpy() for values in common.columns)
    )
    frequencies_bc = texts.sparkSession.sparkContext.broadcast(frequencies)
    profile_fn = partial(tasks.profiles, similarity, frequencies_bc)
    return materialize(
        texts.mapInArrow(profile_fn, from_arrow_schema(tasks.PROFILE_SCHEMA)),
        "profiles",
    )


def _shared_postings(sets: DataFrame) -> DataFrame:
    """Return one posting per set and block, dropping the many singleton blocks of rare shingles."""
    postings = (
        sets.withColumn("scale", F.explode("points.scale"))
        .select("*", F.posexplode("prefix").alias("place", "shingle"))
        .select(
            F.xxhash64("shingle", "scale").alias("block"),
            # Common shingles do not need a count, so salt their rows to avoid skew.
            F.when(F.col("place") >= F.col("n_rare"), F.col("doc_id")).alias("salt"),
            *("doc_id", "scale", "size", "place"),
        )
    )
    n_members = F.count("*").over(Window.partitionBy("block", "salt"))
    flagged = postings.withColumn(
        "is_shared", (n_members > 1) | F.col("salt").isNotNull()
    )
    return materialize(flagged.where("is_shared").drop("salt", "is_shared"), "postings")


def _build_candidate_groups(
    sets: DataFrame, similarity: JaccardThreshold, group_weight: int
) -> DataFrame:
    """Return `anchor`, `doc_id` and `size` such that any two matching sets share an anchor."""
    postings = _shared_postings(sets)
    blocks = postings.groupBy("block", "scale").agg(
        F.count("*").alias("members"),
        _total_weight().alias("weight"),
        F.min("size").alias("least_size"),
        # The most representative member has the fewest shingles rarer than the blocking shingle.
        F.min_by("doc_id", F.col("place") + _tie_break("doc_id")).alias("anchor"),
        *(
            F.bit_xor(F.xxhash64("doc_id", F.lit(seed))).alias(f"roll_{seed}")
            for seed in (0, 1)
        ),
    )
    # Near-duplicates share dozens of blocks, so deduplicate blocks with identical members.
    search_blocks = (
        blocks.where((F.col("members") > 1) & (F.col("weight") <= group_weight))
        .groupBy("scale", "members", "roll_0", "roll_1")
        .agg(F.min("block").alias("block"))
    )
    clustered = (
        postings.join(search_blocks, "block", "left_semi")
        .join(
            sets.select("doc_id", "size", F.inline("points")),
            ["doc_id", "size", "scale"],
        )
        .select("scale", "block", "doc_id", "size", "point")
        .repartition("block")
        .sortWithinPartitions("scale", "block")
        .mapInArrow(partial(tasks.candidate_clusters, similarity), _LINK_SCHEMA)
    )
    # Positional filter: a pair only needs the block of its first shared shingle, and has no
    # overlap before that position.
    size = F.col("size")
    oversized = (
        postings.join(
            blocks.where(F.col("weight") > group_weight).drop("scale"), "block"
        )
        .where(similarity.reached(size - F.col("place"), size, F.col("least_size")))
        .select("anchor", "doc_id")
    )
    with_anchors = clustered.union(oversized).select(
        "anchor", F.explode(F.array("anchor", "doc_id")).alias("doc_id")
    )
    sizes = postings.groupBy("doc_id").agg(F.max("size").alias("size"))
    members = materialize(
        with_anchors.distinct().join(sizes, "doc_id"), "neighbourhoods"
    )
    release(postings)
    return members


def _find_verified_links(
    members: DataFrame,
    texts: DataFrame,
    similarity: JaccardThreshold,
    group_weight: int,
) -> DataFrame:
    """Return enough verified (`anchor`, `doc_id`) links to span every connected component."""
    member_texts = materialize(
        texts.join(members, "doc_id", "left_semi").distinct(), "texts"
    )
    oversized = members.groupBy("anchor").agg(_total_weight().alias("weight"))
    oversized = oversized.where(F.col("weight") > group_weight).select("anchor")
    anchor_links = materialize(
        members.join(
            oversized.join(member_texts.toDF("anchor", "anchor_text"), "anchor"),
            "anchor",
        )
        .join(member_texts, "doc_id")
        .mapInArrow(partial(tasks.links_to_anchor, similarity), _LINK_SCHEMA),
        "settled",
    )
    flagged = members.join(
        anchor_links.withColumn("mark", F.lit(1)), ["anchor", "doc_id"], "left"
    )
    tile_links = (
        _assign_tiles(
            flagged.withColumn("is_open", F.col("mark").isNull()), group_weight
        )
        .join(member_texts, "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(tasks.verified_links, similarity), _LINK_SCHEMA)
    )
    links = materialize(tile_links.union(anchor_links), "links")
    release(member_texts)
    release(anchor_links)
    return links


def _assign_tiles(members: DataFrame, group_weight: int) -> DataFrame:
    """Tile each candidate group so that every unresolved member is paired with every other member.

    Unresolved (`open`) and resolved (`settled`) members are hashed into separate buckets, with the
    unresolved buckets numbered first. A tile is a pair of buckets, at least one of them unresolved.
    Most groups fit in a single tile.
    """
    is_unresolved = F.col("is_open")
    bucket_counts = members.groupBy("anchor").agg(
        F.ceil(_total_weight(is_unresolved) / group_weight).cast("int").alias("open"),
        F.ceil(_total_weight(~is_unresolved) / group_weight)
        .cast("int")
        .alias("settled"),
    )
    id_hash = F.hash("doc_id")
    n_unresolved = F.col("open")
    n_resolved = F.col("settled")
    bucket = F.when(is_unresolved, F.pmod(id_hash, n_unresolved)).otherwise(
        n_unresolved + F.pmod(id_hash, n_resolved)
    )
    other_buckets = index_range(
        F.when(is_unresolved, n_unresolved + n_resolved).otherwise(n_unresolved)
    )
    bucketed = members.join(bucket_counts, "anchor").withColumn("own", bucket)
    paired = bucketed.withColumn("other", F.explode(other_buckets))
    tile = F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other"))
    return paired.select(tile.alias("tile"), "doc_id")


def _assign_component_ids(links: DataFrame) -> DataFrame:
    """Return `doc_id` and `component_id` for every vertex in `links`."""
    components = materialize(
        connected_components(links, "anchor", "doc_id"), "components"
    )
    release(links)
    min_ids = components.groupBy("component").agg(F.min("vertex").alias("component_id"))
    labeled = salted_join(components, min_ids, "component")
    return labeled.select(F.col("vertex").alias("doc_id"), "component_id")


def _total_weight(condition: Column | None = None) -> Column:
    weight = F.col("size") + _SET_OVERHEAD
    return F.sum(
        weight if condition is None else F.when(condition, weight).otherwise(0)
    )


def _tie_break(id_col: str) -> Column:
    """Return a deterministic tiebreaker in [0, 1) derived only from the id."""
    return F.pmod(F.xxhash64(id_col), F.lit(2**32)) / 2**32
