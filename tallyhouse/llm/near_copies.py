"""Near-duplicate detection using a chosen-path similarity join on word shingles.

Only the similarity graph's connected components are needed, so pairs are never fully enumerated:

1. Deduplicate documents with identical shingle sets.
2. Group similar documents into nodes using chosen-path trees.
3. Compare each document with up to two of its nodes' representatives (smallest doc_id). This
   connects most duplicate clusters, regardless of size, with linear work.
4. Exhaustively compare nodes that still span multiple components, in tiles of bounded size.

Sketches are only used to select candidates; every edge is verified on the full shingle sets.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sign,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm import shingles
from tallyhouse.llm.chosen_paths import Forest
from tallyhouse.llm.sieve import DocIdBloomFilter
from tallyhouse.llm.texts import apply_in_chunks, limit_arrow_batches
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.skew import prepare_for_skew_join
from tallyhouse.sources.scratch import materialize, materialize_and_clean_shuffles

# A document's weight in a tile is its shingle count divided by this value, rounded up.
_SHINGLES_PER_PLACEMENT = 10_000


def find_near_duplicates(
    docs: DataFrame,
    percent: int = 80,
    width: int = 5,
    recall: float = 0.999,
    leaf_size: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every row.

    Documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``percent``. Each component is identified by its smallest doc_id, and that document is
    kept. ``recall`` is the probability of finding an edge in the worst case: exactly at the
    threshold and deep in every tree. All other edges are found with higher probability.

    Null texts and texts with no words have empty shingle sets and are never linked, nor are rows
    with a null id. Rows that share an id are all returned, and are treated as one document with the
    edges of all its texts. Other columns are ignored. Empty input gives empty output.
    """
    limit_arrow_batches(docs.sparkSession)
    forest = Forest.for_recall(percent / 100, recall)
    sketch_filter = shingles.SketchFilter(percent, forest.least_agreement)
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketch = apply_in_chunks(
        partial(shingles.sketch, width=width),
        col("text"),
        "n_shingles long, print_a long, print_b long, sketch binary",
    )
    sketches = materialize(
        texts.select("doc_id", sketch.alias("set")).select("doc_id", "set.*")
    )
    unique_sets, exact_edges = _deduplicate_shingle_sets(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    )
    leaves = forest.leaves(unique_sets.select("doc_id", "sketch"), leaf_size)
    leaf_docs = materialize(
        DocIdBloomFilter(leaves)
        .passed(unique_sets)
        .select("doc_id", "n_shingles", "sketch")
    )
    verify = partial(_verify_candidates, texts, width=width, percent=percent)

    pair_members = _explode_members(
        _candidate_pairs(leaves, leaf_docs, sketch_filter)
    ).withColumn("label", col("doc_id"))
    components = find_connected_components(verify(pair_members))
    labelled_df = materialize(_with_component_labels(leaf_docs, components))
    group_members = _explode_members(
        _candidate_groups(
            _build_comparison_tiles(leaves, labelled_df, leaf_size),
            labelled_df,
            sketch_filter,
        )
    )
    components = find_connected_components(
        verify(_with_component_labels(group_members, components))
        .union(components)
        .union(exact_edges)
    )

    return _with_component_labels(
        sketches.select("doc_id", "n_shingles"), components
    ).select(
        "doc_id",
        "n_shingles",
        col("label").alias("component_id"),
        col("label").eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the unmodified rows kept by ``find_near_duplicates``.

    A Bloom filter lets most of them bypass the anti join, so few of their texts are shuffled.
    """
    duplicate_ids = materialize(
        find_near_duplicates(docs, **options).filter("NOT kept").select("doc_id")
    )
    bloom_filter = DocIdBloomFilter(duplicate_ids)
    false_positives = bloom_filter.passed(docs).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    return bloom_filter.stopped(docs).unionByName(false_positives)


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id document per shingle set, and the edges to it from its duplicates."""
    fingerprint_cols = ["n_shingles", "print_a", "print_b"]
    unique_sets = materialize_and_clean_shuffles(
        sketches.groupBy(*fingerprint_cols).agg(
            F.min("doc_id").alias("doc_id"),
            any_value("sketch").alias("sketch"),
            count("*").alias("copies"),
        )
    )
    duplicated_sets = unique_sets.filter("copies > 1").select(
        *fingerprint_cols, col("doc_id").alias("low")
    )
    edges = sketches.join(duplicated_sets, fingerprint_cols).select(
        col("doc_id").alias("high"), "low"
    )
    return unique_sets, edges.filter("high > low")


def _with_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each document's current component ``label``, defaulting to its own doc_id."""
    joined_df = df.join(components.toDF("doc_id", "label"), "doc_id", "left")
    return joined_df.withColumn("label", coalesce("label", "doc_id"))


def _candidate_pairs(
    leaves: DataFrame, leaf_docs: DataFrame, screen: shingles.SketchFilter
) -> DataFrame:
    """Pair each document with the lowest-id and the most similar of its nodes' representatives."""

    @arrow_udf("int")
    def agreement(a: pa.Array, b: pa.Array) -> pa.Array:
        return screen.agreement(a, b)

    sketches = leaf_docs.select("doc_id", "sketch")
    scored_pairs = (
        prepare_for_skew_join(
            leaves.filter("doc_id > first").select("doc_id", "first").distinct()
        )
        .join(sketches.toDF("first", "other"), "first")
        .join(sketches, "doc_id")
        .withColumn("agreement", agreement.asNondeterministic()("sketch", "other"))
        .filter("agreement > 0")
    )
    candidate_ids = array(F.min("first"), F.max(struct("agreement", "first")).first)
    return (
        scored_pairs.groupBy("doc_id")
        .agg(array_distinct(candidate_ids).alias("partners"))
        .select("doc_id", explode("partners").alias("partner"))
        .select(array("partner", "doc_id").alias("members"))
    )


def _build_comparison_tiles(
    leaves: DataFrame, labelled_df: DataFrame, leaf_size: int
) -> DataFrame:
    """Build bounded-size tiles that cover every cross-component pair within each node.

    Large nodes are hash-partitioned into buckets, and each tile holds one or two buckets. A node's
    largest component gets dedicated buckets, which need not be compared with each other.
    """
    weight = ceil(col("n_shingles") / _SHINGLES_PER_PLACEMENT).alias("weight")
    members = leaves.join(labelled_df.select("doc_id", "label", weight), "doc_id")
    node_stats = (
        members.groupBy("node", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("node")
        .agg(
            F.sum("weight").alias("total"),
            F.max(struct("weight", "label")).alias("main"),
        )
        .filter("total > main.weight")
    )
    is_large = col("total") > leaf_size
    main_weight = when(is_large, col("main.weight")).otherwise(0)
    in_main = is_large & (col("label") == col("main.label"))
    n_other_buckets, n_main_buckets = (
        ceil(w / leaf_size) for w in (col("total") - main_weight, main_weight)
    )
    doc_hash = xxhash64("doc_id")
    bucket = when(in_main, n_other_buckets + pmod(doc_hash, n_main_buckets)).otherwise(
        pmod(doc_hash, n_other_buckets)
    )
    paired_buckets = sequence(
        lit(0),
        when(in_main, n_other_buckets).otherwise(n_other_buckets + n_main_buckets) - 1,
    )
    return (
        members.join(prepare_for_skew_join(node_stats), "node")
        .select(
            "node", "doc_id", bucket.alias("own"), explode(paired_buckets).alias("met")
        )
        .select(
            xxhash64("node", least("own", "met"), greatest("own", "met")).alias(
                "group"
            ),
            sign(col("own") - col("met")).cast("byte").alias("side"),
            "doc_id",
        )
    )


def _candidate_groups(
    tiles: DataFrame, labelled_df: DataFrame, screen: shingles.SketchFilter
) -> DataFrame:
    """Compare sketches within each tile and return distinct cross-component candidate groups."""
    find_candidates = partial(shingles.find_suspects, screen=screen)
    tile_sketches = tiles.join(
        labelled_df.select("doc_id", "label", "sketch"), "doc_id"
    )
    candidates = _partition_by_group(tile_sketches).mapInArrow(
        find_candidates, "members array<long>"
    )
    return candidates.select(sort_array("members").alias("members")).distinct()


def _explode_members(groups: DataFrame) -> DataFrame:
    return groups.select(
        xxhash64("members").alias("group"), explode("members").alias("doc_id")
    )


def _verify_candidates(
    texts: DataFrame, members: DataFrame, width: int, percent: int
) -> DataFrame:
    """Join group members to their texts and return label edges verified on full shingle sets."""
    members = materialize_and_clean_shuffles(members)
    candidate_texts = prepare_for_skew_join(
        DocIdBloomFilter(members).passed(texts).distinct()
    )
    verify = partial(shingles.confirm_links, width=width, percent=percent)
    groups = _partition_by_group(members.join(candidate_texts, "doc_id"))
    return materialize_and_clean_shuffles(
        groups.mapInArrow(verify, "high long, low long")
    )


def _partition_by_group(df: DataFrame) -> DataFrame:
    return df.repartition("group").sortWithinPartitions("group")
