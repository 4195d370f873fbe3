"""Cluster near-duplicate documents with weighted MinHash LSH and keep one document per cluster.

Two texts *match* if their signatures agree in a whole band and the exact weighted Jaccard similarity of their word
shingles meets the threshold. A *cluster* is a connected component of the match graph.

1. Exact duplicates collapse into one *node*, and nodes that agree in a band share a *bucket*.
2. Each node is compared with one other: the node that most often comes first in its buckets. This merges almost all
   near duplicates at the cost of one comparison each, regardless of cluster size.
3. In a bucket that still spans several clusters, the nodes outside its largest cluster are screened against the
   others in bounded-size tiles. Screening has no false negatives and proposes only enough pairs to connect the
   tile. A large bucket starts with a subset of those nodes, since they usually connect the rest.
4. Step 3 is repeated with higher effort for buckets that were partially screened or produced a false positive.
   Large buckets are first pruned of nodes with too much unique text to match any other cluster. These are
   documents that only share boilerplate, which would otherwise need all-pairs screening.

As a result, no bucket is truncated, confined to one task or expanded into all its pairs, yet the clusters reflect
every match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixledger.llm.batches import (
    matrix_column,
    sliced_udf,
    struct_column,
    sanitize_text,
    with_struct_fields,
)
from pixledger.llm.dart_minhash import (
    band_hashes,
    dart_minhash,
    shingle_sets,
    to_unweighted_sets,
)
from pixledger.llm.pair_screen import TileMember, parity_bitmap, propose_pairs
from pixledger.operators.graphs import connected_components, follow_to_root
from pixledger.operators.joins import (
    flag_likely_matches,
    prefilter_by_keys,
    salted_join,
)
from pixledger.session import checkpoint_as_table, checkpoint_with_metrics

_EFFORT_GROWTH = 64

# A node takes one extra tile slot per this many shingles, because its bitmap grows with the shingle count.
_SHINGLES_PER_SLOT = 8192

# Per-row DartMinHash overhead: even the shortest text's darts use as much memory as the words of a text this size.
_DART_BYTES = 8192


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_size) ** bands``. With the
    defaults, this false negative rate is 6e-5 at the threshold and 3e-11 at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6

    def signature(self, text: Column) -> Column:
        """Return a struct of the text's LSH ``buckets`` and a ``digest`` of its weighted shingles."""

        def compute_signatures(texts: pa.Array) -> pa.Array:
            sets = shingle_sets(texts, self.shingle_words)
            entries = np.column_stack([sets.elements, sets.weights.astype(np.uint64)])
            digests = [
                xxhash.xxh3_128_digest(entries[start:end])
                for start, end in pairwise(sets.offsets.tolist())
            ]
            buckets = band_hashes(
                dart_minhash(sets, self.bands * self.band_size), self.bands
            )
            return struct_column(
                digest=pa.array(digests, pa.binary()), buckets=matrix_column(buckets)
            )

        return sliced_udf(
            compute_signatures,
            "digest BINARY, buckets ARRAY<BIGINT>",
            row_bytes=_DART_BYTES,
        )(text)

    def summary(self, text: Column) -> Column:
        """Return a struct of the text's total shingle ``weight`` and its ``parity`` bitmap."""

        def summarize(texts: pa.Array) -> pa.Array:
            sets = to_unweighted_sets(shingle_sets(texts, self.shingle_words))
            weights = pa.array(map(len, sets), pa.int64())
            bitmaps = pa.array(map(parity_bitmap, sets), pa.binary())
            return struct_column(weight=weights, parity=bitmaps)

        return sliced_udf(summarize, "weight BIGINT, parity BINARY")(text)

    def units(self, text: Column) -> Column:
        """Return an array with one hash per unit of the text's shingle weight."""

        def hash_units(texts: pa.Array) -> pa.Array:
            sets = to_unweighted_sets(shingle_sets(texts, self.shingle_words))
            return pa.array(
                [hashes.view(np.int64) for hashes in sets], pa.list_(pa.int64())
            )

        return sliced_udf(hash_units, "ARRAY<BIGINT>")(text)

    def between(self, text: Column, other: Column) -> Column:
        """Return the weighted Jaccard similarity of two texts."""

        def jaccard(texts: pa.Array, others: pa.Array) -> pa.Array:
            sets = list(
                zip(
                    *(
                        to_unweighted_sets(shingle_sets(side, self.shingle_words))
                        for side in (texts, others)
                    )
                )
            )
            overlap = np.array(
                [len(np.intersect1d(a, b, assume_unique=True)) for a, b in sets]
            )
            return pa.array(
                overlap / (np.array([len(a) + len(b) for a, b in sets]) - overlap)
            )

        return sliced_udf(jaccard, "DOUBLE")(text, other)


def _checkpoint_and_count(
    df: DataFrame, *conditions: Column
) -> tuple[DataFrame, list[int]]:
    return checkpoint_with_metrics(
        df, *map(F.count_if, conditions), store=checkpoint_as_table
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Flag each ``(node, partner)`` pair as ``linked`` if its exact similarity meets the threshold.

    The ``partner`` key can be skewed. That join runs last, once the rows include text, so that adaptive query
    execution sees the true partition size and splits it.
    """
    partner_texts = texts.select(
        F.col("node").alias("partner"), F.col("text").alias("other")
    )
    return (
        pairs.join(
            prefilter_by_keys(texts.select("node", "text"), pairs, ["node"]), "node"
        )
        .join(prefilter_by_keys(partner_texts, pairs, ["partner"]), "partner")
        .withColumn(
            "linked",
            similarity.between(F.col("text"), F.col("other")) >= similarity.threshold,
        )
        .drop("text", "other")
    )


def _tiles(members: DataFrame, effort: int, tile_nodes: int) -> DataFrame:
    """Split multi-cluster buckets into tiles, within which every probe is screened against every target.

    Each bucket forms a grid: nodes outside its largest cluster (probes) are hashed to rows, and all its members
    (targets) to columns. Only the first ``effort`` rows are used.
    """
    slots = F.sum(1 + F.col("weight") / _SHINGLES_PER_SLOT).alias("slots")
    grids = checkpoint_as_table(
        members.groupBy("bucket", "root")
        .agg(slots)
        .groupBy("bucket")
        .agg(
            F.max_by("root", "slots").alias("largest"),
            F.ceil((F.sum("slots") - F.max("slots")) / tile_nodes).alias("rows"),
            F.ceil(F.sum("slots") / tile_nodes).alias("columns"),
        )
        .filter("rows > 0")
    )
    grid_row = F.pmod(F.xxhash64("node", F.lit(0)), "rows")
    grid_col = F.pmod(F.xxhash64("node", F.lit(1)), "columns")
    is_probe = (F.col("root") != F.col("largest")) & (grid_row < effort)

    def tile_range(length: Column, start: Column, step: Column) -> Column:
        return F.sequence(start, start + (length - 1) * step, step)

    target_tiles = tile_range(
        F.least("rows", F.lit(effort)), grid_col, F.col("columns")
    )
    probe_tiles = tile_range(
        F.col("columns"), grid_row * F.col("columns"), F.lit(1).cast("long")
    )
    tiles = F.when(is_probe, F.array_union(target_tiles, probe_tiles)).otherwise(
        target_tiles
    )
    return (
        members.join(grids, "bucket")
        .withColumn("tile", F.explode(tiles))
        .select(
            *("bucket", "tile", "node", "root", "weight"),
            (F.col("rows") > effort).alias("partial"),
            (is_probe & (F.floor(F.col("tile") / F.col("columns")) == grid_row)).alias(
                "is_probe"
            ),
            (F.col("tile") % F.col("columns") == grid_col).alias("is_target"),
        )
    )


def _generate_candidate_pairs(
    tiles: DataFrame, texts: DataFrame, threshold: float, effort: int
) -> DataFrame:
    """Return each tile's candidate pairs, plus a null-pair marker row if its bucket was only partially screened."""

    def screen_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_type = pa.struct(
            {
                "bucket": pa.int64(),
                "node": pa.int64(),
                "partner": pa.int64(),
                "trusted": pa.bool_(),
            }
        )
        for batch in batches:
            candidates = []
            for bucket, partial, rows in zip(
                batch["bucket"].tolist(), batch["partial"].tolist(), batch["members"]
            ):
                pairs, pruned = propose_pairs(
                    sorted(TileMember(**row) for row in rows.as_py()), threshold, effort
                )
                candidates += [(bucket, *pair, pruned) for pair in pairs] + [
                    (bucket, None, None, True)
                ] * partial
            yield pa.RecordBatch.from_struct_array(pa.array(candidates, row_type))

    return (
        tiles.join(texts.select("node", "parity"), "node")
        .repartition("bucket", "tile")
        .groupBy("bucket", "tile", "partial")
        .agg(F.collect_list(F.struct(*TileMember._fields)).alias("members"))
        .mapInArrow(
            screen_tiles, "bucket BIGINT, node BIGINT, partner BIGINT, trusted BOOLEAN"
        )
    )


def _merge_clusters(clusters: DataFrame, matches: DataFrame) -> DataFrame:
    """Merge clusters that are connected by a matching pair."""
    roots = clusters.select("node", "root")
    edges = matches.join(roots, "node").join(
        roots.toDF("partner", "neighbour"), "partner"
    )
    components = connected_components(
        edges.select(F.col("root").alias("node"), "neighbour")
    ).toDF("root", "component")
    relabeled = clusters.join(components, "root", "left").withColumn(
        "root", F.coalesce("component", "root")
    )
    return checkpoint_as_table(relabeled.select(*clusters.columns))


def _filter_linkable_members(
    members: DataFrame,
    clusters: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Keep members that share at least the threshold fraction of their weight with other clusters in these buckets."""
    nodes = clusters.drop("source").join(members.select("node").distinct(), "node")
    with_units = nodes.join(texts.select("node", "text"), "node").withColumn(
        "units", similarity.units(F.col("text"))
    )
    node_units = checkpoint_as_table(with_units.drop("text")).select(
        *nodes.columns, F.explode("units").alias("unit")
    )
    shared_units = (
        node_units.groupBy("unit")
        .agg((F.min("root") < F.max("root")).alias("shared"))
        .filter("shared")
    )
    overlap = (
        salted_join(node_units, shared_units, ["unit"])
        .groupBy("node", "weight")
        .count()
    )
    return members.join(
        overlap.filter(F.col("count") / F.col("weight") >= similarity.threshold),
        "node",
        "left_semi",
    )


def _build_initial_clusters(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build initial clusters by comparing each node with the node that most often comes first in its buckets."""
    pairs = (
        members.filter("node != first")
        .groupBy("node")
        .agg(F.mode("first", True).alias("partner"))
    )
    parents = (
        _verify_pairs(pairs, texts, similarity)
        .filter("linked")
        .withColumnRenamed("partner", "parent")
    )
    with_roots = texts.join(follow_to_root(parents), "node", "left")
    return checkpoint_as_table(
        with_roots.select(
            "node", "source", "weight", F.coalesce("root", "node").alias("root")
        )
    )


def _cluster_nodes(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, tile_nodes: int
) -> DataFrame:
    """Assign each node in ``texts`` the ``root`` that identifies its cluster."""
    clusters = _build_initial_clusters(members, texts, similarity)
    effort = 1
    while True:
        tiles = _tiles(members.join(clusters, "node"), effort, tile_nodes)
        screened = _generate_candidate_pairs(tiles, texts, similarity.threshold, effort)
        candidates, (pair_count, partial_tile_count) = _checkpoint_and_count(
            screened, F.isnotnull("node"), F.isnull("node")
        )
        partial_buckets = (
            candidates.filter(F.isnull("node")).select("bucket").distinct()
        )
        remaining = []
        if pair_count:
            pairs = (
                candidates.dropna()
                .groupBy("node", "partner")
                .agg(F.max("trusted").alias("trusted"))
            )
            verified, (match_count, false_positive_count) = _checkpoint_and_count(
                _verify_pairs(pairs, texts, similarity),
                F.col("linked"),
                F.col("trusted") & ~F.col("linked"),
            )
            if match_count:
                clusters = _merge_clusters(clusters, verified.filter("linked"))
            if false_positive_count:
                false_positives = candidates.filter("trusted").join(
                    verified.filter("NOT linked"), ["node", "partner"], "left_semi"
                )
                remaining.append(
                    salted_join(
                        members,
                        false_positives.select("bucket").subtract(partial_buckets),
                        ["bucket"],
                    )
                )
        if partial_tile_count:
            remaining.append(
                _filter_linkable_members(
                    salted_join(members, partial_buckets, ["bucket"]),
                    clusters,
                    texts,
                    similarity,
                )
            )
        if not remaining:
            return clusters
        members = checkpoint_as_table(reduce(DataFrame.unionByName, remaining))
        effort = effort * _EFFORT_GROWTH


def _source_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """Build a composite key that distinguishes rows with null or duplicate ids. It sorts by id, with nulls last.

    Its fields are nullable to match the stored schema. Otherwise a join would cast the key, causing another shuffle.
    """
    fields = f"no_id BOOLEAN, id {docs.select(id_col).dtypes[0][1]}, hash BIGINT"
    return F.struct(F.isnull(id_col), id_col, F.xxhash64(text_col)).cast(
        f"STRUCT<{fields}>"
    )


def _assign_representatives(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    similarity: SimilarityConfig,
    tile_nodes: int,
) -> DataFrame:
    """Return each row's ``source`` key, its cluster's smallest key as ``leader``, and its count of exact ``copies``."""
    sources = docs.select(
        _source_key(docs, id_col, text_col).alias("source"),
        sanitize_text(text_col).alias("text"),
    )
    signatures = checkpoint_as_table(
        with_struct_fields(sources, similarity.signature(F.col("text"))).drop("text")
    )
    nodes = checkpoint_as_table(
        signatures.groupBy("digest")
        .agg(
            F.min("source").alias("source"),
            F.first("buckets").alias("buckets"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    bands = nodes.select("node", F.explode("buckets").alias("bucket"))
    buckets = bands.groupBy("bucket").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    members = checkpoint_as_table(
        bands.join(
            checkpoint_as_table(buckets.filter("size > 1").drop("size")), "bucket"
        )
    )

    member_keys = checkpoint_as_table(
        nodes.join(members.select("node").distinct(), "node").select("node", "source")
    )
    member_texts = (
        prefilter_by_keys(sources, member_keys, ["source"])
        .dropDuplicates(["source"])
        .join(member_keys, "source")
    )
    texts = checkpoint_as_table(
        with_struct_fields(member_texts, similarity.summary(F.col("text")))
    )

    clusters = _cluster_nodes(members, texts, similarity, tile_nodes)
    representatives = checkpoint_as_table(
        clusters.groupBy("root").agg(F.min("source").alias("leader"))
    )
    assignments = nodes.join(
        clusters.join(representatives, "root").select("node", "leader"), "node", "left"
    )
    return signatures.join(
        assignments.select(
            "digest", "copies", F.coalesce("leader", "source").alias("leader")
        ),
        "digest",
    )


def near_duplicate_clusters(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_nodes: int = 1024,
) -> DataFrame:
    """Return each row's id, ``class_id`` (the smallest id in its cluster) and number of exact ``copies``.

    The full text is split into words on ASCII whitespace, without normalization. A text shorter than one shingle
    only matches texts with the same words, so null, empty and blank texts form one cluster. The threshold is
    inclusive. Rows with a null or duplicate id are clustered by their own text like any other row; ``class_id``
    is null only if every id in the cluster is null. Empty input returns no rows.
    """
    assignments = _assign_representatives(
        docs, id_col, text_col, similarity, tile_nodes
    )
    return assignments.select(
        F.col("source.id").alias(id_col), F.col("leader.id").alias("class_id"), "copies"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_nodes: int = 1024,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster found by ``near_duplicate_clusters``.

    The row with the smallest id is kept; ties on both id and text are broken arbitrarily. Most rows without a
    duplicate bypass the shuffle.
    """
    assignments = _assign_representatives(
        docs, id_col, text_col, similarity, tile_nodes
    ).withColumn("goes", F.expr("source != leader"))
    duplicates = checkpoint_as_table(
        assignments.filter("goes OR copies > 1").select("source", "goes").distinct()
    )
    temp_columns = [f"column_{i}" for i in range(len(docs.columns))]
    df = docs.select("*", _source_key(docs, id_col, text_col)).toDF(
        *temp_columns, "source"
    )
    df = flag_likely_matches(df, duplicates, ["source"], "contested")
    deduplicated = (
        df.filter("contested")
        .dropDuplicates(["source"])
        .join(duplicates.filter("goes"), "source", "left_anti")
    )
    return (
        df.filter("NOT contested")
        .unionByName(deduplicated)
        .select(temp_columns)
        .toDF(*docs.columns)
    )
