"""Near-duplicate documents, by a multi-index Hamming join of b-bit MinHash signatures.

The keys of :class:`MultiIndex` put every two signatures within its radius into a common bucket. A bucket may hold a
third of the corpus, so its pairs are never listed. They are settled in steps, none of which loses a connection:

1. Documents with equal shingle sets become one node.
2. Each node is compared with its hub, the most central node of all its buckets. That joins most of a group of copies
   at the cost of one comparison each.
3. In the buckets that are still divided, nodes with too many shingles of their own to resemble even the smallest
   member are set aside. That removes documents that share only boilerplate or a template.
4. The others are dealt into blocks of bounded size. Two blocks that share a bucket are compared in one task, unless
   they are joined already, and the task returns only the links that connect something new.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    min_by,
    mode,
    pmod,
    size,
    struct,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_128_digest

from starcast.llm.batches import as_numpy, map_text_batches, sizes_to_offsets
from starcast.llm.components import connected_components
from starcast.llm.signatures import MultiIndex, shingle_sets
from starcast.operators.joins import (
    broadcast_if_small,
    lookup_join,
    filter_to_referenced_keys,
    spread,
    tiled_join,
)
from starcast.sources.scratch import materialize

# A block weighs about this much, where a node weighs its shingles plus NODE_WEIGHT.
BLOCK_WEIGHT = 150_000
NODE_WEIGHT = 400


@dataclass(frozen=True)
class _SimilarityConfig:
    """When two documents are linked."""

    percent: int
    shingle_words: int
    index: MultiIndex

    def is_met(self, common, first_size, second_size):
        """Whether sets of these sizes reach the similarity; for columns and arrays alike."""
        return 100 * common >= self.percent * (first_size + second_size - common)


def cluster_near_duplicates(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    index: MultiIndex | None = None,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest id it is connected with) and kept.

    A document's set holds its distinct runs of ``shingle_words`` words, split at ASCII white space with A-Z
    lower-cased; fewer words make one shingle. Two documents are linked if their signatures lie within the radius of
    ``index`` and their full sets, as 64-bit hashes, have a Jaccard similarity of ``percent`` or more. The default
    index misses a pair at just that similarity once in 100,000 times, and more similar pairs far more rarely.

    A null or blank text has no shingles and is linked with nothing. Long texts are read whole. Rows with the same id
    are one document, whose text is the one with the lowest hash. Rows without an id and other columns are ignored.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must lie from 1 to 100")
    test = _SimilarityConfig(
        percent, shingle_words, index or MultiIndex.for_similarity(percent)
    )
    texts = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")

    sketched = texts.select(
        "doc_id",
        xxhash64("text").alias("hash"),
        _compute_sketch(texts, test).alias("sketch"),
    )
    chosen = sketched.groupBy("doc_id").agg(min_by("sketch", "hash").alias("sketch"))
    sketches = materialize(chosen.select("doc_id", "sketch.*"), "sketches")
    equal_sets = sketches.filter("n_shingles > 0").groupBy("digest")
    nodes = materialize(
        equal_sets.agg(
            F.min("doc_id").alias("node"), first("signature").alias("signature")
        ),
        "nodes",
    )

    members = _get_bucket_members(nodes, test.index)
    sets = _compute_shingle_sets(texts, _assign_hubs(members), test)
    followers = _compare_with_hubs(sets, test)
    links = followers.filter("joined").select("node", "hub")
    links = links.union(
        _find_remaining_edges(members, followers, sets, test, block_weight)
    )

    roots = lookup_join(nodes, connected_components(links), "node").selectExpr(
        "digest", "coalesce(root, node) AS root"
    )
    classes = lookup_join(sketches, roots, "digest").withColumn(
        "component_id", coalesce("root", "doc_id")
    )
    return classes.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
    )


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one row left of each class of :func:`near_duplicate_classes`. Rows without an id stay."""
    classes = cluster_near_duplicates(docs, **settings).select("doc_id", "kept")
    rows_per_id = docs.groupBy("doc_id").agg(count("*").alias("rows"))
    touched = materialize(
        classes.join(rows_per_id, "doc_id").filter("NOT kept OR rows > 1"), "touched"
    )
    untouched = docs.join(
        broadcast_if_small(touched), docs["doc_id"] == touched["doc_id"], "left_anti"
    )
    repeated = touched.filter("kept")
    if repeated.isEmpty():
        return untouched
    rows = docs.select(
        "doc_id", xxhash64("text").alias("hash"), struct("*").alias("row")
    )
    firsts = (
        rows.join(repeated, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(min_by("row", "hash").alias("row"))
    )
    return untouched.union(firsts.select("row.*"))


def _compute_sketch(
    texts: DataFrame, test: _SimilarityConfig, full: bool = False
) -> Column:
    """Each text's n_shingles and signature, with the digest of its set or, if ``full``, the shingles themselves."""

    def compute(batch: pa.Array) -> pa.Array:
        sets = shingle_sets(batch, test.shingle_words)
        fields = {
            "n_shingles": pa.array([len(members) for members in sets], pa.int64()),
            "signature": pa.array(
                list(test.index.signatures(sets)), pa.list_(pa.int16())
            ),
        }
        if full:
            fields["shingles"] = pa.array(
                [members.view(np.int64) for members in sets], pa.list_(pa.int64())
            )
        else:
            fields["digest"] = pa.array(
                [xxh3_128_digest(members) for members in sets], pa.binary()
            )
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    last_field = "shingles array<bigint>" if full else "digest binary"
    return map_text_batches(
        texts, compute, f"n_shingles bigint, signature array<smallint>, {last_field}"
    )


def _get_bucket_members(nodes: DataFrame, index: MultiIndex) -> DataFrame:
    """(bucket, node, size) for the keys that several nodes have."""

    def enumerate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = index.keys(
                as_numpy(batch["signature"].flatten()).reshape(-1, index.length)
            )
            yield pa.record_batch(
                {
                    "bucket": keys.ravel(),
                    "node": as_numpy(batch["node"]).repeat(keys.shape[1]),
                }
            )

    signed = spread(nodes.select(col("node").cast("bigint"), "signature"), "node")
    keys = signed.mapInArrow(enumerate_keys, "bucket bigint, node bigint")
    shared = materialize(
        keys.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1"),
        "buckets",
    )
    return materialize(
        keys.join(shared.hint("shuffle_hash"), "bucket"), "bucket-members"
    )


def _assign_hubs(members: DataFrame) -> DataFrame:
    """(node, hub). The original of many copies is in the fullest buckets, so their sizes measure centrality."""
    ranks = members.groupBy("node").agg(
        struct(F.sum("size").alias("centrality"), "node").alias("rank")
    )
    leaders = (
        lookup_join(members, ranks, "node")
        .groupBy("bucket")
        .agg(F.max("rank").alias("rank"))
    )
    hubs = (
        lookup_join(members, leaders, "bucket")
        .groupBy("node")
        .agg(F.max("rank")["node"].alias("hub"))
    )
    return materialize(hubs, "hubs")


def _compute_shingle_sets(
    texts: DataFrame, hubs: DataFrame, test: _SimilarityConfig
) -> DataFrame:
    """The shingles of the nodes that share a bucket. Making them again costs less than storing those of all."""
    needed = texts.withColumnRenamed("doc_id", "node").join(
        broadcast_if_small(hubs), "node"
    )
    chosen = needed.groupBy("node", "hub").agg(
        min_by("text", xxhash64("text")).alias("text")
    )
    sketched = chosen.select(
        col("node").cast("bigint"),
        "hub",
        _compute_sketch(chosen, test, full=True).alias("sketch"),
    )
    return materialize(sketched.select("node", "hub", "sketch.*"), "shingle-sets")


def _compare_with_hubs(sets: DataFrame, test: _SimilarityConfig) -> DataFrame:
    """(node, hub, n_shingles, joined), where joined says that the node is its hub or is linked with it."""
    hubs = sets.selectExpr(
        "node AS hub", "signature AS hub_signature", "shingles AS hub_shingles"
    )
    errors = zip_with("signature", "hub_signature", lambda own, other: own != other)
    is_close = size(array_remove(errors, False)) <= test.index.radius
    common = size(array_intersect("shingles", "hub_shingles")).cast("bigint")
    joined = is_close & test.is_met(common, col("n_shingles"), size("hub_shingles"))
    paired = lookup_join(sets.filter("node != hub"), hubs, "hub")
    compared = paired.select("node", "hub", "n_shingles", joined.alias("joined"))
    own_hubs = sets.filter("node = hub").selectExpr("node", "hub", "n_shingles", "true")
    return materialize(compared.union(own_hubs), "followers")


def _find_remaining_edges(
    members: DataFrame,
    followers: DataFrame,
    sets: DataFrame,
    test: _SimilarityConfig,
    block_weight: int,
) -> DataFrame:
    """Enough links to connect all that the hubs have left apart. Nodes with the same ``team`` are connected."""
    followers = followers.withColumn("team", expr("if(joined, hub, node)"))
    teams = lookup_join(members, followers, "node").groupBy("bucket")
    divided = teams.agg((F.min("team") < F.max("team")).alias("divided")).filter(
        "divided"
    )
    members = materialize(
        lookup_join(members.drop("size"), divided, "bucket", how="left_semi"),
        "divided-buckets",
    )

    reaches = _compute_size_bounds(
        sets.join(members.select("node").distinct(), "node"), test.percent
    )
    hopeful = materialize(followers.join(reaches, "node"), "hopeful")
    members = materialize(
        _filter_by_size_bounds(members.join(hopeful, "node")), "members-in-reach"
    )
    blocks = _blocks(filter_to_referenced_keys(hopeful, members, "node"), block_weight)
    tiles = _build_block_pairs(members.join(blocks, "node"))
    sides = spread(
        tiles.select("tile", explode(array_distinct("tile")).alias("block")), "block"
    )
    rows = sides.join(
        blocks.select("node", "team", "block").join(sets, "node"), "block"
    )

    def link(tile: pa.Table) -> pa.Table:
        return _spanning_links(tile, test)

    by_tile = spread(
        rows.select("tile", "node", "team", "signature", "shingles"), "tile"
    ).groupBy("tile")
    return by_tile.applyInArrow(link, "node bigint, partner bigint")


def _compute_size_bounds(sets: DataFrame, percent: int) -> DataFrame:
    """(node, reach) for the nodes of whose shingles ``percent`` or more occur in another node too, as a link requires.

    Sets of sizes m and n with c in common are linked if (100 + percent) * c >= percent * (m + n). As c is at most the
    number of shingles that a node shares with anyone, no partner of it has more than ``reach`` shingles.
    """
    holders = sets.select("node", explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    unshared = holders.agg(
        F.min("node").alias("node"), count("*").alias("holders")
    ).filter("holders = 1")
    counted = sets.join(
        unshared.groupBy("node").agg(count("*").alias("unshared")), "node", "left"
    )
    shared = counted.withColumn("shared", expr("n_shingles - coalesce(unshared, 0)"))
    enough = shared.filter(f"100 * shared >= {percent} * n_shingles")
    return enough.selectExpr(
        "node", f"{100 + percent} * shared div {percent} - n_shingles AS reach"
    )


def _filter_by_size_bounds(members: DataFrame) -> DataFrame:
    """(bucket, node) of the members that reach the smallest of their bucket and that one of it reaches."""
    bounds = members.groupBy("bucket").agg(
        F.min("n_shingles").alias("smallest"), F.max("reach").alias("farthest")
    )
    bounded = lookup_join(members, bounds, "bucket")
    return bounded.filter("smallest <= reach AND n_shingles <= farthest").select(
        "bucket", "node"
    )


def _blocks(followers: DataFrame, block_weight: int) -> DataFrame:
    """Give each node a ``block``. Those of a block have the same hub, and either all or none have joined it."""
    weight = F.sum(col("n_shingles") + NODE_WEIGHT)
    parts = followers.groupBy("hub", "joined").agg(
        ceil(weight / block_weight).alias("parts")
    )
    block = xxhash64("hub", "joined", pmod(xxhash64("node"), col("parts"))).alias(
        "block"
    )
    return materialize(
        lookup_join(followers, parts, "hub", "joined").select(
            "node", "team", "joined", block
        ),
        "blocks",
    )


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Each ``tile`` of two blocks, or twice the same, that share a bucket and are not known to be connected."""
    blocks = members.selectExpr(
        "bucket", "block", "if(joined, team, NULL) AS team"
    ).distinct()
    # Leaving a bucket's largest team off one side keeps its own pairs from ever being formed.
    largest = blocks.groupBy("bucket").agg(mode("team", True).alias("largest"))
    blocks = materialize(lookup_join(blocks, largest, "bucket"), "bucket-blocks")
    outsiders = blocks.filter("team IS NULL OR team != largest").select(
        "bucket", "block", "team"
    )
    pairs = tiled_join(
        outsiders,
        blocks.selectExpr("bucket", "block AS other", "team AS other_team"),
        "bucket",
    )
    apart = pairs.filter("NOT coalesce(team = other_team, false)")
    return apart.selectExpr("sort_array(array(block, other)) AS tile").distinct()


def _spanning_links(tile: pa.Table, test: _SimilarityConfig) -> pa.Table:
    """The links among a tile's nodes that connect different teams; fewer than there are nodes."""
    nodes = tile["node"].to_numpy()
    teams = tile["team"].to_numpy().copy()
    signatures = as_numpy(tile["signature"].combine_chunks().flatten()).reshape(
        len(nodes), -1
    )
    sets = tile["shingles"].combine_chunks()
    sizes = as_numpy(sets.value_lengths()).astype(np.int64)
    shingles = sets.flatten().dictionary_encode()
    bounds = sizes_to_offsets(sizes)
    numbers = as_numpy(shingles.indices)

    links = []
    for row in range(1, len(nodes)):
        is_close = (signatures[:row] != signatures[row]).sum(
            axis=1
        ) <= test.index.radius
        if not (is_close & (teams[:row] != teams[row])).any():
            continue
        in_row = np.zeros(len(shingles.dictionary), bool)
        in_row[numbers[bounds[row] : bounds[row + 1]]] = True
        common = np.add.reduceat(
            in_row[numbers[: bounds[row]]], bounds[:row], dtype=np.int64
        )
        for other in np.flatnonzero(
            is_close & test.is_met(common, sizes[:row], sizes[row])
        ):
            if teams[other] != teams[row]:
                teams[teams == teams[other]] = teams[row]
                links.append((row, other))
    ends = nodes[np.array(links, int).reshape(-1, 2)]
    return pa.table({"node": ends[:, 0], "partner": ends[:, 1]})
