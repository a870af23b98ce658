"""Near-duplicate texts by a chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018).

1. Documents with equal shingle sets collapse into one set.
2. Each tree branches the sets by minwise tokens that depend on the path so far. A node is a leaf once it is
   small, or so dense that branching no longer saves comparisons. Independent trees give the target recall.
3. In each leaf, all members are compared with the most central one. That settles a group of near copies in
   linear time. Members that are still outside its component are then compared with the whole leaf.

Comparisons run in tiles of bounded size. Parity sketches first rule out members that cannot have a link there.
Every link is then confirmed on the full sets, and a tile returns only a spanning forest.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.components import (
    find_connected_components,
    relabel,
    find_tile_components,
)
from headway.llm.corpus import configure_arrow_batch_size
from headway.llm.shingles import (
    PARITY_BITS,
    child_nodes,
    symmetric_difference_lower_bound,
    intersection_sizes,
    parity_sketch,
    path_hash_multipliers,
    iter_shingle_sets,
)
from headway.llm.sieve import flag_bloom_matches
from headway.llm.tiles import TILE_KEY, get_side_indices, assign_tiles
from headway.operators.merging import join_null_safe, join_summary
from headway.sources.workspace import ScratchTables, spool

BRANCHES = 3

# One side of a tile holds about this many shingles, or the sets of this many leaves, whichever is less.
BLOCK_SHINGLES = 500_000
BLOCK_LEAVES = 4

# Together these identify a row's text without carrying it, even where ids repeat or are null.
_ROW_KEY = ["doc_id", "text_key"]


@dataclass(frozen=True)
class ChosenPathConfig:
    """Link texts whose sets of ``shingle_words`` words have a Jaccard similarity of at least ``threshold``.

    A pair at the threshold is found with probability ``recall`` or more, however deep the trees grow.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    leaf_size: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0.5 <= self.threshold <= 1
            and 0 < self.recall < 1
            and min(self.shingle_words, self.leaf_size) > 0
        ):
            raise ValueError(
                "Choose a threshold from 0.5 to 1, a recall between 0 and 1, and positive sizes"
            )

    @property
    def tokens(self) -> int:
        """The most minwise tokens on a branch that keep a pair at the threshold together half of the time."""
        return int(math.log(0.5) / math.log(min(self.threshold, 0.95)))

    @property
    def trees(self) -> int:
        """How many trees reach the recall, given the chance that a pair's branching process dies out in one."""
        together = min(self.threshold, 0.95) ** self.tokens
        extinct = 0.0
        for _ in range(200):
            extinct = (1 - together + together * extinct) ** BRANCHES
        return math.ceil(math.log(1 - self.recall) / math.log(extinct))


def find_near_duplicates(
    docs: DataFrame, paths: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """For each row: ``doc_id``, ``n_shingles``, ``component_id`` (the least id linked), ``kept`` and ``group_size``.

    Texts count in full, however long. One that is null or has no word is linked with nothing. A similarity
    equal to the threshold is a link. A null id names a component only if it has no other. Repeated rows all
    count and get the same answer. Other columns are ignored, and no rows give no rows.
    """
    kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return _assign_components(docs, paths).select(
        "doc_id", "n_shingles", "component_id", kept, "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame, paths: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Exactly one row of each group of `near_duplicates`, with its least id and all its columns.

    Only the texts of rows that have a duplicate are shuffled.
    """
    in_groups = _assign_components(docs, paths).filter(F.col("group_size") > 1)
    decisions = spool(in_groups.select(*_ROW_KEY, "label", "component_id").distinct())
    marked = flag_bloom_matches(
        docs.select(F.struct("*").alias("row"), "doc_id", _text_key()),
        decisions,
        "text_key",
    )
    judged = join_null_safe(marked.filter("suspect"), decisions, _ROW_KEY, "left")
    eligible = judged.filter(
        F.col("label").isNull() | F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
    group = F.coalesce("label", "text_key")
    winners = eligible.groupBy("doc_id", group).agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return (
        marked.filter(~F.col("suspect")).select("row.*").union(winners.select("row.*"))
    )


def _text_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("text_key")


def _assign_components(docs: DataFrame, paths: ChosenPathConfig) -> DataFrame:
    configure_arrow_batch_size(docs.sparkSession)
    sketched = docs.select(
        "doc_id", _text_key(), _sketch(paths).alias("sketch")
    ).select(*_ROW_KEY, "sketch.*")
    with ScratchTables() as scratch:
        rows = spool(sketched.withColumn("id", F.monotonically_increasing_id()))
        first = F.min(F.struct("id", *_ROW_KEY, "n_shingles", "nodes")).alias("first")
        equal = rows.filter(F.col("n_shingles") > 0).groupBy("set_hash")
        equal = equal.agg(
            first, F.min("doc_id").alias("least_id"), F.count("*").alias("copies")
        )
        sets = scratch.store(equal.select("set_hash", "first.*", "least_id", "copies"))
        entered = scratch.store(
            _drop_singleton_nodes(
                sets.select("id", "n_shingles", F.explode("nodes").alias("node"))
            )
        )
        wanted = scratch.store(
            sets.select("id", *_ROW_KEY, "n_shingles").join(entered, "id", "left_semi")
        )
        shingles = _load_shingle_sets(docs, wanted, paths, scratch)
        members = scratch.store(
            _assign_pivots(_split_into_leaves(entered, shingles, paths, scratch))
        )
        labelled = sets.select(
            "set_hash", "least_id", "copies", F.col("id").alias("label")
        )
        for labels in _link_components(members, shingles, paths, scratch):
            labelled = relabel(labelled, "label", labels)
        labelled = spool(labelled)
    groups = labelled.groupBy("label").agg(
        F.min("least_id").alias("component_id"), F.sum("copies").alias("group_size")
    )
    classes = join_summary(labelled, groups, ["label"])
    alone = {"component_id": F.col("doc_id"), "group_size": F.lit(1)}
    wordless = rows.filter(F.col("n_shingles") == 0).withColumns(alone)
    return join_summary(rows, classes, ["set_hash"]).unionByName(
        wordless, allowMissingColumns=True
    )


def _sketch(paths: ChosenPathConfig) -> Column:
    """The size and 128-bit hash of a text's set, and the nodes that it enters below the roots of all trees."""
    roots = np.random.default_rng(paths.seed).integers(2**63, size=paths.trees)
    multipliers = path_hash_multipliers(roots, BRANCHES, paths.tokens)

    @F.arrow_udf("n_shingles long, set_hash binary, nodes array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, hashes, nodes = [], [], []
        for shingles in iter_shingle_sets(texts, paths.shingle_words):
            sizes.append(len(shingles))
            hashes.append(xxhash.xxh3_128_digest(shingles))
            nodes.append(child_nodes(shingles, multipliers) if len(shingles) else None)
        fields = [
            pa.array(sizes),
            pa.array(hashes),
            pa.array(nodes, pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "set_hash", "nodes"])

    return sketch("text")


def _load_shingle_sets(
    docs: DataFrame, wanted: DataFrame, paths: ChosenPathConfig, scratch: ScratchTables
) -> DataFrame:
    """The ``shingles`` and ``parity`` of the ``wanted`` sets, from a second scan that shuffles no other texts.

    One shuffle by ``origin``, the key of a text's row, drops repeated rows, finds the ``id`` and fills the buckets.
    """

    @F.arrow_udf("shingles binary, parity binary")
    def packed(texts: pa.Array) -> pa.Array:
        sets = iter_shingle_sets(texts, paths.shingle_words)
        return pa.array(
            [
                {"shingles": shingles.tobytes(), "parity": parity_sketch(shingles)}
                for shingles in sets
            ]
        )

    suspects = flag_bloom_matches(
        docs.select("doc_id", _text_key(), "text"), wanted, "text_key"
    ).filter("suspect")
    ids = wanted.select(F.struct(*_ROW_KEY).alias("origin"), "id")
    # Keys that differ in nullability would be cast for the join, and the texts shuffled again.
    origin = F.struct(*_ROW_KEY).cast(ids.schema["origin"].dataType).alias("origin")
    texts = (
        suspects.select(origin, "text").dropDuplicates(["origin"]).join(ids, "origin")
    )
    sets = texts.select("id", "origin", packed("text").alias("set")).select(
        "id", "origin", "set.*"
    )
    size = wanted.agg(F.sum(8 * F.col("n_shingles") + PARITY_BITS // 8)).first()[0]
    return scratch.store_buckets(sets, "origin", size or 0)


def _drop_singleton_nodes(members: DataFrame) -> DataFrame:
    """The members of nodes that hold more than one, with that ``size``."""
    sizes = members.groupBy("node").agg(F.count("*").alias("size"))
    return join_summary(members, sizes.filter(F.col("size") > 1), ["node"])


def _split_into_leaves(
    level: DataFrame,
    shingles: DataFrame,
    paths: ChosenPathConfig,
    scratch: ScratchTables,
) -> DataFrame:
    """Branch large nodes for as long as their children hold far fewer pairs than they do."""

    @F.arrow_udf("array<long>")
    def branched(sets: pa.Array, parents: pa.Array) -> pa.Array:
        choices = (
            path_hash_multipliers(nodes.values.to_numpy(), BRANCHES, paths.tokens)
            for nodes in parents
        )
        return pa.array(
            list(map(child_nodes, _unpack_shingle_sets(sets), choices)),
            pa.list_(pa.int64()),
        )

    leaves = []
    small = F.col("size") <= paths.leaf_size
    while not (large := level.filter(~small)).isEmpty():
        by_set = large.groupBy("id", "n_shingles").agg(
            F.collect_list(F.struct("node", "size")).alias("parents")
        )
        below = by_set.join(shingles.select("id", "origin"), "id").join(
            _get_member_shingles(large, shingles), "origin"
        )
        below = below.withColumn("children", branched("shingles", "parents.node"))
        # A plain explode would add a filter that calls the Python function a second time.
        below = below.select(
            "id",
            "n_shingles",
            "parents",
            F.posexplode_outer("children").alias("branch", "node"),
        )
        parent = F.get("parents", (F.col("branch") / BRANCHES).cast("int")).alias(
            "parent"
        )
        children = scratch.store(
            _drop_singleton_nodes(
                scratch.store(below.select("id", "n_shingles", "node", parent))
            )
        )
        pairs = children.groupBy("parent").agg(
            F.sum(F.col("size").cast("double")).alias("pairs")
        )
        dense = scratch.store(
            pairs.filter(BRANCHES * F.col("pairs") > F.pow("parent.size", 2)).select(
                "parent"
            )
        )
        leaves += [
            level.filter(small),
            join_null_safe(large, dense.select("parent.node"), ["node"], "left_semi"),
        ]
        level = scratch.store(
            join_null_safe(children, dense, ["parent"], "left_anti").drop("parent")
        )
    return reduce(DataFrame.unionByName, leaves, level)


def _assign_pivots(leaves: DataFrame) -> DataFrame:
    """Give each leaf a ``pivot``, the member with most company in all trees. Leaves with equal members count once."""
    ranked = leaves.withColumn("company", F.sum("size").over(Window.partitionBy("id")))
    pivot = F.max(F.struct("company", "id"))["id"].alias("pivot")
    heads = ranked.groupBy("node").agg(
        pivot, F.bit_xor(F.xxhash64("id")).alias("membership")
    )
    distinct = (
        heads.groupBy("pivot", "membership")
        .agg(F.min("node").alias("node"))
        .drop("membership")
    )
    return join_summary(leaves, distinct, ["node"])


def _link_components(
    members: DataFrame,
    shingles: DataFrame,
    paths: ChosenPathConfig,
    scratch: ScratchTables,
) -> list[DataFrame]:
    """Two relabellings: by the links with pivots, then by all further links between those components.

    Dense leaves with one pivot are the same crowd as seen by several trees, so they are searched as one group.
    """
    members = members.withColumn("label", F.col("id"))
    is_pivot = F.col("id") == F.col("pivot")
    stars = members.select(
        F.col("pivot").alias("group"),
        "id",
        "label",
        "n_shingles",
        is_pivot.alias("probe"),
    )
    by_pivot = scratch.store(
        find_connected_components(
            _verify_candidates(stars.distinct(), shingles, paths, scratch), scratch
        )
    )
    group = (
        F.when(F.col("size") > paths.leaf_size, F.col("pivot"))
        .otherwise(F.col("node"))
        .alias("group")
    )
    rest = (
        members.filter(~is_pivot)
        .select(group, "id", "label", "n_shingles", "pivot")
        .distinct()
    )
    rest = relabel(relabel(rest, "label", by_pivot), "pivot", by_pivot)
    rest = scratch.store(
        rest.withColumn("probe", F.col("label") != F.col("pivot")).drop("pivot")
    )
    return [
        by_pivot,
        find_connected_components(
            _verify_candidates(rest, shingles, paths, scratch), scratch
        ),
    ]


def _verify_candidates(
    members: DataFrame,
    shingles: DataFrame,
    paths: ChosenPathConfig,
    scratch: ScratchTables,
) -> DataFrame:
    """Links between labels that connect every probe with every member of its group that is similar enough."""
    threshold = Fraction(paths.threshold).limit_denominator(10**6)

    def similar(tile: pa.Table, common: np.ndarray) -> np.ndarray:
        (left, right), sizes, labels = (
            get_side_indices(tile),
            tile["n_shingles"].to_numpy(),
            tile["label"].to_numpy(),
        )
        union = sizes[left, None] + sizes[right] - common
        return (threshold.denominator * common >= threshold.numerator * union) & (
            labels[left, None] != labels[right]
        )

    def screen(tile: pa.Table) -> pa.Table:
        (left, right), sizes = get_side_indices(tile), tile["n_shingles"].to_numpy()
        sketches = np.frombuffer(
            b"".join(tile["parity"].to_numpy()), np.uint64
        ).reshape(len(tile), -1)
        differences = symmetric_difference_lower_bound(
            sketches[left], sketches[right]
        ).reshape(len(left), len(right))
        smaller = np.minimum(sizes[left, None], sizes[right])
        possible = similar(
            tile,
            np.minimum((sizes[left, None] + sizes[right] - differences) // 2, smaller),
        )
        return tile.drop("parity").take(
            np.union1d(left[possible.any(axis=1)], right[possible.any(axis=0)])
        )

    def compare(tile: pa.Table) -> pa.Table:
        (left, right), labels = get_side_indices(tile), tile["label"].to_numpy()
        linked = similar(
            tile,
            intersection_sizes(_unpack_shingle_sets(tile["shingles"]), left, right),
        )
        nodes, roots = find_tile_components(linked, labels[left], labels[right])
        return pa.table({"src": nodes[nodes != roots], "dst": roots[nodes != roots]})

    tiles = assign_tiles(
        members,
        F.greatest(
            F.lit(1 / BLOCK_LEAVES / paths.leaf_size),
            F.col("n_shingles") / BLOCK_SHINGLES,
        ),
    )
    tiles = tiles.join(shingles.drop("shingles"), "id")
    tiles = scratch.store(
        tiles.groupBy(*TILE_KEY).applyInArrow(screen, tiles.drop("parity").schema)
    )
    tiles = tiles.join(_get_member_shingles(tiles, shingles), "origin").drop("origin")
    return tiles.groupBy(*TILE_KEY).applyInArrow(compare, "src long, dst long")


def _get_member_shingles(members: DataFrame, shingles: DataFrame) -> DataFrame:
    """The ``shingles`` of ``members`` and of few others. A join on ``origin`` leaves them in their buckets."""
    key = F.xxhash64("id").alias("key")
    marked = flag_bloom_matches(shingles.select("*", key), members.select(key), "key")
    return marked.filter("suspect").select("origin", "shingles")


def _unpack_shingle_sets(sets: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(packed.as_buffer(), np.uint64) for packed in sets]
