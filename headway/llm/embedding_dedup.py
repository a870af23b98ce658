"""Near-duplicate detection for embeddings: filter candidates with binary codes, then verify in double precision.

Only the codes, a sixth of a vector's size, are shuffled to every bucket. The full vector is shuffled only to
tiles where the upper confidence bound of one of its pairs reaches the threshold.

Identical vectors are deduplicated first. Each label's vectors are then bucketed in several random-hyperplane LSH
tables. Bits per table scale with the label's vector count to keep bucket sizes stable, and the number of tables
scales with the target recall. Buckets that are still oversized are split into tiles, never truncated.

Spark chooses broadcast joins from compressed file sizes and ignores the rows added by explode. Every join here
therefore has an explicit strategy hint, and only aggregates with a known row count are broadcast.
"""

import math
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.batches import to_binary_array
from headway.llm.binary_codes import (
    compute_error_bounds,
    estimate_cosines,
    quantize,
    quantize_queries,
    random_rotation,
)
from headway.llm.components import (
    find_connected_components,
    relabel,
    find_tile_components,
)
from headway.llm.tiles import TILE_KEY, get_side_indices, assign_tiles_by_shape
from headway.operators.merging import join_null_safe, join_summary
from headway.session import use_default_settings
from headway.sources.workspace import ScratchTables, spool

THRESHOLD = 0.98
TARGET_RECALL = 0.99999
VECTORS_PER_BUCKET = 1_024
MAX_BROADCAST_ROWS = 2**16

# All LSH tables are searched, this many per pass, so the codes use about as much disk space as the vectors.
TABLES_PER_PASS = 4

# Each step is materialized, so its shuffle files can be removed without waiting for garbage collection.
_STEP_SPARK_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = TARGET_RECALL,
    bucket_vectors: int = VECTORS_PER_BUCKET,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the component's minimum id) and ``kept`` for each row.

    Two rows are linked if they share a ``label`` and their ``embedding`` cosine similarity is at least ``threshold``.
    Each such pair is found with probability at least ``recall``, with no false positives. Rows with a null label,
    or a null, empty or zero vector, or a null or non-finite element are never linked, nor are vectors of different
    dimensions. Duplicate rows link to each other and get the same result. ``component_id`` is null only if all ids
    in the component are null. Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "Choose a threshold above 0 and up to 1, and a recall between 0 and 1"
        )
    content_hash = F.struct(
        *(
            F.xxhash64(F.lit(half), "label", "embedding").alias(half)
            for half in ("high", "low")
        )
    )
    hashed_df = embeddings.select(
        "vec_id",
        "label",
        "embedding",
        F.when(_is_comparable(), content_hash).alias("content"),
    )
    valid_df = hashed_df.filter(F.col("content").isNotNull())
    with ScratchTables() as scratch, use_default_settings(
        embeddings.sparkSession, _STEP_SPARK_CONF
    ):
        exact_groups = valid_df.groupBy("content", "label", "embedding")
        exact_groups = exact_groups.agg(
            F.count("*").alias("copies"), F.min("vec_id").alias("least_id")
        )
        vectors = scratch.store(
            exact_groups.withColumn("id", F.monotonically_increasing_id())
        )
        layouts = scratch.store(
            _plan_lsh_layouts(vectors, threshold, recall, bucket_vectors)
        )
        entries = _explode_buckets(
            scratch.store(_build_lsh_index(vectors, _broadcast_if_small(layouts), seed))
        )
        oversized_buckets = _broadcast_if_small(
            scratch.store(_find_oversized_buckets(entries, bucket_vectors))
        )
        pass_starts = range(
            0, layouts.agg(F.max("tables")).first()[0] or 1, TABLES_PER_PASS
        )
        pass_dfs = (
            entries.filter(
                F.col("group.table").between(start, start + TABLES_PER_PASS - 1)
            )
            for start in pass_starts
        )
        candidates = reduce(
            DataFrame.union,
            [
                scratch.store(_filter_candidates(df, oversized_buckets, threshold))
                for df in pass_dfs
            ],
        )
        edges = scratch.store(_verify_candidates(candidates, vectors, threshold))
        components = find_connected_components(edges.filter("src != dst"), scratch)
        degrees = edges.groupBy(F.col("src").alias("id")).agg(
            F.sum("links").alias("links")
        )
        n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
        link_counts = vectors.join(degrees.hint("merge"), "id", "left").select(
            "content", "least_id", n_links, "id"
        )
        clustered_df = spool(relabel(link_counts, "id", components.hint("merge")))
    component_ids = clustered_df.groupBy("id").agg(
        F.min("least_id").alias("component_id")
    )
    assignments = join_summary(clustered_df, component_ids.hint("merge"), ["id"])
    results = join_summary(valid_df, assignments.hint("merge"), ["content"]).select(
        "vec_id", "n_links", "component_id"
    )
    invalid_df = hashed_df.filter(F.col("content").isNull()).select(
        "vec_id", F.lit(0), "vec_id"
    )
    return results.union(invalid_df).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def _is_comparable() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _scale_vectors(
    embeddings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Scale same-dimension vectors by powers of two to avoid overflow, and return them with their squared norms."""
    vectors = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.square(vectors).sum(axis=1)


def _normalize_vectors(vectors: np.ndarray, squared_norms: np.ndarray) -> np.ndarray:
    return (vectors / np.sqrt(squared_norms)[:, None]).astype(np.float32)


def _broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    return materialized_df.hint(
        "broadcast" if materialized_df.count() <= MAX_BROADCAST_ROWS else "merge"
    )


def _plan_lsh_layouts(
    vectors: DataFrame, threshold: float, recall: float, bucket_vectors: int
) -> DataFrame:
    """Choose the number of LSH ``tables`` and ``bits`` for each ``label`` and ``dimensions`` with multiple vectors."""
    num_bits = F.ceil(F.log2(F.greatest(F.col("count") / bucket_vectors, F.lit(1.0))))
    collision_prob = F.pow(1 - math.acos(threshold) / math.pi, num_bits)
    num_tables = F.when(
        collision_prob < 1, F.ceil(math.log(1 - recall) / F.log1p(-collision_prob))
    ).otherwise(1)
    group_sizes = (
        vectors.groupBy("label", F.size("embedding").alias("dimensions"))
        .count()
        .filter(F.col("count") > 1)
    )
    return group_sizes.select(
        "label", "dimensions", num_bits.alias("bits"), num_tables.alias("tables")
    )


def _build_lsh_index(vectors: DataFrame, layouts: DataFrame, seed: int) -> DataFrame:
    """Quantize each vector (``code``, ``factor``, ``query``, ``step``) and bucket it in its label's LSH tables."""

    @F.arrow_udf(
        "code binary, factor float, query binary, step float, buckets array<long>"
    )
    def encode_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        get_rotation = cache(random_rotation)
        for embeddings, num_bits, num_tables in batches:
            shapes = np.column_stack(
                [pc.list_value_length(embeddings), num_bits, num_tables]
            )
            shapes, shape_ids = np.unique(shapes, axis=0, return_inverse=True)
            encoded_groups = [
                _encode(
                    embeddings.filter(shape_ids == shape_id),
                    get_rotation(dimensions, seed),
                    *layout,
                    seed,
                )
                for shape_id, (dimensions, *layout) in enumerate(shapes.tolist())
            ]
            yield pa.concat_arrays(encoded_groups).take(
                np.argsort(np.argsort(shape_ids, kind="stable"))
            )

    vectors = vectors.withColumn("dimensions", F.size("embedding"))
    entry = encode_batches("embedding", "bits", "tables").alias("entry")
    encoded_df = join_summary(vectors, layouts, ["label", "dimensions"]).select(
        "*", entry
    )
    return encoded_df.select("id", "label", "dimensions", "entry.*")


def _encode(
    embeddings: pa.Array,
    rotation: np.ndarray,
    num_bits: int,
    num_tables: int,
    seed: int,
) -> pa.Array:
    rotated = _normalize_vectors(*_scale_vectors(embeddings)) @ rotation
    hyperplanes = (
        np.random.default_rng([seed, 1])
        .normal(size=(len(rotation), num_tables * num_bits))
        .astype(np.float32)
    )
    buckets = (rotated @ hyperplanes > 0).reshape(
        len(rotated), num_tables, num_bits
    ) @ (1 << np.arange(num_bits))
    row_offsets = np.arange(len(rotated) + 1)
    fields = []
    for packed, scale in (quantize(rotated), quantize_queries(rotated, seed)):
        fields += [
            to_binary_array(packed.ravel(), row_offsets * packed.shape[1]),
            pa.array(scale, pa.float32()),
        ]
    fields.append(pa.ListArray.from_arrays(row_offsets * num_tables, buckets.ravel()))
    return pa.StructArray.from_arrays(
        fields, ["code", "factor", "query", "step", "buckets"]
    )


def _explode_buckets(index: DataFrame) -> DataFrame:
    """Explode to one row per vector and LSH table, with its bucket as ``group`` and its ``earlier`` tables' buckets."""
    entries = index.select("*", F.posexplode("buckets").alias("table", "bucket"))
    bucket_key = F.struct("label", "dimensions", "table", "bucket").alias("group")
    earlier_buckets = F.slice("buckets", 1, F.col("table")).alias("earlier")
    return entries.select(
        bucket_key, "id", earlier_buckets, "code", "factor", "query", "step"
    )


def _find_oversized_buckets(entries: DataFrame, bucket_vectors: int) -> DataFrame:
    """Return the number of ``blocks`` for each bucket (``group``) that is too large for one tile."""
    block_counts = entries.groupBy("group").agg(
        F.ceil(F.count("*") / (2 * bucket_vectors)).alias("blocks")
    )
    return block_counts.filter(F.col("blocks") > 1)


def _filter_candidates(
    entries: DataFrame, oversized_buckets: DataFrame, threshold: float
) -> DataFrame:
    """Keep rows whose estimated similarity to another row in the tile reaches ``threshold`` within the error bound."""
    num_blocks = F.coalesce("blocks", F.lit(1))
    shape_columns = {"height": num_blocks, "width": num_blocks, "probe": F.lit(True)}
    tiles = assign_tiles_by_shape(
        join_null_safe(entries, oversized_buckets, ["group"], "left")
        .withColumns(shape_columns)
        .drop("blocks")
    )

    def filter_tile(tile: pa.Table) -> pa.Table:
        left, right = get_side_indices(tile)
        queries, codes = (
            np.frombuffer(b"".join(tile[name].to_numpy()), np.uint8)
            for name in ("query", "code")
        )
        queries = queries.reshape(len(tile), -1)[left]
        codes = codes.reshape(len(tile), -1)[right]
        steps = tile["step"].to_numpy()[left]
        factors = tile["factor"].to_numpy()[right]
        dimensions = tile["group"][0]["dimensions"].as_py()
        cutoffs = threshold - compute_error_bounds(
            steps.max(initial=0), factors, dimensions, threshold
        )
        is_candidate = (
            estimate_cosines(queries, steps, codes, factors, dimensions) >= cutoffs
        ) & (left[:, None] != right)
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        left, right = left[row_mask], right[column_mask]
        is_candidate = is_candidate[
            np.ix_(row_mask, column_mask)
        ] & _first_collision_mask(tile, left, right)
        return tile.select(output_schema.names).take(
            np.union1d(left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)])
        )

    output_schema = tiles.drop("code", "factor", "query", "step").schema
    return tiles.groupBy(*TILE_KEY).applyInArrow(filter_tile, output_schema)


def _verify_candidates(
    candidates: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Verify candidates by exact cosine similarity. For each linked vector ``src`` in a tile, return its
    component's representative in that tile (``dst``) and the number of rows it matches (``links``).
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        (left, right), ids = get_side_indices(tile), tile["id"].to_numpy()
        scaled, squared_norms = _scale_vectors(tile["embedding"])
        cosines = (
            scaled[left]
            @ scaled[right].T
            / np.sqrt(squared_norms[left, None] * squared_norms[right])
        )
        adjacency = (cosines >= threshold) & _first_collision_mask(tile, left, right)
        nodes, roots = find_tile_components(adjacency, left, right)
        link_counts = np.zeros(len(tile), np.int64)
        link_counts[left] = adjacency @ tile["copies"].to_numpy()[right]
        return pa.table(
            {"src": ids[nodes], "dst": ids[roots], "links": link_counts[nodes]}
        )

    tiles = candidates.join(
        vectors.select("id", "copies", "embedding").hint("merge"), "id"
    )
    return tiles.groupBy(*TILE_KEY).applyInArrow(
        verify_tile, "src long, dst long, links long"
    )


def _first_collision_mask(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Flag pairs of distinct rows that did not collide in an earlier LSH table, so each pair is counted once."""
    is_first_collision = left[:, None] != right
    for buckets in pc.list_flatten(tile["earlier"]).to_numpy().reshape(len(tile), -1).T:
        is_first_collision &= buckets[left, None] != buckets[right]
    return is_first_collision
