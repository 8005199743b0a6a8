"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Identical texts are deduplicated first. Under any global shingle ordering, two similar sets must
share one of their first few shingles (prefix filter) and have similar sizes (length filter). Texts
that share a prefix shingle within a size band form a cell. Each cell is split into tiles of bounded
size, and the `tiles` module compares the texts within a tile. Candidate pairs are never materialized
as rows, and when clustering, a tile emits at most one edge per text.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import to_list_array, sizes_to_bounds, slice_batches
from tallyhouse.llm.frames import (
    digest,
    select_id_and_text,
    get_most_frequent,
    stored,
    materialize_scoped,
    pack_row,
)
from tallyhouse.llm.text_statistics import WORD_PATTERN
from tallyhouse.llm.tiles import SimilarityEdge, Tile, hash_shingles, build_shingle_sets
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import skew_aware_join

# Maximum number of frequent shingles shipped to tasks and placed last in the global ordering.
# This keeps boilerplate out of the prefixes; the choice of shingles does not affect the results.
FREQUENT_SHINGLES = 250_000
# Target chunk size. Chunks of long texts hold fewer texts. A tile holds two chunks.
CHUNK_TEXTS, CHUNK_SHINGLES = 128, 2**20

# Each prefix is extended by its set's minimum required overlap divided by this value.
_PREFIX_EXTENSION = 16
_MIN_SLICE_FREQUENCY = 4
_CELL_KEYS = ["cell", "band"]


class _Rule(NamedTuple):
    """Near-duplicate match criteria. The threshold is a `Fraction` to avoid rounding errors at the boundary."""

    threshold: Fraction
    width: int

    @classmethod
    def of(cls, threshold: float, shingle_size: int) -> "_Rule":
        if not (0 < threshold <= 1 and shingle_size >= 1):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle needs a word"
            )
        return cls(Fraction(threshold).limit_denominator(10**6), shingle_size)


def find_near_duplicate_groups(
    documents: DataFrame, threshold: float = 0.8, shingle_size: int = 5
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Texts are split on whitespace, with ASCII letters lowercased. Each text is represented by its set
    of 63-bit shingle hashes; a text with fewer than `shingle_size` words is a single shingle. Two
    texts are connected if their Jaccard similarity is at least `threshold`.

    Null or blank texts match nothing, and long texts are never truncated. Each row is matched on its
    own text, so ids may be duplicated. Rows with null ids match normally, but `component_id` is null
    only if all ids in the component are. Other columns are ignored; empty input produces no rows.
    """
    texts = select_id_and_text(documents).withColumn("digest", digest("text"))
    groups = _cluster_texts(texts, _Rule.of(threshold, shingle_size))
    component_id = when(col("size") > 0, col("first.doc_id")).otherwise(col("doc_id"))
    return skew_aware_join(
        texts.drop("text"), groups, ["digest"], counts=groups
    ).select(
        "doc_id", col("size").alias("n_shingles"), component_id.alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, shingle_size: int = 5
) -> DataFrame:
    """Keep one row per `find_near_duplicate_groups` group, plus all rows with null or blank text.

    The row with the smallest id is kept (nulls last), with ties broken by the smallest text digest.
    All columns are preserved.
    """
    texts = select_id_and_text(documents, pack_row(documents)).withColumn(
        "digest", digest("text")
    )
    groups = _cluster_texts(texts, _Rule.of(threshold, shingle_size))
    has_words = col("text").rlike(WORD_PATTERN).eqNullSafe(True)
    distinct = (
        texts.where(has_words)
        .groupBy("digest")
        .agg(min_by("row", _dedup_sort_key()).alias("row"))
    )
    representatives = distinct.join(
        groups.where("digest = first.digest"), "digest", "left_semi"
    )
    return (
        representatives.select("row")
        .union(texts.where(~has_words).select("row"))
        .select("row.*")
    )


def find_similar_pairs(
    documents: DataFrame, threshold: float = 0.8, shingle_size: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from `doc_id` to text `digest`.

    The pairs are the edges underlying `find_near_duplicate_groups`. Each has two digests, `one` and
    `other`, and their `similarity`. Unlike the groups, the output can be quadratic: n near duplicates
    produce up to n * (n - 1) / 2 pairs.
    """
    texts = select_id_and_text(documents).withColumn("digest", digest("text"))
    rule = _Rule.of(threshold, shingle_size)
    no_main_component = {"root": col("node"), "main": lit(None), "main_chunks": lit(0)}
    with ExitStack() as scope:
        sets, cells, candidates = _build_prefix_index(scope, texts, rule)
        plans = stored(
            cells.groupBy(_CELL_KEYS)
            .count()
            .withColumn("stray_chunks", _chunk_count(col("count")))
        )
        tiled = _with_chunk_pairs(
            skew_aware_join(cells, plans, _CELL_KEYS, counts=plans).withColumns(
                no_main_component
            )
        )
        edges = _find_edges(
            tiled.join(candidates, "node"), rule, Tile.all_links
        ).distinct()
        for side in ("one", "other"):
            edges = edges.join(
                sets.select(
                    col("node").alias(side), col("digest").alias(f"{side}_digest")
                ),
                side,
            )
        digests = ("one_digest", "other_digest")
        pairs = stored(
            edges.select(
                least(*digests).alias("one"),
                greatest(*digests).alias("other"),
                "similarity",
            )
        )
    return pairs, texts.select("doc_id", "digest")


def _dedup_sort_key() -> Column:
    return struct(col("doc_id").isNull().alias("no_id"), "doc_id", "digest")


def _cluster_texts(texts: DataFrame, rule: _Rule) -> DataFrame:
    """Return each distinct text's `digest`, row `count`, set `size` and group representative (`first` id and digest)."""
    with ExitStack() as scope:
        sets, cells, candidates = _build_prefix_index(scope, texts, rule)
        clustered = sets.join(_find_components(cells, candidates, rule), "node", "left")
        clustered = stored(
            clustered.select(
                "digest",
                "count",
                "size",
                "doc_id",
                coalesce("root", "node").alias("root"),
            )
        )
    representatives = stored(
        clustered.groupBy("root").agg(
            F.min(_dedup_sort_key()).alias("first"), count("*").alias("count")
        )
    )
    groups = skew_aware_join(
        clustered, representatives.drop("count"), ["root"], counts=representatives
    )
    return stored(groups.select("digest", "count", "size", "first"))


def _build_prefix_index(
    scope: ExitStack, texts: DataFrame, rule: _Rule
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the distinct texts' set prefixes with `node` ids, their cell assignments, and each assigned node's `text`."""
    texts = texts.select("doc_id", "digest", "text")
    sets = texts.mapInArrow(
        partial(_compute_prefixes, _find_frequent_shingles(texts, rule.width), rule),
        "doc_id long, digest binary, size long, spare int, prefix array<long>",
    )
    prefix_aggs = (first(name).alias(name) for name in ("size", "spare", "prefix"))
    sets = sets.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("count"), *prefix_aggs
    )
    sets = materialize_scoped(
        scope, sets.withColumn("node", monotonically_increasing_id())
    )
    cells = _cells(sets, rule.threshold)
    candidate_nodes = sets.select("node", "digest").join(cells, "node", "left_semi")
    candidates = (
        texts.dropDuplicates(["digest"])
        .join(candidate_nodes, "digest")
        .select("node", "text")
    )
    return sets, cells, materialize_scoped(scope, candidates)


def _find_frequent_shingles(texts: DataFrame, shingle_size: int) -> np.ndarray:
    """Return the shingles that repeat most often within batch slices, in ascending order of frequency."""

    def count_repeated_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 4 * 2**20):
            sets = build_shingle_sets(*hash_shingles(batch["text"], shingle_size))
            shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
            yield pa.record_batch({"shingle": shingles, "count": counts}).filter(
                counts >= _MIN_SLICE_FREQUENCY
            )

    counts = texts.select("text").mapInArrow(
        count_repeated_shingles, "shingle long, count long"
    )
    counts = stored(counts.groupBy("shingle").agg(F.sum("count").alias("count")))
    frequent = get_most_frequent(counts, FREQUENT_SHINGLES).toArrow()
    return frequent.sort_by([("count", "ascending"), ("shingle", "ascending")])[
        "shingle"
    ].to_numpy()


def _compute_prefixes(
    frequent: np.ndarray, rule: _Rule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each set's size and extended prefix, encoding frequent shingles by rank and the rest by hash.

    Extending prefixes by k shingles guarantees k more shared shingles (Wang, Li and Feng, 2012).
    `spare` is the guaranteed prefix overlap beyond one, even with the smallest set that could match.
    """
    lookup_ranks = pd.Index(frequent).get_indexer

    def compute_min_overlap(sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * rule.threshold.numerator // rule.threshold.denominator)

    for batch in slice_batches(batches):
        hashes, slices = hash_shingles(batch["text"], rule.width)
        ranks = lookup_ranks(hashes)
        sets = build_shingle_sets(np.where(ranks < 0, hashes, ranks), slices)
        sizes = np.array([len(shingles) for shingles in sets])
        min_overlap = compute_min_overlap(sizes)
        prefix_lengths = np.minimum(
            sizes - min_overlap + 1 + min_overlap // _PREFIX_EXTENSION, sizes
        )
        prefixes = np.concatenate(
            [shingles[:length] for shingles, length in zip(sets, prefix_lengths)]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": batch["digest"],
                "size": sizes,
                "spare": (compute_min_overlap(min_overlap) // _PREFIX_EXTENSION).astype(
                    np.int32
                ),
                "prefix": to_list_array(prefixes, sizes_to_bounds(prefix_lengths)),
            }
        )


def _cells(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign blocking keys (`cell` and size `band`) to each candidate `node`. Matching sets always share a cell.

    Of the prefix shingles that also occur in other prefixes, each set drops the `spare` most common.
    This is safe because both sets of a matching pair retain their rarest shared shingle, and it
    excludes texts that share only a line with others. The cell id is derived from the smallest node
    containing the shingle, which collapses the many shingles of a duplicate group into a few cells.
    """
    postings = sets.select("node", explode("prefix").alias("shingle"))
    frequency = count("*").over(Window.partitionBy("shingle"))
    rare = (
        postings.where("shingle < 0")
        .withColumn("holders", frequency)
        .where("holders > 1")
    )
    shared = rare.union(
        postings.where("shingle >= 0").withColumn("holders", lit(2**62))
    )
    shared = shared.groupBy("node").agg(
        sort_array(collect_list(struct("holders", "shingle"))).alias("shared")
    )
    candidates = shared.join(sets.select("node", "size", "spare"), "node").where(
        F.size("shared") > col("spare")
    )

    def to_band(size: Column) -> Column:
        return F.length(F.bin(size))

    max_match_size = floor(col("size") * threshold.denominator / threshold.numerator)
    banded = candidates.withColumn(
        "band", explode(sequence(to_band(col("size")), to_band(max_match_size)))
    )
    rarest = F.slice("shared.shingle", 1, F.size("shared") - col("spare"))
    probes = stored(banded.select("node", "band", explode(rarest).alias("shingle")))

    cell_id = xxhash64(F.min("node"), "band").alias("cell")
    cells = stored(
        probes.groupBy("shingle", "band")
        .agg(cell_id, count("*").alias("count"))
        .where("count > 1")
    )
    return stored(
        skew_aware_join(probes, cells, ["shingle", "band"], counts=cells)
        .select(*_CELL_KEYS, "node")
        .distinct()
    )


def _find_components(cells: DataFrame, candidates: DataFrame, rule: _Rule) -> DataFrame:
    """Map each matched `node` to the `root` of its connected component. Roots themselves may be omitted.

    The first pass fully resolves cells that fit in one tile. In larger cells, each text is assigned
    to two random tiles, which connects nearly all of a large duplicate group at linear cost. The
    second pass compares every pair that is not already within the cell's largest component.
    """

    def cluster_tiles(tiles: DataFrame) -> DataFrame:
        edges = _find_edges(tiles.join(candidates, "node"), rule, Tile.spanning_links)
        return connected_components(edges.drop("similarity"))

    large_cells = stored(
        cells.groupBy(_CELL_KEYS)
        .count()
        .withColumn("chunks", _chunk_count(col("count")))
        .where("chunks > 2")
    )
    tile_ids = (
        xxhash64("cell", pmod(xxhash64("node", lit(salt)), col("chunks")))
        for salt in range(2)
    )
    sized_cells = skew_aware_join(
        cells, large_cells, _CELL_KEYS, "left", counts=large_cells
    )
    roots = cluster_tiles(
        sized_cells.withColumns(
            {"tiles": array_distinct(array(*tile_ids)), "root": col("node")}
        )
    )
    if large_cells.isEmpty():
        return roots

    members = skew_aware_join(
        cells, large_cells, _CELL_KEYS, "left_semi", counts=large_cells
    ).join(roots, "node", "left")
    merged_roots = cluster_tiles(
        _plan_remaining_tiles(
            stored(members.withColumn("root", coalesce("root", "node")))
        )
    )
    remapped = roots.join(merged_roots.toDF("root", "new_root"), "root", "left")
    return remapped.select("node", coalesce("new_root", "root").alias("root")).union(
        merged_roots
    )


def _chunk_count(num_texts: Column) -> Column:
    """Return the number of chunks needed for `num_texts` texts in the row's size `band`."""
    texts_per_chunk = floor(CHUNK_SHINGLES / F.pow(2, col("band")))
    return ceil(num_texts / greatest(least(texts_per_chunk, lit(CHUNK_TEXTS)), lit(1)))


def _plan_remaining_tiles(members: DataFrame) -> DataFrame:
    """Assign `tiles` to the members of cells that still have texts outside their largest (`main`) component."""
    components = members.groupBy(*_CELL_KEYS, "root").count()
    plans = components.groupBy(_CELL_KEYS).agg(
        F.max(struct("count", "root")).root.alias("main"),
        _chunk_count(F.max("count")).alias("main_chunks"),
        _chunk_count(F.sum("count") - F.max("count")).alias("stray_chunks"),
        F.sum("count").alias("count"),
    )
    plans = stored(plans.where("stray_chunks > 0"))
    return _with_chunk_pairs(skew_aware_join(members, plans, _CELL_KEYS, counts=plans))


def _with_chunk_pairs(members: DataFrame) -> DataFrame:
    """Add `tiles` that pair each chunk outside a cell's main component with every chunk in the cell."""
    n_outside = col("stray_chunks")
    n_main = col("main_chunks")
    is_main = col("root") == col("main")
    chunk_id = when(is_main, n_outside + pmod(xxhash64("node"), n_main)).otherwise(
        pmod(xxhash64("node"), n_outside)
    )
    paired_chunks = sequence(
        lit(0), when(is_main, n_outside).otherwise(n_outside + n_main) - 1
    )
    tiles = transform(
        paired_chunks,
        lambda other: xxhash64("cell", least("own", other), greatest("own", other)),
    )
    return members.withColumn("own", chunk_id).withColumn("tiles", tiles)


def _find_edges(
    members: DataFrame,
    rule: _Rule,
    search_fn: Callable[[Tile], Iterator[SimilarityEdge]],
) -> DataFrame:
    """Group the texts by tile and return the edges between `root` nodes that `search_fn` finds in each tile."""
    edge_type = pa.struct(
        {"one": pa.int64(), "other": pa.int64(), "similarity": pa.float64()}
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        slices = slice_batches(tile.to_batches())
        sets = [
            shingles
            for batch in slices
            for shingles in build_shingle_sets(
                *hash_shingles(batch["text"], rule.width)
            )
        ]
        edges = pa.array(
            list(search_fn(Tile(sets, tile["root"].to_numpy(), rule.threshold))),
            edge_type,
        )
        return pa.table(pa.RecordBatch.from_struct_array(edges))

    exploded = members.select(explode("tiles").alias("tile"), "root", "text")
    return stored(
        exploded.groupBy("tile").applyInArrow(
            find_tile_edges, "one long, other long, similarity double"
        )
    )
