"""An exact Jaccard self-join on word shingles, using dual traversal of signature trees.

A single tree over the whole corpus would have saturated bitmaps near its root, so the corpus is first partitioned
into families such that no similar pair spans two of them. This uses prefix filtering: with shingles sorted by
ascending frequency, two similar sets must share a shingle in their prefixes. A family is a connected component
of sets linked by such shingles. Identical sets are deduplicated before the join.

Each family is split into tiles of bounded size, with one tree per tile. Tasks traverse single trees and pairs of
trees, then verify the candidate pairs against the actual sets. Shingles are represented by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from closebook.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    count_values,
)
from closebook.llm.blocks import BLOCK_BYTES, Block, BlockExchange, Records, TextBlocks
from closebook.llm.frames import (
    select_id_and_text,
    filter_selected_docs,
    materialize_with_cleanup,
)
from closebook.llm.signature_tree import SimilarPair, SignatureJoin, TokenSet
from closebook.llm.words import rolling_hashes, split_words
from closebook.scaling.graphs import connected_components
from closebook.scaling.joins import lookup_join
from closebook.scaling.scratch import materialize, materialize_with_metric
from closebook.schemas import to_ddl

_SETS_SCHEMA = """doc_id bigint, text_hash bigint, size bigint, digest binary, tokens array<bigint>,
    probing int, indexed int, commonness double"""
_ROOTS_SCHEMA = {"a": "bigint", "b": "bigint", "central": "boolean"}
_CELL_KEYS = ("family", "left_tile", "right_tile")
# Sentinel tile id for a family's centre, which is replicated to every tile of the family.
_CENTRE_TILE = -1


class JoinSettings(NamedTuple):
    """Settings for the Jaccard join.

    `width` is the shingle size in words and `percent` the minimum similarity. The rest only limit the work per task.
    """

    width: int = 5
    percent: int = 80
    tile_sets: int = 128
    tile_tokens: int = 1_000_000
    block_bytes: int = BLOCK_BYTES


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and the sorted, distinct shingle hashes of each text, after ASCII lower-casing."""
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(words.window_counts(width), word_counts > 0)
    widths = np.repeat(np.minimum(word_counts, width), shingle_counts)
    hashes = rolling_hashes(
        words.hashes()[0], concat_ranges(words.offsets[:-1], shingle_counts), widths
    )
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_distinct = np.ones(len(hashes), bool)
    is_distinct[1:] = hashes[1:] != hashes[:-1]
    is_distinct[offsets[:-1][shingle_counts > 0]] = True
    return lengths_to_offsets(is_distinct)[offsets], hashes[is_distinct]


def _local_frequencies(width: int, block: Block) -> Records:
    keys, counts = count_values(block.keys(shingle_sets(block.rows["text"], width)[1]))
    return {"key": keys, "count": np.minimum(counts, np.iinfo(np.uint16).max)}


def _shared_frequencies(records: Records) -> tuple[np.ndarray, Records]:
    key_codes = pd.factorize(records["key"])[0]
    totals = np.bincount(key_codes, records["count"])[key_codes]
    return totals > 1, {"count": totals[totals > 1]}


def _build_token_sets(settings: JoinSettings, block: Block) -> pa.Table:
    """Compute each row's set size and, for rows that can match, its shared tokens in ascending frequency order.

    `probing` and `indexed` are prefix lengths. A similar set must contain a token from the `probing` prefix, and
    one from the `indexed` prefix if it is at least as large.
    """
    offsets, hashes = shingle_sets(block.rows["text"], settings.width)
    frequencies = np.append(block.replies["count"], 1)[
        pd.Index(block.replies["key"]).get_indexer(block.keys(hashes))
    ]
    sizes = np.diff(offsets)
    shared_counts = np.diff(lengths_to_offsets(frequencies > 1)[offsets])
    threshold_pct = settings.percent
    probe_prefix_lengths = shared_counts - (threshold_pct * sizes - 1) // 100
    index_prefix_lengths = shared_counts - (2 * threshold_pct * sizes - 1) // (
        100 + threshold_pct
    )
    is_candidate = (
        (probe_prefix_lengths > 0)
        & (sizes > 0)
        & block.rows["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    )
    digests = [None] * len(sizes)
    tokens = [hashes[:0]]
    mean_log_frequencies = np.zeros(len(sizes))
    for row in np.flatnonzero(is_candidate):
        row_slice = slice(offsets[row], offsets[row + 1])
        digests[row] = xxhash.xxh3_128_digest(hashes[row_slice])
        tokens.append(
            hashes[row_slice][
                np.argsort(frequencies[row_slice], kind="stable")[-shared_counts[row] :]
            ]
        )
        mean_log_frequencies[row] = np.log(frequencies[row_slice]).mean()
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "text_hash": block.rows["text_hash"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "tokens": list_array(
                lengths_to_offsets(shared_counts * is_candidate),
                np.concatenate(tokens).view(np.int64),
            ),
            "probing": probe_prefix_lengths.astype(np.int32),
            "indexed": np.maximum(index_prefix_lengths, 0).astype(np.int32),
            "commonness": mean_log_frequencies,
        }
    )


def _explode_prefix(length_column: str) -> Column:
    return explode(F.slice("tokens", 1, col(length_column))).alias("token")


def _deduplicate_sets(
    texts: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the per-document sets and the distinct candidate sets, each with its smallest id as `node`."""
    blocks = TextBlocks(
        texts.withColumn("text_hash", xxhash64("text")), settings.block_bytes
    )
    exchange = BlockExchange({"count": "<u2"}, {"count": "<f4"}, _shared_frequencies)
    frequencies = blocks.ask(partial(_local_frequencies, settings.width), exchange)
    doc_sets = materialize(
        blocks.apply(partial(_build_token_sets, settings), _SETS_SCHEMA, frequencies)
    )
    agg_exprs = [
        first(name).alias(name)
        for name in ("size", "tokens", "probing", "indexed", "commonness")
    ]
    distinct_sets = (
        doc_sets.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), *agg_exprs)
    )
    return doc_sets, materialize(distinct_sets)


def _with_family(sets: DataFrame) -> DataFrame:
    """Add a `family` column, keeping the sets that share a prefix token with another set."""
    min_node_by_token = (
        sets.select("node", _explode_prefix("indexed"))
        .groupBy("token")
        .agg(F.min("node").alias("b"))
    )
    edges = lookup_join(
        sets.select(col("node").alias("a"), _explode_prefix("probing")),
        min_node_by_token,
        ["token"],
        "inner",
    )
    families = connected_components(edges).withColumnRenamed("component", "family")
    return materialize(sets.drop("digest").join(families, "node"))


def _tile_count(settings: JoinSettings) -> Column:
    required_tiles = greatest(
        count("*") / settings.tile_sets, F.sum("size") / settings.tile_tokens
    )
    return ceil(required_tiles).alias("tiles")


def _tile_id() -> Column:
    return pmod(xxhash64("node"), col("tiles"))


def _iter_members(batch: pa.RecordBatch) -> Iterator[tuple[tuple, bool, TokenSet]]:
    offsets = batch["tokens"].offsets.to_pylist()
    tokens = batch["tokens"].values.to_numpy()
    scalars = zip(
        *(batch[name].to_pylist() for name in (*_CELL_KEYS, "on_left", "node", "size"))
    )
    for (*cell_key, on_left, node, size), (start, end) in zip(
        scalars, pairwise(offsets)
    ):
        yield tuple(cell_key), on_left, TokenSet(node, size, tokens[start:end])


def _traverse_cells(
    threshold_pct: int, spanning: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[tuple]]:
    """Yield the similar pairs in each cell (a pair of tiles within a family).

    If `spanning` is set, instead yield each node with its root and whether it is connected to the cell's first set.
    """
    for (_, left_tile, right_tile), members in groupby(
        chain.from_iterable(map(_iter_members, batches)), lambda row: row[0]
    ):
        left, right = [], []
        for _, on_left, member in members:
            (left if on_left else right).append(member)
        sets = left + right
        join = SignatureJoin(sets, threshold_pct, spanning)
        pairs = (
            list(join.between(join.tree(left), join.tree(right)))
            if left and right
            else []
        )
        if right and left_tile in (right_tile, _CENTRE_TILE):
            pairs += join.within(join.tree(right))
        if spanning:
            roots = [join.root(member.name) for member in sets]
            yield [
                (member.name, root, root == roots[0])
                for member, root in zip(sets, roots)
            ]
        else:
            yield pairs


def _traverse(cells: DataFrame, threshold_pct: int, spanning: bool) -> DataFrame:
    schema = _ROOTS_SCHEMA if spanning else dict.fromkeys(SimilarPair._fields, "bigint")

    def traverse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        indexed_rows = enumerate(
            chain.from_iterable(_traverse_cells(threshold_pct, spanning, batches))
        )
        for _, chunk in groupby(
            indexed_rows, lambda indexed_row: indexed_row[0] // 10_000
        ):
            yield pa.record_batch(
                [pa.array(column) for column in zip(*(row for _, row in chunk))],
                list(schema),
            )

    partitioned = (
        cells.select(*_CELL_KEYS, "on_left", "node", "size", "tokens")
        .repartition(*_CELL_KEYS)
        .sortWithinPartitions(*_CELL_KEYS)
    )
    return partitioned.mapInArrow(traverse_partition, to_ddl(schema))


def _centre_cells(members: DataFrame, families: DataFrame) -> DataFrame:
    """Pair every tile with its family's centre: the set with the highest mean log token frequency."""
    is_centre = col("node") == col("centre")
    target_tiles = when(is_centre, sequence(lit(0), col("tiles") - 1)).otherwise(
        array(_tile_id())
    )
    tiled = lookup_join(members, families, ["family"], "inner").withColumn(
        "right_tile", explode(target_tiles)
    )
    return tiled.withColumns({"left_tile": lit(_CENTRE_TILE), "on_left": is_centre})


def _candidate_tile_pairs(tiled: DataFrame, threshold_pct: int) -> DataFrame:
    """Find the tile pairs to traverse: those that share a prefix token and pass the size and positional filters.

    The overlap of two sets is bounded by the number of tokens from their first shared token onwards, which limits
    the size of a matching set. Pairs of `settled` tiles are skipped because they are already connected.
    """
    exploded_prefix = posexplode(F.slice("tokens", 1, col("probing"))).alias(
        "place", "token"
    )
    tokens = tiled.select(
        "family",
        "settled",
        "tile",
        "size",
        F.size("tokens").cast("bigint").alias("shared"),
        exploded_prefix,
    )
    max_match_size = (col("shared") - col("place")) * (
        100 + threshold_pct
    ) / threshold_pct - col("size")
    size_bounds = tokens.groupBy("family", "token", "settled", "tile").agg(
        F.min("size").alias("smallest"), F.max(max_match_size).alias("largest_partner")
    )
    pairs = (
        size_bounds.where("NOT settled")
        .alias("a")
        .join(size_bounds.alias("b"), ["family", "token"])
    )
    candidates = pairs.where(
        "a.smallest <= b.largest_partner AND b.smallest <= a.largest_partner"
    )
    return (
        candidates.where("b.settled OR a.tile <= b.tile")
        .select("family", "a.tile", "b.tile")
        .toDF(*_CELL_KEYS)
        .distinct()
    )


def _tile_pair_cells(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign members to tiles, separated by `settled`, and replicate them for each of their candidate tile pairs."""
    tile_counts = members.groupBy("family", "settled").agg(_tile_count(settings))
    tile = 2 * _tile_id() + col("settled").cast("int")
    tiled = materialize(
        lookup_join(members, tile_counts, ["family", "settled"], "inner").withColumn(
            "tile", tile
        )
    )
    exploded_tiles = explode(array_distinct(array("left_tile", "right_tile")))
    pairs_by_tile = _candidate_tile_pairs(tiled, settings.percent).withColumn(
        "tile", exploded_tiles
    )
    return tiled.join(pairs_by_tile, ["family", "tile"]).withColumn(
        "on_left", col("tile") != col("right_tile")
    )


def _spanning_edges(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return enough edges (`a`, `b`) to preserve the connected components of the full similarity graph.

    A large family consists mostly of near duplicates of one text, which connect to its centre within their own
    tile. Only the remaining sets need to be compared across tiles.
    """
    centre = max_by("node", struct("commonness", "node")).alias("centre")
    families, multi_tile_count = materialize_with_metric(
        members.groupBy("family").agg(_tile_count(settings), centre),
        count_if(col("tiles") > 1),
    )
    local_edges = materialize(
        _traverse(_centre_cells(members, families), settings.percent, spanning=True)
    )
    if not multi_tile_count:
        return local_edges
    node_status = local_edges.groupBy(col("a").alias("node")).agg(
        bool_or("central").alias("settled")
    )
    multi_tile_members = lookup_join(
        members, families.where("tiles > 1").select("family"), ["family"], "inner"
    ).join(node_status, "node")
    return local_edges.union(
        _traverse(
            _tile_pair_cells(multi_tile_members, settings),
            settings.percent,
            spanning=True,
        )
    )


def similar_pairs(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to those sets.

    The first DataFrame has `a`, `b`, `overlap` and `union`. The second maps each `doc_id` that may have near or
    exact duplicates to its `representative`, the smallest id with the same set. Edge cases are handled as in
    `near_duplicate_groups`. Prefer that function for large groups of near duplicates, where the number of pairs
    is quadratic in the group size.
    """
    doc_sets, distinct_sets = _deduplicate_sets(
        select_id_and_text(docs, id_column, text_column), settings
    )
    cells = _tile_pair_cells(
        _with_family(distinct_sets).withColumn("settled", lit(False)), settings
    )
    membership = lookup_join(
        doc_sets.where("digest IS NOT NULL"),
        distinct_sets.select("digest", "node"),
        ["digest"],
        "inner",
    )
    pairs = _traverse(cells, settings.percent, spanning=False).where("a < b")
    return pairs, membership.select("doc_id", col("node").alias("representative"))


def near_duplicate_groups(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Assign each row to a connected component of near duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `text_hash`.

    Texts are never truncated. A text shorter than the shingle width forms a single shingle; a null or blank text
    has no shingles and matches nothing. A row with a null id matches nothing and has a null component. Duplicate
    rows each get the same result, and different texts that share an id may cause their groups to merge. Other
    columns are ignored, and empty input produces empty output.
    """

    def build_groups() -> DataFrame:
        doc_sets, distinct_sets = _deduplicate_sets(
            select_id_and_text(docs, id_column, text_column), settings
        )
        components = connected_components(
            _spanning_edges(_with_family(distinct_sets), settings)
        )
        components_by_digest = distinct_sets.select("digest", "node").join(
            components, "node", "left"
        )
        grouped_docs = lookup_join(
            doc_sets.where("digest IS NOT NULL"),
            components_by_digest,
            ["digest"],
            "inner",
        )
        return grouped_docs.unionByName(
            doc_sets.where("digest IS NULL"), allowMissingColumns=True
        ).select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("component", "node", "doc_id").alias("component_id"),
            "text_hash",
        )

    return materialize_with_cleanup(docs.sparkSession, build_groups)


def drop_near_duplicates(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one unchanged row per group, choosing the smallest id. Rows with a null id are deduplicated by text."""
    groups = near_duplicate_groups(docs, settings, id_column, text_column)
    return filter_selected_docs(
        docs, groups.where("doc_id <=> component_id"), id_column, text_column
    )
