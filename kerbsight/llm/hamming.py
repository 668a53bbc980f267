"""SimHash fingerprinting and near-duplicate search by Hamming distance.

Each bit mask defines one LSH table, in which fingerprints with the same masked bits share a bucket. The masks
guarantee that two fingerprints within the radius collide in at least one table.

Items may also have several ``fingerprints``, one per seed. Each seed has its own tables, numbered consecutively
across seeds.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import combinations, count, groupby, islice, pairwise, permutations
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbsight.execution import lookup
from kerbsight.llm.batches import (
    Batches,
    mix64,
    offsets,
    pack_binary,
    expand_ranges,
    unpack_texts,
    rebatch_by_key,
)
from kerbsight.llm.corpus import NO_DICTIONARY_OPTIONS, materialize
from kerbsight.operators.graphs import connected_components, find_roots

SimilarityPredicate = Callable[[str, str], bool]

CELL_ROWS = 4096

# Target entries per shard of a shuffle group, and the number of Arrow batches packed together before the shuffle.
_SHARD_ROWS = 1 << 17
_BATCHES_PER_PACK = 12

# Limits disk usage per shuffle: each shuffle group (route) writes a 16-byte copy of every item.
_ROUTES_PER_SHUFFLE = 20

# Fingerprint pairs compared per batch, small enough to fit in the CPU cache.
_PAIR_BATCH_SIZE = 1 << 14

# Odd multipliers for multiplicative hashing; the upper bits of the product are well mixed.
_SHARD_FACTOR = np.uint64(0xBF58476D1CE4E5B9)
_BUCKET_FACTOR = np.uint64(0x94D049BB133111EB)

# Signed vote weights that decay with the cube of their rank. Integer values keep sums reproducible across machines.
_VOTE_WEIGHTS = np.outer([1.0, -1.0], 2048**3 // np.arange(1, 2049) ** 3).ravel()


def compute_simhashes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return an int64 SimHash (bitwise majority vote) for each segment of feature hashes between consecutive bounds."""
    # Pack eight one-byte counters into each word, and split every 255 features so that none overflows.
    split_points = np.union1d(bounds, np.arange(0, len(hashes), 255))
    counts = np.zeros((len(split_points), 8, 8), np.int32)
    for bit in range(8 if len(hashes) else 0):
        set_bits = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        counts[1:, :, bit] = (
            np.add.reduceat(set_bits, split_points[:-1]).view(np.uint8).reshape(-1, 8)
        )
    totals = np.diff(
        counts.reshape(-1, 64).cumsum(0, np.int32)[
            np.searchsorted(split_points, bounds)
        ],
        axis=0,
    )
    return (
        np.packbits(totals > np.diff(bounds)[:, None] // 2, axis=1, bitorder="little")
        .view(np.int64)
        .ravel()
    )


def compute_weighted_simhashes(
    hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    tie_breakers: np.ndarray,
    seeds: int,
) -> np.ndarray:
    """Compute SimHashes using sparse, heavy-tailed projections (Li, Samorodnitsky and Hopcroft, 2013).

    With equal weights, as in :func:`compute_simhashes`, the number of bits an edit flips grows with the square root of
    the fraction of features changed; here it grows only linearly. The result has one row per segment of hashes, given
    by ``starts`` and ``ends``, and one column per seed. Segments must be ordered and non-empty.

    For the first seed, each feature votes on one bit in each quarter of the fingerprint; sixteen bits of its hash
    select that bit and the vote's weight. Bits whose votes sum to zero are taken from ``tie_breakers``. For the other
    seeds, each feature casts a single vote, which keeps extra seeds cheap, and tied bits are derived from the minimum
    feature hash, which a near-duplicate is likely to share.
    """
    num_segments, hashes, bounds = (
        len(starts),
        hashes[: ends[-1]],
        np.column_stack([starts, ends]).ravel(),
    )
    # Hashes between segments are assigned to a trailing dummy segment, which is discarded.
    segment_ids = np.column_stack(
        [np.full(num_segments, num_segments), np.arange(num_segments)]
    ).ravel()
    bin_offsets = np.repeat(
        segment_ids.astype(np.uint32) * 64, np.diff(bounds, prepend=0)
    )
    # Reuse the same buffers in every pass, 32-bit where possible, so that they stay in the CPU cache.
    votes = np.empty_like(bin_offsets)
    ranks = np.empty_like(bin_offsets)
    scratch = np.empty_like(hashes)
    indices = scratch.view(np.int64)
    weights = np.empty(len(hashes))

    def sum_votes(values: np.ndarray, shift: int, bits: int) -> np.ndarray:
        votes[:] = np.right_shift(values, shift, out=scratch)
        indices[:] = np.bitwise_and(
            np.right_shift(votes, bits, out=ranks), 4095, out=ranks
        )
        _VOTE_WEIGHTS.take(indices, out=weights, mode="wrap")
        indices[:] = np.add(
            np.bitwise_and(votes, (1 << bits) - 1, out=votes), bin_offsets, out=votes
        )
        return np.bincount(indices, weights, num_segments * 64)[
            : num_segments * 64
        ].reshape(num_segments, 64)[:, : 1 << bits]

    min_hashes = np.zeros((seeds, num_segments), np.uint64)
    is_tied, is_positive = np.empty((2, seeds, num_segments, 64), bool)
    sums = np.hstack([sum_votes(hashes, shift, 4) for shift in range(0, 64, 16)])
    for seed, factor in enumerate(
        mix64(np.arange(seeds, dtype=np.uint64)) | np.uint64(1)
    ):
        if seed:
            min_hashes[seed] = np.minimum.reduceat(
                np.multiply(hashes, factor, out=scratch), bounds[:-1]
            )[::2]
            sums = sum_votes(scratch, 24, 6)
        np.equal(sums, 0, out=is_tied[seed])
        np.greater(sums, 0, out=is_positive[seed])
    fingerprints = mix64(min_hashes).view(np.int64)
    fingerprints[0] = tie_breakers
    fingerprints &= (
        np.packbits(is_tied, bitorder="little")
        .view(np.int64)
        .reshape(seeds, num_segments)
    )
    fingerprints |= (
        np.packbits(is_positive, bitorder="little")
        .view(np.int64)
        .reshape(seeds, num_segments)
    )
    return fingerprints.T


def _bits_to_mask(bits: Sequence[int]) -> int:
    return int(np.uint64(sum(1 << bit for bit in bits)).view(np.int64))


def covering_masks(radius: int) -> list[int]:
    """Return the 2^(radius + 1) - 1 masks of covering LSH (Pagh, 2016), each with over half of its bits set.

    Every bit position is assigned a non-zero vector of radius + 1 bits, and a vector's mask selects the positions
    whose dot product with it is odd. Any ``radius`` positions are all orthogonal to some vector, whose mask therefore
    excludes them.
    """
    vectors = range(1, 2 << radius)
    return [
        _bits_to_mask(
            [
                bit
                for bit in range(64)
                if (vectors[bit % len(vectors)] & v).bit_count() % 2
            ]
        )
        for v in vectors
    ]


def pigeonhole_masks(radius: int, blocks: int) -> list[int]:
    """Return a mask for each combination of ``blocks - radius`` blocks, since at most ``radius`` blocks can differ."""
    if not radius < blocks <= 64:
        raise ValueError(
            "There must be more blocks than differing bits, and 64 at most."
        )
    block_sets = combinations(range(blocks), blocks - radius)
    return [
        _bits_to_mask([bit for bit in range(64) if bit * blocks // 64 in block_set])
        for block_set in block_sets
    ]


def _find_root(parent: memoryview, node: int) -> int:
    while parent[node] != node:
        parent[node] = parent[parent[node]]
        node = parent[node]
    return node


def _is_first_collision(
    diff_bits: np.ndarray, tables: np.ndarray, masks: list[int]
) -> np.ndarray:
    """Given each pair's XORed fingerprints, return whether it has no collision in a table before the given one."""
    is_first = np.ones(len(diff_bits), bool)
    for table, mask in enumerate(masks[: tables.max(initial=0)]):
        is_first &= (tables <= table) | (diff_bits & mask != 0)
    return is_first


def _filter_new_seed_pairs(
    candidates: np.ndarray,
    step: int,
    fingerprints: np.ndarray,
    tables: np.ndarray,
    masks: list[int],
    radius: int,
) -> np.ndarray:
    """Keep the rows that no earlier seed pairs with ``row + step``. ``fingerprints`` has one column per seed."""
    diff_bits = fingerprints.take(candidates, axis=0) ^ fingerprints.take(
        candidates + step, axis=0
    )
    is_earlier_seed = np.arange(fingerprints.shape[1]) < tables[
        candidates, None
    ] // len(masks)
    pairs, seeds = np.nonzero(
        is_earlier_seed & (np.bitwise_count(diff_bits.view(np.uint64)) <= radius)
    )
    no_collision = (diff_bits[pairs, seeds] & np.array(masks)[:, None]).all(axis=0)
    return np.delete(candidates, pairs[~no_collision])


def _filter_unconnected_rows(
    rows: np.ndarray,
    step: int,
    parent: np.ndarray,
    group_idx: np.ndarray,
    cell_end: np.ndarray,
) -> np.ndarray:
    """Keep the rows whose cell contains a row from another component at least ``step`` positions later."""
    while (parent[parent] != parent).any():
        parent[:] = parent[parent]
    roots = parent[group_idx]
    run_ends = np.flatnonzero(np.diff(roots, append=-1)) + 1
    run_end = run_ends[np.searchsorted(run_ends, rows + step, "right")]
    return rows[(roots[rows] != roots[rows + step]) | (run_end < cell_end[rows])]


def _find_spanning_edges(
    batches: Batches, masks: list[int], radius: int, similar: SimilarityPredicate | None
) -> Batches:
    """Compare the rows of each cell, adjacent rows first, and yield only the edges that merge two components.

    Rows in the same ``group`` are already connected, so edges refer to groups. A node is not compared with its
    ``partner`` again.
    """
    for batch in rebatch_by_key(batches, "cell"):
        cells, fingerprints, tables = (
            batch[name].to_numpy() for name in ("cell", "fingerprint", "table")
        )
        groups, group_idx = np.unique(batch["group"].to_numpy(), return_inverse=True)
        texts = batch["text"] if similar else None
        is_multi_seed = "fingerprints" in batch.schema.names
        all_fingerprints = (
            batch["fingerprints"].flatten().to_numpy().reshape(len(batch), -1)
            if is_multi_seed
            else None
        )
        nodes, partners = (
            batch[name].to_numpy() if is_multi_seed else None
            for name in ("node", "partner")
        )
        parent, merged_roots, rows = np.arange(len(groups)), [], np.arange(len(cells))
        cell_end = np.searchsorted(cells, cells, "right")
        for step in count(1):
            rows = rows[cell_end[rows] > rows + step]
            if similar and step.bit_count() == 1:
                rows = _filter_unconnected_rows(rows, step, parent, group_idx, cell_end)
            if not len(rows):
                break
            matches = rows[
                np.bitwise_count(
                    (fingerprints[rows] ^ fingerprints[rows + step]).view(np.uint64)
                )
                <= radius
            ]
            matches = matches[
                parent[group_idx[matches]] != parent[group_idx[matches + step]]
            ]
            if not len(matches):
                continue
            if is_multi_seed:
                matches = _filter_new_seed_pairs(
                    matches, step, all_fingerprints, tables, masks, radius
                )
                matches = matches[
                    (partners[matches] != nodes[matches + step])
                    & (partners[matches + step] != nodes[matches])
                ]
            if similar:
                matches = matches[
                    _is_first_collision(
                        fingerprints[matches] ^ fingerprints[matches + step],
                        tables[matches] % len(masks),
                        masks,
                    )
                ]
            for row, left, right in zip(
                matches.tolist(),
                group_idx[matches].tolist(),
                group_idx[matches + step].tolist(),
            ):
                low, high = sorted(
                    [_find_root(parent.data, left), _find_root(parent.data, right)]
                )
                if low != high and (
                    not similar
                    or similar(texts[row].as_py(), texts[row + step].as_py())
                ):
                    parent[high] = low
                    merged_roots.append(high)
        yield pa.record_batch(
            {
                "node": groups[merged_roots],
                "other": groups[[_find_root(parent.data, idx) for idx in merged_roots]],
            }
        )


def _tile_skewed_buckets(
    members: DataFrame, components: DataFrame, cell_rows: int
) -> DataFrame:
    """Split each skewed bucket into tiles (``part``) covering all pairs except those within its largest component.

    Members outside the largest component (``strays``) fill the bucket's first chunks. Every chunk is paired with each
    of those chunks.
    """
    members = members.join(components, "node", "left").withColumn(
        "group", F.coalesce("component", "node")
    )
    group_sizes = members.groupBy("bucket", "group").count().groupBy("bucket")
    chunk_layout = group_sizes.agg(
        F.expr("max(struct(count, group)).group AS largest"),
        F.expr(f"ceil(max(count) / {cell_rows}) AS settled"),
        F.expr(f"ceil((sum(count) - max(count)) / {cell_rows}) AS strays"),
    )
    return (
        members.join(materialize(chunk_layout.filter("strays > 0")), "bucket")
        .withColumn(
            "chunk",
            F.expr(
                "if(group = largest, strays + pmod(draw, settled), pmod(draw, strays))"
            ),
        )
        .withColumn(
            "partner",
            F.expr(
                "explode(sequence(0L, strays + if(group = largest, 0, settled) - 1))"
            ),
        )
        .withColumn(
            "part", F.expr("greatest(chunk, partner) * strays + least(chunk, partner)")
        )
    )


def _bucket_key(masks: list[int]) -> Column:
    return F.xxhash64(
        "table",
        F.col("fingerprint").bitwiseAND(
            F.get(F.lit(masks).cast("array<long>"), "table")
        ),
    )


def _estimate_skewed_buckets(entries: DataFrame, cell_rows: int) -> DataFrame:
    """Sample nodes to find each ``bucket`` with over ``cell_rows`` rows and the number of ``chunks`` it needs."""
    sample_modulus = max(cell_rows // 32, 1)
    sampled = entries.filter(F.pmod(F.xxhash64("node"), sample_modulus) == 0).groupBy(
        "bucket"
    )
    return lookup(
        sampled.agg(
            F.expr(f"ceil(count(*) * {sample_modulus} / {cell_rows}) AS chunks")
        ).filter("chunks > 1")
    )


def _add_bucket_edges(
    entries: DataFrame,
    payload_cols: list[str],
    bucket: Column,
    compare: Callable,
    cell_rows: int,
    *known_edges: DataFrame,
) -> DataFrame:
    """Union ``known_edges``, which connect each ``node`` to its ``group``, with the new edges found within buckets."""
    cell = F.xxhash64(bucket, "part")

    def find_edges(entries: DataFrame) -> DataFrame:
        # Skewed buckets are split differently in each table, so their pairs cannot be left to an earlier table.
        table = F.expr("if(part IS NULL, `table`, 0) AS `table`")
        partitioned = (
            entries.select("table", "part", *payload_cols)
            .repartition(cell)
            .select(cell.alias("cell"), table, *payload_cols)
        )
        ordered = partitioned.sortWithinPartitions("cell", "fingerprint")
        return materialize(ordered.mapInArrow(compare, "node long, other long"))

    entries = entries.withColumns(
        {"bucket": bucket, "draw": F.xxhash64("node", bucket)}
    )
    skewed_buckets = _estimate_skewed_buckets(entries, cell_rows)
    entries = entries.join(skewed_buckets, "bucket", "left")
    edges = reduce(
        DataFrame.union,
        known_edges,
        find_edges(entries.withColumn("part", F.pmod("draw", "chunks"))),
    )
    if skewed_buckets.isEmpty():
        return edges
    return edges.union(
        find_edges(
            _tile_skewed_buckets(
                entries.filter("chunks IS NOT NULL"),
                connected_components(edges),
                cell_rows,
            )
        )
    )


def find_near_edges(
    items: DataFrame,
    masks: list[int],
    radius: int,
    similar: SimilarityPredicate | None = None,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connectivity as all same-bucket pairs within ``radius`` bits.

    ``items`` must be materialized, with a unique ``node`` and a ``fingerprint``. If ``similar`` is given, it also needs
    a ``text`` column, and a pair counts only if its texts satisfy that predicate.

    A bucket with over ``cell_rows`` rows is first salted into chunks that are searched separately, which connects most
    of a large duplicate cluster. A second pass runs just the remaining comparisons that can affect connectivity.
    Bucket sizes are estimated from a sample of the nodes; the estimate affects partitioning but never the result.
    """
    payload_cols = ["group", "fingerprint", *(["text"] if similar else [])]
    compare = partial(_find_spanning_edges, masks=masks, radius=radius, similar=similar)
    entries = items.withColumns(
        {"group": F.col("node"), "table": F.explode(F.lit(list(range(len(masks)))))}
    )
    return _add_bucket_edges(
        entries, payload_cols, _bucket_key(masks), compare, cell_rows
    )


def _explode_seed_tables(
    items: DataFrame, tables: Column, masks: list[int]
) -> DataFrame:
    """Explode to one row per item and ``table``, with the ``fingerprint`` for that table's seed."""
    entries = items.withColumn("table", F.explode(tables))
    return entries.withColumn(
        "fingerprint", F.expr(f"fingerprints[`table` div {len(masks)}]")
    )


class _ShuffleGroup(NamedTuple):
    """Tables of one seed that can share a shuffle because their buckets nest within those of a ``common`` mask."""

    seed: int
    common: int
    tables: list[int]


def _plan_shuffle_groups(
    masks: list[int], seeds: int, shared: bool
) -> list[_ShuffleGroup]:
    """Return a shuffle group per table or, if ``shared``, per run of tables whose masks share their lowest set bit."""
    runs = groupby(
        range(len(masks)),
        lambda table: masks[table] & -masks[table] if shared else table,
    )
    groups = [list(tables) for _, tables in runs]
    return [
        _ShuffleGroup(
            seed,
            reduce(and_, [masks[table] for table in group]),
            [seed * len(masks) + table for table in group],
        )
        for seed in range(seeds)
        for group in groups
    ]


def _pack_shard_entries(
    batches: Batches, routes: list[_ShuffleGroup], shards_per_route: int
) -> Batches:
    """Pack each ``shard``'s entries into one binary value, since shuffle cost depends far more on rows than on bytes.

    ``fingerprints`` starts at the seed of the first shuffle group in ``routes``. Items are excluded from the shuffle
    groups of any skewed tables listed in their ``crowded`` column.
    """
    batches = filter(len, batches)
    while buffered := list(islice(batches, _BATCHES_PER_PACK)):
        batch = pa.concat_batches(buffered)
        fingerprints = (
            batch["fingerprints"].flatten().to_numpy().reshape(len(batch), -1)
        )
        for route_idx, route in enumerate(routes):
            if not route_idx or route.seed != routes[route_idx - 1].seed:
                seed_entries = np.column_stack(
                    [
                        batch["node"].to_numpy(),
                        fingerprints[:, route.seed - routes[0].seed],
                    ]
                )
            entries = seed_entries
            if "crowded" in batch.schema.names:
                row_indices = np.repeat(
                    np.arange(len(batch)),
                    batch["crowded"].value_lengths().fill_null(0).to_numpy(),
                )
                entries = np.delete(
                    entries,
                    row_indices[
                        batch["crowded"].flatten().to_numpy() == route.tables[0]
                    ],
                    axis=0,
                )
            hashes = (entries[:, 1] & route.common).view(
                np.uint64
            ) * _SHARD_FACTOR >> 32
            shards = (hashes * shards_per_route >> 32).astype(
                np.min_scalar_type(shards_per_route)
            )
            entries = entries.take(np.argsort(shards, kind="stable"), axis=0)
            sizes = np.bincount(shards)
            payloads = pack_binary(
                entries.view(np.uint8).ravel(),
                offsets(sizes[sizes > 0]) * 2 * entries.itemsize,
            )
            yield pa.record_batch(
                {
                    "shard": route_idx * shards_per_route + np.flatnonzero(sizes),
                    "parcel": payloads,
                }
            )


def _iter_bucket_pairs(
    nodes: np.ndarray, bucket_ends: np.ndarray, is_skewed: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs of row indices within each bucket, in batches of bounded size.

    Rows in a skewed bucket are paired only with that bucket's minimum node.
    """
    sizes = np.diff(bucket_ends, prepend=0)
    rows = np.arange(len(nodes))
    for bucket in np.flatnonzero(is_skewed[bucket_ends - 1]):
        members = rows[bucket_ends[bucket] - sizes[bucket] : bucket_ends[bucket]]
        yield members, np.full(len(members), members[nodes[members].argmin()])
    pair_counts = np.where(is_skewed, 0, np.repeat(bucket_ends, sizes) - rows - 1)
    for start, end in pairwise(
        [
            *np.flatnonzero(
                np.diff(pair_counts.cumsum() // _PAIR_BATCH_SIZE, prepend=-1)
            ),
            len(rows),
        ]
    ):
        left, right = expand_ranges(rows[start:end] + 1, pair_counts[start:end])
        yield left + start, right


def _find_nodes_with_neighbours(
    nodes: np.ndarray,
    fingerprints: np.ndarray,
    masks: list[int],
    table: int,
    radius: int,
    cell_rows: int,
) -> pa.RecordBatch:
    """Return each ``node`` with a neighbour within the radius whose first collision for this seed is in ``table``.

    ``company`` is a hash of the node's neighbours, and ``partner`` is the minimum of the node and its neighbours.
    In a bucket with over ``cell_rows`` rows, all members are returned with ``company`` set to the table number, and
    they are compared only with the bucket's minimum node.
    """
    *earlier_masks, mask = masks[: table % len(masks) + 1]
    # Sorting bucket hashes with the row index packed into the low bits is several times faster than an argsort.
    index_bits = len(fingerprints).bit_length()
    keys = (fingerprints & mask).view(np.uint64)
    keys *= _BUCKET_FACTOR
    keys &= ~np.uint64(0) << index_bits
    keys |= np.arange(len(fingerprints), dtype=np.uint64)
    keys.sort()
    has_next = np.append((keys[1:] ^ keys[:-1]) < 1 << index_bits, False)
    colliding_rows = np.flatnonzero(has_next | np.roll(has_next, 1))
    keys = keys[colliding_rows].view(np.int64)
    has_next = has_next[colliding_rows]
    indices = keys & (1 << index_bits) - 1
    buckets = keys >> index_bits

    is_skewed = np.isin(
        buckets, buckets[cell_rows:][buckets[cell_rows:] == buckets[:-cell_rows]]
    )
    nodes = nodes[indices]
    fingerprints = fingerprints[indices]
    earlier_mask_array = np.array(earlier_masks, np.int64)[:, None]
    node_hashes = mix64(nodes.view(np.uint64)).view(np.int64)
    neighbour_hashes = np.zeros_like(nodes)
    partners = nodes.copy()
    is_candidate = is_skewed.copy()
    for left, right in _iter_bucket_pairs(
        nodes, np.flatnonzero(~has_next) + 1, is_skewed
    ):
        diff_bits = fingerprints[left] ^ fingerprints[right]
        matches = np.flatnonzero(np.bitwise_count(diff_bits.view(np.uint64)) <= radius)
        matches = matches[
            (diff_bits[matches] & mask == 0)
            & (diff_bits[matches] & earlier_mask_array).all(axis=0)
        ]
        for src, dst in permutations([left[matches], right[matches]]):
            is_candidate[src] = True
            np.add.at(neighbour_hashes, src, node_hashes[dst])
            np.minimum.at(partners, src, nodes[dst])
    neighbour_hashes[is_skewed], tables = table, np.full(len(nodes), table, np.int32)
    columns = {
        "node": nodes,
        "table": tables,
        "company": neighbour_hashes,
        "partner": partners,
    }
    return pa.record_batch(
        {name: values[is_candidate] for name, values in columns.items()}
    )


def _find_candidate_entries(
    batches: Batches,
    routes: list[_ShuffleGroup],
    shards_per_route: int,
    masks: list[int],
    radius: int,
    cell_rows: int,
) -> Batches:
    for batch in rebatch_by_key(batches, "shard"):
        for shard, start, num_payloads in zip(
            *np.unique(batch["shard"], return_index=True, return_counts=True)
        ):
            nodes, fingerprints = (
                unpack_texts(batch["parcel"].slice(start, num_payloads))[0]
                .view(np.int64)
                .reshape(-1, 2)
                .T
            )
            fingerprints, tables = (
                fingerprints.copy(),
                routes[shard // shards_per_route].tables,
            )
            yield pa.concat_batches(
                [
                    _find_nodes_with_neighbours(
                        nodes, fingerprints, masks, t, radius, cell_rows
                    )
                    for t in tables
                ]
            )


def _build_bucket_entries(items: DataFrame, seeds: int, masks: list[int]) -> DataFrame:
    tables = F.expr(f"sequence(0, {seeds * len(masks) - 1})")
    return _explode_seed_tables(items, tables, masks).withColumn(
        "bucket", _bucket_key(masks * seeds)
    )


def _find_skewed_candidates(
    entries: DataFrame, radius: int, cell_rows: int
) -> DataFrame:
    """Compute the output of :func:`_find_nodes_with_neighbours` for skewed buckets without co-locating their rows."""
    members = entries.join(
        _estimate_skewed_buckets(entries, cell_rows), "bucket", "semi"
    )
    members = materialize(members.select("bucket", "node", "table", "fingerprint"))
    min_nodes = members.groupBy("bucket").agg(
        F.expr("min(node) AS least"), F.expr("min_by(fingerprint, node) AS print")
    )
    partner_expr = (
        f"if(bit_count(fingerprint ^ print) <= {radius}, least, node) AS partner"
    )
    return members.join(lookup(min_nodes), "bucket").selectExpr(
        "node", "table", "bigint(`table`) AS company", partner_expr
    )


def find_candidate_tables(
    items: DataFrame,
    seeds: int,
    masks: list[int],
    radius: int,
    cell_rows: int = CELL_ROWS,
    shard_rows: int = _SHARD_ROWS,
) -> DataFrame:
    """Return each ``node`` that may have a neighbour within ``radius`` bits, and the ``tables`` to search for it.

    ``items`` must be materialized, with a unique ``node`` and ``fingerprints``. Seeds are processed a few at a time to
    limit the shuffle data on disk. All members of a skewed bucket become candidates without a search. A table is
    omitted if the node has the same neighbours in an earlier one, since a pair is verified at its first collision.

    A node's ``partner`` is the smaller neighbour that is most often the minimum of its neighbour sets, or the node
    itself if there is none.

    Tables share shuffle groups unless sampling shows that over ``shard_rows`` items would get the same shuffle key. In
    that case each table gets its own group, and skewed buckets are filtered out before the shuffle.
    """
    shards_per_route = items.count() // shard_rows + 1
    items = items.select("node", "fingerprints")
    candidate_dfs = []
    common_masks = [
        route.common for route in _plan_shuffle_groups(masks, 1, shared=True)
    ]
    shared = _estimate_skewed_buckets(
        _build_bucket_entries(items, seeds, common_masks), shard_rows
    ).isEmpty()
    if not shared:
        skewed_candidates = _find_skewed_candidates(
            _build_bucket_entries(items, seeds, masks), radius, cell_rows
        )
        candidate_dfs.append(skewed_candidates)
        skewed_tables = skewed_candidates.groupBy("node").agg(
            F.collect_list("table").alias("crowded")
        )
        items = items.join(lookup(skewed_tables), "node", "left")
    all_routes = _plan_shuffle_groups(masks, seeds, shared)
    for start in range(0, len(all_routes), _ROUTES_PER_SHUFFLE):
        routes = all_routes[start : start + _ROUTES_PER_SHUFFLE]
        fingerprint_slice = F.slice(
            "fingerprints", routes[0].seed + 1, routes[-1].seed - routes[0].seed + 1
        )
        shard_kwargs = {"routes": routes, "shards_per_route": shards_per_route}
        search = partial(
            _find_candidate_entries,
            **shard_kwargs,
            masks=masks,
            radius=radius,
            cell_rows=cell_rows,
        )
        candidates = (
            items.withColumn("fingerprints", fingerprint_slice)
            .mapInArrow(
                partial(_pack_shard_entries, **shard_kwargs),
                "shard long, parcel binary",
            )
            .repartition("shard")
            .sortWithinPartitions("shard")
            .mapInArrow(search, "node long, table int, company long, partner long")
        )
        candidate_dfs.append(materialize(candidates, NO_DICTIONARY_OPTIONS))
    collisions = reduce(DataFrame.union, candidate_dfs).repartition("node")
    first_collisions = collisions.groupBy("node", "company").agg(
        F.min("table").alias("table"), F.min("partner").alias("partner")
    )
    tables_by_node = first_collisions.groupBy("node").agg(
        F.collect_list("table").alias("tables"),
        F.expr("collect_list(nullif(partner, node)) AS lesser"),
    )
    ranking_expr = "transform(array_distinct(lesser), one -> struct(size(array_remove(lesser, one)) AS rest, one AS partner))"
    return tables_by_node.selectExpr(
        "node",
        "tables",
        f"coalesce(array_min({ranking_expr}).partner, node) AS partner",
    )


def _filter_similar_partners(batches: Batches, similar: SimilarityPredicate) -> Batches:
    for batch in batches:
        is_similar = list(
            map(similar, batch["text"].to_pylist(), batch["parent_text"].to_pylist())
        )
        yield batch.select(["node", "parent"]).filter(pa.array(is_similar, pa.bool_()))


def _build_partner_edges(items: DataFrame, similar: SimilarityPredicate) -> DataFrame:
    """Return at most one edge per node, to the root reached by following partners while their texts are similar."""
    children = items.filter("partner < node").selectExpr(
        "node", "partner AS parent", "text"
    )
    pairs = children.join(
        items.selectExpr("node AS parent", "text AS parent_text"), "parent"
    )
    verified_pairs = materialize(
        pairs.mapInArrow(
            partial(_filter_similar_partners, similar=similar), "node long, parent long"
        )
    )
    return find_roots(verified_pairs).selectExpr("node", "root AS other")


def _find_unresolved_tables(
    items: DataFrame, known_edges: DataFrame, bucket: Column, masks: list[int]
) -> DataFrame:
    """Return each ``node`` that shares a bucket with another group, with its ``group`` and the affected ``tables``."""
    nodes = items.select("node", "fingerprints", "tables").join(
        lookup(known_edges), "node", "left"
    )
    entries = _explode_seed_tables(nodes, F.col("tables"), masks)
    entries = entries.select(
        "node",
        "table",
        F.coalesce("other", "node").alias("group"),
        bucket.alias("bucket"),
    )
    multi_group_buckets = (
        entries.groupBy("bucket")
        .agg(F.expr("min(group) < max(group) AS divided"))
        .filter("divided")
    )
    members = entries.join(
        lookup(multi_group_buckets.select("bucket")), "bucket", "semi"
    )
    return members.groupBy("node", "group").agg(F.collect_list("table").alias("tables"))


def find_multi_seed_edges(
    items: DataFrame,
    seeds: int,
    masks: list[int],
    radius: int,
    similar: SimilarityPredicate,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return edges like :func:`find_near_edges`, covering the pairs from all seeds.

    ``items`` must have ``node``, ``text``, ``fingerprints`` and the columns from :func:`find_candidate_tables`.

    A cluster of near-duplicates collides in every table, so each table would verify and link all its members again.
    To avoid this, each node is first compared with its partner, which connects most of a cluster with one edge per
    member. Texts are then shuffled only to buckets that still contain several groups, where every pair that can
    affect connectivity is compared.
    """
    bucket = _bucket_key(masks * seeds)
    known_edges = _build_partner_edges(items, similar)
    unresolved = items.drop("tables").join(
        lookup(_find_unresolved_tables(items, known_edges, bucket, masks)), "node"
    )
    entries = _explode_seed_tables(
        materialize(unresolved, NO_DICTIONARY_OPTIONS), F.col("tables"), masks
    )
    payload_cols = ["node", "partner", "group", "fingerprint", "fingerprints", "text"]
    compare = partial(_find_spanning_edges, masks=masks, radius=radius, similar=similar)
    return _add_bucket_edges(
        entries, payload_cols, bucket, compare, cell_rows, known_edges
    )
