"""Distributed part of gradient boosting: binned training rows, residuals and histogram aggregation.

Training makes thousands of small passes over the same row blocks, and query planning would take longer than each
pass itself. The blocks are therefore held in an RDD, as in MLlib.
"""

import copy
import math
import operator
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import xxhash64

from starcast.functions.hashing import splitmix64
from starcast.functions.matrices import as_array, to_matrix
from starcast.models.binning import Binning
from starcast.models.tree_nodes import ArrayTree
from starcast.sources.scratch import get_scratch_dir
from starcast.workers import settle_worker, ship_package

# Cached residuals are refreshed after this many trees. In between, pending trees are subtracted on every pass.
TREES_PER_UPDATE = 8
UPDATES_PER_CHECKPOINT = 10

# Approximate number of tasks whose histograms are merged by each reducer in treeReduce.
FAN_IN = 16

BATCHES_PER_BLOCK = 5

# Features share a scan of the rows as long as their joint histogram has at most this many cells (16-bit indices).
MAX_JOINT_CELLS = 2**14


class HistogramRequest(NamedTuple):
    """A request for histograms of the given ``leaves`` and ``features``, over the rows sampled with ``seed``."""

    tree: ArrayTree
    leaves: Sequence[int]
    features: np.ndarray
    row_share: float
    seed: int


class _Block(NamedTuple):
    """Sampling hashes, feature bins and residuals for a block of thousands of rows.

    Rows are the last axis of each array, so each feature's bins are contiguous.
    """

    lots: np.ndarray
    bins: np.ndarray
    residuals: np.ndarray


@dataclass(frozen=True)
class _Sums:
    """Histogram sums, one array per request. Compressed on serialization because deep levels are sparse."""

    arrays: list[np.ndarray]

    def __add__(self, other: "_Sums") -> "_Sums":
        return _Sums(list(map(operator.add, self.arrays, other.arrays)))

    def __reduce__(self) -> tuple:
        return _decompress, (
            [
                (pa.compress(cells, "lz4", asbytes=True), cells.nbytes)
                for cells in self.arrays
            ],
        )


def _decompress(packed: list[tuple[bytes, int]]) -> _Sums:
    return _Sums(
        [
            np.frombuffer(pa.decompress(compressed, size, "lz4"), np.int64)
            for compressed, size in packed
        ]
    )


class Residuals:
    """Each row's rating residual under the current ensemble, stored with its binned features.

    Rows are sampled by content hash and residuals are summed as integers, so histograms do not depend on
    partitioning, batching or retries. The rows are both cached and checkpointed to shared storage, so losing an
    executor only requires rereading the checkpoint.
    """

    def __init__(self, rows: DataFrame, binning: Binning):
        ship_package(rows.sparkSession)
        get_scratch_dir(rows.sparkSession)
        self.binning = binning
        row_hash = xxhash64(*(name for name in rows.columns if name != "line_no"))
        features_df = rows.select(
            row_hash.alias("lot"), "stars", as_array(binning.cuts)
        )
        packed_df = features_df.mapInArrow(
            partial(_pack, binning), "lots binary, bins binary, residuals binary"
        )
        self._blocks = _persist_blocks(
            packed_df.rdd.map(partial(_unpack, _get_bin_dtype(binning))), durably=True
        )
        self._pending: list[ArrayTree] = []
        self._updates = 0
        self._borrowed: RDD | None = None

    def fork(self) -> "Residuals":
        """Return an independently updatable copy that shares the cached blocks. Close it before its parent."""
        forked = copy.copy(self)
        forked._pending, forked._borrowed = list(self._pending), self._blocks
        return forked

    def close(self) -> None:
        """Unpersist the cached blocks, unless they are owned by the parent this instance was forked from."""
        if self._blocks is not self._borrowed:
            self._blocks.unpersist()

    def subtract(self, tree: ArrayTree) -> None:
        """Lazily subtract a tree's predictions from the residuals. Its thresholds must be bin indices."""
        self._pending.append(tree)

    def histograms(self, requests: Sequence[HistogramRequest]) -> list[np.ndarray]:
        """Compute all requested histograms in one pass. Axes: quantized residual sum or row count; leaf; feature bin.

        Each task emits one array per request regardless of its row count, and the arrays are merged with treeReduce.
        """
        if len(self._pending) >= TREES_PER_UPDATE:
            self._updates += 1
            is_checkpoint_due = self._updates % UPDATES_PER_CHECKPOINT == 0
            updated = _persist_blocks(
                self._blocks.map(partial(_update_residuals, self._pending)),
                durably=is_checkpoint_due,
            )
            self.close()
            self._blocks, self._pending = updated, []

        aggregate = partial(
            _aggregate_histograms,
            requests,
            self._pending,
            self.binning.bin_counts,
            self.binning.unit,
        )
        reduce_depth = max(
            1, math.ceil(math.log(self._blocks.getNumPartitions(), FAN_IN))
        )
        sums = self._blocks.mapPartitions(aggregate).treeReduce(
            operator.add, reduce_depth
        )
        return [
            cells.reshape(2, len(request.leaves), -1)
            for cells, request in zip(sums.arrays, requests)
        ]


def _persist_blocks(blocks: RDD, durably: bool) -> RDD:
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    if durably:
        blocks.checkpoint()
    blocks.count()
    return blocks


def _get_bin_dtype(binning: Binning) -> np.dtype:
    return np.min_scalar_type(binning.bin_counts.max() - 1)


def _pack(
    binning: Binning, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def bin_batch(batch: pa.RecordBatch) -> _Block:
        values = to_matrix(batch["values"], len(binning.cuts)).T
        bins = [
            edges.searchsorted(x, "right").astype(bin_type)
            for edges, x in zip(binning.cuts.values(), values)
        ]
        return _Block(
            batch["lot"].to_numpy().copy(),
            np.array(bins),
            batch["stars"].to_numpy() - binning.mean_stars,
        )

    bin_type = _get_bin_dtype(binning)
    binned_batches = map(bin_batch, filter(len, batches))
    while group := list(islice(binned_batches, BATCHES_PER_BLOCK)):
        block = _Block(*(np.concatenate(arrays, axis=-1) for arrays in zip(*group)))
        yield pa.record_batch(
            {name: [array.tobytes()] for name, array in block._asdict().items()}
        )


def _unpack(bin_type: np.dtype, packed: Row) -> _Block:
    hashes = np.frombuffer(packed.lots, np.uint64)
    return _Block(
        hashes,
        np.frombuffer(packed.bins, bin_type).reshape(-1, len(hashes)),
        np.frombuffer(packed.residuals),
    )


def _update_residuals(trees: Sequence[ArrayTree], block: _Block) -> _Block:
    return block._replace(
        residuals=_compute_residuals(trees, block, np.arange(len(block.lots)))
    )


def _compute_residuals(
    trees: Sequence[ArrayTree], block: _Block, rows: np.ndarray
) -> np.ndarray:
    """Subtract predictions one tree at a time, so residuals are bit-identical regardless of cache refresh timing."""
    residuals = block.residuals.take(rows)
    for tree in trees:
        residuals -= tree.value.take(tree.leaves_of_bins(block.bins, rows))
    return residuals


def _aggregate_histograms(
    requests: Sequence[HistogramRequest],
    pending: list[ArrayTree],
    bin_counts: np.ndarray,
    unit: float,
    blocks: Iterable[_Block],
) -> Iterator[_Sums]:
    settle_worker()
    histograms = [_Histograms(request, bin_counts) for request in requests]
    for block in blocks:
        for request, histogram in zip(requests, histograms):
            slot_by_node = np.full(len(request.tree.left), -1)
            slot_by_node[list(request.leaves)] = np.arange(len(request.leaves))
            leaf_slots = slot_by_node.take(
                request.tree.leaves_of_bins(block.bins, np.arange(len(block.lots)))
            )
            row_indices = np.flatnonzero(leaf_slots >= 0)
            hashes = splitmix64(
                block.lots.take(row_indices) ^ np.uint64(request.seed)
            ) >> np.uint64(11)
            row_indices = row_indices[hashes < request.row_share * 2**53]
            histogram.add(
                block.bins,
                row_indices,
                leaf_slots.take(row_indices),
                np.rint(_compute_residuals(pending, block, row_indices) / unit),
            )
    yield _Sums([histogram.by_feature() for histogram in histograms])


class _Histograms:
    """One task's partial histograms for a request. Features are grouped into joint histograms to reduce scans."""

    def __init__(self, request: HistogramRequest, bin_counts: np.ndarray):
        self.leaves, self.groups = len(request.leaves), []
        for feature, num_bins in zip(
            request.features, bin_counts[request.features].tolist()
        ):
            if (
                not self.groups
                or self.leaves * math.prod(self.groups[-1].values()) * num_bins
                > MAX_JOINT_CELLS
            ):
                self.groups.append({})
            self.groups[-1][feature] = num_bins
        self.cells = [
            np.zeros(self.leaves * math.prod(group.values()), complex)
            for group in self.groups
        ]

    def add(
        self,
        bins: np.ndarray,
        rows: np.ndarray,
        leaf_slots: np.ndarray,
        quantized_residuals: np.ndarray,
    ) -> None:
        # Accumulate residuals in the real part and row counts in the imaginary part, so one scan computes both.
        weights = quantized_residuals + 1j
        for group, cells in zip(self.groups, self.cells):
            first_feature, *other_features = group
            joint_bins = bins[first_feature]
            for feature in other_features:
                joint_bins = (
                    np.multiply(joint_bins, group[feature], dtype=np.uint16)
                    + bins[feature]
                )
            np.add.at(
                cells,
                leaf_slots * (len(cells) // self.leaves) + joint_bins.take(rows),
                weights,
            )

    def by_feature(self) -> np.ndarray:
        marginals = []
        for group, cells in zip(self.groups, self.cells):
            for num_bins in group.values():
                cells = cells.reshape(self.leaves, num_bins, -1)
                marginals.append(cells.sum(axis=2))
                cells = cells.sum(axis=1)
        totals = np.hstack(marginals).ravel()
        return np.concatenate(
            [totals.real, totals.imag], dtype=np.int64, casting="unsafe"
        )
