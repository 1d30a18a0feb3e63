"""Gradient boosting for large tables, by MLlib's rules but with much less work per tree.

Spark keeps the rows in blocks, with one byte per feature. Each tree level is one pass, in which every task sums
the histograms of its block and Spark adds them up. Only the smaller child of a split is summed: the other one is
the difference to their parent. Residuals lie on a binary grid on which those sums are exact, and samples are drawn
by the rows' content, so the trees do not depend on how the rows are ordered or partitioned.

Copying a block from the JVM takes longer than summing it. So where the shared folder is mounted, the blocks are files
there, which tasks map into memory. Elsewhere they are checkpointed and cached. Both give the same trees.
"""

import heapq
import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, PredictionModel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricehorizon.columns import TARGET_RETURN
from pricehorizon.models.block_files import (
    ScratchFolder,
    is_mounted,
    mmap_array,
    save_array,
)
from pricehorizon.models.passes import Passes, prepare_worker
from pricehorizon.operators.splits import Period
from pricehorizon.runtime import run_concurrently, create_small_dataframe, new_work_dir

# After its first tree, MLlib fits the gradient of the squared error, which is twice the residual.
GRADIENT_SCALE = 2

# As in MLlib, the edges of the bins come from about this many rows. All rows are binned and learned from.
EDGE_SAMPLE_ROWS = 10_000
_TREES_PER_CHECKPOINT = 25
# More histograms than this are added up in two steps.
_FAN_IN = 1024

_BLOCK_PARTS = ("bins", "residuals", "hashes", "fits")

_NODE_SCHEMA = (
    "treeID int, id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, "
    "gain double, leftChild int, rightChild int, "
    "split struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>"
)


@dataclass
class _Node:
    """The count and the sum of a node's residuals.

    Its ``split`` is a feature, the last bin that goes left, and the left child's number; the right one is the next.
    """

    count: float
    total: float
    gain: float = -1.0
    split: tuple[int, int, int] | None = None


@dataclass(frozen=True)
class Growth:
    """How one tree grows. ``feature_share`` of the features are offered to each split."""

    bins: int
    depth: int
    feature_share: float
    min_leaf_rows: int


@dataclass(frozen=True)
class _Boosting:
    """A booster's settings in a form that can be sent to a task, with the two figures it needs of its rows."""

    growth: Growth
    trees: int
    step_size: float
    row_share: float
    tolerance: float
    seed: int
    grid: float
    validation_rows: int


@dataclass(frozen=True)
class _BlockFiles:
    """The ``numbers`` of the blocks in a ``folder``, and the ``passes`` that all fits on their table share."""

    folder: ScratchFolder
    numbers: Sequence[int]
    passes: Passes


@dataclass(frozen=True)
class BinnedRows:
    """Stored ``blocks`` from which any number of fits can start, with their bins' edges and their labels' grid."""

    blocks: RDD
    edges: Sequence[np.ndarray]
    grid: float
    validation_rows: int
    files: _BlockFiles | None = None


def bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Thresholds halfway between neighbouring values that make at most so many ``bins`` of about equal size."""
    distinct, counts = np.unique(values, return_counts=True)
    middles = (distinct[:-1] + distinct[1:]) / 2
    if len(middles) < bins:
        return middles
    running = counts.cumsum().tolist()
    stride = len(values) / bins
    chosen = []
    for place in range(len(middles)):
        target = stride * (len(chosen) + 1)
        if abs(running[place] - target) < abs(running[place + 1] - target):
            chosen.append(place)
    return middles[chosen]


def _select_examples(period: Period, features: Sequence[str], fits: bool) -> DataFrame:
    values = [
        f"double(coalesce(`{name}`, 0D)) AS f{place}"
        for place, name in enumerate(features)
    ]
    rows = period.rows.selectExpr(*values, f"double({TARGET_RETURN}) AS label")
    return rows.selectExpr("*", "xxhash64(*) AS content", f"{fits} AS fits")


def _sample_for_bin_edges(examples: DataFrame, size: int) -> pa.Table:
    """About ``EDGE_ROWS`` of the examples. Copies are drawn all or none, so they count once."""
    sample = (
        examples.where(F.pmod("content", F.lit(size)) < EDGE_SAMPLE_ROWS)
        .distinct()
        .toArrow()
    )
    if size > EDGE_SAMPLE_ROWS > 2 * len(sample):
        # The hashes alone tell which rows are drawn, so the others are never shuffled at full width.
        drawn = (
            examples.select("content")
            .distinct()
            .orderBy("content")
            .limit(EDGE_SAMPLE_ROWS)
        )
        [last] = drawn.agg(F.max("content")).first()
        return (
            examples.where(F.col("content") <= last)
            .distinct()
            .orderBy("content")
            .limit(EDGE_SAMPLE_ROWS)
            .toArrow()
        )
    return sample


def _blocks(
    examples: DataFrame, edges: Sequence[np.ndarray], grid: float, tasks: int
) -> RDD:
    """One block per task: the bins by feature, and each row's residual, hash and whether it is fitted.

    The fitted rows come first. Arrow's batches are dealt out whole, since a shuffle of single rows costs far more.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *values, labels, hashes, fits = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            bins = np.array(list(map(np.searchsorted, edges, values)), np.uint8)
            parts = bins, np.round(labels / grid) * grid, hashes, fits
            yield pa.record_batch(
                [[part.tobytes()] for part in parts], list(_BLOCK_PARTS)
            )

    def join(chunks: Iterator) -> Iterator[tuple]:
        if columns := list(zip(*chunks)):
            bins = np.hstack(
                [
                    np.frombuffer(part, np.uint8).reshape(len(edges), -1)
                    for part in columns[0]
                ]
            )
            kinds = np.float64, np.uint64, bool
            block = bins, *(
                np.frombuffer(b"".join(parts), kind)
                for parts, kind in zip(columns[1:], kinds)
            )
            order = np.argsort(~block[-1], kind="stable")
            yield tuple(part.take(order, axis=-1) for part in block)

    chunks = examples.mapInArrow(
        pack, "bins binary, residuals binary, hashes binary, fits binary"
    )
    return chunks.repartition(tasks).rdd.mapPartitions(join)


def _save_block(folder: str, number: int, blocks: Iterator[tuple]) -> Iterator[int]:
    for block in blocks:
        for name, part in zip(_BLOCK_PARTS, block):
            save_array(f"{folder}/{number}-{name}.npy", part)
        yield number


def _map_block(folder: str, number: int) -> tuple:
    return tuple(mmap_array(f"{folder}/{number}-{name}.npy") for name in _BLOCK_PARTS)


def _leaf_masks(
    bins: np.ndarray, splits: Sequence, included: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf's number, with a mask of the ``included`` rows that reach it."""
    waiting = [(0, included)]
    while waiting:
        number, mask = waiting.pop()
        if splits[number] is None:
            yield number, mask
        else:
            feature, last_bin, left = splits[number]
            goes_left = mask & (bins[feature] <= last_bin)
            waiting += [(left, goes_left), (left + 1, mask ^ goes_left)]


def uniform_draws(hashes: np.ndarray, salt: int) -> np.ndarray:
    """For each row a number below 2**64 that depends only on its hash and the ``salt``."""
    mixed = (hashes ^ np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)


def node_row_indices(
    bins: np.ndarray, splits: Sequence, included: np.ndarray, nodes: Sequence[int]
) -> list[np.ndarray]:
    """For each of the leaves ``nodes``, the positions of the ``included`` rows that reach it."""
    found = {
        number: np.flatnonzero(mask)
        for number, mask in _leaf_masks(bins, splits, included)
        if number in nodes
    }
    return [found[number] for number in nodes]


def build_histograms(
    bins: np.ndarray, residuals: np.ndarray, groups: Sequence[np.ndarray], width: int
) -> np.ndarray:
    """For each of the ``groups`` of rows, their counts and the sums of their residuals by feature and bin.

    Large groups are summed over two features at a time, and the margins of that table give both histograms.
    A row enters as one complex number, so that a single addition both counts it and sums its residual.
    """
    rows = np.concatenate(groups)
    sums = np.empty((len(groups), len(bins), width), complex)
    in_pairs = len(bins) > 1 and len(rows) > len(groups) * width**2
    span = width**2 if in_pairs else width
    ones = np.ones(width, complex)
    starts = np.arange(
        0, len(groups) * span, span, np.min_scalar_type(len(groups) * span)
    )
    offsets = starts.repeat(list(map(len, groups)))
    values = np.ones(len(rows), complex)
    values.imag, cells = residuals.take(rows), np.empty(len(rows), np.intp)
    all_in_order = len(rows) == bins.shape[1] and (rows[1:] > rows[:-1]).all()
    for feature in range(len(bins) - 1, -1, -2 if in_pairs else -1):
        column = (
            bins[feature] * np.uint16(width) + bins[feature - 1]
            if in_pairs
            else bins[feature]
        )
        cells[:] = offsets + (
            column if all_in_order else column.take(rows, mode="wrap")
        )
        table = np.zeros((len(groups), width, span // width), complex)
        np.add.at(table.ravel(), cells, values)
        if in_pairs:
            sums[:, feature], sums[:, feature - 1] = table @ ones, ones @ table
        else:
            sums[:, feature] = table[:, :, 0]
    return np.stack([sums.real, sums.imag], axis=1)


def _histograms(
    rules: _Boosting, salt: int, splits: Sequence, nodes: Sequence[int], block: tuple
) -> tuple:
    """A block's counts and sums by node, feature and bin and, at the root, the squared error of its validation rows."""
    prepare_worker()
    bins, residuals, hashes, fits = block
    fitted = np.count_nonzero(fits)
    bins, included = bins[:, :fitted], fits[:fitted]
    if rules.row_share < 1:
        included = uniform_draws(hashes[:fitted], salt) < np.uint64(
            rules.row_share * 2**64
        )
    sums = build_histograms(
        bins,
        residuals,
        node_row_indices(bins, splits, included, nodes),
        rules.growth.bins,
    )
    return sums, np.square(residuals[fitted:]).sum() if len(splits) == 1 else 0.0


def _after_tree(splits: Sequence, steps: Sequence[float], block: tuple) -> tuple:
    prepare_worker()
    bins, residuals, hashes, fits = block
    residuals = residuals.copy()
    for number, mask in _leaf_masks(bins, splits, np.ones_like(fits)):
        residuals[np.flatnonzero(mask)] -= steps[number]
    return bins, residuals, hashes, fits


def _add(first: tuple, second: tuple) -> tuple:
    return first[0] + second[0], first[1] + second[1]


def _measure_mapped(
    measure: Callable,
    blocks: str,
    fit: str,
    trees: int,
    last_tree: tuple | None,
    number: int,
) -> tuple:
    """Measure a block with its residuals after so many ``trees``, of which the last may be still to subtract.

    The residuals from before that tree stay, so that a task which is run again finds the same input.
    """
    bins, residuals, hashes, fits = _map_block(blocks, number)
    outdated, earlier, current = (
        f"{fit}/{number}-{count}.npy" for count in (trees - 2, trees - 1, trees)
    )
    if last_tree:
        residuals = _after_tree(
            *last_tree,
            (bins, mmap_array(earlier) if trees > 1 else residuals, hashes, fits),
        )[1]
        save_array(current, residuals)
        Path(outdated).unlink(missing_ok=True)
    elif trees:
        residuals = mmap_array(current)
    return measure((bins, residuals, hashes, fits))


class _MappedBlocks:
    """A fit's residuals in files of its own. A tree is subtracted in the pass that begins the next."""

    def __init__(self, spark: SparkSession, files: _BlockFiles):
        self._files = files
        self._own = ScratchFolder(spark, "residuals")
        self._trees = 0
        self._last_tree = None

    def measure(
        self, rules: _Boosting, salt: int, splits: Sequence, nodes: Sequence[int]
    ) -> tuple:
        files = self._files
        measure = partial(_histograms, rules, salt, splits, nodes)
        state, self._last_tree = (
            files.folder.path,
            self._own.path,
            self._trees,
            self._last_tree,
        ), None
        steps = [
            partial(_measure_mapped, measure, *state, number)
            for number in files.numbers
        ]
        if (histograms := len(steps) * len(nodes)) <= _FAN_IN:
            return reduce(_add, files.passes.collect(steps, histograms))
        return files.passes.spread(steps, len(steps)).values().treeReduce(_add)

    def subtract(self, splits: Sequence, steps: Sequence[float]) -> None:
        self._trees, self._last_tree = self._trees + 1, (splits, steps)

    def release(self) -> None:
        self._own.remove()


class _ManyBlocks:
    """A fit's residuals in Spark's cache, where each measurement is one job."""

    def __init__(self, blocks: RDD):
        self._blocks = blocks
        self._held = []
        self._trees = 0
        self._tasks = blocks.getNumPartitions()

    def measure(
        self, rules: _Boosting, salt: int, splits: Sequence, nodes: Sequence[int]
    ) -> tuple:
        parts = self._blocks.map(partial(_histograms, rules, salt, splits, nodes))
        sums = (
            reduce(_add, parts.collect())
            if self._tasks * len(nodes) <= _FAN_IN
            else parts.treeReduce(_add)
        )
        self.release(keep=1)
        return sums

    def subtract(self, splits: Sequence, steps: Sequence[float]) -> None:
        self._blocks = self._blocks.map(partial(_after_tree, splits, steps)).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        self._held.append(self._blocks)
        self._trees += 1
        if self._trees % _TREES_PER_CHECKPOINT == 0:
            self._blocks.checkpoint()

    def release(self, keep: int = 0) -> None:
        while len(self._held) > keep:
            self._held.pop(0).unpersist()


class _OneBlock:
    """The residuals of a fit that fills no more than one block. Its task has no other sums to wait for."""

    def __init__(self, block: tuple):
        self._block = block

    def measure(
        self, rules: _Boosting, salt: int, splits: Sequence, nodes: Sequence[int]
    ) -> tuple:
        return _histograms(rules, salt, splits, nodes, self._block)

    def subtract(self, splits: Sequence, steps: Sequence[float]) -> None:
        self._block = _after_tree(splits, steps, self._block)


def _split_node(
    tree: list[_Node],
    number: int,
    histogram: np.ndarray,
    features: np.ndarray,
    min_rows: int,
) -> None:
    """Give a node the split on one of ``features`` that lowers its variance most, if any does."""
    running = histogram[:, features].cumsum(axis=2)
    node = tree[number]
    left = running
    right = running[:, :, -1:] - running
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            left[0]
            * right[0]
            * ((left[1] / left[0] - right[1] / right[0]) / node.count) ** 2
        )
    gains[np.minimum(left[0], right[0]) < min_rows] = 0
    place, last_bin = divmod(int(gains.argmax()), gains.shape[1])
    if gains[place, last_bin] > 0:
        node.gain, node.split = float(gains[place, last_bin]), (
            int(features[place]),
            last_bin,
            len(tree),
        )
        tree += [_Node(*side[:, place, last_bin].tolist()) for side in (left, right)]


class TreeBuilder:
    """A tree that grows level by level. It is finished once it wants no further histograms."""

    def __init__(self, growth: Growth, salt: int, root: np.ndarray):
        self._growth = growth
        self._draw = np.random.default_rng(salt)
        self._depth = 0
        self.nodes = [_Node(*root[:, 0].sum(axis=1).tolist())]
        self._split_level({0: root})

    @property
    def splits(self) -> list:
        return [node.split for node in self.nodes]

    @property
    def wanted(self) -> list[int]:
        """The smaller child of each split of the last level."""
        return [smaller for smaller, _, _ in self._families]

    def grow(self, histograms: np.ndarray) -> None:
        """Add a level, given the histograms of the ``wanted`` nodes."""
        level = {}
        for (smaller, larger, parent), histogram in zip(self._families, histograms):
            level |= {smaller: histogram, larger: parent - histogram}
        self._split_level(level)

    def _split_level(self, level: dict[int, np.ndarray]) -> None:
        tree, growth = self.nodes, self._growth
        self._depth, self._families = self._depth + 1, []
        for number, histogram in level.items():
            features = histogram.shape[1]
            candidates = np.sort(
                self._draw.permutation(features)[
                    : math.ceil(growth.feature_share * features)
                ]
            )
            if self._depth <= growth.depth:
                _split_node(tree, number, histogram, candidates, growth.min_leaf_rows)
            if (split := tree[number].split) and self._depth < growth.depth:
                children = sorted(
                    (split[2], split[2] + 1), key=lambda child: tree[child].count
                )
                self._families.append((*children, histogram))


def _boost(
    rules: _Boosting, residuals: _MappedBlocks | _ManyBlocks | _OneBlock
) -> list[list[_Node]]:
    """All trees or, with validation rows, those before the first that gains less than the tolerance on them."""
    draw = np.random.default_rng(rules.seed % 2**64)
    trees = []
    least_error = math.inf
    while len(trees) < rules.trees or rules.validation_rows:
        salt = int(draw.integers(2**63))
        [root], squares = residuals.measure(rules, salt, [None], [0])
        if trees and rules.validation_rows:
            error = squares / rules.validation_rows
            if least_error - error < rules.tolerance * max(error, 0.01):
                return trees[:-1]
            least_error = error
        if len(trees) == rules.trees:
            break
        tree = TreeBuilder(rules.growth, salt, root)
        while tree.wanted:
            tree.grow(residuals.measure(rules, salt, tree.splits, tree.wanted)[0])
        rate = GRADIENT_SCALE * rules.step_size if trees else 1.0
        trees.append(tree.nodes)
        steps = [
            round(rate * node.total / max(node.count, 1) / rules.grid) * rules.grid
            for node in tree.nodes
        ]
        residuals.subtract(tree.splits, steps)
    return trees


def _prune_best_first(tree: Sequence[_Node], max_leaves: int) -> list[_Node]:
    """The tree with the leaves that are reached by opening the splits that remove the most squared error first."""
    kept, frontier = [], []

    def add_leaf(node: _Node, place: int) -> None:
        if node.split:
            heapq.heappush(frontier, (-node.gain * node.count, place, len(kept), node))
        kept.append(_Node(node.count, node.total))

    add_leaf(tree[0], 1)
    while frontier and len(kept) < 2 * max_leaves - 1:
        _, place, number, node = heapq.heappop(frontier)
        feature, last_bin, left = node.split
        kept[number] = replace(node, split=(feature, last_bin, len(kept)))
        for side in (0, 1):
            add_leaf(tree[left + side], 2 * place + side)
    return kept


def _node_records(
    trees: Sequence[Sequence[_Node]], edges: Sequence[np.ndarray], later_scale: int
) -> Iterator[tuple]:
    """The nodes as MLlib saves them. No split needs a node's own variance, so that is left as NaN."""
    for tree_no, tree in enumerate(trees):
        scale = later_scale if tree_no else 1
        for number, node in enumerate(tree):
            total = scale * node.total
            branch = (-1.0, -1, -1, (-1, [], -1))
            if node.split:
                feature, last_bin, left = node.split
                branch = (
                    node.gain * scale**2,
                    left,
                    left + 1,
                    (feature, [edges[feature][last_bin]], -1),
                )
            sums = [node.count, total, math.nan]
            yield tree_no, number, total / max(node.count, 1), math.nan, sums, int(
                node.count
            ), *branch


def save_trees(
    spark: SparkSession,
    model: type,
    settings: Estimator,
    trees: Sequence,
    edges: Sequence,
    folder: str,
) -> None:
    """Write the trees to a new ``folder`` as MLlib saves that kind of ``model``."""

    def description(kind: str, parameters: dict, **more) -> str:
        origin = {
            "class": f"org.apache.spark.ml.regression.{kind}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            origin
            | {"uid": settings.uid, "paramMap": parameters, "defaultParamMap": {}}
            | more
        )

    scale, weight = (
        (GRADIENT_SCALE, settings.getStepSize())
        if model is GBTRegressionModel
        else (1, 1.0)
    )
    parameters = {
        parameter.name: value for parameter, value in settings.extractParamMap().items()
    }
    whole = description(
        model.__name__, parameters, numFeatures=len(edges), numTrees=len(trees)
    )
    member = description("DecisionTreeRegressionModel", {})
    weights = [
        (number, member, weight if number else 1.0) for number in range(len(trees))
    ]
    members = create_small_dataframe(
        spark, weights, "treeID int, metadata string, weights double"
    )
    nodes = create_small_dataframe(
        spark, _node_records(trees, edges, scale), _NODE_SCHEMA
    )
    files = [
        ("metadata", "text", create_small_dataframe(spark, [(whole,)], "value string")),
        ("treesMetadata", "parquet", members),
        (
            "data",
            "parquet",
            nodes.select("treeID", F.struct(*nodes.columns[1:]).alias("nodeData")),
        ),
    ]
    run_concurrently(
        spark,
        [
            partial(rows.coalesce(1).write.save, f"{folder}/{name}", kind)
            for name, kind, rows in files
        ],
    )


def as_model(
    spark: SparkSession,
    model: type,
    settings: Estimator,
    trees: Sequence,
    edges: Sequence,
) -> PredictionModel:
    """The trees as an MLlib ``model``, which can be made only by fitting or by loading."""
    folder = new_work_dir(spark, "trees")
    save_trees(spark, model, settings, trees, edges, folder)
    return model.load(folder)


def _store_blocks(
    blocks: RDD, tasks: int, period: Period
) -> tuple[RDD, _BlockFiles | None]:
    spark = period.table.sparkSession
    if not is_mounted(spark):
        blocks.checkpoint()
        blocks.count()
        return blocks, None
    folder = ScratchFolder(spark, "blocks")
    numbers = blocks.mapPartitionsWithIndex(partial(_save_block, folder.path)).collect()
    files = _BlockFiles(
        folder,
        numbers,
        period.shared.get("passes", partial(Passes, spark.sparkContext, _FAN_IN)),
    )
    return (
        spark.sparkContext.parallelize(numbers, tasks).map(
            partial(_map_block, folder.path)
        ),
        files,
    )


def bin_rows(
    features: Sequence[str],
    bins: int,
    tasks: int,
    fit: Period,
    validate: Period | None = None,
) -> BinnedRows:
    """All rows of ``fit`` and of ``validate``, in bins that follow from the former alone. Null reads as 0."""
    examples = _select_examples(fit, features, fits=True)
    sample = _sample_for_bin_edges(examples, fit.size).columns[: len(features)]
    edges = [bin_edges(column.to_numpy(), bins) for column in sample]
    # No sum of residuals exceeds this bound by much, and a double has three more bits than the grid uses for it.
    bound = math.sqrt(fit.size * examples.selectExpr("sum(label * label)").first()[0])
    grid = math.ldexp(1.0, math.frexp(bound)[1] - 50)
    if validate:
        examples = examples.union(_select_examples(validate, features, fits=False))
    blocks, files = _store_blocks(_blocks(examples, edges, grid, tasks), tasks, fit)
    return BinnedRows(blocks, edges, grid, validate.size if validate else 0, files)


def bin_validation_rows(
    features: Sequence[str], fitted: BinnedRows, tasks: int, validate: Period
) -> BinnedRows:
    """All rows of ``validate``, in the bins of the ``fitted`` rows."""
    examples = _select_examples(validate, features, fits=False)
    blocks, files = _store_blocks(
        _blocks(examples, fitted.edges, fitted.grid, tasks), tasks, validate
    )
    return replace(fitted, blocks=blocks, validation_rows=validate.size, files=files)


def _squares_by_trees(trees: Sequence[tuple], block: tuple) -> np.ndarray:
    fitted, squares = np.count_nonzero(block[-1]), []
    block = tuple(part[..., fitted:] for part in block)
    for splits, steps in trees:
        block = _after_tree(splits, steps, block)
        squares.append(np.square(block[1]).sum())
    return np.array(squares)


def binned_validation_errors(
    settings: GBTRegressor, trees: Sequence[Sequence[_Node]], rows: BinnedRows
) -> list[float]:
    """The mean squared error on the validation ``rows`` after each tree, all from one pass."""
    rates = [1.0] + [GRADIENT_SCALE * settings.getStepSize()] * (len(trees) - 1)
    plain = [
        (
            [node.split for node in tree],
            [rate * node.total / max(node.count, 1) for node in tree],
        )
        for tree, rate in zip(trees, rates)
    ]
    return (
        rows.blocks.map(partial(_squares_by_trees, plain)).sum() / rows.validation_rows
    ).tolist()


def fit_binned(
    spark: SparkSession,
    settings: GBTRegressor,
    rows: BinnedRows,
    max_leaves: int | None = None,
) -> list[list[_Node]]:
    """The trees of ``settings``, stopped early if there are validation rows, and then cut back to ``max_leaves``."""
    feature_share = float(settings.getFeatureSubsetStrategy())
    rules = _Boosting(
        Growth(
            settings.getMaxBins(),
            settings.getMaxDepth(),
            feature_share,
            settings.getMinInstancesPerNode(),
        ),
        settings.getMaxIter(),
        settings.getStepSize(),
        settings.getSubsamplingRate(),
        settings.getValidationTol(),
        settings.getSeed(),
        rows.grid,
        rows.validation_rows,
    )
    if rows.blocks.getNumPartitions() == 1:
        [trees] = rows.blocks.map(_OneBlock).map(partial(_boost, rules)).collect()
    else:
        residuals = (
            _MappedBlocks(spark, rows.files) if rows.files else _ManyBlocks(rows.blocks)
        )
        try:
            trees = _boost(rules, residuals)
        finally:
            residuals.release()
    return (
        [_prune_best_first(tree, max_leaves) for tree in trees] if max_leaves else trees
    )
