"""Inference for an externally trained random forest, stored as a table with one row per node.

A node splits on ``year``, a weather feature or the one-hot indicator ``state=NAME``. Values at or below the threshold
go left, and a leaf points to itself. The prediction is the leaf ``node_mean`` averaged over all trees.
"""

from abc import abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.columns import MODEL_INPUTS, NUMERIC_INPUTS
from furrow.functions.text import nan_to_null
from furrow.models.base import NoImportancesError, YieldModel
from furrow.operators.features import STATE_FEATURE_PREFIX
from furrow.operators.rows import require_columns
from furrow.operators.skew import salted_join
from furrow.session import checkpoint

LEAF = "leaf"
NODE_COLUMNS = [
    "node_id",
    "node_depth",
    "feature",
    "threshold",
    "left_id",
    "right_id",
    "node_mean",
]

# Per-feature contributions to a prediction, in the same order as MODEL_INPUTS.
CONTRIBUTION_COLUMNS = ["from_state", "from_year", "from_temp", "from_rain"]
EXPLANATION_COLUMNS = ["prediction", "base_value", *CONTRIBUTION_COLUMNS]

# A forest of this many nodes takes about 50 MB in each task.
MAX_BROADCAST_NODES = 1_000_000


def load_forest(
    nodes: DataFrame, max_broadcast_nodes: int = MAX_BROADCAST_NODES
) -> "SavedForest":
    """Load a forest from a node table. It is broadcast if within the size limit, and scored with joins otherwise."""
    nodes = require_columns(nodes, NODE_COLUMNS, "The saved forest")
    feature = F.col("feature")
    if invalid_node := nodes.filter(
        ~feature.isin(LEAF, *NUMERIC_INPUTS) & ~feature.startswith(STATE_FEATURE_PREFIX)
    ).first():
        raise ValueError(
            f"The forest tests {invalid_node.feature!r}, which is none of its inputs {MODEL_INPUTS}."
        )
    head = nodes.select(NODE_COLUMNS).limit(max_broadcast_nodes + 1).toArrow()
    return (
        BroadcastForest(nodes, _Trees.of(head))
        if head.num_rows <= max_broadcast_nodes
        else JoinBasedForest(nodes)
    )


def _input_columns() -> list[Column]:
    """Return the input columns shared by all traversal strategies, with NaN converted to null."""
    return [
        F.col("state"),
        *(
            nan_to_null(F.col(name).cast("double")).alias(name)
            for name in NUMERIC_INPUTS
        ),
    ]


class SavedForest(YieldModel):
    """Base class for forests backed by a node table, independent of the traversal strategy."""

    def __init__(self, nodes: DataFrame) -> None:
        self.nodes = nodes

    @abstractmethod
    def explain(self, df: DataFrame) -> DataFrame:
        """Add ``EXPLANATION_COLUMNS``, attributing each split's change in ``node_mean`` to the split feature."""

    def importances(self) -> DataFrame:
        """Return each feature's share of a tree's squared error reduction, averaged over the trees."""
        missing_cols = sorted(
            {"tree_no", "samples", "impurity"} - set(self.nodes.columns)
        )
        if missing_cols:
            raise NoImportancesError(
                f"The forest was saved without {missing_cols}, so it has no importances."
            )
        nodes = self.nodes.withColumn("error", F.col("samples") * F.col("impurity"))
        splits = nodes.filter(F.col("feature") != LEAF)
        for side in ("left", "right"):
            splits = splits.join(
                nodes.select("node_id", "error").toDF(f"{side}_id", f"{side}_error"),
                f"{side}_id",
            )
        gain = F.col("error") - F.col("left_error") - F.col("right_error")
        gains = (
            splits.groupBy("tree_no", "feature")
            .agg(F.sum(gain).alias("gain"))
            .withColumn("tree_gain", F.sum("gain").over(Window.partitionBy("tree_no")))
            .filter(F.col("tree_gain") > 0)
        )
        num_trees = gains.agg(F.count_distinct("tree_no")).scalar()
        shares = gains.groupBy("feature").agg(
            F.sum(F.col("gain") / F.col("tree_gain")).alias("share")
        )
        return shares.select(
            "feature", (F.col("share") / num_trees).alias("importance")
        )


@dataclass(frozen=True)
class _Trees:
    """A forest stored as flat arrays. A row goes right at a node if the split feature is in (``above``, ``up_to``].

    States are encoded by their index in ``states``, so one-hot splits can be expressed as intervals too.
    """

    states: pa.Array
    roots: np.ndarray
    depth: int
    tested: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    children: np.ndarray
    mean: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table) -> "_Trees":
        nodes = nodes.sort_by("node_id")
        node_id, depth, feature, threshold, left, right, mean = (
            nodes[name].to_numpy() for name in NODE_COLUMNS
        )
        feature_indices = np.zeros(len(nodes), np.intp)
        lower = threshold.astype(float)
        upper = np.full(len(nodes), np.inf)
        state_indices: dict[str, int] = {}
        for node, name in enumerate(feature):
            if name in NUMERIC_INPUTS:
                feature_indices[node] = MODEL_INPUTS.index(name)
            elif name.startswith(STATE_FEATURE_PREFIX):
                state_index = state_indices.setdefault(
                    name.removeprefix(STATE_FEATURE_PREFIX), len(state_indices)
                )
                if 0 <= threshold[node] < 1:
                    lower[node], upper[node] = state_index - 1, state_index
                else:
                    lower[node] = -np.inf if threshold[node] < 0 else np.inf
        children = np.searchsorted(node_id, np.column_stack([left, right])).ravel()
        state_names = pa.array(list(state_indices), pa.string())
        return cls(
            state_names,
            np.flatnonzero(depth == 0),
            int(depth.max(initial=0)),
            feature_indices,
            lower,
            upper,
            children,
            mean,
        )

    def as_numbers(self, feature_index: int, values: pa.Array) -> np.ndarray:
        """Encode a feature as floats. States unknown to the forest are encoded as -1."""
        if feature_index == 0:
            values = pc.index_in(values.cast(pa.string()), self.states).fill_null(-1)
        return values.to_numpy(zero_copy_only=False).astype(float)

    def paths(self, inputs: tuple[pa.Array, ...]) -> Iterator[list[np.ndarray]]:
        """Yield each tree's decision paths as one array per level, holding every row's node index."""
        values = np.column_stack(
            [self.as_numbers(index, column) for index, column in enumerate(inputs)]
        ).ravel()
        row_offsets = np.arange(0, len(values), len(inputs))
        for root in self.roots:
            path = [np.full(len(row_offsets), root)]
            for _ in range(self.depth):
                nodes = path[-1]
                value = values[row_offsets + self.tested[nodes]]
                path.append(
                    self.children[
                        2 * nodes
                        + ((value > self.above[nodes]) & (value <= self.up_to[nodes]))
                    ]
                )
            yield path

    def mean_over_trees(
        self, total: np.ndarray, inputs: tuple[pa.Array, ...]
    ) -> pa.Array:
        """Divide ``total`` by the number of trees. Rows with a null input get null."""
        null_mask = np.logical_or.reduce(
            [column.is_null().to_numpy(zero_copy_only=False) for column in inputs]
        )
        return pa.array(
            total / max(len(self.roots), 1), mask=null_mask | (len(self.roots) == 0)
        )


class BroadcastForest(SavedForest):
    """Traverses the trees in vectorized UDFs within each task, so scoring needs no shuffle."""

    def __init__(self, nodes: DataFrame, trees: _Trees) -> None:
        super().__init__(nodes)
        self._trees = trees

    def score(self, df: DataFrame) -> DataFrame:
        trees = self._trees

        @F.arrow_udf("double")
        def predict(*inputs: pa.Array) -> pa.Array:
            total = sum(
                (trees.mean[path[-1]] for path in trees.paths(inputs)),
                np.zeros(len(inputs[0])),
            )
            return trees.mean_over_trees(total, inputs)

        return df.withColumn("prediction", predict(*_input_columns()))

    def explain(self, df: DataFrame) -> DataFrame:
        trees = self._trees

        @F.arrow_udf(", ".join(f"{name} double" for name in EXPLANATION_COLUMNS))
        def explain_batch(*inputs: pa.Array) -> pa.Array:
            row_indices = np.arange(len(inputs[0]))
            totals = np.zeros((len(EXPLANATION_COLUMNS), len(row_indices)))
            prediction = totals[0]
            base_value = totals[1]
            contributions = totals[2:]
            for path in trees.paths(inputs):
                prediction += trees.mean[path[-1]]
                base_value += trees.mean[path[0]]
                for parent, child in zip(path, path[1:]):
                    contributions[trees.tested[parent], row_indices] += (
                        trees.mean[child] - trees.mean[parent]
                    )
            return pa.StructArray.from_arrays(
                [trees.mean_over_trees(total, inputs) for total in totals],
                EXPLANATION_COLUMNS,
            )

        return df.withColumn("_explanation", explain_batch(*_input_columns())).select(
            *df.columns, "_explanation.*"
        )

    def input_class(self, name: str) -> Column:
        """Bucketize a feature by counting the forest's split thresholds below each value."""
        trees = self._trees
        feature_index = MODEL_INPUTS.index(name)
        thresholds = np.union1d(
            trees.above[trees.tested == feature_index],
            trees.up_to[trees.tested == feature_index],
        )

        @F.arrow_udf("long")
        def bucketize(values: pa.Array) -> pa.Array:
            return pa.array(
                np.searchsorted(thresholds, trees.as_numbers(feature_index, values))
            )

        return bucketize(name)


class JoinBasedForest(SavedForest):
    """Traverses a forest of any size by joining the input with the node table once per tree level."""

    def score(self, df: DataFrame) -> DataFrame:
        return self.explain(df).select(*df.columns, "prediction")

    def explain(self, df: DataFrame) -> DataFrame:
        root_id = F.when(F.col("node_depth") == 0, F.col("node_id"))
        root_ids, max_depth = self.nodes.agg(
            F.collect_list(root_id), F.max("node_depth")
        ).first()
        df = checkpoint(df.withColumn("_row", F.monotonically_increasing_id()))
        traversals = (
            df.select("_row", *_input_columns())
            .dropna()
            .select(
                "_row",
                *MODEL_INPUTS,
                F.explode(F.lit(root_ids).cast("array<long>")).alias("node_id"),
                F.lit("base_value").alias("credit_to"),
                *(F.lit(0.0).alias(name) for name in EXPLANATION_COLUMNS),
            )
        )
        for level in range(max_depth + 1):
            reachable_nodes = self.nodes.select(NODE_COLUMNS).filter(
                F.col("node_depth") <= level
            )
            joined = salted_join(
                traversals, reachable_nodes, ["node_id"], spread_by="_row", how="inner"
            )
            traversals = checkpoint(
                joined.withColumns(self._step()).select(traversals.columns)
            )
        means = traversals.groupBy("_row").agg(
            *(F.avg(name).alias(name) for name in EXPLANATION_COLUMNS)
        )
        return df.join(means, "_row", "left").drop("_row")

    @staticmethod
    def _step() -> dict[str, Column]:
        """Build the column updates that add the previous split's contribution and advance to the next node."""
        feature = F.col("feature")
        value = (feature == F.concat(F.lit(STATE_FEATURE_PREFIX), "state")).cast(
            "double"
        )
        attribution_target = F.lit(CONTRIBUTION_COLUMNS[0])
        for name, contribution_col in zip(NUMERIC_INPUTS, CONTRIBUTION_COLUMNS[1:]):
            value = F.when(feature == name, F.col(name)).otherwise(value)
            attribution_target = F.when(feature == name, contribution_col).otherwise(
                attribution_target
            )
        delta = F.col("node_mean") - F.col("prediction")
        contributions = {
            name: F.col(name) + F.when(F.col("credit_to") == name, delta).otherwise(0.0)
            for name in ["base_value", *CONTRIBUTION_COLUMNS]
        }
        next_node_id = F.when(value <= F.col("threshold"), F.col("left_id")).otherwise(
            F.col("right_id")
        )
        return {
            **contributions,
            "prediction": F.col("node_mean"),
            "credit_to": attribution_target,
            "node_id": next_node_id,
        }
