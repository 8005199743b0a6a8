"""Depth-first ordering for trees of any size and shape, using Euler tour list ranking (Tarjan and Vishkin, 1985)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count,
    element_at,
    inline,
    length,
    lit,
    lpad,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.llm.frames import stored
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.ranking import add_row_number

_PATH_DIGITS = 4


def with_depth_first_order(nodes: DataFrame) -> DataFrame:
    """Add `position` and `depth`, as in `depth_first_order`, to small trees with a single shuffle by `thread`.

    Builds each node's materialized path from the root and sorts by it. Each node takes one step per
    earlier node, so use this only for threads of up to a few thousand nodes.
    """
    thread_window = Window.partitionBy("thread")

    def prepend_ancestor(acc: Column, node: Column) -> Column:
        path = concat(lpad(F.hex(node), _PATH_DIGITS, "0"), acc.path)
        parent_state = struct(
            element_at("parents", node).alias("node"), path.alias("path")
        )
        return when(node == acc.node, parent_state).otherwise(acc)

    initial_state = struct(col("number").alias("node"), lit("").alias("path"))
    return (
        nodes.withColumn(
            "parents", collect_list("parent").over(thread_window.orderBy("number"))
        )
        .withColumn(
            "path",
            aggregate(sequence("number", lit(1)), initial_state, prepend_ancestor).path,
        )
        .withColumn("position", row_number().over(thread_window.orderBy("path")) - 1)
        .withColumn("depth", (length("path") / _PATH_DIGITS).cast("int") - 1)
        .drop("parents", "path")
    )


def depth_first_order(nodes: DataFrame) -> DataFrame:
    """Return each node's zero-based preorder `position` and `depth`, keyed by `thread` and `number`.

    Nodes are numbered from 1 within a thread. `parent` holds the parent's number, or 0 for the root.
    Siblings are visited in `number` order.

    The Euler tour enters and exits each node once. Step (n, k) is the visit to node n after its k-th
    child, so each step's predecessor can be computed directly. Pointer jumping then computes prefix
    sums in a logarithmic number of joins, and no two steps point to the same predecessor.
    """
    nodes = nodes.select("thread", "number", "parent")
    child_counts = nodes.groupBy("thread", col("parent").alias("number")).agg(
        count("*").cast("int").alias("children")
    )
    ranked_nodes = add_row_number(
        nodes, [col("number")], "birth", within=["thread", "parent"]
    )
    ranked_nodes = ranked_nodes.join(child_counts, ["thread", "number"], "left")

    def pack_step_id(node_column: str, children_visited: Column) -> Column:
        return shiftleft(col(node_column).cast("long"), 32) + children_visited

    def build_step(
        step_id: Column, predecessor_id: Column, entered_delta: int, depth_delta: int
    ) -> Column:
        deltas = lit(entered_delta).alias("entered"), lit(depth_delta).alias("depth")
        return struct(step_id.alias("step"), predecessor_id.alias("before"), *deltas)

    enter_step = build_step(
        pack_step_id("number", lit(0)), pack_step_id("parent", col("birth") - 1), 1, 1
    )
    exit_step = build_step(
        pack_step_id("parent", col("birth")),
        pack_step_id("number", zeroifnull("children")),
        0,
        -1,
    )
    max_distances = stored(
        nodes.groupBy("thread").agg(
            (2 * F.max("number").cast("long") - 2).alias("reach")
        )
    )
    tour = ranked_nodes.join(max_distances, "thread").select(
        "thread", "reach", inline(array(enter_step, exit_step))
    )

    # Exclude converged threads from later iterations, so one huge thread adds no joins for the others.
    converged = []
    for iteration in range(
        (max_distances.agg(F.max("reach")).first()[0] or 0).bit_length()
    ):
        tour = stored(tour)
        is_converged = col("reach") < 2**iteration
        converged.append(tour.filter(is_converged))
        tour = _jump_pointers(tour.filter(~is_converged))

    steps = union_all([*converged, tour])
    return steps.filter(col("step") % 2**32 == 0).select(
        "thread",
        shiftright("step", 32).cast("int").alias("number"),
        (col("entered") - 1).alias("position"),
        (col("depth") - 1).alias("depth"),
    )


def _jump_pointers(tour: DataFrame) -> DataFrame:
    """Run one pointer-jumping round: each step with a predecessor adds that step's sums and adopts its pointer."""
    predecessors = tour.drop("reach").toDF(
        "thread", "before", "further", "more_entered", "more_depth"
    )
    joined = tour.filter("before IS NOT NULL").join(
        predecessors, ["thread", "before"], "left"
    )
    sums = (
        (col(name) + zeroifnull(f"more_{name}")).alias(name)
        for name in ("entered", "depth")
    )
    return tour.filter("before IS NULL").union(
        joined.select("thread", "reach", "step", "further", *sums)
    )
