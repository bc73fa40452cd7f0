"""PageRank by power iteration on DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from pagemill.scratch import ScratchTable, materialize

_STEPS_PER_PASS = 6


def _build_node_table(edges: DataFrame, edges_per_task: int) -> ScratchTable:
    """Return each node with its total outgoing weight and the number of salt buckets for its edges."""
    endpoints = edges.selectExpr(
        "inline(array(struct(source AS node, weight), struct(target AS node, NULL AS weight)))"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("sum(weight) AS outflow"),
        expr(f"int(count(weight) DIV {edges_per_task}) + 1 AS parts"),
    )
    return ScratchTable(
        nodes, dead_ends=expr("count_if(outflow IS NULL)"), most_parts=F.max("parts")
    )


def _build_transition_weights(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each edge's transition probability: the fraction of the source's score that it propagates.

    Every node also gets a zero-weight self-loop. This keeps the node in each iteration's result and
    carries its own score and attributes forward without a second join.
    """
    joined = edges.withColumnRenamed("source", "node").join(nodes, "node")
    transitions = joined.selectExpr(
        "node",
        "pmod(hash(target), parts) AS part",
        "target",
        "weight / outflow AS share",
    )
    self_loops = nodes.selectExpr(
        "node",
        "0 AS part",
        "node AS target",
        "0D AS share",
        "outflow IS NULL AS dead_end",
        "parts",
    )
    return materialize(self_loops.unionByName(transitions, allowMissingColumns=True))


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    edges_per_task: int = 1_000_000,
) -> DataFrame:
    """Compute PageRank (node, score) for edges of source, target and a positive weight. Scores sum to 1.

    A dangling node's score is redistributed across all nodes. The dangling mass and normalization are
    only updated between passes, which preserves the fixed point and lets several iterations run as one
    query, with one shuffle each. Stops once the last iteration bounds the total error below `tolerance`.
    """
    stored_edges = materialize(edges.toDF("source", "target", "weight"))
    nodes = _build_node_table(stored_edges, edges_per_task)
    scores = nodes.rows.select(
        "node", "parts", lit(1 / max(nodes.count, 1)).alias("score")
    )
    if not nodes.count:
        return scores.drop("parts")
    transitions = _build_transition_weights(stored_edges, nodes.rows)
    dangling_mass = nodes.totals["dead_ends"] / nodes.count

    # Salting costs a second shuffle per iteration, so it is only used if some node has too many edges.
    is_salted = nodes.totals["most_parts"] > 1
    join_keys = ["node", "part"] if is_salted else ["node"]
    score_exprs = (
        ["node", "score", "explode(sequence(0, parts - 1)) AS part"]
        if is_salted
        else ["node", "score"]
    )

    previous_state = None
    while True:
        base_score = (1 - damping + damping * dangling_mass) / nodes.count
        aggregations = [
            expr(f"{base_score!r}D + {damping!r}D * sum(share * score) AS score"),
            expr("max(if(parts IS NULL, NULL, score)) AS before"),
            expr("max(dead_end) AS dead_end"),
            expr("max(parts) AS parts"),
        ]
        for _ in range(_STEPS_PER_PASS):
            contributions = transitions.join(
                scores.selectExpr(*score_exprs).hint("merge"), join_keys
            )
            scores = contributions.groupBy(expr("target AS node")).agg(*aggregations)
        state = ScratchTable(
            scores,
            total=F.sum("score"),
            stranded=expr("sum(if(dead_end, score, 0))"),
            moved=expr("sum(abs(score - before))"),
        )
        if previous_state:
            previous_state.drop()
        total = state.totals["total"]
        previous_state = state
        scores = state.rows.select(
            "node", "parts", (col("score") / total).alias("score")
        )
        dangling_mass = state.totals["stranded"] / total
        if 2 * state.totals["moved"] * damping / (1 - damping) <= tolerance * total:
            return scores.drop("parts")
