"""Weighted PageRank of many graphs at once.

Every graph (one per tag and week) is a slice of one edge DataFrame, keyed by
the graph columns. Graphs whose edge count is within a checked bound are
solved inside one task each (vectorised power iteration over the group's
edges). Larger graphs are iterated as distributed joins: one step joins the
edges with the current vector on the source node and sums by target node, so
the work is spread over all executors however large a graph grows. Graphs
that have converged leave that iteration, and the vector is checkpointed to
the shared checkpoint folder between rounds so that lineage stays short and a
lost executor only costs the current round.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from knowhow.config import PageRankParams, Params
from knowhow.functions.time import utc_date, week_of_date
from knowhow.operators.rankings import cumulative_edges
from knowhow.session import checkpoint_root


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def power_iteration(
    src: np.ndarray,
    tar: np.ndarray,
    weight: np.ndarray,
    damping: float,
    tolerance: float,
    max_iterations: int,
    iterations: int | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """PageRank of one edge list held in memory; returns ``(nodes, values)``.

    Same step and stopping rule as the distributed form, with sparse
    matrix-vector products done by ``bincount``.
    """
    nodes, idx = np.unique(np.concatenate([src, tar]), return_inverse=True)
    n = len(nodes)
    s_idx, t_idx = idx[: len(src)], idx[len(src) :]
    out = np.bincount(s_idx, weights=weight, minlength=n)
    p = weight / out[s_idx]
    dangling = out == 0
    x = np.full(n, 1.0 / n)
    steps = iterations if iterations is not None else max_iterations
    for _ in range(steps):
        nxt = damping * (np.bincount(t_idx, weights=x[s_idx] * p, minlength=n) + x[dangling].sum() / n) + (
            1.0 - damping
        ) / n
        change = np.max(np.abs(nxt - x) / nxt)
        x = nxt
        if iterations is None and change <= tolerance:
            break
    return nodes, x


def _local_pagerank(
    edges: DataFrame, keys: list[str], params: PageRankParams, iterations: int | None
) -> DataFrame:
    """PageRank of size-checked graphs, one graph per task group."""
    key_fields = [f for f in edges.schema.fields if f.name in keys]
    out_schema = T.StructType(
        key_fields
        + [
            T.StructField("user_id", T.LongType()),
            T.StructField("pagerank", T.DoubleType()),
            T.StructField("n_nodes", T.LongType()),
        ]
    )
    damping, tol, cap = params.damping, params.tolerance, params.max_iterations

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        nodes, x = power_iteration(
            pdf["src"].to_numpy(np.int64),
            pdf["tar"].to_numpy(np.int64),
            pdf["weight"].to_numpy(np.float64),
            damping,
            tol,
            cap,
            iterations,
        )
        res = pd.DataFrame({"user_id": nodes, "pagerank": x, "n_nodes": np.full(len(nodes), len(nodes), dtype=np.int64)})
        for k in keys:
            res[k] = pdf[k].iloc[0]
        return res[[*keys, "user_id", "pagerank", "n_nodes"]]

    return edges.select(*keys, "src", "tar", F.col("weight").cast("double").alias("weight")).groupBy(
        *keys
    ).applyInPandas(solve, out_schema)


def _spread_graph(edges: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Edges ``*keys, node, tar, p`` (share of the node's weight) and nodes ``*keys, node, dangling, n``."""
    n_part = _partitions(edges)
    e = edges.groupBy(*keys, "src", "tar").agg(F.sum("weight").cast("double").alias("w"))
    out = e.groupBy(*keys, "src").agg(F.sum("w").alias("out_w"))
    e = (
        e.join(out, [*keys, "src"])
        .select(*keys, F.col("src").alias("node"), "tar", (F.col("w") / F.col("out_w")).alias("p"))
        .repartition(n_part, *keys, "node")
    )
    e = stored(e)
    nodes = (
        e.select(*keys, "node")
        .unionByName(e.select(*keys, F.col("tar").alias("node")))
        .distinct()
        .join(out.select(*keys, F.col("src").alias("node"), F.lit(False).alias("dangling")), [*keys, "node"], "left")
        .select(*keys, "node", F.coalesce("dangling", F.lit(True)).alias("dangling"))
    )
    sizes = nodes.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("n"))
    return e, nodes.join(sizes, keys).select(*keys, "node", "dangling", "n")


def _step(s: DataFrame, edges_now: DataFrame, keys: list[str], damping: float) -> DataFrame:
    """The vector ``x`` after one more step, beside the one before it (``x_prev``)."""
    contrib = (
        edges_now.join(s.select(*keys, "node", "x"), [*keys, "node"])
        .groupBy(*keys, F.col("tar").alias("node"))
        .agg(F.sum(F.col("x") * F.col("p")).alias("s"))
    )
    dangling = s.where("dangling").groupBy(*keys).agg(F.sum("x").alias("dm"))
    return (
        s.select(*keys, "node", "dangling", "n", F.col("x").alias("x_prev"))
        .join(contrib, [*keys, "node"], "left")
        .join(dangling, keys, "left")
        .select(
            *keys,
            "node",
            "dangling",
            "n",
            "x_prev",
            (
                F.lit(damping) * (F.coalesce("s", F.lit(0.0)) + F.coalesce("dm", F.lit(0.0)) / F.col("n"))
                + F.lit(1.0 - damping) / F.col("n")
            ).alias("x"),
        )
    )


def _distributed_pagerank(
    edges: DataFrame, keys: list[str], params: PageRankParams, iterations: int | None
) -> DataFrame:
    """PageRank as repeated joins and sums over all executors, for graphs of any size."""
    e, nodes = _spread_graph(edges, keys)
    state = stored(nodes.withColumn("x", F.lit(1.0) / F.col("n")).repartition(_partitions(edges), *keys, "node"))

    done: list[DataFrame] = []
    total = iterations if iterations is not None else params.max_iterations
    ran = 0
    active_edges = e
    while ran < total:
        chunk = min(params.check_every, total - ran)
        s = state
        # Each step reads the previous vector three times, and Catalyst plans
        # are trees: chaining steps lazily would copy every earlier step into
        # each reference. Checkpointing each step's vector keeps the plan of
        # the next step small and bounds what a lost executor recomputes.
        for _ in range(chunk):
            s = stored(_step(s, active_edges, keys, params.damping))
        ran += chunk
        if iterations is not None or ran >= total:
            state = s
            break
        change = s.groupBy(*keys).agg(
            (F.max(F.abs(F.col("x") - F.col("x_prev")) / F.col("x")) <= params.tolerance).alias("converged")
        )
        s = stored(s.join(change, keys))
        done.append(s.where("converged").select(*keys, "node", "x"))
        state = s.where(~F.col("converged")).drop("x_prev", "converged")
        if state.isEmpty():
            break
        active_edges = active_edges.join(
            F.broadcast(s.where("converged").select(*keys).distinct()), keys, "left_anti"
        )
    result = state.select(*keys, "node", "x")
    for part in done:
        result = result.unionByName(part)
    return result.select(*keys, F.col("node").alias("user_id"), F.col("x").alias("pagerank"))


def pagerank_with_sizes(
    edges: DataFrame,
    keys: Sequence[str] = ("tag", "week"),
    params: PageRankParams = PageRankParams(),
    iterations: int | None = None,
) -> DataFrame:
    """:func:`pagerank` with each graph's node count ``n_nodes`` attached.

    The local solver reports the node count itself, so its Python work runs
    once; only the distributed path counts nodes afterwards, on its
    checkpointed result.
    """
    keys = list(keys)
    merged = edges.groupBy(*keys, "src", "tar").agg(F.sum("weight").alias("weight"))
    sizes = merged.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_edges"))
    small_keys = sizes.where(F.col("n_edges") <= params.max_local_edges).select(*keys)
    big_keys = sizes.where(F.col("n_edges") > params.max_local_edges).select(*keys)
    local = _local_pagerank(merged.join(small_keys, keys, "left_semi"), keys, params, iterations)
    if params.max_local_edges < 0 or not big_keys.isEmpty():
        big = _distributed_pagerank(merged.join(big_keys, keys, "left_semi"), keys, params, iterations)
        counts = big.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_nodes"))
        return local.unionByName(big.join(counts, keys).select(*keys, "user_id", "pagerank", "n_nodes"))
    return local


def pagerank(
    edges: DataFrame,
    keys: Sequence[str] = ("tag", "week"),
    params: PageRankParams = PageRankParams(),
    iterations: int | None = None,
) -> DataFrame:
    """PageRank of every graph in ``edges`` (``*keys, src, tar, weight``).

    Nodes are edge endpoints and ``N`` their number per graph. Each step is
    ``x'(v) = d * (sum_u x(u) w(u,v) / out(u) + D / N) + (1 - d) / N`` with
    ``D`` the mass on nodes without outgoing edges, from ``x = 1/N``. A graph
    stops when no node changes by more than ``tolerance`` of its value, or
    after ``max_iterations``; a fixed ``iterations`` runs exactly that many
    steps. Returns ``(*keys, user_id, pagerank)``; values sum to 1 per graph.

    Graph sizes are counted first: graphs with at most ``max_local_edges``
    edges are solved inside one task each, and larger graphs are iterated as
    distributed joins, so no task ever holds an unbounded graph.
    """
    return pagerank_with_sizes(edges, keys, params, iterations).drop("n_nodes")


def pagerank_timeline(cumulative: DataFrame, params: Params, iterations: int | None = None) -> DataFrame:
    """PageRank of every non-empty weekly graph, with its node count ``n_nodes``."""
    pr = pagerank_with_sizes(cumulative, ("tag", "week"), params.pagerank, iterations)
    return pr.select("tag", "week", "user_id", "pagerank", "n_nodes")


#: Weeks whose graphs one task solves from one copy of their edges.
SPAN_WEEKS = 13


def _by_week(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """``week, src, tar, weight`` of a group's weekly edges, in the order of weeks."""
    table = pa.Table.from_batches(list(batches)).select(["week", "src", "tar", "weight"])
    order = np.argsort(table["week"].to_numpy(), kind="stable")
    return [column.to_numpy()[order] for column in table.columns]


def _up_to(weekly: DataFrame, first: int, last: int) -> DataFrame:
    """The weekly edges until week ``last``, stored; those before ``first`` count from then on."""
    week = F.greatest("week", F.lit(first)).alias("week")
    edges = weekly.select("tag", week, "src", "tar", "weight").where(F.col("week") <= last)
    return stored(edges.groupBy("tag", "week", "src", "tar").agg(F.sum("weight").alias("weight")))


def _large_tags(weekly: DataFrame, params: Params) -> list[str]:
    """Hot tags with more weekly edges than one task may hold."""
    sizes = weekly.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    return [r.tag for r in sizes.where(F.col("n") > params.pagerank.max_local_edges).select("tag").collect()]


def pagerank_of_weeks(
    weekly: DataFrame, params: Params, first_week: int = 0, last_week: int | None = None, judges: DataFrame | None = None
) -> DataFrame:
    """The rows of :func:`pagerank_timeline` for calendar weeks ``first_week .. last_week``, from weekly edges.

    Weights only add up, so a task that has a tag's edges up to a week needs just
    the new ones for the next. Edges are therefore copied once for each span of
    weeks, not for each week. The graphs of tags with more than ``max_local_edges``
    weekly edges are made for every week and go to :func:`pagerank_timeline`.

    With ``judges`` (``tag, week, user_id``), only the values of these users in these
    weeks are returned. They are picked where the graphs are solved, as all values of
    all weeks are many times the edges.
    """
    p, first, everyone = params.pagerank, max(first_week, 0), judges is None
    last = params.n_weeks - 1 if last_week is None else min(last_week, params.n_weeks - 1)
    weekly = _up_to(weekly, first, last)
    spans = F.sequence(F.floor((F.col("week") - first) / SPAN_WEEKS), F.lit(max(last - first, 0) // SPAN_WEEKS).cast("long"))
    rows = weekly.select("tag", F.explode(spans).alias("span"), "week", "src", "tar", "weight", F.lit(False).alias("asked"))
    rows = rows.withColumn("week", F.greatest("week", F.col("span") * SPAN_WEEKS + first))
    if judges is not None:  # a row of weight 0 asks for a user's value; edges weigh more
        judges = judges.select("tag", "week", "user_id").dropna().where(F.col("week").between(first, last))
        span = F.floor((F.col("week") - first) / SPAN_WEEKS).alias("span")
        user = F.col("user_id")
        asked = judges.select("tag", span, "week", user.alias("src"), user.alias("tar"), F.lit(0).alias("weight"), F.lit(True).alias("asked"))
        rows = rows.unionByName(asked)

    def solve(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = _by_week(batches)
        is_edge = columns[3] > 0
        week, src, tar, weight = (column[is_edge] for column in columns)
        asked_week, asked = (column[~is_edge] for column in columns[:2])
        begin, seen = first + key[1].as_py() * SPAN_WEEKS, 0
        for now in range(begin, min(begin + SPAN_WEEKS - 1, last) + 1):
            edges = np.searchsorted(week, now, side="right")
            if edges > seen:  # else the graph is that of the week before
                nodes, x = power_iteration(src[:edges], tar[:edges], weight[:edges], p.damping, p.tolerance, p.max_iterations)
                seen = edges
            if seen:
                kept = np.full(len(nodes), True) if everyone else np.isin(nodes, asked[asked_week == now])
                n = int(kept.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key[0].as_py()] * n, pa.string()), pa.array(np.full(n, now, np.int32)), pa.array(nodes[kept]), pa.array(x[kept]), pa.array(np.full(n, len(nodes)))],
                    ["tag", "week", "user_id", "pagerank", "n_nodes"],
                )

    large = _large_tags(weekly, params)  # no span of another tag has more rows than a task may hold
    local = rows.where(~F.col("tag").isin(large)).repartition(_partitions(weekly), "tag", "span")
    # Grouped after the rows have met, which moves them once.
    local = local.groupBy("tag", "span", "week", "src", "tar", "asked").agg(F.sum("weight").cast("double").alias("weight"))
    solved = local.groupBy("tag", "span").applyInArrow(solve, "tag string, week int, user_id long, pagerank double, n_nodes long")
    if not large:
        return solved
    spread = pagerank_timeline(cumulative_edges(weekly.where(F.col("tag").isin(large)), params, first, last), params)
    return solved.unionByName(spread if judges is None else spread.join(judges, ["tag", "week", "user_id"], "left_semi"))


def judge_dates(scores: DataFrame, params: Params) -> DataFrame:
    """``(tag, user_id, judge_date, week)``: sign-up date plus ``period`` days, and its week."""
    jd = F.date_add(utc_date("creation_date"), params.period)
    return scores.select("tag", "user_id", jd.alias("judge_date")).withColumn(
        "week", week_of_date("judge_date", params.origin, params.week_days)
    )


def pagerank_at_judge_date(timeline: DataFrame, judges: DataFrame, params: Params) -> DataFrame:
    """Each member's PageRank times node count at the end of the judge week; 0 when absent.

    A judge week outside the replayed calendar (the partial last week or
    later) gives 0. Returns ``(tag, user_id, judge_date, pagerank)``.
    """
    t = timeline.select("tag", "week", "user_id", (F.col("pagerank") * F.col("n_nodes")).alias("scaled"))
    in_calendar = (F.col("week") >= 0) & (F.col("week") < params.n_weeks)
    return judges.join(t, ["tag", "week", "user_id"], "left").select(
        "tag",
        "user_id",
        "judge_date",
        F.when(in_calendar, F.coalesce("scaled", F.lit(0.0))).otherwise(F.lit(0.0)).alias("pagerank"),
    )


def warm_power_iteration(
    src: np.ndarray,
    tar: np.ndarray,
    weight: np.ndarray,
    start_nodes: np.ndarray,
    start_values: np.ndarray,
    damping: float,
    tolerance: float,
    max_iterations: int,
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Power iteration from a given start with the loose stopping rule ``sum|x' - x| < N * tolerance``.

    Nodes missing from the start get ``1/N``; the start is normalised to sum
    1. Returns ``(nodes, values, converged)``.
    """
    nodes, idx = np.unique(np.concatenate([src, tar]), return_inverse=True)
    n = len(nodes)
    s_idx, t_idx = idx[: len(src)], idx[len(src) :]
    out = np.bincount(s_idx, weights=weight, minlength=n)
    p = weight / out[s_idx]
    dangling = out == 0
    x = np.full(n, 1.0 / n)
    if len(start_nodes):
        pos = np.searchsorted(nodes, start_nodes)
        ok = (pos < n) & (nodes[np.minimum(pos, n - 1)] == start_nodes)
        x[pos[ok]] = start_values[ok]
    x = x / x.sum()
    for _ in range(max_iterations):
        nxt = damping * (np.bincount(t_idx, weights=x[s_idx] * p, minlength=n) + x[dangling].sum() / n) + (
            1.0 - damping
        ) / n
        err = np.abs(nxt - x).sum()
        x = nxt
        if err < n * tolerance:
            return nodes, x, True
    return nodes, x, False


SEQUENTIAL_SCHEMA = T.StructType(
    [
        T.StructField("tag", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("pagerank", T.DoubleType()),
        T.StructField("n_nodes", T.LongType()),
        T.StructField("converged", T.BooleanType()),
    ]
)


def _warm_distributed_pagerank(
    edges: DataFrame, held: DataFrame, damping: float, tolerance: float, max_iterations: int
) -> DataFrame:
    """:func:`warm_power_iteration` of one week's graphs, all tags together, as joins and sums over all executors.

    ``held`` (``tag, src, weight``) is the vector to start from, and the one
    that a tag keeps if it does not converge. Returns the columns of
    ``SEQUENTIAL_SCHEMA``.
    """
    keys = ["tag"]
    edges, nodes = _spread_graph(edges, keys)
    start = nodes.join(held.select("tag", F.col("src").alias("node"), "weight"), ["tag", "node"], "left").withColumn(
        "x", F.coalesce("weight", F.lit(1.0) / F.col("n"))
    )
    total = start.groupBy("tag").agg(F.sum("x").alias("total"))
    state = stored(start.join(total, "tag").select("tag", "node", "dangling", "n", (F.col("x") / F.col("total")).alias("x")))
    sizes = state.select("tag", F.col("n").cast("long").alias("n_nodes")).distinct()
    done: list[DataFrame] = []
    for _ in range(max_iterations):
        moved = stored(_step(state, edges, keys, damping))
        error = moved.groupBy("tag").agg(F.sum(F.abs(F.col("x") - F.col("x_prev"))).alias("error"), F.max("n").alias("n"))
        settled = [r["tag"] for r in error.where(F.col("error") < F.col("n") * tolerance).select("tag").collect()]
        state = moved
        if settled:
            done.append(moved.where(F.col("tag").isin(settled)))
            state, edges = (df.where(~F.col("tag").isin(settled)) for df in (moved, edges))
            if state.isEmpty():
                break
    kept = held.join(state.select("tag").distinct(), "tag", "left_semi").join(sizes, "tag")
    out = kept.select("tag", F.col("src").alias("user_id"), F.col("weight").alias("pagerank"), "n_nodes", F.lit(False).alias("converged"))
    for part in done:
        out = out.unionByName(
            part.select(
                "tag", F.col("node").alias("user_id"), F.col("x").alias("pagerank"),
                F.col("n").cast("long").alias("n_nodes"), F.lit(True).alias("converged"),
            )
        )
    return out


def sequential_pagerank_timeline(
    cumulative: DataFrame,
    params: Params,
    tolerance: float = 1e-6,
    max_iterations: int = 200,
) -> DataFrame:
    """Warm-started weekly PageRank per tag, with the loose stopping rule and keep-previous fallback.

    Week ``w`` of a tag starts from the vector held after week ``w - 1`` (new
    nodes at ``1/N``). A week that does not converge within
    ``max_iterations`` keeps the previous vector, so its new nodes have no
    value. Tags are independent. Weeks are chained in order and each week's
    graphs are solved in parallel: graphs with at most ``max_local_edges``
    edges in one task each, larger ones together as distributed joins. Returns
    ``(tag, week, user_id, pagerank, n_nodes, converged)``: the vector held
    after each week.
    """
    spark = cumulative.sparkSession
    damping = params.pagerank.damping
    bound = params.pagerank.max_local_edges

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        edges = pdf[pdf["kind"] == 1]
        prev = pdf[pdf["kind"] == 0]
        tag = pdf["tag"].iloc[0]
        if edges.empty:
            return pd.DataFrame(columns=[f.name for f in SEQUENTIAL_SCHEMA.fields])
        nodes, x, ok = warm_power_iteration(
            edges["src"].to_numpy(np.int64),
            edges["tar"].to_numpy(np.int64),
            edges["weight"].to_numpy(np.float64),
            prev["src"].to_numpy(np.int64),
            prev["weight"].to_numpy(np.float64),
            damping,
            tolerance,
            max_iterations,
        )
        n = len(nodes)
        if not ok:
            nodes, x = prev["src"].to_numpy(np.int64), prev["weight"].to_numpy(np.float64)
        return pd.DataFrame(
            {"tag": tag, "user_id": nodes, "pagerank": x, "n_nodes": np.full(len(nodes), n, dtype=np.int64), "converged": ok}
        )

    # Stored first, so that no week's plan repeats how the edges were made.
    edges = stored(cumulative.select("tag", "week", "src", "tar", F.col("weight").cast("double").alias("weight")))
    sizes = edges.groupBy("tag", "week").agg(F.count(F.lit(1)).alias("n_edges"))
    large: dict[int, list[str]] = {}
    for r in sizes.where(F.col("n_edges") > bound).select("tag", "week").collect():
        large.setdefault(r["week"], []).append(r["tag"])
    held = spark.createDataFrame([], "tag string, src long, weight double")
    weeks = []
    for w in range(params.n_weeks):
        now = edges.where(F.col("week") == w).select("tag", "src", "tar", "weight")
        rows = now.withColumn("kind", F.lit(1)).unionByName(
            held.select("tag", "src", F.lit(None).cast("long").alias("tar"), "weight", F.lit(0).alias("kind"))
        )
        if w in large:
            is_large = F.col("tag").isin(large[w])
            spread = _warm_distributed_pagerank(now.where(is_large), held.where(is_large), damping, tolerance, max_iterations)
            local = rows.where(~is_large).groupBy("tag").applyInPandas(solve, SEQUENTIAL_SCHEMA)
            snap = stored(local.unionByName(spread))
        else:
            snap = stored(rows.groupBy("tag").applyInPandas(solve, SEQUENTIAL_SCHEMA))
        weeks.append(snap.withColumn("week", F.lit(w)))
        held = snap.select("tag", F.col("user_id").alias("src"), F.col("pagerank").alias("weight"))
    out = weeks[0]
    for part in weeks[1:]:
        out = out.unionByName(part)
    return out.select("tag", "week", "user_id", "pagerank", "n_nodes", "converged")


def sequential_pagerank_of_weeks(weekly: DataFrame, params: Params, tolerance: float = 1e-6, max_iterations: int = 200) -> DataFrame:
    """The rows of :func:`sequential_pagerank_timeline` from weekly edges.

    One task takes a tag through all its weeks, as each starts from the one before.
    Tags with more than ``max_local_edges`` weekly edges go week by week.
    """
    last, damping = params.n_weeks - 1, params.pagerank.damping
    weekly = _up_to(weekly, 0, last)

    def solve(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        week, src, tar, weight = _by_week(batches)
        held, x = np.empty(0, np.int64), np.empty(0)
        for now in range(int(week[0]), last + 1):
            edges = np.searchsorted(week, now, side="right")
            nodes, found, converged = warm_power_iteration(
                src[:edges], tar[:edges], weight[:edges], held, x, damping, tolerance, max_iterations
            )
            if converged:
                held, x = nodes, found
            n = len(held)
            yield pa.RecordBatch.from_arrays(
                [pa.array([key[0].as_py()] * n, pa.string()), pa.array(np.full(n, now, np.int32)), pa.array(held), pa.array(x), pa.array(np.full(n, len(nodes))), pa.array(np.full(n, converged))],
                ["tag", "week", "user_id", "pagerank", "n_nodes", "converged"],
            )

    large = _large_tags(weekly, params)
    local = weekly.where(~F.col("tag").isin(large)).withColumn("weight", F.col("weight").cast("double")).repartition(_partitions(weekly), "tag")
    solved = local.groupBy("tag").applyInArrow(solve, "tag string, week int, user_id long, pagerank double, n_nodes long, converged boolean")
    if not large:
        return solved
    graphs = cumulative_edges(weekly.where(F.col("tag").isin(large)), params)
    return solved.unionByName(sequential_pagerank_timeline(graphs, params, tolerance, max_iterations))
