"""Streamed PageRank snapshots: each tag's cumulative graph scored as weeks close.

The input is the append stream of closed weekly edges (``closed_week_edges``).
Each micro-batch adds its weeks to a stored cumulative graph and scores every
newly closed calendar week (weeks without new edges keep the previous graph).
Weeks that close after the last edges are scored once the stream has caught
up, from the final watermark.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knowhow.config import Params
from knowhow.operators import graph as gr
from knowhow.sources import store as st

_EMPTY_EDGES = "tag string, src long, tar long, weight long"


def _snapshot_weeks(cumulative: DataFrame, batch_edges: DataFrame, first: int, last: int, params: Params) -> DataFrame:
    """Timeline rows for weeks ``first..last`` from the stored graph plus this batch's weekly edges."""
    stored = cumulative.select("tag", "src", "tar", "weight", F.lit(first).alias("from_week"))
    fresh = batch_edges.select("tag", "src", "tar", "weight", F.col("week").alias("from_week"))
    spread = stored.unionByName(fresh).where(F.col("from_week") <= last).select(
        "tag", "src", "tar", "weight", F.explode(F.sequence(F.greatest("from_week", F.lit(first)), F.lit(last))).alias("week")
    )
    graphs = spread.groupBy("tag", "week", "src", "tar").agg(F.sum("weight").alias("weight"))
    in_calendar = graphs.where((F.col("week") >= 0) & (F.col("week") < params.n_weeks))
    return gr.pagerank_timeline(in_calendar, params)


class SnapshotWriter:
    """``foreachBatch`` target that keeps the cumulative graph and stores closed-week snapshots.

    The stored graph is named for the last week in it, and it is written after
    the snapshots up to that week. A restarted stream therefore goes on after
    that week, and a repeated batch replaces its snapshots or changes nothing.
    """

    def __init__(self, spark: SparkSession, store: str, params: Params):
        self.spark = spark
        self.store = store.rstrip("/")
        self.params = params

    def _graph(self, week: int) -> str:
        return f"{self.store}/graphs/through={week:05d}"

    def done_week(self) -> int:
        """The last week that is scored, or -1."""
        weeks = sorted((int(n.split("=")[1]) for n in st.list_children(self.spark, f"{self.store}/graphs")), reverse=True)
        return next((w for w in weeks if st.stage_done(self.spark, self._graph(w))), -1)

    def _emit(self, batch_edges: DataFrame, last: int) -> None:
        done = self.done_week()
        if last <= done:
            return
        graph = st.read_stage(self.spark, self._graph(done)) if done >= 0 else self.spark.createDataFrame([], _EMPTY_EDGES)
        rows = _snapshot_weeks(graph, batch_edges, done + 1, last, self.params)
        st.write_stage(rows, f"{self.store}/snapshots/from={done + 1:05d}")
        merged = (
            graph.unionByName(batch_edges.where(F.col("week") <= last).select("tag", "src", "tar", "weight"))
            .groupBy("tag", "src", "tar")
            .agg(F.sum("weight").alias("weight"))
        )
        st.write_stage(merged, self._graph(last))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        top = batch.agg(F.max("week")).first()[0]
        if top is not None:
            self._emit(batch, int(top))
        batch.unpersist()

    def finish(self, watermark_iso: str | None) -> None:
        """Score the calendar weeks closed by the final watermark that had no edges."""
        if not watermark_iso:
            return
        wm = datetime.fromisoformat(watermark_iso.replace("Z", "+00:00")).astimezone(timezone.utc)
        closed = (wm.date() - self.params.origin).days // self.params.week_days - 1
        last = min(closed, self.params.n_weeks - 1)
        self._emit(self.spark.createDataFrame([], "tag string, week int, src long, tar long, weight long"), last)

    def result(self) -> DataFrame:
        folder = f"{self.store}/snapshots"
        parts = [st.read_stage(self.spark, f"{folder}/{n}") for n in sorted(st.list_children(self.spark, folder))]
        if not parts:
            none = self.spark.createDataFrame([], _EMPTY_EDGES)
            return _snapshot_weeks(none, none.withColumn("week", F.lit(0)), 0, 0, self.params)
        return reduce(DataFrame.unionByName, parts)


def stream_pagerank_snapshots(closed_edges: DataFrame, params: Params, store: str, checkpoint: str) -> DataFrame:
    """Run the snapshot stream until caught up and return every stored snapshot row."""
    spark = closed_edges.sparkSession
    writer = SnapshotWriter(spark, store, params)
    query = (
        closed_edges.writeStream.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .outputMode("append")
        .foreachBatch(writer)
        .start()
    )
    query.awaitTermination()
    progress = query.lastProgress or {}
    writer.finish(progress.get("eventTime", {}).get("watermark"))
    return writer.result()
