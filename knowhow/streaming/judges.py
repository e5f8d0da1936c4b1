"""Members' ratings, emitted once as the week in which they are judged closes.

Rankings feed the PageRank snapshots and matches the skill replay. After each run of
both streams, the members whose judge week has closed in both get their values.
What is stored is named for its weeks, so a restarted run goes on after the last
one, and a run that stopped before storing is made up for by the next.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knowhow.config import Params
from knowhow.plans.runs import judged_values
from knowhow.session import checkpoint_root
from knowhow.sources import store as st
from knowhow.streaming.graph import SnapshotWriter, stream_pagerank_snapshots
from knowhow.streaming.incremental import closed_week_edges
from knowhow.streaming.ratings import replay_closed_weeks

#: Stands for the end of the streams in the name of what is stored then.
END = 99_999


class JudgedMembers:
    """Both streams and the values stored from them below ``store``.

    ``judges`` has the members with their judge date and week, ``roster`` all who
    are rated under a tag. Both are stored first, as every run that closes weeks
    reads them.
    """

    def __init__(self, store: str, judges: DataFrame, roster: DataFrame, params: Params):
        self.spark, self.store, self.params = judges.sparkSession, store.rstrip("/"), params
        checkpoint_root(self.spark)
        self.judges, self.roster = judges.checkpoint(), roster.checkpoint()

    def _through(self) -> int:
        """The last week whose members are stored."""
        folder = f"{self.store}/judged"
        weeks = [int(n.split("=")[1]) for n in st.list_children(self.spark, folder) if st.stage_done(self.spark, f"{folder}/{n}")]
        return max(weeks, default=-1)

    def _replay(self, matches: DataFrame) -> int:
        """Take in the matches that have arrived; returns the last week that is closed for them."""
        query = (
            replay_closed_weeks(matches, self.params).writeStream.format("parquet").option("path", f"{self.store}/history")
            .option("checkpointLocation", f"{self.store}/history-checkpoint").trigger(availableNow=True).outputMode("append").start()
        )
        query.awaitTermination()
        watermark = ((query.lastProgress or {}).get("eventTime") or {}).get("watermark")
        if not watermark:
            return -1
        day = datetime.fromisoformat(watermark.replace("Z", "+00:00")).astimezone(timezone.utc).date()
        return (day - self.params.origin).days // self.params.week_days - 1

    def _store(self, due: DataFrame, through: int) -> DataFrame:
        members = due.select("tag", "user_id")
        timeline = SnapshotWriter(self.spark, f"{self.store}/pagerank", self.params).result()
        schema = "tag string, week int, user_id long, mu double, sigma double"
        history = self.spark.read.schema(schema).parquet(f"{self.store}/history")
        values = judged_values(due, timeline, history, self.roster.join(members, ["tag", "user_id"], "left_semi"), self.params)
        return st.write_stage(values, f"{self.store}/judged/through={through:05d}")

    def advance(self, rankings: DataFrame, matches: DataFrame) -> DataFrame | None:
        """Take in what has arrived on both streams; returns the members whose judge week has closed since, if any week has."""
        stream_pagerank_snapshots(closed_week_edges(rankings, self.params), self.params, f"{self.store}/pagerank", f"{self.store}/pagerank-checkpoint")
        scored = SnapshotWriter(self.spark, f"{self.store}/pagerank", self.params).done_week()
        before, last = self._through(), min(self._replay(matches), scored)
        if last <= before:
            return None
        return self._store(self.judges.where((F.col("week") > before) & (F.col("week") <= last)), last)

    def finish(self) -> DataFrame:
        """End the streams: everyone left is stored, those judged outside the calendar with zeros; returns all members."""
        before = self._through()
        if before < END:
            self._store(self.judges.where((F.col("week") > before) | (F.col("week") < 0)), END)
        folder = f"{self.store}/judged"
        return reduce(DataFrame.unionByName, [st.read_stage(self.spark, f"{folder}/{n}") for n in sorted(st.list_children(self.spark, folder))])
