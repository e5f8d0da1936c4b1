"""The six raw site tables: declared schemas, typed reads and a typed stored copy."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, S, TS = T.LongType(), T.StringType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


USERS = _schema(
    ("id", L, False),
    ("display_name", S, True),
    ("creation_date", TS, False),
    ("reputation", L, False),
    ("location", S, True),
)
QUESTIONS = _schema(
    ("id", L, False),
    ("title", S, False),
    ("owner_user_id", L, True),
    ("creation_date", TS, False),
    ("tags", S, False),
    ("community_owned_date", TS, True),
    ("answer_count", L, True),
    ("comment_count", L, True),
    ("accepted_answer_id", L, True),
    ("view_count", L, False),
)
ANSWERS = _schema(
    ("id", L, False),
    ("parent_id", L, False),
    ("owner_user_id", L, True),
    ("creation_date", TS, False),
    ("community_owned_date", TS, True),
    ("body", S, True),
)
VOTES = _schema(
    ("id", L, False),
    ("post_id", L, False),
    ("vote_type_id", L, False),
    ("creation_date", TS, False),
)
COMMENTS = _schema(
    ("id", L, False),
    ("post_id", L, False),
    ("user_id", L, True),
    ("creation_date", TS, False),
    ("text", S, False),
    ("score", L, False),
)
TAGS = _schema(("id", L, False), ("tag_name", S, False), ("count", L, False))

SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "posts_questions": QUESTIONS,
    "posts_answers": ANSWERS,
    "votes": VOTES,
    "comments": COMMENTS,
    "tags": TAGS,
}

# Tables whose rows may be delivered more than once; rows equal in ``id`` are copies.
REPEATED_DELIVERY = ("votes", "comments")


@dataclass(frozen=True)
class Sources:
    """The raw tables of one site extract."""

    users: DataFrame
    questions: DataFrame
    answers: DataFrame
    votes: DataFrame
    comments: DataFrame
    tags: DataFrame
    #: Tables read from files as they are, each with the path of those files.
    files: dict[str, tuple[DataFrame, str]] = field(default_factory=dict, repr=False)

    def fingerprint(self, names: Iterable[str]) -> str:
        """A digest that changes when the rows of a table do: from its files, or else from its rows."""
        whole = hashlib.sha256()
        for name in names:
            table = self.by_name()[name]
            known, path = self.files.get(name, (None, ""))
            if known is table:
                digest = _digest_of_files(table.sparkSession, path)
            else:
                rows = table.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*table.columns).cast("decimal(38, 0)"))).first()
                digest = f"{rows[0]} {rows[1]}"
            whole.update(f"{name} {digest}\n".encode())
        return whole.hexdigest()

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "users": self.users,
            "posts_questions": self.questions,
            "posts_answers": self.answers,
            "votes": self.votes,
            "comments": self.comments,
            "tags": self.tags,
        }


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw table read with its declared schema (column pruning and filters reach the scan)."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).format(fmt).load(table_path(location, name))


def read_sources(spark: SparkSession, location: str, fmt: str = "parquet") -> Sources:
    """The six raw tables under ``location`` (``<location>/<name>.parquet``), as delivered."""
    t = {n: read_table(spark, location, n, fmt) for n in SCHEMAS}
    return Sources(
        users=t["users"],
        questions=t["posts_questions"],
        answers=t["posts_answers"],
        votes=t["votes"],
        comments=t["comments"],
        tags=t["tags"],
        files={n: (df, table_path(location, n)) for n, df in t.items()},
    )


def _digest_of_files(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and modification times of the files at ``path``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(folder, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


def distinct_deliveries(df: DataFrame) -> DataFrame:
    """Keep one copy of each record id; copies are equal rows, so any copy will do."""
    return df.dropDuplicates(["id"])


def load_sources(spark: SparkSession, location: str, store: str) -> DataFrame:
    """Store the six tables, typed, under ``store`` and report rows read and kept.

    Repeated deliveries of a vote or comment are dropped; nothing else changes.
    Each table is stored as a new version, so a rerun replaces what readers see.
    Returns ``(table_name, rows_read, rows_kept)``.
    """
    from knowhow.sources.store import write_stage

    rows = []
    for name in SCHEMAS:
        raw = read_table(spark, location, name)
        kept = distinct_deliveries(raw) if name in REPEATED_DELIVERY else raw
        stored = write_stage(kept, table_path(store, name))
        counted = raw.select(F.lit(1).alias("r"), F.lit(0).alias("k")).unionByName(
            stored.select(F.lit(0).alias("r"), F.lit(1).alias("k"))
        )
        rows.append(
            counted.agg(
                F.sum("r").cast("long").alias("rows_read"),
                F.sum("k").cast("long").alias("rows_kept"),
            ).select(F.lit(name).alias("table_name"), "rows_read", "rows_kept")
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def read_stored_sources(spark: SparkSession, store: str) -> Sources:
    """The typed tables written by :func:`load_sources` (newest version of each)."""
    from knowhow.sources.store import read_stage

    t = {n: read_stage(spark, table_path(store, n)) for n in SCHEMAS}
    return Sources(
        users=t["users"],
        questions=t["posts_questions"],
        answers=t["posts_answers"],
        votes=t["votes"],
        comments=t["comments"],
        tags=t["tags"],
    )
