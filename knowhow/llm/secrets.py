"""Credentials in texts, with the scattered parts of a credential linked.

Assignments of passwords and keys, access key ids and long hexadecimal strings
count wherever they stand. Weaker parts (account names, bare tokens, service
addresses) are common in harmless text: they count only within reach of a part
that completes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knowhow.llm.common import stored

#: Kinds that always count: pattern, the group whose length counts, and its least characters.
BASE_KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}
#: Kinds that count beside a complementary part only.
WEAK_KINDS = {
    "account": (r"""(?i)\b(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]+)""", 1, 2),
    "bare": (r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{32,}={0,2}", 0, 32),
    "endpoint": (r"(?i)\b(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\x00-\x20\"'<>]+", 0, 10),
}
KINDS = [*BASE_KINDS, *WEAK_KINDS]
#: What each kind is in a credential: who, the secret itself, or where. One role completes another.
ROLES = {"access": "who", "account": "who", "assign": "secret", "hex": "secret", "bare": "secret", "endpoint": "where"}
#: Characters between two parts of one credential, at most.
REACH = 200
#: Characters of the stretches in which parts are joined.
STRETCH = 1_000
#: What tells one document from another.
KEY = ("doc_id", "text_hash")


def _matches(text: Column, kind: str) -> Column:
    """Array of the kind's matches: ``kind`` (its place in KINDS), ``at``, ``gap`` before it, ``size``, ``ok``.

    Splitting a text at the pattern gives what lies between its matches, so
    both together give their positions.
    """
    pattern, group, least = (BASE_KINDS | WEAK_KINDS)[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"), value.alias("value"))
    spans = F.transform(
        parts,
        lambda p, i: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            i.alias("at"),
            F.char_length(p["gap"]).alias("gap"),
            F.char_length(p["found"]).alias("size"),
            (F.char_length(p["value"]) >= least).alias("ok"),
        ),
    )
    return F.when(text.rlike(pattern), F.filter(spans, lambda s: s["size"].isNotNull())).otherwise(F.array().cast("array<struct<kind:int,at:int,gap:int,size:int,ok:boolean>>"))


def _parts(documents: DataFrame) -> DataFrame:
    """``doc_id, text_hash, kind, start, end, role`` of every match; one row of nulls for a document without any."""
    text = F.coalesce("text", F.lit(""))
    spans = F.flatten(F.array(*(_matches(text, k) for k in KINDS)))
    rows = (
        documents.select("doc_id", F.xxhash64(text).alias("text_hash"), F.array_distinct(spans).alias("spans"))
        .select(*KEY, F.explode_outer("spans").alias("s"))
        .select(*KEY, "s.*")
        .repartition(*KEY)
        .distinct()
    )
    so_far = Window.partitionBy(*KEY, "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far).cast("int"))
    rows = rows.withColumn("start", F.col("end") - F.col("size"))
    role = F.element_at(F.array(*(F.lit(ROLES[k]) for k in KINDS)), F.col("kind") + 1)
    # Matches that are too short count as none, but their document keeps a row.
    return rows.withColumn("role", role).select(*KEY, *(F.when(F.col("ok"), F.col(c)).alias(c) for c in ("kind", "start", "end", "role")))


def link_parts(parts: DataFrame, reach: int = REACH) -> DataFrame:
    """Each secret with every identifier and endpoint within ``reach`` of it: an interval join.

    ``parts`` has ``doc_id, text_hash, kind, start, end, role``. The result has
    the same columns for the secret and, as ``other``, the struct of the part that
    completes it. Documents are cut into stretches; a secret is looked for in all
    that its interval, widened by ``reach``, touches, and a pair that meets in
    several counts in the first. Matches of one kind do not overlap, so pairs grow
    with the text and not with its square.
    """
    stretch = lambda at: F.floor(at / STRETCH)
    low = stretch(F.greatest(F.col("start") - reach, F.lit(0)))
    secret = parts.where("role = 'secret'").withColumn("first", low)
    secret = secret.withColumn("stretch", F.explode(F.sequence("first", stretch(F.col("end") + reach))))
    other = parts.where("role <> 'secret'").select(
        F.col("doc_id").alias("_id"),
        F.col("text_hash").alias("_hash"),
        F.struct("start", "end", "kind", "role").alias("other"),
        F.explode(F.sequence(stretch(F.col("start")), stretch(F.col("end")))).alias("_stretch"),
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")) & (F.col("stretch") == F.col("_stretch"))
    near = (F.col("other.start") - F.col("end") <= reach) & (F.col("start") - F.col("other.end") <= reach)
    once = F.col("stretch") == F.greatest("first", stretch(F.col("other.start")))
    return secret.join(other, same & near & once).select(*parts.columns, "other")


def find_secrets(documents: DataFrame, reach: int = REACH) -> DataFrame:
    """``doc_id, text_hash, spans`` for every document, spans in order of start, then kind.

    A span has ``start`` and ``end`` (characters, end exclusive), ``kind``,
    ``completed_by``, and ``covered``, the furthest end of the spans so far.
    :func:`link_parts` joins secrets with the identifiers and endpoints near them.
    Weak parts are reported if they are in such a pair. ``completed_by`` has the
    nearest part of each role that completes the span (``role, kind, start, end``;
    of equally near ones the first). A null text counts as empty. Rows that agree
    in doc_id and text are one document.
    """
    parts = stored(_parts(documents))
    linked = link_parts(parts, reach)
    own = F.struct("start", "end", "kind", "role")
    distance = F.greatest(F.col("other.start") - F.col("end"), F.col("start") - F.col("other.end"), F.lit(0))
    sides = F.array(F.struct(own.alias("part"), F.col("other").alias("by")), F.struct(F.col("other").alias("part"), own.alias("by")))
    pairs = linked.select(*KEY, distance.alias("distance"), F.explode(sides).alias("pair"))
    pairs = pairs.select(*KEY, "pair.part.*", F.struct("distance", "pair.by.start", "pair.by.end", "pair.by.kind").alias("by"), F.col("pair.by.role").alias("by_role"))
    rows = parts.withColumn("by", F.lit(None).cast(pairs.schema["by"].dataType)).withColumn("by_role", F.lit(None).cast("string"))
    nearest = [F.min(F.when(F.col("by_role") == role, F.col("by"))).alias(role) for role in ("who", "secret", "where")]
    rows = rows.unionByName(pairs).repartition(*KEY).groupBy(*KEY, "start", "end", "kind").agg(*nearest)

    names = F.array(*map(F.lit, KINDS))
    partner = lambda role: F.when(
        F.col(role).isNotNull(),
        F.struct(F.lit(role).alias("role"), F.get(names, F.col(role)["kind"]).alias("kind"), F.col(role)["start"].alias("start"), F.col(role)["end"].alias("end")),
    )
    rows = rows.withColumn("completed_by", F.array_compact(F.array(*map(partner, ("who", "secret", "where")))))
    reported = (F.col("kind") < len(BASE_KINDS)) | (F.size("completed_by") > 0)
    to_here = Window.partitionBy(*KEY).orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("covered", F.max(F.when(reported, F.col("end"))).over(to_here))
    span = F.when(reported, F.struct("start", "kind", "end", "covered", "completed_by"))
    return rows.groupBy(*KEY).agg(F.sort_array(F.collect_list(span)).alias("spans")).select(
        *KEY,
        F.transform("spans", lambda s: s.withField("kind", F.get(names, s["kind"]))).alias("spans"),
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def describe(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def describe_links(spans: Column) -> Column:
    """``kind:start:end`` of each secret, then of the parts that complete it, joined by ``+``; secrets joined by commas."""
    named = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    secret = F.filter(spans, lambda s: s["kind"].isin(*(k for k in KINDS if ROLES[k] == "secret")) & (F.size(s["completed_by"]) > 0))
    return F.array_join(F.transform(secret, lambda s: F.concat_ws("+", named(s), F.transform(s["completed_by"], named))), ",")


def mask_secrets(documents: DataFrame, reach: int = REACH, mask: str = "[removed]") -> DataFrame:
    """``documents`` with every reported span replaced by ``mask``; overlapping spans become one mask.

    Columns stay as they are but for ``text``. A null text stays null.
    """
    found = find_secrets(documents, reach).where(F.size("spans") > 0)
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "spans").withColumnRenamed("spans", "_spans")
    text, spans = F.col("text"), F.col("_spans")
    # Text before the first span, then for each span the mask and the text up to the next one.
    # A span that starts before an earlier one ends adds no mask of its own.
    following = lambda i: F.coalesce(F.get(spans, i + 1)["start"], F.char_length(text))
    piece = lambda s, i: F.concat(
        F.when(s["start"] < F.get(spans, i - 1)["covered"], "").otherwise(mask),
        F.substring(text, s["covered"] + 1, F.greatest(F.lit(0), following(i) - s["covered"])),
    )
    masked = F.concat(F.substring(text, F.lit(1), spans[0]["start"]), F.array_join(F.transform(spans, piece), ""))
    same = documents["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(F.coalesce(documents["text"], F.lit(""))) == F.col("_hash"))
    return documents.join(found, same, "left").withColumn("text", F.when(spans.isNull(), text).otherwise(masked)).select(documents.columns)
