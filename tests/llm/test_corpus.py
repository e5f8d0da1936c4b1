"""Corpus operators against brute force, round trips and hand-made rows.

All texts, credentials and labels here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from knowhow.llm import bpe, exact_dedup, language, line_rules, packing, quality, queries, secrets, sharding, shingle_join, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, extra=()):
    rows = [(i, t, "en", "host", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *extra], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty and repeated rows, a long text, and columns named like results."""
    long = " ".join(f"word{i % 997}" for i in range(60_000))
    extra = [(None, "no id", None, None, None), (2, "Same text", "en", None, 9), (2, "Same text", "en", None, 9), (7, None, None, None, None)]
    df = documents(spark, ["", " \n ", "Same text", "same TEXT", long, "né 😀 <|endoftext|>"], extra)
    return df.withColumn("score", F.lit("x")).withColumn("shard", F.lit(1)).withColumn("name", F.lit(2)).withColumn("kept", F.lit(3))


def test_tokens_equal_the_tokenizers_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    theirs, own, pick = Tokenizer.from_file(path), bpe.ByteBPE(open(path).read()), random.Random(3)
    letters = "ab  e\n\t'sé \x0b\x851٣😀Zdll.,　\xa0中"
    texts = ["", "<|endoftext|> x", "a" * 3000, " " * 99, *("".join(pick.choices(letters, k=pick.randint(1, 60))) for _ in range(2000))]
    for text in texts:
        ids = np.frombuffer(own.encode(text), "<u4").tolist()
        assert ids == theirs.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == text


def test_odd_rows_pass_every_operator(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    no_labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for df in (odd, odd.limit(0)):
        n = df.count()
        assert bpe.encode_documents(df, open(path).read()).count() == n
        assert quality.score_quality(df, quality.train_quality(df, no_labels)).where("score between 0 and 1").count() == n
        assert toxicity.score_toxicity(df, toxicity.train_toxicity(df, no_labels)).where("score = 0").count() == n
        assert language.identify_language(df, language.learn_profiles(df)).count() == n
        assert sharding.assign_shards(df, "doc_id", ["a", "b"], ["text"]).count() == n
        assert packing.pack(bpe.count_tokens(df, open(path).read()), F.col("n_tokens")).count() == n
        assert line_rules.apply_rules(df).count() == n
        once = df.select("doc_id", "text").distinct().count()
        assert secrets.find_secrets(df).count() == exact_dedup.mark_duplicates(df).count() == once
        assert shingle_join.similar_groups(df).count() == once
        assert secrets.mask_secrets(df).columns == df.columns


def test_equal_texts_keep_the_largest_id(spark):
    pick = random.Random(1)
    parts = ["ab" * 5, "AB" * 5, "ba" * 5, "é", ""]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 5))) for _ in range(300)]
    lower = [t.replace("A", "a").replace("B", "b") for t in texts]
    groups = {t: (max(i for i, x in enumerate(lower) if x == t), n) for t, n in Counter(lower).items()}
    for r in exact_dedup.mark_duplicates(documents(spark, texts), block=4).collect():
        assert (r.keep_id, r.group_size) == groups[lower[r.doc_id]]
        assert r.text_sha256 == hashlib.sha256(lower[r.doc_id].encode()).hexdigest()
    assert exact_dedup.drop_duplicates(documents(spark, ["a", "A"], [(1, "A", "en", "host", None)]), 4).count() == 1
    # Repeated rows of documents that go, stay, and have no id.
    extra = [(0, "a", None, None, None), (5, "A", None, None, None), (5, "A", None, None, None), (None, "c", None, None, None), (None, "c", None, None, None)]
    left = exact_dedup.drop_duplicates(documents(spark, ["a", "b"], extra), 4).collect()
    assert sorted((r.text, r.doc_id) for r in left) == [("A", 5), ("b", 1), ("c", None)]


@pytest.mark.parametrize(("width", "similarity"), [(3, Fraction(9, 10)), (5, Fraction(4, 5)), (2, Fraction(1, 2))])
def test_similar_groups_equal_brute_force(spark, width, similarity):
    pick, texts = random.Random(2), []
    for _ in range(25):
        base = [str(pick.randint(0, 999)) for _ in range(pick.choice([1, 2, 5, 12, 60, 200]))]
        for _ in range(pick.randint(1, 6)):
            base = [w if pick.random() > 0.01 else "new" for w in base]
            texts.append(" ".join(base))
    words = [t.split() for t in texts]
    sets = [{tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} for w in words]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= similarity * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = shingle_join.similar_groups(documents(spark, texts), width, similarity).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_repeated_windows_equal_brute_force(spark):
    pick = random.Random(4)
    texts = [" ".join(pick.choices("abc", k=pick.randint(0, 40))) for _ in range(200)]
    for r in line_rules.apply_rules(documents(spark, texts)).collect():
        words = texts[r.doc_id].split()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts = Counter(windows)
        assert r.n_repeat_words == len({i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)})


def test_shared_lines_deplete_documents(spark):
    texts = [f"All rights of this notice are reserved by the host {'' if i else 'x'}\nA" for i in range(30)]
    texts.append(texts[1] + "\n" + " ".join(f"own{i}" for i in range(40)))
    kept = {r.doc_id for r in line_rules.apply_rules(documents(spark, [f"{t}{i}" for i, t in enumerate(texts)]), limit=5).where("kept").collect()}
    assert kept == {0, 30}


def test_shared_lines_are_taken_out_and_the_rest_is_judged(spark):
    menu, notice = "Home  News Contact", "All rights are reserved by this host"
    own = [" ".join(f"own{i}x{k}" for k in range(12)) for i in range(9)]
    texts = [f"{menu}\n{o}\n\n{notice.upper()}\nlast {i}\n" for i, o in enumerate(own)]
    texts += [f"{notice}\nonly five words of mine\n{menu}", "\n".join(own[0].split())]
    # A row that comes twice, and the same row at a host that shares no lines.
    extra = [(0, texts[0], "en", "host", None), (0, texts[0], "en", "other", None), (None, texts[1], "en", "host", None)]
    rows = line_rules.apply_rules(documents(spark, texts, extra), limit=5).collect()
    found = sorted((-1 if r.doc_id is None else r.doc_id, r.own_text, r.n_shared_lines, r.kept) for r in rows)
    left = [(i, f"{o}\n\nlast {i}\n", 2, True) for i, o in enumerate(own)]
    left += [(9, "only five words of mine", 2, False), (10, texts[10], 0, True)]
    assert found == sorted([*left, left[0], (0, texts[0], 0, True), (-1, left[1][1], 2, True)])


def test_weak_parts_count_only_beside_others(spark):
    alone, together = "user=bob and more", "user=bob password=abcdef1"
    found = {r.doc_id: r.s for r in secrets.find_secrets(documents(spark, [alone, together])).select("doc_id", secrets.describe(F.col("spans")).alias("s")).collect()}
    assert found == {0: "", 1: "account:0:8,assign:9:25"}
    assert secrets.mask_secrets(documents(spark, [together]), mask="#").first().text == "# #"


def test_shards_are_even_and_stable():
    before, after = sharding.fill_slots(["a", "b", "c"], 1009), sharding.fill_slots(["a", "b", "c", "d"], 1009)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert sum(x != y and y != 3 for x, y in zip(before, after)) < 0.15 * 1009


def test_bucket_bounds_have_the_least_padding():
    from itertools import combinations

    lengths, counts = [1, 2, 5, 6, 9, 14, 15], [5, 1, 7, 2, 9, 1, 3]

    def padded(bounds):
        return sum(n * min(b for b in bounds if b >= size) for size, n in zip(lengths, counts))

    for k in (1, 2, 3, 7):
        best = min(padded([*c, 15]) for c in combinations(lengths[:-1], k - 1))
        assert padded(packing.bucket_bounds(lengths, counts, k)) == best


def test_batches_hold_their_budget_of_true_tokens(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    own = bpe.ByteBPE(bpe.read_definition())
    true = {r.doc_id: len(own.encode(r.text or "")) // 4 for r in docs.collect()}
    rows, batches = queries.packed_batches(spark, tiny_dir).collect(), {}
    for r in rows:
        batches.setdefault(r.batch, []).append(r)
    assert {r.doc_id: r.n_tokens for r in rows} == true
    assert all(r.n_tokens <= r.padded_tokens for r in rows)
    assert all(len(b) == 1 or sum(r.padded_tokens for r in b) <= packing.BATCH_TOKENS for b in batches.values())


def test_counts_equal_the_encoded_length():
    own = bpe.ByteBPE(bpe.read_definition())
    for text in ["", "a<|endoftext|>b c", "né 😀 中文", "unbroken" * 500, "twice new twice new", "Straßenbahn, l'été"]:
        assert own.count(text) == len(own.encode(text)) // 4


def test_held_out_scores(spark, small_dir):
    labels, docs = spark.read.parquet(f"{small_dir}/labels.parquet"), spark.read.parquet(f"{small_dir}/documents.parquet")
    good = queries.quality_scores(spark, small_dir).join(labels, "doc_id").where("held_out")
    assert good.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.85
    toxic = queries.toxicity_scores(spark, small_dir).join(labels, "doc_id").where("held_out")
    assert toxic.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.88
    named = queries.languages(spark, small_dir).join(docs, "doc_id").where("held_out")
    assert named.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97


def test_linked_parts_equal_brute_force(spark):
    pick = random.Random(5)
    parts = ["user=bob1", "password=abcdef1", "AKIA" + "Q7" * 9, "ab12" * 8, "https://host.example/x", "token=" + "ab12" * 400, "Ab1/" * 9, "token=ab"]
    texts = ["".join(f"{pick.choice(parts)}{' ' * pick.choice([1, 3, 190, 199, 200, 201, 900])}" for _ in range(pick.randint(0, 12))) for _ in range(150)]
    df = documents(spark, texts, [(None, texts[1], None, None, None), (3, texts[3], None, None, None), (3, "another user=x1", None, None, None)])
    found = secrets._parts(df).collect()
    by_text = {}
    for r in found:
        by_text.setdefault((r.doc_id, r.text_hash), []).append(r)

    def gap(a, b):
        return max(a.start - b.end, b.start - a.end, 0)

    expected = {}
    for key, rows in by_text.items():
        spans = []
        for a in sorted((r for r in rows if r.kind is not None), key=lambda r: (r.start, r.kind)):
            partners = [b for b in rows if b.kind is not None and gap(a, b) <= secrets.REACH and (a.role == "secret") != (b.role == "secret")]
            nearest = [min((b for b in partners if b.role == role), key=lambda b: (gap(a, b), b.start, b.end, b.kind), default=None) for role in ("who", "secret", "where")]
            if a.kind < len(secrets.BASE_KINDS) or partners:
                spans.append((a.start, a.end, secrets.KINDS[a.kind], [(b.role, secrets.KINDS[b.kind], b.start, b.end) for b in nearest if b]))
        expected[key] = spans
    got = {(r.doc_id, r.text_hash): [(s.start, s.end, s.kind, [tuple(p) for p in s.completed_by]) for s in r.spans] for r in secrets.find_secrets(df).collect()}
    assert got == expected
    assert sum(len(p[3]) > 0 for spans in got.values() for p in spans) > 100


def test_base_credentials_equal_a_scan(spark):
    pick, base = random.Random(6), []
    parts = ["Secret", "API_key", "apikey", '"', "'", " ", ":", "=", "abc", "x1y2z3", "AKIA", "AB12" * 4, "0af3" * 5, "F", "é😀", "\n", "-"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(400)]
    patterns = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    for text in texts:
        spans = [(m.start(), i, kind, m.end()) for i, (kind, (p, g, n)) in enumerate(patterns.items()) for m in re.finditer(p, text) if len(m[g]) >= n]
        base.append(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)))
    kept = F.filter("spans", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    found = secrets.find_secrets(documents(spark, texts)).select("doc_id", secrets.describe(kept).alias("s")).collect()
    assert {r.doc_id: r.s for r in found} == dict(enumerate(base))
    assert sum(map(bool, base)) > 50


def test_rows_of_a_frequent_block_are_dealt_out(spark):
    df = spark.range(20_000).select("id", F.when(F.col("id") % 4 > 0, "frequent").otherwise(F.col("id").cast("string")).alias("block"))
    named = exact_dedup.name_values(df, ["block"])
    assert named.count() == 20_000 and named.select("name").distinct().count() == 5_001
    aside = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in aside}
    try:
        for k, v in aside.items():
            spark.conf.set(k, v)
        tasks = exact_dedup.name_values(df, ["block"]).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert max(r["count"] for r in tasks) < 20_000 / 4
