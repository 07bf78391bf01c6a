"""Text operators against plain versions, on all small tables and on made-up odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import tempfile
import tracemalloc
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from staffline.llm import decontamination, line_dedup, near_duplicates, private_data, quality_ranking, repetition, sharding, toxicity

SCHEMA = "doc_id long, text string, words string, row string, shard int"
# Made-up rows: NULLs, empty and repeated texts, a long one, and columns named like the operators' own.
ODD = [(1, None, "w", "r", 1), (2, "", None, None, None), (3, "the same words here again and more", "w", "r", 1), (4, "the same words here again and more", "w", "r", 2), (5, "x " * 30000, "w", "r", 3), (6, "\n\n", "", "", 0)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


def documents(spark, folder):
    return sorted((r.doc_id, r.text or "") for r in spark.read.parquet(folder + "/documents.parquet").collect())


def saved(spark, rows):
    """A new folder with these documents."""
    folder = tempfile.mkdtemp(prefix="staffline-test-")
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(folder + "/documents.parquet")
    return folder


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_benchmark_passages(spark, sf001):
    held = defaultdict(set)
    for item in spark.read.parquet(sf001 + "/benchmark.parquet").collect():
        words = plain_words(ascii_lower(item.text))
        for i in range(max(1, len(words) - 9)) if words else []:
            held[tuple(words[i : i + 10])].add(str(item.item_id))
    found = {r.doc_id: r for r in decontamination.benchmark_contamination(spark, sf001).collect()}
    for doc_id, text in documents(spark, sf001):
        words, hit, items = plain_words(ascii_lower(text)), set(), set()
        for size in {len(w) for w in held}:
            for i in range(len(words) - size + 1):
                if ids := held.get(tuple(words[i : i + size])):
                    hit |= set(range(i, i + size))
                    items |= ids
        row = found[doc_id]
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == (len(words), len(hit), len(items), digest, bool(hit))


def test_repeated_lines(spark, sf001):
    sets, holds, seen, kept = [], defaultdict(list), set(), defaultdict(list)
    for doc_id, text in documents(spark, sf001):
        for n, line in enumerate(text.split("\n")):
            words = frozenset(plain_words(line.lower()))
            if not words or words in seen:
                continue
            common = Counter(j for w in words for j in holds[w])
            if not any(5 * c >= 4 * (len(words) + len(sets[j]) - c) for j, c in common.items()):
                kept[doc_id].append(n)
            seen.add(words)
            for w in words:
                holds[w].append(len(sets))
            sets.append(words)
    assert {r.doc_id: r.kept_lines for r in line_dedup.repeated_lines(spark, sf001).collect()} == {d: kept[d] for d, _ in documents(spark, sf001)}


def test_repeated_lines_beside_columns_of_any_name(spark):
    rows = [(1, "one two three four five\nonly here", 7, "a"), (2, "one two three four five\nand there", None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int, others string")
    left = line_dedup.without_repeated_lines(docs)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect())) == [rows[0], (2, "and there", None, "b")]


def test_signatures_of_many_texts_take_little_memory():
    bags = [near_duplicates.shingles(" ".join(f"w{i * j % 9973}" for j in range(400))) for i in range(1, 4001)]
    tracemalloc.start()
    signed = near_duplicates.signatures(bags)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert signed.shape == (4000, near_duplicates.SLOTS) and (signed[-3:] == near_duplicates.signatures(bags[-3:])).all()
    assert peak < 60_000_000


def test_near_duplicate_classes(spark, sf001):
    bags, named = {}, {}
    for doc_id, text in documents(spark, sf001):
        words = re.findall(r"\w+", text.lower())
        bags[doc_id] = Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))
        named[doc_id] = doc_id
        for other in range(doc_id):
            if other in bags and (common := (bags[doc_id] & bags[other]).total()) and common >= 0.8 * (bags[doc_id].total() + bags[other].total() - common):
                a, b = sorted((named[other], named[doc_id]))
                named = {k: a if v == b else v for k, v in named.items()}
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(spark, sf001).collect()} == named


def test_pairs_among_many_texts_with_a_common_passage(spark):
    # Made-up texts: most words are common to all, and some come in pairs that differ in a few words.
    common = [f"common{i}" for i in range(200)]
    rows = []
    for i in range(600):
        own = [f"own{i}x{k}" for k in range(30)]
        rows.append((i, " ".join(common + own)))
        if i % 20 == 0:
            rows.append((1000 + i, " ".join(common + own[:6] + [f"new{i}x{k}" for k in range(24)])))
    found = near_duplicates.near_duplicates(spark, saved(spark, rows)).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i % 1000 if i >= 1000 else i for i, _ in rows}


def test_texts_just_below_the_threshold_are_not_compared_in_pairs(spark):
    def version(i, changed):  # each changed word costs five shingles of 146
        return " ".join(f"v{i}w{j}" if j % 30 == 7 and j // 30 < changed else f"w{j}" for j in range(150))

    rows = [(i, version(i, 5 if i < 60 else 1)) for i in range(80)]
    signed = spark.createDataFrame(rows, "id long, text string").select("id", near_duplicates.signature_column(F.col("text"))["sketch"].alias("sketch")).cache()
    may = near_duplicates.may_be_alike(F.col("a.sketch"), F.col("b.sketch"), 0.8)
    met = signed.alias("a").join(signed.alias("b"), (F.col("a.id") < F.col("b.id")) & may).select("a.id", "b.id").collect()
    versions = {i: {tuple(t.split()[j : j + 5]) for j in range(146)} for i, t in rows}
    alike = {(a, b) for a in versions for b in versions if a < b and len(versions[a] & versions[b]) >= 0.8 * len(versions[a] | versions[b])}
    assert alike and alike <= {tuple(r) for r in met}
    assert len(met) < len(alike) + 60 * 59 / 2 / 2


def test_one_of_repeated_rows_is_kept(spark):
    # Made-up rows: one occurs twice, and another has the same text.
    rows = [(1, "some words that occur twice here"), (1, "some words that occur twice here"), (2, "some words that occur twice here"), (3, "other words")]
    folder = saved(spark, rows)
    assert sorted((r.doc_id, r.kept) for r in near_duplicates.near_duplicates(spark, folder).collect()) == [(1, False), (1, True), (2, False), (3, True)]
    left = near_duplicates.keep_one_each(spark.read.parquet(folder + "/documents.parquet"))
    assert sorted(r.doc_id for r in left.collect()) == [1, 3]


def test_components_of_stars_and_paths(spark):
    path = [(i, i + 1) for i in range(10, 40)]
    star = [(100, i) for i in range(101, 130)] + [(99, 129)]
    found = near_duplicates.connected(spark.createDataFrame(path + star, "src long, dst long")).collect()
    assert {r.node: r.label for r in found} == {i: 10 for i in range(10, 41)} | {i: 99 for i in range(99, 130)}


def test_four_of_five_words_match(spark):
    rows = spark.createDataFrame([(1, "one two three four"), (2, "one two three four five"), (3, "one two three six")], "doc_id long, text string")
    assert sorted(r.doc_id for r in line_dedup.without_repeated_lines(rows).collect()) == [1, 3]


def test_private_data(spark, sf001):
    # The e-mail address, numbers and key are made up.
    text = "é a.b@mail.example.org, 10.0.0.255 1.2.3.256, 4111 1111 1111 1111 +1 (555) 010-9999 token = \"0123456789abcdef0123456789abcdef\""
    rows = spark.createDataFrame([(1, text), (2, None), (3, "plain words")], "doc_id long, text string")
    kinds = list(private_data.PATTERNS)
    found = {(kinds[r.kind], text[r.start : r.end]) for r in private_data.find_private_data(rows).collect()}
    assert found == {("email", "a.b@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"), ("secret", "0123456789abcdef0123456789abcdef")}
    assert private_data.private_data(spark, sf001).count() == len(documents(spark, sf001))


def test_repetition_measures():
    draw = random.Random(1)
    texts = ["", " ", "a", "x\ny\nx\n \n"] + [" ".join(draw.choice("abc") for _ in range(draw.randrange(60))) for _ in range(60)]
    for text, row in zip(texts, repetition.measure(texts).itertuples()):
        words = text.split()
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
        longest = max((n for n in range(len(words)) if len({tuple(words[i : i + n]) for i in range(len(words) - n + 1)}) < len(words) - n + 1), default=0)
        assert (row.n_words, row.n_repeat_words, row.longest_repeat) == (len(words), len(repeated), longest)


def test_shards_are_even_and_gapless(spark, sf001):
    rows = sharding.shard_documents(spark, sf001, shards=6).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 6 and sizes.max() - sizes.min() <= 2 * rows["size"].max()
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])


def test_models_on_held_out_and_planted_texts(spark, sf01):
    labels = spark.read.parquet(sf01 + "/labels.parquet")
    scored = quality_ranking.quality_scores(spark, sf01).join(labels, "doc_id").filter("held_out")
    assert scored.filter("predicted = quality").count() >= 0.95 * scored.count()
    judged = toxicity.toxicity(spark, sf01).withColumnRenamed("toxic", "found").join(labels, "doc_id")
    assert judged.filter("found AND toxic = 0").count() <= 0.01 * judged.count()
    assert judged.filter("found AND toxic = 1").count() >= 0.5 * judged.filter("toxic = 1").count()


def test_quality_training_sends_no_text_to_the_labels(spark, sf001, monkeypatch):
    plans, store = [], quality_ranking.stored
    monkeypatch.setattr(quality_ranking, "stored", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or store(df))
    quality_ranking.quality_scores(spark, sf001)
    joins = [plan for plan in plans if "Join" in plan]
    assert joins and not any("text#" in plan for plan in joins)


def test_quality_learns_from_every_label(spark):
    # Made-up documents: 30,000 plain good ones, as many shouted bad ones.
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.expr("if(id % 2 = 0, concat('plain words ', id), concat('LOUD WORDS!!! ', id))").alias("text"))
    labels = docs.select("doc_id", (1 - F.col("doc_id") % 2).alias("quality"))
    model = quality_ranking.train(docs, labels)
    length = docs.agg(F.avg(quality_ranking.style_column(F.col("text"))[10])).first()[0]
    assert abs(model.mean[10] - length) < 1e-12  # the mean over all texts, not over some
    judged = docs.join(labels, "doc_id").withColumn("score", quality_ranking.score_column(model, F.col("text")))
    assert judged.filter((F.col("score") >= quality_ranking.THRESHOLD) != (F.col("quality") == 1)).count() == 0


def test_odd_and_empty_tables(spark, odd):
    items = spark.createDataFrame([(1, "same words here"), (None, None)], "item_id long, text string")
    steps = {
        "rules": repetition.keep_good,
        "lines": line_dedup.without_repeated_lines,
        "near": near_duplicates.keep_one_each,
        "benchmark": lambda d: decontamination.without_benchmark(d, items),
    }
    left = {"rules": [], "lines": [1, 2, 3, 5, 6], "near": [1, 3, 5, 6], "benchmark": [1, 2, 5, 6]}
    for name, step in steps.items():
        kept = step(odd)
        assert kept.columns == odd.columns and step(odd.limit(0)).count() == 0
        assert sorted(r.doc_id for r in kept.collect()) == left[name], name
    assert sharding.shard(odd, 2).count() == len(ODD) and sharding.shard(odd.limit(0), 2).count() == 0
    assert private_data.find_private_data(odd.limit(0)).count() == 0
