"""Finds personal data and secrets in texts, with labels from several weak sources.

E-mail and network addresses, card numbers and phone numbers have exact forms
and are always reported. Secrets such as access tokens have none: any long run
of letters and digits may be one. Labelers with little knowledge each (the
form of the run, a word list before it, its punctuation, its mix of
characters) vote on every such run of the corpus. Expectation-maximisation
estimates from the votes alone how reliable each labeler is, and a logistic
classifier trained on its result decides which runs are reported.

Texts are searched with built-in expressions. Only the counts of the possible
vote patterns, at most 2 to the number of labelers, reach the driver.

Defined cases: a NULL or empty text has no spans; ``doc_id`` names a document,
so rows that share one share their spans.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.llm.checkpoints import checkpointed

# Kinds in the order in which spans are listed. The possessive forms match
# what plain ones do, in linear time on long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
}
EXACT = tuple(PATTERNS)[:4]
_NEEDS = {"email": "@", "phone": "+"}
_BYTE_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$"


# What each labeler looks for in a run of letters and digits, or in the text before it.
LABELERS = {
    "form": ("found", r"^[0-9a-fA-F]{32,}$|^(?:ghp_|sk_|pk_|xox|eyJ|AKIA)"),
    "word_list": ("before", r"(?i)(?:token|secret|password|passwd|key|auth|bearer|credentials?)\W*$"),
    "punctuation": ("before", r"[=:]\s*[\"']?$"),
    "mix": ("found", r"^(?=(?:.*?[0-9]){4})(?=(?:.*?[A-Za-z]){3})"),
}


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def value(place: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - place + 1, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, place: total + value(place)) % 10 == 0


def matches(docs: DataFrame) -> DataFrame:
    """Every match of every pattern: ``doc_id``, ``kind`` (its number), ``start``, ``end``, ``found`` and the text ``before``.

    A text is split at the matches, so positions are sums of lengths, in
    characters and with the end excluded.
    """
    text = F.col("text")

    def pieces(number: int, kind: str) -> Column:
        likely = F.contains(text, F.lit(_NEEDS[kind])) if kind in _NEEDS else text.rlike("[0-9]")
        found = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0)).alias("found")
        return F.struct(F.lit(number).alias("kind"), F.when(likely, F.arrays_zip(found, F.split(text, PATTERNS[kind]).alias("before"))).alias("pieces"))

    kinds = docs.select("doc_id", F.explode_outer(F.array(*(pieces(n, k) for n, k in enumerate(PATTERNS)))).alias("k"))
    each = kinds.filter("size(k.pieces) > 1").select("doc_id", "k.kind", F.posexplode_outer("k.pieces").alias("nth", "piece"))
    each = each.select("doc_id", "kind", "nth", "piece.found", F.length("piece.before").alias("gap"), F.right("piece.before", F.lit(40)).alias("before"))
    so_far = Window.partitionBy("doc_id", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    placed = each.filter("found IS NOT NULL").withColumn("end", F.sum(F.col("gap") + F.length("found")).over(so_far))
    return placed.select("doc_id", "kind", (F.col("end") - F.length("found")).alias("start"), "end", "found", "before")


def is_exact() -> Column:
    """Whether a match of an exact kind meets the rule that its pattern cannot state."""
    number = {k: F.col("kind") == n for n, k in enumerate(PATTERNS)}
    digits = F.regexp_replace("found", "[^0-9]", "")
    return (
        F.when(number["email"], True)
        .when(number["ip"], F.col("found").rlike(_BYTE_PARTS))
        .when(number["card"], F.length(digits).between(16, 19) & luhn(F.when(F.length(digits).between(16, 19), digits)))
        .when(number["phone"], F.length(digits).between(8, 15))
        .otherwise(False)
    )


def estimate(votes: dict[tuple[bool, ...], int], rounds: int = 50) -> dict[tuple[bool, ...], float]:
    """The probability that a run with each vote pattern is a secret, by expectation-maximisation.

    The labelers are taken as independent given the truth; the majority vote
    is the first guess, and one made-up vote each way keeps rates off 0 and 1.
    """
    truth = {v: (sum(v) + 0.5) / (len(v) + 1) for v in votes}
    for _ in range(rounds):
        yes = sum(n * truth[v] for v, n in votes.items())
        no = sum(n * (1 - truth[v]) for v, n in votes.items())
        prior = log((yes + 1) / (no + 1))
        rates = []
        for i in range(len(next(iter(votes)))):
            hit = sum(n * truth[v] for v, n in votes.items() if v[i])
            false = sum(n * (1 - truth[v]) for v, n in votes.items() if v[i])
            rates.append((max((hit + 1) / (yes + 2), 0.5), min((false + 1) / (no + 2), 0.5)))
        for v in votes:
            odds = prior + sum(log(h / f) if x else log((1 - h) / (1 - f)) for x, (h, f) in zip(v, rates))
            truth[v] = 1 / (1 + exp(-max(-50.0, min(50.0, odds))))
    return truth


def train(votes: dict[tuple[bool, ...], int], truth: dict[tuple[bool, ...], float], steps: int = 2000) -> list[float]:
    """Weights (the constant first) of a logistic classifier of the vote patterns."""
    weights = [0.0] * (len(next(iter(votes))) + 1)
    total = sum(votes.values())
    for _ in range(steps):
        gradient = [0.001 * w for w in weights]
        for v, n in votes.items():
            x = (1.0, *map(float, v))
            error = 1 / (1 + exp(-sum(w * xi for w, xi in zip(weights, x)))) - truth[v]
            gradient = [g + n / total * error * xi for g, xi in zip(gradient, x)]
        weights = [w - g for w, g in zip(weights, gradient)]
    return weights


def find_private_data(docs: DataFrame) -> DataFrame:
    """All reported spans: ``doc_id``, ``kind``, ``start``, ``end``."""
    voted = matches(docs).select("doc_id", "kind", "start", "end", is_exact().alias("exact"), *(F.col(of).rlike(p).alias(k) for k, (of, p) in LABELERS.items()))
    voted = checkpointed(voted.filter(F.col("exact") | (F.col("kind") >= len(EXACT))))
    counts = voted.filter(~F.col("exact")).groupBy(*LABELERS).count().collect()
    chosen = F.col("exact")
    if counts:
        votes = {tuple(r)[:-1]: r["count"] for r in counts}
        weights = train(votes, estimate(votes))
        score = sum((F.col(k).cast("double") * w for k, w in zip(LABELERS, weights[1:])), F.lit(weights[0]))
        chosen = chosen | (score > 0)
    return voted.filter(chosen).select("doc_id", "kind", "start", "end")


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    kind, base = F.col("kind"), F.col("kind") < len(EXACT)
    name = F.element_at(F.array(*map(F.lit, PATTERNS)), kind + 1)
    span = F.struct("kind", "start", F.concat_ws(":", name, "start", "end").alias("span"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(spans), lambda s: s.span), ",")

    found = find_private_data(docs).groupBy("doc_id").agg(
        *(F.count_if(kind == n).alias(f"n_{k}") for n, k in enumerate(EXACT)),
        F.sha2(listed(F.collect_list(F.when(base, span))).cast("binary"), 256).alias("base_sha256"),
        listed(F.collect_list(span)).alias("spans"),
    )
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id",
        *(F.coalesce(f"n_{k}", F.lit(0)).alias(f"n_{k}") for k in EXACT),
        F.coalesce("base_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
    )
