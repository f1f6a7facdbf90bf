"""Quality rules whose cutoffs come with a guarantee, in DataFrame functions only.

Simple measures of a text (symbols, shouting, repeated lines, repeated phrases) reject it when they
pass a cutoff.  Cutoffs are not hand-picked: on labelled documents, and for each stratum apart, a
cutoff is allowed only if an exact binomial test shows that it rejects less than a set share of good
documents.  Cutoffs of a rule are tested from the laxest on, stopping at the first that fails; the
error level is divided among rules and strata, so all guarantees hold together.  Of the allowed
cutoffs the one that rejects most bad documents is used, and none where too few labels exist.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.llm.common import staged

SPACE = r"[\x20\x09-\x0D]+"
VISIBLE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
PHRASE = 5                     # words in a window that counts as repeated
MIN_WORDS = 10
MAX_REPEATED = 20              # percent of words in repeated windows
FALSE_REJECTION = 0.02         # share of good documents that all rules together may reject
ERROR_LEVEL = 0.05             # chance that any guarantee fails

# Cutoffs of each rule from the laxest to the strictest; a document above one is rejected.
CUTOFFS = {
    "symbols_per_word": (2.0, 1.0, 0.5, 0.3, 0.2, 0.1),
    "shouts_per_word": (2.0, 1.0, 0.5, 0.3, 0.2, 0.1),
    "repeated_lines": (0.8, 0.6, 0.4, 0.3, 0.2),
    "repeated_words": (0.15, 0.1, 0.05),
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Number of words in windows of five words that occur twice or more in the text."""
    def covered(windows: Column) -> Column:
        marked = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        twice = let(marked, lambda m: F.sort_array(F.transform(F.filter(m, lambda x, k: (
            x["w"].eqNullSafe(F.get(m, k - 1)["w"]) | x["w"].eqNullSafe(F.get(m, k + 1)["w"]))), lambda x: x["i"])))
        return let(twice, lambda at: F.aggregate(
            F.transform(at, lambda i, k: F.when(k == 0, PHRASE).otherwise(F.least(F.lit(PHRASE), i - F.get(at, k - 1)))),
            F.lit(0), lambda total, x: total + x))

    def windows(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - PHRASE),
                           lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(PHRASE)]))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    found = let(hashes, lambda h: let(windows(h), lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0)))
    return F.when(F.size(words) >= PHRASE, found).otherwise(0).cast("long")


def measure(docs: DataFrame, stratum: str, carry: bool) -> DataFrame:
    """Counts of every text; with ``carry`` the whole row rides along as ``doc``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    kept = [F.struct("*").alias("doc")] if carry else []
    base = docs.select(*kept, F.col("doc_id").alias("doc_id"), F.col(stratum).cast("string").alias("stratum"),
                       text.alias("body"))
    split = base.withColumn("words", F.array_remove(F.split("body", SPACE), ""))
    lines = F.filter(F.split("body", "\n"), lambda x: x.rlike(VISIBLE))
    return split.select(
        *(["doc"] if carry else []), "doc_id", "stratum", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.length("body") - F.length(F.replace("body", F.lit("!"), F.lit("")))).cast("long").alias("n_shouts"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
        .alias("lines"), repeated_words(F.col("words")).alias("n_repeat_words")) \
        .withColumns({"n_lines": F.col("lines.n").cast("long"), "n_dup_lines": F.col("lines.dup").cast("long")}) \
        .drop("lines")


def rule_values() -> dict[str, Column]:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {"symbols_per_word": F.col("n_symbols") / words, "shouts_per_word": F.col("n_shouts") / words,
            "repeated_lines": F.col("n_dup_lines") / lines, "repeated_words": F.col("n_repeat_words") / words}


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), exact for k below n p and 1 from there on."""
    log_choose = F.when(k == 0, 0.0).otherwise(F.aggregate(
        F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1).cast("long"))), F.lit(0.0),
        lambda total, j: total + F.log((n - k + j) / j)))
    last = F.exp(log_choose + k * math.log(p) + (n - k) * math.log1p(-p))
    ratio = (1 - p) / p
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))
    below = F.when(k == 0, 1.0).otherwise(F.aggregate(
        F.sequence(F.greatest(k, F.lit(1).cast("long")), F.lit(1).cast("long"), F.lit(-1).cast("long")), start,
        lambda acc, i: let(acc["term"] * i / (n - i + 1) * ratio,
                           lambda t: F.struct(t.alias("term"), (acc["total"] + t).alias("total"))),
        lambda acc: acc["total"]))
    return F.when(k >= n * p, 1.0).otherwise(last * below)


def risk_controlled_cutoffs(measured: DataFrame, labels: DataFrame, false_rejection: float = FALSE_REJECTION,
                            error_level: float = ERROR_LEVEL) -> DataFrame:
    """One row per stratum: the cutoff of each rule, null where none is allowed or none helps.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  Of repeated labels the lowest counts;
    null labels and ids are left out.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id") \
        .agg(F.min("quality").alias("quality"))
    passed_base = measured.where(~base_failed())       # what the base rules reject needs no cutoff
    values = rule_values()
    rows = passed_base.select("doc_id", "stratum", *[v.alias(r) for r, v in values.items()]).join(known, "doc_id")
    good, bad = F.col("quality") == 1, F.col("quality") == 0
    sums = {f"{side}_{r}_{k}": F.count_if(which & (F.col(r) > c)) for r, cs in CUTOFFS.items()
            for k, c in enumerate(cs) for side, which in (("good", good), ("bad", bad))}
    counts = rows.groupBy("stratum").agg(F.count_if(good).alias("n"), *[v.alias(c) for c, v in sums.items()])
    tests = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(k).alias("place"), F.lit(c).alias("cutoff"),
                                         F.col(f"good_{r}_{k}").alias("false"), F.col(f"bad_{r}_{k}").alias("caught"))
                                for r, cs in CUTOFFS.items() for k, c in enumerate(cs)]))
    n_strata = F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))     # one row per stratum
    grid = counts.withColumn("strata", n_strata).select("stratum", "n", "strata", tests.alias("t")) \
        .select("stratum", "n", "strata", "t.*")
    chance = binomial_tail(F.col("n"), F.col("false"), false_rejection / len(CUTOFFS))
    holds = (chance <= error_level / len(CUTOFFS) / F.col("strata")).cast("int")
    so_far = Window.partitionBy("stratum", "rule").orderBy("place")
    allowed = grid.withColumn("holds", holds).withColumn("allowed", F.min("holds").over(so_far)) \
        .where("allowed = 1 and caught > 0")
    best = allowed.groupBy("stratum").agg(*[F.max(F.when(F.col("rule") == r, F.struct("caught", "cutoff")))["cutoff"]
                                            .alias(f"cut_{r}") for r in CUTOFFS])
    return staged(best, "quality-cutoffs")


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", carry: bool = False,
          false_rejection: float = FALSE_REJECTION, error_level: float = ERROR_LEVEL) -> DataFrame:
    """Measures and verdict of every document.

    One row per row of ``docs``: ``doc_id``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words``, ``base_failed``
    (too short or mostly repetition) and ``kept``.  Null texts have no words and fail.  Documents
    without a stratum form one of their own; other columns are ignored, or ride along whole in ``doc``
    with ``carry``.  An empty table gives an empty result; without labels only the base rules decide.
    """
    measured = staged(measure(docs, stratum, carry), "quality-measures")
    cutoffs = risk_controlled_cutoffs(measured, labels, false_rejection, error_level) \
        .withColumnRenamed("stratum", "_stratum")
    over = F.lit(False)
    for rule, value in rule_values().items():
        over = over | F.coalesce(value > F.col(f"cut_{rule}"), F.lit(False))
    return measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("_stratum")), "left").select(
        *(["doc"] if carry else []), "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), (~base_failed() & ~over).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The rows of ``docs`` that pass the rules, columns unchanged."""
    return judge(docs, labels, stratum, carry=True).where("kept").select("doc.*")
