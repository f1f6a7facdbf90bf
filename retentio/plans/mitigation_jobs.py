"""Fairness mitigation jobs on the stand-in score: a recall-parity threshold optimiser, a classifier
trained for recall parity, and a comparison of decision rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.config import CAPACITY
from retentio.functions.ordering import rank_counts
from retentio.operators import evaluation as ev
from retentio.operators import fairness as fa
from retentio.operators import models as md
from retentio.operators.parity import ParityModel, recall_parity_model
from retentio.plans.prep_jobs import click_window_table
from retentio.plans.scored import KEYS, scored_rows
from retentio.sources.tables import cleaned

GROUP = "gender"
GROUPS = ("M", "F")
TPR_GRID = [i / 100 for i in range(1, 101)]


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_rows(spark, data_dir).where(F.col(GROUP).isin(*GROUPS))


def recall_parity_thresholds(df: DataFrame, score: str, label: str, group: str, grid=TPR_GRID) -> DataFrame:
    """For each common recall target t, each group's highest threshold reaching recall t, and the
    overall balanced accuracy of flagging at those thresholds.  Work is on per-group ROC tables
    (counts per distinct score); each target meets the one score per group at which it is first reached."""
    spark = df.sparkSession
    roc = rank_counts(df, score, label, [group], descending=True).select(
        group, score, "cum_pos", "cum_neg", "tot_pos", "tot_neg",
        (F.col("cum_pos") / F.col("tot_pos")).alias("tpr"),
        ((F.col("cum_pos") - F.col("pos")) / F.col("tot_pos")).alias("before"))
    targets = F.broadcast(spark.createDataFrame([(float(t),) for t in grid], "t double"))
    first_reached = (F.col("tpr") >= F.col("t") - 1e-12) & (F.col("before") < F.col("t") - 1e-12)
    per = roc.join(targets, first_reached).select("t", group, F.col(score).alias("threshold"), "cum_pos", "cum_neg",
                                                  "tot_pos", "tot_neg")
    n_groups = len(df.select(group).distinct().collect())
    overall = per.groupBy("t").agg(
        F.count(F.lit(1)).alias("_g"), F.sum("cum_pos").alias("tp"), F.sum("cum_neg").alias("fp"),
        F.sum("tot_pos").alias("p"), F.sum("tot_neg").alias("n")).where(F.col("_g") == n_groups) \
        .withColumn("balanced_accuracy", (F.col("tp") / F.col("p") + (F.lit(1.0) - F.col("fp") / F.col("n"))) / 2)
    return per.join(overall.select("t", "balanced_accuracy"), "t")


def _rule_metrics(df: DataFrame, rule: str, flag: str, score: str = "s", label: str = "y") -> DataFrame:
    y, f = F.col(label) == 1, F.col(flag)
    overall = df.agg(F.avg(f.cast("int")).alias("flag_rate"),
                     ev.ratio(F.count_if(y & f), F.count_if(y)).alias("recall"),
                     ev.ratio(F.count_if(y & f), F.count_if(f)).alias("precision"))
    per_group = df.groupBy(GROUP).agg(ev.ratio(F.count_if(y & f), F.count_if(y)).alias("r"))
    gap = per_group.agg((F.max("r") - F.min("r")).alias("recall_gap"))
    auc = ev.auc(df.withColumn("_g", F.lit(1)), score, label, ["_g"]).select("auc")
    return overall.crossJoin(gap).crossJoin(auc).select(F.lit(rule).alias("rule"), "*")


def threshold_optimizer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall-parity gender thresholds at the best balanced accuracy (no capacity limit) against
    the single capacity threshold: flag rate, recall, precision, recall gap, AUC and thresholds."""
    rows = _rows(spark, data_dir)
    table = recall_parity_thresholds(rows, "s", "y", GROUP)
    best_t = table.agg(F.max_by("t", F.struct("balanced_accuracy", F.negative(F.col("t"))))).scalar()
    chosen = table.where(F.col("t") == best_t).select(GROUP, F.col("threshold").alias("group_threshold"))
    opt = rows.join(F.broadcast(chosen), GROUP, "left").withColumn("flag", F.col("s") >= F.col("group_threshold"))
    cap = ev.flag_at_capacity(rows, "s", [], CAPACITY)
    thresholds = chosen.groupBy().agg(F.map_from_entries(F.collect_list(F.struct(GROUP, "group_threshold")))
                                      .alias("thresholds"))
    return _rule_metrics(opt, "threshold_optimizer", "flag").crossJoin(thresholds).unionByName(
        _rule_metrics(cap, "single_capacity_threshold", "flag").crossJoin(
            cap.agg(F.create_map(F.lit("all"), F.first("threshold")).alias("thresholds"))))


def _training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learner-level inputs available at decision time (no protected attribute)."""
    rows = _rows(spark, data_dir)
    info = cleaned(spark, data_dir, "student_info").select(*KEYS, "num_of_prev_attempts", "studied_credits")
    clicks = click_window_table(spark, data_dir)
    return rows.join(info, KEYS, "left").join(clicks, KEYS, "left").na.fill(0).na.fill(-1, ["first_active_day"])


EG_FEATURES = ["num_of_prev_attempts", "studied_credits", "clicks_pre_start", "clicks_0_29", "clicks_wk1",
               "clicks_wk2", "clicks_wk3", "clicks_wk4", "active_days_0_29", "distinct_sites_0_29",
               "first_active_day"]


def parity_model(spark: SparkSession, data_dir: str, rounds: int = 30) -> tuple[ParityModel, DataFrame]:
    """The recall-parity model and every row's score by it."""
    data = _training_frame(spark, data_dir)
    prepared = md.preprocessing(EG_FEATURES).fit(data).transform(data).select(*KEYS, GROUP, "y", "features").checkpoint()
    model = recall_parity_model(prepared, "y", GROUP, GROUPS, CAPACITY, rounds=rounds)
    return model, prepared.select(*KEYS, GROUP, "y", model.score().alias("s"))


def exponentiated_gradient_mitigation(spark: SparkSession, data_dir: str, rounds: int = 30) -> DataFrame:
    """Round by round, recall by gender and its gap when the capacity share is flagged, the weight of each gender's
    positives, and which round's model was chosen."""
    model, _ = parity_model(spark, data_dir, rounds)
    rows = [(k, *map(r.recall.get, GROUPS), r.gap, *map(r.price.get, GROUPS), k == model.chosen)
            for k, r in enumerate(model.rounds)]
    return spark.createDataFrame(rows, "round int, recall_m double, recall_f double, recall_gap double, "
                                       "weight_m double, weight_f double, chosen boolean")


def mitigation_comparison(spark: SparkSession, data_dir: str, rounds: int = 30) -> DataFrame:
    """Single threshold, equal-opportunity group thresholds, the recall-parity optimiser and the
    recall-parity model compared by flag rate, recall, precision, recall gap and AUC."""
    rows = _rows(spark, data_dir)
    cap = ev.flag_at_capacity(rows, "s", [], CAPACITY)
    eo = fa.equal_opportunity_thresholds(rows, "s", "y", GROUP, GROUPS, CAPACITY).select(
        GROUP, F.col("threshold").alias("gt"))
    grp = rows.join(F.broadcast(eo), GROUP, "left").withColumn("flag", F.col("s") >= F.col("gt"))
    table = recall_parity_thresholds(rows, "s", "y", GROUP)
    best_t = table.agg(F.max_by("t", F.struct("balanced_accuracy", F.negative(F.col("t"))))).scalar()
    opt_t = table.where(F.col("t") == best_t).select(GROUP, F.col("threshold").alias("ot"))
    opt = rows.join(F.broadcast(opt_t), GROUP, "left").withColumn("flag", F.col("s") >= F.col("ot"))
    _, scored = parity_model(spark, data_dir, rounds)
    constrained = ev.flag_at_capacity(scored, "s", [], CAPACITY)
    return (_rule_metrics(cap, "single_threshold", "flag")
            .unionByName(_rule_metrics(grp, "group_thresholds", "flag"))
            .unionByName(_rule_metrics(opt, "threshold_optimizer", "flag"))
            .unionByName(_rule_metrics(constrained, "constrained_model", "flag")))
