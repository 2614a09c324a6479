"""Classification metrics of a scored frame (label, prediction, score), per group.

Every metric is an aggregation; the ROC curve needs running totals over the
distinct scores, which run per score range (see ``ordering``) rather than in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.ordering import running_totals

EPS = 1e-15


def clipped(score: Column) -> Column:
    return F.least(F.greatest(score, F.lit(EPS)), F.lit(1.0 - EPS))


def log_loss_term(label: Column, score: Column) -> Column:
    s = clipped(score)
    return -(label * F.log(s) + (F.lit(1.0) - label) * F.log(F.lit(1.0) - s))


def accuracy_log_loss(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """n, share of correct predictions, and mean clipped log loss."""
    return scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                                   F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
                                   F.avg(log_loss_term(F.col("label").cast("double"), F.col("score"))).alias("log_loss"))


def confusion_matrix(scored: DataFrame, classes: Sequence = (0, 1)) -> DataFrame:
    """Counts per (label, prediction) over all class pairs, zero cells included, with shares of each label's rows."""
    aggs = [F.count_if((F.col("label") == F.lit(a)) & (F.col("prediction") == F.lit(b))).alias(f"_n{i}_{j}")
            for i, a in enumerate(classes) for j, b in enumerate(classes)]
    aggs += [F.count_if(F.col("label") == F.lit(a)).alias(f"_t{i}") for i, a in enumerate(classes)]
    rows = [F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"), F.col(f"_n{i}_{j}").alias("n"),
                     F.try_divide(F.col(f"_n{i}_{j}").cast("double"), F.col(f"_t{i}")).alias("share"))
            for i, a in enumerate(classes) for j, b in enumerate(classes)]
    return scored.agg(*aggs).select(F.inline(F.array(*rows)))


def score_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Positives and negatives per distinct score (partially aggregated before the shuffle)."""
    return scored.groupBy(*by, "score").agg(F.count_if(F.col("label") == 1).alias("pos"),
                                            F.count_if(F.col("label") == 0).alias("neg"))


def roc_points(scored: DataFrame) -> DataFrame:
    """(threshold, fpr, tpr) per distinct score, descending, plus the starting (null, 0, 0) point."""
    counts = score_counts(scored)
    totals = scored.agg(F.count_if(F.col("label") == 1).alias("P"), F.count_if(F.col("label") == 0).alias("N")).first()
    cum = running_totals(counts, "score", ["pos", "neg"], descending=True)
    P, N = totals["P"], totals["N"]
    pts = cum.select(F.col("score").alias("threshold"),
                     (F.col("cum_neg") / F.lit(N) if N else F.lit(None).cast("double")).alias("fpr"),
                     (F.col("cum_pos") / F.lit(P) if P else F.lit(None).cast("double")).alias("tpr"))
    start = scored.sparkSession.createDataFrame([(None, 0.0 if N else None, 0.0 if P else None)],
                                                "threshold double, fpr double, tpr double")
    return start.unionByName(pts)


def auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Area under the ROC curve per group: P(score⁺ > score⁻) + ½·P(tie); null when a class is absent.

    Equal to the trapezoid area over the ROC points. Per distinct score t it
    adds neg_t · (positives scoring above t + ½ · pos_t); the positives above
    come from range-partitioned running totals, not a single-task window.
    """
    by = list(by)
    cum = running_totals(score_counts(scored, by), "score", ["pos"], descending=True, by=by)
    return (cum.groupBy(*by).agg(F.sum(F.col("neg") * (F.col("cum_pos") - 0.5 * F.col("pos"))).alias("_u"),
                                 F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
            .select(*by, F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_u") / (F.col("_P") * F.col("_N")))
                    .alias("auc")))


def auc_single(scored: DataFrame) -> DataFrame:
    """AUC of one scored frame."""
    return auc(scored)


def roc_by(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """ROC points (threshold, fpr, tpr) per group, without the starting point."""
    by = list(by)
    counts = score_counts(scored, by)
    cum = running_totals(counts, "score", ["pos", "neg"], descending=True, by=by)
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    return cum.join(F.broadcast(totals), by).select(
        *by, F.col("score").alias("threshold"), F.try_divide(F.col("cum_neg").cast("double"), F.col("_N")).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("_P")).alias("tpr"))


def score_report(scored_by_model: dict, target: float = 0.95) -> DataFrame:
    """Accuracy, log loss, AUC, sensitivity threshold and class-1 precision and recall per model."""
    frames = [df.select(F.lit(name).alias("model"), "label", "prediction", "score") for name, df in scored_by_model.items()]
    every = frames[0]
    for f in frames[1:]:
        every = every.unionByName(f)
    base = accuracy_log_loss(every, ["model"])
    areas = auc(every, ["model"])
    roc = roc_by(every, ["model"]).where(F.col("tpr") > F.lit(target))
    best = roc.groupBy("model").agg(F.max_by(F.struct("threshold", "fpr"), "threshold").alias("_b")).select(
        "model", F.col("_b.threshold").alias("threshold"), (1 - F.col("_b.fpr")).alias("specificity"))
    pr = every.groupBy("model").agg(
        F.coalesce(F.try_divide(F.count_if((F.col("prediction") == 1) & (F.col("label") == 1)).cast("double"),
                                F.count_if(F.col("prediction") == 1)), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide(F.count_if((F.col("prediction") == 1) & (F.col("label") == 1)).cast("double"),
                                F.count_if(F.col("label") == 1)), F.lit(0.0)).alias("recall"))
    return (base.join(areas, "model").join(best, "model", "left").join(pr, "model")
            .select("model", "accuracy", "log_loss", "auc", "threshold", "specificity", "precision", "recall"))


def threshold_for_sensitivity(roc: DataFrame, target: float = 0.95) -> DataFrame:
    """Highest threshold with tpr strictly above ``target``; no row when none qualifies."""
    ok = roc.where(F.col("threshold").isNotNull() & (F.col("tpr") > F.lit(target)))
    best = ok.orderBy(F.desc("threshold")).limit(1)
    return best.select("threshold", F.col("tpr").alias("sensitivity"), (1 - F.col("fpr")).alias("specificity"), "fpr")


def classification_report(scored: DataFrame, classes: Sequence = (0, 1)) -> DataFrame:
    """Precision, recall, F1 and support per class, with macro and weighted averages (0/0 counts as 0)."""
    agg = scored.agg(F.count(F.lit(1)).alias("_total"), *[a for i, c in enumerate(classes) for a in (
        F.count_if((F.col("prediction") == F.lit(c)) & (F.col("label") == F.lit(c))).alias(f"_tp{i}"),
        F.count_if(F.col("prediction") == F.lit(c)).alias(f"_pp{i}"),
        F.count_if(F.col("label") == F.lit(c)).alias(f"_sup{i}"))])

    def safe(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b), F.lit(0.0))

    per = []
    for i, c in enumerate(classes):
        p = safe(F.col(f"_tp{i}"), F.col(f"_pp{i}"))
        r = safe(F.col(f"_tp{i}"), F.col(f"_sup{i}"))
        per.append((str(c), p, r, safe(2 * p * r, p + r), F.col(f"_sup{i}")))
    k = float(len(classes))
    total = F.col("_total")
    macro = ("macro avg", sum(x[1] for x in per) / k, sum(x[2] for x in per) / k, sum(x[3] for x in per) / k, total)
    weighted = ("weighted avg", safe(sum(x[1] * x[4] for x in per), total), safe(sum(x[2] * x[4] for x in per), total),
                safe(sum(x[3] * x[4] for x in per), total), total)
    rows = [F.struct(F.lit(n).alias("class"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                     s.cast("long").alias("support")) for n, p, r, f, s in per + [macro, weighted]]
    return agg.select(F.inline(F.array(*rows)))


def macro_f1(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Macro F1 over the classes present in the labels, per group (0/0 counts as 0)."""
    by = list(by)
    classes = scored.select(*by, F.col("label").alias("c")).distinct()
    tp = scored.where(F.col("label") == F.col("prediction")).groupBy(*by, F.col("label").alias("c")).agg(
        F.count(F.lit(1)).alias("tp"))
    pp = scored.groupBy(*by, F.col("prediction").alias("c")).agg(F.count(F.lit(1)).alias("pp"))
    sup = scored.groupBy(*by, F.col("label").alias("c")).agg(F.count(F.lit(1)).alias("sup"))
    t = classes.join(tp, [*by, "c"], "left").join(pp, [*by, "c"], "left").join(sup, [*by, "c"], "left").fillna(0)
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("pp")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("sup")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))
    return t.withColumn("f1", f1).groupBy(*by).agg(F.avg("f1").alias("macro_f1"))
