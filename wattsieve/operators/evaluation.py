"""Metrics for evaluating detectors and rankings against ground truth."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc_nulls_last,
    lit,
    struct,
    try_divide,
    when,
)

from wattsieve.functions.dates import explode_date_range
from wattsieve.functions.frames import (
    aggregate_cases,
    frame_from_values,
    alias_columns,
    merge_by_key,
)
from wattsieve.functions.quantiles import exact_quantiles
from wattsieve.functions.ranking import SortOrder, with_running_totals, top_n
from wattsieve.functions.robust import TOLERANCE
from wattsieve.functions.runs import with_chain_numbers
from wattsieve.operators.hybrid import is_candidate
from wattsieve.operators.risk import inspection_order
from wattsieve.operators.rolling import with_rolling_scores
from wattsieve.settings import RollingSettings
from wattsieve.sources.tables import READING_KEY

TRUTH_COLUMN = "generated_anomaly"


def _confusion_counts(flag: Column, label: Column) -> dict[str, Column]:
    """Build confusion matrix aggregates, treating null flags as false and ignoring null labels."""
    flag = coalesce(flag, lit(False))
    conditions = {
        "tn": ~flag & ~label,
        "fp": flag & ~label,
        "fn": ~flag & label,
        "tp": flag & label,
    }
    return {name: count_if(condition) for name, condition in conditions.items()}


def _with_precision_and_recall(counts: DataFrame) -> DataFrame:
    def compute_tp_ratio(error_col):
        return coalesce(try_divide("tp", col("tp") + col(error_col)), lit(0.0))

    return counts.withColumns(
        {
            "precision_score": compute_tp_ratio("fp"),
            "recall_score": compute_tp_ratio("fn"),
        }
    )


def confusion_metrics(
    df: DataFrame, flag: str, label_col: str = TRUTH_COLUMN, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts, precision and recall; ratios with a zero denominator are 0."""
    counts = df.groupBy(*by).agg(
        *alias_columns(**_confusion_counts(col(flag), col(label_col)))
    )
    return _with_precision_and_recall(counts)


def precision_at(
    df: DataFrame, order: SortOrder, label_col: str, capacities: Sequence[int]
) -> DataFrame:
    """Return one row with ``precision_at_<k>`` per capacity, using all rows if there are fewer than k."""
    top_rows = top_n(df, order, max(capacities))
    label = col(label_col).cast("double")
    return top_rows.agg(
        *[
            avg(when(col("place") <= k, label)).alias(f"precision_at_{k}")
            for k in capacities
        ]
    )


def roc_auc(
    df: DataFrame, score: str, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact ROC AUC as the fraction of correctly ordered positive-negative pairs.

    Ties count as half. Pairs are counted per distinct score and never materialized. Rows with a null
    score or label are excluded, and the result is null unless both classes are present.
    """
    score_counts = (
        df.dropna(subset=[score, label_col])
        .groupBy(*by, score)
        .agg(
            *alias_columns(
                true_rows=count_if(label_col), false_rows=count_if(~col(label_col))
            )
        )
    )
    cumulative = with_running_totals(
        score_counts, [score], {"false_so_far": col("false_rows")}, by
    )
    u_statistic = F.sum(
        col("true_rows") * (col("false_so_far") - col("false_rows") / 2)
    )
    positives, negatives = (
        coalesce(F.sum(c), lit(0)) for c in ("true_rows", "false_rows")
    )
    auc = try_divide(u_statistic, positives.cast("double") * negatives)
    return cumulative.groupBy(*by).agg(
        *alias_columns(positives=positives, negatives=negatives, roc_auc=auc)
    )


def compare_scores(
    df: DataFrame, scores: Mapping[str, Column], label_col: str, name_col: str
) -> DataFrame:
    """Compute ``roc_auc`` for several scores, returning one row per score, identified by ``name_col``."""
    unpivoted = df.unpivot([label_col], alias_columns(**scores), name_col, "score")
    frames = [
        frame_from_values(df.sparkSession, name_col, scores),
        roc_auc(unpivoted, "score", label_col, [name_col]),
    ]
    return merge_by_key(frames, [name_col]).fillna(0, ["positives", "negatives"])


def detector_quality(
    scored: DataFrame, flag: str, score: str, capacities: Sequence[int] = (100, 500)
) -> DataFrame:
    """Return one row with a detector's confusion metrics and precision at k on labelled days."""
    labelled = scored.filter(col(TRUTH_COLUMN).isNotNull())
    order = [desc_nulls_last(score), *READING_KEY]
    return merge_by_key(
        [
            confusion_metrics(labelled, flag),
            precision_at(labelled, order, TRUTH_COLUMN, capacities),
        ]
    )


def _unpivot_detector_flags(hybrid: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot the rolling, STL and hybrid flags into ``detector`` and ``flag`` columns."""
    flags = alias_columns(
        rolling=col("predicted_anomaly"),
        stl=col("stl_predicted_anomaly"),
        hybrid=col("hybrid_candidate"),
    )
    return hybrid.unpivot(list(id_cols), flags, "detector", "flag")


def compare_detectors(hybrid: DataFrame, segment: str = "customer_type") -> DataFrame:
    """Compute rolling, STL and hybrid confusion metrics per segment; null segments become "unknown"."""
    labelled = hybrid.filter(col(TRUTH_COLUMN).isNotNull()).fillna("unknown", [segment])
    return confusion_metrics(
        _unpivot_detector_flags(labelled, [segment, TRUTH_COLUMN]),
        "flag",
        by=["detector", segment],
    )


def recall_by_kind(
    scored: DataFrame, gap_days: int = 2, drift_days: int = 7
) -> DataFrame:
    """Compute each detector's recall on true spike, drop and drift days.

    An episode with at least ``drift_days`` true anomaly days is a drift. Any other anomaly day is a
    spike if its consumption is above the meter's mean, and a drop otherwise.
    """
    kwh = col("consumption_kwh")
    means = scored.groupBy("meter_id").agg(avg(kwh).alias("mean_kwh"))
    anomaly_days = with_chain_numbers(
        scored.filter(TRUTH_COLUMN).join(means, "meter_id"), gap_days
    )
    episode_length = count("*").over(Window.partitionBy("meter_id", "chain_no"))
    kind = when(episode_length >= drift_days, "drift").when(
        kwh > col("mean_kwh"), "spike"
    )
    classified = anomaly_days.withColumn("anomaly_kind", kind.otherwise("drop"))
    return (
        _unpivot_detector_flags(classified, ["anomaly_kind"])
        .groupBy("detector", "anomaly_kind")
        .agg(*alias_columns(true_days=count("*"), flagged_days=count_if("flag")))
        .withColumn("recall_score", col("flagged_days") / col("true_days"))
    )


def sweep_rolling(
    readings: DataFrame,
    windows: Sequence[int] = (7, 14, 28),
    threshold_tenths: Sequence[int] = (20, 25, 30, 35),
) -> DataFrame:
    """Compute rolling detector confusion metrics for every window and threshold, using one sort."""
    score_settings = {f"score_{size}": RollingSettings(window=size) for size in windows}
    cases = [
        alias_columns(
            window_rows=lit(size),
            threshold_tenths=lit(tenths),
            **_confusion_counts(
                col(f"score_{size}") > tenths / 10 + TOLERANCE, col(TRUTH_COLUMN)
            ),
        )
        for size in windows
        for tenths in threshold_tenths
    ]
    return _with_precision_and_recall(
        aggregate_cases(with_rolling_scores(readings, score_settings), cases)
    )


def sweep_hybrid_quantile(
    scored: DataFrame, permilles: Sequence[int] = (900, 950, 980, 990, 995, 999)
) -> DataFrame:
    """Compute the hybrid rule's alert volume and confusion metrics for several global quantiles.

    All thresholds are aggregated per meter in one scan, which also yields distinct meter counts.
    """
    thresholds = exact_quantiles(
        scored, "stl_anomaly_score", [p / 1000 for p in permilles]
    )
    meter_aggs, cases = [], []
    for permille, threshold in zip(permilles, thresholds):
        flag, counts_col = is_candidate(threshold), f"at_{permille}"
        counts = {
            "hybrid_days": count_if(flag),
            **_confusion_counts(flag, col(TRUTH_COLUMN)),
        }
        meter_aggs.append(struct(*alias_columns(**counts)).alias(counts_col))
        totals = alias_columns(
            quantile_permille=lit(permille),
            stl_global_threshold=lit(threshold).cast("double"),
            hybrid_meters=count_if(col(f"{counts_col}.hybrid_days") > 0),
            **{
                name: coalesce(F.sum(f"{counts_col}.{name}"), lit(0)) for name in counts
            },
        )
        cases.append(totals)
    per_meter = scored.groupBy("meter_id").agg(*meter_aggs)
    return _with_precision_and_recall(aggregate_cases(per_meter, cases))


def match_episodes(
    readings: DataFrame, incidents: DataFrame, gap_days: int = 2
) -> DataFrame:
    """Group true anomaly days into episodes, with overlapping incident counts and detection delay."""
    day = col("reading_date")
    episodes = (
        with_chain_numbers(readings.filter(TRUTH_COLUMN), gap_days)
        .groupBy("meter_id", "chain_no")
        .agg(
            *alias_columns(
                start_date=F.min(day), end_date=F.max(day), true_days=count("*")
            )
        )
        .drop("chain_no")
    )
    # Date ranges overlap if they share a day, which turns the interval join into an equi-join.
    exploded_day = explode_date_range("start_date", "end_date").alias("day")
    incident_start = col("start_date").alias("incident_start")
    incident_days = incidents.select("meter_id", incident_start, exploded_day)
    delay = datediff(F.min("incident_start"), "start_date").cast("long")
    return (
        episodes.select("*", exploded_day)
        .join(incident_days, ["meter_id", "day"], "left")
        .groupBy(*episodes.columns)
        .agg(
            count_distinct("incident_start").alias("matching_incidents"),
            when(delay < 0, 0).otherwise(delay).alias("delay_days"),
        )
    )


def gain_curve(labelled_risk: DataFrame) -> DataFrame:
    """Compute precision, recall and lift of the inspection ranking at every possible capacity."""
    increments = {"capacity": lit(1), "hits": col("label").cast("int")}
    curve = with_running_totals(labelled_risk, inspection_order(), increments)
    precision = col("hits") / col("capacity")
    return curve.select(
        "capacity",
        "meter_id",
        "hits",
        *alias_columns(
            precision_at_k=precision,
            recall_at_k=try_divide("hits", "hits_total"),
            lift=try_divide(precision, try_divide("hits_total", "capacity_total")),
        ),
    )
