"""Rule-based customer segmentation from RFM scores, and marketing actions per segment."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    sequence,
    struct,
    when,
)

from tillwise.functions.labels import Rule, label_by_first_match
from tillwise.operators.rfm import SCORE_COLUMNS, TOP_SCORE, VALUE_COLUMNS
from tillwise.scaling.joins import join_lookup

UNMATCHED_SEGMENT = "Needs Attention"


@dataclass(frozen=True)
class SegmentRules:
    """Conditions on ``r``, ``f``, ``m`` and ``fm`` with their labels. The first match wins."""

    rules: Sequence[Rule]
    default: str = UNMATCHED_SEGMENT

    def label(self) -> Column:
        """Return an expression that maps the score columns to a segment label."""
        return label_by_first_match(self.rules, self.default)


# High-value customers with no recent purchases.
AT_RISK: Rule = ("r <= 2 AND fm >= 3", "At Risk")

# The standard segments. At-risk customers are classified as "Loyal"; to give them their own
# segment, insert AT_RISK before that rule.
DEFAULT_RULES = SegmentRules(
    [
        ("r >= 4 AND fm >= 4", "Champions"),
        ("fm >= 3", "Loyal"),
        ("r >= 3 AND fm >= 2", "Potential Loyalist"),
        ("r >= 3", "New / Promising"),
        ("r <= 2", "Hibernating / Lost"),
    ]
)

# The same segments with lower thresholds.
RETUNED_RULES = SegmentRules(
    [
        ("r >= 3 AND f >= 3 AND m >= 3", "Champions"),
        ("r >= 3 AND m >= 2", "Potential Loyalist"),
        ("f >= 3", "Loyal"),
        ("r >= 3", "New / Promising"),
    ],
    default="Hibernating / Lost",
)

# Marketing campaign for each segment.
MARKETING_ACTIONS = {
    "Champions": "VIP rewards and exclusive offers",
    "Loyal": "Loyalty rewards and cross-sell offers",
    "Potential Loyalist": "Personalized offers to build loyalty",
    "New / Promising": "Welcome offers and product recommendations",
    "Hibernating / Lost": "Re-engagement campaign and special discount",
}
DEFAULT_ACTION = "General marketing campaign"


def with_segment(scores: DataFrame, rules: SegmentRules = DEFAULT_RULES) -> DataFrame:
    """Add ``fm``, the mean of the frequency and monetary scores, and the ``segment``."""
    return scores.withColumn("fm", expr("(f + m) / 2")).withColumn(
        "segment", rules.label()
    )


def rfm_segments(scores: DataFrame, rules: SegmentRules = DEFAULT_RULES) -> DataFrame:
    """Return each customer's RFM values, scores and segment."""
    return with_segment(scores, rules).select(
        "customer",
        *VALUE_COLUMNS,
        *SCORE_COLUMNS,
        "rfm_sum",
        "rfm_cell",
        "fm",
        "segment",
    )


def marketing_actions(
    segments: DataFrame, actions: Mapping[str, str] = MARKETING_ACTIONS
) -> DataFrame:
    """Return each customer's segment and marketing action, sorted by descending ``rfm_sum``."""
    rules = [(col("segment") == segment, action) for segment, action in actions.items()]
    return segments.orderBy(desc("rfm_sum"), "customer").select(
        "customer",
        *VALUE_COLUMNS,
        "segment",
        label_by_first_match(rules, DEFAULT_ACTION).alias("marketing_action"),
    )


def at_risk_customers(scores: DataFrame) -> DataFrame:
    """Return lapsed frequent or high-spending customers for win-back, highest spend first."""
    condition, _ = AT_RISK
    at_risk = (
        with_segment(scores).filter(condition).orderBy(desc("monetary"), "customer")
    )
    return at_risk.select("customer", *VALUE_COLUMNS, *SCORE_COLUMNS)


def retune_segments(
    segments: DataFrame, rules: SegmentRules = RETUNED_RULES
) -> DataFrame:
    """Compare each customer's current segment with the one assigned by ``rules``."""
    return segments.withColumn("retuned_segment", rules.label()).select(
        *("customer", *SCORE_COLUMNS, "rfm_sum", "segment", "retuned_segment"),
        expr("segment != retuned_segment AS changed"),
    )


def segment_counts(retuned: DataFrame) -> DataFrame:
    """Count each segment's customers under both rule sets, and how many leave it on retuning."""
    return (
        retuned.selectExpr(
            "stack(2, segment, true, retuned_segment, false) AS (segment, original)",
            "changed",
        )
        .groupBy("segment")
        .agg(
            expr("count_if(original) AS original_count"),
            expr("count_if(NOT original) AS retuned_count"),
            expr("count_if(original AND changed) AS changed_count"),
        )
        .orderBy(desc("original_count"), "segment")
    )


def retuned_segment_counts(retuned: DataFrame) -> DataFrame:
    """Count customers per retuned segment, largest segment first."""
    return (
        retuned.groupBy("retuned_segment")
        .count()
        .orderBy(desc("count"), "retuned_segment")
    )


def segment_changes(retuned: DataFrame) -> DataFrame:
    """Return the customers whose segment changes under the retuned rules."""
    return retuned.filter("changed").select(
        "customer", *SCORE_COLUMNS, "segment", "retuned_segment"
    )


def segment_change_count(retuned: DataFrame) -> DataFrame:
    """Return the number of customers whose segment changes, as a single-row DataFrame."""
    return retuned.agg(count_if("changed").alias("changed_count"))


def rule_set_segments(scores: DataFrame, stored_rules: DataFrame) -> DataFrame:
    """Return each customer's segment under every stored rule set.

    There are only 64 score combinations, so the rules are evaluated once per combination and joined
    to customers as a lookup table. The lowest priority value wins, then the lowest rule id.
    """
    score_grid, is_match = stored_rules, lit(True)
    for score in SCORE_COLUMNS:
        score_grid = score_grid.withColumn(
            score, explode(sequence(lit(1), lit(TOP_SCORE)))
        )
        is_match &= expr(
            f"({score} < min_{score} OR {score} > max_{score}) IS NOT TRUE"
        )
    best_match = F.min(when(is_match, struct("priority", "rule_id", "segment")))
    segment_lookup = score_grid.groupBy("rule_set", *SCORE_COLUMNS).agg(
        best_match["rule_id"].alias("rule_id"),
        coalesce(best_match["segment"], lit(UNMATCHED_SEGMENT)).alias("segment"),
    )
    customers = scores.select("customer", *SCORE_COLUMNS)
    return join_lookup(
        customers, segment_lookup, SCORE_COLUMNS, "inner", spread_by=["customer"]
    ).select("rule_set", "customer", *SCORE_COLUMNS, "rule_id", "segment")
