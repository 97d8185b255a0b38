"""Rule-based quality filter that keeps a ledger of every rule's outcome.

Each rule is evaluated once per text.  The ledger holds the measurements and one
failure bit per rule, so policies (sets of rules that reject) can be changed,
compared and versioned later without reading the texts again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplink.llm.text_measures import MEASURES, text_measures

# Rule names and the conditions on a text's measures under which it fails.  A rule's bit is its
# position here: append new rules, never reorder, so that stored ledgers keep their meaning.
RULES = (
    ("few_words", "n_words < 10"),
    ("repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("capitals", "2 * n_upper > n_letters AND n_words >= 10"),
    ("exclamations", "5 * n_loud_words > n_words"),
    ("bare_words", "5 * n_bare_words > n_words"),
    ("stuttering", "5 * n_same_words > n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines AND n_lines >= 4"),
)

# Versioned policies: the rules that reject a text.
POLICIES = {
    "length_and_repetition": ("few_words", "repeated_passages"),
    "prose": tuple(name for name, _ in RULES),
}


def rule_mask(policy: str, rules: tuple = RULES, policies: dict = POLICIES) -> int:
    """The failure bits that reject a text under a policy."""
    bits = {name: 1 << i for i, (name, _) in enumerate(rules)}
    return sum(bits[name] for name in policies[policy])


def quality_ledger(docs: DataFrame, text: str = "text", rules: tuple = RULES) -> DataFrame:
    """Add each document's measurements and ``failed_rules``, a bit mask of the rules it fails.

    All rows and columns are kept; input columns named like a measurement or
    ``failed_rules`` are replaced.  A NULL text measures as an empty one.
    """
    added = {*MEASURES, "failed_rules"}
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in added]
    measured = docs.withColumn("_measures", text_measures(F.col(text))).select(*kept, "_measures.*")
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, (_, rule) in enumerate(rules)]
    return measured.withColumn("failed_rules", reduce(Column.bitwiseOR, bits).cast("bigint"))


def passes(policy: str, failed: str = "failed_rules", rules: tuple = RULES, policies: dict = POLICIES) -> Column:
    """Whether a document passes every rule of a policy."""
    return F.col(failed).bitwiseAND(F.lit(rule_mask(policy, rules, policies))) == 0


def policy_ablation(ledger: DataFrame, policy: str, rules: tuple = RULES, policies: dict = POLICIES) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only this rule rejects.

    One aggregation over the bit masks; an empty ledger gives zeros.
    """
    mask = rule_mask(policy, rules, policies)
    masks = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    chosen = [(name, 1 << i) for i, (name, _) in enumerate(rules) if mask >> i & 1]
    table = ledger.sparkSession.createDataFrame(chosen, "rule string, bit bigint")
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return (
        table.join(F.broadcast(masks), hit, "left")
        .groupBy("rule")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n"))), F.lit(0)).alias("n_only_this"),
        )
    )
