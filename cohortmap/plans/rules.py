"""Keyword-rule and placeholder audits over address lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortmap.config import ADDRESS_LINES, KEYWORD_RULES, PLACEHOLDER_MARK, KeywordRule
from cohortmap.functions.text import contains_ci, count_containing
from cohortmap.operators.rules import classify_by_rules, rule_matches
from cohortmap.sources.tables import inline_lookup


def placeholder_address_rows(addresses: DataFrame, mark: str = PLACEHOLDER_MARK) -> DataFrame:
    """Address rows (one per address_id) with the placeholder mark in any line, and how many lines have it."""
    hits = count_containing(ADDRESS_LINES, mark)
    rows = addresses.select("address_id", "person_id", *ADDRESS_LINES)
    # Filter before de-duplicating so only marked rows are shuffled.
    marked = rows.where(F.coalesce(
        contains_ci("line1", mark) | contains_ci("line2", mark) | contains_ci("line3", mark)
        | contains_ci("line4", mark), F.lit(False)))
    return marked.dropDuplicates(["address_id"]).withColumn("hit_lines", hits)


def keyword_rule_placement(latest_addresses: DataFrame,
                           rules: Sequence[KeywordRule] = KEYWORD_RULES) -> DataFrame:
    """The winning keyword rule and its area for each person's latest address; NULLs when none matches."""
    return latest_addresses.select("person_id", classify_by_rules(rules).alias("r")).select(
        "person_id", F.col("r.rule").alias("rule"), F.col("r.district").alias("district"),
        F.col("r.subdistrict").alias("subdistrict"))


def keyword_rule_overlaps(latest_addresses: DataFrame,
                          rules: Sequence[KeywordRule] = KEYWORD_RULES) -> DataFrame:
    """One row per person and matching rule, flagging the rule that wins."""
    hits = F.filter(F.array(*[F.when(rule_matches(r), F.lit(r.number)) for r in rules]),
                    lambda x: x.isNotNull())
    winner = classify_by_rules(rules).getField("rule")
    return (latest_addresses.select("person_id", winner.alias("_winner"), F.explode(hits).alias("rule"))
            .select("person_id", F.col("rule").cast("int").alias("rule"),
                    (F.col("rule") == F.col("_winner")).alias("winner")))


def rule_catalog(spark, rules: Sequence[KeywordRule] = KEYWORD_RULES) -> DataFrame:
    """The rules as a small table: rule, district, subdistrict."""
    schema = T.StructType([T.StructField("rule", T.IntegerType()), T.StructField("district", T.StringType()),
                           T.StructField("subdistrict", T.StringType())])
    return inline_lookup(spark, [(r.number, r.district, r.subdistrict) for r in rules], schema)


def rule_hit_counts(resolved: DataFrame, rules: Sequence[KeywordRule] = KEYWORD_RULES) -> DataFrame:
    """People placed by each rule; every rule present, 0 allowed."""
    counts = (resolved.where(F.col("bucket") == "rule")
              .groupBy("rule").agg(F.count(F.lit(1)).alias("people")))
    return (rule_catalog(resolved.sparkSession, rules).join(F.broadcast(counts), "rule", "left")
            .select("rule", "district", "subdistrict",
                    F.coalesce("people", F.lit(0)).cast("bigint").alias("people")))


def keyword_rule_agreement(resolved: DataFrame, rules: Sequence[KeywordRule] = KEYWORD_RULES) -> DataFrame:
    """For mapped people, how often the winning rule's area equals the mapped area, per rule."""
    r = classify_by_rules(rules)
    mapped = (resolved.where(F.col("bucket") == "mapped")
              .select(r.alias("r"), "district", "subdistrict")
              .where(F.col("r.rule").isNotNull()))
    agree = (F.col("r.district") == F.col("district")) & (F.col("r.subdistrict") == F.col("subdistrict"))
    return (mapped.groupBy(F.col("r.rule").alias("rule"))
            .agg(F.count(F.lit(1)).alias("matched"),
                 F.count(F.when(agree, 1)).alias("agreed"))
            .select("rule", "matched", "agreed",
                    (F.col("agreed") / F.col("matched")).cast("double").alias("agreement")))
