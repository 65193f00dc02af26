"""Keyword rules suggested by the addresses of people whose area is known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmap.config import ADDRESS_LINES

LONGEST = 3


def runs(words: Column, longest: int) -> Column:
    """All runs of one to ``longest`` neighbouring words, each joined by single blanks."""
    def of(n: int) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1))), lambda i: i + n - 1 <= F.size(words))
        return F.transform(starts, lambda i: F.array_join(F.slice(words, i, n), " "))
    return F.flatten(F.array(*map(of, range(1, longest + 1))))


def address_phrases() -> Column:
    """The distinct phrases of up to three words in a person's address lines."""
    of_line = lambda line: runs(F.filter(F.split(F.lower(F.coalesce(line, F.lit(""))), " "), lambda w: w != ""), LONGEST)
    return F.array_distinct(F.flatten(F.array(*[of_line(F.col(line)) for line in ADDRESS_LINES])))


def suggested_keyword_rules(resolved: DataFrame, least_people: int = 20, least_accuracy: float = 0.8,
                            held_out: Column | None = None) -> DataFrame:
    """Phrases that name one area among mapped people and occur with people placed outside the province.

    ``resolved`` has one row per cohort person with bucket, district,
    subdistrict and address lines. People for whom ``held_out`` holds (default:
    every tenth) don't teach; they measure accuracy. A phrase is left out when a part of
    it already suggests the same subdistrict.
    """
    tested = (F.col("person_id") % 10 == 0) if held_out is None else held_out
    mapped = F.col("bucket") == "mapped"
    said = (resolved.where(F.col("bucket").isin("mapped", "outside"))
            .select(mapped.alias("mapped"), (mapped & tested).alias("tested"), F.when(mapped, F.col("district")).alias("district"),
                    F.when(mapped, F.col("subdistrict")).alias("subdistrict"), F.explode(address_phrases()).alias("phrase")))
    per_area = said.groupBy("phrase", "district", "subdistrict").agg(
        F.count_if(F.col("mapped") & ~F.col("tested")).alias("taught"), F.count_if("tested").alias("tested"), F.count_if(~F.col("mapped")).alias("outside"))
    top = F.min(F.when(F.col("taught") > 0, F.struct((-F.col("taught")).alias("minus"), "subdistrict", "district", "tested"))).alias("top")
    counts = per_area.groupBy("phrase").agg(F.sum("taught").alias("people"), F.sum("tested").alias("tested"), F.sum("outside").alias("gained"), top)
    good = (counts.where((F.col("people") >= least_people) & (F.col("gained") > 0)).select(
        "phrase", "top.district", "top.subdistrict", "people", (-F.col("top.minus") / F.col("people")).alias("accuracy"),
        F.when(F.col("tested") > 0, F.col("top.tested") / F.col("tested")).alias("held_out_accuracy"), "gained")
        .where(F.col("accuracy") >= least_accuracy))
    parts = good.select("phrase", "subdistrict", F.explode(runs(F.split("phrase", " "), LONGEST - 1)).alias("part")).where("part <> phrase")
    covered = parts.join(good.select(F.col("phrase").alias("part"), "subdistrict"), ["part", "subdistrict"], "left_semi").select("phrase")
    return good.join(covered, "phrase", "left_anti").select("phrase", "district", "subdistrict", "people", "accuracy", "held_out_accuracy", "gained")
