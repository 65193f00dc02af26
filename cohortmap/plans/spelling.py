"""Misspelt suburbs: spellings in address lines that are close to a known suburb.

Two texts that are at most ``edits`` single-character changes apart have a
common form after at most that many deletions on each side. Joining on these
forms finds every close pair without comparing every spelling with every suburb.
The beginnings of the texts are enough for that: two close texts also have
beginnings with a common form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmap.config import ADDRESS_LINES
from cohortmap.functions.text import match_key
from cohortmap.plans.movement import suburb_key


def deletions(text: Column, edits: int, beginning: int = 5) -> Column:
    """Every form of the first ``beginning`` + ``edits`` characters of ``text`` with up to ``edits`` of them deleted."""
    def shorter(form: Column) -> Column:
        places = F.filter(F.sequence(F.lit(1), F.greatest(F.length(form), F.lit(1))), lambda i: i <= F.length(form))
        return F.transform(places, lambda i: F.concat(F.substring(form, F.lit(1), i - 1), F.substring(form, i + 1, F.length(form))))

    forms = newest = F.array(F.substring(text, 1, beginning + edits))
    for _ in range(edits):
        newest = F.array_distinct(F.flatten(F.transform(newest, shorter)))
        forms = F.array_union(forms, newest)
    return forms


def misspelt_suburbs(addresses: DataFrame, postal_areas: DataFrame, edits: int = 2, shortest: int = 5) -> DataFrame:
    """Spellings of at least ``shortest`` characters within ``edits`` changes of a known suburb, with their nearest suburbs.

    Returns spelling, suburb, distance, ``addresses`` with the spelling in any
    line, and ``same_code``, those of them with a postal code of that suburb.
    """
    lookup = postal_areas.select(suburb_key("suburb").alias("suburb"), match_key("postal_code").alias("code")).where("suburb IS NOT NULL").distinct()
    known = lookup.select("suburb").distinct()
    longest = known.agg(F.max(F.length("suburb")).alias("longest"))
    lines = addresses.select("address_id", match_key("postal_code").alias("code"),
                             F.explode(F.array_distinct(F.array(*map(suburb_key, ADDRESS_LINES)))).alias("spelling"))
    # One row per spelling and code: repeated rows count once, and free text longer than any suburb is left behind.
    written = (lines.where(F.length("spelling") >= shortest).join(F.broadcast(longest), F.length("spelling") <= F.col("longest") + edits)
               .select("address_id", "code", "spelling").distinct().groupBy("spelling", "code").agg(F.count("*").alias("n")))
    counted = written.groupBy("spelling").agg(F.sum("n").alias("addresses"))
    spellings = counted.join(known.withColumnRenamed("suburb", "spelling"), "spelling", "left_anti")
    forms = known.select("suburb", F.explode(deletions(F.col("suburb"), edits)).alias("form"))
    close = (spellings.select("spelling", "addresses", F.explode(deletions(F.col("spelling"), edits)).alias("form")).join(forms, "form")
             .select("spelling", "addresses", "suburb").distinct()
             .withColumn("distance", F.levenshtein("spelling", "suburb")).where(F.col("distance") <= edits))
    nearest = close.withColumn("least", F.min("distance").over(Window.partitionBy("spelling"))).where("distance = least").drop("least")
    same = (nearest.select("spelling", "suburb").join(written, "spelling").join(lookup, ["suburb", "code"], "left_semi")
            .groupBy("spelling", "suburb").agg(F.sum("n").alias("same_code")))
    return (nearest.join(same, ["spelling", "suburb"], "left")
            .select("spelling", "suburb", "distance", "addresses", F.coalesce("same_code", F.lit(0)).cast("long").alias("same_code")))
