"""Learning the subdistrict from address lines, for people the rules cannot place.

Mapped people carry both an address and a conformed area, so they are a
labelled set. A multinomial Naive Bayes model over a few whole-value address
features (postal code, suburb line without its health-area code, the code
itself, the town line) predicts an area for everyone else. Training is a
distributed aggregation per label; the model is a labels x features matrix
whose size is fixed by the hierarchy and ``num_features``, not by the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmap.config import hierarchy_rows
from cohortmap.sources.workdir import shared_dir

# Separates district and subdistrict in the class label; no area name contains it.
_SEP = "|"


def _token(prefix: str, value: Column) -> Column:
    return F.when(value.isNotNull() & (value != ""), F.concat(F.lit(prefix), value))


def address_tokens() -> Column:
    """Whole-value features of an address: postal code, street, unit or complex, suburb, health-area code and town."""
    line3 = F.lower(F.col("line3"))
    # The street without its house number, which few people share.
    street = F.trim(F.regexp_replace(F.lower("line1"), r"\d+\w?\b", ""))
    return F.filter(F.array(
        _token("pc:", F.rtrim("postal_code")),
        _token("l1:", street), _token("l2:", F.lower(F.trim("line2"))),
        _token("l3:", F.trim(F.regexp_replace(line3, r"\([^)]*\)", ""))),
        _token("code:", F.regexp_extract(line3, r"\((\w+)\)", 1)),
        _token("l4:", F.lower(F.trim("line4"))),
    ), lambda t: t.isNotNull())


def learned_subdistrict_from_address(resolved: DataFrame, held_out: Column | None = None,
                                     smoothing: float = 0.1, num_features: int = 1 << 16) -> DataFrame:
    """Predicted area for held-out mapped people and for people placed by a rule or outside.

    ``resolved`` has one row per cohort person with bucket, district,
    subdistrict, address lines and postal code. ``held_out`` selects the
    mapped people kept out of training to measure accuracy (default: person_id
    divisible by 10). Returns person_id, held_out, district, subdistrict. Where
    nobody teaches, everyone gets the hierarchy's first area.
    """
    spark = resolved.sparkSession
    held_out = (F.col("person_id") % 10 == 0) if held_out is None else held_out
    shared_dir(spark)
    rows = resolved.select(
        "person_id", "bucket", address_tokens().alias("tokens"),
        F.when(F.col("bucket") == "mapped", F.concat_ws(_SEP, "district", "subdistrict")).alias("label"),
        ((F.col("bucket") == "mapped") & held_out).alias("held_out"),
    ).where(F.col("bucket").isin("mapped", "rule", "outside")).checkpoint()
    train = rows.where((F.col("bucket") == "mapped") & ~F.col("held_out"))
    targets = rows.where(F.col("held_out") | F.col("bucket").isin("rule", "outside"))
    if train.isEmpty():
        _, district, subdistrict = hierarchy_rows()[0]
        return targets.select("person_id", "held_out", F.lit(district).alias("district"), F.lit(subdistrict).alias("subdistrict"))
    model = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
        StringIndexer(inputCol="label", outputCol="label_index"),
        NaiveBayes(featuresCol="features", labelCol="label_index", smoothing=smoothing,
                   modelType="multinomial"),
    ]).fit(train)
    labels = model.stages[1].labels
    to_label = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)
    # People to predict have no label, so only the features and the classifier apply.
    predicted = PipelineModel([model.stages[0], model.stages[2]]).transform(targets).select("person_id", "held_out", to_label.alias("_area"))
    parts = F.split(F.col("_area"), r"\|")
    return predicted.select("person_id", "held_out", parts.getItem(0).alias("district"),
                            parts.getItem(1).alias("subdistrict"))


def hold_out_accuracy(predicted: DataFrame, resolved: DataFrame) -> DataFrame:
    """Share of held-out people whose predicted subdistrict equals their mapped one."""
    truth = resolved.select("person_id", F.col("subdistrict").alias("_mapped"))
    return (predicted.where("held_out").join(truth, "person_id")
            .agg(F.avg((F.col("subdistrict") == F.col("_mapped")).cast("double")).alias("accuracy"),
                 F.count(F.lit(1)).alias("held_out_people")))
