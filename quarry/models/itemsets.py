"""Items that occur together, as rules."""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import lookup_join

RULE_SCHEMA = "antecedent array<bigint>, consequent bigint, users bigint, confidence double, lift double"


def rules_between_items(baskets: DataFrame, share: float) -> DataFrame:
    """Rules from every set of two or more items that at least ``share`` of all
    ``baskets`` (``items``, each once) hold together.

    A set gives a rule for each of its items, ``consequent``, from the others,
    ``antecedent``, in ascending order: ``users`` hold the whole set,
    ``confidence`` is their part of those who hold the antecedent, and ``lift``
    compares it with the part of all who hold the consequent.  No baskets give
    no rules.
    """
    total = baskets.count()
    if not total:
        return baskets.sparkSession.createDataFrame([], RULE_SCHEMA)
    least = int((Decimal(str(share)) * total).to_integral_value(ROUND_CEILING))
    # Half a basket less: rounding of the share can't lift the bound by one.
    model = FPGrowth(itemsCol="items", minSupport=max(least - 0.5, 0.5) / total).fit(baskets)
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("users")).checkpoint()
    rules = (sets.where(F.size("items") > 1).select("items", "users", F.explode("items").alias("consequent"))
             .select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "users"))
    rules = lookup_join(rules, sets.select(F.col("items").alias("antecedent"), F.col("users").alias("_from")),
                        ["antecedent"], "inner")
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("users").alias("_to"))
    confidence = F.col("users") / F.col("_from")
    return lookup_join(rules, single, ["consequent"], "inner").select(
        "antecedent", "consequent", "users", confidence.alias("confidence"),
        (confidence / (F.col("_to") / total)).alias("lift"))
