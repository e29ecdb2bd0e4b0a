"""Cause catalog as model context, and exact nearest catalog causes of device descriptions.

The catalog has a fixed size (nine causes per family), so it is gathered into one array per family and broadcast; words are
weighed and compared with array expressions on each device row, with no shuffle of the device rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import cause_document


def cause_documents(catalog: DataFrame) -> DataFrame:
    return catalog.select("family", "cause_no", "cause", cause_document(F.col("cause"), F.col("indicators"), F.col("description")).alias("document"))


def catalog_context(catalog: DataFrame) -> DataFrame:
    """Per family, the whole catalog as numbered lines 'N. cause — indicators — description'."""
    line = F.concat(
        F.col("cause_no").cast("string"), F.lit(". "), F.col("cause"), F.lit(" — "),
        F.array_join("indicators", ", "), F.lit(" — "), F.col("description"),
    )
    entries = catalog.select("family", F.struct("cause_no", line.alias("line")).alias("e"))
    return entries.groupBy("family").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("e")), lambda e: e["line"]), "\n").alias("context")
    )


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column that is computed once a row; a plain one is computed anew wherever later expressions use it."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def _weighted(df: DataFrame) -> DataFrame:
    """Adds ``vector``, each distinct word of ``words`` with its count times its rarity, and the vector's ``length``."""
    times = lambda w: F.size(F.filter("words", lambda x: x == w))
    weight = lambda w: times(w) * F.coalesce(F.element_at("rarity", w), F.col("unseen"))
    df = _once(df, "vector", F.transform(F.array_distinct("words"), lambda w: F.struct(w.alias("word"), weight(w).alias("weight"))))
    return _once(df, "length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, t: total + t["weight"] * t["weight"])))


def nearest_causes(devices: DataFrame, documents: DataFrame, k: int = 3) -> DataFrame:
    """For each device text (``family, device_id, text``), the ``k`` causes of its family with the nearest documents.

    Texts are vectors over their words, weighted by rarity: ``ln((1 + n) / (1 + m)) + 1`` for a word in ``m`` of a family's ``n`` documents. Nearest
    means the smallest squared Euclidean distance between vectors of length one; ties go by catalog number.
    """
    worded = documents.select("family", "cause_no", "cause", _words(F.col("document")).alias("words"))
    sizes = worded.groupBy("family").agg(F.count(F.lit(1)).alias("n"))
    known = worded.select("family", F.explode(F.array_distinct("words")).alias("word")).groupBy("family", "word").agg(F.count(F.lit(1)).alias("m"))
    rarity = known.join(sizes, "family").groupBy("family").agg(
        F.map_from_entries(F.collect_list(F.struct("word", F.log((1 + F.col("n")) / (1 + F.col("m"))) + 1))).alias("rarity"), (F.log(1 + F.first("n")) + 1).alias("unseen")
    )
    vectors = _weighted(worded.join(rarity, "family")).withColumn("vector", F.map_from_entries(F.transform("vector", lambda t: F.struct(t["word"], t["weight"] / F.col("length")))))
    # One row for each family of the catalog, whose size is fixed.
    per_family = vectors.groupBy("family").agg(F.first("rarity").alias("rarity"), F.first("unseen").alias("unseen"), F.collect_list(F.struct("cause_no", "cause", "vector")).alias("causes"))
    placed = _weighted(_once(devices.join(F.broadcast(per_family), "family"), "words", _words(F.col("text"))))

    def distance(cause: Column) -> Column:
        shared = F.aggregate("vector", F.lit(0.0), lambda total, t: total + t["weight"] * F.coalesce(F.element_at(cause["vector"], t["word"]), F.lit(0.0)))
        return 2 - 2 * F.coalesce(F.try_divide(shared, F.col("length")), F.lit(0.0))

    ranked = F.slice(F.array_sort(F.transform("causes", lambda c: F.struct(distance(c).alias("distance"), c["cause_no"].alias("cause_no"), c["cause"].alias("cause")))), 1, k)
    return placed.select("family", "device_id", F.posexplode(ranked).alias("pos", "c")).select(
        "family", "device_id", (F.col("pos") + 1).alias("rank"), "c.cause_no", "c.cause", "c.distance"
    )
