"""Mixing sources to target weights by Poisson replication.

Each source's target gives the mean number of times that its documents are to be seen.  A document's own number is
drawn from the Poisson distribution with that mean, by inverting the distribution at a point that a hash of the
document and the seed picks.  No counts are exchanged between tasks, and the same seed gives the same mix.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.llm.tables import read_table, stored

#: Without given weights, a source's weight is its number of documents to this power: small sources are seen more
#: often than their size says, large ones less.
TEMPERATURE = 0.7

#: Larger means are split into draws of at most this mean, whose sum has the same distribution.
LARGEST_MEAN = 8
#: A draw over this number has a probability below 1e-25 at the largest mean.
LARGEST_DRAW = 60


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0,
                     temperature: float = TEMPERATURE) -> DataFrame:
    """For each source the mean number of copies of its documents: source, n_docs and rate.

    The mix has about `size` times as many documents as docs.  Sources missing from `weights` weigh nothing.
    """
    counts = docs.groupBy("source").agg(F.count("*").alias("n_docs"))
    if weights is None:
        weight = F.pow("n_docs", F.lit(temperature))
    else:
        table = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))
        weight = F.coalesce(F.try_element_at(table, F.col("source")), F.lit(0.0)).cast("double")
    counts = stored(counts.withColumn("weight", weight), "sources")
    total = counts.agg(F.sum("n_docs"), F.sum("weight")).first()
    scale = size * (total[0] or 0) / total[1] if total[1] else 0.0
    return counts.select("source", "n_docs", (F.col("weight") * scale / F.col("n_docs")).alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0, seed: int = 0,
                temperature: float = TEMPERATURE) -> DataFrame:
    """The documents in random order, each as often as drawn, with the number of the copy in the column `copy`.

    Documents without a source count as a source of their own (weighing nothing if weights are given).  Rows equal in
    id and text are drawn alike.  Null texts and ids are drawn like others.  All other columns stay.
    """
    draws = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN).cast("int"), F.lit(1))
    mean = F.col("rate") / draws
    log_factorials = F.array(*(F.lit(math.lgamma(k + 1)) for k in range(LARGEST_DRAW)))
    chances = F.transform(log_factorials, lambda f, k: F.when(mean > 0, F.exp(k * F.log(mean) - mean - f))
                          .otherwise(F.when(k == 0, 1.0).otherwise(0.0)))
    up_to = F.transform("chances", lambda _, k: F.aggregate(F.slice("chances", 1, k + 1), F.lit(0.0), lambda a, b: a + b))
    rates = stored(repetition_rates(docs, weights, size, temperature)
                   .select("source", draws.alias("draws"), chances.alias("chances"))
                   .select("source", "draws", up_to.alias("up_to")), "rates")

    rows = docs.drop("copy").select(F.struct("*").alias("doc"))
    key = F.xxhash64("doc.doc_id", "doc.text", F.lit(seed))
    joined = rows.withColumn("key", key).join(rates, rows["doc.source"].eqNullSafe(rates["source"]))

    def drawn(k):
        point = F.shiftrightunsigned(F.xxhash64("key", k), 11) * F.lit(2.0 ** -53)
        return F.size(F.filter("up_to", lambda share: share <= point))

    copies = F.aggregate(F.sequence(F.lit(1), "draws"), F.lit(0), lambda total, k: total + drawn(k))
    joined = joined.withColumn("copies", copies).where("copies > 0")
    return (joined.select("doc", "key", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
            .orderBy(F.xxhash64("key", "copy", F.lit("order"))).select("doc.*", "copy"))


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed so that large sources weigh less than their size."""
    return mix_sources(read_table(spark, data_dir, "documents"))
