"""Exact duplicates by block naming.

Every text is cut into blocks of fixed size.  Equal blocks get the same integer name, by sorting the distinct ones.
Then adjacent names are paired and the distinct pairs are named in the same way, again and again, until one name is
left for each document.  Two documents have the same name exactly if their texts are equal: a name stands for one
content, never for a hash value, so names cannot collide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.llm.tables import read_table, stored

#: Ordinary documents have several blocks; a document of 512 MB takes 20 rounds of pairing.
BLOCK_BYTES = 1 << 9


def _numbered(distinct: DataFrame, keys: list[str]) -> DataFrame:
    """Give each row of a table of distinct keys an integer name: its place in the sorted partition."""
    return stored(distinct.sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id()), "names")


def _name_blocks(blocks: DataFrame, fingerprint: Column) -> DataFrame:
    """Replace the column `block` by the integer `name` of its content.

    Contents travel once, to the place where their fingerprint is checked: if the smallest and the largest block of
    every fingerprint are equal, fingerprints stand for contents and serve as keys.  Otherwise contents are the keys.
    """
    blocks = blocks.withColumn("print", fingerprint)
    names = _numbered(blocks.groupBy("print", F.length("block").alias("size"))
                      .agg((F.min("block") == F.max("block")).alias("pure")), ["print", "size"])
    if names.where("not pure").isEmpty():
        blocks = blocks.withColumn("size", F.length("block")).drop("block")
        return blocks.join(names, ["print", "size"]).drop("print", "size", "pure")
    names = _numbered(blocks.select("block").distinct(), ["block"])
    return blocks.join(names, "block").drop("block", "print")


def name_texts(docs: DataFrame, block_bytes: int = BLOCK_BYTES, fingerprint: Column | None = None) -> DataFrame:
    """One row for each document: doc_id, text_sha256, and `level` and `name`, equal for equal texts only.

    A null text counts as empty.  Rows that repeat both id and text stay separate rows.  fingerprint is an
    expression over the binary column `block`; it only decides how fast naming is, not what comes out.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"), F.encode("text", "utf-8").alias("bytes"))
    count = F.greatest(F.ceil(F.length("bytes") / block_bytes).cast("int"), F.lit(1))
    blocks = texts.select("doc_id", "text_sha256", "bytes", count.alias("width"),
                          F.explode(F.sequence(F.lit(0), count - 1)).alias("place"))
    blocks = blocks.withColumn("block", F.substring("bytes", F.col("place") * block_bytes + 1, F.lit(block_bytes)))
    named = _name_blocks(blocks.drop("bytes"), F.xxhash64("block") if fingerprint is None else fingerprint)
    named = stored(named.select("doc_id", "text_sha256", "width", "place", "name", F.lit(1).alias("rows")), "blocks")

    level, done = 0, []
    while True:
        done.append(named.where("width = 1").withColumn("level", F.lit(level)))
        named = named.where("width > 1")
        if named.isEmpty():
            break
        left = F.col("place") % 2 == 0
        named = (named.groupBy("doc_id", "text_sha256", "width", F.floor(F.col("place") / 2).cast("int").alias("half"))
                 .agg(F.max(F.when(left, F.col("name"))).alias("left"),
                      F.coalesce(F.max(F.when(~left, F.col("name"))), F.lit(-1)).alias("right"),
                      F.sum(F.when(left, F.col("rows"))).cast("int").alias("rows")))
        pairs = _numbered(named.select("left", "right").distinct(), ["left", "right"])
        named = stored(named.join(pairs, ["left", "right"])
                       .select("doc_id", "text_sha256", F.ceil(F.col("width") / 2).cast("int").alias("width"),
                               F.col("half").alias("place"), "name", "rows"), "pairs")
        level += 1
    whole = done[0]
    for more in done[1:]:
        whole = whole.unionByName(more)
    return whole.select("doc_id", "text_sha256", "level", "name", F.explode(F.sequence(F.lit(1), F.col("rows")))
                        ).drop("col")


def exact_copies(docs: DataFrame, **options) -> DataFrame:
    """Which of each set of equal texts stays: the row with the largest doc_id.

    Returns doc_id, keep_id, group_size, kept and text_sha256 for every row.  Null texts equal empty ones.  A null
    doc_id counts as smaller than any other; a set of rows without any id has a null keep_id and keeps all of them.
    An empty table gives an empty result.  Other columns are not read.
    """
    named = name_texts(docs, **options)
    groups = named.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return named.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, **options) -> DataFrame:
    """The documents without those whose text a document with a larger id has; rows repeated in full stay once."""
    kept = exact_copies(docs, **options).where("kept").select(F.col("doc_id").alias("kept_id"),
                                                              F.col("text_sha256").alias("kept_text")).distinct()
    text = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]) & (text == kept["kept_text"]), "left_semi"
                     ).dropDuplicates(["doc_id", "text"])


def exact_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies among all documents, with the row that stays."""
    return exact_copies(read_table(spark, data_dir, "documents"))
