"""Mixing sources to target weights.

Each source is dealt into blocks of about ``rows_per_block`` documents by a seeded hash. A source's
target says how often its blocks are drawn: whole passes over all blocks, then the first part of one
more pass, cut inside a block where the words run out. The drawn blocks are divided among the output
shards by a splitting tree: each node deals its blocks to the two halves of its shards by a
multivariate hypergeometric draw, so every shard gets close to the same mixture and the quotas add up
exactly. A shard then draws its own run of each source's permuted blocks and shuffles it locally.

The driver holds a row for each source and its quota for each shard, never documents. Documents are
moved once, to their shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from betaweave.llm.shared import WORD, written

_PLACES = 2**62
# Quotas (sources times shards) that are broadcast; with more, documents meet them in a shuffle.
_MOST_BROADCAST = 4_000_000


@dataclass(frozen=True)
class Mix:
    """What share of the corpus each source supplies.

    Sources, in the order of their names with null last, take ``weights`` in turn. Together they
    supply ``total`` times the words of the corpus, but none more than ``most`` times its own.
    """

    weights: tuple[float, ...] = (3.0, 1.0, 2.0)
    total: float = 1.5
    most: float = 2.0
    words_per_shard: int = 10_000_000
    rows_per_block: int = 1000
    seed: int = 17


def targets(sizes: list[int], mix: Mix) -> list[float]:
    """Words that each source should supply; what is over a source's limit goes to the others by weight."""
    wanted = mix.total * sum(sizes)
    weights = [mix.weights[i % len(mix.weights)] for i in range(len(sizes))]
    result = [0.0] * len(sizes)
    free = [i for i, size in enumerate(sizes) if size]
    while free:
        scale = wanted / sum(weights[i] for i in free)
        over = [i for i in free if scale * weights[i] > mix.most * sizes[i]]
        for i in over or free:
            result[i] = mix.most * sizes[i] if over else scale * weights[i]
        wanted -= sum(result[i] for i in over)
        free = [i for i in free if i not in set(over)] if over else []
    return result


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal each source's blocks to the shards: a row for each source, a column for each shard."""
    if shards == 1:
        return quotas[:, None]
    left = shards // 2
    dealt = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.hstack([split_quotas(dealt, left, rng), split_quotas(quotas - dealt, shards - left, rng)])


def _place(mix: Mix, doc_id: Column) -> Column:
    """A document's place in its source's permuted order, from 0 to 2**62 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(mix.seed), doc_id), 2)


def _cuts(sizes: DataFrame, plan: DataFrame) -> dict[str | None, int]:
    """For each source, the place before which documents are drawn once more than the whole passes."""
    placed = sizes.join(plan, sizes["source"].eqNullSafe(plan["name"])).withColumn("block", F.expr("place DIV width"))
    blocks = placed.groupBy("source", "block", "rest").agg(F.sum("size").alias("words"))
    blocks = blocks.withColumn("until", F.expr("sum(words) OVER (PARTITION BY source ORDER BY block)"))
    last = blocks.filter("until - words <= rest AND rest < until").select(
        F.col("source").alias("name"), F.col("block").alias("last"), (F.col("rest") - F.col("until") + F.col("words")).alias("left"))
    inside = placed.drop("name").join(last, placed["source"].eqNullSafe(last["name"]) & (F.col("block") == F.col("last")))
    inside = inside.withColumn("until", F.expr("sum(size) OVER (PARTITION BY source ORDER BY place)"))
    cut = F.min(F.when(F.expr("until - size / 2 > left"), F.col("place")))
    found = inside.groupBy("source").agg(F.coalesce(cut, F.max(F.expr("(block + 1) * width"))).alias("cut")).collect()
    return {row["source"]: row["cut"] for row in found}


def _small(spark: SparkSession, rows: list[tuple], schema: str, width: int = 1) -> DataFrame:
    table = spark.createDataFrame(rows, schema)
    return F.broadcast(table) if len(rows) * width <= _MOST_BROADCAST else table


def plan_mix(docs: DataFrame, mix: Mix = Mix()) -> tuple[DataFrame, int]:
    """A row for each source, with its words, its target and how its blocks are drawn; the number of shards."""
    spark = docs.sparkSession
    sizes = written(docs.select("source", word_count().alias("size"), _place(mix, F.col("doc_id")).alias("place")), "mix-sizes")
    found = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    found.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    wanted = targets([row["size"] for row in found], mix)
    blocks = [-(-row["rows"] // mix.rows_per_block) for row in found]
    widths = [-(-_PLACES // n) for n in blocks]
    passes = [int(target // row["size"]) if row["size"] else 0 for row, target in zip(found, wanted)]
    rests = [target - n * row["size"] for row, target, n in zip(found, wanted, passes)]
    schema = "name string, width long, rest double"
    cuts = _cuts(sizes, _small(spark, [(r["source"], w, x) for r, w, x in zip(found, widths, rests)], schema))
    cut = [cuts.get(row["source"], 0) if rest > 0 else 0 for row, rest in zip(found, rests)]
    quotas = np.array([n * b + -(-c // w) for n, b, c, w in zip(passes, blocks, cut, widths)], dtype=np.int64)
    shards = max(1, math.ceil(sum(wanted) / mix.words_per_shard))
    dealt = split_quotas(quotas, shards, np.random.default_rng(mix.seed)) if found else []
    plan = _small(
        spark,
        [
            (row["source"], row["size"], target, n, c, w, b, np.cumsum(shares).tolist())
            for row, target, n, c, w, b, shares in zip(found, wanted, passes, cut, widths, blocks, dealt)
        ],
        "name string, source_size long, target double, passes int, cut long, width long, blocks long, shard_ends array<long>",
        shards,
    )
    return plan, shards


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(docs: DataFrame, mix: Mix = Mix()) -> tuple[DataFrame, int]:
    """Say for every document into which shards the mix takes it.

    Returns a table and the number of shards. The table has a struct ``row`` with all columns of ``docs`` and, beside it, ``source_size``, ``target``
    and ``shards``, which names a shard for each time the document is drawn (none if it is left out).
    Rows that repeat an id are drawn alike. Documents without words weigh nothing and follow their
    source's passes; a null source is a source of its own. An empty table gives an empty table.
    """
    plan, n_shards = plan_mix(docs, mix)
    rows = docs.select(F.struct("*").alias("row"), docs["source"].alias("source"), _place(mix, docs["doc_id"]).alias("place"))
    shards = """
        transform(
            filter(sequence(0, passes), pass -> pass < passes OR place < cut),
            pass -> size(filter(shard_ends, end -> end <= pass * blocks + place DIV width)))
    """
    drawn = rows.join(plan, rows["source"].eqNullSafe(plan["name"])).select(
        "row", "source_size", "target", F.expr(shards).alias("shards"))
    return drawn, n_shards


def mix_documents(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """The mixed corpus: rows of ``docs``, repeated or left out, one partition for each shard in shuffled order."""
    drawn, n_shards = draw(docs, mix)
    drawn = drawn.select("row", F.posexplode("shards").alias("pass", "shard"))
    order = F.xxhash64(F.lit(mix.seed + 1), F.col("pass"), F.col("row.doc_id"))
    return (
        drawn.withColumn("order", order)
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("shard", "order")
        .select("row.*")
    )
