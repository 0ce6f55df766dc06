"""Mix sources to target weights by temperature, within a token budget.

Each source's share of all tokens is raised to an exponent between 0 (every
source alike) and 1 (natural shares). The exponent is found by bisection so
that the mix meets either a target entropy or a limit on how often any source
repeats. The weights become a schedule: every source's documents are dealt
into blocks, and each epoch plays the blocks in a new order until the source's
budget is spent.

Only aggregates of the source table reach Spark's driver. Running sums go over
blocks, and over the documents of the one block in which a budget ends.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.llm.tables import stored, table

BLOCKS = 1024
# Exponents tried in one pass over the source table, and passes.
_TRIED, _PASSES = 15, 6


def _exponent(shares: DataFrame, entropy: float | None, repetition: float | None) -> float:
    """The smallest exponent in [0, 1] that meets the target; 1 if none does.

    Both the entropy and the largest repetition fall as the exponent grows.
    Several points of the interval are tried at once, which bisects it four
    times in each pass over the sources."""
    low, high = 0.0, 1.0
    log = F.log("share")
    for _ in range(_PASSES):
        tried = [low + (high - low) * (i + 1) / (_TRIED + 1) for i in range(_TRIED)]
        sums = [F.sum(F.exp(a * log)).alias(f"z{i}") for i, a in enumerate(tried)]
        sums += [F.sum(a * log * F.exp(a * log)).alias(f"s{i}") for i, a in enumerate(tried)]
        found = shares.agg(F.min(log).alias("least"), F.max(log).alias("most"), *sums).first()
        if found["least"] is None:
            return 1.0
        for i, a in enumerate(tried):
            if entropy is not None:
                met = math.log(found[f"z{i}"]) - found[f"s{i}"] / found[f"z{i}"] <= entropy
            else:
                met = math.exp((1 - a) * (found["most"] - found["least"])) <= repetition
            if met:
                high = a
                break
            low = a
    return high


def source_weights(
    tokens: DataFrame, max_repetition: float | None = 1.5, entropy: float | None = None, budget: int | None = None
) -> DataFrame:
    """Per source (source, tokens): weight in the mix, and repeats, how many
    times its tokens are used.

    Give either ``max_repetition``, the most that a source may repeat against
    the largest one, or ``entropy`` in nats. Without ``budget``, the mix is the
    smallest that uses every document at least once. Sources without tokens
    get weight 0 and one use.
    """
    if (max_repetition is None) == (entropy is None):
        raise ValueError("give either max_repetition or entropy")
    total = tokens.agg(F.sum("tokens").alias("n"), F.max("tokens").alias("most")).first()
    n, most = total["n"] or 0, total["most"] or 0
    shares = tokens.where(F.col("tokens") > 0).select((F.col("tokens") / F.lit(max(n, 1))).alias("share"))
    exponent = _exponent(shares, entropy, max_repetition)
    scale = shares.agg(F.sum(F.pow("share", F.lit(exponent))).alias("z")).first()["z"] or 1.0
    share = F.col("tokens") / F.lit(max(n, 1))
    weight = F.when(F.col("tokens") > 0, F.pow(share, F.lit(exponent)) / F.lit(scale)).otherwise(0.0)
    if budget is None:
        repeats = F.pow(F.col("tokens") / F.lit(max(most, 1)), F.lit(exponent - 1.0))
    else:
        repeats = weight * F.lit(float(budget)) / F.col("tokens")
    return tokens.withColumn("weight", weight).withColumn("repeats", F.when(F.col("tokens") > 0, repeats).otherwise(1.0))


def _order(*columns: str | Column) -> Column:
    return F.xxhash64(*columns)


def mixed_sources(
    docs: DataFrame, max_repetition: float | None = 1.5, entropy: float | None = None, budget: int | None = None, blocks: int = BLOCKS
) -> DataFrame:
    """Every scheduled use of every document: the columns of ``docs`` (doc_id,
    text, source and any others) with epoch (from 0), n_tokens (words of the
    text), weight (of the source) and position.

    Sorted by position (0 to 1), all sources run through their budgets side by
    side. A budget that ends within a document includes it. A null text has no
    tokens, and a null source is a source of its own. Columns of ``docs`` with
    the names of added ones are replaced.
    """
    added = ["epoch", "n_tokens", "weight", "position"]
    kept = [c for c in docs.columns if c not in added]
    docs = docs.select(*kept).withColumn("n_tokens", F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long"))
    docs = docs.withColumn("_source", F.coalesce(F.concat(F.lit("source "), F.col("source").cast("string")), F.lit("none")))
    docs = docs.withColumn("_block", F.pmod(_order("doc_id", F.lit(1)), F.lit(blocks)).cast("int"))
    dealt = stored(docs.groupBy("_source", "_block").agg(F.sum("n_tokens").alias("tokens")), "mix-blocks")
    weights = source_weights(dealt.groupBy("_source").agg(F.sum("tokens").alias("tokens")), max_repetition, entropy, budget)

    # When each block plays, in every epoch that its source's budget reaches.
    epochs = weights.where(F.col("repeats") > 0).select(
        "_source", "weight", "repeats", F.col("tokens").alias("_all"),
        F.explode(F.sequence(F.lit(0), F.ceil("repeats").cast("int") - 1)).alias("epoch"),
    )
    before = Window.partitionBy("_source", "epoch").orderBy(_order("_source", "_block", "epoch"), "_block").rowsBetween(Window.unboundedPreceding, -1)
    plays = (
        dealt.join(epochs, "_source")
        .withColumn("_start", F.coalesce(F.sum("tokens").over(before), F.lit(0)) + F.col("epoch") * F.col("_all"))
        .withColumn("_left", F.col("repeats") * F.col("_all") - F.col("_start"))
        .where((F.col("_left") > 0) | (F.col("_all") == 0))
        .withColumn("_whole", (F.col("_left") >= F.col("tokens") - F.lit(1e-6) * F.col("_all")) | (F.col("_all") == 0))
        .withColumn("position", F.when(F.col("_all") > 0, F.col("_start") / (F.col("repeats") * F.col("_all"))).otherwise(0.0))
        .select("_source", "_block", "epoch", "weight", "position", "_whole", "_left")
    )
    used = docs.join(plays, ["_source", "_block"])
    within = Window.partitionBy("_source", "_block", "epoch").orderBy(_order("doc_id", "epoch"), "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    cut = used.where(~F.col("_whole")).withColumn("_before", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    columns = [*kept, *added]
    return used.where("_whole").select(*columns).unionByName(cut.where(F.col("_before") < F.col("_left")).select(*columns))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The schedule of all documents, no source repeating over 1.5 times."""
    return mixed_sources(table(spark, root, "documents")).select("doc_id", "source", "n_tokens", "epoch", "weight", "position")
