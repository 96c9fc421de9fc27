"""Mixing of sources to target weights by temperature.

A source with token share p gets the weight p^a, normalised. An exponent of 1 keeps the
natural shares; smaller ones lift small sources and so repeat them. The exponent is bisected
to the strongest lift that repeats no source more than allowed, or that just reaches a wanted
entropy. The token budget is the smallest that holds every document once.

Each source is dealt into blocks by hash. Its budget buys whole passes over the source, then
blocks in a permuted order, then documents of one last block in a permuted order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskledger.llm.tables import stored

#: A bisection step tries this many exponents at once; four steps fix the exponent to 2^-20.
TRIED, STEPS = 32, 4


#: A token of a usual vocabulary holds about so many bytes of text, with or without spaces between words.
BYTES_PER_TOKEN = 4


def estimate_tokens(text: Column) -> Column:
    """About how many tokens a text has, by its UTF-8 bytes; 0 for null.

    Bytes are fair to scripts without spaces, where counting words would make a page a few tokens.
    """
    return F.coalesce(F.ceil(F.octet_length(text) / BYTES_PER_TOKEN), F.lit(0)).cast("long")


def source_weights(
    totals: DataFrame, max_repeats: float | None = 2.0, min_entropy: float | None = None
) -> DataFrame:
    """Add exponent, weight and budget to rows of (source, tokens), one for each source.

    With ``min_entropy`` (in bits) the exponent is the largest whose weights have that
    entropy, or 0 if none has. Otherwise it is the smallest at which no source is read more
    than ``max_repeats`` times. Sources without tokens get the weight 0.
    """
    if (max_repeats is None) == (min_entropy is None):
        raise ValueError("give either max_repeats or min_entropy")
    low, high = 0.0, 1.0
    all_tokens = totals.agg(F.sum("tokens")).first()[0] or 1
    share = F.col("tokens") / F.lit(all_tokens)

    def weighted(exponents: Column) -> DataFrame:
        filled = totals.filter("tokens > 0").withColumn("exponent", exponents)
        raised = filled.withColumn("raised", F.pow(share, "exponent"))
        return raised.groupBy("exponent").agg(
            F.sum("raised").alias("norm"),
            F.sum(F.col("raised") * F.log2("raised")).alias("raised_log"),
            F.max(F.col("tokens") / F.col("raised")).alias("scale"),
            F.max(F.col("raised") / F.col("tokens")).alias("densest"),
        )

    for _ in range(STEPS):
        width = (high - low) / TRIED
        tried = weighted(F.explode(F.array(*[F.lit(low + width * i) for i in range(TRIED + 1)])))
        if min_entropy is None:
            fits = F.col("densest") * F.col("scale") <= F.lit(max_repeats * (1 + 1e-12))
            found = tried.filter(fits).agg(F.min("exponent")).first()[0]
            high = 1.0 if found is None else found
            low = max(low, high - width)
        else:
            entropy = F.log2("norm") - F.col("raised_log") / F.col("norm")
            found = tried.filter(entropy >= F.lit(min_entropy - 1e-12)).agg(F.max("exponent")).first()[0]
            low = 0.0 if found is None else found
            high = min(high, low + width)
    exponent = high if min_entropy is None else low
    chosen = weighted(F.lit(exponent)).select("norm", "scale").first()
    norm, scale = chosen or (1.0, 0.0)
    filled = F.col("tokens") > 0
    raised = F.when(filled, F.pow(share, F.lit(exponent))).otherwise(0.0)
    return totals.select(
        "source",
        "tokens",
        F.lit(exponent).alias("exponent"),
        (raised / F.lit(norm)).alias("weight"),
        F.greatest("tokens", F.round(raised * F.lit(scale)).cast("long")).alias("budget"),
    )


def mix_sources(
    docs: DataFrame,
    tokens: Column,
    source: str = "source",
    key: str = "doc_id",
    max_repeats: float | None = 2.0,
    min_entropy: float | None = None,
    blocks: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Repeat documents so that each source's tokens follow its weight.

    Returns the columns of ``docs``, then ``mix``: a struct of copy (from 0), tokens, weight and
    block_order, the place of the document's block in that copy's order. An existing column
    ``mix`` is replaced. Each row appears at least once. A null source is a source of its own.
    Rows that are equal in ``key`` and size are taken for another copy together, so a source
    can miss its budget by one such set, never exceed it. Rows without tokens appear once.
    """
    place = F.xxhash64(F.lit(seed), F.col(f"doc.{key}").cast("string"), F.col("tokens"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "mix"]
    rows = docs.select(F.struct(*kept).alias("doc"), tokens.alias("tokens"))
    rows = rows.select(
        "doc",
        "tokens",
        F.col(f"doc.{source}").alias("source"),
        place.alias("place"),
        F.pmod(place, F.lit(blocks)).cast("int").alias("block"),
    )
    # One row for each source and block, or for each source: written as tables, whose size Spark
    # knows, so that it sends them to the documents instead of shuffling those by source.
    block_tokens = stored(rows.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), "block_tokens")
    weights = source_weights(
        block_tokens.groupBy("source").agg(F.sum("tokens").alias("tokens")), max_repeats, min_entropy
    )
    weights = stored(
        weights.select(
            "source",
            "weight",
            F.when(F.col("tokens") > 0, F.expr("budget div tokens")).otherwise(1).cast("int").alias("passes"),
            F.when(F.col("tokens") > 0, F.col("budget") % F.col("tokens")).otherwise(0).alias("rest"),
        ),
        "source_weights",
    )

    # In the last, partial pass whole blocks come first, in the order of that pass.
    def order(copy: Column) -> Column:
        return F.xxhash64(F.lit(seed), copy, F.col("block"))

    running = Window.partitionBy("source").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    cut = (
        _by_source(block_tokens, weights)
        .withColumn("order", order(F.col("passes")))
        .withColumn("over", F.sum("tokens").over(running) - F.col("rest"))
        .filter("over > 0")
        .groupBy("source")
        .agg(F.min(F.struct("order", "block", (F.col("tokens") - F.col("over")).alias("left"))).alias("cut"))
    )
    within = Window.partitionBy("source").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    last = (
        _by_source(rows.select("source", "block", "place", "tokens"), cut)
        .filter("block = cut.block")
        .withColumn("fits", F.sum("tokens").over(within) <= F.col("cut.left"))
        .filter("fits")
        .groupBy("source")
        .agg(F.max("place").alias("last_place"))
    )
    plan = stored(_by_source(_by_source(weights, cut), last), "source_plan")

    extra = (order(F.col("passes")) < F.col("cut.order")) | (
        (F.col("block") == F.col("cut.block")) & (F.col("place") <= F.col("last_place"))
    )
    copies = F.col("passes") + F.when((F.col("tokens") > 0) & extra, 1).otherwise(0)
    return (
        _by_source(rows, plan)
        .withColumn("copy", F.explode(F.sequence(F.lit(0), copies - 1)))
        .select("doc.*", F.struct("copy", "tokens", "weight", order(F.col("copy")).alias("block_order")).alias("mix"))
    )


def _by_source(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on source in which null equals null."""
    renamed = right.withColumnRenamed("source", "_source")
    return left.join(renamed, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
