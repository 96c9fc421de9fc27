"""Corpus jobs: each takes a session and a folder of tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.llm import mixing, urls
from riskledger.llm.language_id import identify_language, train_language_model
from riskledger.llm.language_model import score_texts
from riskledger.llm.licenses import license_scan
from riskledger.llm.neighbours import nearest_neighbours
from riskledger.llm.packing import document_pieces, pack_pieces
from riskledger.llm.quality import quality_score, train_quality_model
from riskledger.llm.repetition import repetition
from riskledger.llm.simhash import duplicate_classes
from riskledger.llm.tables import table
from riskledger.llm.token_counts import token_counts
from riskledger.llm.whitening import fit_whitening, whiten

#: Documents with more tokens do not fit a short context.
CONTEXT_TOKENS = 512

#: Scores from here on count as good; poor texts score far lower.
GOOD_SCORE = 0.3

SITE_RULES = [
    urls.site_rule("block", "net"),
    urls.site_rule("allow", "example.net", "/en/"),
    urls.site_rule("block", "example.com", "/de/"),
    urls.site_rule("allow", "org", "/fr/"),
]


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a short context."""
    docs = table(spark, folder, "documents")
    return docs.select("doc_id", token_counts(F.col("text")).alias("counts")).select(
        "doc_id", "counts.*", (F.col("counts.n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed into the corpus, and the site rule that decided."""
    judged = urls.judge_urls(table(spark, folder, "pages"), SITE_RULES + urls.PAGE_KIND_RULES, ["page_id"])
    site, word = F.when(F.col("is_site"), F.col("rule")), F.when(~F.col("is_site"), F.col("rule"))
    return judged.select("page_id", "host", "path", site.alias("rule"), "verdict", word.alias("blocked_word"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents to train on, with repeats, so that small sources gain weight."""
    docs = table(spark, folder, "documents")
    mixed = mixing.mix_sources(docs, mixing.estimate_tokens(F.col("text")))
    return mixed.select("doc_id", "source", "mix.*")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, line and repetition figures of every document, and whether it may stay."""
    docs = table(spark, folder, "documents")
    return docs.select("doc_id", repetition(F.col("text")).alias("rules")).select("doc_id", "rules.*")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and licences that every document names."""
    docs = table(spark, folder, "documents")
    return docs.select("doc_id", license_scan(F.col("text")).alias("found")).select("doc_id", "found.*")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest document of its class of near copies."""
    classes = duplicate_classes(table(spark, folder, "documents"))
    return classes.select(
        "doc_id",
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by a model that has not seen a fifth of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_quality_model(docs, labels.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens stand in training sequences of 4096 tokens."""
    return pack_pieces(document_pieces(table(spark, folder, "documents")))


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is to models that have not seen a seventh of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(table(spark, folder, "documents"), ~held_out)
    return scored.withColumn("is_training", ~F.col("is_training")).withColumnRenamed("is_training", "held_out")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding along each of the table's 32 main components, one row for each."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors, "embedding", 32)
    if model is None:
        return vectors.limit(0).selectExpr(
            "vec_id", "0 component", "0L n", "0L deviation", "0D whitened", "0D explained", "0D identity_error"
        )
    found = vectors.select("vec_id", whiten(F.col("embedding"), model).alias("found"))
    each = found.select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("at", "whitened"))
    explained = F.array(*[F.lit(float(x)) for x in model.explained]) if len(model.explained) else F.lit(None).cast("array<double>")
    return each.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n_vectors).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document by a model that has not seen a third of them; ``und`` without letters."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_language_model(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id", "held_out", F.coalesce("found.language", F.lit("und")).alias("lang_pred"), "found.score", "found.is_familiar"
    )
