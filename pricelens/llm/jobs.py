"""Corpus jobs over the tables of a folder, each taking (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricelens.llm import (contamination as contaminated, embeddings, fingerprints, language, language_model, mixing, phrases, quality,
                           secrets, simhash, toxicity, urls, whitening)
from pricelens.llm.samples import labelled_sample
from pricelens.llm.text import id_remainder

# Labelled documents that a classifier is fitted on, at most.
LABELLED = 4_000

# Hosts and paths let in or kept out; the longest that fits a url decides.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and of which items."""
    found = contaminated.contamination(spark, _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        contaminated.is_contaminated().alias("contaminated"))


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language; a quarter of the documents is held out from learning."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (id_remainder(F.col("doc_id"), 4) == 2).alias("held_out"))
    found = language.identify_language(docs, language.language_profiles(docs.where("not held_out")))
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the url rules let in."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    found = urls.judge_urls(spark, _table(spark, data_dir, "pages").select("page_id", "url"), rules)
    return found.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mixing.mix(spark, _table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near-duplicates."""
    found = simhash.near_duplicates(spark, _table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's links and its group of near-duplicates; the smallest id of a group is kept."""
    found = embeddings.embedding_duplicates(spark, _table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; a quarter of the documents is held out from learning."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", (id_remainder(F.col("doc_id"), 4) == 2).alias("held_out"))
    labels = _table(spark, data_dir, "labels").where(id_remainder(F.col("doc_id"), 4) != 2)
    tagger = toxicity.train_tagger(*labelled_sample(docs, labels, "toxic", LABELLED))
    found = toxicity.tag_toxicity(docs, tagger).withColumn("score", F.col("toxicity.score"))
    return found.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good text; a third of the documents is held out from learning."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", (id_remainder(F.col("doc_id"), 3) == 1).alias("held_out"))
    labels = _table(spark, data_dir, "labels").where(id_remainder(F.col("doc_id"), 3) != 1)
    model = quality.QualityModel()
    model.fit(*labelled_sample(docs, labels, "quality", LABELLED))
    found = quality.score_quality(docs, model, "score")
    return found.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens."""
    found = secrets.secrets_by_document(spark, _table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = ["assign", "access", "hex"]
    return found.select("doc_id", *map(count, base), F.sha2(secrets.digest("spans", base), 256).alias("base_sha256"),
                        secrets.digest("spans").alias("spans"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a language model expects each document, beside plain word frequencies; a fifth
    of the documents is held out from learning."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = id_remainder(F.col("doc_id"), 5) == 1
    learned = docs.where(~held_out)
    counts = language_model.word_counts(spark, learned)
    classes = language_model.WordClasses(counts)
    found = language_model.score_texts(spark, docs, counts, classes, language_model.train_model(learned, classes))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                        F.lit(classes.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, beside that of the text with its second half replaced."""
    return fingerprints.compare_with_edits(_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first whitened components of each vector, one row per component."""
    found = whitening.whiten(spark, _table(spark, data_dir, "embeddings"))
    return (found.select("*", F.inline("components"))
            .select("vec_id", "component", "n", F.col("deviation").cast("long").alias("deviation"), "whitened", "explained", "identity_error"))


def phrases_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(spark, _table(spark, data_dir, "documents"))
