"""The corpus pipeline: from raw documents to a clean, mixed training set.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame; all but the last return the
columns of documents. `run` writes each stage's rows as Parquet and reads them back for the
next one, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricelens.llm import contamination, language, mixing, secrets, simhash
from pricelens.session import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: null texts and texts without letters."""
    profiles = language.language_profiles(docs)
    if not profiles:  # no document has a language to learn from
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_language(docs, profiles, "told_language")
    return found.where(F.col("told_language.lang") != language.UNKNOWN).select(*docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """Each row as the struct `doc`, with a number of its own that is the same whenever the table is read."""
    return docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep one row: the one with the smallest id, null last.

    Ids may be null or repeated; among rows equal in id, the first stays. The rows that go grow
    with the corpus, so they always meet the texts in a merge join, which moves these once.
    """
    rows = _numbered(docs)
    order = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), "doc.doc_id", "row")
    groups = simhash.near_duplicates(spark, rows.select(order.alias("doc_id"), "doc.text"), shingle=3, most=3)
    gone = materialize(groups.where("doc_id != component_id").select("doc_id.row"), spark, "near-duplicates")
    return rows.join(gone.hint("merge"), "row", "left_anti").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat the benchmark in at least one word of twenty, whatever their ids."""
    rows = _numbered(docs)
    found = contamination.contamination(spark, rows.select(F.col("row").alias("doc_id"), "doc.text"),
                                        spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    dropped = materialize(found.where(contamination.is_contaminated()).select(F.col("doc_id").alias("row")), spark, "contaminated")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document and replace the secrets in its text by their kind."""
    hidden = secrets.redact(spark, docs)
    return hidden.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else hidden


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring every source to its target: one row per copy taken, numbered in `copy` from 1.

    A column named `copy` is replaced.
    """
    rows = _numbered(docs)
    taken = mixing.mix(spark, rows.select(F.col("row").alias("doc_id"), "doc.text", "doc.source")).where("copies > 0")
    copies = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return (rows.join(taken.select(F.col("doc_id").alias("row"), "copies"), "row")
            .select("doc", copies.alias("nth")).select("doc.*", "nth").withColumn("copy", F.col("nth")).drop("nth"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", hide_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), spark, name.replace(" ", "-"))
    return docs
