"""Prepares a corpus in stages, from raw documents to token ids.

Each stage takes ``(spark, docs, folder)``, the documents the stage before kept and the folder
of the corpus tables, and returns a DataFrame. ``run`` writes every stage's result and reads
it again, so a lost executor repeats one stage at most; the result before it is then removed.
All but the last stage return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm import byte_bpe, jobs, language, mixing, secret_scan, simhash
from matchmart.sources.stage import drop_staged, stage


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a language; fills in the language where it is missing."""
    found = language.predict(docs, language.fit(docs), language="_language", score="_score")
    kept = found.where(F.col("_language") != language.UNDETERMINED)
    return kept.withColumn("lang", F.coalesce("lang", "_language")).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, the one with the smallest id.

    Rows may lack an id or share one, so they are told apart by their text as well.
    """
    named = docs.withColumn("_row", F.struct(
        F.coalesce("doc_id", F.lit(2**63 - 1)), F.coalesce(F.xxhash64("text"), F.lit(0))))
    groups = simhash.near_duplicates(named, key="_row")
    first = groups.where("_row = component_id").select("_row").distinct()
    return named.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets in the texts by a mark; no document is dropped."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Selects documents so that kinds of text, languages and sources reach their weights."""
    marked = docs.withColumn("_domain", jobs.text_domain())
    return mixing.mix(marked, ["_domain", "lang", "source"], jobs.MIX_WEIGHTS).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the texts, with the characters each token covers."""
    model = byte_bpe.load_model(spark, jobs.ranks_path())
    encoded = byte_bpe.encode(docs, model, offsets=True)
    return encoded.select("doc_id", "lang", "source", "token_ids", "token_ids_start", "token_ids_end")


STAGES = [
    ("language ID", identify_language),
    ("near-duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = jobs.read(spark, folder, "documents")
    for name, function in STAGES:
        before = docs
        docs = stage(function(spark, before, folder), name.replace(" ", "_").lower())
        drop_staged(before)
    return docs
