"""Jobs over a folder of corpus tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm import (byte_bpe, language, metric_tree, mixing, ngram_model, quality,
                           secret_scan, simhash, toxicity, url_filter, word_pieces)
from matchmart.sources.raw import table_path

RANKS = "byte_bpe_50k.tiktoken"

# The part of the mix that each kind of text and each language aims at, relative to others
# beside it. Sources of one kind and language count alike.
MIX_WEIGHTS = {
    ("long",): 2.0, ("medium",): 3.0, ("short",): 1.0,
    **{(kind, "en"): 3.0 for kind in ("long", "medium", "short")},
}

# Sites that are let in or kept out whatever their pages are like.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Characters of an article that its page has as title.
TITLE_SIZE = 60


def ranks_path() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def text_domain(text: str = "text"):
    """The kind of a text by its length: short notes, articles, long documents."""
    size = F.coalesce(F.length(text), F.lit(0))
    return F.when(size < 1000, "short").when(size < 10000, "medium").otherwise("long")


def byte_bpe_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their token ids and decoded bytes."""
    model = byte_bpe.load_model(spark, ranks_path())
    documents = read(spark, folder, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode(documents, model, packed=True, keep=["doc_id"]).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("token_ids_packed", 256).alias("ids_sha256"), "token_ids")
    decoded = byte_bpe.decode(encoded, model, keep=["doc_id", "n_tokens", "ids_sha256"])
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near-duplicates it is in."""
    found = simhash.near_duplicates(read(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of all documents, and whether the quality rules keep them."""
    failed = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return quality.cascade(documents, first=failed).select(
        "doc_id", *quality.COUNTS, F.expr(failed).alias("base_failed"),
        F.isnull("rejected_by").alias("kept"))


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; one fifth is held out of the fit."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.fit(documents.where(~language.held_out("doc_id")))
    return language.predict(documents.select("doc_id", "text"), model).select(
        "doc_id", language.held_out("doc_id").alias("held_out"), "lang_pred", "score")


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a mix by kind of text, language and source, with their epochs."""
    documents = read(spark, folder, "documents").select(
        "doc_id", "lang", "source", text_domain().alias("domain"),
        mixing.word_count().alias("n_words"))
    return mixing.mix(documents, ["domain", "lang", "source"], MIX_WEIGHTS, tokens=F.col("n_words"))


def top_neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products for every hundredth embedding against all others."""
    vectors = read(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), metric_tree.scaled("embedding").alias("vector"))
    return metric_tree.top_products(vectors, F.col("id") % 100 == 0).withColumnRenamed("id", "vec_id")


def ngram_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """The n-gram score of every document under a model of the whole corpus."""
    return ngram_model.score(read(spark, folder, "documents"))


def word_pieces_job(spark: SparkSession, folder: str) -> DataFrame:
    """The number of greedy longest-match tokens of every document."""
    pieces = byte_bpe.read_ranks(ranks_path())
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return word_pieces.count_tokens(documents, pieces).select("doc_id", "n_tokens")


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document is toxic, with the probability of every category."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    chain = toxicity.fit(documents, read(spark, folder, "labels"))
    return toxicity.predict(documents, chain).drop("text")


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: counts by known form, and the places of all."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.scan(documents).select("doc_id", "secrets")

    def listed(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    known = "filter(secrets, s -> s.kind <> 'random')"
    return found.select("doc_id", *(
        F.expr(f"CAST(size(filter(secrets, s -> s.kind = '{kind}')) AS long)").alias(f"n_{kind}")
        for kind in ("assign", "access", "hex")),
        F.sha2(F.expr(listed(known)), 256).alias("base_sha256"), F.expr(listed("secrets")).alias("spans"))


def page_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled pages: ``url``, and whether the page is ``bad`` (of low quality, or toxic).

    Labels are those of documents. A page's title is the opening of its article, so it has the label
    that most documents with this opening have.
    """
    def opening(text: Column) -> Column:
        return F.trim(F.regexp_replace(F.substring(text, 1, TITLE_SIZE), r"\s+", " "))

    documents = read(spark, folder, "documents").select("doc_id", opening(F.col("text")).alias("opening"))
    bad = F.expr("quality = 0 OR toxic = 1")
    labels = (read(spark, folder, "labels").join(documents, "doc_id").where("opening <> ''").groupBy("opening")
              .agg((F.avg(bad.cast("int")) > 0.5).alias("bad")))
    title = F.regexp_extract("html", "(?s)<title>(.*?)</title>", 1)
    pages = read(spark, folder, "pages").select("url", opening(title).alias("opening"))
    return pages.join(labels, "opening").select("url", "bad")


def url_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by its host's reputation."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    judged = url_filter.judge(pages, URL_RULES, page_outcomes(spark, folder))
    return judged.select("page_id", "host", "path", "rule", "verdict", "bad_bound")
