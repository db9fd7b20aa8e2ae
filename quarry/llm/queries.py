"""The corpus operators applied to whole tables in a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import centroids, decontamination, html_text, language, licenses, mixing, quality_classifier, quality_rules, secrets, simhash, token_files, toxicity
from quarry.llm.shared import materialized, run_folder
from quarry.sources.tables import read_table

# Tokenizer definition in the folder that TOKENIZER_DIR names, and the id that closes a document.
TOKENIZER = "word_bpe_49k.json"
END_ID = 2


# Documents with these remainders of crc32(id) are held out from training, and the score from which a label counts as 1.
TOXICITY_FOLDS, HELD_OUT_TOXICITY = 3, 1
QUALITY_FOLDS, HELD_OUT_QUALITY = 4, 2
LANGUAGE_FOLDS, HELD_OUT_LANGUAGE = 5, 0
LEAST_SCORE = 0.7


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _predictions(documents: DataFrame, score: Column, held_out: Column) -> DataFrame:
    scored = documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of benchmark items in documents, with their places and numbers of edits."""
    documents, benchmark = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return decontamination.benchmark_passages(documents, benchmark).withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", html_text.extract("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by fixed pattern, their digest, and all places."""
    found = secrets.secrets("text", secrets.learned_formats())
    rows = read_table(spark, folder, "documents").select("doc_id", found.alias("found"))
    base = F.filter("found", lambda x: x["kind"].isin(*secrets.PATTERNS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    kinds = F.transform("found", lambda x: x["kind"])
    counts = [(F.size("found") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in secrets.PATTERNS]
    return rows.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that aren't held out."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = _fold(TOXICITY_FOLDS) == HELD_OUT_TOXICITY
    return _predictions(documents, toxicity.score("text", toxicity.train(documents, labels.where(~held_out))), held_out)


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    ratios = quality_rules.fit_ratios(documents, labels)
    return quality_rules.judged(quality_rules.rule_counts(documents, ratios)).withColumnRenamed("id", "doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels that aren't held out."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = _fold(QUALITY_FOLDS) == HELD_OUT_QUALITY
    return _predictions(documents, quality_classifier.score("text", quality_classifier.train(documents, labels.where(~held_out))), held_out)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document: places of the base phrases, and the labels of all rules that match."""
    rows = materialized(read_table(spark, folder, "documents").select("doc_id", "text"), low=F.lower(F.coalesce("text", F.lit(""))))
    words = F.when(licenses.may_have_notice(F.col("low")), licenses.normal_words(F.col("low"))).otherwise(" ")
    rows = materialized(rows.select("doc_id", "low"), n_words=licenses.word_count(F.col("low")).cast("long"), words=words)
    phrases = F.array(*[licenses.phrase_places(F.col("words"), phrase) for phrase in licenses.PHRASES])
    found = F.when(F.col("words") != " ", licenses.notices(F.col("words"))).otherwise(F.array())
    rows = materialized(rows, places=F.when(F.col("words") != " ", phrases), found=found)
    labels = [F.when(F.col("places")[i]["n"] > 0, F.lit(label)) for i, label in enumerate(licenses.PHRASES.values())]
    base = F.array_compact(F.array(*labels))
    joined = lambda values: F.array_join(F.array_sort(F.array_distinct(values)), ",")
    return rows.select(
        "doc_id",
        "n_words",
        F.coalesce(F.aggregate("places", F.lit(0), lambda n, x: n + x["n"]), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(F.transform("places", lambda x: x["first"])).cast("long").alias("first_word"),
        F.array_max(F.transform("places", lambda x: x["last"])).cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, F.transform("found", lambda x: x["label"]))).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["weight"])), F.lit(0.0)).alias("score"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def token_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Place and checksum of every document in newly written token files."""
    path = run_folder(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer, END_ID)
    return token_files.token_index(token_files.read_token_files(spark, path)).withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of all sources takes, and into which shards they go."""
    documents, taken = mixing.mix(read_table(spark, folder, "documents"))
    words = taken.groupBy(F.col("id").alias("_id"), F.col("copy").alias("_copy")).agg(F.sum("words").alias("taken"), F.sort_array(F.collect_list("shard")).alias("shards"))
    joined = documents.join(words, F.col("id").eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy")), "left")
    return joined.select(F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "shards")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents that aren't held out."""
    documents, held_out = read_table(spark, folder, "documents"), _fold(LANGUAGE_FOLDS) == HELD_OUT_LANGUAGE
    found = language.predict("text", language.train(documents.where(~held_out)))
    scored = documents.select("doc_id", held_out.alias("held_out"), found.alias("found"))
    return scored.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every usable vector, with a checksum of its centroid."""
    found = centroids.clusters(centroids.integer_vectors(read_table(spark, folder, "embeddings")))
    checksum = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", checksum.alias("centroid_sha256"))
