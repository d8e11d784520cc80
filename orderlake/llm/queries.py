"""The operators applied to a folder of tables, one function ``(spark, folder)`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlake.llm import (
    best_fit_packing, near_dedup, packing, periodic_runs, piece_encoding, quality_classifier as quality, quality_rules,
    secret_scan, toxicity, vector_search, warc, whitening,
)
from orderlake.llm.corpus import fold, staged
from orderlake.session import fresh_folder
from orderlake.sources.tables import read_table


def training_labels(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """Labels (doc_id, label) outside the held-out fold 0; null labels are left out."""
    labels = read_table(spark, folder, "labels").select("doc_id", F.col(label).alias("label"))
    return labels.filter((fold(F.col("doc_id")) != 0) & F.col("label").isNotNull())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a classifier trained on the labelled ones."""
    docs = read_table(spark, folder, "documents")
    vectors = staged(docs.select("doc_id", quality.document_statistics(F.col("text")).alias("statistics")),
                     "quality-statistics")
    examples = vectors.join(training_labels(spark, folder, "quality"), "doc_id")
    score = quality.quality_score(F.col("statistics"), quality.fit_quality(examples))
    return (vectors.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, disguised wording included."""
    docs = read_table(spark, folder, "documents")
    examples = docs.select("doc_id", "text").join(training_labels(spark, folder, "toxic"), "doc_id")
    model = toxicity.fit_toxicity(docs, examples)
    return (docs.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"),
                        toxicity.toxicity_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back, with its payload's size and digest.

    The digest of a response is computed again from the payload that was read.
    """
    path = fresh_folder(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    read_back = F.when(F.col("record_type") == "response", warc.payload_digest(F.col("payload")))
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", F.coalesce(read_back, F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's piece ids and of the text they decode to."""
    encoded = piece_encoding.encode_and_decode(read_table(spark, folder, "documents"))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"), "matches_library")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures, base check and final verdict of the quality rules for every document."""
    return quality_rules.apply_rules(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "broken_rules")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of the secrets found in every document."""
    found = read_table(spark, folder, "documents").select("doc_id", secret_scan.secrets("text").alias("found"))
    base = F.filter("found", lambda f: f["kind"] != "literal")

    def spans(findings):
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def count(kind):
        return F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(spans(base), 256).alias("base_sha256"),
                        spans(F.col("found")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by inner product of quantised components."""
    embeddings = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    vectors = embeddings.filter(finite).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x * 256)).alias("vector"))
    return (vector_search.exact_top_k(vectors.filter(F.col("id") % 50 == 0), vectors, k=5)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in training sequences of at most 2048 tokens."""
    return packed_pieces(read_table(spark, folder, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Where each piece of each document's tokens lies, with a checksum of its ids."""
    return packing.pack_texts(docs).select(
        F.col("key").alias("doc_id"), "start", "length", F.crc32("tokens").alias("ids_crc32"),
        F.col("key_tokens").alias("doc_tokens"), "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document; the smallest doc_id of each group is kept."""
    groups = near_dedup.near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def whole_documents_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed whole, where they fit, in sequences of at most 4096 tokens."""
    pieces = best_fit_packing.token_pieces(read_table(spark, folder, "documents"))
    return best_fit_packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")))


def word_runs(docs: DataFrame) -> DataFrame:
    """Per document: how many runs of repeated words it has, the strongest, and digests of all
    runs and of the text that is left when each run is reduced to its first period."""
    found = periodic_runs.repeated_words(docs)
    nothing = F.lit(None).cast("struct<start: long, length: long, period: long>")

    def stronger(best, run):  # compared as exact fractions; the earlier run wins ties
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("best", F.reduce("runs", nothing, stronger)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight leading whitened components of every vector, with the fit's own measures.

    Entries are quantised to whole numbers first. ``deviation`` is null where it exceeds 64 bits.
    """
    entries = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * 1024) + 100_000)
    vectors = read_table(spark, folder, "embeddings").filter(whitening.usable(F.col("embedding"))).select("vec_id", entries.alias("vector"))
    model = whitening.fit_whitening(vectors)
    found = staged(vectors.withColumn("whitened", whitening.whitened("vector", model)).filter("whitened IS NOT NULL"), "whitened")
    sums = F.array(*[F.lit(int(total)).cast("long") for total in model.sums])
    distances = F.zip_with("vector", sums, lambda x, total: F.try_subtract(F.try_multiply(x, F.lit(model.rows).cast("long")), total))
    deviation = F.reduce(distances, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    explained = F.array(*[F.lit(share) for share in model.explained()]).cast("array<double>")
    error = whitening.identity_error(found.select("whitened"), model)
    return found.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("pos", "whitened")).select(
        "vec_id", (F.col("pos") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "pos").alias("explained"), F.lit(error).cast("double").alias("identity_error"))
