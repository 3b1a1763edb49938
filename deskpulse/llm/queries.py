"""Ready-made corpus jobs: each reads `{folder}/documents.parquet`, runs one operator over
all rows and returns one row per document with digests of the results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm import (
    boilerplate,
    decontaminate,
    fill_in_middle,
    filter_audit,
    fingerprint,
    language,
    likelihood,
    near_duplicates,
    piece_codec,
    repeated_passages,
    run_join,
    secrets,
    token_files,
)
from deskpulse.llm.shared import new_folder, read_model, small_batches, stored


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def id_remainder(divisor: int) -> Column:
    """Remainder of the document id's checksum, for repeatable held-out sets."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each text, and the text they decode to, as digests."""
    model = read_model("piece_bpe_32k.model")
    found = documents(spark, folder).select(
        "doc_id", piece_codec.encode_and_decode("text", read_model("piece_bpe_32k.model")).alias("found"))
    return found.select("doc_id", (F.octet_length("found.ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("found.ids", 256).alias("ids_sha256"), F.sha2("found.text", 256).alias("decoded_sha256"))


def token_file_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, written in order of id and read back."""
    path = new_folder(spark, "token-files")
    token_files.write(documents(spark, folder), path, read_model("byte_bpe_50k.json"), end_id=0)
    return token_files.read(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that belong to benchmark passages, and the items found."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontaminate.find_benchmark(documents(spark, folder), benchmark)
    items = F.array_sort(F.array_distinct(F.transform("spans", lambda s: s["item"])))
    hits = F.size(decontaminate.hit_words("spans")).cast("long")
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def language_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learned from three quarters of them."""
    docs = documents(spark, folder).withColumn("held_out", id_remainder(4) == 2)
    model = language.train(docs.filter(~F.col("held_out")))
    return (docs.select("doc_id", "held_out", language.identify("text", model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def boilerplate_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that many sites repeat."""
    return (boilerplate.remove_boilerplate(documents(spark, folder), removed="n_removed")
            .select("doc_id", "source", "text", "n_removed"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each text and of a copy whose second half comes from the next
    document, and how alike fingerprints of the text, the copy and the next text are."""
    n = F.char_length("text").cast("long")
    edited = F.concat(F.substring("text", F.lit(1), (n - F.floor(n / 2)).cast("int")), "next_text_start")
    found = (fingerprint.splice_next(documents(spark, folder)).withColumn("edited", edited)
             .select("doc_id", "key", "next_key", n.alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                     fingerprint.fingerprint("text").alias("own"), fingerprint.fingerprint("edited").alias("other")))
    found = stored(found, "fingerprints")
    after = found.groupBy(F.col("key").alias("next_key")).agg(F.first("own").alias("next"))
    return found.join(after, "next_key").select(
        "doc_id", "n_chars", "edited_sha256", fingerprint.as_text("own").alias("fingerprint"),
        fingerprint.as_text("other").alias("edited_fingerprint"),
        fingerprint.likeness("own", "other").alias("near_edited"),
        fingerprint.likeness("own", "next").alias("near_next"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts by known form, and all spans."""
    found = secrets.find_secrets(documents(spark, folder), ["doc_id"])
    known = F.filter("spans", lambda s: s["order"] < len(secrets.KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in secrets.KINDS]
    return found.select("doc_id", *counts, F.sha2(secrets.as_text(known), 256).alias("base_sha256"),
                        secrets.as_text("spans").alias("spans"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document under a model of nine tenths of them."""
    found = likelihood.score_documents(documents(spark, folder), id_remainder(10) != 0,
                                       read_model("piece_bpe_32k.model"))
    return found.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of copies and near copies that each document belongs to."""
    return near_duplicates.find_classes(documents(spark, folder)).select("doc_id", "class_id")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the passages that occur anywhere else, as digests."""
    found = repeated_passages.remove_repeats(documents(spark, folder), ["doc_id"])
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters keep and remove per source, in every order."""
    small_batches(spark)
    return filter_audit.audit_filters(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def shared_run_components(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents that each document is joined to by shared word runs."""
    return run_join.join_documents(documents(spark, folder)).select("doc_id", F.col("runs").alias("n_shingles"), "component_id")


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document rearranged for fill-in-the-middle training, and restored, as digests."""
    docs = documents(spark, folder)
    return fill_in_middle.digests(fill_in_middle.output_pieces(docs)).select(
        F.col("about.doc").cast(docs.schema["doc_id"].dataType).alias("doc_id"), F.col("about.units").alias("n"),
        "about.form", "about.prefix_chars", "about.middle_chars", "output_sha256", "restored_sha256")
