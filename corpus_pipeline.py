"""From raw documents to token ids for training: five stages over a whole corpus.

    python -c "import corpus_pipeline as p; p.run(spark, folder).write.parquet(out)"

Each stage takes and returns documents (doc_id, text, lang, source, n_chars) and works on
all that the stage before it kept:

1. language ID rejects documents without text in any language: null ones and those without a letter;
2. line de-duplication takes out lines that many sites repeat, but for their first use,
   and drops documents that held nothing else;
3. near-duplicate removal keeps one document of each group of copies and near copies;
4. decontamination drops documents that hold passages of benchmark questions or answers;
5. SentencePiece encoding adds the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm import boilerplate, decontaminate, language, near_duplicates, piece_codec
from deskpulse.llm.shared import read_model, small_batches, stored, unused_name


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model of the labelled ones gives a language; all but those without a letter."""
    small_batches(spark)
    model = language.train(docs)
    return docs.filter(language.identify("text", model)["lang"] != language.UNKNOWN)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without boilerplate lines; those of nothing but boilerplate go."""
    removed = unused_name(docs, "removed")
    found = boilerplate.remove_boilerplate(docs, removed=removed)
    found = found.filter((F.col(removed) == 0) | (boilerplate.trimmed("text") != ""))
    return found.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    small_batches(spark)
    return near_duplicates.without_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark in the folder."""
    small_batches(spark)
    return decontaminate.without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their token ids, packed as little-endian unsigned 32-bit integers."""
    small_batches(spark)
    return docs.withColumn("ids", piece_codec.encode("text", read_model("piece_bpe_32k.model")))


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", remove_repeated_lines),
    ("MinHash near-dedup", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; each one's result is written and read
    back, so a lost executor costs no earlier stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs
