"""Corpus jobs over the stored tables: each takes (spark, root) and returns one result per row of its table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propwatch.llm import alignment, grades, hidden_markov, line_rules, mixing, neighbours, pieces, pseudonyms, repeats, simhash, token_counts, warc, whitening
from propwatch.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret behind all pseudonyms, from the setting ``spark.propwatch.pseudonymKey``.

    The fallback is public and only fit for trying things out."""
    return spark.conf.get("spark.propwatch.pseudonymKey", "not-a-secret")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page as a WARC record, read the archives back and describe the records."""
    index = warc.write_archives(read_table(spark, root, "pages"), warc.archive_folder(spark))
    return warc.read_records(index, with_payload=False).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document into SentencePiece ids, decode them again, and give digests of both."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    done = pieces.encode_and_decode(documents, tokenizer_file("piece_bpe_32k.model"))
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data replaced by format-preserving pseudonyms."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(documents, pseudonym_key(spark))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    return mixing.mix(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of byte-level BPE tokens of every document, and whether it exceeds a 512-token context."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return token_counts.count_tokens(documents, tokenizer_file("byte_bpe_50k.json")).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Word and line quality rules of every document, and whether it stays."""
    return line_rules.judge(read_table(spark, root, "documents")).select(
        "doc_id", *line_rules.MEASURES, "base_failed", "kept", F.size("template_lines").alias("n_template_lines"))


def graded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Expected quality grade of every document, and its chance of the best one.

    The ratings behind the grades: 0 for poor texts, 1 for well-written but toxic ones, 2 for the others."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    model = grades.fit_grades(documents, read_table(spark, root, "labels").withColumn("grade", grade))
    return grades.grade_documents(documents, model).drop("text")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return neighbours.nearest(read_table(spark, root, "embeddings"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without the passages that an earlier one holds."""
    cut = repeats.remove_repeats(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """How likely a hidden Markov model finds every document; a seventh of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return hidden_markov.score_documents(read_table(spark, root, "documents"), held_out)


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual the matches are."""
    documents = read_table(spark, root, "documents")
    aligned = alignment.align_documents(documents, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector along the eight strongest components, scaled to variance 1."""
    whitened = whitening.whiten(read_table(spark, root, "embeddings"))
    return whitened.withColumn("deviation", F.expr("try_cast(deviation AS BIGINT)"))
