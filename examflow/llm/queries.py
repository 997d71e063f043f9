"""The corpus operators applied to whole tables: each query takes the session
and the folder that holds ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.llm.compression_quality import judge_quality
from examflow.llm.fingerprints import fingerprint_edits
from examflow.llm.jaccard_join import similar_classes
from examflow.llm.licences import scan_licences
from examflow.llm.packing import pack_sequences
from examflow.llm.periodic_runs import periodic_runs
from examflow.llm.piece_lattice import decode_texts, encode_texts, read_pieces
from examflow.llm.register_dedup import near_copies
from examflow.llm.toxicity import score_toxicity, train_toxicity
from examflow.llm.warc import read_archives, resolve_revisits, write_archives
from examflow.session import work_dir
from examflow.sources.tables import read_table


def fold(id_col: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, by the CRC-32 of its id's text."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes, in sequences of 4096 tokens."""
    return pack_sequences(read_table(spark, tables_dir, "documents"), capacity=4096, end_id=1)


def compression_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics of each document, and whether quality rules keep it."""
    return judge_quality(read_table(spark, tables_dir, "documents"))


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies of each document: 85 % of common four-word runs."""
    return similar_classes(read_table(spark, tables_dir, "documents"), n=4, percent=85)


def sketched_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents stay when near copies go: 80 % of common four-word runs."""
    return near_copies(read_table(spark, tables_dir, "documents"), n=4, percent=80)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity, learned from labels outside one fold in three."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    model = train_toxicity(docs, labels, usable=fold("doc_id", 3) != 1)
    return score_toxicity(docs, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the pages as web archives without repeated payloads, and lists
    the records read back from them."""
    pages = resolve_revisits(read_table(spark, tables_dir, "pages"), "page_id", "html")
    path = work_dir(spark, "web_archives")
    write_archives(pages, path, "page_id", "url", "html")
    return read_archives(spark, path).select(
        F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"), "url")


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How alike the fingerprints of each document, its edited copy and the next document are."""
    return fingerprint_edits(read_table(spark, tables_dir, "documents"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in every document."""
    return scan_licences(read_table(spark, tables_dir, "documents"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of each document, and the SHA-256 of the text that they decode to."""
    pieces = read_pieces(spark)
    coded = encode_texts(read_table(spark, tables_dir, "documents"), pieces)
    return decode_texts(coded, pieces, others=["ids"]).select("doc_id", "ids", F.sha2("text", 256).alias("decoded_sha256"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """For each document: how many runs it has, the one with the most periods,
    and the SHA-256 of the list of runs and of the text without repeats."""
    runs = F.arrays_zip("starts", "lengths", "periods")
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["starts"], r["lengths"], r["periods"]), F.lit("\n")))
    found = periodic_runs(docs).withColumn("best", F.get(runs, F.col("strongest")))
    return found.select(
        "doc_id", F.size("starts").cast("bigint").alias("n_runs"), F.col("best.starts").alias("start"),
        F.col("best.lengths").alias("length"), F.col("best.periods").alias("period"),
        F.floor(F.col("best.lengths") * 1000 / F.col("best.periods")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
