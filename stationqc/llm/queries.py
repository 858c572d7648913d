"""Queries that run each operator on a full corpus table with production settings.

Large outputs, such as token ids and cleaned text, are reported as hashes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationqc.llm.bpe import encode_documents
from stationqc.llm.chat import format_conversations
from stationqc.llm.corpus import read_corpus_table
from stationqc.llm.exact_dedup import find_exact_duplicates
from stationqc.llm.jaccard import jaccard_components
from stationqc.llm.language import fit_language_profiles, identify_languages
from stationqc.llm.neighbours import build_index, search_index
from stationqc.llm.packing import pack_documents, unpack_pieces
from stationqc.llm.repeats import remove_duplicate_substrings
from stationqc.llm.token_files import read_token_files, write_token_files
from stationqc.llm.tokens import BYTE_TOKENIZER, WORD_TOKENIZER, resolve_tokenizer_path
from stationqc.llm.toxicity import fit_toxicity, score_toxicity
from stationqc.sources.scratch import resolve_output_root


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a compressed token store, then read back and summarize each one."""
    path = f"{resolve_output_root(spark, output_dir)}/tokens"
    write_token_files(
        _read_documents(spark, data_dir), path, resolve_tokenizer_path(WORD_TOKENIZER)
    )
    documents = read_token_files(spark, path)
    return documents.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours for each id divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 50 == 0)
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose five-word shingles have Jaccard similarity >= 0.8."""
    return jaccard_components(_read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents and predict the language of every document."""
    documents = _read_documents(spark, data_dir)
    held_out = _assign_fold(3) == 1
    predictions = identify_languages(
        documents, fit_language_profiles(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the word tokenizer's BPE merges, then decode it."""
    documents = _read_documents(spark, data_dir)
    return encode_documents(
        documents, resolve_tokenizer_path(WORD_TOKENIZER), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and summarize the remaining text."""
    return remove_duplicate_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens and return each piece's position."""
    sequences = pack_documents(
        _read_documents(spark, data_dir), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    return unpack_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the document to keep in each group."""
    return find_exact_duplicates(_read_documents(spark, data_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on four fifths of the documents and score the toxicity of every document."""
    documents = _read_documents(spark, data_dir)
    held_out = _assign_fold(5) == 0
    labels = read_corpus_table(spark, data_dir, "labels")
    model = fit_toxicity(documents.filter(~held_out), labels.filter(~held_out))
    scores = score_toxicity(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render and encode every conversation, with a loss mask over the assistant turns."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return format_conversations(turns, resolve_tokenizer_path(BYTE_TOKENIZER))


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
