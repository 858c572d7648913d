"""Five-stage pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py run --sf-dir CORPUS_FOLDER --save SEQUENCES --show 0

Each stage takes the Spark session, the previous stage's output and the corpus directory.
All stages except the last preserve the input columns, regardless of their names. Every stage
drops rows with a null `doc_id`, since they cannot be referenced. Empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationqc.cli import main
from stationqc.llm.batches import stored
from stationqc.llm.corpus import read_corpus_table
from stationqc.llm.exact_dedup import find_exact_duplicates
from stationqc.llm.jaccard import jaccard_components
from stationqc.llm.packing import pack_documents
from stationqc.llm.repeats import remove_duplicate_substrings
from stationqc.llm.tokens import WORD_TOKENIZER, resolve_tokenizer_path
from stationqc.llm.toxicity import fit_toxicity, filter_out_toxic
from stationqc.sources.scratch import release_materialized

# About 50 words, assuming 5 bytes per short word including its trailing space.
PASSAGE_BYTES = 250


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the corpus `labels` table and drop documents scored as toxic.

    Null and empty texts are kept. If no document is labelled toxic, all documents are kept.
    """
    model = fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    return filter_out_toxic(docs.filter(docs["doc_id"].isNotNull()), model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id.

    Duplicate rows collapse to one. Null, empty and blank texts count as duplicates of each other.
    """
    return _filter_by_ids(
        docs, find_exact_duplicates(docs).filter("kept")
    ).dropDuplicates(["doc_id"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per connected component of texts with word 5-gram Jaccard >= 0.8.

    Texts without words never match and are kept. Duplicate rows collapse to one.
    """
    representatives_df = jaccard_components(docs).filter(
        F.col("doc_id") == F.col("component_id")
    )
    return _filter_by_ids(docs, representatives_df).dropDuplicates(["doc_id"])


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a duplicated passage, respecting character boundaries.

    Modified rows get an updated `n_chars` and are dropped if only whitespace remains. Other rows,
    including null or empty texts, are unchanged. Duplicate rows count as duplicated text.
    """
    modified_df = remove_duplicate_substrings(
        docs, PASSAGE_BYTES, whole_characters=True
    ).filter(F.col("n_removed") > 0)
    updates_df = stored(
        modified_df.select("doc_id", F.col("kept").cast("string").alias("text"))
    )
    updated_columns = {
        "text": updates_df["text"],
        "n_chars": F.length(updates_df["text"]),
    }
    columns = [
        (
            F.coalesce(updated_columns[name].cast(dtype), docs[name]).alias(name)
            if name in updated_columns
            else docs[f"`{name}`"]
        )
        for name, dtype in docs.dtypes
    ]
    joined_df = docs.join(updates_df, docs["doc_id"] == updates_df["doc_id"], "left")
    is_unchanged_or_nonblank = updates_df["text"].isNull() | updates_df["text"].rlike(
        r"\S"
    )
    return joined_df.filter(
        docs["doc_id"].isNotNull() & is_unchanged_or_nonblank
    ).select(columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into sequences of at most 4096. A null or empty text yields one EOS token."""
    return pack_documents(docs, resolve_tokenizer_path(WORD_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus `documents` table, materializing each stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = stored(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs


def _filter_by_ids(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    ids_df = selected_df.select(F.col("doc_id").alias("chosen_id"))
    return docs.join(ids_df, docs["doc_id"] == ids_df["chosen_id"], "left_semi")


if __name__ == "__main__":
    main(jobs={"run": run})
