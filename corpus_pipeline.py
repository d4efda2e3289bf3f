"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the source directory, and processes the full output
of the previous stage. All but the last preserve the input columns, regardless of their names, and every stage
returns an empty result for empty input. Texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmart.llm import jobs, packing
from deskmart.llm.batches import configure_arrow_batch_size, unique_column_name
from deskmart.llm.chunk_dedup import remove_repeated_passages
from deskmart.llm.compression_quality import score_quality
from deskmart.llm.credentials import mask_secrets
from deskmart.llm.simhash import drop_near_duplicates
from deskmart.storage.scratch import staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents with a compression classifier trained on the labelled source documents.

    Scores depend only on the text, so null ids and duplicate rows need no special handling. A null or empty text
    scores the prior (the fraction of good labels), as does every text unless the labels include both classes.
    """
    configure_arrow_batch_size(spark)
    score_column = unique_column_name(docs, "score")
    scored = score_quality(docs, jobs.quality_model(spark, sf_dir), score_column)
    return scored.filter(F.col(score_column) >= jobs.MIN_QUALITY).drop(score_column)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates (SimHash of 3-word shingles, Hamming distance <= 3), keeping each cluster's smallest id.

    Null, empty and blank texts form one cluster. Duplicate rows are kept once; rows with a null id are always kept.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of over 50 words that also occur in a document with a smaller id.

    All rows are kept, even if their text becomes empty. Null and empty texts and rows with a null id are
    unchanged, and duplicate rows get identical results.
    """
    configure_arrow_batch_size(spark)
    spans_column = unique_column_name(docs, "spans")
    return _refresh_char_count(
        remove_repeated_passages(docs, passage_words=50, spans=spans_column).drop(
            spans_column
        )
    )


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and their associated accounts and endpoints.

    All rows are kept, including duplicates and rows with a null id. Null and empty texts are unchanged.
    """
    return _refresh_char_count(mask_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, returning each chunk's token ids and position in a 2,048-token sequence.

    A null or empty text yields only the end-of-document id. Rows with a null id are included, duplicates are packed
    once, and other columns are ignored. ``packing.assemble_sequences`` turns the result into padded sequences.
    """
    configure_arrow_batch_size(spark)
    chunks = packing.tokenize_and_split(
        docs, jobs.tokenizer_file(jobs.PACKING_TOKENIZER), jobs.END_OF_DOCUMENT_ID
    )
    return packing.pack(chunks, packing.estimate_piece_count(docs)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("secrets", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in the source directory, materialising each stage's output as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
