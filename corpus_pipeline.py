"""Convert a folder's `documents` table into packed training sequences.

Quality filtering runs first, so deduplication never keeps a low-quality copy over a good one. Near-duplicate
removal runs before substring deduplication, which would otherwise strip the text that near-duplicates share.
The remaining documents are PII-redacted, tokenized and packed. Each stage's output is materialized and passed
to the next. `run` returns the token placements, and `write_corpus` writes the cleaned texts and the sequences.

Every stage processes texts without truncation and returns an empty DataFrame for empty input.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.llm import bpe, packing, pii, quality, simhash, substrings
from hourlake.llm.frames import store
from hourlake.llm.queries import fit_quality_model, read_table
from hourlake.session import make_unique_name
from hourlake.sources.dataset import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_USED_COLUMNS = ("doc_id", "text", "n_chars")


def _preserve_input_columns(stage: Stage) -> Stage:
    """Wrap a stage to return exactly its input columns, even if their names collide with an operator's outputs."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        aliases = [
            name if name in _USED_COLUMNS else make_unique_name("carried")
            for name in docs.columns
        ]
        return (
            stage(spark, docs.toDF(*aliases), sf_dir)
            .select(*aliases)
            .toDF(*docs.columns)
        )

    return wrapper


@_preserve_input_columns
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that the quality model rejects, including null and blank ones."""
    return quality.score(docs, fit_quality_model(spark, docs, sf_dir)).filter(
        F.col("score") >= quality.DEFAULT_THRESHOLD
    )


@_preserve_input_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the smallest id per cluster. Rows with a null id are kept."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


@_preserve_input_columns
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 13+ words from all but their first document. Rows are kept even if emptied."""
    return _with_updated_char_count(
        substrings.remove_duplicate_substrings(docs, window=13)
    )


@_preserve_input_columns
def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`. All rows are kept, and null text stays null."""
    return _with_updated_char_count(pii.redact(pii.find_spans(docs, pii.fit(docs))))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every BPE token to a sequence. Null or empty text produces one row with no sequence."""
    return packing.pack(bpe.count_tokens(docs, bpe.load_vocabulary(spark)))


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good_documents),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's documents and return the token placements."""
    return _apply(spark, sf_dir, STAGES)


def write_corpus(spark: SparkSession, sf_dir: str, folder: str) -> None:
    """Write the cleaned `documents.parquet` and the training `sequences.parquet` to a folder that has neither.

    Since ids may be null or repeated, each document gets a `row_id`. A sequence lists those of its pieces as
    `row_ids`, beside their `positions` in its `input_ids`. It is padded with the vocabulary's last id.
    """
    cleaned_df = _apply(spark, sf_dir, STAGES[:-1]).withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    cleaned_df.write.parquet(table_path(folder, "documents"))
    docs = read_table(spark, folder, "documents")
    vocabulary = bpe.load_vocabulary(spark)
    tokens_df = store(
        bpe.encode(docs, vocabulary).select("row_id", "token_ids"), "tokens"
    )
    placements_df = packing.pack(
        tokens_df.withColumn("n_tokens", F.size("token_ids")), id_column="row_id"
    )
    sequences_df = packing.build_sequences(
        placements_df, tokens_df, padding=vocabulary.size - 1, id_column="row_id"
    )
    sequences_df.withColumnRenamed("doc_ids", "row_ids").write.parquet(
        table_path(folder, "sequences")
    )


def _apply(
    spark: SparkSession, sf_dir: str, stages: list[tuple[str, Stage]]
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def _with_updated_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
