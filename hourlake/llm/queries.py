"""Queries that run the LLM operators on the full tables of a data directory. Each query takes `(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.llm import (
    bpe,
    differencing,
    extraction,
    language,
    nn_descent,
    packing,
    pii,
    pivot_index,
    quality,
    simhash,
    substrings,
    word_tokens,
)
from hourlake.llm.frames import clean_text
from hourlake.sources.dataset import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def document_fold(num_folds: int) -> Column:
    """Assign each document a deterministic fold by id, for train/holdout splits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Fit the quality model on the `labels` table, holding out one of five folds."""
    return quality.fit(
        docs, read_table(spark, data_dir, "labels").filter(document_fold(5) != 0)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the token ids and decoded text."""
    vocabulary = bpe.load_vocabulary(spark)
    decoded = bpe.decode(
        bpe.encode(read_table(spark, data_dir, "documents"), vocabulary), vocabulary
    )
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        bpe.hash_token_ids(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches by inner product for every hundredth vector, using a quantization scale of 1,024."""
    vectors = read_table(spark, data_dir, "embeddings")
    return pivot_index.search(
        pivot_index.build_index(vectors, scale=1_024),
        vectors.filter("vec_id % 100 = 0"),
        k=10,
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbors at cosine similarity >= 0.95, its group, its keep flag and the audited recall."""
    vectors = read_table(spark, data_dir, "embeddings")
    result = nn_descent.find_near_duplicates(
        vectors, nn_descent.NNDescentConfig(threshold=0.95)
    )
    return result.rows.withColumn("audited_recall", F.lit(result.recall))


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts per base kind, a digest of its base spans and all spans as `kind:start:end`."""
    docs = read_table(spark, data_dir, "documents")
    annotated = pii.find_spans(docs, pii.fit(docs))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("pii", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_digest = F.sha2(
        format_spans(F.filter("pii", lambda span: span.base)), 256
    ).alias("base_sha256")
    return annotated.select(
        "doc_id",
        *map(count_spans, pii.BASE_KINDS),
        base_digest,
        format_spans(F.col("pii")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its connected component at Hamming distance <= 3."""
    groups = simhash.near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=3
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents, returning word counts and a digest of the remaining text."""
    deduplicated = substrings.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window=13
    )
    normalized_text = F.trim(
        F.regexp_replace(clean_text("text"), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, stripping markup and boilerplate."""
    pages = extraction.extract_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score(docs, fit_quality_model(spark, docs, data_dir)).select(
        "doc_id",
        (document_fold(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= quality.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = document_fold(4) == 2
    predictions = language.predict(docs, language.fit(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's BPE tokens to packed sequences of 512 to 8,192 tokens."""
    return packing.pack(
        bpe.count_tokens(
            read_table(spark, data_dir, "documents"), bpe.load_vocabulary(spark)
        )
    )


def balanced_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents ending in EOS id 1 into 2,048-token windows, returning each chunk's placement and checksum."""
    docs = word_tokens.encode(
        read_table(spark, data_dir, "documents"),
        word_tokens.load_tokenizer(spark),
        end_id=1,
    )
    chunks = differencing.pack(docs, capacity=2_048, ids_column="id_bytes").withColumn(
        "ids_crc32", F.crc32("id_bytes")
    )
    return chunks.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
