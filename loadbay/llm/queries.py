"""Queries that run each operator on its full input table in a data directory, with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from loadbay.llm import (
    byte_bpe,
    decontamination,
    divergence,
    fill_in_middle,
    language_id,
    near_duplicates,
    pseudo_likelihood,
    quality,
    repeats,
    sharding,
    token_files,
    url_filter,
)
from loadbay.llm.columns import text_or_empty
from loadbay.llm.scratch import store
from loadbay.llm.tables import read_table, resolve_tokenizer_path
from loadbay.llm.url_filter import UrlRule
from loadbay.llm.url_labels import build_seed_labels
from loadbay.plans.staging import new_staging_path

NUM_SHARDS = 8
END_OF_DOCUMENT_ID = 1
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
FIM_CONFIG = fill_in_middle.FimConfig(seed=7)

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after adding one more shard. Null text counts as empty."""
    metadata_df = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(metadata_df, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_for_key("doc_id", NUM_SHARDS + 1).alias("grown_shard"),
    )


def packed_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each one's offset, token count and checksum."""
    path = new_staging_path(spark, "tokens")
    docs = read_table(spark, sf_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    token_files.write_token_files(
        docs, path, tokenizer_path, END_OF_DOCUMENT_ID, by_word=True, uncased=True
    )
    tokens_df = token_files.read_token_files(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def pseudo_likelihood_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the masked model on all documents and score each of them."""
    return store(
        pseudo_likelihood.train_and_score(read_table(spark, sf_dir, "documents"))
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality statistics, removed line counts and ``kept`` flag."""
    quality_df = quality.evaluate_quality(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return quality_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *(f"n_{rule}_lines" for rule in quality.LINE_RULES),
        "lost_chars",
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicates.cluster_near_duplicates(
        read_table(spark, sf_dir, "documents")
    )


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pair each contaminated document with every benchmark item it contains."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics on removing every duplicate substring of at least 200 bytes."""
    return repeats.mark_duplicate_spans(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        repeats.count_removed_bytes("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2, lit(False)
    )
    model = language_id.fit_language_model(docs.where(~is_held_out))
    return store(language_id.identify_languages(docs, model)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "n_words",
        size("segments").alias("n_segments"),
    )


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and the decoded bytes."""
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(BYTE_RANKS))
    encoded = byte_bpe.encode_documents(
        read_table(spark, sf_dir, "documents"), ranks
    ).withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), ","), 256),
        }
    )
    decoded = byte_bpe.decode_documents(encoded, ranks)
    return store(
        decoded.select(
            "doc_id",
            "n_tokens",
            "ids_sha256",
            sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def url_verdicts(
    spark: SparkSession, sf_dir: str, labels_df: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to a model fitted on ``labels_df`` or the seed labels."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    model = url_filter.fit_url_model(
        build_seed_labels(spark) if labels_df is None else labels_df
    )
    return url_filter.classify_urls(pages, model, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each source's divergence from the other sources in its language, and its most distinctive terms."""
    return divergence.audit_sources(read_table(spark, sf_dir, "documents"))


def infilling_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply fill-in-the-middle at line boundaries, and return digests of the output and the restored text."""
    fim_df = fill_in_middle.apply_fim(
        read_table(spark, sf_dir, "documents"), FIM_CONFIG
    )
    restored_text = fill_in_middle.restore_text(col("output"), col("form"), FIM_CONFIG)
    digests = {
        "output_sha256": sha2("output", 256),
        "restored_sha256": sha2(restored_text, 256),
    }
    return fim_df.withColumns(digests).drop("output")
