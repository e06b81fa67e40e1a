"""Queries that run each operator on the full tables of a data directory and summarize the output."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwright.llm.decontamination.leaks import mark_leaks
from seatwright.llm.language_model.scoring import score_texts
from seatwright.llm.language_model.training import train_ngram_model
from seatwright.llm.lempel_ziv import deduplicate_passages
from seatwright.llm.licenses.scan import scan_licenses
from seatwright.llm.near_duplicates.classes import near_duplicate_classes
from seatwright.llm.packing import assign_sequences, split_into_pieces
from seatwright.llm.pieces.codec import encode_pieces
from seatwright.llm.prefix_trie import build_prefix_trie
from seatwright.llm.quality.classifier import score_quality, train_classifier
from seatwright.llm.quality.decision_lists import learn_decision_list
from seatwright.llm.quality.statistics import WORD_PATTERN, with_statistics
from seatwright.llm.sharding import assign_shards, document_size
from seatwright.llm.suffix_array.repeats import with_repeats_removed
from seatwright.llm.support.digests import digest_members
from seatwright.llm.support.tokenizing import SharedTokenizer
from seatwright.llm.token_alignment.overlaps import align_tokens
from seatwright.llm.token_alignment.pair_counts import score_links
from seatwright.operators.joins import never_broadcast
from seatwright.sources.scratch import materialize, scratch_scope

SHARDS = 40
MIN_QUALITY_SCORE = 0.3
SEQUENCE_TOKENS, END_OF_DOCUMENT_ID = 2048, 1

# The conventional minimum length of a duplicate substring, and roughly fifty short words.
REPEAT_BYTES, PASSAGE_BYTES = 400, 240

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"

# Notices that the licence report counts separately.
BASE_PHRASES = ("mit license", "apache license", "general public license")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def fold_id() -> Column:
    """Assign each document to one of five folds by hashing its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a file's path in ``tokenizer_dir``, which defaults to the local ``$TOKENIZER_DIR``."""
    return f"{tokenizer_dir or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{filename}"


def default_piece_model_path() -> str:
    """The SentencePiece model in the default folder."""
    return tokenizer_path(PIECE_MODEL_FILE)


def kd_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of equal byte size, split by language, source and size."""
    docs = read_table(spark, data_dir, "documents")
    sharded = assign_shards(
        docs, ["lang", "source", F.log2(document_size())], shards=SHARDS
    )
    return sharded.select(
        "doc_id",
        "size",
        F.col("checksum").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each text as SentencePiece ids and check that it round-trips through decoding."""
    return encode_pieces(docs, model_path, round_trip=True).select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        "round_trip",
    )


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Run ``encode_documents`` on the documents in ``data_dir``."""
    return encode_documents(
        _read_texts(spark, data_dir), model_path or default_piece_model_path()
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each text's licences, openness, and positions of the three most common notices."""
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )
    scanned = scan_licenses(_read_texts(spark, data_dir)).withColumn(
        "base", base_notices
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("licenses", ",").alias("labels"),
        F.col("openness").alias("score"),
    )


def kneser_ney_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text under a trigram language model trained with fold 1 held out."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", fold_id().eqNullSafe(1))
    with scratch_scope(spark) as scope:
        model = train_ngram_model(docs.filter("NOT held_out"), order=3)
        scores = score_texts(docs, model).select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            F.lit(model.tokens).cast("long").alias("train_tokens"),
            F.col("unigram_log10").alias("base_score"),
            F.col("log10_probability").alias("score"),
            "perplexity",
        )
        return scope.keep(scores, "scores")


def order_minhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster."""
    clusters = near_duplicate_classes(_read_texts(spark, data_dir))
    return clusters.selectExpr("doc_id", "class_id", "class_size", "is_first AS kept")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of at least 400 bytes that occur more than once, and report what remains.

    A duplicate passage of just over fifty words often falls below that threshold. The last three
    columns therefore apply the stricter ``PASSAGE_BYTES`` threshold used by the pipeline to the
    same suffix array, giving the removed byte count, the removed spans and the remaining ``text``.
    """
    columns = {
        "kept_bytes": ("kept_bytes", REPEAT_BYTES),
        "spans": ("spans", REPEAT_BYTES),
        "passage_spans": ("spans", PASSAGE_BYTES),
        "text": ("text", PASSAGE_BYTES),
    }
    span_bytes_sql = (
        "aggregate({}, 0L, (bytes, span) -> bytes + span.end - span.start)".format
    )
    return with_repeats_removed(_read_texts(spark, data_dir), columns).selectExpr(
        "doc_id",
        f"octet_length(kept_bytes) + {span_bytes_sql('spans')} AS n_bytes",
        f"{span_bytes_sql('spans')} AS n_removed",
        "cast(size(spans) AS long) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "spans",
        f"{span_bytes_sql('passage_spans')} AS n_passage_bytes",
        "passage_spans",
        "text",
    )


def learned_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's statistics and apply a decision list learned from the labels."""
    statistics = materialize(
        with_statistics(_read_texts(spark, data_dir)).drop("text"), "statistics"
    )
    rules = learn_decision_list(statistics, read_table(spark, data_dir, "labels"))
    return rules.apply(statistics).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejected_by",
    )


def simhash_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each text, with the match count and similarity."""
    marked = mark_leaks(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return marked.selectExpr(
        "doc_id", "n_leaks > 0 AS contaminated", "n_leaks", "leak_similarity"
    )


def lempel_ziv_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of at least 20 words, keeping the first occurrence of each."""
    remaining_text = F.array_join(
        F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), " "
    )
    return deduplicate_passages(_read_texts(spark, data_dir), min_words=20).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def with_quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``quality_score`` from a classifier trained with fold 0 held out."""
    return score_quality(docs, train_classifier(docs, labels.filter(fold_id() != 0)))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's quality score and whether it meets ``MIN_QUALITY_SCORE``."""
    scored = with_quality_scores(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    return scored.select(
        "doc_id",
        fold_id().eqNullSafe(0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def prefix_trie_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each prefix trie node with a digest of the ids of the conversations that end there."""
    trie = build_prefix_trie(turns, conversations)
    digests = never_broadcast(digest_members(trie.ends, "node", "conv_id"))
    return trie.nodes.join(digests, "node", "left").selectExpr(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved AS saved_tokens",
        "coalesce(sha256, sha2('', 256)) AS ends_sha256",
    )


def power_of_two_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split tokenized texts into chunks and return each chunk's checksum, sequence and batch."""
    tokenizer = SharedTokenizer(
        spark, tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    )
    docs = _read_texts(spark, data_dir)
    chunks = split_into_pieces(docs, tokenizer, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS)
    return assign_sequences(
        chunks.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def cross_tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each text's byte-level and SentencePiece tokens, and score the links by frequency."""
    byte_tokenizer, piece_tokenizer = (
        SharedTokenizer(
            spark, tokenizer_path(filename, tokenizer_dir), plain_specials=True
        )
        for filename in (BYTE_TOKENIZER_FILE, PIECE_MODEL_FILE)
    )
    count_columns = ["n_a", "n_b", "n_groups", "n_links"]
    aligned = align_tokens(
        _read_texts(spark, data_dir),
        byte_tokenizer,
        piece_tokenizer,
        [*count_columns, "groups", "id_pairs"],
    )
    digest_sql = "if(n_groups > 0, sha2(groups, 256), '') AS groups_sha256"
    scored = score_links(
        aligned.selectExpr("doc_id", *count_columns, digest_sql, "id_pairs")
    )
    return scored.select(
        "doc_id", *count_columns, "n_best", "count_sum", "groups_sha256"
    )
