"""Five-stage pipeline that converts raw documents to token IDs for training.

Each stage takes a Spark session, the previous stage's output, and the data directory containing
the ``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns.
Null text is treated as empty, text is never truncated, and every stage accepts an empty
DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwright.llm.decontamination.leaks import drop_leaks
from seatwright.llm.near_duplicates.classes import drop_near_duplicates
from seatwright.llm.queries import (
    MIN_QUALITY_SCORE,
    PASSAGE_BYTES,
    default_piece_model_path,
    encode_documents,
    read_table,
    with_quality_scores,
)
from seatwright.llm.suffix_array.repeats import remove_repeats
from seatwright.session import build_session
from seatwright.sources.scratch import scratch_scope


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ID and text, nesting all input columns in ``row`` to avoid name collisions."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels``.

    All rows are kept if there are no labels. The score threshold is inclusive, and duplicate rows
    are either all kept or all dropped.
    """
    scored_df = with_quality_scores(
        _wrap_rows(docs), read_table(spark, data_dir, "labels")
    )
    return scored_df.filter(F.col("quality_score") >= MIN_QUALITY_SCORE).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove all occurrences of long repeated passages and drop documents this leaves blank.

    Null text becomes an empty string, and ``n_chars`` is recomputed for modified text.
    """
    wrapped_df = _wrap_rows(docs).withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    cleaned_df = remove_repeats(wrapped_df, PASSAGE_BYTES)
    is_modified = F.size("spans") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_modified, length).otherwise(F.col("row.n_chars"))
        )
    remaining_df = cleaned_df.filter(~is_modified | F.col("text").rlike(r"\S"))
    return remaining_df.select(row.alias("row")).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    The similarity threshold is inclusive, and duplicate rows are either all kept or all dropped.
    """
    return drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode documents as ``doc_id``, ``n_pieces``, ``piece_ids`` and a lossless round-trip flag.

    Returns one row per input row, including duplicates. Empty text produces no pieces.
    """
    return encode_documents(docs, default_piece_model_path())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", tokenize),
]


def _run_stages(num_stages: int, spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first ``num_stages`` stages, deleting each intermediate once the next is written."""
    if num_stages == 0:
        return read_table(spark, data_dir, "documents")
    name, stage = STAGES[num_stages - 1]
    with scratch_scope(spark) as scope:
        return scope.keep(
            stage(spark, _run_stages(num_stages - 1, spark, data_dir), data_dir), name
        )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    return _run_stages(len(STAGES), spark, data_dir)


def main() -> None:
    """Run the pipeline from the command line or ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
