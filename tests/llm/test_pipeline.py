"""Per-stage and end-to-end tests for the pipeline from raw documents to token ids."""

from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seatwright.llm.pieces.codec import decode_pieces
from seatwright.llm.queries import default_piece_model_path, read_table
from seatwright.sources.scratch import materialize
from tests.comparing import rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents_df,
    apply_random_edits,
    generate_corrupted_text,
    make_labels_df,
    generate_prose,
    table,
    with_colliding_columns,
)

PASSAGE = f"P{generate_prose(55, 1000)}P"
ITEM = generate_prose(25, 1001)
CLEAN_DOCS = {n: generate_prose(90, n) for n in range(0, 80, 2)} | {
    None: "no id",
    90: generate_prose(100_000, 90),
}
LOW_QUALITY_DOCS = {n: generate_corrupted_text(90, n) for n in range(1, 40, 2)}
DUPLICATE_DOCS = {
    100: CLEAN_DOCS[0],
    101: apply_random_edits(CLEAN_DOCS[2], 1, 1),
    131: "",
}
SHARED_PASSAGE_DOCS = {
    110: f"{generate_prose(90, 110)}.{PASSAGE}",
    111: f"{PASSAGE},{generate_prose(90, 111)}",
}
CONTAMINATED_DOCS = {120: f"{generate_prose(60, 120)} {ITEM}"}
BLANK_DOCS = {130: None}


def write_corpus(spark, output_dir, records):
    docs = with_colliding_columns(make_documents_df(spark, records)).withColumn(
        "n_chars", F.length("text")
    )
    tables = {
        "documents": docs.withColumn("source", F.lit(None).cast("string")),
        "labels": make_labels_df(
            spark, [(n, int(n not in LOW_QUALITY_DOCS)) for n, _ in records]
        ),
        "benchmark": table(spark, [(1, ITEM)], item_id=pa.int64(), text=pa.string()),
    }
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.fixture
def corpus_dir(spark, tmp_path):
    records = list(
        (
            CLEAN_DOCS
            | LOW_QUALITY_DOCS
            | DUPLICATE_DOCS
            | SHARED_PASSAGE_DOCS
            | CONTAMINATED_DOCS
            | BLANK_DOCS
        ).items()
    )
    return write_corpus(spark, tmp_path, records + records[:1])


def test_each_stage_removes_only_its_target_content(spark, corpus_dir):
    trimmed_docs = {
        n: text.replace(PASSAGE, "") for n, text in SHARED_PASSAGE_DOCS.items()
    } | {130: ""}
    expected = [
        CLEAN_DOCS
        | DUPLICATE_DOCS
        | SHARED_PASSAGE_DOCS
        | CONTAMINATED_DOCS
        | BLANK_DOCS,
        CLEAN_DOCS | SHARED_PASSAGE_DOCS | CONTAMINATED_DOCS | BLANK_DOCS,
        CLEAN_DOCS | trimmed_docs | CONTAMINATED_DOCS,
        CLEAN_DOCS | trimmed_docs,
    ]
    docs = raw_docs = read_table(spark, corpus_dir, "documents")
    *cleaning_stages, (_, tokenize) = corpus_pipeline.STAGES
    for (name, stage), expected_texts in zip(cleaning_stages, expected, strict=True):
        docs = materialize(stage(spark, docs, corpus_dir), name)
        assert docs.dtypes == raw_docs.dtypes
        assert_colliding_columns_preserved(docs.toArrow())
        assert dict(rows(docs, "doc_id", "text")) == expected_texts, name
        assert docs.filter("n_chars != length(text)").isEmpty()
    decoded = decode_pieces(
        tokenize(spark, docs, corpus_dir), default_piece_model_path()
    )
    assert rows(decoded.filter("round_trip"), "doc_id", "text") == rows(
        docs, "doc_id", "text"
    )


def test_end_to_end_run_tokenizes_only_retained_documents(spark, corpus_dir):
    round_trips = rows(corpus_pipeline.run(spark, corpus_dir), "doc_id", "round_trip")
    assert dict(round_trips) == dict.fromkeys(
        CLEAN_DOCS | SHARED_PASSAGE_DOCS | BLANK_DOCS, True
    )


def test_empty_corpus_produces_no_rows_and_leaves_only_final_checkpoint(
    spark, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert (
        result.columns == ["doc_id", "n_pieces", "piece_ids", "round_trip"]
        and result.isEmpty()
    )
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
