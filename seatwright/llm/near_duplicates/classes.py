"""Group near duplicates into equivalence classes and keep one document per class."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwright.llm.near_duplicates.linking import link_nodes
from seatwright.llm.near_duplicates.sketches import SKETCH_COLUMNS, OrderMinHash
from seatwright.llm.support.batches import annotate
from seatwright.llm.support.documents import DOC_KEY, key_columns
from seatwright.sources.scratch import materialize, scratch_scope


def near_duplicate_classes(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Group documents into classes, the connected components of the near-duplicate graph.

    Words are case-insensitive runs of letters and digits. Returns one row per distinct document:
    ``doc_id``, ``checksum`` (the text's CRC-32), ``class_id`` (the lowest ID in the class),
    ``class_size``, and ``is_first``, which marks the class representative.

    Texts with the same words always share a class and are compared with other texts only once.
    Texts shorter than a k-mer match only texts with the same words. Texts without words match if
    their bytes are equal, treating null as empty. Duplicate rows count once. Different texts with
    the same ID are separate documents, ordered by checksum, and a missing ID is replaced by a
    surrogate above 2^62. Empty input produces empty output.
    """
    with scratch_scope(docs.sparkSession) as scope:
        keyed_docs = docs.select(*key_columns(), "text")
        sketches = annotate(keyed_docs, SKETCH_COLUMNS, lambda: method.sketch).drop(
            "text"
        )
        sketches = materialize(sketches, "sketches")
        nodes = sketches.groupBy("digest").agg(
            F.min(F.struct(*DOC_KEY)).alias("first"),
            F.first("length").alias("length"),
            F.first("bands").alias("bands"),
        )
        node_id = F.monotonically_increasing_id().alias("node")
        nodes = materialize(
            nodes.select(node_id, "digest", "first.*", "length", "bands"), "nodes"
        )

        roots = nodes.join(link_nodes(docs, nodes, method), "node", "left")
        roots = roots.select("digest", F.coalesce("root", "node").alias("root"))
        members = sketches.select(*DOC_KEY, "digest").distinct().join(roots, "digest")
        members = materialize(members.select(*DOC_KEY, "root"), "members")
        classes = members.groupBy("root").agg(
            F.min(F.struct(*DOC_KEY)).alias("first"), F.count("*").alias("class_size")
        )
        assignments = members.join(materialize(classes, "classes"), "root").select(
            *DOC_KEY,
            F.col("first.doc_id").alias("class_id"),
            "class_size",
            (F.struct(*DOC_KEY) == F.col("first")).alias("is_first"),
        )
        return scope.keep(assignments, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep one row, with all its columns, for the first document of each class."""
    representative_keys = (
        near_duplicate_classes(docs, method).filter("is_first").select(*DOC_KEY)
    )
    representatives = docs.select(*key_columns(), F.struct("*").alias("row")).join(
        representative_keys, DOC_KEY
    )
    row_number = F.row_number().over(
        Window.partitionBy(*DOC_KEY).orderBy(F.md5(F.to_json("row")))
    )
    return (
        representatives.withColumn("copy", row_number)
        .filter("copy = 1")
        .select("row.*")
    )
