"""Count linked token id pairs across two vocabularies and score each text's links by frequency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwright.operators.joins import never_broadcast
from seatwright.sources.scratch import materialize

PAIR_KEY = ["id_a", "id_b"]

# Maximum number of pairs to broadcast (a few tens of megabytes).
MAX_SHARED_PAIRS = 500_000


def count_id_pairs(aligned: DataFrame) -> DataFrame:
    """Build a vocabulary mapping table from the ``id_pairs`` of aligned texts.

    For each (``id_a``, ``id_b``) pair, ``documents`` is the number of rows in which it is linked.
    ``is_best`` flags the pair with the highest count per ``id_a``, including ties.
    """
    counts = (
        aligned.select(F.inline("id_pairs"))
        .groupBy(*PAIR_KEY)
        .agg(F.expr("count(*) documents"))
    )
    # Each window partition is bounded by the size of the other vocabulary.
    max_documents = F.max("documents").over(Window.partitionBy("id_a"))
    return counts.withColumn("is_best", F.col("documents") == max_documents)


def _find_broadcast_threshold(counts: DataFrame) -> int:
    """Return the lowest power-of-two document threshold whose pairs fit the broadcast limit."""
    bit_length_col = F.length(F.bin("documents"))
    cumulative_pairs = 0
    for bit_length, num_pairs in sorted(
        counts.groupBy(bit_length_col).count().collect(), reverse=True
    ):
        if (cumulative_pairs := cumulative_pairs + num_pairs) > MAX_SHARED_PAIRS:
            return 1 << bit_length
    return 1


def _join_pair_counts(links: DataFrame, counts: DataFrame) -> DataFrame:
    """Join links to counts, broadcasting frequent pairs to avoid skew and shuffling the rest."""
    threshold = _find_broadcast_threshold(counts)
    is_frequent = F.col("documents") >= threshold
    frequent_pairs = F.broadcast(counts.filter(is_frequent))
    if threshold == 1:
        return links.join(frequent_pairs, PAIR_KEY)
    rare_pairs = never_broadcast(counts.filter(~is_frequent))
    rare_links = links.join(frequent_pairs, PAIR_KEY, "left_anti").join(
        rare_pairs, PAIR_KEY
    )
    return links.join(frequent_pairs, PAIR_KEY).unionByName(rare_links)


def score_links(aligned: DataFrame) -> DataFrame:
    """Score each text's links against corpus-wide counts of ``id_pairs``.

    ``n_best`` counts the links whose id pair is flagged ``is_best``, and ``count_sum`` sums the
    pairs' document counts over all links. Both are 0 without links. Every row counts as a document,
    even if it is a duplicate or has no id. Empty input produces empty output.
    """
    row_struct = F.struct(aligned.drop("n_best", "count_sum")["*"])
    indexed = aligned.select(
        F.monotonically_increasing_id().alias("number"), row_struct.alias("row")
    )
    indexed = materialize(indexed, "aligned")
    counts = materialize(count_id_pairs(indexed.select("row.id_pairs")), "id-pairs")
    scores = (
        _join_pair_counts(indexed.select("number", F.inline("row.id_pairs")), counts)
        .groupBy("number")
        .agg(
            F.expr("sum(if(is_best, links, 0)) best"),
            F.expr("sum(links * documents) total"),
        )
    )
    return indexed.join(never_broadcast(scores), "number", "left").selectExpr(
        "row.*", "coalesce(best, 0) AS n_best", "coalesce(total, 0) AS count_sum"
    )
