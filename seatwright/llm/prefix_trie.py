"""Build a prefix trie of conversations so that shared leading turns are computed only once.

Each conversation's turn ids are pivoted into one column per position. ``ROLLUP`` over those columns
aggregates prefixes of every length at once, and ``grouping_id`` gives each row's prefix length.
Longer conversations are split into blocks of columns, each keyed by the previous block's last node.

A node id is the XOR of the position-dependent 128-bit ids of its turns. Block keys can therefore be
computed independently for each conversation, and all blocks are processed in a single pass.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.llm.support.documents import text_or_empty
from seatwright.operators.hot_keys import salt_hot_keys
from seatwright.operators.joins import never_broadcast
from seatwright.operators.scans import with_prefix_aggregates
from seatwright.sources.scratch import materialize, scratch_scope

# A conversation's turns share a window partition only if their numbers match above this many bits.
SPAN_BITS = 12

_HASH_HALVES = "high", "low"

# Ties on turn number and role are broken by this many leading characters, and then by hash.
_TIEBREAK_CHARS = 24


@dataclass(frozen=True)
class PrefixTrie:
    """A trie of the distinct prefixes of a set of conversations.

    Attributes:
        nodes: One row per ``node``, with its ``parent``, ``depth`` in turns, last turn's ``size``,
            conversation count (``n_convs``), minimum ``conv_id``, parent's minimum id
            (``parent_conv_id``) and ``n_children``. Over the subtree rooted at the node,
            ``n_leaves`` counts the leaves and ``saved`` sums ``(n_convs - 1) * size``.
        ends: One row per ``conv_id``, with its terminal ``node`` and turn count (``n_turns``).
    """

    nodes: DataFrame
    ends: DataFrame

    def with_turns(self, turns: DataFrame) -> DataFrame:
        """Join each node to the ``role`` and ``text`` of its last turn (null for the root)."""
        return self.nodes.join(number_turns(turns), ["conv_id", "depth"], "left")


def _prepare_turns(turns: DataFrame, size: str | None = None) -> DataFrame:
    role = F.coalesce("role", F.lit(""))
    text = text_or_empty()
    return turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        role.alias("role"),
        text.alias("text"),
        F.substring(text, 1, _TIEBREAK_CHARS).alias("opening"),
        (F.coalesce(size, F.lit(0)) if size else F.octet_length(text))
        .cast("long")
        .alias("size"),
        *(F.xxhash64(F.lit(half), role, text).alias(half) for half in _HASH_HALVES),
    )


def _with_conversation_totals(
    rows: DataFrame, order: list[str], agg_func: str, **totals: str
) -> DataFrame:
    span_sql = f"coalesce({order[0]} >> {SPAN_BITS}, -(1L << 62))"
    return with_prefix_aggregates(rows, "conv_id", span_sql, order, agg_func, **totals)


def _with_depth(prepared_turns: DataFrame) -> DataFrame:
    order = ["turn", "role", "opening", *_HASH_HALVES, "size"]
    numbered = _with_conversation_totals(prepared_turns, order, "sum", depth="1")
    return numbered.withColumn("depth", F.col("depth") + 1)


def number_turns(turns: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id``, ``role``, ``text`` and 1-based position (``depth``)."""
    return _with_depth(_prepare_turns(turns)).select("conv_id", "depth", "role", "text")


def _node_id_sql(entry_prefix: str, turn_ids: list[str]) -> str:
    """Build SQL for the node id reached from the entry node via ``turn_ids``, ignoring nulls."""
    halves = (
        " ^ ".join(
            [
                f"{entry_prefix}_{half}",
                *(f"coalesce({turn}.{half}, 0)" for turn in turn_ids),
            ]
        )
        for half in _HASH_HALVES
    )
    return "unhex(concat({}))".format(
        ", ".join(f"lpad(hex({half}), 16, '0')" for half in halves)
    )


def _build_turn_blocks(prepared_turns: DataFrame, columns: list[str]) -> DataFrame:
    """Return one row per conversation and ``block``, with its entry node id halves and turn ids."""
    halves_sql = ", ".join(
        f"xxhash64({half}, depth) AS {half}" for half in _HASH_HALVES
    )
    steps = _with_depth(prepared_turns).selectExpr(
        "conv_id",
        f"(depth - 1) div {len(columns)} AS block",
        f"struct(depth, struct({halves_sql}, size) AS id) AS step",
    )
    blocks = steps.groupBy("conv_id", "block").agg(
        F.expr("sort_array(collect_list(step)).id AS ids"),
        *(F.expr(f"bit_xor(step.id.{half}) AS {half}") for half in _HASH_HALVES),
    )
    entry_exprs = {f"entry_{half}": half for half in _HASH_HALVES}
    return _with_conversation_totals(
        blocks, ["block"], "bit_xor", **entry_exprs
    ).selectExpr(
        "conv_id",
        "block",
        *entry_exprs,
        f"block * {len(columns)} + size(ids) AS n_turns",
        *(f"get(ids, {i}) AS {column}" for i, column in enumerate(columns)),
    )


def _roll_up(blocks: DataFrame, columns: list[str], **aggregates: str) -> DataFrame:
    """Compute ``aggregates`` per ``node``, along with its ``parent``, ``depth`` and ``size``."""
    columns_sql = ", ".join(columns)
    agg_exprs = (f"{sql} AS {name}" for name, sql in aggregates.items())
    prefixes = blocks.sparkSession.sql(
        f"""
        SELECT block, entry_high, entry_low, {columns_sql}, {", ".join(agg_exprs)},
               {len(columns)} - bit_count(grouping_id()) AS level
        FROM {{blocks}}
        GROUP BY block, entry_high, entry_low, ROLLUP({columns_sql})""",
        blocks=blocks,
    )
    # A null last turn marks either conversations that have already ended or a block's entry node,
    # which belongs to the previous block.
    return (
        prefixes.withColumn("last", F.expr(f"get(array({columns_sql}), level - 1)"))
        .withColumn("depth", F.expr(f"block * {len(columns)} + level"))
        .filter("last IS NOT NULL OR depth = 0")
        .selectExpr(
            f"{_node_id_sql('entry', columns)} AS node",
            f"if(depth > 0, {_node_id_sql('entry', [*columns, 'last'])}, NULL) AS parent",
            "depth",
            "coalesce(last.size, 0) AS size",
            *aggregates,
        )
    )


def _salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    rows, lookup = salt_hot_keys(rows, lookup, key, salt_by)
    return rows.join(never_broadcast(lookup), [key, "salt"], "left").drop("salt")


def _with_parent_child_stats(prefixes: DataFrame) -> DataFrame:
    child_counts = prefixes.groupBy(F.col("parent").alias("node")).agg(
        F.expr("count(*) n_children")
    )
    parents = prefixes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    return (
        _salted_join(prefixes, parents, "parent", "conv_id")
        .join(never_broadcast(child_counts), "node", "left")
        .fillna(0, "n_children")
    )


def _with_subtree_totals(
    nodes: DataFrame, blocks: DataFrame, columns: list[str]
) -> DataFrame:
    """Add subtree totals by attributing each node to its minimum ``conv_id`` and rolling up again.

    The sum over a node's conversations covers its whole subtree plus any ancestors with the same
    minimum ``conv_id``, so the savings of those ancestors are subtracted.
    """
    savings_sql = "(n_convs - 1) * size"
    conv_totals = nodes.groupBy("conv_id").agg(
        F.expr(f"sum({savings_sql}) AS credit"),
        F.expr("count_if(n_children = 0) AS leaves"),
    )
    blocks_with_totals = _salted_join(blocks, conv_totals, "conv_id", "block").fillna(
        0, ["credit", "leaves"]
    )
    node_totals = _roll_up(
        blocks_with_totals, columns, credit="sum(credit)", n_leaves="sum(leaves)"
    )
    return (
        _with_conversation_totals(nodes, ["depth"], "sum", above=savings_sql)
        .join(never_broadcast(node_totals.select("node", "credit", "n_leaves")), "node")
        .selectExpr(*nodes.columns, "n_leaves", "credit - above AS saved")
    )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size: str | None = None,
    block_turns: int = 8,
) -> PrefixTrie:
    """Build a prefix trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns match if their role, text and size are equal. ``size`` names a column such as a token
    count, and defaults to the text's length in UTF-8 bytes. Ids in ``conversations`` count towards
    the root even if they have no turns. Text hashes are shuffled instead of full texts, and both
    long conversations and nodes shared by many conversations are spread across tasks.

    Turns are ordered by ``turn`` (nulls first), then by role and text prefix. A null role or text
    is treated as empty, and a null size as 0. Duplicate rows count as separate turns. Rows with a
    null ``conv_id`` are dropped and extra columns are ignored. If there are no conversations, the
    trie is empty and has no root.
    """
    if not 1 <= block_turns <= 32:
        raise ValueError("A block must have between 1 and 32 turns.")
    columns = [f"turn_{i}" for i in range(block_turns)]
    with scratch_scope(turns.sparkSession) as scope:
        prepared_turns = materialize(_prepare_turns(turns, size).drop("text"), "turns")
        blocks = _build_turn_blocks(prepared_turns, columns)
        if conversations is not None:
            conv_ids = (
                conversations.select(F.col("conv_id").cast("long")).dropna().distinct()
            )
            empty_convs = conv_ids.exceptAll(prepared_turns.select("conv_id"))
            zero_columns = dict.fromkeys(
                blocks.drop("conv_id", *columns).columns, F.expr("0L")
            )
            blocks = blocks.unionByName(
                empty_convs.withColumns(zero_columns), allowMissingColumns=True
            )
        blocks = materialize(blocks, "blocks")

        prefixes = _roll_up(blocks, columns, conv_id="min(conv_id)", n_convs="count(*)")
        nodes = materialize(
            _with_parent_child_stats(materialize(prefixes, "prefixes")), "families"
        )
        last_node = F.expr(
            f"max(struct(n_turns, {_node_id_sql('entry', columns)} AS node)) AS last"
        )
        terminal_nodes = (
            blocks.groupBy("conv_id").agg(last_node).select("conv_id", "last.*")
        )
        nodes = _with_subtree_totals(nodes, blocks, columns)
        return PrefixTrie(
            scope.keep(nodes, "trie-nodes"), scope.keep(terminal_nodes, "trie-ends")
        )
