"""Build conversations from reply trees using native Spark operators.

Messages have a ``tree_id``, a ``message_id`` that is unique within the tree, the ``parent_id`` of
the message they reply to, a ``role``, a ``text`` and a ``score``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.llm import chat_template
from hearthstat.operators.joins import join_lookup
from hearthstat.operators.ranking import with_row_number
from hearthstat.operators.staging import Staged, checkpoint, stage
from hearthstat.session import group_limit

# A tree within both limits is aggregated into one row. Larger trees are aggregated per path.
MAX_TREE_MESSAGES = 256
MAX_TREE_BYTES = 1 << 20

_MESSAGE_KEYS = ["tree_id", "message_id"]
_PATH_KEYS = ["tree_id", "leaf_id"]
_RANKED_PATH_COLUMNS = [*_PATH_KEYS, "rank", "score", "n_turns"]


def format_branches(
    messages: DataFrame,
    branches: int | None = 1,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format the best root-to-leaf paths of each tree, or all of them if ``branches`` is None.

    Returns ``tree_id``, ``leaf_id``, ``rank``, ``score``, ``n_turns``, and the ``formatted`` text
    and ``loss_mask`` from ``chat_template.render_conversation``. A path's score is the mean of its
    message scores, ignoring null and NaN. Unscored paths rank last; ties go to the longer path,
    then to the smaller leaf id. Texts are joined only after ranking and are never truncated.

    A message whose parent is null, missing or itself is a root. Messages in or below a cycle have
    no root and produce no path, and rows with a null tree id or message id are dropped. Rows with
    the same ids are deduplicated, keeping the highest score. A null role or text is treated as
    empty. Empty input gives empty output, and other columns are ignored.
    """
    return _format_paths(
        select_best_paths(messages, branches),
        messages,
        lambda rows: rows,
        trained_roles,
    )


def format_conversations(
    conversations: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Apply ``format_branches`` to ``to_reply_chains`` without shuffling texts to find the paths.

    Texts only break ties between rows; they do not affect a chain's ids or parent links.
    """
    turns = _normalize_turns(conversations)
    paths = select_best_paths(_chain_turns(turns.withColumn("text", F.lit(""))))
    return _format_paths(paths, turns, _chain_turns, trained_roles)


def select_best_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return the paths that ``format_branches`` formats, with ``message_ids`` from root to leaf.

    Roles and texts are not read.
    """
    links = _build_parent_links(stage(_deduplicate_messages(messages)))
    parents = links.select(*_MESSAGE_KEYS, "ancestor").narrowed(
        lambda rows: rows.dropna()
    )
    path_nodes = join_lookup(_expand_paths(links, parents), links, _MESSAGE_KEYS)
    # Sum the scores in sorted order so that equal paths tie regardless of row order.
    score_sum = (
        "aggregate(sort_array(collect_list(score)), 0D, (total, own) -> total + own)"
    )
    root_to_leaf = "sort_array(collect_list(struct(height, message_id)), false)"
    paths = path_nodes.groupBy(*_PATH_KEYS).agg(
        F.expr(f"try_divide({score_sum}, count(score)) AS score"),
        F.expr("count(*) AS n_turns"),
        F.expr(f"{root_to_leaf}.message_id AS message_ids"),
        F.expr("bool_or(ancestor IS NULL) AS has_root"),
    )
    return _rank_paths(paths.where("has_root"), branches).select(
        *_RANKED_PATH_COLUMNS, "message_ids"
    )


def to_reply_chains(conversations: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into linear reply chains.

    Every row, including duplicates, becomes a message that replies to the previous one. Rows are
    ordered by turn, then role, then text, with null turns and roles last.
    """
    return _chain_turns(_normalize_turns(conversations))


def _normalize_turns(conversations: DataFrame) -> DataFrame:
    return conversations.where("conv_id IS NOT NULL").selectExpr(
        "conv_id AS tree_id",
        "turn",
        "string(role) AS role",
        "coalesce(string(text), '') AS text",
    )


def _chain_turns(rows: DataFrame) -> DataFrame:
    order = [F.asc_nulls_last(column) for column in ("turn", "role", "text")]
    row_number = F.row_number().over(Window.partitionBy("tree_id").orderBy(*order))
    return rows.withColumn("message_id", row_number).selectExpr(
        *_MESSAGE_KEYS,
        "nullif(message_id - 1, 0) AS parent_id",
        "role",
        "text",
        "double(NULL) AS score",
    )


def _format_paths(
    paths: DataFrame,
    rows: DataFrame,
    to_messages: Callable[[DataFrame], DataFrame],
    trained_roles: Sequence[str],
) -> DataFrame:
    """Render each path, splitting off large trees first because ``to_messages`` may shuffle."""
    max_messages = min(MAX_TREE_MESSAGES, group_limit(rows.sparkSession))
    is_large = f"count(*) > {max_messages} OR sum(octet_length(text)) > {MAX_TREE_BYTES} AS is_large"
    trees = rows.where("tree_id IS NOT NULL").groupBy("tree_id").agg(F.expr(is_large))
    large_trees = stage(trees.where("is_large").select("tree_id"))

    def filter_trees(how: str) -> tuple[DataFrame, DataFrame]:
        tree_paths, tree_rows = (
            join_lookup(df, large_trees, ["tree_id"], how) for df in (paths, rows)
        )
        return tree_paths, to_messages(tree_rows)

    if large_trees.n_rows:
        paths = checkpoint(paths)
        path_turns = _collect_turns_by_tree(*filter_trees("left_anti")).union(
            _collect_turns_by_path(*filter_trees("left_semi"))
        )
    else:
        path_turns = _collect_turns_by_tree(paths, to_messages(rows))
    rendered = chat_template.render_conversation(F.col("turns"), trained_roles)
    return path_turns.select(*_RANKED_PATH_COLUMNS, F.inline(F.array(rendered)))


def _collect_turns_by_tree(paths: DataFrame, messages: DataFrame) -> DataFrame:
    """Add ``turns`` to each path, shuffling the texts only once, by ``tree_id``."""
    deduplicated = _deduplicate_messages(
        messages.repartition("tree_id"), "role", "text"
    )
    turns_by_id = F.expr(
        "map_from_entries(collect_list(struct(message_id, struct(role, text)))) AS said"
    )
    return paths.join(
        deduplicated.groupBy("tree_id").agg(turns_by_id), "tree_id"
    ).selectExpr(
        *_RANKED_PATH_COLUMNS, "transform(message_ids, own -> said[own]) AS turns"
    )


def _collect_turns_by_path(paths: DataFrame, messages: DataFrame) -> DataFrame:
    """Add ``turns`` to each path, grouping by path so that no task has to hold a whole tree."""
    texts = stage(
        _deduplicate_messages(messages, "role", "text").select(
            *_MESSAGE_KEYS, "role", "text"
        )
    )
    path_nodes = paths.selectExpr(
        *_RANKED_PATH_COLUMNS, "posexplode(message_ids) AS (depth, message_id)"
    )
    sorted_turns = "sort_array(collect_list(struct(depth, struct(role, text) AS turn))).turn AS turns"
    return (
        join_lookup(path_nodes, texts, _MESSAGE_KEYS)
        .groupBy(*_RANKED_PATH_COLUMNS)
        .agg(F.expr(sorted_turns))
    )


def _deduplicate_messages(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep each message's top-scoring row, with ``score``, ``parent_id`` and ``extra_columns``."""
    score = F.expr("nanvl(double(score), NULL) AS score")
    best_row = F.max(F.struct(score, "parent_id", *extra_columns)).alias("own")
    return (
        messages.dropna(subset=_MESSAGE_KEYS)
        .groupBy(*_MESSAGE_KEYS)
        .agg(best_row)
        .select(*_MESSAGE_KEYS, "own.*")
    )


def _rank_paths(paths: DataFrame, branches: int | None) -> DataFrame:
    """Rank paths per tree. Spark applies a rank limit pre-shuffle; without one, split wide trees."""
    order = [F.desc("score"), F.desc("n_turns"), "leaf_id"]
    if branches is None:
        numbered = with_row_number(stage(paths), "tree_id", order, "rank")
        return numbered.withColumn("rank", F.expr("int(rank + 1)"))
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(*order))
    return paths.withColumn("rank", rank).where(F.col("rank") <= branches)


def _build_parent_links(nodes: Staged) -> Staged:
    """Return each message's ``score`` and its parent as ``ancestor``, which is null for a root."""
    replies = nodes.rows.withColumn("parent_id", F.nullif("parent_id", "message_id"))
    parent_lookup = nodes.narrowed(
        lambda rows: rows.selectExpr(
            "tree_id", "message_id AS parent_id", "message_id AS ancestor"
        )
    )
    linked = join_lookup(replies, parent_lookup, ["tree_id", "parent_id"], "left")
    return stage(linked.select(*_MESSAGE_KEYS, "ancestor", "score"))


def _build_jump_tables(parents: Staged) -> list[Staged]:
    """Build tables of the ancestors 1, 2, 4, ... levels up by repeated self-joins (binary lifting).

    In a forest the row count drops with every doubling. If it does not, only cycles remain.
    """
    jump_tables = [parents]
    while True:
        next_hop = jump_tables[-1].narrowed(
            lambda rows: rows.toDF("tree_id", "ancestor", "further")
        )
        joined = join_lookup(jump_tables[-1].rows, next_hop, ["tree_id", "ancestor"])
        next_table = stage(joined.selectExpr(*_MESSAGE_KEYS, "further AS ancestor"))
        if next_table.n_rows in (0, jump_tables[-1].n_rows):
            return jump_tables
        jump_tables.append(next_table)


def _expand_paths(nodes: Staged, parents: Staged) -> DataFrame:
    """Return one row per leaf and message on its path to the root, with ``height`` above the leaf.

    Jump tables are applied longest first; each shorter jump fills in the midpoints.
    """
    parent_ids = parents.rows.selectExpr("tree_id", "ancestor AS message_id").distinct()
    leaves = nodes.rows.select(*_MESSAGE_KEYS).join(
        parent_ids, _MESSAGE_KEYS, "left_anti"
    )
    path_nodes = leaves.selectExpr(
        "tree_id", "message_id AS leaf_id", "message_id", "0L AS height"
    )
    for level, jump_table in reversed(list(enumerate(_build_jump_tables(parents)))):
        ancestor = f"struct(ancestor AS message_id, height + {2**level} AS height)"
        node_and_ancestor = f"inline(array(struct(message_id, height), {ancestor}))"
        join_input = path_nodes if jump_table.fits_broadcast else checkpoint(path_nodes)
        path_nodes = (
            join_lookup(join_input, jump_table, _MESSAGE_KEYS, "left")
            .selectExpr(*_PATH_KEYS, node_and_ancestor)
            .dropna()
        )
    return checkpoint(path_nodes)
