"""A trie of conversations: every distinct beginning, with what lies below it.

Each turn becomes an id, and the ids of eight turns in a row stand in columns beside each other. One
SQL ROLLUP over these columns aggregates all beginnings together; grouping_id tells how many turns
each has. Longer conversations continue in further rows of columns, which carry the key of the node
that the turns before them lead to. A second ROLLUP over the nodes sums up what lies below each.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm.tables import keep, text_or_empty

WIDTH = 8
_TURNS = [f"t{i}" for i in range(1, WIDTH + 1)]
#: Nodes with more than this share of all nodes as children: fewer than 1,000, joined by broadcast.
_HOT_SHARE = 0.001


def _mark(turn: str, place: Column, salt: int) -> Column:
    """What a turn at a place adds to the keys of the nodes it lies on; nothing if there is none."""
    return F.when(F.col(turn).isNull(), F.lit(0)).otherwise(F.xxhash64(F.lit(salt), place, f"{turn}.a", f"{turn}.b"))


def _key(node: str, turns: list[str]) -> Column:
    """Key of the node that `turns` lead to from the node at the beginning of their block."""
    halves = []
    for salt, half in enumerate(("a", "b")):
        value = F.col(f"{node}.{half}")
        for i, turn in enumerate(turns):
            value = value.bitwiseXOR(_mark(turn, F.col("block") * WIDTH + i, salt))
        halves.append(value.alias(half))
    return F.struct(*halves)


def conversation_blocks(
    turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id",
    order_columns: tuple[str, ...] = ("turn",), role_column: str = "role", text_column: str = "text",
) -> DataFrame:
    """Conversations as rows of up to eight turns: conv_id, block, turns_total, node, above, t1 to t8.

    Turns stand in the order of `order_columns`, null first; equal ones stand in an order that depends
    on role and text alone. A null role or text is empty. `conversations` may name ids that have no turns. Turns with a null id
    make up one conversation without a name. Other columns are ignored, whatever their names.
    """
    role, text = text_or_empty(role_column), text_or_empty(text_column)
    said = turns.select(
        F.col(id_column).alias("conv_id"), F.struct(*order_columns).alias("order"),
        F.struct(F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"),
                 F.char_length(text).alias("n_chars")).alias("said"),
    )
    if conversations is not None:
        said = said.unionByName(
            conversations.select(F.col(id_column).alias("conv_id")).distinct(), allowMissingColumns=True)
    own = Window.partitionBy("conv_id")
    placed = said.withColumn(
        "place", F.row_number().over(own.orderBy(F.col("order").asc_nulls_last(), "said")) - 1
    ).withColumn("turns_total", F.count("said").over(own)).filter("said IS NOT NULL OR place = 0")
    blocks = placed.groupBy("conv_id", F.expr(f"place div {WIDTH}").cast("int").alias("block")).agg(
        F.any_value("turns_total").alias("turns_total"),
        *[F.any_value(F.when(F.col("place") % WIDTH == i, F.col("said")), ignoreNulls=True).alias(turn)
          for i, turn in enumerate(_TURNS)],
    )
    start = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    through = blocks.withColumn("_start", start).withColumn("_own", _key("_start", _TURNS))
    before = own.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    node = F.struct(*[F.coalesce(F.bit_xor(f"_own.{x}").over(before), F.lit(0)).alias(x) for x in "ab"])
    return through.withColumn("node", node).withColumn(
        "above", F.lag("node").over(own.orderBy("block"))
    ).drop("_start", "_own")


def _rolled_up(spark: SparkSession, rows: DataFrame, measures: str) -> DataFrame:
    """`measures` of every beginning of the rows' turns, with its number of turns as `level`."""
    columns = ", ".join(_TURNS)
    grouped = spark.sql(
        f"SELECT block, node, above, {columns}, {measures}, "
        f"{WIDTH} - bit_count(grouping_id()) AS level "
        f"FROM {{rows}} GROUP BY block, node, above, ROLLUP({columns})", rows=rows)
    reached = F.get(F.array(F.lit(True), *[F.col(t).isNotNull() for t in _TURNS]), F.col("level"))
    return grouped.filter(reached)


def _at_level(values: list[Column]) -> Column:
    """The value that belongs to a row's level, from 0 on."""
    return F.get(F.array(*values), F.col("level"))


def prefix_trie(blocks: DataFrame) -> DataFrame:
    """One row per node of the trie of `conversation_blocks`.

    key; conv_id, the smallest member; depth; parent_conv_id, that of the node above (null at the
    root); n_convs, the conversations that begin this way; n_children; n_leaves, childless nodes at
    or below; saved_tokens, the characters that need no second reading when equal beginnings are
    read once, at or below. Without conversations there is no node.
    """
    spark = blocks.sparkSession
    counted = _rolled_up(
        spark, blocks, "count(*) AS n_convs, min(conv_id) AS conv_id, max(turns_total) AS longest")
    last_chars = _at_level([F.lit(0), *[F.col(f"{t}.n_chars") for t in _TURNS]])
    nodes = keep(
        counted.filter("level > 0 OR block = 0").select(
            "block", "node", "above", *_TURNS, "level", "n_convs", "conv_id",
            (F.col("longest") == F.col("block") * WIDTH + F.col("level")).cast("long").alias("leaves"),
            ((F.col("n_convs") - 1) * last_chars).alias("saved"),
        ), "trie-nodes")
    below = _below_blocks(nodes)
    if below is not None:
        ends = nodes.filter(F.col("level") == WIDTH).withColumn("key", _key("node", _TURNS)).join(
            below, "key", "left")
        nodes = nodes.filter(F.col("level") < WIDTH).withColumn("next_children", F.lit(0).cast("long")).unionByName(
            ends.select(
                *[c for c in nodes.columns if c not in ("leaves", "saved")],
                (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
                (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"),
                F.coalesce("children", F.lit(0)).alias("next_children"),
            ))
    else:
        nodes = nodes.withColumn("next_children", F.lit(0).cast("long"))
    steps = ", ".join(f"count_if(level = {i}) AS at_{i}" for i in range(1, WIDTH + 1))
    summed = _rolled_up(
        spark, nodes, "max(n_convs) AS n_convs, min(conv_id) AS conv_id, sum(leaves) AS n_leaves, "
        f"sum(saved) AS saved_tokens, max(next_children) AS next_children, {steps}")
    levels = range(WIDTH + 1)
    trie = keep(
        summed.filter("level > 0 OR block = 0").select(
            _at_level([_key("node", _TURNS[:i]) for i in levels]).alias("key"),
            F.when((F.col("block") > 0) | (F.col("level") > 0),
                   _at_level([_key("node", _TURNS[: max(i - 1, 0)]) for i in levels])).alias("parent"),
            "conv_id", (F.col("block") * WIDTH + F.col("level")).cast("long").alias("depth"), "n_convs",
            _at_level([*[F.col(f"at_{i}") for i in levels[1:]], F.col("next_children")]).alias("n_children"),
            "n_leaves", "saved_tokens",
        ), "trie")
    return _with_parents(trie)


def _below_blocks(nodes: DataFrame) -> DataFrame | None:
    """For each node at which further blocks begin, its children there and all that lies below it.

    Each step adds what lies twice as many blocks further down.
    """
    roots = keep(
        nodes.filter("block > 0").groupBy(F.col("node").alias("key"), "above").agg(
            F.count_if(F.col("level") == 1).alias("children"), F.sum("leaves").alias("more_leaves"),
            F.sum("saved").alias("more_saved"), F.any_value("block").alias("hops"),
        ), "trie-blocks")
    blocks = roots.agg(F.max("hops")).first()[0]
    if blocks is None:
        return None
    step = 1
    while step < blocks:
        risen = roots.filter(F.col("hops") > step).groupBy("above").agg(
            F.sum("more_leaves").alias("risen_leaves"), F.sum("more_saved").alias("risen_saved"))
        further = roots.select(F.col("key").alias("above"), F.col("above").alias("next_above"))
        roots = keep(
            roots.join(risen.withColumnRenamed("above", "key"), "key", "left")
            .join(further, "above", "left").select(
                "key", F.col("next_above").alias("above"), "children", "hops",
                (F.col("more_leaves") + F.coalesce("risen_leaves", F.lit(0))).alias("more_leaves"),
                (F.col("more_saved") + F.coalesce("risen_saved", F.lit(0))).alias("more_saved"),
            ), "trie-blocks")
        step *= 2
    return roots.select("key", "children", "more_leaves", "more_saved")


def _with_parents(trie: DataFrame) -> DataFrame:
    """Name each node's parent. Parents of very many nodes are joined by broadcast."""
    least = max(100, int(trie.count() * _HOT_SHARE))
    parents = trie.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    large = F.broadcast(parents.filter(F.col("n_children") > least).select(
        "parent", F.col("parent_conv_id").alias("large_id"), F.lit(True).alias("large")))
    marked = trie.join(large, "parent", "left")
    small = parents.filter((F.col("n_children") > 0) & (F.col("n_children") <= least)).drop("n_children")
    found = marked.filter("large OR parent IS NULL").withColumn("parent_conv_id", F.col("large_id")).unionByName(
        marked.filter("large IS NULL AND parent IS NOT NULL").join(small, "parent"))
    return found.select("key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")


def conversation_ends(blocks: DataFrame) -> DataFrame:
    """conv_id and the key of the node at which the conversation ends."""
    last = (F.col("block") + 1) * WIDTH >= F.col("turns_total")
    return blocks.filter(last).select("conv_id", _key("node", _TURNS).alias("key"))
