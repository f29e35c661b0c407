"""Partitioned, cached links for iterative algorithms that join the same graph in every iteration."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    xxhash64,
)

from quillrank.graph import block_tasks
from quillrank.graph.sets import SetFamily
from quillrank.workspace import checkpoint, derive_session, bind_to_session, materialize

ROUNDS_PER_CHECKPOINT = 10
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 4_000_000
MAX_BROADCAST_LINKS = 2_000_000
_SLICES_PER_TASK = 4
# A node receives one partial sum per block that links to it, so blocks are as large as a task can comfortably handle.
MIN_LINKS_PER_BLOCK = 6_000_000
MAX_LINKS_PER_BLOCK = 16_000_000
MAX_NODES_PER_BLOCK = 1_000_000
LINKS_PER_TILE = 1_000_000
_STRIPES_PER_BLOCK = 256

# Partitioning is chosen once from measured sizes, so replanning each iteration would only add overhead.
# Omitting stage ids from generated class names lets all iterations reuse the same compiled code.
_LOOP_SETTINGS = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.codegen.useIdInClassName": False,
    "spark.sql.constraintPropagation.enabled": False,
    "spark.sql.inMemoryColumnarStorage.compressed": False,
}


class Network:
    """Materialized ``src, dst, ...`` links, partitioned by source, sorted and cached within a ``with`` block.

    A *state* is a DataFrame with the source node in ``id``. Joining it with the links never shuffles the
    links, and aggregating by ``dst`` leaves it partitioned for the next iteration, so each iteration costs
    one shuffle of partial aggregates. High in-degree therefore causes no skew. A source with too many links
    for one task is salted into slices, and its state is replicated to each. Links of a slice that differ
    only in ``dst`` are stored as one adjacency list, which saves most of the memory and join cost.

    ``rows_per_node`` is the number of state rows per node and is used to size the partitions. If it is
    above one and the link count is low, the links are the smaller side and are broadcast.
    """

    def __init__(self, links: DataFrame, rows_per_node: int = 1) -> None:
        self._home = links.sparkSession
        self._view_numbers = itertools.count()
        out_degrees = links.groupBy("src").count()
        link_count, max_degree = (
            value or 0
            for value in out_degrees.agg(F.sum("count"), F.max("count")).first()
        )
        partitions = _choose_partition_count(self._home, link_count * rows_per_node)
        self.session = _create_loop_session(
            self._home, partitions, link_count // partitions
        )

        slice_size = max(
            link_count / partitions / _SLICES_PER_TASK,
            MIN_ROWS_PER_TASK / rows_per_node,
            1,
        )
        self._is_broadcast = rows_per_node > 1 and link_count <= MAX_BROADCAST_LINKS
        self._has_hubs = max_degree > slice_size and not self._is_broadcast
        links, partition_key = self.adopt(links), ["src"]
        if self._has_hubs:
            links = self._slice_hubs(links, out_degrees, slice_size)
            partition_key = ["src", "slice"]
        grouped_links = links.repartition(partitions, *partition_key).groupBy(
            *links.drop("dst").columns
        )
        self._links = grouped_links.agg(
            collect_list("dst").alias("targets")
        ).sortWithinPartitions(*partition_key)
        self._links.createTempView("links")

    def __enter__(self) -> Network:
        self._links.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._links.unpersist()

    def adopt(self, df: DataFrame) -> DataFrame:
        """Bind a DataFrame to the network's session so that it can be joined with states."""
        return bind_to_session(df, self.session)

    def store(self, state: DataFrame) -> DataFrame:
        """Materialize a state in the caller's session, where it outlives the network."""
        return materialize(state, self._home)

    def send(self, state: DataFrame) -> DataFrame:
        """Join each link with the state rows of its source node, keeping the columns of both."""
        messages = self._messages(self._as_view(self.adopt(state)))
        hint = "/*+ BROADCAST(links) */" if self._is_broadcast else ""
        return self.session.sql(f"SELECT {hint} * FROM {messages}").drop(
            "id", "slice", "copy", "targets"
        )

    def spread(
        self,
        state: DataFrame,
        rounds: Sequence[str],
        send_condition: str = "true",
        on_checkpoint: Callable[[int], None] = lambda iteration: None,
    ) -> DataFrame:
        """Send and aggregate messages once per entry of ``rounds``, the SQL aggregates that produce the next state.

        Nodes that receive no messages are dropped. Several iterations are planned as one query, which is
        much faster than analysing them separately. Iterations after the last checkpoint stay lazy.
        ``send_condition`` is a SQL predicate on a link and its source state that filters messages.
        ``on_checkpoint`` is called with the number of completed iterations.
        """
        query = self._as_view(self.adopt(state))
        for iteration, aggregates in enumerate(rounds):
            if iteration and iteration % ROUNDS_PER_CHECKPOINT == 0:
                query = self._as_view(checkpoint(self.session.sql(query)))
                on_checkpoint(iteration)
            # After one iteration there are no more nodes than links, so each partition fits in a hash table.
            hint = "/*+ SHUFFLE_HASH(sender) */" if iteration else ""
            query = f"(SELECT {hint} dst AS id, {aggregates} FROM {self._messages(query, send_condition)} GROUP BY dst)"
        return self.session.sql(f"SELECT * FROM {query}")

    def _slice_hubs(
        self, links: DataFrame, out_degrees: DataFrame, slice_size: float
    ) -> DataFrame:
        """Add a ``slice`` salt to ``links``. A hub fills at least one slice, so there are few hubs per partition."""
        slice_count = ceil(col("count") / slice_size).alias("slices")
        hubs = materialize(
            out_degrees.select("src", slice_count).filter("slices > 1"), self.session
        )
        hubs.createTempView("hubs")
        salt = pmod(xxhash64("dst"), coalesce("slices", lit(1)))
        return (
            links.join(broadcast(hubs), "src", "left")
            .withColumn("slice", salt)
            .drop("slices")
        )

    def _as_view(self, state: DataFrame) -> str:
        name = f"state_{next(self._view_numbers)}"
        state.createTempView(name)
        return name

    def _messages(self, state: str, send_condition: str = "true") -> str:
        """Build the SQL ``FROM`` clause that joins a state, given as a view or subquery, with the links."""
        join_condition = f"src = id AND ({send_condition})"
        if self._has_hubs:
            join_condition += " AND slice = copy"
            state = f"""(
                SELECT /*+ BROADCAST(hubs) */ state.*, explode(sequence(0L, coalesce(slices, 1L) - 1)) AS copy
                FROM {state} AS state LEFT JOIN hubs ON src = id
            )"""
        return f"links JOIN {state} AS sender ON {join_condition} LATERAL VIEW OUTER explode(targets) listed AS dst"


class NeighborNetwork(Network):
    """A network that propagates additive values over the neighbour sets of a graph."""

    def __init__(self, neighbors: SetFamily, rows_per_node: int = 1) -> None:
        super().__init__(
            neighbors.items.withColumnsRenamed({"part": "src", "item": "dst"}),
            rows_per_node,
        )
        self._pools = (
            self.adopt(neighbors.owners.select("id", "pool").dropna())
            if neighbors.has_pools
            else None
        )

    def tell(self, state: DataFrame) -> DataFrame:
        """Return messages whose ``amount`` sums to the neighbours' total per ``dst`` and the state's other columns.

        Amounts are pre-aggregated within each cohort, so only the sums are sent.
        """
        state = self.adopt(state)
        group_columns = [
            column for column in state.columns if column not in ("id", "amount")
        ]
        if self._pools is not None:
            # Every node with a pool has a link, so this table is no larger than the links.
            pools = broadcast(self._pools) if self._is_broadcast else self._pools
            pool_totals = (
                state.join(pools, "id")
                .groupBy("pool", *group_columns)
                .agg(F.sum("amount").alias("amount"))
            )
            state = state.unionByName(pool_totals.withColumnRenamed("pool", "id"))
        if self._is_broadcast:
            # Colocate each group in one partition so that it is fully aggregated before the next shuffle.
            state = state.repartition(*group_columns)
        return self.send(state).withColumn("amount", col("amount") * col("weight"))


class BlockNetwork:
    """Materialized ``src, dst, share, onward`` links for iterative damped sums, cached within a ``with`` block.

    The ids of ``nodes`` and the negative pool ids must be nearly contiguous. They are partitioned into blocks, and
    the links between two blocks are packed into tiles. In each iteration a block processes its own links and sends
    each other block one vector of partial sums, so neither links nor ids are shuffled. A *state* has ``id`` and one
    column per entry of ``dampings``. Nodes that receive no messages are dropped from it.

    A block is a range of ids. Independent graphs with consecutive id ranges therefore fall into separate blocks,
    and a node receives messages only from the few blocks of its own graph.

    The block layout is computed from ``counts``, in the format of :func:`count_links`. If ``counts`` is provided,
    the links are scanned only once.
    """

    def __init__(
        self,
        links: DataFrame,
        nodes: DataFrame,
        dampings: Mapping[str, float],
        counts: DataFrame | None = None,
    ) -> None:
        self._home = links.sparkSession
        self._dampings = dict(dampings)
        counts = count_links(links) if counts is None else counts
        stats = counts.agg(F.sum("links"), F.sum("onward"), F.min("lowest")).first()
        link_count, onward_count, min_id = (value or 0 for value in stats)
        ids = range(min_id, (nodes.agg(F.max("id")).first()[0] or 1) + 1)
        # Links used only in the last iteration do not justify a block that sends messages in every iteration.
        parallelism = min(
            onward_count / MIN_LINKS_PER_BLOCK,
            self._home.sparkContext.defaultParallelism,
        )
        self._layout = _build_balanced_layout(
            counts, ids, max(parallelism, link_count / MAX_LINKS_PER_BLOCK, 2)
        )
        block_count = self._layout.blocks
        self._session = create_block_session(self._home, block_count)
        self._tiles = (
            self._pack(links, link_count)
            .repartitionById(block_count, "block")
            .sortWithinPartitions("block")
        )

    def __enter__(self) -> BlockNetwork:
        self._tiles.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._tiles.unpersist()

    def spread(
        self,
        state: DataFrame,
        rounds: int,
        only_onward: bool,
        on_checkpoint: Callable[[int], None] = lambda iteration: None,
    ) -> DataFrame:
        """Return the materialized state after ``rounds`` iterations.

        ``on_checkpoint`` is called with the number of completed iterations.
        """
        tiles = self._tiles.filter("onward") if only_onward else self._tiles
        messages = self._as_mail(state)
        for iteration in range(rounds):
            if iteration and iteration % ROUNDS_PER_CHECKPOINT == 0:
                messages = checkpoint(messages)
                on_checkpoint(iteration)
            messages = self._round(tiles, messages, iteration, remember=False)
        return self._store(messages, {rounds: list(self._dampings)})

    def history(self, state: DataFrame, rounds: int) -> DataFrame:
        """Return the materialized states after 0 to ``rounds`` iterations, as columns suffixed with the iteration."""
        messages = self._as_mail(state)
        for iteration in range(rounds):
            messages = self._round(self._tiles, messages, iteration, remember=True)
        return self._store(
            messages,
            {
                iteration: [f"{name}{iteration}" for name in self._dampings]
                for iteration in range(rounds + 1)
            },
        )

    def _pack(self, links: DataFrame, link_count: int) -> DataFrame:
        """Pack the links into materialized tiles.

        All links of a block may target a single block, so they are also hash-bucketed by destination.
        """
        layout = self._layout
        block_count = self._layout.blocks
        bucket_count = math.ceil(max(link_count, 1) / block_count / LINKS_PER_TILE)
        bucket_key = pmod(xxhash64("dst"), lit(bucket_count)) * 2 + col("onward").cast(
            "int"
        )
        tile_id = (
            bucket_key * block_count + self._block("dst")
        ) * block_count + self._block("src")
        links = bind_to_session(links, self._session).select(
            tile_id.alias("tile"), "src", "dst", "share"
        )
        tiles = links.repartition(
            max(math.ceil(link_count / LINKS_PER_TILE), block_count), "tile"
        ).groupBy("tile")
        packed = tiles.applyInArrow(
            lambda rows: block_tasks.pack_tile(rows, layout), block_tasks.TILE_SCHEMA
        )
        return materialize(packed)

    def _as_mail(self, state: DataFrame) -> DataFrame:
        layout = self._layout
        columns = list(self._dampings)
        blocks = self._by_block(
            bind_to_session(state, self._session).withColumn("block", self._block("id"))
        )
        return blocks.applyInArrow(
            lambda rows: block_tasks.pack_state(rows, layout, columns),
            block_tasks.MESSAGE_SCHEMA,
        )

    def _round(
        self, tiles: DataFrame, messages: DataFrame, iteration: int, remember: bool
    ) -> DataFrame:
        task_args = (self._layout, list(self._dampings.values()), iteration, remember)
        cogrouped = tiles.groupBy("block").cogroup(self._by_block(messages))
        return cogrouped.applyInArrow(
            lambda block_tiles, block_messages: block_tasks.run_superstep(
                block_tiles, block_messages, *task_args
            ),
            block_tasks.MESSAGE_SCHEMA,
        )

    def _store(self, messages: DataFrame, columns: dict[int, list[str]]) -> DataFrame:
        task_args = (self._layout, list(self._dampings.values()), columns)
        schema = ", ".join(
            [
                "id bigint",
                *(f"{name} double" for names in columns.values() for name in names),
            ]
        )
        states = self._by_block(messages).applyInArrow(
            lambda block_messages: block_tasks.unpack_states(
                block_messages, *task_args
            ),
            schema,
        )
        return materialize(states, self._home)

    def _block(self, id_column: str) -> Column:
        def build_binary_search(start: int, stop: int) -> str:
            middle = (start + stop) // 2
            if middle == start:
                return str(start)
            return f"if({id_column} < {self._layout.bounds[middle]}, {build_binary_search(start, middle)}, {build_binary_search(middle, stop)})"

        return expr(build_binary_search(0, self._layout.blocks))

    def _by_block(self, rows: DataFrame) -> GroupedData:
        return rows.repartitionById(self._layout.blocks, "block").groupBy("block")


def count_links(links: DataFrame) -> DataFrame:
    """Return ``src, links, onward, lowest`` rows that sum to each source's total and onward link counts.

    ``lowest`` is the minimum pool id at either endpoint, or 0 if neither is a pool.
    """
    return links.selectExpr(
        "src", "1L AS links", "bigint(onward) AS onward", "least(src, dst, 0) AS lowest"
    )


def create_block_session(spark: SparkSession, partitions: int) -> SparkSession:
    """Create a session for iterating over packed arrays. A row can hold megabytes, so batch sizes are small."""
    settings = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.execution.arrow.useLargeVarTypes": False,
        "spark.sql.inMemoryColumnarStorage.batchSize": 1,
        "spark.sql.parquet.columnarReaderBatchSize": 16,
        "parquet.block.size": 16 << 20,
        "parquet.enable.dictionary": False,
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": 16,
    }
    return derive_session(spark, {**_LOOP_SETTINGS, **settings})


def _build_balanced_layout(
    counts: DataFrame, ids: range, min_blocks: float
) -> block_tasks.BlockLayout:
    """Partition ``ids`` into ranges of roughly equal load, using a histogram of link counts by source id."""
    bin_width = math.ceil(
        min(len(ids) / min_blocks, MAX_NODES_PER_BLOCK) / _STRIPES_PER_BLOCK
    )
    bin_starts = ids[::bin_width]
    loads = np.full(len(bin_starts), bin_width / MAX_NODES_PER_BLOCK)
    for bin_index, count in (
        counts.groupBy(expr(f"(src - ({ids.start})) div {bin_width}"))
        .sum("links")
        .collect()
    ):
        loads[bin_index] = max(loads[bin_index], count / MAX_LINKS_PER_BLOCK)
    block_count = math.ceil(max(loads.sum(), min_blocks))
    block_by_bin = ((loads.cumsum() - loads / 2) * block_count / loads.sum()).astype(
        int
    )
    boundary_bins = np.flatnonzero(np.diff(block_by_bin, prepend=-1))
    return block_tasks.BlockLayout(
        (*(bin_starts[bin_index] for bin_index in boundary_bins), ids.stop)
    )


def _choose_partition_count(spark: SparkSession, rows: int) -> int:
    """Choose enough partitions to use the available cores efficiently and fit each partition in memory."""
    parallelism = min(
        math.ceil(rows / MIN_ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    return max(parallelism, math.ceil(rows / MAX_ROWS_PER_TASK), 2)


def _create_loop_session(
    spark: SparkSession, partitions: int, links_per_task: int
) -> SparkSession:
    """Create a session for iterating, with the aggregation hash map sized to a task's links within Spark's limit."""
    settings = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.codegen.aggregate.fastHashMap.capacityBit": min(
            max(links_per_task.bit_length(), 16), 20
        ),
    }
    return derive_session(spark, {**_LOOP_SETTINGS, **settings})
