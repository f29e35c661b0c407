"""Executor-side functions that process one block of nodes in a ranking round.

Each block's values are serialized as one packed vector, with a bitmap marking the nodes that have values. This
module is pickled by value, so the library does not need to be installed on executors.
"""

import pickle
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_SCHEMA = "block int, target int, onward boolean, links binary"
MESSAGE_SCHEMA = "block int, round_no int, damped boolean, vector binary"
_TILE_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "target": pa.int32(),
        "onward": pa.bool_(),
        "links": pa.binary(),
    }
)
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "round_no": pa.int32(),
        "damped": pa.bool_(),
        "vector": pa.binary(),
    }
)


class BlockLayout(NamedTuple):
    """Range partitioning of ids, where block ``i`` covers ``[bounds[i], bounds[i + 1])``."""

    bounds: tuple[int, ...]

    @property
    def blocks(self):
        return len(self.bounds) - 1

    def size(self, block):
        return self.bounds[block + 1] - self.bounds[block]

    def places(self, ids, block):
        return (ids.to_numpy() - self.bounds[block]).astype(np.int32)

    def ids(self, block):
        return np.arange(self.bounds[block], self.bounds[block + 1], dtype=np.int64)


def pack_tile(edges, layout):
    """Pack the edges between two blocks into one row, grouped by destination with dictionary-encoded shares."""
    quotient, block = divmod(edges["tile"][0].as_py(), layout.blocks)
    quotient, target = divmod(quotient, layout.blocks)
    src_idx = layout.places(edges["src"], block)
    dst_idx = layout.places(edges["dst"], target)
    order = np.argsort(dst_idx.astype(np.int64) * layout.size(block) + src_idx)
    starts = np.flatnonzero(np.diff(dst_idx[order], prepend=-1)).astype(np.int32)
    encoded = edges["share"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )
    packed = _pack(
        src_idx[order],
        codes[order],
        encoded.dictionary.to_numpy(),
        starts,
        dst_idx[order[starts]],
    )
    return _table([(block, target, bool(quotient % 2), packed)], _TILE_ARROW_SCHEMA)


def pack_state(rows, layout, columns):
    """Pack a block's ``id, columns...`` rows into its initial (round 0) state vector."""
    block = rows["block"][0].as_py()
    indices = layout.places(rows["id"], block)
    present, values = _empty_state(layout.size(block), len(columns))
    present[indices] = True
    values[:, indices] = [rows[column].to_numpy() for column in columns]
    return _table(
        [(block, 0, True, _pack_vector(present, values))], _MESSAGE_ARROW_SCHEMA
    )


def run_superstep(tiles, messages, layout, dampings, round_no, keep_history):
    """Finish ``round_no`` from a block's messages and emit one vector of partial sums per target block."""
    if not messages.num_rows:
        return _MESSAGE_ARROW_SCHEMA.empty_table()
    present, values = _compute_state(messages, layout, dampings, round_no)
    rows, targets = [], tiles["target"].to_numpy()
    for target in np.unique(targets):
        reached, sums = _empty_state(layout.size(target), len(dampings))
        for row_idx in np.flatnonzero(targets == target):
            src_idx, codes, shares, starts, dst_idx = _unpack(tiles["links"][row_idx])
            src_idx = src_idx.astype(np.intp)
            shares = shares.take(codes)
            reached[dst_idx] = np.logical_or.reduceat(present.take(src_idx), starts)
            for column, column_sums in zip(values, sums):
                column_sums[dst_idx] = np.add.reduceat(
                    column.take(src_idx) * shares, starts
                )
        rows.append((int(target), round_no + 1, False, _pack_vector(reached, sums)))
    if not keep_history:
        return _table(rows, _MESSAGE_ARROW_SCHEMA)
    rows.append(
        (messages["block"][0].as_py(), round_no, True, _pack_vector(present, values))
    )
    return pa.concat_tables(
        [
            _table(rows, _MESSAGE_ARROW_SCHEMA),
            messages.filter(messages["round_no"].to_numpy() < round_no).cast(
                _MESSAGE_ARROW_SCHEMA
            ),
        ]
    )


def unpack_states(messages, layout, dampings, columns_by_round):
    """Unpack a block into one row per node. ``columns_by_round`` maps each requested round to its output columns."""
    states = {
        round_no: _compute_state(messages, layout, dampings, round_no)
        for round_no in columns_by_round
    }
    any_present = np.logical_or.reduce([present for present, _ in states.values()])
    table = {"id": layout.ids(messages["block"][0].as_py())[any_present]}
    for round_no, (present, values) in states.items():
        for name, column in zip(columns_by_round[round_no], values):
            table[name] = pa.array(column[any_present], mask=~present[any_present])
    return pa.table(table)


def _compute_state(messages, layout, dampings, round_no):
    """Return a block's presence mask and values after a round. Pools are not real nodes and get no base rank."""
    block = messages["block"][0].as_py()
    present, values = _empty_state(layout.size(block), len(dampings))
    row_indices = np.flatnonzero(messages["round_no"].to_numpy() == round_no)
    for row_idx in row_indices:
        bitmap, sums = _unpack(messages["vector"][row_idx])
        indices = np.flatnonzero(np.unpackbits(bitmap).view(bool))
        present[indices] = True
        for column, column_sums in zip(values, sums):
            column[indices] += column_sums
    if any(messages["damped"][row_idx].as_py() for row_idx in row_indices):
        return present, values
    damping = np.array(dampings)[:, None]
    is_node = layout.ids(block) >= 0
    return present, ((1 - damping) * is_node + damping * values) * present


def _empty_state(size, num_columns):
    return np.zeros(size, bool), np.zeros((num_columns, size))


def _pack_vector(present, values):
    return _pack(np.packbits(present), values.compress(present, axis=1))


def _pack(*arrays):
    return pickle.dumps(arrays, pickle.HIGHEST_PROTOCOL)


def _unpack(scalar):
    return pickle.loads(scalar.as_buffer())


def _table(rows, schema):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
