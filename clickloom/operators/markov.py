"""Solve an absorbing Markov chain of observed transitions exactly, using rounds of block state elimination.

Eliminating a block of states replaces all paths through it with direct transitions between its neighbours, so cycles
add no cost however often they are traversed. Each round eliminates the lowest-degree states as one block, plus a
singleton block for every other state whose degree is lower than all of its neighbours'. These blocks are never
adjacent, so tasks process them in parallel, and a long tail of rare states is eliminated in one round. Expected visits
are then back-substituted through the rounds (Takahashi's selected inversion), only for state pairs that have a row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.relational import (
    filter_not_null,
    join_lookup,
    stack,
    with_share,
)
from clickloom.storage import materialize, ship_package

# Input states are prefixed so they cannot collide with the start and goal sentinels.
_START, _GOAL, _PREFIX = "start", "goal", "_"
_PAIR_COLUMNS = ["origin", "target"]


def solve_markov_chain(transitions: DataFrame, block_states: int = 1024) -> DataFrame:
    """Return, per ``state``, the probability that a walk from the start ``reaches`` it and one from it ``converts``.

    The row with a null state represents the start state.

    Args:
        transitions: ``origin``, ``target``, ``move_count`` and ``converts``. A null origin is the start state. A null
            target ends the walk, with or without a conversion. Every walk must be able to terminate, which holds when
            the transitions are counted from finite journeys.
        block_states: Maximum number of states eliminated by one task. Affects the number of rounds, not the result.
    """
    ship_package(transitions.sparkSession)
    rounds = []
    pairs = materialize(_compute_transition_probabilities(transitions), "moves")
    while not pairs.where(F.col("origin").startswith(_PREFIX)).isEmpty():
        rounds.append(materialize(_with_blocks(pairs, block_states), "blocks"))
        schur_updates = (
            filter_not_null(rounds[-1], "block")
            .groupBy("block")
            .applyInArrow(_eliminate_block, rounds[-1].schema)
        )
        remaining = stack([rounds[-1].where("block IS NULL"), schur_updates])
        pairs = materialize(
            remaining.groupBy(*_PAIR_COLUMNS).agg(F.sum("share").alias("share")),
            "moves",
        )

    visits = pairs.selectExpr(*_PAIR_COLUMNS, "share + int(origin = target) AS visits")
    for round_pairs in reversed(rounds):
        eliminated = filter_not_null(round_pairs, "block")
        neighbours = (
            eliminated.groupBy("block")
            .applyInArrow(_eliminate_block, round_pairs.schema)
            .drop("share")
        )
        block_inputs = stack(
            [eliminated, join_lookup(neighbours, visits, _PAIR_COLUMNS)]
        )
        block_visits = block_inputs.groupBy("block").applyInArrow(
            _back_substitute, visits.schema
        )
        visits = materialize(
            block_visits.union(
                join_lookup(
                    visits,
                    round_pairs.where("block IS NULL"),
                    _PAIR_COLUMNS,
                    "left_semi",
                )
            ),
            "visits",
        )

    # A state's hitting probability is its expected visits from the start divided by its expected visits from itself.
    def select_visits(alias: str, state_column: str, condition: str) -> DataFrame:
        return visits.where(condition).selectExpr(
            f"{state_column} AS state", f"visits AS {alias}"
        )

    return (
        select_visits(
            "converts", "origin", f"target = '{_GOAL}' AND origin != '{_GOAL}'"
        )
        .join(select_visits("from_start", "target", f"origin = '{_START}'"), "state")
        .join(select_visits("from_itself", "target", "origin = target"), "state")
        .selectExpr(
            f"IF(state = '{_START}', NULL, substring(state, 2)) AS state",
            "least(from_start / from_itself, 1) AS reaches",
            "least(converts, 1) AS converts",
        )
    )


def _compute_transition_probabilities(transitions: DataFrame) -> DataFrame:
    """Compute transition probabilities as ``share``. Missing pairs whose visits are needed get a row with share 0."""
    prefixed = transitions.selectExpr(
        f"coalesce('{_PREFIX}' || origin, '{_START}') AS origin",
        f"coalesce('{_PREFIX}' || target, IF(converts, '{_GOAL}', NULL)) AS target",
        "move_count",
    ).where("move_count > 0")
    # Drop self-loops: they affect hitting times but not hitting probabilities.
    probabilities = filter_not_null(
        with_share(
            prefixed.where("NOT (origin <=> target)"), ["origin"], "move_count", "share"
        ),
        "target",
    )
    required = prefixed.selectExpr(
        f"stack(3, origin, origin, '{_START}', origin, origin, '{_GOAL}') AS (origin, target)"
    )
    return (
        stack([probabilities, required])
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.expr("coalesce(sum(share), 0) AS share"))
    )


def _with_blocks(pairs: DataFrame, block_states: int) -> DataFrame:
    """Assign each pair the ``block`` of whichever of its states is eliminated in this round."""
    inner_pairs = pairs.where(
        F.col("origin").startswith(_PREFIX) & F.col("target").startswith(_PREFIX)
    )
    edges = inner_pairs.selectExpr(
        "stack(2, origin, target, target, origin) AS (state, neighbour)"
    )
    ranks = edges.groupBy("state").agg(
        F.struct(F.count("*"), F.xxhash64("state"), "state").alias("rank")
    )
    min_degree_block = (
        ranks.orderBy("rank")
        .limit(block_states)
        .select("state", F.lit("").alias("block"))
    )
    min_neighbours = (
        join_lookup(edges, ranks, ["state"])
        .groupBy("neighbour")
        .agg(F.min("rank")["state"].alias("state"))
    )
    singleton_blocks = min_neighbours.where("state = neighbour").selectExpr(
        "state", "state AS block"
    )
    blocks = (
        min_degree_block.union(singleton_blocks)
        .groupBy("state")
        .agg(F.min("block").alias("block"))
    )
    for endpoint in _PAIR_COLUMNS:
        pairs = join_lookup(
            pairs, blocks.toDF(endpoint, f"{endpoint}_block"), [endpoint], "left"
        )
    return pairs.selectExpr(
        *_PAIR_COLUMNS, "share", "coalesce(origin_block, target_block) AS block"
    )


class _FrontalMatrix:
    """Dense matrix representation of a block and its neighbours.

    Attributes:
        inside: Mask of the ``states`` in the block. Only these have a self-transition row in the input.
        within: Expected visits between the block's states before a walk leaves the block.
        entering: Transition probabilities from the neighbours into the block; ``leaving`` holds the outbound ones.
    """

    def __init__(self, rows: pa.Table) -> None:
        encoded = (
            pa.chunked_array(rows["origin"].chunks + rows["target"].chunks)
            .combine_chunks()
            .dictionary_encode()
        )
        self.states = encoded.dictionary
        self.origins, self.targets = encoded.indices.to_numpy().reshape(2, -1)
        self.is_move = rows["share"].is_valid().to_numpy()
        self.inside = np.zeros(len(self.states), bool)
        self.inside[self.origins[self.is_move & (self.origins == self.targets)]] = True

        probs = self.matrix(rows["share"], self.is_move)
        self.entering, self.leaving = (
            probs[~self.inside][:, self.inside],
            probs[self.inside][:, ~self.inside],
        )
        self.within = _compute_expected_visits(probs[self.inside][:, self.inside])

    def matrix(self, values: pa.ChunkedArray, mask: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(self.states), len(self.states)))
        matrix[self.origins[mask], self.targets[mask]] = values.to_numpy()[mask]
        return matrix


def _compute_expected_visits(transition_matrix: np.ndarray) -> np.ndarray:
    """Sum the Neumann series by repeated squaring. There is no subtraction, so unreachable entries stay exactly 0."""
    visits = np.eye(len(transition_matrix))
    power = transition_matrix
    # Counts fit in 63 bits, so the expected length of any terminating walk is below 2 ** 80 steps.
    for _ in range(80):
        if not power.any():
            return visits
        visits = visits + visits @ power
        power = power @ power
        power[power < 1e-150] = 0
    raise ValueError("some walks never end")


def _eliminate_block(rows: pa.Table) -> pa.Table:
    """Return the probability of transitioning through the block for every pair of its neighbours."""
    front = _FrontalMatrix(rows)
    neighbours = np.flatnonzero(~front.inside)
    return pa.table(
        {
            "origin": front.states.take(neighbours.repeat(len(neighbours))),
            "target": front.states.take(np.tile(neighbours, len(neighbours))),
            "share": (front.entering @ front.within @ front.leaving).ravel(),
            "block": pa.repeat(rows["block"][0], len(neighbours) ** 2),
        }
    )


def _back_substitute(rows: pa.Table) -> pa.Table:
    """Compute the expected visits for a block's pairs from the expected visits between its neighbours."""
    front = _FrontalMatrix(rows)
    inside, outside = front.inside, ~front.inside
    visits = front.matrix(rows["visits"], ~front.is_move)
    neighbour_visits = visits[np.ix_(outside, outside)]
    inbound_visits = front.entering @ front.within
    visits[np.ix_(inside, outside)] = outbound_visits = (
        front.within @ front.leaving @ neighbour_visits
    )
    visits[np.ix_(outside, inside)] = neighbour_visits @ inbound_visits
    visits[np.ix_(inside, inside)] = front.within + outbound_visits @ inbound_visits
    return (
        rows.select(_PAIR_COLUMNS)
        .append_column("visits", [visits[front.origins, front.targets]])
        .filter(front.is_move)
    )
