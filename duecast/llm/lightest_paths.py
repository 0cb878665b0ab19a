"""Shortest paths through chains of steps, computed purely as minima of packed integer weights.

Each step defines transitions between a few states. A transition's weight is one big integer, with its cost in the high
bits and its label, right-padded with zeros, in a low bit field reserved for that step. Earlier steps use higher fields.
Weights are therefore additive along a path: the minimum sum identifies the cheapest path, with ties broken by
lexicographic label order, and its low bits encode the labels.

Because a weight needs one field per step, long chains are split into blocks. Each block is collapsed into a single step
of a shorter chain, whose shortest path determines the block's start and end states.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, posexplode, sort_array, struct

from duecast.functions.expressions import integer_divide
from duecast.llm.tables import attach, apply_row_udf, stored

TRANSITIONS_TYPE = "array<struct<start: int, end: int, cost: bigint, label: string>>"
MAX_LABEL_LENGTH = 3

_FIELD_BITS = 8 * MAX_LABEL_LENGTH


class Transition(NamedTuple):
    """A weighted edge. ``label`` has up to ``MAX_LABEL_LENGTH`` ASCII letters and is unique per step and start state."""

    start: int
    end: int
    cost: int
    label: str


Steps = Sequence[Sequence[Transition]]


def shortest_path_weights(steps: Steps, start: int) -> dict[int, int]:
    """Return the packed weight of the shortest path to each reachable end state."""
    cost_shift = _FIELD_BITS * len(steps)
    weights = {start: 0}
    for transitions, label_shift in zip(
        steps, reversed(range(0, cost_shift, _FIELD_BITS))
    ):
        next_weights: dict[int, int] = {}
        for transition in transitions:
            if transition.start in weights:
                label_bits = int.from_bytes(
                    transition.label.encode().ljust(MAX_LABEL_LENGTH, b"\0"), "big"
                )
                weight = (
                    weights[transition.start]
                    + (transition.cost << cost_shift)
                    + (label_bits << label_shift)
                )
                next_weights[transition.end] = min(
                    weight, next_weights.get(transition.end, weight)
                )
        weights = next_weights
    return weights


def shortest_path(steps: Steps, start: int, end: int) -> list[Transition]:
    """Return the transition taken at each step, decoded from the label bits of the minimum weight."""
    weight = shortest_path_weights(steps, start)[end]
    path = []
    labels = (
        (weight % (1 << _FIELD_BITS * len(steps)))
        .to_bytes(MAX_LABEL_LENGTH * len(steps), "big")
        .decode()
    )
    for transitions, offset in zip(steps, range(0, len(labels), MAX_LABEL_LENGTH)):
        key = path[-1].end if path else start, labels[
            offset : offset + MAX_LABEL_LENGTH
        ].rstrip("\0")
        path.append(next(t for t in transitions if (t.start, t.label) == key))
    return path


def collapse_steps(steps: Steps) -> list[Transition]:
    """Collapse the shortest path between each state pair into one transition, labelled with its lexicographic rank."""
    transitions = []
    cost_unit = 1 << _FIELD_BITS * len(steps)
    for start in {t.start for t in steps[0]}:
        sorted_by_label = sorted(
            shortest_path_weights(steps, start).items(),
            key=lambda item: item[1] % cost_unit,
        )
        transitions += [
            Transition(start, end, weight // cost_unit, f"{rank:03}")
            for rank, (end, weight) in enumerate(sorted_by_label)
        ]
    return transitions


def resolve_path_states(
    steps: DataFrame, max_steps: int, endpoints: tuple[int, int], fan_in: int
) -> DataFrame:
    """Return ``chain``, ``number`` and the ``start`` and ``end`` state of each step on its chain's shortest path.

    ``steps`` has the columns ``chain``, ``number`` (the zero-based step index) and ``moves`` (the step's transitions).
    Each chain has at most ``max_steps`` steps and runs from the first of the ``endpoints`` to the second. A task
    processes ``fan_in`` steps at a time.
    """
    sorted_steps = sort_array(collect_list(struct("number", "moves")))["moves"].alias(
        "steps"
    )
    blocks = steps.groupBy(
        "chain", integer_divide(col("number"), fan_in).alias("block")
    ).agg(sorted_steps)
    blocks = stored(blocks.withColumnRenamed("block", "number"))
    if max_steps > fan_in:
        transitions = apply_row_udf(
            lambda block: collapse_steps(_parse_steps(block)), TRANSITIONS_TYPE, "steps"
        ).alias("moves")
        block_states = resolve_path_states(
            blocks.select("chain", "number", transitions),
            -(-max_steps // fan_in),
            endpoints,
            fan_in,
        )
        blocks = attach(blocks, block_states, ["chain", "number"])
    else:
        blocks = blocks.withColumns(
            {"start": lit(endpoints[0]), "end": lit(endpoints[1])}
        )
    path = apply_row_udf(
        lambda block, *states: shortest_path(_parse_steps(block), *states),
        TRANSITIONS_TYPE,
        "steps",
        "start",
        "end",
    )
    path_df = blocks.select("chain", "number", posexplode(path).alias("at", "move"))
    return path_df.select(
        "chain",
        (col("number") * fan_in + col("at")).alias("number"),
        "move.start",
        "move.end",
    )


def _parse_steps(block: list[list[dict]]) -> Steps:
    return [[Transition(**fields) for fields in transitions] for transitions in block]
