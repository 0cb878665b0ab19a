"""Contamination scoring for one document and one benchmark item, based on their matching token windows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Attributes:
        window: Number of consecutive tokens that must match, at least half of them non-slot tokens. A shorter item
            must match in full.
        min_tokens, min_share: Consistent windows must cover this number, or this fraction, of the item's distinctive
            tokens.
        max_sharing: A window shared by more distinct items than this, such as an instruction, is common, and the
            tokens it covers are not distinctive. An item with no distinctive tokens must match in full.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.8
    max_sharing: int = 2

    def is_enough(self, n_matched: int, n_tokens: int) -> bool:
        return n_matched >= min(self.min_tokens, self.min_share * n_tokens)


class WindowMatch(NamedTuple):
    """A window at offset ``found_at`` in the document and ``at`` in the item, with the document's slot values."""

    found_at: int
    at: int
    values: Sequence[int]


def count_covered_tokens(
    doc_windows: list[dict],
    item_windows: list[dict],
    slots: list[dict],
    n_tokens: int,
    rule: ContaminationConfig,
) -> int:
    """Count the item tokens that a document covers consistently, or return 0 if below the contamination threshold.

    ``doc_windows`` is sorted by offset and has the keys ``at``, ``hash`` and ``values``. ``item_windows`` has ``at``,
    ``hash`` and ``is_common``, and the item's ``slots`` have ``at``, ``variable`` and ``is_number``.
    """
    window_size = min(rule.window, n_tokens)
    offsets_by_hash = defaultdict(list)
    slots_by_offset = {slot["at"]: slot for slot in slots}
    for window in item_windows:
        offsets_by_hash[window["hash"]].append(window["at"])

    def get_token_offsets(starts: Iterable[int]) -> set[int]:
        return {
            start + offset for start in set(starts) for offset in range(window_size)
        }

    matches = (
        WindowMatch(window["at"], item_offset, window["values"])
        for window in doc_windows
        for item_offset in offsets_by_hash[window["hash"]]
    )
    chains = (
        chain
        for chain in _chain_matches(matches, n_tokens)
        if _is_consistent(chain, slots_by_offset, window_size)
    )
    covered = get_token_offsets(match.at for chain in chains for match in chain)
    coverable = get_token_offsets(w["at"] for w in item_windows)
    distinctive = coverable - get_token_offsets(
        window["at"] for window in item_windows if window["is_common"]
    )
    if not distinctive:
        return len(covered) * (covered == coverable)
    # A few distinctive tokens fit in a single window, which is weak evidence unless much of the rest also matches.
    is_significant = len(distinctive) >= window_size or rule.is_enough(
        len(covered), n_tokens
    )
    return len(covered) * (
        is_significant
        and rule.is_enough(
            len(covered & distinctive), n_tokens - len(coverable - distinctive)
        )
    )


def _chain_matches(
    matches: Iterable[WindowMatch], max_gap: int
) -> list[list[WindowMatch]]:
    """Group adjacent matches into runs, then append each run to the nearest chain that precedes it in both texts."""
    runs, open_runs = [], {}
    for match in matches:
        if not (run := open_runs.pop((match.found_at - 1, match.at - 1), [])):
            runs.append(run)
        run.append(match)
        open_runs[match.found_at, match.at] = run
    chains, active_chains = [], []
    for run in runs:
        active_chains = [
            chain
            for chain in active_chains
            if run[0].found_at - chain[-1].found_at <= max_gap
        ]
        predecessors = (
            chain
            for chain in active_chains
            if chain[-1].found_at < run[0].found_at and chain[-1].at < run[0].at
        )
        if chain := max(predecessors, key=lambda chain: chain[-1], default=None):
            chain += run
        else:
            chains.append(run)
            active_chains.append(run)
    return chains


def _is_consistent(
    chain: list[WindowMatch], slots_by_offset: dict[int, dict], window_size: int
) -> bool:
    """Check that each variable binds to one value. Numeric variables may share a value; names and units may not."""
    bindings = set()
    for match in (match for match in chain if match.values):
        slots = filter(
            None, map(slots_by_offset.get, range(match.at, match.at + window_size))
        )
        bindings.update(
            (slot["variable"], slot["is_number"], value)
            for slot, value in zip(slots, match.values)
        )
    non_numeric_values = [value for _, is_number, value in bindings if not is_number]
    return len({variable for variable, *_ in bindings}) == len(bindings) and len(
        set(non_numeric_values)
    ) == len(non_numeric_values)
