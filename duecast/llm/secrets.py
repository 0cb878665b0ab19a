"""Detect secrets using regular expressions for known formats and a likelihood-ratio test for other random strings."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, concat, greatest, lit, struct, substr, when

from duecast.llm.markov import RandomnessModel, find_token_spans
from duecast.llm.text import Texts, apply_text_udf, valid_utf8_text


class SecretPattern(NamedTuple):
    """A regex, the capture group that contains the secret, and the minimum length of that group."""

    pattern: str
    group: int
    min_length: int


SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": SecretPattern(r"AKIA[A-Z0-9]+", 0, 18),
    "hex": SecretPattern(r"[0-9a-f]{16,}", 0, 16),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)

_SECRETS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class SecretScanner:
    """A randomness model, with the minimum length and log-likelihood ratio for classifying a token as random.

    By default, an assignment's span covers only the value, which is the part to redact. With ``whole_matches``, the
    span starts at the key name.
    """

    model: RandomnessModel
    min_length: int = 16
    min_bits: float = 16.0
    min_bits_per_character: float = 0.5
    whole_matches: bool = False

    def scan(self, texts: Texts) -> pa.Array:
        """Return the secrets in each text, sorted by start offset and then in ``SECRET_KINDS`` order."""
        strings = texts.column().view(pa.large_string())
        secrets_by_row = defaultdict(list)
        regex_spans = defaultdict(list)
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items():
            # Prefilter with Arrow's regex matcher, which is much faster than Python's but cannot report positions.
            for row in pc.indices_nonzero(
                pc.match_substring_regex(strings, pattern)
            ).to_pylist():
                for match in re.finditer(pattern, strings[row].as_py(), re.ASCII):
                    if match.end(group) - match.start(group) >= min_length:
                        regex_spans[row].append(match.span(group))
                        secrets_by_row[row].append(
                            (kind, *match.span(0 if self.whole_matches else group))
                        )
        for row, spans in self._random_tokens(texts).items():
            secrets_by_row[row] += [
                (RANDOM_KIND, *span)
                for span in _drop_overlapping_spans(spans, regex_spans[row])
            ]
        secret_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        sorted_secrets = [
            sorted(secrets_by_row.get(row, ()), key=lambda secret: secret[1])
            for row in range(len(texts))
        ]
        return pa.array(sorted_secrets, pa.list_(secret_type))

    def _random_tokens(self, texts: Texts) -> dict[int, list[tuple[int, int]]]:
        """Return the code point spans of the tokens that the model classifies as random, keyed by row index."""
        tokens = find_token_spans(texts)
        tokens = tokens[tokens.ends - tokens.starts >= self.min_length]
        thresholds = np.maximum(
            self.min_bits, self.min_bits_per_character * (tokens.ends - tokens.starts)
        )
        tokens = tokens[self.model.log_likelihood_ratios(tokens) >= thresholds]
        rows = np.searchsorted(texts.bounds, tokens.starts, "right") - 1
        byte_offsets = np.stack((texts.bounds[rows], tokens.starts, tokens.ends))
        text_starts, starts, ends = byte_offsets - np.searchsorted(
            np.flatnonzero(texts.data & 0xC0 == 0x80), byte_offsets
        )
        spans_by_row = defaultdict(list)
        for row, start, end in zip(
            rows.tolist(),
            (starts - text_starts).tolist(),
            (ends - text_starts).tolist(),
        ):
            spans_by_row[row].append((start, end))
        return spans_by_row


def find_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and exclusive ``end`` of each secret, in code points.

    Each regex in ``SECRET_PATTERNS`` is matched left to right without overlaps, and matches below the minimum length
    are then dropped. The model adds any ``random`` tokens that do not overlap the remaining regex secrets. The result
    depends only on the row's text, and a null text has no secrets.
    Texts are never truncated, empty input produces empty output, and other columns are preserved unless an output
    column has the same name.
    """
    return docs.withColumn(
        "secrets",
        apply_text_udf(
            lambda texts: scanner.scan(texts), _SECRETS_TYPE, valid_utf8_text()
        ),
    )


def redact_secrets(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace each secret in the text with ``mask``. Overlapping secrets are replaced by a single mask."""

    def redact_next(acc: Column, secret: Column) -> Column:
        gap = text.substr(acc["end"] + 1, secret["start"] - acc["end"])
        masked = when(
            secret["start"] >= acc["end"], concat(acc["text"], gap, lit(mask))
        )
        masked = masked.otherwise(acc["text"])
        return struct(
            masked.alias("text"), greatest(acc["end"], secret["end"]).alias("end")
        )

    initial = struct(lit("").alias("text"), lit(0).cast("long").alias("end"))
    return aggregate(
        secrets,
        initial,
        redact_next,
        lambda acc: concat(acc["text"], substr(text, acc["end"] + 1)),
    )


def _drop_overlapping_spans(
    spans: list[tuple[int, int]], excluded_spans: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Return the spans that do not overlap any of ``excluded_spans``."""
    excluded_spans = sorted(excluded_spans)
    running_max_ends = list(
        accumulate((end for _, end in excluded_spans), max, initial=0)
    )
    return [
        (start, end)
        for start, end in spans
        if running_max_ends[bisect_left(excluded_spans, (end,))] <= start
    ]
