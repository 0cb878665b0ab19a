"""Template tokenisation: case-folded tokens, with numbers, names and units replaced by typed placeholders."""

from __future__ import annotations

from collections.abc import Sequence
from enum import IntEnum
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from duecast.llm import arrays
from duecast.llm.text import Spans, Texts, fold_case, is_in, hash_strings

# English numerals.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed, money and ratio. Matched only after a number, with an optional plural s.
UNITS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches ft foot feet
    yard mile mg g kg milligram gram kilogram ton tonne oz ounce lb pound ml l milliliter millilitre liter litre cup
    pint quart gallon sec second min minute h hr hour day week month year mph kph cent dollar euro usd eur yen rupee
    percent degree
""".split()
# Words that often start a sentence or a question, and are not treated as names when capitalised.
COMMON_WORDS = """
    a after all an and are as at before but by calculate can did do does during each every find for from given he her
    his how i if in is it its let my no not of on or our she since so solve some suppose that the their then there
    these they this those to was we were what when where which while who why will with you your
""".split()
# Code point ranges of scripts written without spaces: Thai to Myanmar, Khmer, and the kana and Han blocks.
UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x9FFF),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F),
    (0x20000, 0x3FFFF),
)
# Code point ranges of the ideographic and full-width punctuation used with those scripts.
FULLWIDTH_PUNCTUATION_RANGES = (
    (0x3000, 0x303F),
    (0xFF00, 0xFF0F),
    (0xFF1A, 0xFF20),
    (0xFF3B, 0xFF40),
    (0xFF5B, 0xFF65),
)


class TokenKind(IntEnum):
    WORD = 0
    NUMBER = 1
    NAME = 2
    UNIT = 3


class TokenizedTexts(NamedTuple):
    """A tokenised batch of texts: each token's kind and case-folded hash, and the per-text token offsets."""

    kinds: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    is_template: bool

    def window_hashes(self, length: int) -> np.ndarray:
        """Hash the window of ``length`` tokens starting at each token. Placeholders contribute only their kind."""
        placeholder_hashes = arrays.mix64(np.arange(len(TokenKind)))
        token_hashes = np.where(self.kinds, placeholder_hashes[self.kinds], self.values)
        return arrays.ngram_hashes(token_hashes, length) + (
            arrays.GOLDEN_RATIO_64 if self.is_template else np.uint64(0)
        )

    def texts_at(self, token_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, token_indices, "right") - 1

    def usable(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Filter ``starts`` to windows that lie within one text and are at most half placeholders."""
        n_placeholders = np.count_nonzero(
            self.kinds[starts[:, None] + np.arange(length)], axis=1
        )
        return starts[
            (starts + length <= self.bounds[self.texts_at(starts) + 1])
            & (2 * n_placeholders <= length)
        ]

    def of_text(self, text_index: int) -> TokenizedTexts:
        start, end = self.bounds[text_index : text_index + 2]
        return TokenizedTexts(
            self.kinds[start:end],
            self.values[start:end],
            np.array([0, end - start]),
            self.is_template,
        )


def tokenize_templates(texts: Texts) -> tuple[TokenizedTexts, TokenizedTexts]:
    """Return the literal and template tokenisations of the texts. Both ignore punctuation and whitespace.

    Names are detected by capitalisation, so only the literal tokenisation is case-insensitive.
    """
    tokens = _tokenize(texts)
    token_ids, vocabulary = tokens.encoded()
    folded_vocabulary = fold_case(vocabulary)
    offsets = tokens.bounds
    token_hashes = hash_strings(folded_vocabulary)[token_ids]

    is_name = pc.utf8_is_title(vocabulary).to_numpy(zero_copy_only=False) & ~is_in(
        folded_vocabulary, COMMON_WORDS
    )
    kinds = np.select(
        [is_in(folded_vocabulary, NUMBER_WORDS), is_name],
        [TokenKind.NUMBER, TokenKind.NAME],
    ).astype(np.int8)[token_ids]
    kinds[texts.between("0", "9")[tokens.starts]] = TokenKind.NUMBER
    is_text_start = np.zeros(len(tokens) + 1, bool)
    is_text_start[offsets] = True
    unit_candidates = (
        np.flatnonzero((kinds == TokenKind.NUMBER) & ~is_text_start[1:]) + 1
    )
    is_unit = is_in(
        folded_vocabulary.take(token_ids[unit_candidates]),
        [*UNITS, *(f"{unit}s" for unit in UNITS)],
    )
    kinds[unit_candidates[is_unit]] = TokenKind.UNIT

    # Merge adjacent placeholders of the same kind, so "Mary Ann" and "twenty-five" each become one token.
    is_group_start = (
        arrays.changes(kinds) | (kinds == TokenKind.WORD) | is_text_start[:-1]
    )
    separators = texts.data[tokens.ends[:-1]]
    is_group_start[1:] |= (tokens.starts[1:] - tokens.ends[:-1] != 1) | (
        (separators != ord(" ")) & (separators != ord("-"))
    )
    group_starts = np.flatnonzero(is_group_start)
    template = TokenizedTexts(
        kinds[group_starts],
        np.add.reduceat(token_hashes, group_starts),
        np.searchsorted(group_starts, offsets),
        True,
    )
    return TokenizedTexts(np.zeros_like(kinds), token_hashes, offsets, False), template


def _tokenize(texts: Texts) -> Spans:
    """Split into runs of letters, numbers with any inner points or commas, and characters of unspaced scripts."""
    is_number = texts.between("0", "9")
    inner_bytes = texts.data[1:-1]
    is_number[1:-1] |= (
        is_number[:-2]
        & is_number[2:]
        & ((inner_bytes == ord(".")) | (inner_bytes == ord(",")))
    )
    is_token, (
        punct_starts,
        punct_ends,
    ) = texts.letters() | is_number, _find_character_spans(
        texts, FULLWIDTH_PUNCTUATION_RANGES
    )
    is_token[arrays.concat_ranges(punct_starts, punct_ends - punct_starts)] = False
    boundaries = np.concatenate(
        (
            texts.bounds,
            np.flatnonzero(arrays.changes(is_number)),
            *_find_character_spans(texts, UNSPACED_SCRIPT_RANGES),
        )
    )
    return Spans(texts, *arrays.find_runs(is_token, boundaries))


def _find_character_spans(
    texts: Texts, code_point_ranges: Sequence[tuple[int, int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of 3- and 4-byte UTF-8 characters in the given ascending, inclusive ranges."""
    starts = np.flatnonzero(texts.data >= 0xE0)
    lengths = 3 + (texts.data[starts] >= 0xF0)
    payload_bits = texts.data.take(starts[:, None] + np.arange(4), mode="clip") & [
        0x0F,
        0x3F,
        0x3F,
        0x3F,
    ]
    code_points = payload_bits @ [64**3, 64**2, 64, 1] // 64 ** (4 - lengths)
    in_range = (
        np.searchsorted(np.add(code_point_ranges, [0, 1]).ravel(), code_points, "right")
        % 2
        == 1
    )
    return starts[in_range], (starts + lengths)[in_range]
