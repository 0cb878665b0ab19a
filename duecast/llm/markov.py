"""Distinguish random strings from ordinary identifiers using two character-level Markov models."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    elt,
    floor,
    initcap,
    left,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    sha2,
    sort_array,
    struct,
    substr,
    translate,
    unhex,
    upper,
    xxhash64,
)

from duecast.llm import arrays
from duecast.llm.text import Spans, Texts
from duecast.llm.training import SampleLimits, sample_labelled_documents
from duecast.sources.storage import scratch_folder

TRAINING_SAMPLE = SampleLimits(max_documents=1_000, max_bytes=2**20)

# Words common in identifiers, regardless of the corpus domain.
CODE_WORDS = """
    abstract access account address application array async authentication balance buffer builder cache callback client
    column config connection context controller count create current data default delete directory element error event
    exception factory file format function get handler http index initialize input instance interface item json key
    length list manager max message method module name number object offset output package parse password path pool
    provider proxy query queue read request response result retry schema secret server service session set size socket
    source status stream string system table thread timeout token type update user util value version window write
""".split()

# Token characters, grouped by class. Symbol 0 marks the start of a token.
_CHARACTER_CLASSES = (ascii_lowercase, ascii_uppercase, digits, "+/=_-")
_ALPHABET = "".join(_CHARACTER_CLASSES).encode()
_N_SYMBOLS = len(_ALPHABET) + 1
_BYTE_TO_SYMBOL = bytes(_ALPHABET.find(byte) + 1 for byte in range(256))
# Weights of the trigram, bigram and character-class bigram estimates.
_INTERPOLATION_WEIGHTS = (0.5, 0.2, 0.3)


@dataclass(frozen=True)
class RandomnessModel:
    """Per-trigram log2 likelihood ratios (random string vs. identifier) of a character given the previous two."""

    bits: np.ndarray

    def log_likelihood_ratios(self, tokens: Spans) -> np.ndarray:
        """Return each token's log-likelihood ratio, summed over its characters."""
        trigrams, bounds = _encode_trigrams(tokens)
        return np.add.reduceat(self.bits[trigrams], bounds[:-1], dtype=float)


def find_token_spans(texts: Texts) -> Spans:
    """Return the spans of maximal runs of ASCII letters, digits and ``+/=_-``."""
    return texts.spans(
        np.frombuffer(texts.data.tobytes().translate(_BYTE_TO_SYMBOL), np.uint8) > 0
    )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both second-order Markov models on any number of rows with ``text`` and a boolean ``is_random``.

    Rows with nulls are ignored. Only the transition counts, bounded by the alphabet size, are collected to the driver.
    A class with no samples gets a uniform model.
    """

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * _N_SYMBOLS**3, np.int64)
        for batch in batches:
            for row_offset, texts in Texts.of(batch["text"]).chunks():
                tokens = find_token_spans(texts)
                trigrams, bounds = _encode_trigrams(tokens)
                labels = batch["is_random"].to_numpy(zero_copy_only=False)[
                    row_offset + arrays.offsets_to_segment_ids(tokens.bounds)
                ]
                np.add.at(
                    counts,
                    np.repeat(labels, np.diff(bounds)) * _N_SYMBOLS**3 + trigrams,
                    1,
                )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    labelled = (
        samples.select("text", col("is_random").cast("boolean"))
        .toDF("text", "is_random")
        .dropna()
    )
    sparse_counts = (
        labelled.mapInArrow(count_trigrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.bincount(
        sparse_counts["cell"].to_numpy(),
        sparse_counts["n"].to_numpy(),
        2 * _N_SYMBOLS**3,
    )
    identifier_probs, random_probs = (
        _transition_probabilities(label_counts)
        for label_counts in counts.reshape(2, *[_N_SYMBOLS] * 3)
    )
    return RandomnessModel(
        np.log2(random_probs / identifier_probs).astype(np.float16).ravel()
    )


def fit_randomness_model_from_corpus(
    docs: DataFrame, limits: SampleLimits = TRAINING_SAMPLE
) -> RandomnessModel:
    """Fit a model on an unlabelled corpus by applying ``generate_labelled_strings`` to a bounded sample."""
    with scratch_folder(docs.sparkSession, "randomness") as scratch_dir:
        sample = sample_labelled_documents(
            docs, docs.select("doc_id", lit(0).alias("label")), limits, scratch_dir
        )
        return fit_randomness_model(generate_labelled_strings(sample))


def generate_labelled_strings(docs: DataFrame, n_code_names: int = 30_000) -> DataFrame:
    """Generate synthetic training data with the columns ``text`` and ``is_random``.

    Negative examples join three consecutive words from a document, or three ``CODE_WORDS``, in a common naming
    convention. Each has a corresponding positive example: a digest in an encoding commonly used for secret keys.
    """
    words = regexp_extract_all(
        "text", lit(r"(?<![A-Za-z0-9])[A-Za-z][a-z]{1,23}(?![A-Za-z0-9])"), 0
    )
    indexed_words = docs.select("doc_id", posexplode(words).alias("at", "word"))
    triples = indexed_words.groupBy(
        xxhash64("doc_id", floor(col("at") / 3)).alias("draw")
    )
    corpus_triples = triples.agg(
        sort_array(collect_list(struct("at", "word")))["word"].alias("words")
    )
    sampled_words = [
        lit(CODE_WORDS)[pmod(xxhash64("id", lit(n)), lit(len(CODE_WORDS)))]
        for n in range(3)
    ]
    code_triples = docs.sparkSession.range(n_code_names).select(
        xxhash64("id"), array(*sampled_words)
    )

    seed = col("draw")
    example_pair = array(
        _random_choice(_identifier_formats(col("words"), seed), seed),
        _random_choice(_secret_key_formats(seed), seed),
    )
    examples = corpus_triples.union(code_triples).select(
        posexplode(example_pair).alias("label", "text")
    )
    return examples.select("text", (col("label") == 1).alias("is_random"))


def _random_choice(options: list[Column], seed: Column) -> Column:
    return elt(pmod(seed, lit(len(options))).cast("int") + 1, *options)


def _identifier_formats(words: Column, seed: Column) -> list[Column]:
    """Format the words as prose, in each naming convention, as a path and with a number or date, plus a separator line."""
    phrase = lower(array_join(words, " "))
    number = pmod(seed, lit(2039))
    pascal_case = replace(initcap(phrase), lit(" "))
    snake_case = translate(phrase, " ", "_")
    return [
        array_join(words, " "),
        upper(phrase),
        pascal_case,
        concat(left(phrase, lit(1)), substr(pascal_case, lit(2))),
        snake_case,
        upper(snake_case),
        translate(phrase, " ", "-"),
        translate(phrase, " ", "/"),
        concat(pascal_case, number),
        concat_ws("_", snake_case, number),
        concat_ws("-", words[0], number, number % 13, number % 31),
        concat_ws("=", words[0], number),
        repeat(_random_choice([lit(char) for char in _CHARACTER_CLASSES[-1]], seed), 8),
    ]


def _secret_key_formats(seed: Column) -> list[Column]:
    """Encode a digest as hexadecimal, base64 and base36, each in its two common variants."""
    digest = sha2(seed.cast("string"), 256)
    hexadecimal = left(digest, lit(32))
    base64 = F.base64(unhex(digest))
    base36 = regexp_replace(base64, "[^a-z0-9]", "")
    return [
        hexadecimal,
        upper(hexadecimal),
        base64,
        translate(base64, "+/=", "-_"),
        base36,
        upper(base36),
    ]


def _encode_trigrams(tokens: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return the ID of the trigram ending at each character of each token, and the token boundary offsets."""
    lengths = tokens.ends - tokens.starts
    symbols = np.array(list(_BYTE_TO_SYMBOL), np.int32)[
        tokens.texts.data[arrays.concat_ranges(tokens.starts, lengths)]
    ]
    offsets = arrays.concat_ranges(np.zeros_like(lengths), lengths)
    trigrams = sum(
        np.roll(symbols, lag) * (offsets >= lag) * _N_SYMBOLS**lag for lag in range(3)
    )
    return trigrams, arrays.lengths_to_offsets(lengths)


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate each symbol's probability given the previous two. Unseen contexts back off to shorter ones."""

    def smooth(observed: np.ndarray, prior: np.ndarray | float) -> np.ndarray:
        return (observed + prior) / (observed.sum(axis=-1, keepdims=True) + 1)

    class_sizes = np.array([1, *map(len, _CHARACTER_CLASSES)])
    class_ids = np.repeat(np.arange(len(class_sizes)), class_sizes)
    class_starts = arrays.lengths_to_offsets(class_sizes)[:-1]
    bigram_counts = counts.sum(axis=0)
    class_bigram_counts = np.add.reduceat(
        np.add.reduceat(bigram_counts, class_starts, axis=0), class_starts, axis=1
    )
    class_probs = (smooth(class_bigram_counts, class_sizes / _N_SYMBOLS) / class_sizes)[
        class_ids
    ][:, class_ids]
    bigram_probs = smooth(bigram_counts, class_probs)
    return (
        _INTERPOLATION_WEIGHTS[0] * smooth(counts, bigram_probs)
        + _INTERPOLATION_WEIGHTS[1] * bigram_probs
        + _INTERPOLATION_WEIGHTS[2] * class_probs
    )
