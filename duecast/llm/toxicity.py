"""Toxicity scoring based on fuzzy lexicon matches, weighted by context.

The lexicon combines seed terms with words and stems associated with documents labelled toxic. A stem pools evidence
across word forms that are too rare to learn individually, and also matches forms absent from the labelled data.

Each hit has a strength from 0 to 1 based on its term, edit distance and context: quoted, reported and negated uses
are weaker, and those addressed to the reader are stronger. A document's score increases with its total hit strength.
All weights are regularized towards priors, which apply wherever the labels provide no evidence.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_distinct,
    explode,
    least,
    lit,
    log,
    when,
)

from duecast.llm import arrays
from duecast.llm.lexicon import SUFFIX_WILDCARD, NO_TERM, LexiconAutomaton, Term
from duecast.llm.tables import stored
from duecast.llm.text import (
    Spans,
    Texts,
    fold_case,
    is_in,
    apply_text_udf,
    map_text_batches,
    hash_strings,
    valid_utf8_text,
)
from duecast.llm.training import (
    SampleLimits,
    Weights,
    minimize_with_adam,
    sample_labelled_documents,
    sigmoid,
)
from duecast.sources.storage import scratch_folder

THRESHOLD = 0.3
TRAINING_SAMPLE = SampleLimits(max_documents=20_000, max_bytes=2**26)

# Common English insults.
SEED_TERMS = tuple(
    "asshole bastard cretin dumbass idiot imbecile jackass loser moron scum scumbag stupid".split()
)
# Maps each context to its English cue words and the number of tokens to search before and after a hit.
CONTEXT_CUES = {
    "reported": (
        "said says wrote writes called calling quote quoted quoting reported word term slur insult",
        5,
        2,
    ),
    "negated": ("not never isn aren wasn weren nobody", 3, 0),
    "addressed": ("you your yours yourself u ur", 4, 2),
}
CONTEXTS = ("quoted", *CONTEXT_CUES)
# Prior contribution of each edit and each context to the log-odds of a hit's strength.
_EFFECT_PRIORS = {
    "edits": -1.0,
    "quoted": -4.0,
    "reported": -3.0,
    "negated": -3.0,
    "addressed": 1.0,
}
# A term's prior is its evidence score clipped to this range. Seed terms get the upper bound.
_TERM_PRIOR_RANGE = (-3.0, 1.5)
_BIAS_PRIOR = -4.0
_GAIN_PRIOR = 8.0
_PRIOR_VARIANCE = 4.0
_N_STEPS, _RATE = 400, 0.2

_STEM_LENGTHS = range(3, 9)
_MIN_STRENGTH = 0.06
# Maps each style of opening double quotation mark to its valid closing marks.
_CLOSING_MARKS = {'"': '"', "“": "”", "„": "“”", "«": "»"}
_QUOTE_PATTERN = re.compile(
    r'(?P<mark>"|“|”|„|«|»)|(?P<reply>^>.*)|^[ \t\r]*$'.encode(), re.MULTILINE
)

_CONTEXT_FLAG_FIELDS = ", ".join(f"{name}: boolean" for name in CONTEXTS)
_ASSESSMENT_SCHEMA = f"struct<score: double, hits: array<struct<word: string, term: string, edits: bigint, {_CONTEXT_FLAG_FIELDS}>>>"
_TRAINING_HIT_SCHEMA = f"struct<doc_id: bigint, word: bigint, term: bigint, edits: bigint, {_CONTEXT_FLAG_FIELDS}>"


class LexiconMatcher:
    """Matches lexicon terms in texts. ``harmless`` is an allowlist of hashes of benign words that resemble a term."""

    def __init__(self, terms: Sequence[Term], benign_hashes: np.ndarray) -> None:
        self.terms = terms
        self.harmless = benign_hashes
        self.automaton = LexiconAutomaton(terms)

    def hits(self, texts: Texts) -> pa.RecordBatch:
        """Return each text's distinct hits in order, as ``row``, ``word``, ``term``, ``edits`` and context flags."""
        tokens = _tokenize(texts)
        word_ids, words = tokens.encoded()
        words, bounds = fold_case(words), tokens.bounds
        term_ids, edits = self.automaton.match(words)
        matched = np.flatnonzero(term_ids != NO_TERM)
        term_ids[matched[np.isin(hash_strings(words.take(matched)), self.harmless)]] = (
            NO_TERM
        )

        positions = np.flatnonzero((term_ids != NO_TERM)[word_ids])
        rows = np.searchsorted(bounds, positions, "right") - 1
        hit_word_ids = word_ids[positions]
        columns = {
            "row": rows,
            "word": words.take(hit_word_ids),
            "term": term_ids[hit_word_ids],
            "edits": edits[hit_word_ids],
        }
        columns["quoted"] = _is_quoted(texts, rows, tokens.starts[positions])
        first_token = bounds[rows, None]
        last_token = bounds[rows + 1, None] - 1
        for name, (cues, n_before, n_after) in CONTEXT_CUES.items():
            window = word_ids[
                np.clip(
                    positions[:, None] + np.arange(-n_before, n_after + 1),
                    first_token,
                    last_token,
                )
            ]
            columns[name] = (
                is_in(words.take(window.ravel()), cues.split())
                .reshape(window.shape)
                .any(axis=1)
            )
        hits = (
            pa.table(columns | {"at": positions})
            .group_by(list(columns), use_threads=False)
            .aggregate([("at", "min")])
        )
        return pa.record_batch(columns).take(
            np.searchsorted(positions, np.sort(hits["at_min"].to_numpy()))
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with its fitted weights."""

    finder: LexiconMatcher
    weights: Weights

    def assess(self, texts: Texts) -> pa.StructArray:
        """Return each text's toxicity score and the hits that contribute to it."""
        hits = self.finder.hits(texts)
        rows = hits["row"].to_numpy()
        term_ids = hits["term"].to_numpy()
        evidence = np.bincount(
            rows,
            _compute_hit_strengths(self.weights, term_ids, _build_effect_matrix(hits)),
            len(texts),
        )
        terms = pa.array([term.word for term in self.finder.terms], pa.string()).take(
            term_ids
        )
        output_hits = hits.set_column(
            hits.schema.get_field_index("term"), "term", terms
        ).drop_columns("row")
        hits_per_text = arrays.to_list_array(
            output_hits.to_struct_array(),
            np.searchsorted(rows, np.arange(len(texts) + 1)),
        )
        scores = pa.array(_compute_scores(self.weights, evidence).round(9))
        return pa.StructArray.from_arrays([scores, hits_per_text], ["score", "hits"])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = SEED_TERMS,
    bound: SampleLimits = TRAINING_SAMPLE,
) -> ToxicityModel:
    """Learn terms and weights from a sample drawn by ``sample_labelled_documents``.

    Without labels, the model falls back to the seed terms and priors. A seed may be a stem, such as ``idiot*``.
    The number and length of learned terms are limited only by the sample.
    """
    seeds = list(
        dict.fromkeys(fold_case(pa.array(seed_terms, pa.string())).to_pylist())
    )
    with scratch_folder(docs.sparkSession, "toxicity") as scratch_dir:
        sample_df = sample_labelled_documents(docs, labels, bound, scratch_dir)
        sample_labels = sample_df.select("doc_id", "label").toArrow().sort_by("doc_id")
        targets = sample_labels["label"].to_numpy()
        evidence_by_term = _rank_terms_by_specificity(
            _find_discriminative_terms(sample_df, targets)
        )
        learned_terms = [word for word in evidence_by_term if word not in seeds]
        terms = [Term(word, _max_edit_distance(word, 2)) for word in seeds]
        terms += [Term(word, _max_edit_distance(word, 1)) for word in learned_terms]
        hits = _collect_training_hits(
            sample_df, LexiconMatcher(terms, np.empty(0, np.uint64))
        )

    rows = np.searchsorted(
        sample_labels["doc_id"].to_numpy(), hits["doc_id"].to_numpy()
    )
    word_hashes = hits["word"].to_numpy().view(np.uint64)
    is_misspelled = hits["edits"].to_numpy() > 0
    benign_hashes = _find_benign_words(
        word_hashes[is_misspelled], targets[rows[is_misspelled]]
    )
    is_valid_hit = ~np.isin(word_hashes, benign_hashes)
    evidence = np.array(
        [*(np.inf for _ in seeds), *map(evidence_by_term.get, learned_terms)]
    )
    priors = np.clip(evidence, *_TERM_PRIOR_RANGE)
    weights = _fit_weights(
        hits.filter(is_valid_hit), rows[is_valid_hit], targets, priors
    )

    # Prune weak terms. Words that merely co-occur with toxic terms stay near their prior.
    is_useful = sigmoid(weights["terms"]) >= _MIN_STRENGTH
    pruned_terms = pa.array([term.word for term in terms], pa.string()).filter(
        ~is_useful
    )
    matcher = LexiconMatcher(
        [terms[i] for i in np.flatnonzero(is_useful)],
        np.append(benign_hashes, hash_strings(pruned_terms)),
    )
    return ToxicityModel(matcher, weights | {"terms": weights["terms"][is_useful]})


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 at or above the threshold) and ``hits`` (distinct matches with their contexts).

    Each row is scored independently on its full text, without truncation. Null or empty text has no hits and gets
    the minimum score. Empty input produces empty output. Other columns pass through unless an output column has
    the same name.
    """
    assessment = apply_text_udf(
        lambda texts: model.assess(texts), _ASSESSMENT_SCHEMA, valid_utf8_text()
    )
    predicted = (assessment["score"] >= threshold).cast("int")
    return docs.withColumns(
        {
            "score": assessment["score"],
            "predicted": predicted,
            "hits": assessment["hits"],
        }
    )


def _tokenize(texts: Texts) -> Spans:
    return texts.spans(texts.letters() | texts.between("0", "9"))


def _max_edit_distance(word: str, max_edits: int) -> int:
    """Return the allowed edit distance: 0 for stems and words under five characters, and at most 1 under nine.

    Fuzzy matching on short words and stems produces too many false positives.
    """
    return 0 if word.endswith(SUFFIX_WILDCARD) else min((len(word) - 1) // 4, max_edits)


def _is_quoted(texts: Texts, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
    spans = [(0, 0)]
    for row in np.unique(rows):
        start, end = texts.bounds[row : row + 2]
        spans += [
            (start + quote_start, start + quote_end)
            for quote_start, quote_end in _find_quoted_spans(texts.data[start:end].data)
        ]
    n_opened, n_closed = (
        np.searchsorted(boundaries, positions, "right")
        for boundaries in np.sort(spans, axis=0).T
    )
    return n_opened > n_closed


def _find_quoted_spans(text: memoryview) -> Iterator[tuple[int, int]]:
    """Yield spans of any length between paired quotation marks, and email-style quoted lines.

    A straight quote can either open or close a span, so an unpaired one is discarded at the next blank line.
    """
    open_quotes: dict[str, int] = {}
    for match in _QUOTE_PATTERN.finditer(text):
        mark = bytes(match["mark"] or b"").decode()
        if match["reply"]:
            yield match.span()
        elif not mark:
            open_quotes.pop('"', None)
        elif opener := next(
            (opener for opener in open_quotes if mark in _CLOSING_MARKS[opener]), None
        ):
            yield open_quotes.pop(opener), match.end()
        elif mark in _CLOSING_MARKS:
            open_quotes.setdefault(mark, match.start())


def _find_discriminative_terms(
    sample_df: DataFrame, targets: np.ndarray
) -> dict[str, float]:
    """Return an evidence score for each word and stem that occurs mostly in toxic documents.

    The score is a log-likelihood ratio minus a multiple-comparisons penalty: the highest score expected by chance
    among the sample's words. A term counts at most once per document and once per distinct preceding word, so long
    texts and duplicate documents do not inflate its score.
    """
    if len(np.unique(targets)) < 2:
        return {}

    def relative_entropy(observed: Column, expected: float) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    n = col("n")
    toxic_rate = col("share")
    base_rate = float(targets.mean())
    with scratch_folder(sample_df.sparkSession, "terms") as scratch_dir:
        grouped_counts = map_text_batches(
            sample_df, _count_document_frequencies, "word string, n long, n_toxic long"
        ).groupBy("word")
        word_counts_df = stored(
            grouped_counts.agg(F.sum(n).alias("n"), F.sum("n_toxic").alias("n_toxic")),
            scratch_dir,
        )
        toxic_rates_df = (
            _aggregate_words_and_stems(word_counts_df)
            .where(n >= 2)
            .select("term", (col("n_toxic") / n).alias("share"))
        )
        candidates_df = stored(
            toxic_rates_df.where(toxic_rate >= (1 + base_rate) / 2), scratch_dir
        )
        terms = candidates_df.toArrow()["term"].to_pylist()
        occurrences_df = map_text_batches(
            sample_df,
            lambda texts, rows: _find_term_occurrences(texts, rows, terms),
            "term string, doc_id long, after long",
        )
        distinct_counts_df = occurrences_df.groupBy("term").agg(
            least(*map(count_distinct, ("doc_id", "after"))).alias("n")
        )
        evidence = n * (
            relative_entropy(toxic_rate, base_rate)
            + relative_entropy(1 - toxic_rate, 1 - base_rate)
        ) - math.log1p(word_counts_df.count())
        evidence_df = (
            distinct_counts_df.where(n >= 2)
            .join(candidates_df, "term")
            .select("term", evidence.alias("evidence"))
        )
        return dict(
            sorted(evidence_df.collect(), key=lambda row: (-row.evidence, row.term))
        )


def _aggregate_words_and_stems(word_counts_df: DataFrame) -> DataFrame:
    """Sum the counts per ``term``, where a term is a word or a stem.

    A stem is a prefix at which words branch, with no single word contributing more than half of its toxic count.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("n", "n_toxic")]
    word, term = col("word"), col("term")
    stems = (
        when(F.length(word) >= n, concat(word.substr(1, n), lit(SUFFIX_WILDCARD)))
        for n in _STEM_LENGTHS
    )
    terms_df = word_counts_df.withColumn("term", explode(array(word, *stems))).dropna()
    next_character = F.ascii(word.substr(F.length(term), lit(1)))
    is_stem = (F.min(next_character) < F.max(next_character)) & (
        2 * F.max("n_toxic") <= F.sum("n_toxic")
    )
    term_counts_df = terms_df.groupBy(term).agg(*sum_exprs, is_stem.alias("is_stem"))
    return term_counts_df.where(col("is_stem") | ~term.endswith(SUFFIX_WILDCARD))


def _rank_terms_by_specificity(evidence: dict[str, float]) -> dict[str, float]:
    """Order words first, then stems from longest to shortest. Drop weak terms covered by a stem with more evidence."""

    def should_keep(term: str) -> bool:
        stems = (term[:length] + SUFFIX_WILDCARD for length in _STEM_LENGTHS)
        return evidence[term] >= min(
            _TERM_PRIOR_RANGE[1], max(evidence.get(stem, -math.inf) for stem in stems)
        )

    ranked_terms = sorted(
        filter(should_keep, evidence),
        key=lambda term: (1, -len(term)) if term.endswith(SUFFIX_WILDCARD) else (),
    )
    return {term: evidence[term] for term in ranked_terms}


def _build_vocabulary(texts: Texts) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the case-folded vocabulary, and the word id and text index of each token."""
    tokens = _tokenize(texts)
    raw_word_ids, raw_words = tokens.encoded()
    folded = fold_case(raw_words).dictionary_encode()
    return (
        folded.dictionary.cast("string"),
        folded.indices.to_numpy()[raw_word_ids],
        arrays.offsets_to_segment_ids(tokens.bounds),
    )


def _count_document_frequencies(texts: Texts, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Count the total and toxic documents that contain each word."""
    words, word_ids, doc_indices = _build_vocabulary(texts)
    pairs = np.sort(word_ids * np.int64(len(texts)) + doc_indices)
    pair_word_ids, pair_doc_indices = np.divmod(
        pairs[arrays.changes(pairs)], len(texts)
    )
    n_toxic = np.bincount(
        pair_word_ids, rows["label"].to_numpy()[pair_doc_indices]
    ).astype(np.int64)
    return pa.record_batch(
        {"word": words, "n": np.bincount(pair_word_ids), "n_toxic": n_toxic}
    )


def _find_term_occurrences(
    texts: Texts, rows: pa.RecordBatch, terms: Sequence[str]
) -> pa.RecordBatch:
    """Return one row per term occurrence, with its ``doc_id`` and the hash of the preceding word (``after``)."""
    (words, word_ids, doc_indices), occurrences = _build_vocabulary(texts), []
    prev_word_hashes = np.roll(hash_strings(words)[word_ids], 1).view(
        np.int64
    ) * ~arrays.changes(doc_indices)
    stems = (
        pc.utf8_replace_slice(words, length, 2**31, SUFFIX_WILDCARD)
        for length in _STEM_LENGTHS
    )
    for forms in (words, *stems):
        positions = np.flatnonzero(is_in(forms, terms)[word_ids])
        columns = {
            "term": forms.take(word_ids[positions]),
            "doc_id": rows["doc_id"].take(doc_indices[positions]),
            "after": prev_word_hashes[positions],
        }
        occurrences.append(pa.record_batch(columns))
    return pa.concat_batches(occurrences)


def _collect_training_hits(sample_df: DataFrame, matcher: LexiconMatcher) -> pa.Table:
    def find_hits(texts: Texts, rows: pa.RecordBatch) -> pa.RecordBatch:
        hits = matcher.hits(texts)
        id_columns = {
            "doc_id": rows["doc_id"].take(hits["row"]),
            "word": hash_strings(hits["word"]).view(np.int64),
        }
        return pa.record_batch(
            id_columns | {name: hits[name] for name in ("term", "edits", *CONTEXTS)}
        )

    return (
        map_text_batches(sample_df, find_hits, _TRAINING_HIT_SCHEMA)
        .toArrow()
        .sort_by("doc_id")
    )


def _find_benign_words(word_hashes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the hashes of words with at least two hits in clean documents, and more there than in toxic ones."""
    unique_hashes, word_ids, n_hits = np.unique(
        word_hashes, return_inverse=True, return_counts=True
    )
    n_clean = n_hits - np.bincount(word_ids, labels, len(unique_hashes))
    return unique_hashes[(n_clean >= 2) & (2 * n_clean > n_hits)]


def _build_effect_matrix(hits: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack(
        [hits[name].to_numpy(zero_copy_only=False) for name in _EFFECT_PRIORS]
    ).astype(float)


def _compute_hit_strengths(
    weights: Weights, term_ids: np.ndarray, effects: np.ndarray
) -> np.ndarray:
    return sigmoid(weights["terms"][term_ids] + effects @ weights["effects"])


def _compute_scores(weights: Weights, evidence: np.ndarray) -> np.ndarray:
    return sigmoid(weights["bias"] + weights["gain"] * np.log1p(evidence))


def _fit_weights(
    hits: pa.Table, rows: np.ndarray, targets: np.ndarray, term_priors: np.ndarray
) -> Weights:
    """Fit maximum a posteriori (MAP) weights using log loss and a Gaussian prior on each weight."""
    priors = {
        "terms": term_priors,
        "effects": list(_EFFECT_PRIORS.values()),
        "bias": _BIAS_PRIOR,
        "gain": _GAIN_PRIOR,
    }
    term_ids = hits["term"].to_numpy()
    effects = _build_effect_matrix(hits)

    def compute_gradients(weights: Weights) -> Weights:
        strengths = _compute_hit_strengths(weights, term_ids, effects)
        evidence = np.bincount(rows, strengths, len(targets))
        errors = _compute_scores(weights, evidence) - targets
        hit_gradients = (
            (errors * weights["gain"] / (1 + evidence))[rows]
            * strengths
            * (1 - strengths)
        )
        loss_gradients = {
            "terms": np.bincount(term_ids, hit_gradients, len(term_priors)),
            "effects": hit_gradients @ effects,
            "bias": errors.sum(),
            "gain": errors @ np.log1p(evidence),
        }
        return {
            name: gradient + (weights[name] - priors[name]) / _PRIOR_VARIANCE
            for name, gradient in loss_gradients.items()
        }

    return minimize_with_adam(priors, compute_gradients, _N_STEPS, _RATE)
