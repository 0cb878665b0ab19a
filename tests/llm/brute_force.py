"""Brute-force reference implementations of the corpus operators, over lists of ``(doc_id, text)``."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import cache
from hashlib import sha256
from heapq import heappop, heappush
from itertools import combinations, cycle, groupby
from os.path import commonprefix
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

Rows = Sequence[tuple]


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


def words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def repeats(
    rows: Rows, tokenize: Callable[[str | None], Sequence], window_size: int
) -> list[tuple]:
    """Remove spans that also occur under a lower ID, returning ``(doc_id, removed ranges, kept tokens)`` per row."""
    min_doc_ids = {}
    for doc_id, text in rows:
        tokens = tokenize(text) if doc_id is not None else ()
        for i in range(len(tokens) - window_size + 1):
            min_doc_ids[tokens[i : i + window_size]] = min(
                doc_id, min_doc_ids.get(tokens[i : i + window_size], doc_id)
            )
    results = []
    for doc_id, text in rows:
        tokens = tokenize(text)
        removed_mask = [False] * len(tokens)
        for i in range(len(tokens) - window_size + 1):
            if doc_id is not None and min_doc_ids[tokens[i : i + window_size]] < doc_id:
                removed_mask[i : i + window_size] = [True] * window_size
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed_mask.__getitem__)
            if is_removed
        ]
        kept_tokens = tuple(
            token for token, is_removed in zip(tokens, removed_mask) if not is_removed
        )
        results.append(
            (doc_id, tuple((run[0], run[-1] + 1) for run in runs), kept_tokens)
        )
    return results


def shingles(text: str | None, size: int) -> set[tuple]:
    tokens = tuple(utf8(text).lower().split())
    return (
        {tokens[i : i + size] for i in range(max(len(tokens) - size + 1, 1))}
        if tokens
        else set()
    )


def components(edges: Sequence[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component."""
    component_ids = {node: node for edge in edges for node in edge}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def group_near_duplicates(
    rows: Rows, shingle_size: int, min_jaccard_pct: int = 80
) -> list[tuple]:
    """Cluster by Jaccard similarity, returning ``(doc_id, shingle count, component ID, is kept)`` per row."""
    shingle_sets, postings, edges = (
        [shingles(text, shingle_size) for _, text in rows],
        defaultdict(list),
        [],
    )
    valid_indices = [
        row
        for row, (doc_id, _) in enumerate(rows)
        if doc_id is not None and shingle_sets[row]
    ]
    for row in valid_indices:
        for shingle in shingle_sets[row]:
            postings[shingle].append(row)
    postings, sizes = {
        shingle: np.array(indices) for shingle, indices in postings.items()
    }, np.array(list(map(len, shingle_sets)))
    roots = np.arange(len(rows))
    for row in valid_indices:
        overlap = np.bincount(
            np.concatenate([postings[shingle] for shingle in shingle_sets[row]])
        )[:row]
        matched_roots = np.unique(
            roots[:row][
                100 * overlap >= min_jaccard_pct * (sizes[row] + sizes[:row] - overlap)
            ]
        )
        roots[np.isin(roots, matched_roots)] = row
        edges += [(rows[row][0], rows[root][0]) for root in matched_roots]
    component_ids = components(edges)
    return [
        (i, len(shingle_set), component_ids.get(i, i), component_ids.get(i, i) == i)
        for (i, _), shingle_set in zip(rows, shingle_sets)
    ]


def find_base_secrets(text: str | None, group: int = 2) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", *m.span(group))
        for m in re.finditer(assignment_pattern, text or "", re.I | re.A)
        if len(m[2]) >= 12
    ]
    matches += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(m[0]) >= 18
    ]
    matches += [
        ("hex", *m.span())
        for m in re.finditer("[0-9a-f]+", text or "")
        if len(m[0]) >= 16
    ]
    return sorted(matches, key=lambda secret: secret[1])


@cache
def edit_distance(a: str, b: str) -> int:
    """Compute the optimal string alignment distance: insertions, deletions, substitutions and adjacent transpositions."""
    d = [[max(i, j) for j in range(len(b) + 1)] for i in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            d[i][j] = min(
                d[i - 1][j] + 1,
                d[i][j - 1] + 1,
                d[i - 1][j - 1] + (a[i - 1] != b[j - 1]),
            )
            if i > 1 and j > 1 and a[i - 2 : i] == b[j - 2 : j][::-1]:
                d[i][j] = min(d[i][j], d[i - 2][j - 2] + 1)
    return d[-1][-1]


def audit_conversation(turns: Rows, costs: Sequence[int] = (1, 2, 5, 5)) -> tuple:
    """Audit one conversation's ``(turn, role, text)`` rows using uniform-cost search over edit scripts."""
    relabel_cost, delete_cost, insert_cost, truncation_cost = costs
    rows = [(turn, role, text or "") for turn, role, text in turns]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    defects = []
    for i, (_, role, text) in enumerate(rows):
        is_duplicate = any(row[1:] == (role, text) for row in rows[:i])
        last_char = "".join(words(text))[-1:]
        defects.append(
            "blank"
            if not last_char
            else "duplicate" if is_duplicate else last_char not in ".!?" and "truncated"
        )

    # The last role determines which roles may follow, so only the first path to a row after each role matters.
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, edit_script, i, role_sequence, lines = heappop(queue)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", role_sequence):
            break
        if (i, role_sequence[-1:], len(edit_script)) in visited or not re.fullmatch(
            "s?(ua)*u?", role_sequence
        ):
            continue
        visited.add((i, role_sequence[-1:], len(edit_script)))
        candidates = [("I", insert_cost, role, "") for role in ("user", "assistant")]
        if i < len(rows):
            heappush(
                queue,
                (cost + delete_cost, edit_script + "D", i + 1, role_sequence, lines),
            )
            if defects[i] not in ("blank", "duplicate"):
                (_, original_role, text), penalty = rows[i], truncation_cost * (
                    defects[i] == "truncated"
                )
                candidates += [
                    ("R", relabel_cost + penalty, role, text)
                    for role in ("user", "assistant")
                ]
                candidates += (
                    [("K", penalty, original_role, text)] if original_role else []
                )
        for edit, edit_cost, role, text in candidates:
            heappush(
                queue,
                (
                    cost + edit_cost,
                    edit_script + edit,
                    i + (edit != "I"),
                    role_sequence + role[0],
                    (*lines, f"{role}:{text}"),
                ),
            )

    turn_numbers = {turn for turn, *_ in rows if turn is not None}
    role_initials = [(role or " ")[0] for _, role, _ in rows]
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(defects.count, ("blank", "duplicate", "truncated")),
        sum(
            a + b not in ("su", "ua", "au")
            for a, b in zip(role_initials, role_initials[1:])
        ),
        cost,
        edit_script,
        sha256("\n".join(lines).encode()).hexdigest(),
    )


def are_one_edit_apart(a: str, b: str) -> bool:
    prefix_len = len(commonprefix([a, b]))
    return a != b and (
        a[prefix_len + 1 :] in (b[prefix_len:], b[prefix_len + 1 :])
        or a[prefix_len:] == b[prefix_len + 1 :]
    )


def spelling_groups(counts: dict[str, int]) -> list[tuple]:
    """Return ``(word, correction, root, count, neighbor count, correction count)`` for each word."""
    neighbors = {
        word: sorted(other for other in counts if are_one_edit_apart(word, other))
        for word in counts
    }
    top_neighbors = {
        word: max(others, key=counts.get)
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    ]


def group_similar_vectors(rows: Rows, min_cosine: float = 0.93) -> list[tuple]:
    """Cluster ``(vec_id, embedding, label)`` rows by cosine similarity into ``(vec_id, degree, component ID, is kept)``."""
    blocks = defaultdict(list)
    degrees = Counter()
    edges = []
    for row, (vec_id, vector, label) in enumerate(rows):
        if (
            None not in (vec_id, label, *(vector or [None]))
            and np.isfinite(vector).all()
            and any(vector)
        ):
            blocks[label, len(vector)].append(row)
    for members in blocks.values():
        unit_vectors = np.array(
            [np.array(rows[row][1]) / math.hypot(*rows[row][1]) for row in members]
        )
        for a, b in np.argwhere(
            np.triu(unit_vectors @ unit_vectors.T >= min_cosine, 1)
        ):
            degrees.update((members[a], members[b]))
            edges.append((rows[members[a]][0], rows[members[b]][0]))
    component_ids = components(edges)
    return [
        (i, degrees[row], component_ids.get(i, i), component_ids.get(i, i) == i)
        for row, (i, *_) in enumerate(rows)
    ]


def extract_template(text: str, has_slots: bool) -> list[tuple[str, str]]:
    """Return ``(shape, value)`` per token. Assumes plain ASCII words and no adjacent slots of the same type."""
    tokens = []
    for word in re.findall(r"[A-Za-z]+|[0-9]+", text):
        shape = value = word.lower()
        if has_slots and word.isdigit():
            shape = "#number"
        elif (
            has_slots
            and value in ("kg", "miles")
            and tokens
            and tokens[-1][0] == "#number"
        ):
            shape = "#unit"
        elif has_slots and word.istitle():
            shape = "#name"
        tokens.append((shape, value))
    return tokens


def compute_leak_coverage(
    text: str, item: str, benchmark: Sequence[str], has_slots: bool
) -> float:
    """Return the fraction of a benchmark item's tokens that ``text`` covers, or 0 if the overlap is not a leak.

    Uses one matching mode, selected by ``has_slots``, and assumes the text contains the item at most once.
    """

    def get_ngrams(source_text: str) -> list[tuple]:
        shapes = [shape for shape, _ in extract_template(source_text, has_slots)]
        return [tuple(shapes[i : i + n]) for i in range(len(shapes) - n + 1)]

    item_tokens = extract_template(item, has_slots)
    text_tokens = extract_template(text, has_slots)
    n = min(8, len(item_tokens))
    covered = set()
    boilerplate = set()
    slot_bindings = set()
    text_ngrams = get_ngrams(text)
    benchmark_ngrams = [set(get_ngrams(other)) for other in set(benchmark)]
    for i, ngram in enumerate(get_ngrams(item)):
        if sum(ngram in other for other in benchmark_ngrams) > 2 and n == 8:
            boilerplate.update(range(i, i + n))
        for match_pos in (
            pos for pos, other in enumerate(text_ngrams) if other == ngram
        ):
            covered.update(range(i, i + n))
            slot_bindings.update(
                (a, b)
                for a, b in zip(item_tokens[i : i + n], text_tokens[match_pos:])
                if a[0].startswith("#")
            )
    non_numeric_values, n_specific = [
        b for a, b in slot_bindings if a[0] != "#number"
    ], len(item_tokens) - len(boilerplate)
    is_consistent = len(dict(slot_bindings)) == len(slot_bindings) and len(
        set(non_numeric_values)
    ) == len(non_numeric_values)
    covers_specific = (
        len(covered - boilerplate) >= min(13, 0.8 * n_specific)
        if n_specific
        else len(covered) == len(item_tokens)
    )
    is_significant = n_specific >= n or len(covered) >= min(13, 0.8 * len(item_tokens))
    return (
        len(covered)
        / len(item_tokens)
        * (is_consistent and covers_specific and is_significant)
    )


def compute_mix_targets(sizes: dict[str | None, int]) -> dict[str | None, Fraction]:
    """Allocate 150% of the total size by cyclic weights 3, 1, 2, redistributing any excess over twice a source's size."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((3, 1, 2))
        )
    )
    targets, excess = dict.fromkeys(sizes, Fraction()), Fraction(3, 2) * sum(
        sizes.values()
    )
    while excess:
        active_weights = {
            source: weight
            for source, weight in weights.items()
            if targets[source] < 2 * sizes[source]
        }
        uncapped_targets = {
            s: targets[s]
            + excess * active_weights.get(s, 0) / sum(active_weights.values())
            for s in sizes
        }
        targets = {
            source: min(uncapped_targets[source], 2 * size)
            for source, size in sizes.items()
        }
        excess = sum(uncapped_targets.values()) - sum(targets.values())
    return targets


def compute_min_bisection_cut(n_nodes: int, edges: Sequence[tuple[int, int]]) -> int:
    """Return the minimum number of edges cut by splitting the nodes into two equal halves."""
    return min(
        sum((a in half) != (b in half) for a, b in edges)
        for half in combinations(range(n_nodes), n_nodes // 2)
    )


def compute_markov_log_likelihood(token: str, samples: Sequence[str]) -> float:
    """Compute a token's log2-likelihood by interpolating smoothed trigram, bigram and character-class models."""
    char_classes = ["^", ascii_lowercase, ascii_uppercase, digits, "+/=_-"]
    char_to_class = {
        character: members for members in char_classes for character in members
    }
    trigrams = [
        (a, b, c)
        for sample in samples
        for a, b, c in zip(f"^^{sample}", f"^{sample}", sample)
    ]

    def estimate_probability(
        observations: list[str], target: str, prior: float
    ) -> float:
        return (observations.count(target) + prior) / (len(observations) + 1)

    log_likelihood = 0.0
    for a, b, c in zip(f"^^{token}", f"^{token}", token):
        next_classes = [
            char_to_class[z]
            for _, y, z in trigrams
            if char_to_class[y] == char_to_class[b]
        ]
        p_class = estimate_probability(
            next_classes, char_to_class[c], len(char_to_class[c]) / len(char_to_class)
        ) / len(char_to_class[c])
        p_bigram = estimate_probability(
            [z for _, y, z in trigrams if y == b], c, p_class
        )
        p_trigram = estimate_probability(
            [z for x, y, z in trigrams if (x, y) == (a, b)], c, p_bigram
        )
        log_likelihood += math.log2(0.5 * p_trigram + 0.2 * p_bigram + 0.3 * p_class)
    return log_likelihood


def logistic(margin: float) -> float:
    return 1 / (1 + math.exp(-margin))


def toxicity(
    text: str | None, terms: Sequence[tuple[str, int]], cues: dict, weights: dict
) -> float:
    """Score single-line text against a whole-word lexicon. Only straight double quotes count as quotation marks."""
    tokens = list(re.finditer(r"[^\W_]+", (text or "").lower()))
    hits = set()
    for i, token in enumerate(tokens):
        candidates = [
            (term_id, term, max_edits)
            for term_id, (term, max_edits) in enumerate(terms)
            if abs(len(term) - len(token[0])) <= max_edits
        ]
        matches = [
            (n_edits, term_id)
            for term_id, term, max_edits in candidates
            if (n_edits := edit_distance(token[0], term)) <= max_edits
        ]
        if matches:
            context_flags = [
                text[: token.start()].count('"') % 2 == 1 and '"' in text[token.end() :]
            ]
            for cue_words, n_before, n_after in cues.values():
                context_flags.append(
                    any(
                        t[0] in cue_words.split()
                        for t in tokens[max(i - n_before, 0) : i + n_after + 1]
                    )
                )
            hits.add((token[0], *min(matches), *context_flags))
    hit_scores = [
        logistic(
            weights["terms"][term_id] + np.dot([n_edits, *flags], weights["effects"])
        )
        for _, n_edits, term_id, *flags in hits
    ]
    return logistic(weights["bias"] + weights["gain"] * math.log1p(sum(hit_scores)))


def compute_attention_score(passages: np.ndarray, weights: dict) -> float:
    """Score one document by gated attention pooling over its scaled passage features, one passage at a time."""
    total_weight, pooled = 0.0, 0.0
    for features in passages:
        encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
        attention_units = zip(
            weights["attention"], weights["content"].T, weights["gate"].T
        )
        attention_weight = math.exp(
            sum(
                w * math.tanh(encoded @ content) * logistic(encoded @ gate)
                for w, content, gate in attention_units
            )
        )
        total_weight = total_weight + attention_weight
        pooled = pooled + attention_weight * encoded
    return logistic(
        pooled / total_weight @ weights["output"] + weights["output_bias"][0]
    )
