"""Spelling normalisation: a rare word is treated as a variant of a much more frequent word at edit distance 1."""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    greatest,
    inline,
    isnotnull,
    length,
    levenshtein,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from duecast.llm.grams import ENTRY_TYPE, GramDictionary, GramIndexConfig
from duecast.llm.tables import (
    attach,
    sparse_join,
    select_valid_texts,
    apply_row_udf,
    stored,
    unique_column_name,
)
from duecast.sources.storage import scratch_folder

_LETTER = r"[A-Za-zÀ-ÿ]"
_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_UPPER = str.maketrans(ascii_lowercase, ascii_uppercase)


class VariantRule(NamedTuple):
    """Thresholds for grouping words. ``dominance`` is the minimum frequency ratio of a preferred form to a variant."""

    min_length: int = 6
    min_count: int = 5
    dominance: int = 5


def extract_word_occurrences(
    docs: DataFrame, min_length: int = VariantRule().min_length
) -> DataFrame:
    """Return ``doc_id`` and the ASCII-lowercased ``word`` for each run of at least ``min_length`` Latin-1 letters.

    A null text yields no words, and duplicate rows are each counted. Texts are never truncated, empty input gives
    empty output, and other columns are ignored.
    """
    matches = regexp_extract_all("text", lit(f"{_LETTER}{{{max(min_length, 1)},}}"), 0)
    lowercased = translate(
        "run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    # With an inner explode, Spark would evaluate the regex a second time just to filter out texts without matches.
    exploded = docs.select("doc_id", explode_outer(matches).alias("run")).where(
        isnotnull("run")
    )
    return exploded.select("doc_id", lowercased.alias("word"))


def group_spelling_variants(
    occurrences: DataFrame,
    rule: VariantRule = VariantRule(),
    config: GramIndexConfig = GramIndexConfig(),
) -> DataFrame:
    """Return one row per distinct ``word`` that meets the length and frequency thresholds, with its count ``n``.

    ``n_near`` counts the words at Levenshtein distance 1. The most frequent of them, with ties broken
    lexicographically, is the word's preferred ``form`` if it meets ``rule.dominance``, and ``form_n`` is its count;
    otherwise both are null. ``root`` is the end of the chain of forms, or the word itself if it has no form.

    Null words are dropped, words may have any length, empty input gives empty output, and other columns are ignored.
    """
    if rule.dominance < 2:
        raise ValueError(
            "A form must be at least twice as frequent, or forms could lead in circles"
        )
    word, n = col("word"), col("n")
    with scratch_folder(occurrences.sparkSession, "spellings") as folder:
        counts = occurrences.groupBy(make_valid_utf8("word").alias("word")).agg(
            count("*").alias("n")
        )
        # A single predicate on the count prevents pushdown, so length is checked per word rather than per occurrence.
        words = stored(
            counts.where(when(length(word) >= rule.min_length, n) >= rule.min_count),
            folder,
        )
        directed_pairs = (
            struct(col(f"{a}.word"), col(b).alias("near"))
            for a, b in (("one", "other"), ("other", "one"))
        )
        neighbours = (
            find_one_edit_pairs(words, config, folder)
            .select(inline(array(*directed_pairs)))
            .groupBy("word")
            .agg(
                count("*").alias("n_near"),
                F.min(struct(-col("near.n"), "near"))["near"].alias("best"),
            )
        )
        dominant_form = when(col("best.n") >= rule.dominance * n, col("best"))
        with_forms = attach(words, neighbours, ["word"]).select(
            word,
            dominant_form["word"].alias("form"),
            n,
            zeroifnull("n_near").alias("n_near"),
            dominant_form["n"].alias("form_n"),
        )
        with_forms = stored(with_forms, folder)
        with_roots = attach(with_forms, _resolve_roots(with_forms, folder), ["word"])
        return stored(
            with_roots.select(
                word,
                "form",
                coalesce("root", word).alias("root"),
                n,
                "n_near",
                "form_n",
            )
        )


def normalize_spelling(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each spelling variant in ``text`` with its root from ``group_spelling_variants``.

    The replacement keeps the variant's upper case or initial capital. Each text is joined with only the variants
    that it contains, so there is no limit on the number of groups.

    All rows and columns are preserved. A row with a null id or text is unchanged, and rows that share an id are
    processed independently. Texts are never truncated, and empty input gives empty output.
    """
    variants = stored(groups.where(col("word") != col("root")).select("word", "root"))
    join_keys = {"doc_id": col("doc_id"), "text_hash": xxhash64("text")}
    texts = (
        select_valid_texts(docs)
        .withColumns(join_keys)
        .select(struct(*join_keys).alias("doc_id"), "text")
    )
    min_length = variants.agg(F.min(length("word"))).first()[0] or 1
    matched = (
        extract_word_occurrences(texts, min_length)
        .join(variants, "word")
        .select("doc_id.*", "word", "root")
        .distinct()
    )
    variants_col = unique_column_name(docs, "variants")
    variants_by_text = stored(
        matched.groupBy(*join_keys).agg(
            collect_list(array("word", "root")).alias(variants_col)
        )
    )
    affected_text = when(isnotnull(variants_col), make_valid_utf8("text"))
    normalized_text = coalesce(
        apply_row_udf(_replace_variants, "string", affected_text, variants_col), "text"
    )
    return (
        sparse_join(docs, variants_by_text, join_keys)
        .withColumn("text", normalized_text)
        .drop(variants_col)
    )


def find_one_edit_pairs(
    words: DataFrame, config: GramIndexConfig, folder: str
) -> DataFrame:
    """Return each pair of rows whose ``word`` values are at edit distance 1 once, as structs ``one`` and ``other``.

    Candidates come from joining each word's probe keys with the posting lists. A count filter then requires the
    minimum number of shared grams implied by both words' bounds, and only pairs that pass it are verified.
    """
    dictionary = GramDictionary.fit(words, config)
    # Gram decomposition is expensive per input byte, so repartition rather than let file size set the parallelism.
    repartitioned = words.repartition(
        int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), "word"
    )
    entries = repartitioned.select(
        struct("*").alias("row"),
        apply_row_udf(dictionary.entry, ENTRY_TYPE, "word").alias("entry"),
    )
    index = entries.select(
        "row",
        array_distinct(transform("entry.grams", lambda gram: F.hash(gram))).alias(
            "grams"
        ),
        "entry.n_affected",
        *(
            transform(f"entry.{field}", lambda key: xxhash64(key)).alias(field)
            for field in ("probed", "posted")
        ),
    )
    index = stored(index, folder)
    payload_cols = [
        "row",
        "grams",
        (size("grams") - col("n_affected")).alias("n_needed"),
    ]
    probes = index.select(*payload_cols, explode("probed").alias("list")).alias("one")
    postings = index.select(
        *payload_cols, explode(concat("probed", "posted")).alias("list")
    ).alias("other")

    left_word = col("one.row.word")
    right_word = col("other.row.word")
    is_ordered = (left_word < right_word) | (length(left_word) > length(right_word))
    n_shared = size(array_intersect("one.grams", "other.grams"))
    passes_count_filter = n_shared >= greatest("one.n_needed", "other.n_needed")
    candidates = probes.join(postings.hint("merge"), "list").where(
        is_ordered & passes_count_filter
    )
    verified = candidates.where(levenshtein(left_word, right_word, 1) == 1)
    return verified.select(
        col("one.row").alias("one"), col("other.row").alias("other")
    ).distinct()


def _replace_variants(text: str | None, variants: list[list[str]] | None) -> str | None:
    root_by_variant = dict(variants or ())

    def replace_match(match: re.Match) -> str:
        word = match[0]
        root = root_by_variant.get(match[0].translate(_LOWER))
        if root is None:
            return word
        n_capitals = len(root) if word.isupper() else int(word[0].isupper())
        return root[:n_capitals].translate(_UPPER) + root[n_capitals:]

    return text and re.sub(f"{_LETTER}+", replace_match, text)


def _resolve_roots(with_forms: DataFrame, folder: str) -> DataFrame:
    """Return ``word`` and ``root`` for words with a form. Pointer jumping doubles the steps taken each iteration."""
    pointers = with_forms.select("word", col("form").alias("root")).dropna()
    while True:
        jumped = stored(
            attach(pointers, pointers.toDF("root", "further"), ["root"]), folder
        )
        pointers = jumped.select("word", coalesce("further", "root").alias("root"))
        if jumped.dropna().isEmpty():
            return pointers
