"""Benchmark contamination detection, including items whose numbers, names or units were changed.

Documents and items are tokenized both literally and as templates, split into n-gram windows and joined on the window
hash. The windows that align a document with an item must then bind the slots consistently: if the item's "Tom" maps to
"Ann" once, it must do so throughout, and no other name may map to "Ann". This distinguishes a re-parameterised question
from a different question with similar wording.

Items that tokenize identically share one *form*, which is searched once. Candidate document-form pairs come only from
windows that few items share, so neither a shared instruction nor a generated family of questions causes join fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from duecast.functions.expressions import alias_columns, sum_if
from duecast.llm import arrays
from duecast.llm.alignments import ContaminationConfig, count_covered_tokens
from duecast.llm.tables import attach, apply_row_udf, stored, unique_column_name
from duecast.llm.templates import TokenKind, TokenizedTexts, tokenize_templates
from duecast.llm.text import Texts, map_text_batches, valid_utf8_text
from duecast.operators.tasks import arrow_type
from duecast.sources.storage import scratch_folder

# A Bloom filter of at most 16 MB prunes most corpus windows before the join. Saturation only adds false positives.
_MAX_BLOOM_WORDS = 2**21
_BLOOM_SHIFTS = (46, 52, 58)

_ROW_KEY_COLUMNS = ["doc_id", "version"]
_CANDIDATE_WINDOW_SCHEMA = (
    "doc_id long, version long, hash long, at long, values array<long>"
)
_ITEM_VARIANT_SCHEMA = """struct<
    item_id: bigint, form: bigint, literal_form: bigint, template_form: bigint, n_tokens: bigint,
    windows: array<struct<at: bigint, hash: bigint>>,
    slots: array<struct<at: bigint, variable: bigint, is_number: boolean>>
>"""


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per matching document and item: ``doc_id``, ``item_id``, ``coverage`` and ``reparameterised``.

    ``benchmark_df`` has an integer ``item_id`` and ``text``, and may be of any size. ``coverage`` is the fraction of the
    item's tokens matched, and ``reparameterised`` is true if more tokens match with different values in the slots.

    Each row of either table is evaluated on its own text, even if its id is null or not unique; duplicates count once.
    Text that is null or has no letters or digits never matches, on either side.
    Texts are never truncated, empty input returns no rows, and other columns are ignored.
    """
    with scratch_folder(docs_df.sparkSession, "leaks") as folder:
        variants_df = stored(_build_item_variants(benchmark_df, rule), folder)
        form_items_df = variants_df.select("form", "template_form", "item_id")
        grouped_matches = (
            _match_forms(docs_df, variants_df, rule, folder)
            .join(form_items_df, "form")
            .groupBy(*_ROW_KEY_COLUMNS, "item_id")
        )
        return stored(grouped_matches.agg(*_contamination_agg_exprs()).drop("version"))


def flag_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add per-row ``find_contamination`` results: ``contaminated``, ``n_items``, ``coverage``, ``reparameterised``.

    ``coverage`` is the maximum over the matched items, and clean rows get false and 0. Items are only counted, never
    listed. All rows are returned, and input columns are preserved unless a result column has the same name.
    """
    summary_df = _summarize_contamination(docs_df, benchmark_df, rule)
    defaults = {"n_items": 0, "coverage": 0.0, "reparameterised": False}
    filled_cols = {name: coalesce(name, lit(value)) for name, value in defaults.items()}
    joined_df = attach(docs_df, summary_df, _row_key(), summary_df.count())
    return joined_df.withColumns({"contaminated": isnotnull("n_items"), **filled_cols})


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows that have no match in ``find_contamination``, preserving all columns."""
    flag_col = unique_column_name(docs_df, "leak")
    contaminated_df = _summarize_contamination(docs_df, benchmark_df, rule).select(
        *_ROW_KEY_COLUMNS, lit(True).alias(flag_col)
    )
    return (
        attach(docs_df, contaminated_df, _row_key(), contaminated_df.count())
        .where(isnull(flag_col))
        .drop(flag_col)
    )


def _row_key() -> dict[str, Column]:
    return {"doc_id": col("doc_id").cast("long"), "version": xxhash64("text")}


def _contamination_agg_exprs() -> list[Column]:
    """Return the aggregate expressions over the forms of an item that a document matches."""
    n_literal_covered = zeroifnull(
        F.max(when(col("form") != col("template_form"), col("n_covered")))
    )
    return alias_columns(
        {
            "coverage": F.max("coverage"),
            "reparameterised": F.max("n_covered") > n_literal_covered,
        }
    )


def _summarize_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    """Summarise each contaminated row. A template match counts all its items, so literal matches are not added on top."""
    with scratch_folder(docs_df.sparkSession, "leaks") as folder:
        variants_df = stored(_build_item_variants(benchmark_df, rule), folder)
        is_template = col("form") == col("template_form")
        matches_df = _match_forms(docs_df, variants_df, rule, folder).join(
            variants_df.groupBy("form", "template_form").count(), "form"
        )
        n_items = greatest(
            *(
                sum_if(condition, col("count"))
                for condition in (is_template, ~is_template)
            )
        )
        per_template_df = matches_df.groupBy(*_ROW_KEY_COLUMNS, "template_form").agg(
            n_items.alias("n_items"), *_contamination_agg_exprs()
        )
        max_exprs = (
            F.max(name).alias(name) for name in ("coverage", "reparameterised")
        )
        return stored(
            per_template_df.groupBy(*_ROW_KEY_COLUMNS).agg(
                F.sum("n_items").alias("n_items"), *max_exprs
            )
        )


def _match_forms(
    docs_df: DataFrame, variants_df: DataFrame, rule: ContaminationConfig, folder: str
) -> DataFrame:
    """Return the forms each row matches, with the count (``n_covered``) and fraction (``coverage``) of tokens covered."""
    forms_df = variants_df.groupBy("form", "n_tokens", "windows", "slots").agg(
        count_distinct("literal_form").alias("n")
    )
    windows = stored(_classify_windows(forms_df, rule), folder)
    window_sizes = [
        window_size
        for (window_size,) in variants_df.select(least("n_tokens", lit(rule.window)))
        .distinct()
        .collect()
    ]
    doc_windows_df = stored(
        _find_candidate_windows(
            docs_df, window_sizes, _build_bloom_filter(windows)
        ).distinct(),
        folder,
    )

    anchors_df = windows.where("is_anchor").select("hash", "form").distinct()
    candidate_pairs_df = (
        doc_windows_df.join(anchors_df, "hash")
        .select(*_ROW_KEY_COLUMNS, "form")
        .distinct()
    )
    pair_hashes_df = candidate_pairs_df.join(
        windows.select("form", "hash").distinct(), "form"
    ).withColumn("row", struct(*_ROW_KEY_COLUMNS))
    aligned_df = pair_hashes_df.join(
        doc_windows_df.select(
            struct(*_ROW_KEY_COLUMNS).alias("row"), "hash", "at", "values"
        ),
        ["row", "hash"],
    )
    aligned_df = aligned_df.groupBy(*_ROW_KEY_COLUMNS, "form").agg(
        _collect_sorted("at", "hash", "values").alias("found")
    )

    form_windows_df = windows.groupBy("form").agg(
        _collect_sorted("at", "hash", "is_common").alias("windows")
    )
    joined_df = attach(
        aligned_df, form_windows_df.join(forms_df.drop("windows"), "form"), ["form"]
    )
    n_covered = apply_row_udf(
        lambda *args: count_covered_tokens(*args, rule),
        "bigint",
        "found",
        "windows",
        "slots",
        "n_tokens",
    )
    scored_df = stored(
        joined_df.select(
            *_ROW_KEY_COLUMNS, "form", "n_tokens", n_covered.alias("n_covered")
        ),
        folder,
    )
    return scored_df.where("n_covered > 0").withColumn(
        "coverage", col("n_covered") / col("n_tokens")
    )


def _collect_sorted(*fields: str) -> Column:
    return sort_array(collect_list(struct(*fields)))


def _classify_windows(forms_df: DataFrame, rule: ContaminationConfig) -> DataFrame:
    """Flag common and anchor windows. A form's anchors are its non-common windows, or its rarest if all are common."""
    windows = forms_df.select("form", "n", inline("windows"))
    hash_stats_df = (
        windows.drop("at")
        .distinct()
        .groupBy("hash")
        .agg(
            (F.sum("n") > rule.max_sharing).alias("is_common"),
            count("*").alias("n_forms"),
        )
    )
    is_rarest = (
        row_number().over(
            Window.partitionBy("form").orderBy("is_common", "n_forms", desc("at"))
        )
        == 1
    )
    return attach(windows, hash_stats_df, ["hash"]).withColumn(
        "is_anchor", ~col("is_common") | is_rarest
    )


def _build_item_variants(
    benchmark_df: DataFrame, rule: ContaminationConfig
) -> DataFrame:
    """Return one row for each item's literal variant, plus one for its template variant if it has slots."""
    arrow_schema = pa.schema(arrow_type(_ITEM_VARIANT_SCHEMA))

    def parse_batch(texts: Texts, batch: pa.RecordBatch) -> pa.RecordBatch:
        variants, records = tokenize_templates(texts), []
        for row_index, item_id in enumerate(batch["item_id"].to_pylist()):
            if variants[0].bounds[row_index] < variants[0].bounds[row_index + 1]:
                literal, template = (
                    _parse_item(variant.of_text(row_index), rule)
                    for variant in variants
                )
                ids = {
                    "item_id": item_id,
                    "literal_form": literal["form"],
                    "template_form": template["form"],
                }
                records += (
                    [ids | literal, ids | template]
                    if template["slots"]
                    else [ids | literal]
                )
        return pa.RecordBatch.from_pylist(records, arrow_schema)

    items_df = benchmark_df.select(col("item_id").cast("long"), valid_utf8_text()).toDF(
        "item_id", "text"
    )
    return map_text_batches(items_df.distinct(), parse_batch, _ITEM_VARIANT_SCHEMA)


def _parse_item(item: TokenizedTexts, rule: ContaminationConfig) -> dict:
    """Return an item's form hash, token count, windows and slots.

    A slot's variable is the index of the first slot with the same value, so the form is independent of the values.
    """
    n_tokens = len(item.kinds)
    slots = np.flatnonzero(item.kinds)
    window_size = min(rule.window, n_tokens)
    hashes = item.window_hashes(window_size).view(np.int64)
    starts = item.usable(np.arange(len(hashes)), window_size)
    _, first_indices, value_ids = np.unique(
        item.values[slots], return_index=True, return_inverse=True
    )
    variables = first_indices[value_ids]
    form_hash = arrays.ngram_hashes(
        np.append(item.window_hashes(n_tokens), arrays.mix64(variables)), len(slots) + 1
    )
    return {
        "form": form_hash.view(np.int64).item(),
        "n_tokens": n_tokens,
        "windows": list(zip(starts.tolist(), hashes[starts].tolist())),
        "slots": list(
            zip(
                slots.tolist(),
                variables.tolist(),
                (item.kinds[slots] == TokenKind.NUMBER).tolist(),
            )
        ),
    }


def _find_candidate_windows(
    docs_df: DataFrame, window_sizes: Sequence[int], bloom_filter: np.ndarray
) -> DataFrame:
    """Return the literal and template document windows that pass the Bloom filter, with their slot ``values``."""
    bloom_broadcast = docs_df.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_windows(
        variant: TokenizedTexts, window_size: int, batch: pa.RecordBatch
    ) -> pa.RecordBatch:
        hashes = variant.window_hashes(window_size)
        slots = np.flatnonzero(variant.kinds)
        starts = variant.usable(
            _probe_bloom_filter(hashes, bloom_broadcast.value), window_size
        )
        row_indices, (slot_starts, slot_ends) = variant.texts_at(
            starts
        ), np.searchsorted(slots, [starts, starts + window_size])
        values = variant.values[
            slots[arrays.concat_ranges(slot_starts, slot_ends - slot_starts)]
        ].view(np.int64)
        columns = {
            **{name: batch[name].take(row_indices) for name in _ROW_KEY_COLUMNS},
            "hash": hashes[starts].view(np.int64),
            "at": starts - variant.bounds[row_indices],
            "values": arrays.to_list_array(
                values, arrays.lengths_to_offsets(slot_ends - slot_starts)
            ),
        }
        return pa.record_batch(columns)

    def process_batch(texts: Texts, batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.concat_batches(
            [
                extract_windows(variant, n, batch)
                for variant in tokenize_templates(texts)
                for n in window_sizes or [1]
            ]
        )

    return map_text_batches(
        docs_df.select(*alias_columns(_row_key()), valid_utf8_text().alias("text")),
        process_batch,
        _CANDIDATE_WINDOW_SCHEMA,
    )


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each hash sets three bits of one word. The word count is a power of two."""
    n_words = min(2 ** (4 * windows.count()).bit_length(), _MAX_BLOOM_WORDS)
    bit_positions = array(
        *(
            shiftright("hash", shift).bitwiseAND(63).cast("int")
            for shift in _BLOOM_SHIFTS
        )
    )
    bits_df = windows.select(
        col("hash").bitwiseAND(n_words - 1).alias("word"),
        explode(bit_positions).alias("bit"),
    )
    mask = bit_or(call_function("shiftleft", lit(1).cast("long"), col("bit")))
    word_masks = bits_df.groupBy("word").agg(mask.alias("mask")).toArrow()
    words = np.zeros(n_words, np.int64)
    words[word_masks["word"].to_numpy()] = word_masks["mask"].to_numpy()
    return words


def _probe_bloom_filter(hashes: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    hashes = hashes.view(np.int64)
    words = bloom_filter[hashes & (len(bloom_filter) - 1)]
    candidates = np.flatnonzero(words != 0)
    for shift in _BLOOM_SHIFTS:
        candidates = candidates[
            words[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
        ]
    return candidates
