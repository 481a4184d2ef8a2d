"""Detect benchmark items in documents, even when their numbers, names and units have been changed.

Sliding windows over the document and item templates are joined by hash. Hits at the same relative offset form an
*occurrence*, whose slots must be filled consistently: where the item says Tom twice the document must repeat one name,
and Tom and Ann must map to different names. This distinguishes a re-parameterised question from a different question
with the same wording. Everything runs in Spark SQL.

Many items may share boilerplate that also appears in many documents. Candidate pairs are therefore generated only from
an item's *seeds*: all its windows except the most frequent, which together cover too few words to count as a leak. The
remaining windows are then looked up for those pairs only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    exists,
    explode,
    flatten,
    initcap,
    least,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tallyward.llm.frames import (
    get_keyed_texts,
    prefilter_by_keys,
    stored,
    join_document_results,
)
from tallyward.llm.templates import (
    NAME,
    NUMBER,
    UNIT,
    is_slot,
    symbol_of,
    build_template,
    with_symbols,
)
from tallyward.operators.group_stats import with_group_stats
from tallyward.operators.joins import null_safe_join

WINDOW_WORDS = 8
MIN_MATCHED_WORDS = 13
MIN_ITEM_WORDS = 4
MIN_ANCHOR_WORDS = 4
MIN_CONSISTENCY = 0.75
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

_TEXT_KEY_COLUMNS = ["doc_id", "text_hash"]


def _sliding_windows(templates: DataFrame) -> DataFrame:
    """Return one row per window of ``width`` words, with its offset ``at``, its words and template hash ``shape``."""
    start, width = col("at") + 1, col("width")
    offsets = when(
        size("template") >= width, sequence(lit(0), size("template") - width)
    )
    window_cols = {
        "shape": xxhash64(F.slice("template", start, width)),
        "window": F.slice("values", start, width),
    }
    return templates.withColumn("at", explode(offsets)).withColumns(window_cols)


def _window_join_key() -> Column:
    """Hash a window's shape and its ``fixed`` words. The words distinguish headings, where all look like names."""
    fixed_words = zip_with(
        "window", "fixed", lambda word, is_fixed: when(is_fixed, word).otherwise("")
    )
    return xxhash64("shape", fixed_words).alias("key")


def _window_positions(at: Column | str) -> Column:
    return sequence(at, coalesce(at) + col("width") - 1)


def _build_item_windows(
    benchmark: DataFrame, window_words: int, min_anchor_words: int
) -> DataFrame:
    """Build each item's windows in original, uncased and capitalised form, each also as if preceded by a number.

    A window that contains only slots is emitted a second time with all positions fixed.
    """
    items = benchmark.select(
        "item_id", xxhash64("item_id", "text").alias("item"), "text"
    )
    n_words = size("values")
    start = col("at") + 1
    width = col("width")
    item_cols = {
        "kinds": build_template(),
        "item_words": n_words,
        "width": least(n_words, lit(window_words)),
    }
    uncased = transform("values", lambda value: symbol_of(value, value))
    capitalised = transform("values", lambda value: symbol_of(initcap(value), value))
    variants = (
        with_symbols(items, "item_id", "item")
        .withColumns(item_cols)
        .withColumn(
            "symbols",
            explode(when(n_words > 0, array("symbols", uncased, capitalised))),
        )
        .withColumn(
            "template",
            explode(
                array_distinct(array(build_template(), build_template(lit(NUMBER))))
            ),
        )
    )
    windows = _sliding_windows(variants).withColumn(
        "kinds", F.slice("kinds", start, width)
    )

    literal_mask = transform("kinds", lambda kind: ~is_slot(kind))
    verbatim_mask = array_repeat(lit(True), width)
    can_vary = col("item_words") > min_anchor_words
    has_literal = array_contains(literal_mask, True)
    variable_masks = when(has_literal, array(literal_mask)).otherwise(
        array(literal_mask, verbatim_mask)
    )
    masks = when(can_vary, variable_masks).otherwise(array(verbatim_mask))
    masked = windows.withColumn("has_wording", has_literal).withColumn(
        "fixed", explode(masks)
    )
    detail_cols = (
        col("at").alias("item_at"),
        col("window").alias("asked"),
        "kinds",
        "has_wording",
    )
    return masked.select(
        "shape",
        "fixed",
        _window_join_key(),
        "width",
        "item_id",
        "item",
        "item_words",
        *detail_cols,
    ).distinct()


def _flag_seed_windows(asked: DataFrame, min_matched_words: int) -> DataFrame:
    """Add ``is_seed`` to the item windows in ``asked``, such that every leak matches at least one seed.

    A window with no fixed position is never a seed: it would match any list of numbers, so it counts only alongside a
    literal word of the item.
    """
    with_key_counts = with_group_stats(asked, ["key"], {"n_alike": count("*")})
    offset_counts = with_key_counts.groupBy(
        "item", "item_words", "width", "has_wording", "item_at"
    ).agg(F.max("n_alike").alias("n"))
    offsets_by_frequency = sort_array(
        collect_list(struct("has_wording", -col("n"), "item_at"))
    )["item_at"]
    items = offset_counts.groupBy("item", "item_words", "width").agg(
        F.slice(offsets_by_frequency, 1, min_matched_words).alias("ats")
    )

    def is_prefix_below_threshold(_: Column, index: Column) -> Column:
        covered = array_distinct(
            flatten(transform(F.slice("ats", 1, index + 1), _window_positions))
        )
        return size(covered) < least("item_words", lit(min_matched_words))

    with_non_seed_offsets = asked.join(
        items.select(
            "item", F.filter("ats", is_prefix_below_threshold).alias("spared")
        ),
        "item",
    )
    is_seed = array_contains("fixed", True) & ~array_contains("spared", col("item_at"))
    return with_non_seed_offsets.withColumn("is_seed", is_seed).drop("spared")


def _match_windows(
    docs: DataFrame, asked: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Return all matching windows for each document and item pair that shares a seed."""
    row_bytes = (
        160
        + 25 * col("width")
        + octet_length(concat_ws("", "asked", col("item_id").cast("string")))
    )
    widths, n_bytes = asked.agg(collect_set("width"), F.sum(row_bytes)).first()
    templates = with_symbols(get_keyed_texts(docs), *_TEXT_KEY_COLUMNS).withColumn(
        "template", build_template()
    )
    windows = _sliding_windows(
        templates.withColumn("width", explode(lit(sorted(widths) or [1])))
    )
    if (n_bytes or 0) <= max_broadcast_bytes:
        join_hint = "broadcast"
    else:
        join_hint = "merge"
        windows = prefilter_by_keys(windows, asked, "shape")
    shape_matches = null_safe_join(
        windows,
        asked.select("shape", "fixed").distinct().hint(join_hint),
        ["shape"],
        "inner",
    )
    keyed_windows = shape_matches.select(
        *_TEXT_KEY_COLUMNS, "at", "window", _window_join_key()
    )
    key_matches = stored(
        null_safe_join(
            keyed_windows,
            asked.select("key").distinct().hint(join_hint),
            ["key"],
            "inner",
        ).distinct()
    )

    seed_hits = key_matches.join(asked.filter("is_seed").hint(join_hint), "key")
    non_seed_candidates = (
        seed_hits.select(*_TEXT_KEY_COLUMNS, "item")
        .distinct()
        .join(asked.filter("not is_seed").hint(join_hint), "item")
    )
    return seed_hits.unionByName(
        non_seed_candidates.join(key_matches, [*_TEXT_KEY_COLUMNS, "key"])
    )


def _collect_distinct_elements(arrays: Column) -> Column:
    """Collect the distinct elements of a group's arrays. Groups here hold only a few rows per word of one text."""
    return array_distinct(flatten(collect_set(arrays)))


def _occurrences(hits: DataFrame) -> DataFrame:
    """Aggregate hits by document, item and relative offset into matched item positions and slot bindings.

    ``matched`` holds the positions covered by any window, and ``quoted`` those covered by a verbatim match. ``anchors``
    holds the positions of unchanged non-numeric words in windows that contain at least one literal word.
    """

    def build_binding(slot: Column) -> Column:
        def singularise_unit(value: Column) -> Column:
            return when(slot.kinds == UNIT, regexp_replace(value, "s$", "")).otherwise(
                value
            )

        values = singularise_unit(slot.asked).alias("asked"), singularise_unit(
            slot.window
        ).alias("found")
        return struct(slot.kinds.alias("kind"), *values)

    words = arrays_zip("kinds", "asked", "window", "places")
    positions = col("places")
    anchors = F.filter(
        words, lambda word: (word.asked == word.window) & (word.kinds != NUMBER)
    )["places"]
    group_keys = (
        *_TEXT_KEY_COLUMNS,
        "item_id",
        "item",
        "item_words",
        (col("at") - col("item_at")).alias("shift"),
    )
    return (
        hits.withColumn("places", _window_positions("item_at"))
        .groupBy(*group_keys)
        .agg(
            _collect_distinct_elements(positions).alias("matched"),
            _collect_distinct_elements(
                when(col("asked") == col("window"), positions)
            ).alias("quoted"),
            _collect_distinct_elements(when(col("has_wording"), anchors)).alias(
                "anchors"
            ),
            _collect_distinct_elements(
                transform(
                    F.filter(words, lambda word: is_slot(word.kinds)), build_binding
                )
            ).alias("fillings"),
        )
    )


def _is_consistent(min_consistency: float) -> Column:
    """Check that names map one-to-one. Numbers and units can be equal by chance, so a fraction of them may diverge."""

    def count_distinct(bindings: Column, field: str) -> Column:
        return size(array_distinct(bindings[field]))

    name_bindings = F.filter("fillings", lambda binding: binding.kind == NAME)
    other_bindings = F.filter("fillings", lambda binding: binding.kind != NAME)
    is_one_to_one = least(
        count_distinct(name_bindings, "asked"), count_distinct(name_bindings, "found")
    ) == size(name_bindings)
    consistency = coalesce(
        try_divide(count_distinct(other_bindings, "asked"), size(other_bindings)),
        lit(1),
    )
    return is_one_to_one & (consistency >= min_consistency)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_matched_words: int = MIN_MATCHED_WORDS,
    min_anchor_words: int = MIN_ANCHOR_WORDS,
    min_consistency: float = MIN_CONSISTENCY,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) it contains, however short the item.

    A document contains an item if it matches ``min_matched_words`` of the item's words, or all words of a shorter item.
    Verbatim windows always count. Other windows count if their occurrence is consistent and leaves ``min_anchor_words``
    non-numeric words unchanged, which rules out bare lists of numbers or names. Columns: ``doc_id`` and ``text_hash``
    as in ``get_keyed_texts``, ``item_id``, ``item_words``, ``matched_words`` and ``reparameterised`` (a slot changed).

    The item windows are broadcast if their estimated size fits in ``max_broadcast_bytes``. Otherwise the corpus windows
    are pre-filtered with a Bloom filter before the shuffle.
    """
    if min(window_words, min_matched_words, min_anchor_words) < 1:
        raise ValueError("windows, matches and anchors each need a word")
    item_windows = stored(
        _flag_seed_windows(
            stored(_build_item_windows(benchmark, window_words, min_anchor_words)),
            min_matched_words,
        )
    )
    is_valid = (size("anchors") >= min_anchor_words) & _is_consistent(min_consistency)
    is_changed = exists("fillings", lambda binding: binding.asked != binding.found)
    occurrences = _occurrences(
        _match_windows(docs, item_windows, max_broadcast_bytes)
    ).withColumn("counts", is_valid)
    leaks = occurrences.groupBy(
        *_TEXT_KEY_COLUMNS, "item_id", "item", "item_words"
    ).agg(
        size(
            _collect_distinct_elements(
                when(col("counts"), col("matched")).otherwise(col("quoted"))
            )
        ).alias("matched_words"),
        F.max(col("counts") & is_changed).alias("reparameterised"),
    )
    return leaks.filter(
        col("matched_words") >= least("item_words", lit(min_matched_words))
    ).drop("item")


def flag_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_item_words: int = MIN_ITEM_WORDS,
    **options,
) -> DataFrame:
    """Add ``contaminated``, ``item_ids``, ``matched_words`` and ``reparameterised`` based on :func:`find_leaks`.

    ``matched_words`` is the maximum over the matched items. Items shorter than ``min_item_words`` are treated as common
    phrases: their matches are listed in ``short_item_ids`` and don't affect the other columns.

    Texts and items are never truncated. Null or empty texts are clean, as is every text if the benchmark is empty. Null
    or empty items match nothing, and an item with a null id still counts but is omitted from the id lists. Duplicate
    rows and items count once, rows with a null or non-unique ``doc_id`` are evaluated on their own text, and thresholds
    are inclusive. Other columns pass through unless their name collides with an output column.
    """
    is_long = col("item_words") >= min_item_words
    leaks = (
        find_leaks(docs, benchmark, **options)
        .groupBy(*_TEXT_KEY_COLUMNS)
        .agg(
            F.max(is_long).alias("contaminated"),
            sort_array(collect_set(when(is_long, col("item_id")))).alias("item_ids"),
            sort_array(collect_set(when(~is_long, col("item_id")))).alias(
                "short_item_ids"
            ),
            F.max(when(is_long, col("matched_words"))).alias("matched_words"),
            F.max(is_long & col("reparameterised")).alias("reparameterised"),
        )
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        empty_lists = {"item_ids": array(), "short_item_ids": array()}
        defaults = {
            "contaminated": False,
            **empty_lists,
            "matched_words": 0,
            "reparameterised": False,
        }
        return {
            name: coalesce(result[name], lit(value)) for name, value in defaults.items()
        }

    return join_document_results(docs, stored(leaks), build_output_columns)
