"""Detect benchmark items in a corpus, including variants with different numbers, names or units.

Token windows from both sides are hashed verbatim and as templates, then joined on the hash. A Bloom
filter of the benchmark's windows is applied before the join, so clean documents produce almost no
shuffle data. Template matches are then checked for consistent slot bindings: a true variant of an item
substitutes each value the same way throughout, and maps distinct names to distinct names.

Items are deduplicated before the search. Boilerplate shared by many items, such as the opening of a
question, generates no document-item pairs: it only adds coverage to pairs found by a rarer window.
The same applies to template windows with more slots than words. An item with no other template
windows is matched on its whole template.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    bool_and,
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    flatten,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from wardlight.llm import bloom
from wardlight.llm.batches import (
    OutputSchema,
    map_batches,
    slices,
    get_column_type,
    sanitise_text,
)
from wardlight.llm.templates import LITERAL, NAME, Templates, Windows
from wardlight.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    join_dimension,
    join_null_safe,
)
from wardlight.operators.skew import SALT, Salting
from wardlight.sources.scratch import materialize

log = logging.getLogger(__name__)

# The Bloom filter is broadcast, so cap it at 32 MiB. Overfilling it only sends more false positives to the join.
_MAX_FILTER_CELLS = 1 << 22
_CELLS_PER_WINDOW = 2

# Sentinel count that ranks non-pairing windows as more frequent than any other.
_UNBOUNDED_COUNT = 1 << 62

_WINDOW_POSITIONS_SQL = "sequence(place, place + size(values) - 1)"


@dataclass(frozen=True)
class DecontaminationSettings:
    """Thresholds for leak detection. Sizes are in tokens: words, numbers and unit symbols.

    In scripts without spaces, each character is a token. Where those are letters, as in Thai, four of them
    count as one towards ``min_item_tokens`` and ``min_tokens``, so a few common words are not flagged as a leak.

    Args:
        window: Tokens per window. A shorter item forms a single window of its own length.
        min_item_tokens: Shorter items are only matched verbatim and in full, as their templates are too common.
        min_tokens: A document leaks an item if it contains at least this many of the item's tokens.
        min_share: A document also leaks an item if it contains at least this fraction of the item's tokens.
        min_consistency: Minimum fraction of an occurrence's slot bindings that must be conflict-free.
        stock_uses: Benchmark frequency at which a window may be treated as boilerplate. Does not affect the result.
        min_item_chars: Short items with fewer characters in their tokens are skipped as too common, and counted.
    """

    window: int = 8
    min_item_tokens: int = 5
    min_tokens: int = 13
    min_share: float = 0.7
    min_consistency: float = 0.8
    stock_uses: int = 16
    min_item_chars: int = 12

    def is_leak(
        self, matched_tokens: Column, item_tokens: Column, item_words: Column
    ) -> Column:
        """Return whether an item's matched token count meets either leak threshold."""
        return (matched_tokens * item_words >= self.min_tokens * item_tokens) | (
            matched_tokens / item_tokens >= self.min_share
        )


def _explode_windows(
    texts: DataFrame, select_windows: Callable[[Templates], Iterator[Windows]]
) -> DataFrame:
    """Explode ``id`` and ``text`` rows into one row per selected window, with its token kinds and values."""
    schema = OutputSchema(
        f"id {get_column_type(texts, 'id')}, key long, templated boolean, place long, tokens long, "
        "words double, slot_heavy boolean, fixed long, kinds array<tinyint>, values array<long>"
    )

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch["text"]):
                templates = Templates(batch["text"][rows])
                for windows in select_windows(templates):
                    text_indices = templates.owners[windows.starts]
                    token_indices = windows.starts[:, None] + np.arange(windows.width)
                    offsets = np.arange(0, token_indices.size + 1, windows.width)
                    yield schema.batch(
                        batch["id"][rows].take(text_indices),
                        windows.keys.view(np.int64),
                        np.full(len(text_indices), windows.templated),
                        templates.places[windows.starts],
                        templates.sizes[text_indices],
                        templates.lengths[text_indices],
                        templates.is_slot_heavy(windows),
                        templates.fixed_parts(windows),
                        pa.ListArray.from_arrays(
                            offsets, templates.kinds[token_indices.ravel()]
                        ),
                        pa.ListArray.from_arrays(
                            offsets,
                            templates.values[token_indices.ravel()].view(np.int64),
                        ),
                    )

    return map_batches(texts, extract_windows, schema)


def _item_windows(items: DataFrame, settings: DecontaminationSettings) -> DataFrame:
    """Return the windows of each distinct text. ``id`` holds its smallest item id (``first``) and count (``copies``).

    Slot-heavy windows are not ``pairing``, except for the most distinctive one of an item with no other templates.
    """

    def select_windows(templates: Templates) -> Iterator[Windows]:
        is_long = templates.lengths >= settings.min_item_tokens
        is_searchable = is_long | (templates.chars >= settings.min_item_chars)
        widths = np.where(
            is_long, templates.sizes.clip(max=settings.window), templates.sizes
        )
        for windows in templates.windows(set(widths[is_searchable].tolist())):
            is_selected = (is_long if windows.templated else is_searchable) & (
                widths == windows.width
            )
            yield windows.where(is_selected[templates.owners[windows.starts]])

    texts = (
        items.distinct()
        .groupBy("text")
        .agg(F.min("id").alias("first"), count("*").alias("copies"))
    )
    texts = texts.select(
        struct("first", "copies", xxhash64("text").alias("hash")).alias("id"), "text"
    )
    windows = _explode_windows(texts, select_windows)
    rank = row_number().over(
        Window.partitionBy("id", "templated").orderBy(
            "slot_heavy", desc("fixed"), "place"
        )
    )
    return windows.withColumn(
        "pairing", ~col("slot_heavy") | ((rank == 1) & (col("fixed") > 0))
    ).drop("fixed")


def _warn_items_without_windows(items: DataFrame, item_windows: DataFrame) -> None:
    """Log a warning with the number of items too short to produce a window."""
    n_items = items.distinct().count()
    n_searchable = (
        item_windows.where("place = 0 AND NOT templated")
        .selectExpr("coalesce(sum(id.copies), 0)")
        .first()[0]
    )
    if n_searchable < n_items:
        log.warning(
            "%d of %d benchmark items are too short to search for",
            n_items - n_searchable,
            n_items,
        )


def _flag_frequent_windows(
    item_windows: DataFrame, frequent_keys: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    """Flag each item's most frequent windows as ``stock``, keeping their combined coverage below the leak threshold.

    This is the prefix filter used in set-similarity joins: every leak matches at least one unflagged window.
    Windows that are not ``pairing`` also count towards a leak, so they are flagged first, regardless of their number.
    """
    frequency = when(col("pairing"), col("uses")).otherwise(_UNBOUNDED_COUNT)
    with_frequency = join_dimension(item_windows, frequent_keys, "key").withColumn(
        "uses", frequency
    )
    exploded = with_frequency.where("uses IS NOT NULL").withColumn(
        "place", expr(f"explode({_WINDOW_POSITIONS_SQL})")
    )
    by_token = exploded.groupBy("id", "tokens", "words", "place").agg(
        F.max("uses").alias("uses")
    )
    ranked = by_token.withColumn(
        "rank", row_number().over(Window.partitionBy("id").orderBy(desc("uses")))
    )
    prefix_tokens = ranked.where(
        settings.is_leak(col("rank"), col("tokens"), col("words"))
    )
    cutoffs = materialize(prefix_tokens.groupBy("id").agg(F.max("uses").alias("bound")))
    is_stock = expr("NOT pairing OR coalesce(uses, 0) > coalesce(bound, 0)")
    return join_dimension(with_frequency, cutoffs, "id").select(
        *item_windows.columns, is_stock.alias("stock")
    )


def _candidate_windows(texts: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the text windows that pass a Bloom filter built from the item windows."""
    n_windows, widths = item_windows.select(
        count("*"), collect_set(size("values"))
    ).first()
    n_cells = min(_MAX_FILTER_CELLS, _CELLS_PER_WINDOW * n_windows + 1)
    schema = OutputSchema("cell long, bits long")

    def compute_cell_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, bits = bloom.get_cell_masks(
                batch["key"].to_numpy().view(np.uint64), n_cells
            )
            yield schema.batch(cells, bits.view(np.int64))

    cell_masks = (
        item_windows.select("key")
        .mapInArrow(compute_cell_masks, schema.spark)
        .groupBy("cell")
        .agg(bit_or("bits"))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.uint64)
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy().view(np.uint64)
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(cells)

    def select_windows(templates: Templates) -> Iterator[Windows]:
        return (
            windows.where(bloom.contains(broadcast_filter.value, windows.keys))
            for windows in templates.windows(widths)
        )

    return _explode_windows(texts, select_windows)


def _join_windows(
    materialized_df: DataFrame, item_windows: DataFrame, join_key: str
) -> DataFrame:
    """Inner join with the item windows, broadcasting them if they fit and salting skewed keys otherwise."""
    if fits_broadcast(item_windows):
        return materialized_df.join(broadcast(item_windows), join_key)
    salting = Salting.measure(materialized_df, join_key)
    return (
        salting.scatter(materialized_df)
        .join(salting.replicate(item_windows).hint("merge"), [join_key, SALT])
        .drop(SALT)
    )


def _matching_windows(
    candidates: DataFrame, item_windows: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    """Return all window matches for document-item pairs that share more than boilerplate and slot-heavy templates."""
    key_counts = (
        item_windows.where("pairing").groupBy("key").agg(count("*").alias("uses"))
    )
    frequent_keys = materialize(key_counts.where(col("uses") >= settings.stock_uses))
    if frequent_keys.isEmpty():
        flagged = item_windows.withColumn("stock", ~col("pairing"))
    else:
        flagged = materialize(
            _flag_frequent_windows(item_windows, frequent_keys, settings)
        )
    if flagged.where("stock").isEmpty():
        return _join_windows(candidates, item_windows, "key")
    rare_matches = materialize(
        _join_windows(candidates, flagged.where("NOT stock"), "key")
    )
    stock_lookups = _join_windows(
        materialize(rare_matches.select("doc", "id").distinct()),
        flagged.where("stock"),
        "id",
    )
    return rare_matches.unionByName(
        join_null_safe(stock_lookups, candidates.hint("merge"), ["doc", "key"])
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
    *,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document and leaked item, with both ids, ``copies`` and overlap metrics.

    Items with the same text are reported once, under their smallest id, and ``copies`` counts their ids.
    ``matched_tokens`` counts the item's tokens covered by consistent occurrences, ``coverage`` is their
    fraction of the item, and ``reparameterised`` is true if an occurrence uses different values. Case and
    punctuation are ignored, except for the operators in a template that is mostly slots. An item with
    neither words nor operators, such as a plain list of numbers, is found only through verbatim matches.

    Items too short to search for, including null and empty ones, are counted in a logged warning.
    Null and empty texts never match on either side, and texts are never truncated. Rows with the same
    id, including null, form one document, while each distinct text under an item id is a separate item.
    Duplicate rows have no effect. Other columns are ignored, and the result is empty if either input is.
    """
    items = benchmark.select(
        col(item_col).alias("id"), sanitise_text(text_col).alias("text")
    )
    texts = docs.select(col(id_col).alias("id"), sanitise_text(text_col).alias("text"))
    item_windows = materialize(_item_windows(items, settings))
    _warn_items_without_windows(items, item_windows)
    candidates = _candidate_windows(texts, item_windows)
    candidates = materialize(
        candidates.selectExpr("id AS doc", "key", "place AS at", "values AS found")
    )

    bindings_sql = "transform(kinds, (kind, i) -> named_struct('kind', kind, 'was', values[i], 'now', found[i]))"
    matches = _matching_windows(candidates, item_windows, settings).selectExpr(
        "doc",
        "id AS item",
        "tokens",
        "words",
        "templated",
        "slot_heavy",
        "pairing",
        "at - place AS shift",
        f"{_WINDOW_POSITIONS_SQL} AS covered",
        f"filter({bindings_sql}, slot -> templated AND slot.kind <> {LITERAL}) AS bindings",
    )

    def union_arrays(col_name: str) -> Column:
        return array_distinct(flatten(collect_set(col_name))).alias(col_name)

    def count_conflicts(slots: str, field: str) -> str:
        return f"size({slots}) - size(array_distinct({slots}.{field}))"

    # An occurrence groups the windows aligned at the same offset, so it is never longer than its item.
    by_offset = matches.groupBy("doc", "item", "tokens", "words", "templated", "shift")
    flag_aggs = bool_and("slot_heavy").alias("slot_heavy"), bool_or("pairing").alias(
        "pairing"
    )
    occurrences = by_offset.agg(
        union_arrays("covered"), union_arrays("bindings"), *flag_aggs
    )
    conflicts_sql = f"{count_conflicts('bindings', 'was')} + {count_conflicts(f'filter(bindings, slot -> slot.kind = {NAME})', 'now')}"
    consistent = occurrences.where(
        f"size(bindings) - ({conflicts_sql}) >= {settings.min_consistency} * size(bindings)"
    )

    # Slot-heavy windows can align by chance. Unless they cover a whole item, they only supplement `firm` occurrences.
    exploded = consistent.selectExpr(
        "doc",
        "item",
        "tokens",
        "words",
        "NOT slot_heavy OR (pairing AND size(covered) = tokens) AS firm",
        "exists(bindings, slot -> slot.was <> slot.now) AS changed",
        "covered",
    ).withColumn("place", explode("covered"))
    any_firm = bool_or("firm").alias("firm")
    is_changed = expr(
        "coalesce(bool_or(changed) FILTER (WHERE firm), bool_and(changed)) AS changed"
    )
    covered_tokens = exploded.groupBy("doc", "item", "tokens", "words", "place").agg(
        any_firm, is_changed
    )
    return (
        covered_tokens.groupBy("doc", "item", "tokens", "words")
        .agg(
            count("*").alias("matched_tokens"),
            bool_or("changed").alias("reparameterised"),
            any_firm,
        )
        .where(
            col("firm")
            & settings.is_leak(col("matched_tokens"), col("tokens"), col("words"))
        )
        .select(
            col("doc").alias(id_col),
            col("item.first").alias(item_col),
            "item.copies",
            "matched_tokens",
            (col("matched_tokens") / col("tokens")).alias("coverage"),
            "reparameterised",
        )
    )


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
    *,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows whose text leaks an item according to :func:`find_leaks`, leaving the rest unchanged.

    Each text is checked independently, even with duplicate or null ids. Null and empty texts are kept.
    """
    join_key = struct(col(id_col).alias("id"), xxhash64(text_col).alias("hash")).alias(
        "key"
    )
    texts = docs.select(join_key, col(text_col).alias("text"))
    items = benchmark.select(
        col(item_col).alias("item_id"), col(text_col).alias("text")
    )
    contaminated_keys = materialize(
        find_leaks(texts, items, settings, id_col="key").select("key").distinct()
    )
    keyed_docs = docs.select(join_key, struct("*").alias("row"))
    return join_null_safe(
        keyed_docs, broadcast_if_small(contaminated_keys), ["key"], "left_anti"
    ).select("row.*")
