"""Detects exact and approximate copies of benchmark items in documents so they can be excluded from training.

Each task scans its partition with the sliding-window CGK index from ``cgk`` and verifies every collision by exact
edit distance. The corpus is not shuffled. Matching ignores case, punctuation and whitespace differences.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.execution import materialize
from skyledger.llm.arrays import split_batches_by_bytes
from skyledger.llm.cgk import (
    MIN_ITEM_LENGTH,
    WindowIndex,
    estimate_repetitions_for_recall,
)
from skyledger.llm.corpus import (
    deduplicate_by_id,
    select_texts,
    sanitized_text,
    exclude_documents,
)
from skyledger.llm.edit_distance import best_alignment
from skyledger.llm.folding import NormalizedTexts, normalize_texts, folding_table
from skyledger.llm.workers import PerWorker

_BLOCK_BYTES = 1 << 19
_LEAK_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "item_id", "start", "end", "edit_distance"], pa.int64())
)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    max_edit_rate: float = 0.1,
    target_recall: float = 0.95,
    seed: int = 1,
    block_characters: int = 1_000_000,
) -> DataFrame:
    """Return one row per occurrence of a ``benchmark`` item (``item_id``, ``text``) in a document.

    Each row has ``doc_id``, ``item_id``, the ``start`` and exclusive ``end`` in code points of the original text,
    and the exact ``edit_distance``, which is at most ``max_edit_rate`` times the item's length. Exact copies are
    always found. Repetitions are added until recall at the maximum edit distance reaches ``target_recall``.

    The benchmark is broadcast in blocks of about ``block_characters``, with one pass over the corpus per block.

    Texts and items that are null or have no letter or digit match nothing. Texts are searched in full. Benchmark
    rows are deduplicated, but identical texts with different item ids are all reported. Documents are processed
    independently, so null and duplicate ids pass through. Other columns are ignored; empty input returns no rows.
    """
    if not 0 <= max_edit_rate < 0.5 or not 0 < target_recall <= 1:
        raise ValueError("The edit rate must be in [0, 0.5) and the recall in (0, 1]")
    items = benchmark.select(
        F.col("item_id").cast("bigint").alias("item_id"), sanitized_text()
    ).distinct()
    num_blocks = max(
        1,
        math.ceil(
            (items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_characters
        ),
    )
    table, leak_dfs = folding_table(), []
    for block in range(num_blocks):
        rows = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        ).collect()
        rows.sort(key=lambda row: row.text)
        normalized = normalize_texts([row.text for row in rows], table)
        patterns = [
            normalized.text(start + 1, end)
            for start, end in pairwise(normalized.offsets)
        ]
        cgk_patterns = [
            pattern for pattern in patterns if len(pattern) >= MIN_ITEM_LENGTH
        ]
        repetitions = (
            estimate_repetitions_for_recall(
                cgk_patterns, max_edit_rate, target_recall, seed
            )
            if cgk_patterns
            else 0
        )
        finder_args = (
            [row.item_id for row in rows],
            patterns,
            table,
            max_edit_rate,
            seed,
            repetitions,
        )
        leak_dfs.append(_search(select_texts(documents), finder_args))
    return reduce(DataFrame.union, leak_dfs)


def leak_report(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return each ``doc_id`` with a ``contaminated`` flag, its matched item count and its lowest-distance leak.

    Ties are broken by start offset and then by item id. Rows with a null id are dropped, and duplicate ids keep
    the greatest text. See ``find_leaks`` for options and other edge cases.
    """
    documents = deduplicate_by_id(documents)
    agg_exprs = [
        "count(DISTINCT item_id) AS n_items",
        "min(struct(edit_distance, start, item_id, end)) AS closest",
    ]
    leak_stats = (
        find_leaks(documents, benchmark, **options)
        .groupBy("doc_id")
        .agg(*map(F.expr, agg_exprs))
    )
    report = select_texts(documents).select("doc_id").join(leak_stats, "doc_id", "left")
    closest_cols = [f"closest.{name}" for name in _LEAK_SCHEMA.names[1:]]
    return report.selectExpr(
        "doc_id",
        "closest IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        *closest_cols,
    )


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns. See ``leak_report`` for edge cases."""
    documents = deduplicate_by_id(documents)
    return exclude_documents(
        documents,
        find_leaks(documents, benchmark, **options).select("doc_id").distinct(),
    )


def _search(documents: DataFrame, finder_args: tuple) -> DataFrame:
    finder = PerWorker(documents.sparkSession, lambda: _LeakFinder(*finder_args))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches_by_bytes(batches, _BLOCK_BYTES):
            leaks = finder.get().leaks(
                block["doc_id"].to_pylist(), block["text"].to_pylist()
            )
            yield pa.RecordBatch.from_struct_array(
                pa.array(list(leaks), pa.struct(_LEAK_SCHEMA))
            )

    leaks = materialize(
        documents.mapInArrow(
            search_partition, ", ".join(f"{name} bigint" for name in _LEAK_SCHEMA.names)
        )
    )
    finder.release()
    return leaks


class _LeakFinder:
    """Searches texts for one block of normalized benchmark items.

    Items too short for CGK sampling use a pigeonhole filter: an item that allows k edits is split into k + 1
    segments, so at least one is unedited and can be found by exact lookup. These items must match whole words.
    """

    def __init__(
        self,
        ids: Sequence[int],
        items: Sequence[str],
        table: np.ndarray,
        edit_rate: float,
        seed: int,
        repetitions: int,
    ):
        self._ids = ids
        self._items = list(items)
        self._table = table
        self._limits = [int(edit_rate * len(item)) for item in items]
        self._index = WindowIndex(items, seed, repetitions)
        self._pieces = ahocorasick.Automaton()
        for index, item in enumerate(items):
            if 0 < len(item) < MIN_ITEM_LENGTH:
                padded = self._items[index] = f" {item} "
                for start, end in pairwise(
                    np.linspace(
                        0, len(padded), self._limits[index] + 2, dtype=int
                    ).tolist()
                ):
                    self._pieces.add_word(
                        padded[start:end],
                        [*self._pieces.get(padded[start:end], []), (index, end)],
                    )
        self._pieces.make_automaton()

    def leaks(
        self, doc_ids: Sequence[int], documents: Sequence[str]
    ) -> Iterator[tuple[int, int, int, int, int]]:
        normalized = normalize_texts(documents, self._table)
        checked_up_to = (-1, 0, 0)
        for item_index, start in sorted(self._candidates(normalized)):
            item = self._items[item_index]
            max_edits = self._limits[item_index]
            row = int(
                np.searchsorted(
                    normalized.offsets[1:-1], start + len(item) // 2, side="right"
                )
            )
            if (item_index, row, start) <= checked_up_to:
                continue
            window_start = max(start - max_edits, normalized.offsets[row])
            window_end = min(
                start + len(item) + 2 * max_edits, normalized.offsets[row + 1]
            )
            window = normalized.text(window_start, window_end) + (
                " " if window_end == normalized.offsets[row + 1] else ""
            )
            checked_up_to = (item_index, row, start + max_edits)
            if match := best_alignment(item, window, max_edits):
                checked_up_to = (
                    item_index,
                    row,
                    max(
                        start + max_edits, window_start + (match.start + match.end) // 2
                    ),
                )
                bounds = [
                    match.start + (window[match.start] == " "),
                    match.end - 1 - (window[match.end - 1] == " "),
                ]
                first, last = (
                    normalized.origins[window_start + np.array(bounds)]
                    - normalized.original_offsets[row]
                ).tolist()
                yield doc_ids[row], self._ids[
                    item_index
                ], first, last + 1, match.distance

    def _candidates(self, normalized: NormalizedTexts) -> set[tuple[int, int]]:
        item_indices, starts = self._index.collisions(normalized.characters)
        candidates = set(zip(item_indices.tolist(), starts.tolist(), strict=True))
        if len(self._pieces):
            for last, segments in self._pieces.iter(
                normalized.text(0, len(normalized.characters)) + " "
            ):
                candidates.update(
                    (item_index, last + 1 - segment_end)
                    for item_index, segment_end in segments
                )
        return candidates
