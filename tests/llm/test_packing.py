"""Test that packing preserves all tokens, leaves no gaps and matches a sequential reference."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketspace.llm import jobs
from basketspace.llm.corpus import resolve_tokenizer_path
from basketspace.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_slots,
)
from tests.llm.corpora import (
    Rows,
    to_row_multiset,
    create_documents_df,
    make_edge_case_rows,
)


def compute_expected_pieces(
    rows: Rows, tokenizer_name: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            pieces.append((doc_id, piece_index, start, len(chunk), chunk.tobytes()))
    return pieces


def compute_reference_loads(lengths: list[int], capacity: int) -> list[int]:
    """Pair large pieces, pack the rest by best-fit decreasing and return sorted sequence lengths."""
    sorted_lengths = sorted(lengths, reverse=True)
    loads = []
    large_lengths = [length for length in sorted_lengths if 3 * length > capacity]
    small_lengths = sorted_lengths[len(large_lengths) :]
    while large_lengths:
        loads.append(large_lengths.pop(0))
        if paired_length := next(
            (length for length in large_lengths if loads[-1] + length <= capacity), 0
        ):
            large_lengths.remove(paired_length)
            loads[-1] += paired_length
    for length in small_lengths:
        if best_fit_load := max(
            (load for load in loads if load + length <= capacity), default=0
        ):
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


def validate_and_compute_loads(placements: list[tuple[int, int, int]]) -> list[int]:
    """Return sorted sequence lengths from (sequence, offset, length), asserting no gaps or overlaps."""
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(histogram=st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_histogram_plan_matches_sequential_packing(histogram):
    placements = []
    ranks_by_length = defaultdict(list)
    for (
        length,
        first_rank,
        first_sequence_id,
        n_sequences,
        slots_per_sequence,
        offset,
    ) in plan_slots(histogram, 30):
        for slot in range(n_sequences * slots_per_sequence):
            placements.append(
                (
                    first_sequence_id + slot // slots_per_sequence,
                    offset + slot % slots_per_sequence * length,
                    length,
                )
            )
            ranks_by_length[length].append(first_rank + slot)
    assert all(
        sorted(ranks_by_length[length]) == list(range(n))
        for length, n in histogram.items()
    )
    assert validate_and_compute_loads(placements) == compute_reference_loads(
        list(Counter(histogram).elements()), 30
    )


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_splits_packs_and_assembles_edge_case_rows(spark, name):
    packed_df = pack_pieces(
        tokenize_and_split(
            create_documents_df(spark, make_edge_case_rows()),
            resolve_tokenizer_path(name),
            200,
        ),
        200,
    )
    rows = packed_df.collect()
    expected = compute_expected_pieces(make_edge_case_rows(), name, 200)
    assert Counter(row[:5] for row in rows) == Counter(expected)
    loads = validate_and_compute_loads(
        [(row.sequence_id, row.offset, row.length) for row in rows]
    )
    assert loads == compute_reference_loads([piece[3] for piece in expected], 200)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_packing_job_achieves_near_full_utilization(spark, data_dirs):
    packed_df = jobs.packed_sequences(spark, data_dirs["medium"])
    rows = jobs.read(spark, data_dirs["medium"]).select("doc_id", "text").collect()
    expected_pieces = compute_expected_pieces(rows, jobs.PACKING_TOKENIZER, 2048)
    actual = to_row_multiset(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    )
    assert actual == Counter(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces
    )
    loads = validate_and_compute_loads(
        list(to_row_multiset(packed_df, "sequence_id", "offset", "length").elements())
    )
    assert max(loads) == 2048 and len(loads) <= 1.005 * sum(loads) / 2048


def test_empty_input_returns_no_sequences_and_oversized_pieces_raise(spark):
    assert jobs.packing_layout(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="length"):
        pack_pieces(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 11 AS length"), capacity=10
        )
