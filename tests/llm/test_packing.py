import struct
import zlib
from collections import Counter, defaultdict
from itertools import chain

from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.packing import pack_documents, build_packed_sequences, plan_slots
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.llm.test_tokens import get_reference_token_ids
from tests.support import settings as session_settings


def best_fit_decreasing(lengths, capacity):
    """Pack pieces one at a time, longest first, and return the piece lengths in each sequence."""
    sequences = []
    for length in sorted(lengths, reverse=True):
        if candidates := [
            sequence for sequence in sequences if sum(sequence) + length <= capacity
        ]:
            max(candidates, key=sum).append(length)
        else:
            sequences.append([length])
    return sequences


def get_sequence_layouts(placements):
    """Return piece lengths per sequence from ``(sequence, offset, length)``, asserting no gaps."""
    sequences = defaultdict(list)
    for sequence, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence])
        sequences[sequence].append(length)
    return list(sequences.values())


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_slot_plan_matches_best_fit_decreasing(histogram):
    placements = []
    for slots in plan_slots(histogram, 30):
        for n in range(slots.end_rank - slots.first_rank):
            sequence, position = divmod(n, slots.per_sequence)
            offset = slots.offset + position * slots.length
            placements.append((slots.first_sequence + sequence, offset, slots.length))
    assert get_sequence_layouts(placements) == best_fit_decreasing(
        Counter(histogram).elements(), 30
    )


def test_slot_plan_size_is_bounded_for_large_corpus():
    assert len(plan_slots({n: 10**12 // n + n for n in range(1, 2049)}, 2048)) < 20_000


def test_pieces_match_reference_tokens_and_best_fit_packing(spark):
    rows = make_edge_case_rows() + [(n, random_text(n * 7, n)) for n in range(150)]
    rows += [(200, "a " * 2047), (201, "a " * 2048)] + [
        (300 + n, "same") for n in range(100)
    ]
    result = pack_documents(with_clashing_columns(documents(spark, rows))).collect()

    expected = []
    for (doc_id, _), ids in zip(
        rows, get_reference_token_ids(text for _, text in rows)
    ):
        for piece, start in enumerate(range(0, len(ids) + 1, 2048)):
            piece_ids = [*ids[start : start + 2048], 0][:2048]
            checksum = zlib.crc32(struct.pack(f"<{len(piece_ids)}I", *piece_ids))
            expected.append((doc_id, piece, start, len(piece_ids), checksum))
    assert sort_rows(row[:5] for row in result) == sort_rows(expected)
    placements = [(row.sequence_id, row.offset, row.length) for row in result]
    assert get_sequence_layouts(placements) == best_fit_decreasing(
        [row.length for row in result], 2048
    )


def test_packed_sequences_round_trip_all_documents(spark):
    rows = [(n, random_text(n % 8, n)) for n in range(40)]
    ids_by_doc = {}
    for row in build_packed_sequences(
        documents(spark, rows), capacity=32, end_id=7
    ).collect():
        assert len(row.ids) <= 32
        for doc_id, start, stop in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], None]
        ):
            ids_by_doc[doc_id] = row.ids[start:stop]
    assert ids_by_doc == {
        n: [*ids, 7]
        for n, ids in enumerate(get_reference_token_ids(text for _, text in rows))
    }


def test_packed_sequences_preserve_all_tokens_of_edge_case_rows(spark):
    sequences = build_packed_sequences(
        with_clashing_columns(documents(spark, make_edge_case_rows()))
    ).collect()
    expected = [
        [*ids, 0]
        for ids in get_reference_token_ids(text for _, text in make_edge_case_rows())
    ]
    assert Counter(chain(*(row.ids for row in sequences))) == Counter(chain(*expected))


def test_slot_plan_is_broadcast_when_auto_broadcast_is_disabled(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = (
            pack_documents(documents(spark, [(1, "a")]))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert any(
        "BroadcastHashJoin" in line and "first_rank" in line
        for line in plan.splitlines()
    )


def test_empty_table(spark):
    assert pack_documents(documents(spark, [])).collect() == []
    assert build_packed_sequences(documents(spark, [])).collect() == []
