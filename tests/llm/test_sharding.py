import heapq
import zlib
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from halfstar.llm.sharding import (
    assign_shards,
    assign_to_least_loaded,
    schedule_groups,
    write_shards,
)
from halfstar.sources.scratch import materialize
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import settings
from tests.test_skew import SKEW_JOIN_CONF


def greedy_shard_loads(sizes, n_shards):
    """Return shard loads after assigning each group, largest first, to the least-loaded shard."""
    heap = [(0, shard) for shard in range(n_shards)]
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))
    return {shard: load for load, shard in heap}


@given(st.dictionaries(st.integers(1, 500), st.integers(1, 60)), st.integers(1, 8))
def test_batch_assignment_matches_sequential_greedy_assignment(histogram, n_shards):
    heap = [(0, shard) for shard in range(n_shards)]
    loads = dict.fromkeys(range(n_shards), 0)
    for size, n_groups in sorted(histogram.items(), reverse=True):
        for shard, n_assigned in enumerate(
            assign_to_least_loaded(heap, size, n_groups)
        ):
            loads[shard] += n_assigned * size
    assert loads == greedy_shard_loads(Counter(histogram).elements(), n_shards)


def test_batch_assignment_scales_to_a_billion_groups():
    assert assign_to_least_loaded([(0, 1), (5, 2), (10**12, 0)], 10, 10**9) == [
        0,
        5 * 10**8,
        5 * 10**8,
    ]


def test_assign_shards_matches_greedy_schedule(spark):
    rows = make_edge_case_rows() + [(n, random_text(n % 9, n)) for n in range(600)]
    rows += [(1000 + n, "a third of all rows") for n in range(300)]
    result = assign_shards(with_clashing_columns(documents(spark, rows)), 5).collect()

    texts = [(text or "").encode() for _, text in rows]
    expected = [
        (row[0], len(text) + 8, zlib.crc32(text)) for row, text in zip(rows, texts)
    ]
    assert sort_rows(row[:3] for row in result) == sort_rows(expected)
    loads = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_checksum = defaultdict(set)
    for row in result:
        loads[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        shards_by_checksum[row.text_crc32].add(row.shard)
    assert loads == greedy_shard_loads(
        [n * (len(text) + 8) for text, n in Counter(texts).items()], 5
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_checksum.values())


def test_write_shards_writes_every_row_to_its_assigned_shard_and_slot(spark, tmp_path):
    rows = [(n % 30, random_text(n % 30, 1), f"host{n % 6}") for n in range(40)] + [
        (None, None, None)
    ]
    write_shards(documents(spark, rows), str(tmp_path / "out"), 3, together="source")
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert sort_rows(
        written_df.select("doc_id", "text", "source").collect()
    ) == sort_rows(rows)
    assigned_df = assign_shards(
        documents(spark, rows[::-1], partitions=2), 3, together="source"
    )
    assignments = [
        df.select("doc_id", "shard", "slot").collect()
        for df in (written_df, assigned_df)
    ]
    assert sort_rows(assignments[0]) == sort_rows(assignments[1])


def test_rows_with_duplicate_id_and_text_preserve_other_columns(spark, tmp_path):
    rows = [(1, "same", "en"), (1, "same", "de"), (1, "same", "de"), (None, None, "fr")]
    docs = with_clashing_columns(documents(spark, rows)).withColumnRenamed(
        "lang", "number"
    )
    write_shards(docs, str(tmp_path / "out"), 2)
    written_df = spark.read.parquet(str(tmp_path / "out"))
    sorted_results = (
        sort_rows(df.drop("shard", "slot").collect()) for df in (written_df, docs)
    )
    assert next(sorted_results) == next(sorted_results)
    assert sorted(written_df.select("shard", "slot").collect()) == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
    ]


def test_join_on_skewed_group_size_is_split_across_tasks(spark):
    size_expr = "if(id % 3 = 0, 9, 9 + id % 500) AS size"
    groups = materialize(
        spark.range(30_000, numPartitions=8).selectExpr("id AS group", size_expr)
    )
    with settings(spark, SKEW_JOIN_CONF | {"spark.sql.adaptive.enabled": "false"}):
        scheduled = (
            schedule_groups(groups, 4)
            .selectExpr("group", "spark_partition_id() AS task")
            .toPandas()
        )
    assert sorted(scheduled.group) == list(range(30_000))
    assert scheduled.task.value_counts().max() < 6000


def test_empty_table(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []
