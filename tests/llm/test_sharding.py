import random
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import col, octet_length

from gustline.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import documents, preserves_other_columns, make_edge_case_rows


def shard_documents(docs, n_shards: int):
    return assign_shards(docs, n_shards, octet_length("text"), col("text"))


def group_by_shard(rows: list) -> dict[int, list]:
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


def test_balances_shard_bytes_despite_skewed_key(spark):
    rng = random.Random(0)
    rows = [
        (n, "the same" * 5 if n % 3 == 0 else f"{n // 6}" + "x" * (n // 6 % 70))
        for n in range(9000)
    ]
    rng.shuffle(rows)
    assigned_rows = shard_documents(documents(spark, rows), 7).collect()
    sizes = [
        sum(len(row.text) for row in shard_rows)
        for shard_rows in group_by_shard(assigned_rows).values()
    ]
    assert len(assigned_rows) == len(rows) and len(sizes) == 7
    assert all(abs(size / (sum(sizes) / 7) - 1) <= 0.005 for size in sizes)

    shards_by_text = defaultdict(set)
    for row in assigned_rows:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "the same" * 5
    ]


def test_edge_case_rows_are_assigned_slots_and_written_in_slot_order(spark, tmp_path):
    assigned_df = shard_documents(documents(spark, make_edge_case_rows()), 40)
    assigned_rows = assigned_df.collect()
    assert len(assigned_rows) == len(make_edge_case_rows()) and preserves_other_columns(
        assigned_rows
    )
    assert set(group_by_shard(assigned_rows)) <= set(range(40))

    write_shards(assigned_df, str(tmp_path / "shards"))
    for shard, shard_rows in group_by_shard(assigned_rows).items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(len(shard_rows)))


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(documents(spark, []), 4).collect() == []
