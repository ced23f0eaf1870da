"""Copies of a text share a shard wherever one has room for them."""

from __future__ import annotations

from collections import Counter, defaultdict

from tablewright.llm.sharding import assign_shards


def test_groups_are_cut_only_where_no_shard_has_room(spark):
    # In bytes of a shard of 100 rows: one group of 2.5 shards, some of 0.15 to 0.9, many pairs, and single rows.
    copies = [250, 90, 60, 45, 30, 20, 15, *[2] * 60, *[1] * 170]
    texts = [f"{i:092d}" for i, n in enumerate(copies) for _ in range(n)]
    rows = assign_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 8).collect()
    assert len(rows) == len(texts) == 800
    homes = defaultdict(set)
    for row in rows:
        homes[texts[row.doc_id]].add(row.shard)
    assert Counter(map(len, homes.values())) == {1: len(copies) - 1, 3: 1}
    assert Counter(row.shard for row in rows) == dict.fromkeys(range(8), 100)
