"""Conversation trie tests. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftledger.llm import digests, spill_queue, time_forward, trie
from shiftledger.llm.spill_queue import SpillingQueue
from shiftledger.llm.trie import build_trie, with_texts
from shiftledger.operators import broadcast, skew
from tests.llm.corpus import sort_rows, stored, table
from tests.support import collect_sorted, session_settings

TURNS_SCHEMA = pa.schema(
    {"conv_id": "int64", "turn": "int32", "role": "string", "text": "string"}
)
COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_nodes",
    "n_leaves",
    "saved_chars",
)


def conversation_paths(rows) -> dict[int | None, tuple]:
    paths = defaultdict(tuple)
    for conv_id, _, *message in sort_rows(
        (c, n, role or "", text or "") for c, n, role, text in rows
    ):
        paths[conv_id] += (tuple(message),)
    return dict(paths)


def reference_trie(paths: dict) -> dict[tuple, tuple]:
    """Compute the expected ``COLUMNS`` values for every prefix by brute force."""
    conv_ids = defaultdict(list)
    children = defaultdict(list)
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            conv_ids[path[:depth]].append(conv_id)
    for prefix in filter(None, conv_ids):
        children[prefix[:-1]].append(prefix)

    def get_min_conv_id(prefix):
        return min((c for c in conv_ids[prefix] if c is not None), default=None)

    def build_row(prefix):
        subtree = [node for node in conv_ids if node[: len(prefix)] == prefix]
        return (
            get_min_conv_id(prefix),
            len(prefix),
            get_min_conv_id(prefix[:-1]) if prefix else None,
            len(conv_ids[prefix]),
            len(children[prefix]),
            len(subtree),
            sum(not children[node] for node in subtree),
            sum(
                (len(conv_ids[node]) - 1) * len(node[-1][1]) for node in subtree if node
            ),
        )

    return {prefix: build_row(prefix) for prefix in list(conv_ids)}


def assert_trie_matches(actual, paths):
    assert collect_sorted(actual.nodes, *COLUMNS) == sort_rows(
        reference_trie(paths).values()
    )
    terminal_nodes = actual.endings.join(actual.nodes.select("node", "depth"), "node")
    assert collect_sorted(terminal_nodes, "conv_id", "depth") == sort_rows(
        (c, len(p)) for c, p in paths.items()
    )


def test_small_trie_matches_hand_computed_nodes(spark):
    rows = [
        (1, 0, "user", "hi"),
        (1, 1, "bot", "yes"),
        (2, 7, "user", "hi"),
        (2, 9, "bot", "yes"),
    ]
    rows += [(3, 0, "user", "hi"), (3, 1, "bot", "no"), (4, 0, "bot", "hi")]
    actual = build_trie(
        table(spark, TURNS_SCHEMA, rows), table(spark, TURNS_SCHEMA, [(0,), (1,)])
    )

    assert collect_sorted(actual.nodes, *COLUMNS, "role") == [
        (0, 0, None, 5, 2, 5, 3, 7, None),
        (1, 1, 0, 3, 2, 3, 2, 7, "user"),
        (1, 2, 1, 2, 0, 1, 1, 3, "bot"),
        (3, 2, 1, 1, 0, 1, 1, 0, "bot"),
        (4, 1, 0, 1, 0, 1, 1, 0, "bot"),
    ]


def test_with_texts_adds_last_turn_text_to_each_node(spark, monkeypatch):
    rng = random.Random(5)
    choices = (
        [None, *range(12)],
        [None, 0, 1, 7],
        [None, "user", "bot"],
        [None, "", "hi", "社員"],
    )
    rows = [tuple(map(rng.choice, choices)) for _ in range(70)] + [
        (20, 0, "bot", "x" * 300_000)
    ]
    turns = table(spark, TURNS_SCHEMA, rows)
    nodes = build_trie(turns).nodes
    expected = sort_rows(
        (conv_id, depth, prefix[-1][1] if prefix else None)
        for prefix, (conv_id, depth, *_) in reference_trie(
            conversation_paths(rows)
        ).items()
    )

    result_df = with_texts(nodes, turns)
    assert result_df.columns == [*nodes.columns, "text"]
    assert collect_sorted(result_df, "conv_id", "depth", "text") == expected
    assert with_texts(nodes.limit(0), turns).isEmpty()

    monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", 1)
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 2)
    subset_df = with_texts(
        result_df.filter("depth = 2").withColumnRenamed("role", "digest"), turns
    )
    assert collect_sorted(subset_df, "conv_id", "depth", "text") == [
        row for row in expected if row[1] == 2
    ]


def test_trie_matches_brute_force_on_sample_data(spark, sample_dir):
    actual = build_trie(spark.read.parquet(f"{sample_dir}/conversations.parquet"))
    assert_trie_matches(
        actual,
        conversation_paths(stored(sample_dir, "conversations", *TURNS_SCHEMA.names)),
    )


def test_edge_case_turns_with_small_shards_spills_and_no_broadcast(spark, monkeypatch):
    for module, name, value in [
        (trie, "SHARD_BRANCHES", 4),
        (trie, "SHARD_LEVELS", 3),
        (trie, "TURNS_IN_ONE_TASK", 4),
        (time_forward, "MESSAGES_IN_MEMORY", 2),
        (time_forward, "ROOTS_PER_THINNING", 10),
        (broadcast, "MAX_BROADCAST_BYTES", 1),
        (skew, "ROWS_PER_SLICE", 5),
    ]:
        monkeypatch.setattr(module, name, value)
    rng = random.Random(1)
    messages = [("a", "bc"), ("ab", "c"), (None, "🙂"), ("", "🙂"), ("a", None)]
    rows = [
        (conv_id, rng.choice([turn * 1000] * 5 + [None, 0]), *rng.choice(messages))
        for conv_id in [None, *range(-5, 80)]
        for turn in range(rng.randrange(6))
    ]
    rows += [
        (conv_id, turn, "a", "bc") for conv_id in (100, 101) for turn in range(conv_id)
    ]
    rows += [(conv_id, 0, "a", "long " * 100_000) for conv_id in (102, 103)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_trie_matches(
            build_trie(table(spark, TURNS_SCHEMA, rows)), conversation_paths(rows)
        )


def test_empty_input_returns_no_nodes(spark):
    assert_trie_matches(build_trie(table(spark, TURNS_SCHEMA, [])), {})


@settings(max_examples=50, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.integers(1, 40), max_size=30), max_size=40), st.integers(1, 5)
)
def test_queue_pops_every_message_when_due(delays, capacity):
    queue = SpillingQueue(capacity)
    expected = defaultdict(list)
    for now, step_delays in enumerate([*delays, *[[]] * 41]):
        assert sorted(queue.pop_due(now)) == expected.pop(now, [])
        for delay in step_delays:
            queue.push((now + delay, now))
            expected[now + delay].append((now + delay, now))
    assert not expected


def test_queue_limits_open_spill_files(monkeypatch):
    files = []
    open_file = spill_queue.tempfile.TemporaryFile

    def open_tracked_file(**kwargs):
        files.append(open_file(**kwargs))
        return files[-1]

    monkeypatch.setattr(spill_queue.tempfile, "TemporaryFile", open_tracked_file)
    queue = SpillingQueue(10)
    entries = [(n * 7919 % 10_000,) for n in range(10_000)]
    for entry in entries:
        queue.push(entry)

    assert len(files) > 1000 and sum(not file.closed for file in files) < 40
    assert list(queue.pop_due(10_000)) == sorted(entries)
    assert all(file.closed for file in files)


def test_list_digests_hashes_in_sorted_order_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(digests, "IDS_PER_PIECE", 7)
    lists = {b"many": list(range(-50, 500, 3)), b"one": [1 << 60]}
    rows = [
        (key, member)
        for key, members in lists.items()
        for member in [None, *members[::-1]]
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        result_df = digests.list_digests(
            spark.createDataFrame(rows, "k binary, m long"), "k", "m"
        )
        assert dict(result_df.collect()) == {
            key: hashlib.sha256(",".join(map(str, members)).encode()).hexdigest()
            for key, members in lists.items()
        }
