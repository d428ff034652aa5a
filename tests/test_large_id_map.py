"""Tests for ID encoding when the ID map has too many keys to broadcast."""

import pytest

from lapsewise.operators.ids import encode_ids
from lapsewise.operators.joins import BROADCAST_BYTES_SETTING
from lapsewise.sources.literals import create_small_dataframe
from lapsewise.sources.scratch import materialize
from tests.comparing import assert_rows_equal
from tests.settings import LARGE_SCALE_SETTINGS, session_settings

IDS = [
    *((f"{i:044}", i) for i in range(30)),
    ("a", 30),
    ("A", 31),
    ("", 32),
    (None, 33),
    ("a", 34),
]


@pytest.mark.parametrize("keep_unmapped", [False, True])
@pytest.mark.parametrize(
    ("limit", "copies", "join"),
    [
        (-1, 1, "ShuffledHashJoin"),
        (-1, 50, "ShuffledHashJoin"),
        (2000, 1, "BroadcastHashJoin"),
    ],
)
def test_encode_ids_uses_hash_join_without_raw_string_keys(
    spark, capsys, keep_unmapped, limit, copies, join
):
    rows = list(
        enumerate([*[IDS[7][0]] * copies, "a", "A", "a ", "", None, "stranger"])
    )
    facts = materialize(create_small_dataframe(spark, rows, "row_no int, msno string"))
    id_map = materialize(
        create_small_dataframe(spark, IDS, "msno string, new_id bigint")
    )

    def get_expected_ids(key):
        return [
            new_id for map_key, new_id in IDS if key is not None and map_key == key
        ] or [None] * keep_unmapped

    with session_settings(
        spark, LARGE_SCALE_SETTINGS | {BROADCAST_BYTES_SETTING: str(limit)}
    ):
        encoded = encode_ids(facts, id_map, keep_unmapped)
        encoded.explain()
        assert encoded.columns == ["row_no", "new_id"]
        assert_rows_equal(
            encoded,
            [
                (row_no, new_id)
                for row_no, key in rows
                for new_id in get_expected_ids(key)
            ],
        )
    (join_node,) = (
        line for line in capsys.readouterr().out.splitlines() if "Join" in line
    )
    assert join in join_node and "msno" not in join_node
