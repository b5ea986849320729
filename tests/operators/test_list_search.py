import numpy as np
import pyarrow as pa
import pytest
from tabulyst.support.batches import explode_lists, group_to_lists


def test_group_to_lists_preserves_null_keys_and_row_order():
    table = pa.table({"key": [2, None, 2, None], "value": ["d", "c", None, "a"]})
    grouped = group_to_lists(table, "key")
    assert grouped.to_pydict() == {"key": [2, None], "value": [["d", None], ["c", "a"]]}
    assert explode_lists(grouped, "key") == table.take([0, 2, 1, 3])
    assert explode_lists(group_to_lists(table[:0], "key"), "key") == table[:0]
