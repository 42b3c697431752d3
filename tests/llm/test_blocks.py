import pytest

from courtline.llm.tasks import Blocks
from tests.llm.corpus import skewed_rows, make_df, to_sorted_tuples

BLOCK_BYTES = 20_000


@pytest.mark.parametrize("compress", [False, True])
def test_block_assignment_is_balanced_and_stable_with_duplicate_rows(spark, compress):
    blocks = Blocks(make_df(spark, skewed_rows()), BLOCK_BYTES, compress=compress)

    def read_blocks():
        return blocks.visit(
            lambda block: zip(block["doc_id"].to_pylist(), block["text"].to_pylist()),
            "doc_id long, text string",
        )

    rows = read_blocks().collect()
    assert to_sorted_tuples(row[1:] for row in rows) == to_sorted_tuples(skewed_rows())
    assert to_sorted_tuples(read_blocks().collect()) == to_sorted_tuples(rows)
    for block_id in range(blocks.count):
        assert (
            sum(len(row.text or "") for row in rows if row.block == block_id)
            < 2 * BLOCK_BYTES
        )
