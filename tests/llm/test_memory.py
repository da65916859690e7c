import pyarrow as pa
import pytest

from playmart.llm.memory import use_small_batches


@pytest.mark.parametrize(("chosen", "is_small"), [(None, True), ("32m", False)])
def test_uses_small_arrow_batches_unless_size_is_configured(large, chosen, is_small):
    if chosen:
        large.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", chosen)
    use_small_batches(large)
    texts = large.range(2000, numPartitions=1).selectExpr(
        "lpad(string(id), 10000, 'x') AS text"
    )
    sizes = texts.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n bigint",
    )
    assert (max(row.n for row in sizes.collect()) < 8 << 20) == is_small
