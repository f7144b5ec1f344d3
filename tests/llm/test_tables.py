import pyarrow as pa

from talkcorpus.llm.tables import BATCH_BYTES, BATCH_SETTING, light_batches, pieces


def test_pieces_are_whole_and_of_even_size():
    batch = pa.RecordBatch.from_arrays([pa.array(["x" * 30] * 70 + [None, ""] + ["y" * 9000], pa.string())], ["text"])
    cut = list(pieces(batch, 0, 1000))
    assert pa.Table.from_batches(cut).to_pydict() == batch.to_pydict()
    cut = list(pieces(batch.slice(0, 70), 0, 1000))
    assert [p.num_rows for p in cut] == [35, 35]
    assert list(pieces(batch.slice(0, 0), 0, 1000)) == []


def test_a_session_keeps_its_own_batch_limit(spark):
    session = spark.newSession()
    light_batches(session.range(1))
    assert session.conf.get(BATCH_SETTING) == BATCH_BYTES
    session.conf.set(BATCH_SETTING, "1m")
    light_batches(session.range(1))
    assert session.conf.get(BATCH_SETTING) == "1m"
