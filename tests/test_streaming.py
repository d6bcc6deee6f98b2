"""Streaming ingest: many micro-batches, a stop and restart, and a replayed file."""

import os

from mietwerk.plans import api_ingest, catalog
from mietwerk.sources import tables
from mietwerk.streaming import ingest_stream as st


def _key(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stream_equals_batch_across_batches_and_restarts(spark, small, scratch):
    caps = tables.api_captures(spark, small)
    src = os.path.join(scratch, "incoming")
    # Split the table into four files by capture id, so lists and their details
    # arrive in different batches and late captures arrive after newer ones.
    for part in range(4):
        (caps.where((caps.capture_id % 4) == part).coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(scratch, f"part{part}")))
    os.makedirs(src)
    parts = [os.path.join(scratch, f"part{p}") for p in range(4)]

    def deliver(p, name):
        f = [x for x in os.listdir(p) if x.endswith(".parquet")][0]
        os.link(os.path.join(p, f), os.path.join(src, name))

    state = st.CaptureStreamState(spark, os.path.join(scratch, "state"), tables.rentals(spark, small),
                                  tables.gazetteer(spark, small))
    ckpt = os.path.join(scratch, "ckpt")
    deliver(parts[2], "a.parquet")
    deliver(parts[0], "b.parquet")
    st.run_capture_stream(spark, src, state, ckpt, max_files=1)
    # Restart from the checkpoint with more files, one of them a second copy.
    deliver(parts[3], "c.parquet")
    deliver(parts[1], "d.parquet")
    deliver(parts[0], "e.parquet")
    st.run_capture_stream(spark, src, state, ckpt, max_files=1)

    run = catalog.api_run(spark, small)
    assert _key(st.stored_rows(state)) == _key(api_ingest.ingest_all_api_sources(run))
    assert _key(st.frontier_rows(state)) == _key(run.frontier())
    assert _key(st.outcome_counts(state)) == _key(api_ingest.ingest_outcomes(run))
    stored = st.stored_rows(state)
    assert stored.count() == stored.select("site", "url").distinct().count()
