"""Staging a date again replaces what the first run stored."""

import datetime as dt
import uuid

from oracle import data_dir
from starloom.config import shared_dir
from starloom.jobs import music as jobs
from starloom.plans import music_loads as loads
from starloom.sources.sinks import read_current_partitions
from starloom.sources.tables import read_raw


def test_a_date_staged_twice_is_stored_once(spark):
    out = f"{shared_dir(spark)}/staged-{uuid.uuid4().hex}"
    schemas = [df.schema for df in loads.stage_log_period(read_raw(spark, data_dir("odd"), "listen_log"), dt.date(2026, 3, 10))]
    read = lambda part, schema: read_current_partitions(spark, f"{out}{part}", "run_date", schema).count()
    tables = lambda: [read(part, schema) for part, schema in zip(("", "_quarantine"), schemas)]
    jobs.stage_log_period(spark, data_dir("odd"), out=out)
    first = tables()
    jobs.stage_log_period(spark, data_dir("odd"), out=out)
    assert first[0] > 0 and tables() == first
