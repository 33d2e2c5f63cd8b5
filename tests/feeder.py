"""Test harness for running a streaming job one batch at a time."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import make_dataframe, inject_crash
from tickloom.schemas import TABLES
from tickloom.sources.landing import END_OF_INPUT, LandingZone


class StreamingJobHarness:
    """Writes batches to a job's landing zones and resumes the job from its checkpoint to process them."""

    def __init__(self, job, *table_names, file_format="parquet"):
        self.job = job
        self.landings = {
            name: LandingZone(
                job.spark, f"{job.output}/in/{name}", TABLES[name], file_format
            )
            for name in table_names
        }

    def send(self, *batches):
        for (name, landing), rows in zip(self.landings.items(), batches):
            landing.put(make_dataframe(self.job.spark, name, rows))
        self.job.catch_up(*(landing.stream() for landing in self.landings.values()))

    def send_but_stop_at(self, table, method, *batches):
        with inject_crash(table, method), pytest.raises(StreamingQueryException):
            self.send(*batches)
        self.send()

    def tell_time(self, epoch_micros=END_OF_INPUT):
        for landing in self.landings.values():
            landing.put(landing.heartbeat(epoch_micros))
        self.send()
