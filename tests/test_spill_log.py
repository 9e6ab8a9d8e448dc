"""Spill figures come from the event log, whatever else the session has logged."""

import json

from fleetlens.plans import timing


class _Conf(dict):
    def get(self, key, default=None):
        return dict.get(self, key, default)


class _Session:
    """The session with an event log of its own, which Spark itself can't switch on later."""

    def __init__(self, spark, folder):
        self.conf = _Conf({"spark.eventLog.enabled": "true", "spark.eventLog.dir": str(folder)})
        self.read, self.sparkContext = spark.read, spark.sparkContext


def test_spill_is_summed_for_one_job_group(spark, tmp_path):
    app = spark.sparkContext.applicationId
    # Events made up for the test; the stream event has two fields that differ in case only.
    events = [
        {"Event": "SparkListenerJobStart", "Stage IDs": [1, 2], "Properties": {"spark.jobGroup.id": "a"}},
        {"Event": "SparkListenerJobStart", "Stage IDs": [3], "Properties": {"spark.jobGroup.id": "b"}},
        {"Event": "QueryProgress SparkListener", "timestamp": 1, "Timestamp": 2},
        *[
            {"Event": "SparkListenerTaskEnd", "Stage ID": s, "Task Metrics": {"Memory Bytes Spilled": s, "Disk Bytes Spilled": 10}}
            for s in (1, 2, 3)
        ],
    ]
    rolling = tmp_path / f"eventlog_v2_{app}"
    rolling.mkdir()
    (rolling / f"events_1_{app}").write_text("\n".join(map(json.dumps, events)))
    assert timing._spill_bytes(_Session(spark, tmp_path), "a") == 23
    assert timing._spill_bytes(_Session(spark, tmp_path / "none"), "a") is None
