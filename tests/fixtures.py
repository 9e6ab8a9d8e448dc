"""Small hand-built tables with edge cases: thresholds, nulls, orphans, odd ids and repeats.

All rows are made up for the tests.
"""

from datetime import datetime, timedelta

from fleetlens.sources.tables import TELEMETRY_SCHEMA, VEHICLES_SCHEMA

T0 = datetime(2025, 6, 1, 8, 0, 0)


def reading(msg_id, vehicle_id, speed, engine_temp, fuel_level, minutes=0, delay_s=2, **extra):
    event = T0 + timedelta(minutes=minutes)
    row = {
        "msg_id": msg_id,
        "vehicle_id": vehicle_id,
        "event_time": event,
        "received_at": event + timedelta(seconds=delay_s),
        "speed": speed,
        "engine_temp": engine_temp,
        "fuel_level": fuel_level,
        "lat": 40.1,
        "lon": -3.2,
        "distance": 1.5,
        "fuel_consumed": 0.2,
        "diag": None,
    }
    row.update(extra)
    return tuple(row[f] for f in TELEMETRY_SCHEMA.fieldNames())


# Registry: V4 sends nothing; V3's model carries stray case and spaces.
VEHICLES = [
    ("V1", "m1", "p1", 2020, "b", "Car", "Petrol", 2021, "c1", "South", 11),
    ("V2", "m2", "p1", 2021, "b", "SUV", "Diesel", 2021, "c1", "North", 12),
    ("V3", "m1", "p2", 2022, "b", "Truck", "Diesel", 2023, None, "East", 13),
    ("V4", "m3", "p2", 2019, "b", "Van", "Electric", 2019, "c2", "West", None),
]

# Readings: just past, exactly on, and below every threshold; nulls; an unknown and a null id;
# a lower-case id; a resend (same msg_id, later received_at) and an exact double-write.
READINGS = [
    reading(1, "V1", 91, 111, 19),
    reading(2, "V1", 90, 110, 20, minutes=5),
    reading(3, "V2", 60, 80, 19, minutes=10),
    reading(4, "V2", 80, 90, 10, minutes=15),
    reading(5, "V3", 40, 70, 50, minutes=20),
    reading(6, "V3", 39, None, None, minutes=25),
    reading(7, "V3", None, 80, 50, minutes=30),
    reading(8, "V9", 120, 120, 10, minutes=35),
    reading(9, None, 120, 120, 10, minutes=40),
    reading(10, "v1 ", 95, 100, 50, minutes=45),
    reading(1, "V1", 91, 111, 19, delay_s=600),
    reading(2, "V1", 90, 110, 20, minutes=5),
]


def frames(spark):
    return (
        spark.createDataFrame(READINGS, TELEMETRY_SCHEMA),
        spark.createDataFrame(VEHICLES, VEHICLES_SCHEMA),
    )
