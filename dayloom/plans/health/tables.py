"""Schema definitions for the nine health tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from dayloom.operators.constraints import (
    Field,
    TableSpec,
    decimal_field,
    text,
    unsigned_field,
)
from dayloom.sinks.table import by_subject_and_month

DAY_KEY = (Field("subject_id", "bigint"), Field("date", "date"))
HOUR_KEY = (*DAY_KEY, Field("hour", "int"))

_PREFIX = "health_"


def _table(
    group: str, key_fields: tuple[Field, ...], *value_fields: Field
) -> TableSpec:
    return TableSpec(
        _PREFIX + group, key_fields, value_fields, by_subject_and_month("date")
    )


def table_group(spec: TableSpec) -> str:
    """Return the group name that identifies a health table in the metric catalogue."""
    return spec.name.removeprefix(_PREFIX)


WALKING = _table(
    "walking_metrics",
    DAY_KEY,
    decimal_field("walking_steadiness_pct", 5, 2),
    decimal_field("walking_asymm_pct", 5, 2),
    decimal_field("walking_ds_pct", 5, 2),
    decimal_field("walking_step_len_cm", 5, 2),
    decimal_field("walking_speed_kmhr", 5, 2),
    decimal_field("walking_avg_hr", 5, 2),
)
FITNESS = _table(
    "fitness_metrics",
    DAY_KEY,
    decimal_field("avg_resting_hr", 5, 2),
    decimal_field("vo2max_mlmin_kg", 5, 2),
    decimal_field("avg_1min_hr_recovery", 5, 2),
    decimal_field("avg_hr_variability", 5, 2),
    decimal_field("avg_oxg_saturation", 5, 2),
    decimal_field("avg_respiratory_pm", 5, 2),
)
RUNNING = _table(
    "running_metrics",
    DAY_KEY,
    decimal_field("avg_run_gct_ms", 5, 2),
    decimal_field("avg_run_pwr_w", 5, 2),
    decimal_field("run_stride_len_m", 4, 2),
    decimal_field("run_vert_osc_cm", 4, 2),
    decimal_field("avg_run_spd_kmh", 4, 2),
)
DAILY_ACTIVITY = _table(
    "daily_activity",
    DAY_KEY,
    decimal_field("mindful_duration", 5, 2),
    unsigned_field("mindful_count", 8),
    decimal_field("basal_energy_kcal", 6, 2),
    decimal_field("active_energy_burned", 6, 2),
    unsigned_field("apple_stand_hours", 8),
    unsigned_field("flight_climbed", 16),
    unsigned_field("apple_exercise_time", 16),
)
SLEEP = _table(
    "sleep",
    DAY_KEY,
    text("source_name", 50),
    Field("bed_time", "timestamp"),
    Field("awake_time", "timestamp"),
    decimal_field("time_in_bed", 4, 2),
    decimal_field("total_sleep", 4, 2),
    decimal_field("awake", 4, 2),
    decimal_field("asleep_core", 4, 2),
    decimal_field("asleep_deep", 4, 2),
    decimal_field("asleep_rem", 4, 2),
    decimal_field("asleep_unspecified", 4, 2),
)
STEPS = _table("steps", HOUR_KEY, unsigned_field("step_count", 16))
LOW_HR_EVENT = _table("low_hr_event", HOUR_KEY, unsigned_field("low_hr_event", 8))
HEART_RATE = _table("heart_rate", HOUR_KEY, decimal_field("avg_hr", 5, 2))
BLOOD_GLUCOSE = _table(
    "blood_glucose", HOUR_KEY, decimal_field("avg_blood_glucose_mmol", 5, 2)
)

MEAN_TABLES = (WALKING, FITNESS, RUNNING)
HOURLY_TABLES = (STEPS, LOW_HR_EVENT, HEART_RATE, BLOOD_GLUCOSE)
FIXED_TABLES = (DAILY_ACTIVITY, SLEEP, *HOURLY_TABLES)
HEALTH_TABLES = (*MEAN_TABLES, *FIXED_TABLES)

MEAN_FIELDS = {field.name: field for spec in MEAN_TABLES for field in spec.values}


def mean_fields(columns: Sequence[str]) -> list[Field]:
    """Return the fields for ``columns``, with declared fields first.

    Undeclared columns default to ``decimal(9,2)`` to accommodate large means.
    """
    declared = [field for name, field in MEAN_FIELDS.items() if name in columns]
    return declared + [
        decimal_field(name, 9, 2) for name in sorted(set(columns) - MEAN_FIELDS.keys())
    ]


def mean_tables(columns_by_group: Mapping[str, Sequence[str]]) -> list[TableSpec]:
    """Build the daily mean table specs from the catalogue's columns for each table group.

    Standard tables with no catalogue entry keep their default schema.
    """
    specs = {table_group(spec): spec for spec in MEAN_TABLES}
    for group, columns in columns_by_group.items():
        if group in map(table_group, FIXED_TABLES):
            raise ValueError(f"the table group {group} cannot take daily means")
        if not all(map(str.isidentifier, (group, *columns))):
            raise ValueError(
                f"the table group {group!r} or one of its columns has no plain name"
            )
        specs[group] = _table(group, DAY_KEY, *mean_fields(columns))
    return list(specs.values())
