"""Reference definitions of the reports, written as plain DuckDB SQL in the ``sql`` folders next to their code.

The queries serve as documentation and test oracles. They are not designed to scale and share no code with the
Spark jobs. ``$name`` in a query is a placeholder for one of the SQL fragments below.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_SENSORS = (
    "sensor_2, sensor_3, sensor_4, sensor_7, sensor_8, sensor_9, sensor_11, sensor_12, sensor_13, "
    "sensor_14, sensor_15, sensor_17, sensor_20, sensor_21"
)
_FEATURES = f"op_setting_1, op_setting_2, {_SENSORS}"
_MAGNITUDE = f"list_avg([abs(x) FOR x IN [{_FEATURES}] IF NOT isnan(x)])"
_ESTIMATE = f"(round_even(125 * exp(-{_MAGNITUDE}) * 10, 0) / 10)"

_SQL_FRAGMENTS = {
    "sensors": _SENSORS,
    "features": _FEATURES,
    "features_nan_as_null": ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in _FEATURES.split(", ")
    ),
    "complete": f"(len([x FOR x IN [{_FEATURES}] IF isfinite(x)]) = 16)",
    "magnitude": _MAGNITUDE,
    "estimate": _ESTIMATE,
    "band": (
        "CASE WHEN predicted_rul < 30 THEN 'maintenance' WHEN predicted_rul < 60 THEN 'inspection' "
        "WHEN predicted_rul >= 60 THEN 'healthy' END"
    ),
    "penalty": "(CASE WHEN d < 0 THEN exp(-d / 13) ELSE exp(d / 10) END - 1)",
    # Telemetry with each row's engine lifetime, capped RUL and predicted RUL.
    "histories": (
        "(SELECT *, if(max_cycle - cycle > 125, 125, max_cycle - cycle) AS rul, "
        f"{_ESTIMATE} AS predicted_rul FROM telemetry "
        "LEFT JOIN (SELECT unit, max(cycle) AS max_cycle FROM telemetry GROUP BY unit) USING (unit))"
    ),
    # Service readings deduplicated by reading_id, with their UTC date and predicted RUL.
    "readings": (
        f"(SELECT *, make_timestamp(epoch_us(measured_at))::DATE AS day, {_ESTIMATE} AS predicted_rul "
        "FROM service_readings QUALIFY row_number() OVER (PARTITION BY reading_id) = 1)"
    ),
    # Train/test assignment of each labelled engine.
    "split": (
        "(SELECT unit_number, row_number() OVER (ORDER BY md5('42:' || unit_number), unit_number) "
        "<= ceil(count(*) OVER () / 4) AS held_out, count(*) AS n_rows "
        "FROM labelled_telemetry WHERE unit_number IS NOT NULL GROUP BY unit_number)"
    ),
}


def get_sql_definitions() -> dict[str, str]:
    """Return the reference SQL for each report that has it, keyed by report name."""
    sql_paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {
        path.stem: Template(path.read_text(encoding="utf-8")).substitute(_SQL_FRAGMENTS)
        for path in sql_paths
    }
