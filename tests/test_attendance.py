import datetime as dt

from caresight.plans.attendance import (ATTENDANCE_HISTORY_SQL, attendance_history,
                                        attendance_rows, reload_attendance)
from caresight.sources import sinks
from caresight.sources.tables import appointments
from oracle import assert_same


def test_matches_sql_statement(spark, data_root):
    assert_same(attendance_history(spark, data_root), data_root, ATTENDANCE_HISTORY_SQL)


def _appt(i, patient, at, state, reason=None):
    return (i, patient, dt.datetime.fromisoformat(at), state, reason,
            dt.datetime.fromisoformat(at) - dt.timedelta(days=3), dt.datetime(2024, 6, 1))


_SCHEMA = ("appointment_id long, patient_id long, appointment_at timestamp_ntz, state string, "
           "cancel_reason string, assigned_at timestamp_ntz, extracted_at timestamp_ntz")


def test_previous_flags_and_running_counts(spark):
    rows = [_appt(1, 7, "2024-01-02 08:00:00", "Asistida"),
            _appt(2, 7, "2024-01-05 10:00:00", "Inasistida"),
            _appt(3, 7, "2024-01-05 16:00:00", "Asistida")]
    out = attendance_rows(spark.createDataFrame(rows, _SCHEMA)).orderBy("appointment_id").collect()
    assert [r.prev_attended for r in out] == [1, 1, 0]
    assert [r.cum_attended for r in out] == [1, 2, 2]
    assert [r.n_appointments for r in out] == [1, 2, 3]
    assert [r.time_band for r in out] == ["A", "B", "C"]


def test_time_band_bounds(spark):
    times = ["05:59:00", "08:59:30", "09:00:00", "15:00:00", "20:00:00"]
    rows = [_appt(i, i, f"2024-01-02 {t}", "Asistida") for i, t in enumerate(times)]
    out = attendance_rows(spark.createDataFrame(rows, _SCHEMA)).orderBy("appointment_id").collect()
    assert [r.time_band for r in out] == ["B", "A", "B", "C", "-1"]


def test_user_cancellation(spark):
    rows = [_appt(1, 1, "2024-01-02 10:00:00", "Cancelada", "Por Solicitud del Usuario"),
            _appt(2, 1, "2024-01-03 10:00:00", "Cancelada", "Otro"),
            _appt(3, 1, "2024-01-04 10:00:00", "Cancelada", None),
            _appt(4, 1, "2024-01-05 10:00:00", "Asistida")]
    out = attendance_rows(spark.createDataFrame(rows, _SCHEMA)).orderBy("appointment_id").collect()
    assert [r.status for r in out][:3] == ["Cancelada por usuario", "Cancelada por Clínicos",
                                           "Cancelada por Clínicos"]
    assert [r.prev_user_cancelled for r in out] == [0, 1, 0, 0]


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_reload_windows_equal_one_load(spark, data_root, tmp_path):
    appts = appointments(spark, data_root).cache()
    full = str(tmp_path / "full")
    reload_attendance(appts, full)
    expected = _sorted(sinks.read_current(spark, full))

    target = str(tmp_path / "windowed")
    early = appts.filter("appointment_at < timestamp_ntz'2023-06-01 00:00:00'")
    reload_attendance(early, target)
    reload_attendance(appts, target, dt.date(2023, 6, 16))
    reload_attendance(appts, target, dt.date(2023, 6, 16))
    reload_attendance(appts, target, dt.date(2024, 3, 1))
    got = _sorted(sinks.read_current(spark, target))
    assert got == expected


def test_new_patient_starts_at_one(spark, tmp_path):
    target = str(tmp_path / "t")
    first = [_appt(1, 1, "2024-01-02 10:00:00", "Asistida")]
    reload_attendance(spark.createDataFrame(first, _SCHEMA), target)
    both = first + [_appt(2, 2, "2024-02-20 10:00:00", "Asistida"),
                    _appt(3, 1, "2024-02-21 10:00:00", "Inasistida")]
    reload_attendance(spark.createDataFrame(both, _SCHEMA), target, dt.date(2024, 2, 25))
    out = {r.appointment_id: r for r in sinks.read_current(spark, target).collect()}
    assert out[2].n_appointments == 1
    assert out[3].n_appointments == 2 and out[3].cum_attended == 2
