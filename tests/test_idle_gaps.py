"""Courier idle gaps on a hand-built warehouse with the awkward cases spelled out."""

import datetime as dt

from parcelstar.plans import reports

STATES = [(1, 1, "Iniciado"), (2, 2, "Asignado"), (3, 3, "Recogido"), (4, 4, "Entregado"),
          (5, 5, "Terminado completo")]


def _ts(day, hour, minute=0):
    return dt.datetime(2025, 3, day, hour, minute)


def test_idle_gaps_by_courier_and_day(spark):
    # (service, courier_key, state_key, time); courier 1 works three services on 3 March, the
    # second assigned before the first completed; service 14 is assigned the next day.
    events = [
        (11, 1, 2, _ts(3, 8)), (11, 1, 5, _ts(3, 9)),
        (12, 1, 2, _ts(3, 8, 30)), (12, 1, 5, _ts(3, 10)),
        (13, 1, 2, _ts(3, 12)), (13, 1, 5, _ts(3, 23, 30)),
        (13, 1, 5, _ts(3, 23, 50)),            # a second completion: the first one counts
        (14, 1, 2, _ts(4, 7)), (14, 1, 5, None),
        (15, -1, 2, _ts(3, 9)),                # unassigned courier: ignored
        (16, 2, 2, _ts(3, 9)), (16, 2, 5, _ts(3, 9, 45)),
        (17, 2, 1, _ts(3, 10)),                # never assigned: ignored
        (18, 2, 2, _ts(3, 11)), (18, 2, 2, None),
        # Courier 3: a long job from 8 to 12 covers a short one; the next one starts at 13.
        (21, 3, 2, _ts(3, 8)), (21, 3, 5, _ts(3, 12)),
        (22, 3, 2, _ts(3, 8, 30)), (22, 3, 5, _ts(3, 9)),
        (23, 3, 2, _ts(3, 10)), (23, 3, 5, _ts(3, 11)), (24, 3, 2, _ts(3, 13)),
    ]
    fact = spark.createDataFrame(
        [(i + 1, s, c, k, t) for i, (s, c, k, t) in enumerate(events)],
        "state_change_key long, service_id long, courier_key long, state_key long, "
        "state_ts timestamp_ntz")
    w = {"fact_state_change": fact,
         "dim_state": spark.createDataFrame(STATES, "state_key long, state_order int, "
                                                    "state_name string"),
         "dim_courier": spark.createDataFrame([(1, 700), (2, 701), (3, 702)],
                                              "courier_key long, courier_id long")}
    got = {(r["courier_id"], r["full_date"]): r for r in reports.courier_idle_gaps(w).collect()}
    assert set(got) == {(c, dt.date(2025, 3, 3)) for c in (700, 701, 702)}
    c3 = got[(702, dt.date(2025, 3, 3))]
    assert (c3["idle_gaps"], c3["overlapping_assignments"], c3["total_idle_hours"]) == (1, 2, 1.0)
    c1 = got[(700, dt.date(2025, 3, 3))]
    # 11 -> 12: assigned 08:30 before 11 completed at 09:00 (overlap); 12 -> 13: 10:00 to 12:00.
    assert (c1["idle_gaps"], c1["overlapping_assignments"]) == (1, 1)
    assert c1["total_idle_hours"] == c1["max_idle_hours"] == c1["avg_idle_hours"] == 2.0
    c2 = got[(701, dt.date(2025, 3, 3))]
    assert (c2["idle_gaps"], c2["overlapping_assignments"]) == (1, 0)
    assert abs(c2["total_idle_hours"] - 1.25) < 1e-12
