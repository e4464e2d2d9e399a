"""Episodes, rebooked appointments and restated revenue against direct computation."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from wardflow.plans.care import care_episodes, rebook_double_bookings
from wardflow.plans.merge import latest_states, revenue_as_reported


def test_an_episode_ends_after_a_longer_gap(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    visits = spark.createDataFrame([(1, day(0)), (1, day(0)), (1, day(61)), (2, day(5))], "patient_id long, visit_date date")
    records = spark.createDataFrame([(1, day(30), Decimal(5)), (1, day(61), None), (1, day(70), Decimal(-3)), (1, day(101), Decimal(2))],
                                    "patient_id long, record_date date, prescription_cost decimal(10,2)")
    got = sorted(tuple(r) for r in care_episodes(visits, records).collect())
    assert got == [(1, 1, day(0), day(30), 2, 1, 5, None), (1, 2, day(61), day(70), 1, 2, 0, 31), (1, 3, day(101), day(101), 0, 1, 2, 31),
                   (2, 1, day(5), day(5), 1, 0, 0, None)]
    assert care_episodes(visits.limit(0), records.limit(0)).isEmpty()


def rebooked(rows):
    """One appointment after the other, each looking for the next free slot."""
    slot = lambda t: t.replace(minute=t.minute // 15 * 15, second=0)
    used = sorted((doctor, slot(t), a) for a, doctor, t in rows if 8 <= t.hour < 18)
    taken, out, movers = set(), {}, []
    for d, s, a in used:
        if (d, s) in taken:
            movers.append((d, s, a))
        else:
            taken.add((d, s))
            out[a] = d, s, s
    for d, s, a in movers:
        new = s
        while (d, new) in taken:
            new += dt.timedelta(minutes=15)
            if new.hour >= 18:
                new = (new + dt.timedelta(days=1)).replace(hour=8, minute=0)
        taken.add((d, new))
        out[a] = d, s, new
    return {(a, *v) for a, v in out.items()}


def test_each_moved_appointment_takes_the_next_free_slot(spark):
    rng, rows = random.Random(4), []
    for doctor, n, days in ((1, 300, 5), (2, 60, 3), (3, 40, 400), (4, 1, 1)):
        rows += [(len(rows) + i, doctor, dt.datetime(1969, 12, 30, 7) + dt.timedelta(days=rng.randrange(days), minutes=rng.randrange(720)))
                 for i in range(n)]
    rows += [(10_000 + i, 5, dt.datetime(2024, 1, 1, 9)) for i in range(5000)]  # more than one range of numbers
    rows += [(20_000 + i, 5, dt.datetime(2024, 3, 1 + i % 9, 9, i % 60)) for i in range(200)]
    table = spark.createDataFrame(rows, "appointment_id long, doctor_id long, appointment_date timestamp_ntz")
    got = rebook_double_bookings(table).collect()
    slots = {(r["doctor_id"], r["new_slot"]) for r in got}
    assert len(slots) == len(got)
    few = {tuple(r) for r in got if r["doctor_id"] < 5}
    assert few == rebooked([r for r in rows if r[1] < 5])
    assert {tuple(r) for r in got if r["doctor_id"] == 5} == rebooked([r for r in rows if r[1] == 5])


def test_revenue_is_what_was_known_at_each_month_end(spark):
    rng, lines = random.Random(8), []
    for n in range(400):
        received = dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.choice([5, 40, 75, 190]) + rng.randrange(3))
        lines.append((rng.randrange(90), 1, None, None, None, "cash", Decimal(rng.randrange(1, 900)), dt.datetime(2023, rng.randrange(10, 13), 5),
                      rng.choice(["completed", "pending", "unknown"]), "", received, n))
    schema = ("payment_id long, patient_id long, appointment_id long, record_id long, department_id long, method string, amount decimal(10,2), "
              "payment_date timestamp_ntz, payment_status string, transaction_id string, received_at timestamp_ntz, line_no long")
    table = spark.createDataFrame(lines + lines[:50], schema)
    want = {}
    for month in range(1, 8):
        state, sums = {}, defaultdict(lambda: [0, 0, 0])
        for line in sorted(lines, key=lambda r: r[-2:]):
            if line[-2].month <= month and line[8] != "unknown":
                state[line[0]] = line
        for line in state.values():
            of_month = sums[f"{line[7]:%Y-%m}"]
            of_month[0] += 1
            of_month[1] += line[6]
            of_month[2] += line[6] if line[8] == "completed" else 0
        want |= {(paid, f"2024-{month:02}"): tuple(v) for paid, v in sums.items()}
    got = {(r[0], r[1]): tuple(r)[2:] for r in revenue_as_reported(table).collect()}
    assert got == want
    assert sum(v[0] for k, v in got.items() if k[1] == "2024-07") == latest_states(None, table).count()
