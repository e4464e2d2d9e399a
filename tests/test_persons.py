"""Registrations of made-up patients, some of them registered twice."""

import uuid
from decimal import Decimal

from wardflow.plans.persons import TABLE, store_persons
from wardflow.schema import ddl
from wardflow.session import checkpoint_dir
from wardflow.sources.store import TableStore


def test_spellings_of_one_person_meet(spark):
    def row(n, first, last, age=40, height="170.5", country="Oman", city=None):
        return n, first, last, "female", age, height and Decimal(height), None, country, city, None, None

    same = [row(1, "Mariam", "Sörensen"), row(2, "Sörensen", "Mariam", 41), row(3, "MARIAM", "SÖRENSEN", city="Sur"), row(4, "Mariam", "Srensen", 42)]
    others = [row(5, "Mariam", "Sörensen", 50), row(6, "Mariam", "Sörensen", height="171"), row(7, "Mariam", "Sörensen", country=None),
              row(8, "Mirjam", "Sorensen"), row(9, None, "Li", None, None), row(10, "", "Li", 3), row(11, "A", "B"), row(12, None, None, None, None, None)]
    store = TableStore(spark, f"{checkpoint_dir(spark)}/persons-{uuid.uuid4().hex}")
    table = spark.createDataFrame(same + others + same[:1], ddl("patients"))
    got = [(r["patient_id"], r["person_id"]) for r in store_persons(store, table).collect()]
    assert len(got) == 13 and len({p for n, p in got if n <= 4}) == 1 and len({p for _, p in got}) == 9 and None not in dict(got).values()
    persons = {r["person_id"]: r for r in store.rows(TABLE).collect()}
    assert set(persons) == {p for _, p in got} and persons[dict(got)[1]]["city"] == "Sur"
    assert store_persons(store, table.limit(0)).isEmpty() and store.rows(TABLE).isEmpty()
