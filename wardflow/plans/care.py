"""Care over time: episodes of visits and treatments, and appointments that got in each other's way."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from wardflow.operators.numbering import BUCKETS


def care_episodes(visits: DataFrame, records: DataFrame, longest_gap: int = 30) -> DataFrame:
    """Episodes of each patient's care, and the days since the one before.

    Events at most ``longest_gap`` days apart belong to one episode. ``visits``
    has patient_id and visit_date; ``records`` has patient_id, record_date and
    prescription_cost, of which missing and negative ones count 0. Events are
    summed up by day first, so a patient never has more rows than days.
    """
    zero = F.lit(0).cast("bigint")
    cost = F.greatest(F.coalesce("prescription_cost", F.lit(0)), F.lit(0)).cast("decimal(20,2)")
    seen = visits.select("patient_id", F.to_date("visit_date").alias("day"), F.lit(1).cast("bigint").alias("visits"),
                         zero.alias("treatments"), F.lit(0).cast("decimal(20,2)").alias("cost"))
    treated = records.select("patient_id", F.to_date("record_date").alias("day"), zero.alias("visits"),
                             F.lit(1).cast("bigint").alias("treatments"), cost.alias("cost"))
    sums = [F.sum("visits").alias("visits"), F.sum("treatments").alias("treatments"), F.sum("cost").alias("cost")]
    days = seen.unionByName(treated).where("day IS NOT NULL").groupBy("patient_id", "day").agg(*sums)
    order = Window.partitionBy("patient_id").orderBy("day")
    since = F.date_diff("day", F.lag("day").over(order))
    marked = days.withColumn("since", since).withColumn(
        "episode_no", F.sum(F.when(F.col("since") <= longest_gap, 0).otherwise(1)).over(order).cast("int"))
    return marked.groupBy("patient_id", "episode_no").agg(
        F.min("day").alias("start_date"), F.max("day").alias("end_date"), *sums[:2],
        F.sum("cost").cast("decimal(20,2)").alias("treatment_cost"), F.min_by("since", "day").alias("days_since_previous"))


def rebook_double_bookings(appointments: DataFrame, opens: int = 8, closes: int = 18, minutes: int = 15) -> DataFrame:
    """Old and new slot of each appointment in opening hours, with one appointment of a doctor in a slot.

    The smallest appointment_id of a slot stays. The others, by old slot and
    id, each take the doctor's next slot that was free and that none before
    them took, on a later day if need be.

    Free slots are numbered in order of time. An appointment that moves takes
    the number after that of the one moved before it, or the first after its own
    slot if that is later: a running maximum over the doctor's slots. The slot
    with that number lies as many places further on as booked slots precede it.
    """
    per_day = (closes - opens) * 60 // minutes
    since_opening = (F.hour("appointment_date") - opens) * 60 + F.minute("appointment_date")
    place = F.floor(since_opening / minutes).cast("bigint")
    booked = (appointments.where(place.between(0, per_day - 1))
              .select("appointment_id", "doctor_id", (F.unix_date(F.to_date("appointment_date")) * per_day + place).alias("slot")))

    # Booked slots of a doctor: no more rows than the calendar has slots, however many appointments there are.
    order = Window.partitionBy("doctor_id").orderBy("slot")
    slots = booked.groupBy("doctor_id", "slot").agg((F.count(F.lit(1)) - 1).alias("movers")).select(
        "*", F.row_number().over(order).cast("bigint").alias("nth"),
        (F.sum("movers").over(order) - F.col("movers")).alias("moved_before"))
    slots = slots.withColumn("free", F.col("slot") - F.col("nth"))  # the number of the last free slot before this one
    slots = slots.withColumn("lead", F.max(F.when(F.col("movers") > 0, F.col("free") - F.col("moved_before"))).over(order))

    turn = F.row_number().over(Window.partitionBy("doctor_id", "slot").orderBy("appointment_id")) - 1
    turns = booked.withColumn("turn", turn)
    moving = turns.where("turn > 0").join(slots, ["doctor_id", "slot"]).select(
        "doctor_id", "appointment_id", "slot", (F.col("moved_before") + F.col("turn") + F.col("lead")).alias("number"))

    # Numbers are looked up in ranges of BUCKETS, each of which starts with the last booked slot before it.
    bucket = lambda number: F.floor(number / BUCKETS)
    last = F.max(F.col("moved_before") + F.col("movers") + F.col("lead")).over(Window.partitionBy("doctor_id"))
    until = F.greatest(F.coalesce(F.lead("free").over(order), last), F.col("free")) + 1
    marks = slots.select("doctor_id", "nth", (F.col("free") + 1).alias("number"), F.coalesce(until, F.col("free") + 1).alias("until")).select(
        "doctor_id", "nth", "number", F.explode(F.sequence(bucket(F.col("number")), bucket(F.col("until")))).alias("bucket"))
    both = moving.withColumn("bucket", bucket(F.col("number"))).unionByName(marks, allowMissingColumns=True)
    before = Window.partitionBy("doctor_id", "bucket").orderBy("number", F.asc_nulls_first("appointment_id"))
    moved = both.withColumn("booked_before", F.max("nth").over(before.rowsBetween(Window.unboundedPreceding, 0))).where("slot IS NOT NULL")

    def start(slot):
        day = F.date_from_unix_date(F.floor(slot / per_day).cast("int")).cast("timestamp_ntz")
        return day + F.make_dt_interval(mins=(F.pmod(slot, F.lit(per_day)) * minutes + opens * 60).cast("int"))

    rows = turns.where("turn = 0").select("appointment_id", "doctor_id", "slot", F.col("slot").alias("new")).unionByName(
        moved.select("appointment_id", "doctor_id", "slot", (F.col("number") + F.col("booked_before")).alias("new")))
    return rows.select("appointment_id", "doctor_id", start(F.col("slot")).alias("old_slot"), start(F.col("new")).alias("new_slot"))
