"""wardflow: hospital operations data on Spark.

Loads raw hospital batches (patients, doctors, departments, appointments,
visits, treatment records, payments and their link tables) into clean,
constraint-checked tables, then computes revenue, staffing, treatment and
data-quality reports from them, all as Spark DataFrame plans.

Layout:
    functions/  column expressions (text, numbers, dates, phones, hashing)
    operators/  generic DataFrame -> DataFrame operators (line ranking,
                numbering, repairs, profiling, statistics, calendars)
    sources/    raw-batch readers, CSV import/export, stored tables
    plans/      the hospital loaders, reports, dashboard and analyses
    streaming/  continuous ingestion and running counts
    jobs.py     one function per job taking (spark, folder)
"""

__version__ = "0.1.0"
