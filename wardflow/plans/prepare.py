"""Tables for analysis: found in a database, edited and exported, whatever happens to one of them."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from wardflow.functions.hashing import draw
from wardflow.operators.numbering import dense_index
from wardflow.operators.repair import fill_from_parent
from wardflow.sources.csv_io import write_csv

DISEASES = ("asthma", "diabetes", "hypertension", "arthritis", "epilepsy", "migraine", "psoriasis", "osteoporosis",
            "glaucoma", "gout", "anaemia", "hepatitis b", "heart failure", "kidney disease", "multiple sclerosis")


def sample_links(patients: DataFrame, count: int = 10_000, diseases: tuple[str, ...] = DISEASES, seed: int = 42) -> DataFrame:
    """``count`` rows of a patient_id of ``patients`` and a disease_name, drawn with repetition."""
    ids = patients.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
    pool, size = dense_index(ids, ["patient_id"], "place"), ids.select(F.count(F.lit(1))).scalar()
    names = F.array(*map(F.lit, diseases))
    drawn = patients.sparkSession.range(count).select(
        F.pmod(draw(seed, "links:patient", "id"), size).alias("place"),
        F.get(names, F.pmod(draw(seed, "links:disease", "id"), F.lit(len(diseases))).cast("int")).alias("disease_name"))
    return drawn.join(pool, "place").select("patient_id", "disease_name")


def analysis_edits(table: Callable[[str], DataFrame], key: str = "line_no") -> dict[str, Callable[[], DataFrame] | None]:
    """What the analysis changes: new disease links, none of the old ones, and a department for every payment.

    ``table`` gives a table by name and ``key`` names the column that tells payments apart.
    """
    return {
        "chronic_diseases": lambda: sample_links(table("patients")),
        "patient_chronic_diseases": None,
        "payments": lambda: fill_from_parent(table("payments"), "department_id", table("departments"), tag="prepare:department_id", row_keys=(key,)),
    }


def export_database(spark: SparkSession, database: str, folder: str,
                    edits: Mapping[str, Callable[[], DataFrame] | None]) -> DataFrame:
    """Export every table that the catalog lists for ``database`` as a CSV folder with a header.

    ``edits`` replaces tables by name; None removes one. Each table is read once,
    counted on its way to the file. One that can't be read is reported and stops
    nothing. Returns table_name, status (exported, removed or failed), and rows,
    columns and null_cells of the exported table.
    """
    report = []
    for name in sorted(t.name for t in spark.catalog.listTables(database)):
        if name in edits and edits[name] is None:
            report.append((name, "removed", None, None, None))
            continue
        try:
            rows = edits[name]() if name in edits else spark.table(f"{database}.{name}")
            empty = [F.col(f"`{c}`").isNull().cast("long") for c in rows.columns]
            seen = Observation()
            cells = F.coalesce(F.sum(sum(empty[1:], empty[0])), F.lit(0))
            write_csv(rows.observe(seen, F.count(F.lit(1)).alias("rows"), cells.alias("null_cells")), f"{folder.rstrip('/')}/{name}")
            report.append((name, "exported", seen.get["rows"], len(rows.columns), seen.get["null_cells"]))
        except (PySparkException, Py4JJavaError):  # a read that fails in a task comes as the latter
            report.append((name, "failed", None, None, None))
    return spark.createDataFrame(report, "table_name string, status string, rows long, columns int, null_cells long")
