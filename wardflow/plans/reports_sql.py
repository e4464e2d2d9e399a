"""Reference SQL (DuckDB dialect) for the reports in ``reports``.

They restate each report from the raw batch tables, including the loader
rules the report depends on: which lines are accepted, never which parent a
repair picked (no report here depends on that choice). Tests run them with
the raw tables registered as views under their own names and compare.
"""

# Accepted patients: gender lower-cased and m/f mapped, row rules, first line per id.
ACCEPTED_PATIENTS = r"""
accepted_patients AS (
  SELECT * EXCLUDE (gender), CASE lower(gender) WHEN 'm' THEN 'male' WHEN 'f' THEN 'female'
         ELSE lower(gender) END AS gender
  FROM (SELECT DISTINCT * FROM patients)
  WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND age IS NOT NULL AND visits_count IS NOT NULL
    AND coalesce(length(first_name) <= 50, true) AND coalesce(length(last_name) <= 50, true)
    AND coalesce(length(country) <= 50, true) AND coalesce(length(city) <= 50, true)
    AND age BETWEEN 0 AND 120 AND coalesce(height_cm > 0, true) AND coalesce(weight_kg > 0, true)
    AND visits_count >= 0
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY line_no) = 1
)"""

# Accepted doctors: first line per id.
ACCEPTED_DOCTORS = r"""
accepted_doctors AS (
  SELECT * FROM (SELECT DISTINCT * FROM doctors)
  QUALIFY row_number() OVER (PARTITION BY doctor_id ORDER BY line_no) = 1
)"""

# Accepted diseases: complete lines, first per id, per exact name, per lower-cased name.
ACCEPTED_DISEASES = r"""
d1 AS (SELECT * FROM (SELECT DISTINCT * FROM chronic_diseases)
       WHERE disease_id IS NOT NULL AND disease_name IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY disease_id ORDER BY line_no) = 1),
d2 AS (SELECT * FROM d1 QUALIFY row_number() OVER (PARTITION BY disease_name ORDER BY line_no) = 1),
d3 AS (SELECT * FROM d2 QUALIFY row_number() OVER (PARTITION BY lower(disease_name) ORDER BY line_no) = 1),
accepted_diseases AS (SELECT disease_id, disease_name FROM d3 WHERE length(disease_name) <= 100)"""

DISEASE_LINKS = r"""
disease_links AS (
  SELECT DISTINCT l.patient_id, l.disease_id, d.disease_name
  FROM patient_chronic_diseases l
  JOIN accepted_diseases d USING (disease_id)
  WHERE l.patient_id IN (SELECT patient_id FROM accepted_patients)
)"""

# Kept visit lines: complete, first line per visit id.
VISIT_LINES = r"""
visit_lines AS (
  SELECT * FROM (SELECT DISTINCT * FROM visits)
  WHERE visit_id IS NOT NULL AND patient_id IS NOT NULL AND visit_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY line_no) = 1
)"""

# Accepted payment lines: normalised, valid, first per payment id, first per transaction id.
PAYMENT_LINES = r"""
p_norm AS (
  SELECT * EXCLUDE (method, payment_status, transaction_id, payment_date),
         lower(regexp_replace(method, '^\s+|\s+$', '', 'g')) AS method,
         lower(regexp_replace(payment_status, '^\s+|\s+$', '', 'g')) AS payment_status,
         nullif(transaction_id, '') AS transaction_id,
         date_trunc('second', payment_date) AS payment_date
  FROM (SELECT DISTINCT * FROM payments)
),
p_kept AS (
  SELECT * FROM p_norm
  WHERE patient_id IS NOT NULL AND amount IS NOT NULL AND payment_date IS NOT NULL
    AND method IN ('cash', 'credit_card', 'debit_card', 'insurance', 'online')
    AND payment_status IN ('pending', 'completed', 'failed', 'refunded') AND amount >= 0
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY line_no) = 1
),
payment_lines AS (
  SELECT * FROM p_kept
  QUALIFY transaction_id IS NULL
       OR row_number() OVER (PARTITION BY transaction_id ORDER BY line_no) = 1
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


PAYMENT_SUMMARY_SQL = _with(PAYMENT_LINES) + """
SELECT count(*)::BIGINT AS total_payments, sum(amount)::DECIMAL(20,2) AS total_revenue,
       sum(amount)::DOUBLE / nullif(count(*), 0) AS avg_payment,
       min(payment_date) AS first_payment, max(payment_date) AS last_payment
FROM payment_lines"""

MONTHLY_REVENUE_SQL = _with(PAYMENT_LINES) + """
SELECT year(payment_date)::INT AS year, month(payment_date)::INT AS month,
       sum(amount)::DECIMAL(20,2) AS monthly_revenue, count(*)::BIGINT AS payment_count
FROM payment_lines GROUP BY 1, 2 ORDER BY 1, 2"""

PAYMENT_METHODS_SQL = _with(PAYMENT_LINES) + """
SELECT method, count(*)::BIGINT AS count, sum(amount)::DECIMAL(20,2) AS total_amount,
       sum(amount)::DOUBLE / count(*) AS avg_amount
FROM payment_lines GROUP BY method ORDER BY count DESC, method"""

DISEASE_COUNTS_SQL = _with(ACCEPTED_PATIENTS, ACCEPTED_DISEASES, DISEASE_LINKS) + """
SELECT disease_name, count(DISTINCT patient_id)::BIGINT AS patient_count
FROM disease_links GROUP BY disease_name ORDER BY patient_count DESC, disease_name"""

MULTI_DISEASE_PATIENTS_SQL = _with(ACCEPTED_PATIENTS, ACCEPTED_DISEASES, DISEASE_LINKS) + """
SELECT patient_id, count(DISTINCT disease_id)::BIGINT AS chronic_diseases_count
FROM disease_links GROUP BY patient_id HAVING count(DISTINCT disease_id) > 1
ORDER BY chronic_diseases_count DESC, patient_id"""

TOP_DOCTORS_BY_VISITS_SQL = _with(ACCEPTED_DOCTORS, VISIT_LINES) + """
SELECT v.doctor_id, d.first_name || ' ' || d.last_name AS doctor_name, d.specialization,
       count(*)::BIGINT AS total_visits, d.rating_avg, d.salary
FROM visit_lines v JOIN accepted_doctors d USING (doctor_id)
GROUP BY v.doctor_id, d.first_name, d.last_name, d.specialization, d.rating_avg, d.salary
ORDER BY total_visits DESC, v.doctor_id LIMIT 10"""

FREQUENT_PATIENTS_SQL = _with(ACCEPTED_PATIENTS, VISIT_LINES) + """
SELECT v.patient_id, p.first_name || ' ' || p.last_name AS patient_name, p.age, p.gender,
       count(*)::BIGINT AS total_visits
FROM visit_lines v JOIN accepted_patients p USING (patient_id)
GROUP BY v.patient_id, p.first_name, p.last_name, p.age, p.gender
HAVING count(*) > 1
ORDER BY total_visits DESC, v.patient_id LIMIT 10"""

DOCTORS_PER_DEPARTMENT_SQL = """
WITH deps AS (SELECT * FROM departments QUALIFY row_number() OVER (PARTITION BY department_id ORDER BY line_no) = 1),
pairs AS (SELECT DISTINCT doctor_id, department_id FROM doctor_department
          WHERE doctor_id IS NOT NULL AND department_id IS NOT NULL)
SELECT d.department_name, count(*)::BIGINT AS doctor_count
FROM pairs JOIN deps d USING (department_id)
GROUP BY d.department_name ORDER BY doctor_count DESC, d.department_name"""

NEW_PATIENTS_BY_MONTH_SQL = _with(ACCEPTED_PATIENTS) + """
SELECT year(admission_date)::INT AS year, month(admission_date)::INT AS month, count(*)::BIGINT AS new_patients
FROM accepted_patients GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""

REPORTS_SQL = {
    "payment_summary": PAYMENT_SUMMARY_SQL,
    "monthly_revenue": MONTHLY_REVENUE_SQL,
    "payment_methods": PAYMENT_METHODS_SQL,
    "disease_counts": DISEASE_COUNTS_SQL,
    "multi_disease_patients": MULTI_DISEASE_PATIENTS_SQL,
    "top_doctors_by_visits": TOP_DOCTORS_BY_VISITS_SQL,
    "frequent_patients": FREQUENT_PATIENTS_SQL,
    "doctors_per_department": DOCTORS_PER_DEPARTMENT_SQL,
    "new_patients_by_month": NEW_PATIENTS_BY_MONTH_SQL,
}
