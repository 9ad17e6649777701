"""DuckDB SQL building blocks for the census reference queries.

The reference queries state in plain SQL what the census jobs return; the
tests run them in DuckDB over the same Parquet tables (registered as views
under their table names) and compare the rows with the Spark results.
"""

from __future__ import annotations

from tessera.functions.text import CSV_MISSING_MARKERS, MISSING_MARKERS

# Surrounding Unicode white space in RE2 syntax: \s is ASCII there, so the
# separator categories, vertical tab and NEXT LINE are listed explicitly.
DUCK_TRIM = r"'^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$'"


def sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def duck_trim(col: str) -> str:
    return f"regexp_replace({col}, {DUCK_TRIM}, '', 'g')"


def duck_clean(col: str, markers=MISSING_MARKERS) -> str:
    t = duck_trim(col)
    return f"(CASE WHEN {t} IN ({sql_list(markers)}) THEN NULL ELSE {t} END)"


def duck_csv_null(col: str) -> str:
    return f"(CASE WHEN {col} IN ({sql_list(CSV_MISSING_MARKERS)}) THEN NULL ELSE {col} END)"


def duck_t_p(t: str, dof: str) -> str:
    """Two-sided Student t p-value by Simpson's rule on the t density:
    20,000 steps of 0.002 from |t|, with log-gamma normalisation."""
    dens = (f"exp(lgamma(({dof} + 1) / 2) - lgamma({dof} / 2) - 0.5 * ln({dof} * pi())"
            f" - ({dof} + 1) / 2 * ln(1 + x * x / {dof}))")
    return (f"(SELECT CASE WHEN {t} IS NULL OR {dof} IS NULL OR isnan({t}) THEN NULL "
            f"ELSE least(1.0, 2 * 0.002 / 3 * sum(w * {dens})) END "
            f"FROM (SELECT abs({t}) + i * 0.002 AS x, "
            f"CASE WHEN i = 0 OR i = 20000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END AS w "
            f"FROM range(0, 20001) r(i)))")


TEXT_COLUMNS = ("workclass", "education", "marital_status", "occupation", "relationship",
                "race", "sex", "native_country")

_TEXT_CLEAN = ",\n    ".join(f"{duck_clean(c)} AS {c}" for c in TEXT_COLUMNS)

# persons under the text rule; income keeps its dots.
CLEAN_PERSONS_SQL = f"""
SELECT row_id, age, fnlwgt, education_num, capital_gain, capital_loss, hours_per_week,
    {_TEXT_CLEAN},
    {duck_clean('income')} AS income
FROM persons
"""

# The strict load: dots stripped from income and the 0/1 target.
STRICT_CTE = f"""
strict_clean AS ({CLEAN_PERSONS_SQL}),
strict AS (
  SELECT row_id, age, workclass, fnlwgt, education, education_num, marital_status,
         occupation, relationship, race, sex, capital_gain, capital_loss, hours_per_week,
         native_country, rtrim(income, '.') AS income,
         CASE rtrim(income, '.') WHEN '<=50K' THEN 0 WHEN '>50K' THEN 1 END AS income_target
  FROM strict_clean)
"""

# The lenient load: rows without a country dropped, Unknown work class and
# occupation, income_bin for the exact '>50K' label.
LENIENT_CTE = f"""
lenient_clean AS ({CLEAN_PERSONS_SQL}),
lenient AS (
  SELECT row_id, age, coalesce(workclass, 'Unknown') AS workclass, fnlwgt, education,
         education_num, marital_status, coalesce(occupation, 'Unknown') AS occupation,
         relationship, race, sex, capital_gain, capital_loss, hours_per_week,
         native_country, income,
         CASE WHEN income = '>50K' THEN 1 ELSE 0 END AS income_bin
  FROM lenient_clean WHERE native_country IS NOT NULL)
"""
