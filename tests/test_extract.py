import hmac

import pytest
from pyspark.sql import functions as F

from caseloom.operators.extract import pseudonymize_id
from caseloom.queries.exchange import deidentified_extract
from tests.support import assert_same_rows, run_sql

# Dummy secret for tests only.
SECRET = b"only for the tests"
EXPECTED_EXTRACT_SQL = """
    WITH filled AS (
        SELECT *, coalesce(age, trunc(median(age) OVER (PARTITION BY file_date))) AS years
        FROM diagnoses WHERE patient_id NOTNULL
    ), eligible AS (
        SELECT patient_id,
            CASE WHEN years > 70 THEN '70+' WHEN years > 60 THEN '61-70'
                WHEN years > 50 THEN '51-60' WHEN years > 40 THEN '41-50'
                WHEN years >= 30 THEN '30-40' ELSE 'minors' END AS ages,
            CASE WHEN gender IN ('M', 'F') THEN gender END AS sex,
            diagnosis_code, listed.diagnosis_description,
            date_trunc('week', diagnosis_date)::DATE AS week
        FROM filled JOIN diagnosis_codes AS listed USING (diagnosis_code)
        WHERE diagnosis_date NOTNULL
    )
    FROM eligible
    QUALIFY count(DISTINCT patient_id) OVER (PARTITION BY ages, sex, diagnosis_code, week) >= 5
"""


def hmac_patient_id(secret, patient_id):
    return hmac.new(secret, patient_id.encode(), "sha256").hexdigest()


@pytest.mark.parametrize("secret", [SECRET, SECRET * 9])
def test_pseudonymize_id_matches_hmac_sha256(spark, secret):
    assert spark.range(1).select(pseudonymize_id(F.lit(" Pé1"), secret)).first()[
        0
    ] == hmac_patient_id(secret, " Pé1")


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_extract_contains_only_k_anonymous_records(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = [
        (hmac_patient_id(SECRET, row[0]), *row[1:])
        for row in run_sql(EXPECTED_EXTRACT_SQL, data_dir).fetchall()
    ]
    assert_same_rows(
        deidentified_extract(spark, data_dir, secret=SECRET).collect(), expected
    )
