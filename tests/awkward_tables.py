"""Small test tables filled with edge-case values.

All data is synthetic, and many of the strings are intentionally malformed.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

FIRST_DAY = date(2023, 12, 4)
DAYS = [FIRST_DAY + timedelta(n) for n in range(92) if n != 9 and not 40 <= n < 49]
AGELESS_DAY, ANONYMOUS_DAY = DAYS[5], DAYS[-1]

CODES = {
    "A10": "Asthma",
    "B20": "Migraine",
    "B21": "Migraine",
    "C30": 'Eczema, "dry" form',
    "D40": "Fièvre",
    "E50": "Gout",
    "F60": "Flu",
    "G70": "Never Diagnosed",
    "😀1": "Ｗide \\ name",
    "�2": " padded ",
}
EDGE_CASE_STRINGS = [
    None,
    None,
    "",
    " ",
    "NULL",
    "a\nb",
    "c\r\nd\r",
    "\t",
    "#x",
    "\\",
    '"',
    "😀",
    "�",
]
EDGE_CASE_DESCRIPTIONS = [
    "asthma",
    " Asthma ",
    "Astma",
    "Fièvre",
    "FIÈVRE",
    "padded",
    "Gout " + "x" * 9000,
]
EDGE_CASE_IDS = [None, None, "", " ", "p1", " P1", "007", "7", "ß"]
EDGE_CASE_GENDERS = [None, "", "m", "M ", "Female", " male", "U", "ｆ"]
EDGE_CASE_AGES = [
    None,
    None,
    None,
    -1,
    0,
    29,
    30,
    59,
    60,
    70,
    71,
    120,
    121,
    1984,
    2**31 - 1,
    -(2**31),
]
EDGE_CASE_DATES = [
    None,
    None,
    date(1970, 1, 1),
    date(1, 1, 1),
    date(1582, 10, 10),
    date(9999, 12, 20),
]
RAW_AGE_STRINGS = [
    *(
        None,
        "",
        " ",
        "41.7",
        "-0.5",
        " +041 ",
        "41.",
        ".5",
        "4 1",
        "1e2",
        "NaN",
        "４２",
        "41\n",
    ),
    *(
        "\t41",
        "2147483647.9",
        "2147483648",
        "-2147483648",
        "0" * 30 + "7",
        "9" * 40,
        "120.9",
    ),
    "0x1",
]
RAW_DATE_STRINGS = [
    *(
        None,
        "",
        "2024-02-30",
        "2023-02-29",
        " 2024-02-29 ",
        "2024-2-9",
        "2024-02",
        "20240229",
    ),
    *(
        "2024-02-29 10:00",
        "2024-02-29\n",
        "0000-01-01",
        "9999-12-31",
        "+2024-02-29",
        "today",
    ),
]

STRING_TYPE = pa.string()
RECORD_FIELDS = [
    ("patient_id", STRING_TYPE),
    ("age", pa.int32()),
    ("gender", STRING_TYPE),
    ("diagnosis_code", STRING_TYPE),
    ("diagnosis_description", STRING_TYPE),
    ("diagnosis_date", pa.date32()),
]
FILE_DATE_FIELD = ("file_date", pa.date32())
RESENT_AT_FIELD = ("resent_at", pa.timestamp("us"))


def write_table(data_dir: Path, name: str, fields: list[tuple], rows: list) -> None:
    schema = pa.schema(fields)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, data_dir / f"{name}.parquet")


def write_edge_case_tables(data_dir: Path, rows: int = 3000, seed: int = 1) -> str:
    """Write the test tables to ``data_dir``, with a third of the records skewed to one placeholder ID."""
    rng = random.Random(seed)

    def maybe_edge_case(edge_cases: list, default):
        return rng.choice(edge_cases) if rng.random() < 0.12 else default

    def generate_diagnosis(file_date: date) -> tuple:
        patient_num = rng.randrange(1, 400)
        code = rng.choice(
            [c for c in CODES if c != "G70"][
                patient_num % 3 :: 3 if patient_num % 5 else 1
            ]
        )
        patient_id = maybe_edge_case(
            EDGE_CASE_IDS, "P0" if rng.random() < 0.38 else f"P{patient_num}"
        )
        delay_days = rng.choice([0] * 12 + [-1, 1, 3, 4, 7, 8, 14, 30, 31])
        return (
            None if file_date == ANONYMOUS_DAY else patient_id,
            (
                None
                if file_date == AGELESS_DAY
                else maybe_edge_case(EDGE_CASE_AGES, 10 + patient_num % 80)
            ),
            maybe_edge_case(
                EDGE_CASE_GENDERS, "F" if code == "E50" else "MF"[patient_num % 2]
            ),
            maybe_edge_case([*EDGE_CASE_STRINGS, "a10", " A10", "Z99"], code),
            maybe_edge_case(
                EDGE_CASE_STRINGS + EDGE_CASE_DESCRIPTIONS + list(CODES.values()),
                CODES[code],
            ),
            maybe_edge_case(EDGE_CASE_DATES, file_date - timedelta(delay_days)),
            file_date,
        )

    diagnoses = [generate_diagnosis(rng.choice(DAYS)) for _ in range(rows)]
    for row in diagnoses[: rows // 20]:
        later_date = min(row[-1] + timedelta(rng.choice([1, 25])), DAYS[-2])
        diagnoses += [row] * rng.choice([1, 2, 3]) + [(*row[:-1], later_date)] * (
            later_date in DAYS[6:]
        )
    diagnoses += [("P9", 65, "F", "F60", "Flu", DAYS[60], DAYS[60])] * (rows // 5)
    rng.shuffle(diagnoses)

    resent_rows = []
    for file_date, hour in [
        (DAYS[3], 9),
        (DAYS[3], 8),
        (DAYS[20], 1),
        (FIRST_DAY + timedelta(9), 2),
    ]:
        retained_rows = [
            row for row in diagnoses if row[-1] == file_date and rng.random() < 0.8
        ]
        new_rows = [generate_diagnosis(file_date) for _ in range(rows // 500)]
        resent_rows += [
            (*row, datetime(2024, 4, 1, hour, 0, 0, 1))
            for row in retained_rows + new_rows
        ]

    intake_rows = [
        (
            patient_id,
            maybe_edge_case(RAW_AGE_STRINGS, None if age is None else str(age)),
            *string_values,
            (
                "pending"
                if file_date == DAYS[6]
                else maybe_edge_case(
                    RAW_DATE_STRINGS, diagnosis_date and diagnosis_date.isoformat()
                )
            ),
            rng.choice(EDGE_CASE_STRINGS),
            file_date,
        )
        for patient_id, age, *string_values, diagnosis_date, file_date in diagnoses
    ]

    raw_fields = [(name, STRING_TYPE) for name, _ in RECORD_FIELDS]
    write_table(data_dir, "diagnoses", [*RECORD_FIELDS, FILE_DATE_FIELD], diagnoses)
    write_table(
        data_dir,
        "intake_rows",
        [*raw_fields, ("note", STRING_TYPE), FILE_DATE_FIELD],
        intake_rows,
    )
    write_table(
        data_dir,
        "resent_rows",
        [*RECORD_FIELDS, FILE_DATE_FIELD, RESENT_AT_FIELD],
        resent_rows,
    )
    write_table(data_dir, "diagnosis_codes", RECORD_FIELDS[3:5], list(CODES.items()))
    return str(data_dir)
