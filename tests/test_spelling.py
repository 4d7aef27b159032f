"""Tests for spelling correction and record linkage. All misspelled names and IDs are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import product
from string import ascii_lowercase, ascii_uppercase

import pytest
from pyspark.sql import functions as F

from caseloom.operators.linkage import link_duplicate_patients
from caseloom.operators.spelling import (
    match_misspelled_descriptions,
    standardize_records,
)
from caseloom.queries import patients, quality
from caseloom.sources.tables import read_batches
from tests.support import (
    make_code_lookup_df,
    sort_rows,
    make_record,
    records,
    collect_sorted_rows,
    run_sql,
)


def edit_distance(source, target):
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        current_row = [i]
        for j, target_char in enumerate(target):
            substitution_cost = previous_row[j] + (source_char != target_char)
            current_row.append(
                min(substitution_cost, previous_row[j + 1] + 1, current_row[-1] + 1)
            )
        previous_row = current_row
    return previous_row[-1]


def reference_nearest_names(counts, names, max_distance=2):
    def normalize(text):
        return text.strip(" ").translate(
            str.maketrans(ascii_uppercase, ascii_lowercase)
        )

    for text, count in counts.items():
        if text is not None and text not in names:
            candidates = [
                name
                for name in names
                if abs(len(normalize(name)) - len(normalize(text))) <= max_distance
            ]
            scored = [
                (edit_distance(normalize(text), normalize(name)), name)
                for name in candidates
            ]
            distance, name = min(
                (pair for pair in scored if pair[0] <= max_distance),
                default=(None, None),
            )
            yield text, count, name, distance


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_finds_all_matches_within_max_edit_distance(spark, limit):
    rng = random.Random(limit)
    names = {"".join(rng.choices("abBé😀 ", k=length)) for length in [*range(12)] * 2}
    texts = [
        "".join(chars) for size in range(5) for chars in product("aB😀", repeat=size)
    ]
    for name, _ in product(sorted(names), range(25)):
        for _ in range(rng.randrange(limit + 2)):
            position = rng.randrange(len(name) + 1)
            inserted = rng.choice(["", "a", "É", "😀"])
            name = name[:position] + inserted + name[position + rng.randrange(2) :]
        texts.append(name)
    df = records(spark, [make_record(name=text) for text in [*texts, None]])
    codes_df = make_code_lookup_df(
        spark, {f"C{n}": name for n, name in enumerate([*names, min(names)])}
    )
    assert collect_sorted_rows(
        match_misspelled_descriptions(df, codes_df, limit)
    ) == sort_rows(reference_nearest_names(Counter(texts), names, limit))


def test_fuzzy_matches_agree_with_reference_on_edge_case_data(spark, awkward_dir):
    texts = run_sql(
        "SELECT diagnosis_description FROM diagnoses", awkward_dir
    ).fetchall()
    names = run_sql(
        "SELECT diagnosis_description FROM diagnosis_codes", awkward_dir
    ).fetchall()
    assert collect_sorted_rows(
        quality.match_misspelled_descriptions(spark, awkward_dir)
    ) == sort_rows(
        reference_nearest_names(
            Counter(text for (text,) in texts), {name for (name,) in names}
        )
    )


def test_standardization_corrects_only_unambiguous_values(spark):
    codes_df = make_code_lookup_df(
        spark, {"A10": "Asthma", "B20": "Flu", "B21": "flu "}
    )
    expected_by_input = {
        (" pß1 ", " female", "a10 ", "Flu"): ("Pß1", "F", "A10", "Asthma"),
        ("  ", "U", " ", " asthma"): (None, None, "A10", "Asthma"),
        ("P2", "m", None, "Flu"): ("P2", "M", None, "Flu"),
        ("P3", None, "z99", " asthma"): ("P3", None, "Z99", " asthma"),
    }
    df = records(
        spark,
        [make_record(patient_id, 40, *rest) for patient_id, *rest in expected_by_input],
    )
    columns = ["patient_id", "gender", "diagnosis_code", "diagnosis_description"]
    assert collect_sorted_rows(
        standardize_records(df, codes_df), *columns
    ) == sort_rows(expected_by_input.values())


def test_links_ids_only_with_supporting_evidence(spark):
    def make_repeat_visits(patient_id, code="RARE", age=50, gender="F"):
        return [
            make_record(patient_id, age, gender, code, on=offset) for offset in (0, 9)
        ]

    rows = [make_record(f"P{n}000000", code="COMMON") for n in range(1, 3000)]
    rows += (
        make_repeat_visits("P12345")
        + make_repeat_visits("P55501", "COMMON")
        + make_repeat_visits("P77701")
        + make_repeat_visits("P77702")
    )
    rows += [make_record("P0", age, "MF"[age % 2]) for age in range(20, 80)]
    expected = {
        make_record(" p12345", 51, "female"): ("P12345", "spelling"),
        make_record("000012345", None, None): ("P12345", "spelling"),
        make_record("P012345", 20, "F"): ("P012345", "own"),
        make_record("12345", 50, "M"): ("12345", "own"),
        make_record("P12354", 50, "F", "RARE"): ("P12345", "typo"),
        make_record("P12845", 49, "F", "RARE"): ("P12345", "typo"),
        make_record("P1245", 50, "F", "RARE"): ("P12345", "typo"),
        make_record("p1245", 50, "F"): ("P12345", "typo"),
        make_record("P23451", 50, "F", "RARE"): ("P23451", "own"),
        make_record("P12346", 70, "F", "RARE"): ("P12346", "own"),
        make_record("P12347", 50, "F", "OTHER"): ("P12347", "own"),
        make_record("P55502", 50, "F", "COMMON"): ("P55502", "own"),
        make_record("P77703", 50, "F", "RARE"): ("P77703", "own"),
        make_record("p0", 50, "F"): ("p0", "own"),
        make_record(" ", 50, "F"): (" ", "own"),
    }
    linked_df = link_duplicate_patients(
        records(spark, [*rows, *expected, make_record(None)])
    )
    links = {row.patient_id: (row.person_id, row.link) for row in linked_df.collect()}
    assert {row: links[row[0]] for row in expected} == expected
    review_candidates = {
        row.patient_id: row.candidates for row in linked_df.collect() if row.candidates
    }
    assert (
        sorted(review_candidates["P77703"]) == ["P77701", "P77702"]
        and "P12354" not in review_candidates
    )
    assert (links["P0"], links["P77702"]) == (("P0", "shared"), ("P77702", "own"))


def evaluate_injected_typos(spark, sample_dir, spacing, entered_twice):
    """Inject typos into patient IDs spaced about ``spacing`` apart and evaluate the linkage.

    Return precision, recall, recall on common diseases and recall including review candidates.
    """
    id_number = F.regexp_extract("patient_id", r"^P([1-9][0-9]*)$", 1).try_cast("long")
    history_df = read_batches(spark, sample_dir).filter(id_number.isNotNull())
    spaced_number = id_number * spacing + F.pmod(F.xxhash64(id_number), spacing)
    history_df = history_df.withColumn(
        "patient_id", F.concat(F.lit("P"), spaced_number)
    )
    rows_by_patient = defaultdict(list)
    for row in sorted(history_df.dropna().collect()):
        rows_by_patient[row.patient_id].append(row)
    existing_ids = {
        patient_id
        for (patient_id,) in history_df.select("patient_id").distinct().collect()
    }
    patients_per_code = Counter(
        code
        for rows in rows_by_patient.values()
        for code in {r.diagnosis_code for r in rows}
    )

    rng = random.Random(5)
    ground_truth = {}
    typo_rows = []
    repeat_patient_ids = [
        p
        for p, visits in rows_by_patient.items()
        if len({r.batch_date for r in visits}) > 1
    ]
    for patient_id in rng.sample(repeat_patient_ids, 400):
        position = rng.randrange(2, len(patient_id) + 1)
        visit = rng.choice(rows_by_patient[patient_id])
        typo = (
            patient_id[:position]
            + rng.choice("0123456789")
            + patient_id[position + rng.randrange(2) :]
        )
        if typo not in existing_ids and typo not in ground_truth:
            ground_truth[typo] = (
                patient_id,
                patients_per_code[visit.diagnosis_code] > len(rows_by_patient) / 100,
            )
            typo_rows.append((typo, *visit[1:]))
    if not entered_twice:
        history_df = history_df.exceptAll(
            records(spark, [(ground_truth[row[0]][0], *row[1:]) for row in typo_rows])
        )
    linked_rows = link_duplicate_patients(
        history_df.union(records(spark, typo_rows))
    ).collect()
    typo_links = {
        row.patient_id: row.person_id for row in linked_rows if row.link == "typo"
    }
    num_review_hits = sum(
        ground_truth.get(row.patient_id, [None])[0] in row.candidates
        for row in linked_rows
    )
    true_positives = [
        is_common
        for typo, (patient_id, is_common) in ground_truth.items()
        if typo_links.get(typo) == patient_id
    ]
    num_common = sum(is_common for _, is_common in ground_truth.values())
    recalls = (
        len(true_positives) / len(ground_truth),
        sum(true_positives) / num_common,
        (len(true_positives) + num_review_hits) / len(ground_truth),
    )
    return len(true_positives) / len(typo_links), *recalls


@pytest.mark.parametrize(
    "spacing, entered_twice, least",
    [
        (1, True, (0.98, 0.9, 0.9, 0.95)),
        (1000, True, (0.98, 0.95, 0.95, 0.95)),
        # Recall is lower here: a visit recorded only under the mistyped ID may not share a
        # diagnosis with the patient's other visits.
        (1, False, (0.98, 0.3, 0.3, 0.6)),
    ],
)
def test_links_injected_typos_including_common_diseases(
    spark, sample_dir, spacing, entered_twice, least
):
    metrics = evaluate_injected_typos(spark, sample_dir, spacing, entered_twice)
    assert all(value >= threshold for value, threshold in zip(metrics, least)), metrics


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_each_id_maps_to_one_canonical_id_that_maps_to_itself(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    linked_rows = patients.link_duplicate_patients(spark, data_dir).collect()
    expected_ids = run_sql(
        "SELECT DISTINCT patient_id FROM diagnoses WHERE patient_id NOTNULL", data_dir
    )
    assert sort_rows(row[:1] for row in linked_rows) == sort_rows(
        expected_ids.fetchall()
    )
    canonical_ids = {row.patient_id: row.person_id for row in linked_rows}
    assert all(
        canonical_ids[person_id] == person_id for person_id in canonical_ids.values()
    )
