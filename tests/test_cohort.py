"""Cohort build on small hand-built registry tables: boundaries and special cases.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortlab.plans.regional import with_district_attributes
from cohortlab.plans.study import CohortBuild
from cohortlab.sources.registry import SCHEMAS, Tables
from cohortlab.spec import DEFAULT_SPEC

D0 = dt.date(2021, 3, 1)


def frame(spark, name, rows):
    fields = SCHEMAS[name].fieldNames()
    data = [tuple(r.get(f) for f in fields) for r in rows]
    return spark.createDataFrame(data, SCHEMAS[name])


def tumour(tid, pid, **kw):
    row = dict(
        tumor_id=tid, patient_id=pid, icd10="c50.4", diagnosis_date=D0, district_code="01001",
        age=60.0, state=1, diagnosis_year=2021, t_p="1c", t_c="1", n_p="0", n_c="0", m_p=None,
        m_c="0", grading="2", morphology="8500/3", laterality="l", tumor_order=1,
    )
    row.update(kw)
    return row


def build(spark, **tables) -> CohortBuild:
    frames = {name: frame(spark, name, tables.get(name, [])) for name in SCHEMAS}
    return CohortBuild(Tables.from_frames(spark, frames), reuse=False)


def test_site_codes_and_first_tumour(spark):
    b = build(
        spark,
        tumors=[
            tumour(1, 10, icd10="c50.6"),
            tumour(2, 11, icd10="c50.9"),
            tumour(3, 12, icd10="C50.1"),
            tumour(4, 13, icd10="c50.4 "),
            # Patient 14: a 2019 tumour comes first, so the 2021 one is not used.
            tumour(5, 14, diagnosis_date=dt.date(2019, 5, 1), diagnosis_year=2019),
            tumour(6, 14),
            # Patient 15: a null date counts as earliest.
            tumour(7, 15, diagnosis_date=None, diagnosis_year=2021),
            tumour(8, 15),
            # Patient 16: equal dates, smallest tumour id wins.
            tumour(10, 16, district_code="1001"),
            tumour(9, 16, district_code="x1001"),
            tumour(11, 17, age=18.0), tumour(12, 18, age=17.9), tumour(13, 19, age=100.0),
            tumour(14, 20, state=17), tumour(15, 21, state=None),
        ],
    )
    got = {r["patient_id"]: (r["tumor_id"], r["district_id"]) for r in b.eligible.collect()}
    assert got == {10: (1, 1001), 15: (7, 1001), 16: (9, None), 17: (11, 1001)}


def test_patients_first_row_by_row_seq(spark):
    b = build(
        spark,
        patients=[
            dict(patient_id=1, sex="w", deceased="j", vital_date=D0, row_seq=5),
            dict(patient_id=1, sex="w", deceased="n", vital_date=D0, row_seq=3),
            dict(patient_id=2, sex=None, deceased=None, vital_date=None, row_seq=9),
        ],
    )
    got = {r["patient_id"]: (r["deceased"], r["row_seq"]) for r in b.patients_first.collect()}
    assert got == {1: ("n", 3), 2: (None, 9)}


def _ops(rows, base=None):
    """(tumor, surgery, day offset, codes) -> surgeries and procedure rows.

    Days count from ``base[tumor]`` when given, else from the default diagnosis date.
    """
    surgeries, procedures = [], []
    pid = 1000
    for tid, sid, day, codes in rows:
        start = (base or {}).get(tid, D0)
        surgeries.append(dict(surgery_id=sid, tumor_id=tid, surgery_date=None if day is None else start + dt.timedelta(days=day)))
        for code in codes:
            pid += 1
            procedures.append(dict(procedure_id=pid, surgery_id=sid, tumor_id=tid, code=code))
    return surgeries, procedures


def test_surgery_window_override_and_sequence(spark):
    surgeries, procedures = _ops([
        (1, 101, -1, ["5-870.a1"]), (1, 102, 0, ["5-870.a1"]),          # bet, day 0
        (2, 201, 182, ["5-877.0"]), (2, 202, 183, ["5-870.a1"]),         # mast only
        (3, 301, 10, ["5-870.a1"]), (3, 302, 20, ["5-872.1"]),           # bet+mast
        (4, 401, 20, ["5-870.a1"]), (4, 402, 10, ["5-874.0"]),           # mast+bet
        (5, 501, 10, ["5-870.a1"]), (5, 502, 10, ["5-877.0"]),           # same-day tie
        (6, 601, 5, ["5-870.a1+5-877.0"]),                               # one record: mastectomy
        (7, 701, 5, ["5870.a1", "5-401.11"]),                            # no breast operation
        (8, 801, None, ["5-870.a1"]),                                    # no date
    ])
    b = build(spark, tumors=[tumour(t, 10 + t) for t in range(1, 9)], surgeries=surgeries, procedures=procedures)
    seq = {r["tumor_id"]: (r["mast_day"], r["bcs_day"], r["sequence"]) for r in b.sequence.collect()}
    assert seq == {
        1: (None, 0, "bet"),
        2: (182, None, "mast"),
        3: (20, 10, "bet+mast"),
        4: (10, 20, "mast+bet"),
        5: (10, 10, None),
        6: (5, None, "mast"),
    }
    assert sorted(r["tumor_id"] for r in b.bcs.collect()) == [1]


def test_radiotherapy_window(spark):
    surgeries, procedures = _ops([(t, 100 + t, 3, ["5-870.a1"]) for t in range(1, 7)])
    radiation = [
        dict(tumor_id=1, start_date=D0 - dt.timedelta(days=1)),
        dict(tumor_id=2, start_date=D0),
        dict(tumor_id=3, start_date=D0 + dt.timedelta(days=365)),
        dict(tumor_id=4, start_date=D0 + dt.timedelta(days=366)),
        dict(tumor_id=6, start_date=D0 - dt.timedelta(days=5)),
        dict(tumor_id=6, start_date=D0 + dt.timedelta(days=40)),
        dict(tumor_id=6, start_date=D0 + dt.timedelta(days=40)),
        dict(tumor_id=6, start_date=None),
        dict(tumor_id=99, start_date=D0),
    ]
    b = build(spark, tumors=[tumour(t, 10 + t) for t in range(1, 7)], surgeries=surgeries,
              procedures=procedures, radiation=radiation)
    got = {r["tumor_id"]: (r["rt"], r["rt_day"]) for r in b.radiotherapy.collect()}
    assert got == {1: (0, None), 2: (1, 0), 3: (1, 365), 4: (0, None), 5: (0, None), 6: (1, 40)}


def test_follow_up(spark):
    cases = [
        # (diagnosis, deceased flag, vital date) -> (fu_days, status)
        (dt.date(2022, 12, 30), "n", dt.date(2025, 1, 1), 366, 0),
        (dt.date(2022, 12, 31), "n", dt.date(2025, 1, 1), None, 0),
        (dt.date(2020, 1, 1), "j", dt.date(2022, 1, 1), 731, 1),
        (dt.date(2020, 1, 1), "j", dt.date(2022, 1, 2), 731, 0),
        (dt.date(2021, 1, 1), "j", None, 731, 0),
        (dt.date(2021, 6, 1), "j", dt.date(2022, 1, 1), None, 1),
    ]
    tumors, patients = [], []
    for i, (dx, flag, vital, _, _) in enumerate(cases, start=1):
        tumors.append(tumour(i, 100 + i, diagnosis_date=dx, diagnosis_year=dx.year))
        patients.append(dict(patient_id=100 + i, sex="w", deceased=flag, vital_date=vital, row_seq=i))
    base = {i: c[0] for i, c in enumerate(cases, start=1)}
    surgeries, procedures = _ops([(i, 500 + i, 1, ["5-870.a1"]) for i in range(1, len(cases) + 1)], base)
    b = build(spark, tumors=tumors, patients=patients, surgeries=surgeries, procedures=procedures)
    from cohortlab.plans.outcomes import with_follow_up

    got = {r["tumor_id"]: (r["fu_days"], r["status"]) for r in with_follow_up(b.bcs, b.spec).collect()}
    assert got == {i: (c[3], c[4]) for i, c in enumerate(cases, start=1)}


def test_mastectomy_rate_counts_all_eligible(spark):
    # One each of mast, bet+mast, bet and no surgery in the same district-year: 25.0.
    surgeries, procedures = _ops([
        (1, 101, 5, ["5-877.0"]),
        (2, 201, 5, ["5-870.a1"]), (2, 202, 9, ["5-877.0"]),
        (3, 301, 5, ["5-870.a1"]),
    ])
    b = build(spark, tumors=[tumour(t, 10 + t, diagnosis_date=dt.date(2021, 1, 1)) for t in range(1, 5)],
              surgeries=surgeries, procedures=procedures)
    rows = b.mastectomy_panel.collect()
    assert [(r["tumours"], r["mastectomies"], r["rate"]) for r in rows] == [(4, 1, 25.0)]


def test_carry_forward(spark):
    dep = [dict(district_id=1001, year=y, score=0.5, quintile=q) for y, q in [(2012, 3), (2013, 4), (2021, 2), (2022, 5)]]
    dep.append(dict(district_id=1002, year=2020, score=0.1, quintile=None))
    b = build(spark, deprivation=dep)
    got = sorted((r["district_id"], r["year"], r["quintile"], r["ses_group"]) for r in b.ses_panel.collect())
    assert got == [
        (1001, 2013, 4, "middle"), (1001, 2021, 2, "middle"), (1001, 2022, 2, "middle"),
        (1001, 2023, 2, "middle"), (1002, 2020, None, None),
    ]


def test_region_by_value(spark):
    b = build(spark, tumors=[tumour(1, 1, state=5), tumour(2, 2, state=11)])
    from cohortlab.plans.regional import tumor_region

    got = sorted((r["state"], r["region"], r["east"]) for r in tumor_region(b.eligible).collect())
    assert got == [(5, "NW", "no"), (11, "BE", "yes")]


def test_repeated_lookup_key_fails(spark):
    b = build(
        spark,
        indicators=[dict(district_id=1001, area_name="A", beds="1,5", mortality_female="1,1",
                         care_dependency="2", mortality_male="k.A.")],
        district_types=[
            dict(area_key="Kreisschlüssel", location_type="Raumtyp", settlement_type="Typ"),
            dict(area_key="01001000", location_type="zentral", settlement_type="städtisch"),
            dict(area_key="01001000", location_type="peripher", settlement_type="städtisch"),
        ],
    )
    with pytest.raises(PySparkException, match="repeated key"):
        with_district_attributes(b.t.indicators.select("district_id"), b.t, b.spec).collect()


def test_centre_location_and_indicators(spark):
    b = build(
        spark,
        indicators=[
            dict(district_id=d, area_name="Kreis Süd", beds="6,81", mortality_female=m,
                 care_dependency="-", mortality_male="")
            for d, m in [(1001, "1,61"), (1002, "."), (1003, "2,5"), (1004, "1")]
        ],
        district_types=[
            dict(area_key="Kreisschlüssel", location_type="x", settlement_type="y"),
            dict(area_key="01001000", location_type="sehr zentral", settlement_type="ländlich"),
            dict(area_key="01002000", location_type="sehr peripher", settlement_type="ländlich"),
            dict(area_key="01002000", location_type="sehr peripher", settlement_type="ländlich"),
            dict(area_key="01003000", location_type=None, settlement_type="ländlich"),
        ],
        postcodes=[
            dict(postcode=10001, row_seq=0, district_id=1001, place="A"),
            dict(postcode=10002, row_seq=2, district_id=1001, place="B"),
            dict(postcode=10002, row_seq=1, district_id=1002, place="B"),
            dict(postcode=10003, row_seq=3, district_id=1003, place="C"),
        ],
        centres=[dict(postcode=10001), dict(postcode=10001), dict(postcode=10002), dict(postcode=10003),
                 dict(postcode=999999)],
    )
    districts = spark.createDataFrame([(d,) for d in range(1001, 1006)], "district_id int")
    got = {r["district_id"]: (r["has_centre"], r["centre"], r["mortality_female"], r["beds"])
           for r in with_district_attributes(districts, b.t, b.spec).collect()}
    assert got == {
        1001: (1, "central district", 1.61, 6.81),
        1002: (1, "peripheral district", None, 6.81),
        1003: (1, "none", 2.5, 6.81),
        1004: (0, "none", 1.0, 6.81),
        1005: (0, "none", None, None),  # no source knows it
    }


def test_case_rates_fences_and_trimming(spark):
    from cohortlab.operators.grouping import group_rates, quartile_fences

    rows = [(1, 1)] * 29 + [(2, 1)] * 30
    df = spark.createDataFrame(rows, "district_id int, rt int")
    got = [(r["district_id"], r["cases"]) for r in group_rates(df, "district_id", "rt", 30).collect()]
    assert got == [(2, 30)]

    q = quartile_fences(spark.createDataFrame([(v,) for v in [1.0, 2.0, 4.0, 8.0]], "share double"), "share").first()
    assert (q["q1"], q["q3"]) == (1.75, 5.0)

    shares = spark.createDataFrame([(i, s) for i, s in enumerate([0.20, 0.70, 0.75, 0.80, 1.00])], "district_id int, share double")
    f = quartile_fences(shares, "share").first()
    assert f["lower_fence"] == pytest.approx(0.55) and f["upper_fence"] == pytest.approx(0.95)
    kept = shares.join(F.broadcast(quartile_fences(shares, "share").select("lower_fence")),
                       F.col("share") > F.col("lower_fence"))
    assert sorted(r["share"] for r in kept.collect()) == [0.70, 0.75, 0.80, 1.00]

    empty = quartile_fences(spark.createDataFrame([], "share double"), "share").collect()
    assert len(empty) == 1 and empty[0]["q1"] is None


def test_exclusions_age_boundary(spark):
    tumors = [tumour(1, 1, age=18.4), tumour(2, 2, age=19.0)]
    surgeries, procedures = _ops([(1, 101, 3, ["5-870.a1"]), (2, 201, 3, ["5-870.a1"])])
    dep = [dict(district_id=1001, year=2021, score=0.2, quintile=3)]
    b = build(spark, tumors=tumors, surgeries=surgeries, procedures=procedures, deprivation=dep)
    assert [r["tumor_id"] for r in b.exclusions.collect()] == [2]


def test_exclusions_by_state_and_stage(spark):
    tumors = [
        tumour(1, 1), tumour(2, 2, state=5), tumour(3, 3, t_p="3"), tumour(4, 4, t_p="2"), tumour(5, 5, n_p="1mi"), tumour(6, 6, m_c="1"),
        tumour(7, 7, t_p=None, t_c=None), tumour(8, 8, state=16), tumour(9, 9, district_code=None), tumour(10, 10, district_code="01002"),
    ]
    surgeries, procedures = _ops([(i, 100 * i, 3, ["5-870.a1"]) for i in range(1, 11)])
    # District 1002 has no deprivation index.
    dep = [dict(district_id=1001, year=2021, score=0.2, quintile=3)]
    b = build(spark, tumors=tumors, surgeries=surgeries, procedures=procedures, deprivation=dep)
    assert {r["tumor_id"]: r["stage"] for r in b.exclusions.collect()} == {1: "IA", 4: "IIA", 5: "IB", 8: "IA"}


def test_derived_diagnosis_fields(spark):
    from dataclasses import replace

    tumors = [tumour(1, 1, diagnosis_year=None, state=None, district_code="05111"),
              tumour(2, 2, diagnosis_year=2021, state=3, diagnosis_date=dt.date(2019, 2, 1))]
    frames = {name: frame(spark, name, tumors if name == "tumors" else []) for name in SCHEMAS}
    b = CohortBuild(Tables.from_frames(spark, frames), spec=replace(DEFAULT_SPEC, derive_diagnosis_fields=True), reuse=False)
    got = {r["tumor_id"]: (r["diagnosis_year"], r["state"]) for r in b.eligible.collect()}
    assert got == {1: (2021, 5)}


def test_results_do_not_depend_on_row_order(spark, medium_dir):
    """Shuffled and repartitioned inputs give the same cohort stages."""
    base = Tables(spark, medium_dir)
    shuffled = Tables.from_frames(
        spark,
        {n: getattr(base, n).orderBy(F.rand(seed=3)).repartition(5) for n in SCHEMAS},
    )
    a, b = CohortBuild(base, reuse=False), CohortBuild(shuffled, reuse=False)
    for stage in ("eligible", "patients_first", "sequence", "radiotherapy"):
        left = getattr(a, stage)
        right = getattr(b, stage)
        assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0, stage


def _repeated_keys(df, keys) -> int:
    return df.groupBy(*keys).count().filter(F.col("count") > 1).count()


def test_one_row_per_key_in_every_stage(spark, medium_dir, odd_dir):
    """No stage multiplies patients or tumours, on the regular and the odd tables."""
    from cohortlab import jobs
    from cohortlab.plans import model as M

    b = jobs.study(spark, medium_dir)
    stages = {
        "patients_first": (b.patients_first, ["patient_id"]),
        "eligible": (b.eligible, ["patient_id"]),
        "sequence": (b.sequence, ["tumor_id"]),
        "radiotherapy": (b.radiotherapy, ["tumor_id"]),
        "exclusions": (b.exclusions, ["patient_id"]),
        "cohort": (b.cohort, ["patient_id"]),
        "strata": (b.strata, list(M.STRATUM_KEYS)),
    }
    for name, (df, keys) in stages.items():
        assert _repeated_keys(df, keys) == 0, name
    assert _repeated_keys(b.eligible, ["tumor_id"]) == 0

    # The odd copy repeats rows and keys in the registry tables; every stage
    # before the district lookups still keeps one row per key.
    odd = jobs.study(spark, odd_dir, reuse=False)
    for name, df, keys in (
        ("patients_first", odd.patients_first, ["patient_id"]),
        ("eligible", odd.eligible, ["patient_id"]),
        ("sequence", odd.sequence, ["tumor_id"]),
        ("radiotherapy", odd.radiotherapy, ["tumor_id"]),
    ):
        assert _repeated_keys(df, keys) == 0, name


def test_first_days_by_operation_equal_first_days_by_record(spark, medium_dir, odd_dir):
    from cohortlab.plans import cohort as C

    for folder in (medium_dir, odd_dir):
        t = Tables(spark, folder)
        b = CohortBuild(t, reuse=False)
        by_record = C.first_surgery_days(b.surgeries_in_window)
        by_operation = C.first_operation_days(b.eligible_tumours, t.surgeries, b.operation_flags, DEFAULT_SPEC)
        assert by_record.count() > 0
        assert by_record.exceptAll(by_operation).count() == 0
        assert by_operation.exceptAll(by_record).count() == 0
